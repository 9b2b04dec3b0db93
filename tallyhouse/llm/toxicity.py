"""Score sentence toxicity from document labels using multiple-instance learning.

A sentence's score is a logistic function of the weights of its *cues*, the selected unigram, word
prefix and bigram features. Sentence scores are combined per document by noisy-OR (Maron and
Lozano-Pérez, 1998), with a *leak* probability for labels that no sentence explains. Training on
document labels therefore attributes toxicity to individual sentences, which can then be reported.
A sentence without cues scores 0, so length alone never raises a document's score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    expr,
    ln,
    shiftrightunsigned,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    run_offsets,
    run_starts,
    segment_sums,
    expand_segments,
)
from tallyhouse.llm.batches import Batches, flatten_lists, map_texts, split_text_batch
from tallyhouse.llm.tables import document_key, stored
from tallyhouse.llm.words import ALPHANUMERIC, Words, hash_ngrams
from tallyhouse.operators.frames import project, aggregate_by
from tallyhouse.operators.joins import lookup

STEM_BYTES = range(4, 9)
# Sentence logit intercept. Negative so that weak cues only matter when several co-occur.
BIAS = -2.5

_SENTENCE_ENDS = bytes(byte in b".!?\n" for byte in range(256))
_ROW_BYTES = 64
_TRAINING_STEPS = 300
# Penalise large weights slightly more, to spread weight across co-occurring cues.
_L2_PENALTY = 0.1
_PREFILTER_BITS = 20

_COUNTS_SCHEMA = pa.schema(
    {"cue": pa.int64(), "texts": pa.int64(), "toxic": pa.int64()}
)
_BAGS_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "toxic": pa.bool_(),
        "sentences": pa.list_(pa.int32()),
        "cues": pa.list_(pa.int32()),
    }
)
_TOXIC_SENTENCE_TYPE = pa.struct(
    {"start": pa.int32(), "score": pa.float64(), "text": pa.string()}
)
_SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "score": pa.float64(),
        "offences": pa.list_(_TOXIC_SENTENCE_TYPE),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """Cue hashes in ascending order, their weights, and the leak (score of a text with no cues)."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_bytes: int = 128 << 20,
    max_cues: int = 20_000,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label in ``labels``.

    Whole documents are sampled by hash, up to roughly ``sample_bytes``. Spark counts all their
    features and selects the ``max_cues`` most strongly associated with toxic documents. Only
    occurrences of those features are collected to the driver for fitting, with ``penalty`` as the
    regularisation strength.

    Null IDs, null labels and IDs whose rows alone exceed ``sample_bytes`` are ignored. An ID with
    conflicting labels is treated as toxic. Without toxic examples, the model flags nothing.
    """
    doc_labels = aggregate_by(
        labels, ["doc_id"], toxic=F.max(col("toxic").cast("boolean"))
    ).dropna()
    texts = documents.select("doc_id", "text")
    row_size = expr("nvl(octet_length(text), 0)") + _ROW_BYTES
    doc_sizes = aggregate_by(texts, ["doc_id"], texts=count("*"), size=F.sum(row_size))
    labelled = stored(
        lookup(doc_sizes.filter(col("size") <= sample_bytes), doc_labels, ["doc_id"])
    )
    fraction = sample_bytes / (labelled.agg(F.sum("size")).first()[0] or 1)
    sampled_ids = labelled.filter(
        shiftrightunsigned(xxhash64("doc_id"), 32) < fraction * 2**32
    )
    totals = sampled_ids.selectExpr(
        "nvl(sum(texts), 0)", "nvl(sum(texts) FILTER (WHERE toxic), 0)"
    )
    n_texts, n_toxic = totals.first()
    # Each row counts as at least _ROW_BYTES, which bounds the sampled ID count and broadcast size.
    sample = lookup(
        texts, broadcast(sampled_ids.select("doc_id", "toxic").distinct()), ["doc_id"]
    )
    sample = stored(project(sample, "toxic", "text", key=document_key()))

    cues = _select_features(sample, (n_toxic + 0.5) / (n_texts + 1), max_cues)
    bags = (
        map_texts(sample, partial(_build_feature_bags, cues), _BAGS_SCHEMA)
        .toArrow()
        .sort_by("key")
    )
    weights, leak = _fit_noisy_or(bags, len(cues), penalty)
    return ToxicityModel(cues[weights > 0], weights[weights > 0], leak)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, a document ``score`` from 0 to 1, and ``offences`` for each row.

    ``offences`` lists the sentences scoring at least ``threshold``, and always includes the
    top-scoring sentence of a document that reaches it. Each entry has a ``start`` byte offset,
    ``score`` and ``text``. Scores depend only on the text, so null or duplicate IDs have no effect.
    Null and empty texts score the model's leak probability.
    """
    texts = project(documents, "text", doc_id=col("doc_id").cast("long"))
    return map_texts(texts, partial(_score_batch, model, threshold), _SCORES_SCHEMA)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows scoring below ``threshold``, with all columns and duplicates, without a shuffle."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts.fill_null(b"")})
        scores = [
            _predict_scores(model, _SentenceBatch(chunk["text"]))[0]
            for chunk in split_text_batch(batch)
        ]
        return pa.array(np.concatenate(scores))

    return documents.filter(score(col("text").cast("binary")) < threshold)


class _SentenceBatch:
    """The sentences in a batch of texts, indexed consecutively across the batch."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = Words.split(texts, ALPHANUMERIC, lower=True)
        (ends,) = np.nonzero(np.frombuffer(words.data.translate(_SENTENCE_ENDS), bool))
        is_sentence_start = np.zeros(len(words.starts) + 1, bool)
        is_sentence_start[np.searchsorted(words.starts, ends)] = is_sentence_start[
            words.offsets
        ] = True
        (self.offsets,) = np.nonzero(is_sentence_start)
        self.of_word = np.cumsum(is_sentence_start[:-1]) - 1
        self.text = np.searchsorted(words.offsets, self.offsets[:-1], side="right") - 1

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the sentence indices and hashes of all occurrences of each feature type."""
        hashes = self.words.hashes()
        prefixes = self.words.heads()
        yield self.of_word, hashes
        (bigram_idx,) = np.nonzero(self.of_word[1:] == self.of_word[:-1])
        yield self.of_word[bigram_idx], hash_ngrams(hashes, 2)[bigram_idx]
        for size in STEM_BYTES:
            (word_idx,) = np.nonzero(self.words.ends - self.words.starts >= size)
            yield self.of_word[word_idx], mix64(
                (prefixes[word_idx] << 64 - 8 * size) + GOLDEN_GAMMA
            )

    def occurrences(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, cue index) matches in sorted order."""
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[cues >> 64 - _PREFILTER_BITS] = True
        pairs = []
        for sentence_idx, hashes in self.features():
            (candidates,) = np.nonzero(
                prefilter[(hashes >> 64 - _PREFILTER_BITS).view(np.int64)]
            )
            cue_idx = np.searchsorted(cues, hashes[candidates])
            is_cue = cues.take(cue_idx, mode="clip") == hashes[candidates]
            pairs.append(sentence_idx[candidates[is_cue]] << 32 | cue_idx[is_cue])
        return np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)


def _compute_hazard(evidence: np.ndarray) -> np.ndarray:
    """Return each sentence's negative log probability of being non-toxic, which noisy-OR sums."""
    return np.logaddexp(0, BIAS + evidence) - np.logaddexp(0, BIAS)


def _predict_scores(
    model: ToxicityModel, sentences: _SentenceBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document scores and the sentence scores."""
    sentence_idx, cue_idx = sentences.occurrences(model.cues)
    hazards = _compute_hazard(
        np.bincount(sentence_idx, model.weights[cue_idx], len(sentences.text))
    )
    doc_hazards = np.bincount(sentences.text, hazards, len(sentences.words.counts))
    return 1 - (1 - model.leak) * np.exp(-doc_hazards), -np.expm1(-hazards)


def _score_batch(
    model: ToxicityModel, threshold: float, batch: pa.RecordBatch
) -> Batches:
    sentences = _SentenceBatch(batch["text"])
    texts = batch["text"].to_pylist()
    scores, sentence_scores = _predict_scores(model, sentences)
    max_scores = np.zeros(len(batch))
    np.maximum.at(max_scores, sentences.text, sentence_scores)
    cutoffs = np.where(
        (scores >= threshold) & (max_scores > 0),
        np.minimum(max_scores, threshold),
        threshold,
    )

    words = sentences.words
    toxic_sentences = [[] for _ in texts]
    for sentence_idx in np.flatnonzero(sentence_scores >= cutoffs[sentences.text]):
        doc_idx = sentences.text[sentence_idx]
        start = (
            words.starts[sentences.offsets[sentence_idx]] - words.text_starts[doc_idx]
        )
        end = (
            words.ends[sentences.offsets[sentence_idx + 1] - 1]
            - words.text_starts[doc_idx]
        )
        sentence_text = texts[doc_idx][start:end].decode(errors="replace")
        toxic_sentences[doc_idx].append(
            (start, sentence_scores[sentence_idx], sentence_text)
        )
    yield pa.record_batch(
        [batch["doc_id"], scores, toxic_sentences], schema=_SCORES_SCHEMA
    )


def _select_features(sample: DataFrame, base_rate: float, max_cues: int) -> np.ndarray:
    """Select the top features by likelihood ratio among those at least tripling toxicity odds."""
    counts = map_texts(sample, _count_features, _COUNTS_SCHEMA, batch_bytes=2 << 20)
    totals = aggregate_by(counts, ["cue"], texts=F.sum("texts"), toxic=F.sum("toxic"))
    n_toxic = col("toxic")
    n_clean = col("texts") - col("toxic")
    rate = (n_toxic + base_rate) / (col("texts") + 1)
    log_ratio = n_toxic * ln(rate / base_rate) + n_clean * ln(
        (1 - rate) / (1 - base_rate)
    )
    candidates = totals.filter(
        (n_toxic > 1) & (n_toxic * (1 - base_rate) >= 3 * n_clean * base_rate)
    )
    top_features = candidates.orderBy(log_ratio.desc(), "cue").limit(max_cues).toArrow()
    return np.sort(top_features["cue"].to_numpy().view(np.uint64))


def _count_features(batch: pa.RecordBatch) -> Batches:
    """Compute each feature's document frequency in a batch, overall and for toxic documents."""
    sentences = _SentenceBatch(batch["text"])
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
    for sentence_idx, hashes in sentences.features():
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        doc_idx = sentences.text[sentence_idx[order]]
        is_first = run_starts(hashes, doc_idx)
        hashes = hashes[is_first].view(np.int64)
        doc_idx = doc_idx[is_first]
        offsets = run_offsets(hashes)
        columns = [
            hashes[offsets[:-1]],
            np.diff(offsets),
            segment_sums(is_toxic[doc_idx], offsets),
        ]
        yield pa.record_batch(columns, schema=_COUNTS_SCHEMA)


def _build_feature_bags(cues: np.ndarray, batch: pa.RecordBatch) -> Batches:
    sentences = _SentenceBatch(batch["text"])
    sentence_idx, cue_idx = sentences.occurrences(cues)
    offsets = np.searchsorted(sentences.text[sentence_idx], np.arange(len(batch) + 1))
    list_columns = [
        pa.ListArray.from_arrays(offsets, values) for values in (sentence_idx, cue_idx)
    ]
    yield pa.record_batch(
        [batch["key"], batch["toxic"], *list_columns], schema=_BAGS_SCHEMA
    )


def _fit_noisy_or(
    bags: pa.Table, n_cues: int, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights with projected Adam and the leak with expectation maximisation."""
    is_toxic = bags["toxic"].to_numpy()
    cue_idx, offsets = flatten_lists(bags["cues"].combine_chunks())
    row_idx, _ = expand_segments(np.diff(offsets))
    is_sentence_start = run_starts(
        row_idx, flatten_lists(bags["sentences"].combine_chunks())[0]
    )
    sentence_idx = np.cumsum(is_sentence_start) - 1
    bag_idx = row_idx[is_sentence_start]

    weights, first_moment, second_moment = np.zeros((3, n_cues))
    leak = 0.1
    for step in range(1, _TRAINING_STEPS + 1):
        evidence = np.bincount(sentence_idx, weights[cue_idx], len(bag_idx))
        scores = 1 - (1 - leak) * np.exp(
            -np.bincount(bag_idx, _compute_hazard(evidence), len(is_toxic))
        )
        logit_gradient = (1 - is_toxic / scores)[bag_idx] / (
            1 + np.exp(-BIAS - evidence)
        )
        gradient = np.bincount(
            cue_idx, logit_gradient[sentence_idx], n_cues
        ) + penalty * (1 + _L2_PENALTY * weights)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        learning_rate = 0.5 * (1 - step / _TRAINING_STEPS)
        weights = np.maximum(
            weights - learning_rate * first_moment / (np.sqrt(second_moment) + 0.1), 0
        )
        leak = (np.sum(leak / scores[is_toxic]) + 0.5) / (len(is_toxic) + 2)
    return weights, float(leak)
