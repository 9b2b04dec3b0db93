"""Substring deduplication over sliding word windows, with a count-min sketch prefilter.

Most windows in a corpus are unique. The first pass uses the sketch to rule out nearly all of them,
shuffling four bytes per window. The second pass groups the remaining candidates by a 128-bit
fingerprint and finds the first occurrence in each group. The sketch never underestimates, so no
duplicates are missed.
"""

from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, equal_null, isnotnull, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import lengths_to_offsets, run_starts
from tallyhouse.llm.batches import Batches, map_texts, pack_segments, unpack_segments
from tallyhouse.llm.count_min import (
    BLOCK_BYTES,
    Blocks,
    LevelLookup,
    HashRangePartitioner,
)
from tallyhouse.llm.spans import SPANS_TYPE, spans_or_empty, span, total_length
from tallyhouse.llm.tables import stored, text_key
from tallyhouse.llm.words import NON_SPACE, Words, hash_ngrams
from tallyhouse.operators.frames import project
from tallyhouse.operators.joins import lookup

_NULL_ID_SENTINEL = np.iinfo(np.int64).max

# Fields shuffled per window: both fingerprint halves, the document id and the first word's index.
_WINDOW_DTYPES = {
    "high": np.uint64,
    "low": np.uint64,
    "doc_id": np.int64,
    "word": np.uint32,
}
_CANDIDATES_SCHEMA = pa.schema(
    {"shard": pa.int32(), "block": pa.int32()}
    | dict.fromkeys([*_WINDOW_DTYPES, "beaten"], pa.binary())
)
_REPEATS_SCHEMA = pa.schema({"block": pa.int32(), "word": pa.binary()})
_REMOVAL_SPANS_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "first_id": pa.int64(),
        "n_words": pa.int64(),
        "removed": SPANS_TYPE,
    }
)
_OUTPUT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "removed": SPANS_TYPE,
        "text": pa.binary(),
    }
)


def remove_repeated_windows(
    documents: DataFrame, window: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered
    by ``doc_id``, then by position in the text. Matches are computed on the original input.

    Returns one row per input row with ``doc_id``, ``n_words``, the word spans ``removed``, the
    remaining ``text`` joined by single spaces, and ``n_removed``.

    Null text has no words, and nothing is removed from text shorter than a window. Null ids sort
    last, and different texts with the same id are ordered by MD5 digest. Duplicate rows count as
    one document and get the same result. Other columns are ignored, and empty input returns no rows.
    """
    keyed_docs = project(
        documents, "text", doc_id=col("doc_id").cast("long"), key=text_key()
    )
    blocks = Blocks.of(keyed_docs, block_bytes)
    candidates = blocks.map_with_estimates(
        partial(_hash_windows, window),
        partial(_find_candidates, blocks.shards, window),
        _CANDIDATES_SCHEMA,
    )
    repeats = candidates.groupBy("shard").applyInArrow(
        _find_repeats, from_arrow_schema(_REPEATS_SCHEMA)
    )
    removal_spans = stored(
        blocks.map_with(
            repeats, partial(_compute_removal_spans, window), _REMOVAL_SPANS_SCHEMA
        )
    )

    is_duplicate_doc = isnotnull("n_words") & ~equal_null("doc_id", "first_id")
    full_span = array(span(lit(0), col("n_words")))
    removed = when(is_duplicate_doc, full_span).otherwise(spans_or_empty("removed"))
    docs_with_spans = project(
        lookup(keyed_docs, removal_spans, ["key"], "left"),
        "doc_id",
        "text",
        removed=removed,
    )
    return map_texts(docs_with_spans, _remove_spans, _OUTPUT_SCHEMA).withColumns(
        {"text": col("text").cast("string"), "n_removed": total_length("removed")}
    )


def _hash_windows(window: int, block: pa.Table) -> np.ndarray:
    words = Words.split(block["text"], NON_SPACE)
    _, word_idx = words.windows(window)
    return hash_ngrams(words.hashes(), window)[word_idx]


def _find_candidates(
    shards: HashRangePartitioner, window: int, block: pa.Table, levels: LevelLookup
) -> pa.Table:
    """Return the block's first occurrence of each possibly repeated window, partitioned by shard.

    Later occurrences are already known to be duplicates, so they are passed through in the
    ``beaten`` column, spread evenly across shards.
    """
    words = Words.split(block["text"], NON_SPACE)
    text_idx, word_idx = words.windows(window)
    hash_high = hash_ngrams(words.hashes(), window)[word_idx]
    is_candidate = levels(hash_high) > 0
    hash_high, text_idx, word_idx = (
        hash_high[is_candidate],
        text_idx[is_candidate],
        word_idx[is_candidate].astype(np.uint32),
    )
    hash_low = hash_ngrams(words.hashes(seed=2), window)[word_idx]
    doc_ids = block["first_id"].fill_null(_NULL_ID_SENTINEL).to_numpy()[text_idx]

    first_idx, duplicate_idx = _split_first_occurrences(hash_high, hash_low, doc_ids)
    routing_columns, offsets = shards.address(block, hash_high[first_idx])
    columns = [
        pack_segments(values[first_idx], offsets)
        for values in (hash_high, hash_low, doc_ids, word_idx)
    ]
    local_repeats = pack_segments(
        word_idx[duplicate_idx],
        np.linspace(0, len(duplicate_idx), len(offsets), dtype=np.int64),
    )
    return pa.table(
        [*routing_columns, *columns, local_repeats], schema=_CANDIDATES_SCHEMA
    )


def _find_repeats(shard: pa.Table) -> pa.Table:
    """Return, for each block, the windows that have an earlier occurrence."""
    shard = shard.sort_by("block")
    (hash_high, offsets), (hash_low, _), (doc_ids, _), (word_idx, _) = (
        unpack_segments(shard[name], dtype) for name, dtype in _WINDOW_DTYPES.items()
    )
    duplicate_idx = np.sort(_split_first_occurrences(hash_high, hash_low, doc_ids)[1])
    cross_block_repeats = pack_segments(
        word_idx[duplicate_idx], np.searchsorted(duplicate_idx, offsets)
    )
    repeats = [
        cross_block + local
        for cross_block, local in zip(
            cross_block_repeats, shard["beaten"].to_pylist(), strict=True
        )
    ]
    return pa.table([shard["block"], repeats], schema=_REPEATS_SCHEMA)


def _split_first_occurrences(
    hash_high: np.ndarray, hash_low: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each fingerprint's first window (by id, then index) and of the rest."""
    order = np.lexsort((doc_ids, hash_low, hash_high))
    is_first = run_starts(hash_high[order], hash_low[order])
    return order[is_first], order[~is_first]


def _compute_removal_spans(window: int, block: pa.Table, repeats: pa.Table) -> pa.Table:
    """Return removal spans for each text that has words to remove from itself or a duplicate."""
    words = Words.split(block["text"], NON_SPACE)
    word_idx = np.sort(unpack_segments(repeats["word"], np.uint32)[0]).astype(np.int64)
    text_idx = np.searchsorted(words.offsets, word_idx, side="right") - 1
    is_span_start = run_starts(text_idx) | (np.diff(word_idx, prepend=0) > window)
    window_starts = word_idx - words.offsets[text_idx]
    span_bounds = [
        window_starts[is_span_start],
        window_starts[np.roll(is_span_start, -1)] + window,
    ]
    n_spans = np.bincount(text_idx[is_span_start], minlength=len(block))
    removed = pa.ListArray.from_arrays(
        lengths_to_offsets(n_spans),
        pa.StructArray.from_arrays(span_bounds, ["start", "end"]),
    )
    removal_spans = pa.table(
        [block["key"], block["first_id"], words.counts, removed],
        schema=_REMOVAL_SPANS_SCHEMA,
    )
    has_removable_duplicates = (block["copies"].to_numpy() > 1) & (
        words.counts >= window
    )
    return removal_spans.filter((n_spans > 0) | has_removable_duplicates)


def _remove_spans(batch: pa.RecordBatch) -> Batches:
    word_counts, cleaned_texts = [], []
    for text, spans in zip(
        batch["text"].to_pylist(), batch["removed"].to_pylist(), strict=True
    ):
        words = text.split()
        keep_mask = [True] * len(words)
        for bounds in spans:
            keep_mask[bounds["start"] : bounds["end"]] = [False] * (
                bounds["end"] - bounds["start"]
            )
        word_counts.append(len(words))
        cleaned_texts.append(b" ".join(compress(words, keep_mask)))
    yield pa.record_batch(
        [batch["doc_id"], word_counts, batch["removed"], cleaned_texts],
        schema=_OUTPUT_SCHEMA,
    )
