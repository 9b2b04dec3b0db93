"""Detect benchmark contamination in a corpus by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each window of words is fingerprinted by the minimum hash of its k-grams. Adjacent windows usually
share a fingerprint, so a text has few of them, and identical windows always do, so no match is
missed. Document and benchmark fingerprints are joined, then each candidate match is expanded to
its windows and verified word for word.

Full texts are never shuffled. A fixed-size Bloom filter drops nearly all corpus fingerprints before
the join. An oversized benchmark raises its false positive rate but does not affect the result.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    flatten,
    inline,
    size,
    sort_array,
)

from tallyhouse.llm.arrays import run_offsets, sliding_argmin
from tallyhouse.llm.batches import Batches, map_texts
from tallyhouse.llm.spans import merge_spans, spans_or_empty, span, total_length
from tallyhouse.llm.tables import wrap_rows_in_struct, document_key, stored
from tallyhouse.llm.words import ALPHANUMERIC, Words, hash_ngrams
from tallyhouse.operators.frames import project, aggregate_by
from tallyhouse.operators.joins import lookup

# Number of 64-bit cells in the Bloom filter (8 MB). Each fingerprint sets two bits in one cell.
BLOOM_FILTER_CELLS = 1 << 20

# ``words`` begins at word offset ``start`` and covers all windows that selected the fingerprint.
_FINGERPRINT_TYPE = pa.struct(
    {
        "hash": pa.int64(),
        "width": pa.int32(),
        "start": pa.int32(),
        "words": pa.list_(pa.binary()),
    }
)
_WINNOWED_FIELDS = {"n_words": pa.int64(), "fingerprints": pa.list_(_FINGERPRINT_TYPE)}
_ITEMS_SCHEMA = pa.schema({"item_id": pa.string()} | _WINNOWED_FIELDS)
_DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "key": pa.binary()} | _WINNOWED_FIELDS
)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find document spans that match ``window`` consecutive words of a benchmark item.

    Words are runs of ASCII letters, digits and characters from other scripts, with A-Z lowercased.
    An item shorter than ``window`` is treated as one window. ``gram`` only affects performance.

    Returns one row per input row with ``doc_id``, ``n_words``, ``hits`` (matching word spans),
    ``item_ids`` (matching items, as sorted strings), ``n_hit`` and a ``contaminated`` flag.

    Null texts have no words and never match. Items with a null id produce hits but are omitted from
    ``item_ids``, which is deduplicated. Each document is matched on its own text, regardless of
    its id. Other columns are ignored, and either input may be empty.
    """
    scanned_docs, matches = _find_benchmark_matches(documents, benchmark, window, gram)
    report = project(
        lookup(scanned_docs, matches, ["key"], "left"),
        "doc_id",
        "n_words",
        hits=spans_or_empty("hits"),
        item_ids=coalesce("item_ids", array()),
    )
    return report.withColumns(
        {"n_hit": total_length("hits"), "contaminated": size("hits") > 0}
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Drop rows flagged by :func:`find_contamination`, preserving all columns and duplicates."""
    _, matches = _find_benchmark_matches(documents, benchmark, window, gram)
    rows = wrap_rows_in_struct(documents, key=document_key())
    return lookup(rows, stored(matches.select("key")), ["key"], "left_anti").select(
        "row.*"
    )


def _find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return all documents with ``key`` and ``n_words``, and ``hits`` and ``item_ids`` per key."""
    items = project(benchmark, "text", item_id=col("item_id").cast("string"))
    items = stored(
        map_texts(items, partial(_winnow_items, window, gram), _ITEMS_SCHEMA)
    )
    item_fingerprints = items.select("item_id", inline("fingerprints"))
    widths = item_fingerprints.agg(collect_set("width")).first()[0]

    rows = project(
        documents, "text", doc_id=col("doc_id").cast("long"), key=document_key()
    )
    winnow = partial(
        _winnow_documents, widths, gram, _broadcast_bloom_filter(item_fingerprints)
    )
    scanned_docs = stored(map_texts(rows, winnow, _DOCUMENTS_SCHEMA))

    doc_fingerprints = scanned_docs.select("key", inline("fingerprints"))
    candidates = lookup(
        doc_fingerprints,
        item_fingerprints.select("hash", "width").distinct(),
        ["hash", "width"],
    )
    passages = aggregate_by(
        _expand_to_windows(item_fingerprints), ["passage"], items=collect_set("item_id")
    )
    matches = aggregate_by(
        lookup(_expand_to_windows(candidates), passages, ["passage"]),
        ["key"],
        hits=merge_spans(collect_set("span")),
        item_ids=sort_array(array_distinct(flatten(collect_set("items")))),
    )
    return scanned_docs.drop("fingerprints"), matches


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per window, with its ``passage`` and ``span``."""
    windows = fingerprints.withColumn(
        "shift", expr("explode(sequence(0, size(words) - width))")
    )
    start = col("start") + col("shift")
    passage = concat_ws(
        " ", expr("slice(words, shift + 1, width)").cast("array<string>")
    )
    return windows.withColumns(
        {"passage": passage, "span": span(start, start + col("width"))}
    )


def _broadcast_bloom_filter(fingerprints: DataFrame) -> Broadcast:
    cells = aggregate_by(
        fingerprints.withColumn(
            "cell", expr(f"pmod(shiftright(hash, 12), {BLOOM_FILTER_CELLS})")
        ),
        ["cell"],
        bits=expr("bit_or((1L << int(hash & 63)) | (1L << int((hash >> 6) & 63)))"),
    ).toArrow()
    bits = np.zeros(BLOOM_FILTER_CELLS, np.int64)
    bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return fingerprints.sparkSession.sparkContext.broadcast(bits)


def _might_contain(bloom_filter: Broadcast, hashes: np.ndarray) -> np.ndarray:
    cells = bloom_filter.value[hashes >> 12 & BLOOM_FILTER_CELLS - 1]
    return (cells >> (hashes & 63) & cells >> (hashes >> 6 & 63) & 1).astype(bool)


def _winnow_items(window: int, gram: int, batch: pa.RecordBatch) -> Batches:
    words = Words.split(batch["text"], ALPHANUMERIC, lower=True)
    word_hashes = words.hashes()
    widths = np.minimum(words.counts, window)
    fingerprints = [[] for _ in widths]
    for width in set(widths.tolist()) - {0}:
        for text_idx, fingerprint in _winnow(words, word_hashes, width, gram):
            if widths[text_idx] == width:
                fingerprints[text_idx].append(fingerprint)
    yield pa.record_batch(
        [batch["item_id"], words.counts, fingerprints], schema=_ITEMS_SCHEMA
    )


def _winnow_documents(
    widths: Sequence[int], gram: int, bloom_filter: Broadcast, batch: pa.RecordBatch
) -> Batches:
    words = Words.split(batch["text"], ALPHANUMERIC, lower=True)
    word_hashes = words.hashes()
    fingerprints = [[] for _ in range(len(batch))]
    for width in widths:
        for text_idx, fingerprint in _winnow(
            words, word_hashes, width, gram, bloom_filter
        ):
            fingerprints[text_idx].append(fingerprint)
    yield pa.record_batch(
        [batch["doc_id"], batch["key"], words.counts, fingerprints],
        schema=_DOCUMENTS_SCHEMA,
    )


def _winnow(
    words: Words,
    word_hashes: np.ndarray,
    width: int,
    gram: int,
    bloom_filter: Broadcast | None = None,
) -> Iterator[tuple[int, tuple]]:
    """Yield (text index, fingerprint) pairs for windows of ``width`` words."""
    gram = min(gram, width)
    hashes = hash_ngrams(word_hashes, gram)
    text_indices, window_starts = words.windows(width)
    min_positions = sliding_argmin(hashes, width - gram + 1)[window_starts]
    offsets = run_offsets(min_positions)
    first, last = offsets[:-1], offsets[1:] - 1
    fingerprints = np.stack(
        [
            text_indices[first],
            hashes[min_positions[first]].view(np.int64),
            window_starts[first],
            window_starts[last],
        ]
    )
    if bloom_filter is not None:
        fingerprints = fingerprints[:, _might_contain(bloom_filter, fingerprints[1])]
    for text_idx, hash_value, start, last_start in fingerprints.T.tolist():
        context = words.between(start, last_start + width)
        yield text_idx, (hash_value, width, start - words.offsets[text_idx], context)
