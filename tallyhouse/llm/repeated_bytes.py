"""Exact substring deduplication of a corpus using a suffix index."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, pmod, struct, xxhash64

from tallyhouse.llm.batches import Batches, map_texts
from tallyhouse.llm.spans import SPANS_TYPE, merge_spans, spans_or_empty, total_length
from tallyhouse.llm.suffix_index import SuffixIndex
from tallyhouse.llm.suffix_ties import TIES_PER_SORT, find_repeated_spans
from tallyhouse.llm.tables import document_key, stored
from tallyhouse.operators.frames import project, aggregate_by
from tallyhouse.operators.joins import lookup
from tallyhouse.session import shuffle_partitions
from tallyhouse.storage.scratch import new_scratch_dir

_OUTPUT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": SPANS_TYPE,
        "kept": pa.binary(),
    }
)


def remove_repeated_bytes(
    documents: DataFrame, length: int = 400, batches: int = 3
) -> DataFrame:
    """Index the corpus in ``batches`` batches and remove repeated substrings of ``length`` bytes.

    Using more batches shrinks each suffix shuffle without changing the result. See
    :func:`remove_indexed_repeats` for the matching rules and output columns.
    """
    spark = documents.sparkSession
    index_dir = new_scratch_dir(spark, "suffix-index")
    index = SuffixIndex(
        index_dir, shuffle_partitions(spark), length, min(length, SuffixIndex.depth)
    )
    for batch_id in range(batches):
        index.add(documents.filter(pmod(xxhash64("doc_id"), batches) == batch_id))
    return remove_indexed_repeats(index, documents)


def remove_indexed_repeats(
    index: SuffixIndex, documents: DataFrame, ties_per_sort: int = TIES_PER_SORT
) -> DataFrame:
    """Remove every byte covered by a repeated substring of ``index.length`` bytes.

    ``documents`` must be exactly the indexed documents. Text is compared as UTF-8 bytes. Matches
    are computed on the original input and may overlap or occur within one document, but never
    cross document boundaries. All occurrences are removed, including the first.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal byte spans ``removed``,
    the bytes ``kept`` (a span boundary may split a character) and ``n_removed``.

    Null text is treated as empty. Each row is a separate document regardless of id, so duplicate
    rows match each other. Other columns are ignored, and empty input returns no rows.
    """
    repeated_spans = find_repeated_spans(index, documents, ties_per_sort)
    removal_spans = aggregate_by(
        repeated_spans,
        ["key"],
        removed=merge_spans(collect_set(struct("start", "end"))),
    )
    keyed_docs = project(
        documents, "text", doc_id=col("doc_id").cast("long"), key=document_key()
    )
    docs_with_spans = lookup(keyed_docs, stored(removal_spans), ["key"], "left")
    docs_with_spans = project(
        docs_with_spans, "doc_id", "text", removed=spans_or_empty("removed")
    )
    return map_texts(docs_with_spans, _remove_spans, _OUTPUT_SCHEMA).withColumn(
        "n_removed", total_length("removed")
    )


def _remove_spans(batch: pa.RecordBatch) -> Batches:
    texts = batch["text"].to_pylist()
    cleaned_texts = []
    for text, spans in zip(texts, batch["removed"].to_pylist(), strict=True):
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(text)]
        cleaned_texts.append(
            b"".join(text[start:end] for start, end in zip(starts, ends, strict=True))
        )
    byte_counts = [len(text) for text in texts]
    yield pa.record_batch(
        [batch["doc_id"], byte_counts, batch["removed"], cleaned_texts],
        schema=_OUTPUT_SCHEMA,
    )
