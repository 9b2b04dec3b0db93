"""Resolve suffix index ties by sorting on their full bytes to find exact duplicate windows.

Tied suffixes share a common substring, the *core*. A window containing the core has *slack* extra
bytes, split between its left and right context. Ties are therefore sorted twice: by right context
and by reversed left context. Two ties share a window if their longest common prefix (LCP) in each
sort order covers the bytes that the window needs on that side.

A skewed core with too many ties for one sort is hash-partitioned. Its ties are deduplicated within
each partition and passed to the next iteration with longer cores and less slack. Iteration stops,
at the latest, when the core spans the whole window.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, collect_set, count, pmod, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import run_starts
from tallyhouse.llm.batches import Batches, map_texts
from tallyhouse.llm.suffix_index import SuffixIndex
from tallyhouse.llm.tables import document_key, stored
from tallyhouse.operators.frames import project, aggregate_by, union_all
from tallyhouse.operators.joins import lookup

TIES_PER_SORT = 256

_SLACK_DIVISOR = 8
_WINDOWS_PER_STEP = 1 << 19

# The core starts at ``position``. ``left`` (reversed) and ``right`` hold its surrounding context.
_TIE_FIELDS = {
    "key": pa.binary(),
    "position": pa.int32(),
    "core": pa.binary(),
    "left": pa.binary(),
    "right": pa.binary(),
}
_PARTITIONED_TIES_SCHEMA = pa.schema(_TIE_FIELDS | {"parts": pa.int64()})
# Each row is either a tie for the next iteration or a repeated span.
_OUTCOMES_SCHEMA = pa.schema(_TIE_FIELDS | {"start": pa.int32(), "end": pa.int32()})


def find_repeated_spans(
    index: SuffixIndex, documents: DataFrame, ties_per_sort: int = TIES_PER_SORT
) -> DataFrame:
    """Return spans (``key``, ``start``, ``end``) that together cover exactly the repeated windows.

    ``documents`` must be the full set of documents added to the index.
    """
    ties = index.ties()
    span_dfs = [ties.where("core IS NULL")]
    ties_by_document = aggregate_by(
        _filter_shared_cores(ties, ties_per_sort),
        ["key"],
        ties=collect_set(struct("position", "start", "end", "core", "parts")),
    )
    texts = lookup(
        project(documents, "text", key=document_key()), ties_by_document, ["key"]
    )
    ties = map_texts(
        texts, partial(_with_flanks, index.depth), _PARTITIONED_TIES_SCHEMA
    )

    slack = index.length - index.depth
    while slack:
        salt = pmod(xxhash64("key", "position"), col("parts"))
        partitioned = ties.withColumn("part", salt).repartition("core", "part")
        outcomes = partitioned.sortWithinPartitions("core", "part").mapInArrow(
            partial(_sort_ties, index.length, slack),
            from_arrow_schema(_OUTCOMES_SCHEMA),
        )
        outcomes = stored(outcomes)
        span_dfs.append(outcomes.where("core IS NULL"))
        if outcomes.where("core IS NOT NULL").isEmpty():
            break
        ties = _filter_shared_cores(outcomes.select(*_TIE_FIELDS), ties_per_sort)
        slack = slack // _SLACK_DIVISOR
    else:
        span_dfs.append(
            project(ties, "key", start="position", end=col("position") + index.length)
        )
    return union_all(spans.select("key", "start", "end") for spans in span_dfs)


def _filter_shared_cores(ties: DataFrame, ties_per_sort: int) -> DataFrame:
    """Keep rows whose core occurs more than once, adding its partition count as ``parts``."""
    shared_cores = aggregate_by(ties, ["core"], ties=count("*")).where("ties > 1")
    partition_counts = project(
        shared_cores, "core", parts=ceil(col("ties") / ties_per_sort)
    )
    return lookup(ties, partition_counts, ["core"])


def _with_flanks(depth: int, batch: pa.RecordBatch) -> Batches:
    texts = batch["text"].to_pylist()
    ties = batch["ties"].flatten()
    row_indices = np.repeat(
        np.arange(len(batch)), batch["ties"].value_lengths().to_numpy()
    )
    offsets = (
        ties.field(name).to_numpy().tolist() for name in ("position", "start", "end")
    )
    left, right = [], []
    for row_idx, position, start, end in zip(
        row_indices.tolist(), *offsets, strict=True
    ):
        left.append(texts[row_idx][start:position][::-1])
        right.append(texts[row_idx][position + depth : end])
    columns = [
        batch["key"].take(row_indices),
        ties.field("position"),
        ties.field("core"),
        left,
        right,
    ]
    yield pa.record_batch(
        [*columns, ties.field("parts")], schema=_PARTITIONED_TIES_SCHEMA
    )


def _sort_ties(length: int, slack: int, batches: Batches) -> Batches:
    for ties, group_ids in _rebatch_by_group(
        batches, max(1, _WINDOWS_PER_STEP // slack)
    ):
        is_repeated = _flag_repeated_windows(ties, group_ids, slack)
        (tie_idx,) = np.nonzero(is_repeated.any(axis=0))
        position = ties["position"].to_numpy()[tie_idx]
        start = position - slack + is_repeated[::-1].argmax(axis=0)[tie_idx]
        end = position - is_repeated.argmax(axis=0)[tie_idx] + length
        null_columns = [pa.nulls(len(tie_idx))] * (len(_TIE_FIELDS) - 1)
        yield pa.record_batch(
            [ties["key"].take(tie_idx), *null_columns, start, end],
            schema=_OUTCOMES_SCHEMA,
        )

        skewed_ties = ties.filter(pc.greater(ties["parts"], 1))
        if extended_ties := list(_extend_cores(skewed_ties, slack)):
            null_columns = [pa.nulls(len(extended_ties))] * 2
            yield pa.record_batch(
                [*zip(*extended_ties, strict=True), *null_columns],
                schema=_OUTCOMES_SCHEMA,
            )


def _rebatch_by_group(
    batches: Batches, batch_size: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield about ``batch_size`` ties at a time with their group IDs, never splitting a group."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        is_group_start = run_starts(
            *(batch[key].to_numpy(zero_copy_only=False) for key in ("core", "part"))
        )
        (group_starts,) = np.nonzero(is_group_start)
        boundaries = group_starts[run_starts(group_starts // batch_size)]
        for start, end in pairwise(boundaries):
            yield batch[start:end], np.cumsum(is_group_start[start:end])
        pending = [batch[boundaries[-1] :]]
        group_ids = np.cumsum(is_group_start[boundaries[-1] :])
    if pending:
        yield pending[0], group_ids


def _flag_repeated_windows(
    ties: pa.RecordBatch, group_ids: np.ndarray, slack: int
) -> np.ndarray:
    """Return a mask of windows shared with another tie, indexed by left context length and tie."""
    left_lengths = np.arange(slack + 1)[:, None]
    n_ties = len(ties)
    classes = (
        _compute_equivalence_classes(ties["left"], group_ids, left_lengths) * n_ties
    )
    classes += _compute_equivalence_classes(
        ties["right"], group_ids, slack - left_lengths
    )
    order = np.argsort(classes, axis=1)
    equals_previous = (
        np.diff(
            np.take_along_axis(classes, order, axis=1), axis=1, prepend=-1, append=-1
        )
        == 0
    )
    is_repeated = np.empty(classes.shape, bool)
    np.put_along_axis(
        is_repeated, order, equals_previous[:, :-1] | equals_previous[:, 1:], axis=1
    )
    return is_repeated


def _compute_equivalence_classes(
    flanks: pa.Array, group_ids: np.ndarray, depths: np.ndarray
) -> np.ndarray:
    """For each depth, assign one class ID to a group's flanks sharing a prefix of that length."""
    table = pa.table({"group": group_ids, "flank": flanks})
    order = pc.sort_indices(
        table, [("group", "ascending"), ("flank", "ascending")]
    ).to_numpy()
    sorted_flanks = flanks.take(order)
    lengths = pc.binary_length(sorted_flanks).to_numpy()
    byte_matrix = np.array(sorted_flanks.to_pylist(), f"S{lengths.max() + 1}")[
        :, None
    ].view(np.uint8)

    mismatches = byte_matrix[1:] != byte_matrix[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    lcp = np.where(run_starts(group_ids[order]), -1, np.append(0, lcp))
    return np.cumsum(lcp < depths, axis=1).take(np.argsort(order), axis=1)


def _extend_cores(ties: pa.RecordBatch, slack: int) -> Iterator[tuple]:
    """Split each distinct tie by window range, extending the core by each range's shared bytes."""
    next_slack = slack // _SLACK_DIVISOR
    shifts = [
        min(shift, slack - next_slack) for shift in range(0, slack + 1, next_slack + 1)
    ]
    rows = zip(
        *(ties[name].to_pylist() for name in (*_TIE_FIELDS, "part")), strict=True
    )
    for key, position, core, left, right, _ in {row[2:]: row for row in rows}.values():
        for shift in shifts:
            right_shift = slack - next_slack - shift
            if shift <= len(left) and right_shift <= len(right):
                extended_core = hashlib.md5(
                    b"%d:" % shift + core + left[:shift] + right[:right_shift]
                ).digest()
                flanks = (
                    left[shift : shift + next_slack],
                    right[right_shift : right_shift + next_slack],
                )
                yield key, position - shift, extended_core, *flanks
