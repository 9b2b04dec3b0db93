"""Text spans, represented as structs of ``start`` (zero-based) and ``end`` (exclusive)."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    lit,
    nvl,
    sort_array,
    struct,
    transform,
    zip_with,
)

SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def span(start: Column, end: Column) -> Column:
    """Build a span struct for the half-open interval ``[start, end)``."""
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def spans_or_empty(spans_col: str) -> Column:
    """Return the spans column with nulls replaced by empty arrays."""
    return coalesce(spans_col, array())


def total_length(spans_col: str) -> Column:
    """Sum the lengths of an array of disjoint spans."""
    return aggregate(
        spans_col, lit(0).cast("long"), lambda acc, x: acc + x.end - x.start
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into a sorted array of disjoint spans."""

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds.starts, bounds.ends
        merged_starts = F.filter(
            starts, lambda start, i: nvl(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: nvl(end < get(starts, i + 1), lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    # With starts and ends sorted separately, a gap occurs wherever a start exceeds the previous end.
    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    return transform(
        array(struct(starts.alias("starts"), ends.alias("ends"))), merge_sorted_bounds
    )[0]
