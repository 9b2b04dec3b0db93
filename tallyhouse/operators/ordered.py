"""Order-dependent operators for keys with too many rows for one task.

A plain window sends all rows of a key to one task. These operators split a key's rows into
*chunks* along the sort order, such as the hours of a time series, and process the chunks in
parallel. Only one or two boundary rows per chunk pass through a window over the whole key.

A chunk expression must be non-decreasing in the sort order. The choice of expression affects only
how the work is distributed, never the result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_first,
    equal_null,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    substring,
)

from tallyhouse.operators.frames import project, aggregate_by, union_all
from tallyhouse.operators.latest import first_per_key, key_window

_SortDirection = Callable[[str], Column]


def uuid_range_chunk(uuid_col: str) -> Column:
    """Return a chunk expression that splits rows ordered by a UUID into 256 consecutive ranges."""
    return substring(uuid_col, 1, 2)


def with_previous(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunks: Sequence[Column],
    values: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``values``, or null for a key's first row.

    ``order`` is sorted ascending with nulls last and must be unique within each key.
    """
    lagged = _with_chunked_lag(
        frame, keys, order, chunks, values, asc_nulls_last, desc_nulls_first
    )
    return lagged.withColumnRenamed("_neighbour", "previous")


def with_next(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunks: Sequence[Column],
    values: Sequence[str],
) -> DataFrame:
    """Add ``next``, a struct of the following row's ``values``. See :func:`with_previous`."""
    lagged = _with_chunked_lag(
        frame, keys, order, chunks, values, desc_nulls_first, asc_nulls_last
    )
    return lagged.withColumnRenamed("_neighbour", "next")


def _with_chunked_lag(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunks: Sequence[Column],
    values: Sequence[str],
    forward_sort: _SortDirection,
    reverse_sort: _SortDirection,
) -> DataFrame:
    """Copy each chunk's last row into the next chunk, then apply ``lag`` within each chunk."""
    chunk_cols = {f"_chunk_{index}": column for index, column in enumerate(chunks)}
    chunked = frame.withColumns({**chunk_cols, "_lent": lit(False)})

    boundary_window = key_window(keys).orderBy(*map(forward_sort, chunk_cols))
    next_chunk_cols = {name: lead(name).over(boundary_window) for name in chunk_cols}
    boundary_rows = (
        first_per_key(
            chunked, [*keys, *chunk_cols], [reverse_sort(name) for name in order]
        )
        .withColumns(
            {**next_chunk_cols, "_lent": lead(lit(True)).over(boundary_window)}
        )
        .filter("_lent")
    )

    chunk_window = key_window([*keys, *chunk_cols]).orderBy(*map(forward_sort, order))
    return (
        chunked.unionByName(boundary_rows)
        .withColumn("_neighbour", lag(struct(*values)).over(chunk_window))
        .filter("NOT _lent")
        .drop("_lent", *chunk_cols)
    )


def as_of_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], time_col: str, chunk: Column
) -> DataFrame:
    """Add ``match`` to each left row: the key's latest right row at or before it, as a struct.

    Both sides must have ``keys`` and a non-null ``time_col``, together unique on the right.
    """
    right_struct = struct(*(name for name in right.columns if name not in keys))
    combined = union_all(
        [
            left.withColumn("_is_left", lit(True)),
            project(right, *keys, time_col, match=right_struct, _is_left=lit(False)),
        ]
    ).withColumn("_chunk", chunk)
    last_match = last("match", ignorenulls=True)

    latest_per_chunk = aggregate_by(
        combined, [*keys, "_chunk"], match=max_by("match", f"match.{time_col}")
    )
    prior_chunks_window = (
        key_window(keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = latest_per_chunk.withColumns(
        {"match": last_match.over(prior_chunks_window), "_is_left": lit(False)}
    )

    running_window = (
        key_window([*keys, "_chunk"])
        .orderBy(asc_nulls_first(time_col), "_is_left")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_all([combined, seed_rows])
        .withColumn("match", last_match.over(running_window))
        .filter("_is_left")
        .select(*left.columns, "match")
    )


def collapse_into_intervals(
    frame: DataFrame, keys: Sequence[str], time_col: str, value_col: str, chunk: Column
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value_col`` (null-safe) into one interval.

    Returns the keys, the value, ``started_at``, ``ended_at`` (the next interval's start, null for
    the last) and ``row_count``. ``time_col`` must be non-null and unique within a key.
    """
    intervals = _collapse_within_chunks(
        frame.withColumn("_chunk", chunk), keys, time_col, value_col
    )
    is_boundary = col("_opens_chunk") | isnull("ended_at")

    window = Window.partitionBy(*keys).orderBy("started_at")
    is_continuation = col("_opens_chunk") & equal_null(
        value_col, lag(value_col).over(window)
    )
    numbered = (
        intervals.filter(is_boundary)
        .withColumn("ended_at", coalesce("ended_at", lead("started_at").over(window)))
        .withColumn("_starts_spell", ~is_continuation)
        .withColumn("_spell", count_if("_starts_spell").over(window))
    )
    merged = aggregate_by(
        numbered,
        [*keys, "_spell", value_col],
        started_at=F.min("started_at"),
        ended_at=max_by("ended_at", "started_at"),
        row_count=F.sum("row_count"),
    )
    return (
        intervals.filter(~is_boundary)
        .drop("_opens_chunk")
        .unionByName(merged.drop("_spell"))
    )


def _collapse_within_chunks(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Build intervals per chunk. Those at a chunk boundary may continue in adjacent chunks."""
    chunk_window = Window.partitionBy("_chunk", *keys)
    ordered_window = chunk_window.orderBy(time_col)
    interval_starts = df.withColumns(
        {
            "_place": row_number().over(ordered_window),
            "_past_end": count("*").over(chunk_window) + 1,
            "_repeats": equal_null(value_col, lag(value_col).over(ordered_window)),
        }
    ).filter("_place = 1 OR NOT _repeats")
    return project(
        interval_starts,
        *keys,
        value_col,
        started_at=time_col,
        ended_at=lead(time_col).over(ordered_window),
        row_count=coalesce(lead("_place").over(ordered_window), "_past_end")
        - col("_place"),
        _opens_chunk=col("_place") == 1,
    )
