"""Time series operators: gap filling, running totals and splitting intervals at midnight."""

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tallyhouse.functions.clock import floor_div
from tallyhouse.functions.columns import ColumnOrName


def fill_gaps(
    totals: DataFrame,
    keys: Sequence[str],
    period_col: str,
    unit: Literal["day", "month"],
    end_date: date,
) -> DataFrame:
    """Fill in each key's missing periods, from its first through the one containing ``end_date``.

    ``totals`` has one row per key and period, with months represented by their first day. Its other
    columns are measures, set to 0 in the added rows. Rows with later or null periods are dropped.
    Each row generates the missing periods that follow it, which avoids a join to a date spine.
    """
    measures = [name for name in totals.columns if name not in (*keys, period_col)]
    step = expr(f"INTERVAL 1 {unit}")
    next_period = lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    filled = (
        totals.filter(col(period_col) <= end_date)
        .withColumn("_gap_end", coalesce(next_period - step, lit(end_date)))
        .withColumn("_period", explode(sequence(period_col, "_gap_end", step)))
    )
    is_gap = col("_period") > col(period_col)
    return filled.select(
        *keys,
        col("_period").alias(period_col),
        *(when(is_gap, 0).otherwise(col(name)).alias(name) for name in measures),
    )


def running_total(
    value_col: ColumnOrName, keys: Sequence[ColumnOrName], period_col: str
) -> Column:
    """Return the cumulative sum of ``value_col`` over rows pre-aggregated by key and period.

    Window size is then bounded by the number of periods, regardless of the number of facts.
    """
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(running_window)


def split_at_midnight(
    intervals: DataFrame, start_col: str, end_col: str, ticks_per_day: int
) -> DataFrame:
    """Split each interval into one row per day that it covers, adding a ``day`` column.

    ``start_col`` and ``end_col`` hold ticks since the Unix epoch, and the end is exclusive.
    Empty, reversed and open-ended intervals are dropped.
    """
    days = sequence(
        floor_div(start_col, ticks_per_day), floor_div(col(end_col) - 1, ticks_per_day)
    )
    day_start = col("day") * ticks_per_day
    return (
        intervals.filter(col(end_col) > col(start_col))
        .withColumn("day", explode(days))
        .withColumns(
            {
                start_col: greatest(start_col, day_start),
                end_col: least(end_col, day_start + ticks_per_day),
                "day": date_from_unix_date("day"),
            }
        )
    )
