"""Exact medians of small arrays, and of groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, log2, when

from tallyhouse.operators.frames import project, aggregate_by
from tallyhouse.operators.joins import lookup

# Values are sorted within logarithmic histogram bands that are about 1% wide.
_BANDS_PER_DOUBLING = 64


def doubled_median(sorted_array: str) -> Column:
    """Return the sum of the two middle values of a sorted array, or null if it is empty."""
    lower_index = f"(size({sorted_array}) - 1) div 2"
    upper_index = f"size({sorted_array}) div 2"
    return expr(
        f"get({sorted_array}, int({lower_index})) + get({sorted_array}, int({upper_index}))"
    )


def twice_the_median(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's ``size`` and the sum of its two ``middle`` values, which avoids rounding.

    ``counts`` has non-null ``keys``, a non-negative ``value`` and its frequency in ``times``, and
    is read twice. A histogram locates the bands containing the median, and only those are sorted.
    """
    band = floor(log2(col("value") + 1) * _BANDS_PER_DOUBLING)
    banded = counts.withColumn("band", band)
    group_window = Window.partitionBy(*keys)
    histogram = project(
        aggregate_by(banded, [*keys, "band"], held=F.sum("times")),
        *keys,
        "band",
        "held",
        before=F.sum("held").over(group_window.orderBy("band")) - col("held"),
        size=F.sum("held").over(group_window),
    )
    lower_rank = expr("(size + 1) div 2")
    upper_rank = expr("size div 2 + 1")
    median_bands = histogram.filter(
        (col("before") < upper_rank) & (col("before") + col("held") >= lower_rank)
    )

    band_window = Window.partitionBy(*keys, "band").orderBy("value")
    rank = col("before") + F.sum("times").over(band_window)
    ranked = lookup(banded, median_bands, [*keys, "band"]).withColumn("rank", rank)
    low, high = (
        F.min(when(col("rank") >= target, col("value")))
        for target in (lower_rank, upper_rank)
    )
    return aggregate_by(ranked, [*keys, "size"], middle=low + high)
