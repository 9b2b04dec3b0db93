"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import desc_nulls_last, row_number, xxhash64

from tallyhouse.functions.columns import ColumnOrName


def key_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys``, treating nulls as equal.

    Spark sorts on an eight-byte prefix of the first column and compares full rows on ties.
    Many keys share that prefix, such as all keys in one budget, so a hash of the key goes first.
    """
    return Window.partitionBy(xxhash64(*keys), *keys)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key in the given sort order.

    Spark applies the limit before and after the shuffle, so each task emits one row per key
    and hot keys cause no skew.
    """
    rank = row_number().over(key_window(keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the latest row for each key, sorting by ``order_by`` descending with nulls last."""
    return first_per_key(df, keys, [desc_nulls_last(column) for column in order_by])
