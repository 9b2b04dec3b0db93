"""Joins that tolerate skewed keys.

These joins never force a broadcast, because dimensions grow with the data. Spark broadcasts a side
that is small enough, and otherwise splits skewed partitions. It only splits them when no other
operator relies on the join's shuffles, which rules out joins next to an aggregation on the same
keys. Adding a hash of the keys to the join condition gives each join its own shuffles, as well as a
leading sort column that is cheap to compare.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import equal_null, xxhash64

_KEY_HASH_COL = "_key_hash"


def lookup(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a dimension that has few rows per key. Null keys never match."""
    joined = _with_key_hash(facts, keys).join(
        _with_key_hash(dimension, keys), [_KEY_HASH_COL, *keys], how
    )
    return joined.drop(_KEY_HASH_COL)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in (_KEY_HASH_COL, *keys)}
    conditions = [equal_null(key, alias) for key, alias in right_aliases.items()]
    renamed_right = _with_key_hash(right, keys).withColumnsRenamed(right_aliases)
    return (
        _with_key_hash(left, keys)
        .join(renamed_right, conditions, how)
        .drop(_KEY_HASH_COL, *right_aliases.values())
    )


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``, using null-safe equality.

    Spark cannot split skewed partitions on the right of a semi join, so it is deduplicated first.
    """
    return null_safe_join(left, right.select(*keys).distinct(), keys, "left_semi")


def _with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumn(_KEY_HASH_COL, xxhash64(*keys))
