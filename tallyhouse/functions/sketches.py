"""Approximate distinct counts in constant memory."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, xxhash64

from tallyhouse.functions.columns import ColumnOrName

# 2^14 registers, for a standard error of 0.8%.
_PRECISION = 14


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate into a mergeable HyperLogLog sketch. Nulls and empty strings count as values."""
    return hll_sketch_agg(xxhash64(value), _PRECISION)
