"""General-purpose helpers for building and transforming DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    inline,
    lit,
    md5,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import ColumnOrName


def project(df: DataFrame, /, *kept: str, **named: ColumnOrName) -> DataFrame:
    """Select the ``kept`` columns, followed by each ``named`` expression aliased to its keyword."""
    return df.select(*kept, *named.values()).toDF(*kept, *named)


def aggregate_by(
    df: DataFrame, keys: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Group by ``keys`` and compute the aggregates, each aliased to its keyword."""
    return df.groupBy(*keys).agg(*aggregates.values()).toDF(*keys, *aggregates)


def compute_once(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed JSON, so that each is evaluated once per row.

    With ``withColumn``, Spark inlines the expression into every filter that references the column.
    Generator output cannot be inlined, so the expressions are wrapped in a single-row generator.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(struct_col)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def fingerprint(df: DataFrame) -> str:
    """Return a hash of a DataFrame's schema and rows, independent of row order."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(38,0)")
    digest_input = concat_ws(
        ",", lit(df.schema.simpleString()), F.sum(row_hash).cast("string")
    )
    return df.agg(md5(digest_input)).first()[0]


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as job statuses, without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
