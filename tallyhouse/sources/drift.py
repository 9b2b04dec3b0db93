"""Read Parquet files whose columns and physical types differ from batch to batch.

Writers that infer a schema per batch store all-null columns as integers, widen integer columns
with nulls to doubles, and omit columns that no record had. Files are first read in a single scan
with schema merging. If types conflict, the executors read each file's schema from its footer, and
files with the same schema are scanned together. Every scan is conformed to the declared schema.

Files are only ever opened through Spark. The file listing stays in a DataFrame and is processed in
batches of bounded size.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, islice

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    create_map,
    lit,
    map_concat,
    map_filter,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.functions.parsing import read_flag, read_number
from tallyhouse.operators.frames import literal_frame, project, union_all
from tallyhouse.sources.schemas import UNDECLARED_COL
from tallyhouse.storage.scratch import new_scratch_dir

FILES_PER_BATCH = 10_000

# File metadata columns returned by list_files.
FILE_LISTING_SCHEMA = "path string, length bigint, modificationTime timestamp"

_NESTED_TYPES = (StructType, ArrayType, MapType)


class MissingSourceError(FileNotFoundError):
    """Raised when an input has no files. A missing input is never treated as an empty table."""


def read_with_schema_drift(
    spark: SparkSession, directory: str, schema: StructType, pattern: str = "*.parquet"
) -> DataFrame:
    """Recursively read the matching files in a directory and conform them to ``schema``."""
    files_df = list_files(spark, directory, pattern)
    if files_df.isEmpty():
        raise MissingSourceError(f"No files like {pattern} at {directory}")
    return read_files(files_df, schema)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or table as ``schema``, allowing for partitions and schema drift."""
    df = _try_single_scan(spark, [path], schema)
    return (
        read_files(list_files(spark, path), schema, basePath=path) if df is None else df
    )


def list_files(spark: SparkSession, directory: str, pattern: str = "*") -> DataFrame:
    """Recursively list the matching files in a directory as :data:`FILE_LISTING_SCHEMA` rows."""
    df = spark.read.load(
        directory, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return df.select(*StructType.fromDDL(FILE_LISTING_SCHEMA).names)


def read_files(
    files_df: DataFrame,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
    **options: str,
) -> DataFrame:
    """Read the listed files, staging them in a scratch directory if there are multiple batches."""
    spark = files_df.sparkSession
    paths = (
        path for (path,) in files_df.select("path").hint("rebalance").toLocalIterator()
    )
    batches = iter(lambda: list(islice(paths, files_per_batch)), [])
    batch_dfs = (_read_batch(spark, batch, schema, **options) for batch in batches)
    first_dfs = list(islice(batch_dfs, 2))
    if len(first_dfs) < 2:
        return first_dfs[0] if first_dfs else literal_frame(spark, [], schema.toDDL())
    staging_dir = new_scratch_dir(spark, "conformed")
    for batch_df in chain(first_dfs, batch_dfs):
        batch_df.write.parquet(staging_dir.path, "append")
    return staging_dir.read(schema)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast a DataFrame to ``schema``, matching column names case-insensitively.

    Missing columns and values that cannot be cast become null. Extra columns are stored as strings
    in the undeclared fields map if the schema has one, and are dropped otherwise.
    """
    if df.schema == schema:
        return df

    def cast_field(field: StructField | None, target_type: DataType) -> Column:
        if field is None:
            return lit(None).cast(target_type)
        return _cast_value(col(f"`{field.name}`"), field.dataType, target_type)

    fields = {field.name.lower(): field for field in df.schema}
    columns = {
        target.name: cast_field(fields.pop(target.name.lower(), None), target.dataType)
        for target in schema
    }
    if UNDECLARED_COL in columns and fields:
        pairs = (
            (lit(field.name), cast_field(field, StringType()))
            for field in fields.values()
        )
        extras = map_filter(
            create_map(*chain(*pairs)), lambda _, value: value.isNotNull()
        )
        columns[UNDECLARED_COL] = coalesce(
            map_concat(columns[UNDECLARED_COL], extras), extras
        )
    return project(df, **columns)


def _try_single_scan(
    spark: SparkSession, paths: Sequence[str], schema: StructType, **options: str
) -> DataFrame | None:
    """Read all paths in a single scan, or return None if their schemas cannot be merged."""
    try:
        df = spark.read.options(**options).parquet(*paths, mergeSchema=True)
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        return None
    # Spark's reader matches nested fields by name, whereas a cast matches them by position.
    declared_types = {field.name.lower(): field.dataType for field in schema}
    read_schema = StructType()
    for field in df.schema:
        target = declared_types.get(field.name.lower())
        is_nested = isinstance(target, _NESTED_TYPES) and isinstance(
            field.dataType, type(target)
        )
        read_schema.add(field.name, target if is_nested else field.dataType)
    if read_schema != df.schema:
        df = spark.read.options(**options).schema(read_schema).parquet(*paths)
    return conform_to_schema(df, schema)


def _read_batch(
    spark: SparkSession, paths: list[str], schema: StructType, **options: str
) -> DataFrame:
    df = _try_single_scan(spark, paths, schema, **options)
    if df is None:
        groups = _group_files_by_schema(spark, paths)
        df = union_all(
            _try_single_scan(spark, group, schema, **options) for group in groups
        )
    return df


def _group_files_by_schema(spark: SparkSession, paths: list[str]) -> list[list[str]]:
    """Group files by column names and physical types. ``binaryFile`` limits each file to 2 GB."""

    # Defined locally so it is serialized with the job and executors need not import this package.
    def read_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import parquet

        def get_schema_key(footer: bytes) -> str:
            columns = parquet.read_metadata(pa.BufferReader(b"PAR1" + footer)).schema
            return repr(
                sorted((c.path, c.physical_type, str(c.logical_type)) for c in columns)
            )

        for batch in batches:
            schema_keys = pa.array(
                map(get_schema_key, batch["footer"].to_pylist()), pa.string()
            )
            yield pa.record_batch({"path": batch["path"], "layout": schema_keys})

    # A Parquet file ends with the footer, its 4-byte little-endian length, and the magic bytes.
    length_bytes = concat(
        *(substring("content", -5 - offset, 1) for offset in range(4))
    )
    tail_length = conv(F.hex(length_bytes), 16, 10).cast("int") + 8
    files_df = spark.read.load(paths, "binaryFile")
    footers_df = project(
        files_df, "path", footer=substring("content", -tail_length, tail_length)
    )
    keys_df = footers_df.mapInArrow(read_schemas, "path string, layout string")
    return [
        group
        for _, group in keys_df.groupBy("layout").agg(collect_list("path")).collect()
    ]


def _cast_value(value: Column, source_type: DataType, target_type: DataType) -> Column:
    match source_type, target_type:
        case StringType(), IntegralType():
            return bround(value.try_cast("decimal(38,18)")).try_cast(target_type)
        case FractionalType(), IntegralType():
            return bround(value).try_cast(target_type)
        case StringType(), DoubleType():
            return read_number(value)
        case StringType(), BooleanType():
            return read_flag(value)
        case DoubleType() | FloatType(), StringType():
            # An ID that was widened to a double must be formatted as "5", not "5.0".
            as_long = value.try_cast("bigint")
            return when(as_long == value, as_long.cast("string")).otherwise(
                value.cast("string")
            )
        case StructType() | ArrayType() | MapType(), StringType():
            return to_json(value)
        case _:
            return value if source_type == target_type else value.try_cast(target_type)
