"""Hash keys and intermediate tables for corpus processing jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, md5, struct, unhex

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.operators.frames import project
from tallyhouse.storage.scratch import new_scratch_dir

_LOW_RESOURCE_CONF = {
    # Without this, shuffle files from every step accumulate until garbage collection runs.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: several copies of each are held off-heap and in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def digest(value: ColumnOrName) -> Column:
    """Return the 16-byte MD5 digest of a string or binary column, as a compact shuffle key."""
    return unhex(md5(value))


def text_key() -> Column:
    """Return a hash key for ``text``, treating null as an empty string."""
    return digest(coalesce("text", lit("")))


def document_key() -> Column:
    """Return a hash key shared only by duplicate rows, even if ``doc_id`` is null or not unique."""
    return digest(
        concat_ws(":", coalesce(col("doc_id").cast("string"), lit("")), "text")
    )


def wrap_rows_in_struct(documents: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Nest each row in a ``row`` struct so ``columns`` can be added without name collisions."""
    return project(documents, row=struct("*"), **columns)


@contextmanager
def frugal_settings(spark: SparkSession) -> Iterator[None]:
    """Apply settings that reduce disk and memory use, restoring the session config on exit."""
    original_conf = {key: spark.conf.get(key) for key in _LOW_RESOURCE_CONF}
    try:
        for key, value in _LOW_RESOURCE_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def stored(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet in shared scratch storage so it survives executor loss."""
    scratch_dir = new_scratch_dir(df.sparkSession, "corpus")
    with frugal_settings(df.sparkSession):
        df.write.parquet(scratch_dir.path, compression="zstd")
    return scratch_dir.read(df.schema)
