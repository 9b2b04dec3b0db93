"""Base class for streaming jobs, covering the file source, checkpoints and triggers."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.session import runs_locally
from tallyhouse.storage.files import Location

# Late rows are never dropped, so state grows with the data and must be kept off-heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On local or mounted storage, the default checkpoint file manager spawns a process per rename.
_MOUNTED_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


class StreamJob(ABC):
    """A streaming job that consumes the files of one of the landed logs.

    Its checkpoints, state and tables are all stored under ``folder`` and must be kept together. A
    new job on the same directory resumes exactly where the previous one stopped.
    """

    log: ClassVar[str]
    schema: ClassVar[StructType]

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    def arrivals(self, input_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the Parquet files under ``input_dir`` as a stream with the declared schema."""
        reader = self.folder.spark.readStream.schema(self.schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(input_dir, recursiveFileLookup=True)

    def start(
        self, stream_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger interval like ``1 minute``, or else ``availableNow``."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        with _use_default_settings(
            stream_df.sparkSession, _get_stream_settings(self.folder)
        ):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=(self.folder / "progress" / name).path
                )
                for name, writer in self._writers(stream_df).items()
            ]

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        queries = self.start(stream_df)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    @abstractmethod
    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""


def _get_stream_settings(folder: Location) -> dict[str, str]:
    settings = _STATE_STORE_SETTINGS | (
        _MOUNTED_FOLDER_SETTINGS if folder.is_mounted() else {}
    )
    if runs_locally(folder.spark):
        # Each partition has its own state store; the default of 200 is too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            folder.spark.sparkContext.defaultParallelism
        )
    return settings


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings the session has not set. Queries copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
