"""Read a bronze table incrementally by file, picking up late data without rereading old rows."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.sources.bronze import Bronze
from tallyhouse.sources.schemas import BronzeTable
from tallyhouse.storage.files import Location
from tallyhouse.storage.scratch import materialize


@dataclass(frozen=True)
class IncrementalFileSource:
    """Reads a table incrementally for one consumer, checkpointing processed files in ``taken``."""

    bronze: Bronze
    table: BronzeTable
    taken: Location

    def peek(self) -> DataFrame | None:
        """Return the rows of new or modified files, if any, without updating the checkpoint."""
        return self._rows(self._untaken_files())

    @contextmanager
    def take(self) -> Iterator[DataFrame | None]:
        """Yield the same rows as :meth:`peek`, and checkpoint the files if the block succeeds."""
        files_df = self._untaken_files()
        yield (batch_df := self._rows(files_df))
        if batch_df is not None:
            files_df.hint("rebalance").write.parquet(self.taken.path, "append")

    def _untaken_files(self) -> DataFrame:
        files_df = self.bronze.files(self.table)
        if self.taken.has_data():
            files_df = files_df.join(
                self.taken.read(files_df.schema), files_df.columns, "left_anti"
            )
        return materialize(files_df)

    def _rows(self, files_df: DataFrame) -> DataFrame | None:
        if not self.taken.has_data():
            return self.bronze.read(self.table)
        return (
            None if files_df.isEmpty() else self.bronze.read_files(self.table, files_df)
        )
