"""The directory layout of a warehouse."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallyhouse.storage.files import Location
from tallyhouse.storage.published import PublishedTable
from tallyhouse.storage.scratch import new_scratch_dir


@dataclass(frozen=True)
class Warehouse:
    """The root directory for all job output. Each table supports only one writer at a time."""

    root: Location

    @classmethod
    def open(cls, spark: SparkSession, path: str | None = None) -> "Warehouse":
        """Open the warehouse at ``path``, or an empty one in a new scratch directory if omitted."""
        return cls(
            new_scratch_dir(spark, "warehouse")
            if path is None
            else Location(spark, path)
        )

    @property
    def spark(self) -> SparkSession:
        """The session that reads and writes this warehouse."""
        return self.root.spark

    def bronze(self, source: str, entity: str) -> Location:
        """Return the location of an entity's append-only bronze table."""
        return self.root / "bronze" / source / entity

    def table(self, layer: str, name: str) -> Location:
        """Return the location of a derived table."""
        return self.root / layer / name

    def published(
        self, layer: str, name: str, dated_by: str | None = None
    ) -> PublishedTable:
        """Return a derived table that is fully overwritten on each write."""
        staging = self.root / "staging" / layer / name
        return PublishedTable(self.table(layer, name), staging, dated_by)

    def state(self, source: str) -> Location:
        """Return the location where a source's ingestion state is persisted between runs."""
        return self.root / "state" / source
