"""A partitioned Parquet table that supports batched upserts and deletes by key.

Suited to daily or monthly aggregates, where a batch affects few partitions. For keys spread
across the whole table, see :mod:`~tallyhouse.maintenance.appended_table`.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from tallyhouse.operators.frames import literal_frame
from tallyhouse.operators.joins import null_safe_semi_join, null_safe_join
from tallyhouse.storage.files import Location

# Change type: 1 upserts a row, -1 deletes (retracts) a stored row.
SIGN_COL = "_sign"


def as_upserts(df: DataFrame) -> DataFrame:
    """Mark rows as upserts, which replace any stored row with the same key."""
    return df.withColumn(SIGN_COL, lit(1))


def as_deletes(df: DataFrame) -> DataFrame:
    """Mark stored rows as deletes."""
    return df.withColumn(SIGN_COL, lit(-1))


@dataclass(frozen=True)
class KeyedTable:
    """One row per key in ``folder/rows``, partitioned by a non-null date or numeric column.

    Updates use dynamic partition overwrite to rewrite only the affected partitions.
    Moving a row to another partition therefore requires both a delete and an upsert.
    """

    folder: Location
    schema: str
    keys: Sequence[str]
    partition: str

    @property
    def rows(self) -> Location:
        """The location of the table data, readable as plain Parquet."""
        return self.folder / "rows"

    @property
    def columns(self) -> list[str]:
        """The column names in the schema."""
        return StructType.fromDDL(self.schema).names

    def is_stored(self) -> bool:
        """Return whether the table's initial write has completed."""
        return self._created.exists()

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has not been written yet."""
        if not self.is_stored():
            return literal_frame(self.folder.spark, [], self.schema)
        return self.rows.read(self.schema)

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values in ``df``."""
        return [value for (value,) in df.select(self.partition).distinct().collect()]

    def rows_with_keys_of(self, other: DataFrame) -> DataFrame:
        """Return stored rows whose key is in ``other``, which must include each key's partition."""
        candidates = self._within(self.read(), self.partitions_of(other))
        return null_safe_semi_join(candidates, other, self.keys)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, "static")
        self._created.touch()

    def replace_partitions(self, df: DataFrame, partitions: list) -> None:
        """Overwrite only the given partitions with the matching rows of ``df``."""
        if not partitions:
            return
        written = self._write(self._within(df, partitions), "dynamic")
        # Dynamic overwrite skips partitions with no output rows, so clear those explicitly.
        for value in set(partitions) - written:
            empty_df = literal_frame(self.folder.spark, [], self.schema).drop(
                self.partition
            )
            (self.rows / f"{self.partition}={value}").replace(empty_df)

    def update(self, changes: DataFrame, batch: int | str | None = None) -> DataFrame:
        """Apply signed ``changes`` and return them for downstream tables.

        Changes are usually derived from the stored rows, so recomputing them after a partial write
        would give a different result. They are therefore staged first under their ``batch`` ID.
        A retry of the same batch uses the staged changes without evaluating ``changes``, so each
        batch takes effect exactly once. The batch ID can be omitted if the changes are safe to
        recompute. The returned DataFrame is valid until the next update.
        """
        batch_id = uuid.uuid4().hex if batch is None else batch
        if not self.is_stored():
            (self.folder / f"_first_batch_{batch_id}").touch()
            self.overwrite(changes.drop(SIGN_COL))
        if (self.folder / f"_first_batch_{batch_id}").exists():
            # The first batch's changes equal the table contents, so they need no staging.
            return as_upserts(self.read())

        staging_dir = self.folder / "last_changes"
        if not (staging_dir / f"_batch_{batch_id}").exists():
            staging_dir.replace(changes)
            (staging_dir / f"_batch_{batch_id}").touch()
        changes = staging_dir.read(changes.schema)

        unchanged = null_safe_join(
            self.read(), changes.select(*self.keys), self.keys, "left_anti"
        )
        upserts = changes.filter(col(SIGN_COL) > 0).drop(SIGN_COL)
        self.replace_partitions(
            unchanged.unionByName(upserts), self.partitions_of(changes)
        )
        return changes

    @property
    def _created(self) -> Location:
        return self.folder / "_created"

    def _within(self, df: DataFrame, partitions: list) -> DataFrame:
        return df.filter(col(self.partition).isin(partitions))

    def _write(self, df: DataFrame, overwrite_mode: str) -> set:
        """Write ``df``, rebalanced to control file sizes, and return the partitions written."""
        observation = Observation()
        partitions = collect_set(self.partition).alias("partitions")
        observed = df.hint("rebalance", self.partition).observe(observation, partitions)
        writer = observed.write.partitionBy(self.partition)
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(
            self.rows.path, "overwrite"
        )
        return set(observation.get["partitions"])
