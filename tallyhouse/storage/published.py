"""Full-refresh tables that keep their previous data if a write fails."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, collect_set, count, lit
from pyspark.sql.types import StructType, TimestampType

from tallyhouse.functions.clock import month_start, to_utc_date
from tallyhouse.operators.frames import literal_frame
from tallyhouse.storage.files import CODEC, Location

# Partition column of monthly partitioned tables, which readers can use for partition pruning.
MONTH_COL = "month"

_LABEL_PREFIX = "_label-"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PublishedTable:
    """A plain Parquet table in ``folder``, partitioned by the UTC month of ``dated_by`` if given.

    Existing data is overwritten only once the new data is fully written to ``staging``. If the copy
    from staging is interrupted, the next read or write completes it. Rows are not shuffled for the
    write: each task writes one file for each month in its data.
    """

    folder: Location
    staging: Location
    dated_by: str | None = None

    def write(self, rows: DataFrame, **aggregates: Column) -> dict[str, Any]:
        """Overwrite the table and return the observed ``row_count`` and other aggregates."""
        self._finish_publishing()
        observation = Observation()
        exprs = (expr.alias(name) for name, expr in aggregates.items())
        df = self._laid_out(rows).observe(
            observation, count("*").alias("row_count"), *exprs
        )
        if self.folder.has_data():
            self._store(df, self.staging)
            (self.staging / "_complete").touch()
            self._finish_publishing()
        else:
            self._store(df, self.folder)
        return observation.get

    def update(self, rows: DataFrame, **aggregates: Column) -> dict[str, Any]:
        """Like :meth:`write`, but skip ``staging`` if the table already has month partitions.

        Dynamic partition overwrite commits only after all partitions are written, so ``rows`` may
        be read from the table, and a failed job leaves it unchanged. An interrupted commit is not
        recovered: the table is left without a label and must be rebuilt from its sources.
        """
        self._finish_publishing()
        months = {
            name
            for name in self.folder.child_names()
            if name.startswith(f"{MONTH_COL}=")
        }
        if self.dated_by is None or not months:
            return self.write(rows, **aggregates)
        self.set_label("")
        observation = Observation()
        month = coalesce(col(MONTH_COL).cast("string"), lit(_NULL_PARTITION))
        metric_cols = {
            "row_count": count("*"),
            "_months": collect_set(month),
            **aggregates,
        }
        exprs = (expr.alias(name) for name, expr in metric_cols.items())
        writer = (
            self._laid_out(rows)
            .observe(observation, *exprs)
            .write.partitionBy(MONTH_COL)
        )
        writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.folder.path, "overwrite", compression=CODEC)
        metrics = dict(observation.get)
        # Dynamic overwrite skips partitions that receive no rows, so clear those explicitly.
        for name in months - {
            f"{MONTH_COL}={value}" for value in metrics.pop("_months")
        }:
            empty_df = literal_frame(self.folder.spark, [], rows.schema.toDDL())
            (self.folder / name).replace(empty_df)
        return metrics

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table without its partition column. Pass ``schema`` to skip schema inference."""
        self._finish_publishing()
        return self._load(self.folder, schema)

    def label(self) -> str | None:
        """Return the label of the current data, or None if it has none."""
        self._finish_publishing()
        latest_marker = max(self._labels(), default="")
        return latest_marker.removeprefix(_LABEL_PREFIX).partition("_")[2] or None

    def set_label(self, label: str) -> None:
        """Label the current data. The label is cleared when the table is overwritten."""
        (self.folder / f"{_LABEL_PREFIX}{len(self._labels()):09}_{label}").touch()

    def _labels(self) -> list[str]:
        return [
            name for name in self.folder.child_names() if name.startswith(_LABEL_PREFIX)
        ]

    def _finish_publishing(self) -> None:
        if (self.staging / "_complete").exists() and not (
            self.staging / "_published"
        ).exists():
            self._store(self._load(self.staging, None, keep_month=True), self.folder)
            (self.staging / "_published").touch()

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        if self.dated_by is None:
            return rows
        is_timestamp = rows.schema[self.dated_by].dataType == TimestampType()
        month = month_start(
            to_utc_date(self.dated_by) if is_timestamp else self.dated_by
        )
        return rows.withColumn(MONTH_COL, month)

    def _store(self, rows: DataFrame, location: Location) -> None:
        partition_col = self.dated_by and MONTH_COL
        rows.write.parquet(
            location.path, "overwrite", partitionBy=partition_col, compression=CODEC
        )
        if not location.has_data():
            # An empty partitioned write creates no data files, but readers need one for the schema.
            location.replace(literal_frame(location.spark, [], rows.schema.toDDL()))

    def _load(
        self, location: Location, schema: StructType | None, keep_month: bool = False
    ) -> DataFrame:
        df = (
            location.spark.read.parquet(location.path)
            if schema is None
            else location.read(schema)
        )
        if self.dated_by is None:
            return df
        return (
            df.withColumn(MONTH_COL, col(MONTH_COL).cast("date"))
            if keep_month
            else df.drop(MONTH_COL)
        )
