"""The bronze layer: fifteen append-only logs of record versions."""

import logging
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from tallyhouse.concurrency import map_concurrently
from tallyhouse.functions.json_text import read_json
from tallyhouse.functions.parsing import run_stamp_to_month
from tallyhouse.operators.frames import literal_frame, project, union_all
from tallyhouse.sources import schemas
from tallyhouse.sources.data_folder import LANDED_LOG_SCHEMAS, DataFolder
from tallyhouse.sources.documents import BronzeRows, activity_rows, time_documents
from tallyhouse.sources.drift import (
    FILE_LISTING_SCHEMA,
    MissingSourceError,
    list_files,
    read_files,
)
from tallyhouse.sources.schemas import POSITION_COL, RUN_STAMP_COL, BronzeTable
from tallyhouse.storage.files import CODEC
from tallyhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

INGEST_MONTH_COL = "ingest_month"

# Maps each table to its history log in the data folder. Activities have no history log.
_HISTORY_LOGS = {
    schemas.BUDGETS: "budget_headers",
    schemas.BUDGET_ACCOUNTS: "budget_accounts",
    schemas.CATEGORY_GROUPS: "budget_groups",
    schemas.CATEGORIES: "budget_categories",
    schemas.PAYEES: "budget_payees",
    schemas.TRANSACTIONS: "budget_transactions",
    schemas.MONTHS: "budget_months",
    schemas.CATEGORY_MONTHS: "budget_months",
    **dict.fromkeys(schemas.LEDGER_TABLES, "ledger_records"),
    schemas.TIME_ENTRIES: "time_entries",
    schemas.SENSOR_STATES: "sensor_states",
}


def append(warehouse: Warehouse, batch: BronzeRows, regroup: bool = False) -> None:
    """Append rows to their bronze tables, partitioned by ingest month. Empty inputs are skipped.

    ``regroup`` rebalances the rows first to get well-sized files when a batch spans many months.
    """

    def append_table(table: BronzeTable) -> None:
        if batch[table].isEmpty():
            return
        df = batch[table].withColumn(
            INGEST_MONTH_COL, run_stamp_to_month(RUN_STAMP_COL)
        )
        if regroup:
            df = df.hint("rebalance", INGEST_MONTH_COL)
        folder = warehouse.bronze(table.source, table.entity)
        df.write.parquet(
            folder.path, mode="append", partitionBy=INGEST_MONTH_COL, compression=CODEC
        )

    map_concurrently(warehouse.spark, append_table, batch)


def read_landed_rows(
    warehouse: Warehouse, table: BronzeTable, cutoff: str | None = None
) -> DataFrame:
    """Read a table's rows from this warehouse, optionally only from runs before ``cutoff``."""
    folder = warehouse.bronze(table.source, table.entity)
    if not folder.has_data():
        return literal_frame(warehouse.spark, [], table.stored.toDDL())
    df = folder.read(table.stored)
    if cutoff is not None:
        cutoff_month = date.fromisoformat(cutoff[:8]).replace(day=1)
        df = df.filter(
            (col(INGEST_MONTH_COL) <= cutoff_month) & (col(RUN_STAMP_COL) < cutoff)
        )
    return df.drop(INGEST_MONTH_COL)


def ledger_table_rows(records_df: DataFrame, table: BronzeTable) -> DataFrame:
    """Extract one entity's rows from a log of raw objects (``entity``, ``id``, ``payload``)."""
    parsed_df = project(
        records_df.filter(col("entity") == table.entity),
        RUN_STAMP_COL,
        Id="id",
        _payload="payload",
        members=read_json("payload", table.members),
    )
    payload_cols = (f"members.{name}" for name in table.members.names if name != "Id")
    return parsed_df.select("Id", *payload_cols, "_payload", RUN_STAMP_COL)


@dataclass(frozen=True)
class Bronze:
    """Reads each table as the union of its history in the data folder and rows ingested since.

    The history is read in place and never copied. Ingested rows come from ``warehouse``, and
    from the data folder if it has also been used as a warehouse.
    """

    data: DataFolder
    warehouse: Warehouse
    cutoff: str | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
    ) -> "Bronze":
        """Open the bronze layer for a data folder. ``warehouse_dir`` defaults to ``data_dir``."""
        return cls(
            DataFolder(spark, data_dir),
            Warehouse.open(spark, warehouse_dir or data_dir),
        )

    def before(self, run_stamp: str) -> "Bronze":
        """Return a point-in-time view of the bronze layer just before ``run_stamp``."""
        return replace(self, cutoff=run_stamp)

    def read(self, table: BronzeTable) -> DataFrame:
        """Read all versions in a table. Raises :class:`MissingSourceError` if it has no files."""
        ingested_dfs = self._landed(table)
        if table == schemas.ACTIVITIES and ingested_dfs:
            # Activity history comes only from the captured responses, which are already ingested.
            return self._cut_off(ingested_dfs)
        return self._combine(lambda: self._history(table), ingested_dfs)

    def log(self, name: str) -> DataFrame:
        """Read a log from the data folder, unioned with the matching records ingested since."""
        ingested_dfs = [
            _as_log_rows(df, table)
            for table, log_name in _HISTORY_LOGS.items()
            if log_name == name and table != schemas.CATEGORY_MONTHS
            for df in self._landed(table)
        ]
        return self._combine(lambda: self.data.log(name), ingested_dfs)

    def plan_sheet(self) -> DataFrame:
        """Read the latest plan loaded into the warehouse, falling back to the data folder."""
        seed_table = self.warehouse.published("seeds", "budget_plan")
        return (
            seed_table.read() if seed_table.folder.exists() else self.data.plan_sheet()
        )

    def files(self, table: BronzeTable) -> DataFrame:
        """List a table's files. ``is_history`` distinguishes historical from ingested files."""
        spark = self.data.spark
        folders = (wh.bronze(table.source, table.entity) for wh in self._holders(table))
        listings = [(list_files(spark, folder.path), False) for folder in folders]
        if table in _HISTORY_LOGS:
            with suppress(MissingSourceError):
                listings.append((self.data.files(_HISTORY_LOGS[table]), True))
        listings.append((literal_frame(spark, [], FILE_LISTING_SCHEMA), False))
        return union_all(
            df.withColumn("is_history", lit(flag)) for df, flag in listings
        )

    def read_files(self, table: BronzeTable, files_df: DataFrame) -> DataFrame:
        """Read the record versions in a subset of a table's :meth:`files`."""
        dfs = [read_files(files_df.filter("NOT is_history"), table.stored)]
        if table in _HISTORY_LOGS:
            log = read_files(
                files_df.filter("is_history"), LANDED_LOG_SCHEMAS[_HISTORY_LOGS[table]]
            )
            dfs.append(_as_table_rows(log, table))
        return self._cut_off(dfs)

    def _holders(self, table: BronzeTable) -> list[Warehouse]:
        warehouses = {self.warehouse, Warehouse.open(self.data.spark, self.data.path)}
        return [
            wh for wh in warehouses if wh.bronze(table.source, table.entity).has_data()
        ]

    def _landed(self, table: BronzeTable) -> list[DataFrame]:
        return [
            read_landed_rows(warehouse, table, self.cutoff)
            for warehouse in self._holders(table)
        ]

    def _combine(
        self, read_history: Callable[[], DataFrame], ingested_dfs: list[DataFrame]
    ) -> DataFrame:
        try:
            return self._cut_off([read_history(), *ingested_dfs])
        except MissingSourceError as exc:
            if not ingested_dfs:
                raise
            logger.info("%s; reading only what has been landed", exc)
            return self._cut_off(ingested_dfs)

    def _cut_off(self, dfs: list[DataFrame]) -> DataFrame:
        df = union_all(dfs)
        return (
            df if self.cutoff is None else df.filter(col(RUN_STAMP_COL) < self.cutoff)
        )

    def _history(self, table: BronzeTable) -> DataFrame:
        if table == schemas.ACTIVITIES:
            responses_df = self.data.responses().filter("endpoint = 'activities'")
            return activity_rows(time_documents(responses_df))
        return _as_table_rows(self.data.log(_HISTORY_LOGS[table]), table)


def _as_table_rows(log: DataFrame, table: BronzeTable) -> DataFrame:
    if table in schemas.LEDGER_TABLES:
        return ledger_table_rows(log, table)
    if table == schemas.CATEGORY_MONTHS:
        return _explode_month_categories(log)
    return log.drop(*table.split_off)


def _as_log_rows(df: DataFrame, table: BronzeTable) -> DataFrame:
    if table in schemas.LEDGER_TABLES:
        return project(
            df, RUN_STAMP_COL, id="Id", entity=lit(table.entity), payload="_payload"
        )
    return df


def _explode_month_categories(months_df: DataFrame) -> DataFrame:
    exploded_df = months_df.select(
        "*", posexplode("categories").alias(POSITION_COL, "category")
    )
    categories_df = exploded_df.select(
        "category.*", "month", "_budget_id", RUN_STAMP_COL, POSITION_COL
    )
    return categories_df.withColumnRenamed("month", "_month")
