"""Named query entry points for maintenance jobs and history reports.

If ``warehouse_dir`` is omitted, jobs write to a new warehouse in the cluster's shared directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, lit

from tallyhouse.defaults import ACTIVITY_STORED_BEFORE, BOOKS_CLOSED_ON
from tallyhouse.maintenance import dumps, history
from tallyhouse.maintenance.monthly_activity import MonthlyActivity
from tallyhouse.operators.frames import literal_frame
from tallyhouse.sources.arrivals import IncrementalFileSource
from tallyhouse.sources.bronze import Bronze
from tallyhouse.sources.data_folder import DataFolder
from tallyhouse.sources.schemas import RUN_STAMP_COL, TIME_ENTRIES, TRANSACTIONS
from tallyhouse.storage.warehouse import Warehouse


def refresh_monthly_activity(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    stored_before: str = ACTIVITY_STORED_BEFORE,
) -> DataFrame:
    """Incrementally refresh the monthly account totals and flag the groups that changed.

    Only unprocessed bronze files are read, regardless of their run timestamps. If the table does
    not exist yet, it is first backfilled from runs before ``stored_before``.
    """
    bronze = Bronze(DataFolder(spark, data_dir), Warehouse.open(spark, warehouse_dir))
    folder = bronze.warehouse.table("maintained", "monthly_activity")
    activity = MonthlyActivity(folder)
    with IncrementalFileSource(
        bronze, TRANSACTIONS, folder / "taken"
    ).take() as batch_df:
        if batch_df is None:
            batch_df = literal_frame(spark, [], TRANSACTIONS.stamped.toDDL())
        if not activity.is_stored():
            is_backfill = equal_null(col(RUN_STAMP_COL) < stored_before, lit(True))
            activity.refresh(batch_df.filter(is_backfill))
            batch_df = batch_df.filter(~is_backfill)
        return activity.refresh(batch_df)


def compact_time_entry_bronze(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compact time entry dumps to one row per version, written to a table separate from bronze."""
    bronze = Bronze(DataFolder(spark, data_dir), Warehouse.open(spark, warehouse_dir))
    compacted = dumps.compact_dumps(bronze.read(TIME_ENTRIES))
    table = bronze.warehouse.published("compacted", "time_entries")
    table.write(compacted)
    return table.read(compacted.schema)


def vanished_time_entries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return time entries deleted at the source: absent from the latest dump but kept in silver."""
    return dumps.find_deleted_entries(
        Bronze.open(spark, data_dir, warehouse_dir).read(TIME_ENTRIES)
    )


def transaction_version_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return transaction versions with validity periods (SCD Type 2) for point-in-time lookups."""
    bronze = Bronze.open(spark, data_dir, warehouse_dir)
    return history.transaction_versions(bronze.read(TRANSACTIONS))


def expense_restatements(
    spark: SparkSession,
    data_dir: str,
    closed_on: date = BOOKS_CLOSED_ON,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return closed months whose current expenses differ from those reported at close."""
    return history.expense_restatements(
        Bronze.open(spark, data_dir, warehouse_dir), closed_on
    )
