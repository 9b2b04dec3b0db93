"""Ingestion jobs exposed as named queries, each returning a report of actual or planned changes.

If ``warehouse_dir`` is omitted, they write to a new warehouse in the cluster's shared directory.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse import defaults
from tallyhouse.ingest import budget, ledger, sensors, time_tracking, validation
from tallyhouse.ingest.job import Ingest, Source
from tallyhouse.ingest.marks import WatermarkStore, parse_captured_watermarks
from tallyhouse.silver.versions import get_current_records
from tallyhouse.sources import bronze, schemas
from tallyhouse.sources.bronze import Bronze
from tallyhouse.sources.data_folder import DataFolder
from tallyhouse.sources.documents import (
    BronzeRows,
    budget_detail_rows,
    budget_documents,
)
from tallyhouse.sources.schemas import RUN_STAMP_COL, BronzeTable
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import Warehouse


def ingest_budgets(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split budget documents into eight bronze tables and maintain a cursor per budget."""
    job = _create_ingest(budget.BUDGET, spark, data_dir, warehouse_dir)
    job.run()
    return budget.build_ingest_report(_landed(job, schemas.BUDGET_TABLES))


def ingest_ledger(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest paginated accounting records and advance each entity's high watermark."""
    job = _create_ingest(ledger.LEDGER, spark, data_dir, warehouse_dir)
    job.run()
    failures = job.finished_runs()
    initial_watermarks = job.marks.as_before(min(failures, default=None), job.responses)
    return ledger.landing_report(
        _landed(job, schemas.LEDGER_TABLES), failures, initial_watermarks
    )


def ingest_sensor_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the history of every labelled sensor entity and maintain a watermark for each."""
    job = _create_ingest(sensors.SENSOR, spark, data_dir, warehouse_dir)
    job.run()
    ingested = bronze.read_landed_rows(job.warehouse, schemas.SENSOR_STATES)
    return sensors.landing_report(
        job.responses, ingested, job.marks.load(job.responses)
    )


def ingest_time_tracking(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest each run's activity lists and full snapshot of time entries."""
    job = _create_ingest(time_tracking.TIME, spark, data_dir, warehouse_dir)
    job.run()
    return time_tracking.landing_report(_landed(job, schemas.TIME_TABLES))


def ingest_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt budget ingestion before it saves cursors, restart it and return control totals.

    This recovery simulation uses a scratch warehouse. Its totals must match an uninterrupted job's.
    """
    interrupted_job = _create_ingest(budget.BUDGET, spark, data_dir, None)
    with interrupted_job.opened(interrupted_job.pending_stamps()[:1]) as first_run:
        interrupted_job.land(first_run)

    restarted_job = _create_ingest(
        budget.BUDGET, spark, data_dir, interrupted_job.warehouse.root.path
    )
    restarted_job.run(runs_per_commit=1)
    change_log = Bronze(DataFolder(spark, data_dir), restarted_job.warehouse).read(
        schemas.TRANSACTIONS
    )
    return budget.transaction_control_totals(change_log)


def validate_responses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Classify captured responses, quarantine failures and report which runs succeeded."""
    quarantine = Warehouse.open(spark, warehouse_dir).table("quarantine", "responses")
    return validation.validate(DataFolder(spark, data_dir).responses(), quarantine)


def budget_delta_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Preview how the captured budget documents would change the ingested transactions."""
    bronze_layer = Bronze.open(spark, data_dir, warehouse_dir)
    pending = budget_detail_rows(
        budget_documents(bronze_layer.data.responses()), schemas.TRANSACTIONS
    )
    return budget.classify_pending_changes(
        bronze_layer.read(schemas.TRANSACTIONS), pending
    )


def load_stored_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the captured watermarks for all sources. A corrupt watermark triggers a full load."""
    return parse_captured_watermarks(DataFolder(spark, data_dir).responses())


def advance_budget_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge cursors from successful budget runs into the stored cursors and report the updates.

    No rows are ingested, so the merged cursors are saved in a scratch warehouse. In a real
    warehouse, cursors must only advance together with the data, as in :func:`ingest_budgets`.
    """
    job = _create_ingest(budget.BUDGET, spark, data_dir, None)
    with job.opened(job.pending_stamps()) as batch:
        cursor_updates = materialize(
            budget.compute_cursor_updates(job.marks.load(job.responses), batch)
        )
    job.marks.save(budget.cursor_updates_to_watermarks(cursor_updates))
    return cursor_updates


def ledger_delta_extract(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    extracted_before: str = defaults.LEDGER_EXTRACTED_BEFORE,
) -> DataFrame:
    """Extract accounting records updated after their entity's watermark and advance the watermarks.

    If the warehouse has no ledger watermarks, they are derived from runs before ``extracted_before``.
    """
    change_log = DataFolder(spark, data_dir).log("ledger_records")
    warehouse = Warehouse.open(spark, warehouse_dir)
    watermarks = WatermarkStore(warehouse, ledger.LEDGER.name).saved()
    if watermarks is None:
        prior_records = ledger.with_update_time(
            change_log.filter(col(RUN_STAMP_COL) < extracted_before)
        )
        watermarks = materialize(ledger.compute_high_watermarks(prior_records))
    return ledger.extract_delta(
        get_current_records(change_log, ["entity", "id"], ["payload"]),
        watermarks,
        warehouse,
    )


def sensor_catch_up_window(
    spark: SparkSession,
    data_dir: str,
    paused_at: str = defaults.SENSORS_PAUSED_AT,
    now: datetime = defaults.SENSORS_RESUME_AT,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return each sensor entity's backfill window and next watermark after an ingestion pause."""
    states = Bronze.open(spark, data_dir, warehouse_dir).read(schemas.SENSOR_STATES)
    return sensors.compute_backfill_windows(states, paused_at, now)


def _create_ingest(
    source: Source, spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Ingest:
    responses = DataFolder(spark, data_dir).responses()
    return Ingest(source, responses, Warehouse.open(spark, warehouse_dir))


def _landed(job: Ingest, tables: Iterable[BronzeTable]) -> BronzeRows:
    return {table: bronze.read_landed_rows(job.warehouse, table) for table in tables}
