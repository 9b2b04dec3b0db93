"""Named queries for the data tests and audits."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import AS_OF, FRESHNESS_CHECKED_ON
from tallyhouse.operators.frames import literal_frame
from tallyhouse.plans.build import Build, DataTestMode
from tallyhouse.quality import audits, monitoring
from tallyhouse.silver.snapshot import Snapshot
from tallyhouse.sources.bronze import Bronze
from tallyhouse.sources.data_folder import LANDED_LOG_SCHEMAS


def data_test_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build the gold tables and return every data test result. Test failures are non-blocking."""
    build = Build.open(spark, data_dir, warehouse_dir, as_of, DataTestMode.REPORT)
    test_results = (
        (name, test.kind, test.column, failures, failures == 0)
        for name, model_result in build.run_or_raise(["+gold_*"]).items()
        for test, failures in model_result.failures.items()
    )
    schema = (
        "node string, test string, column_name string, failures bigint, passed boolean"
    )
    return literal_frame(spark, test_results, schema)


def unreadable_value_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the values that lenient parsing converts to null, per bronze field."""
    bronze = Bronze.open(spark, data_dir, warehouse_dir)
    return audits.audit_unparseable_values(_read_logs(bronze, audits.TOLERANT_FIELDS))


def orphan_reference_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report transactions and amounts dropped from each budget's marts for null or unknown ids."""
    return audits.audit_orphan_transactions(
        Snapshot.open(spark, data_dir, warehouse_dir)
    )


def category_activity_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile reported category activity with ingested transactions, per budget and month."""
    snapshot = Snapshot.open(spark, data_dir, warehouse_dir)
    return audits.reconcile_category_activity(
        snapshot.category_months, snapshot.live_transactions
    )


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    checked_on: date = FRESHNESS_CHECKED_ON,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Report each bronze log's freshness and longest gap between ingestion runs."""
    bronze = Bronze.open(spark, data_dir, warehouse_dir)
    return monitoring.measure_freshness(
        _read_logs(bronze, LANDED_LOG_SCHEMAS), checked_on
    )


def approx_bronze_key_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct keys per log and ingest month to monitor growth and re-ingestion."""
    bronze = Bronze.open(spark, data_dir, warehouse_dir)
    return monitoring.estimate_key_growth(_read_logs(bronze, monitoring.MONITORED_KEYS))


def _read_logs(bronze: Bronze, names: Iterable[str]) -> dict[str, DataFrame]:
    return {name: bronze.log(name) for name in names}
