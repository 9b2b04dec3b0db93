"""Publish a warehouse's standard reports as tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.concurrency import map_concurrently
from tallyhouse.defaults import AS_OF, SPEND_FORECAST_FROM
from tallyhouse.learning.forecast import forecast_spend
from tallyhouse.operators.frames import literal_frame
from tallyhouse.quality.audits import audit_orphan_transactions
from tallyhouse.reports.bookings import get_income_and_expenses
from tallyhouse.reports.planning import envelope_rollover, overruns, plan_versus_actual
from tallyhouse.reports.receivables import build_aging_report
from tallyhouse.reports.sensors import daily_time_weighted_stats
from tallyhouse.reports.spending import monthly_cash_flow
from tallyhouse.reports.timesheets import daily_timesheet
from tallyhouse.silver.snapshot import Snapshot
from tallyhouse.sources.drift import MissingSourceError
from tallyhouse.storage.scratch import materialize_as_table
from tallyhouse.storage.warehouse import Warehouse

# Income and expense columns required by the reports.
_BOOKING_COLUMNS = ("budget_id", "category_id", "month", "spend", "is_income")


def publish_reports(
    spark: SparkSession,
    warehouse_dir: str,
    as_of: date = AS_OF,
    forecast_from: date = SPEND_FORECAST_FROM,
) -> DataFrame:
    """Overwrite the tables under ``reports`` and return a row count and control total for each.

    Reads only from the warehouse, so it requires an incremental refresh, which persists the
    current records there. Uses the most recently loaded plan sheet, even if it failed a data test.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    if not (warehouse.root / "current").exists():
        raise MissingSourceError(
            f"{warehouse_dir} keeps no records; refresh it incrementally"
        )
    snapshot = Snapshot.open(spark, warehouse_dir)
    bookings = materialize_as_table(
        get_income_and_expenses(snapshot).select(*_BOOKING_COLUMNS)
    )
    expenses = bookings.filter("NOT is_income")
    plan = snapshot.plan
    sensor_reports = snapshot.sensor_reports()
    reports = {
        "monthly_cash_flow": ("spend", monthly_cash_flow(bookings)),
        "plan_versus_actual": (
            "planned",
            plan_versus_actual(plan, expenses, as_of.year),
        ),
        "plan_envelope_rollover": (
            "shortfall",
            envelope_rollover(snapshot.plan_sheet, plan, expenses),
        ),
        "stream_plan_overruns": ("overrun", overruns(plan, expenses)),
        "orphan_reference_audit": ("gross_amount", audit_orphan_transactions(snapshot)),
        "receivables_aging": (
            "total_open",
            build_aging_report(snapshot.invoices, snapshot.customers, as_of),
        ),
        "daily_timesheet": ("worked_seconds", daily_timesheet(snapshot.worked_entries)),
        "sensor_daily_time_weighted": (
            "covered_seconds",
            daily_time_weighted_stats(sensor_reports),
        ),
        "forecast_monthly_spend": (
            "actual",
            forecast_spend(expenses, forecast_from, months=3),
        ),
    }

    def publish_report(name: str) -> tuple[str, int, float | None]:
        total_column, report_df = reports[name]
        table = warehouse.published("reports", name)
        table.write(report_df)
        control_total = F.sum(col(total_column).cast("decimal(38,3)")).cast("double")
        return (
            name,
            *table.read(report_df.schema).agg(count("*"), control_total).first(),
        )

    summary = map_concurrently(spark, publish_report, reports)
    return literal_frame(
        spark, summary, "report string, row_count bigint, total double"
    )
