"""Version history and point-in-time reports reconstructed from the append-only bronze layer."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    expr,
    isnull,
    lag,
    lead,
    row_number,
    struct,
)

from tallyhouse.functions.money import to_units, total
from tallyhouse.functions.parsing import start_of_day_stamp
from tallyhouse.maintenance.current_transactions import TRANSACTION_KEY
from tallyhouse.operators.frames import project, aggregate_by, union_all
from tallyhouse.reports.bookings import get_expenses
from tallyhouse.silver.budget import RECORD_KEY
from tallyhouse.silver.snapshot import Snapshot, to_transaction_facts
from tallyhouse.silver.versions import get_current_records
from tallyhouse.sources.bronze import Bronze
from tallyhouse.sources.schemas import RUN_STAMP_COL

_TRACKED_COLUMNS = (
    "transaction_date",
    "amount",
    "account_id",
    "payee_id",
    "category_id",
    "is_deleted",
)


def transaction_versions(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 transaction history with contiguous, non-overlapping validity periods.

    Only a change to the date, amount, account, payee, category or deletion flag creates a version.
    Deduplicating first leaves at most one row per transaction and run for the window to sort.
    """
    facts = to_transaction_facts(
        get_current_records(log, [*RECORD_KEY, RUN_STAMP_COL])
    ).withColumns(
        {"amount": to_units("milliunits"), "is_deleted": expr("is_deleted IS TRUE")}
    )
    version_window = Window.partitionBy("transaction_id", "budget_id").orderBy(
        "ingested_at"
    )
    tracked = struct(*_TRACKED_COLUMNS)
    is_change = ~equal_null(tracked, lag(tracked).over(version_window))
    versions = facts.withColumn("is_change", is_change).filter("is_change")
    periods = versions.select(
        *TRANSACTION_KEY,
        row_number().over(version_window).alias("version"),
        *_TRACKED_COLUMNS,
        col("ingested_at").alias("valid_from"),
        lead("ingested_at").over(version_window).alias("valid_to"),
    )
    return periods.withColumn("is_current", isnull("valid_to"))


def expense_restatements(bronze: Bronze, closed_on: date) -> DataFrame:
    """Return the months before ``closed_on`` whose expenses changed since the start of that day.

    Restatements result from late-arriving or edited transactions and renamed or hidden categories.
    """
    views = {"then": bronze.before(start_of_day_stamp(closed_on)), "now": bronze}
    expenses = union_all(
        project(get_expenses(Snapshot(view)), "budget_id", "month", **{name: "spend"})
        for name, view in views.items()
    )
    monthly_totals = aggregate_by(
        expenses.filter(col("month") < closed_on.replace(day=1)),
        ["budget_id", "month"],
        count_then=count("then"),
        count_now=count("now"),
        spend_then=to_units(total("then")),
        spend_now=to_units(total("now")),
        restated=to_units(total("now") - total("then")),
    )
    return monthly_totals.filter("count_then <> count_now OR restated <> 0")
