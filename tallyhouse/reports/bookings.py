"""Income and expense mart rows with their ids and exact milliunit amounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import year, zeroifnull

from tallyhouse.functions.clock import month_start
from tallyhouse.functions.money import to_wide_integer
from tallyhouse.gold.cash_flow import (
    enrich_reportable_transactions,
    is_expense_category,
    is_income_category,
)
from tallyhouse.operators.frames import project
from tallyhouse.silver.snapshot import Snapshot
from tallyhouse.silver.versions import get_version_order


def get_expenses(snapshot: Snapshot) -> DataFrame:
    """Return one row per expense. ``spend`` is negative for refunds and 0 for null amounts."""
    return _get_bookings(snapshot, snapshot.categories.filter(is_expense_category()))


def get_income_and_expenses(snapshot: Snapshot) -> DataFrame:
    """Return income and expense rows, flagged by ``is_income``. Inflows have negative ``spend``."""
    categories = snapshot.categories.filter(
        is_income_category() | is_expense_category()
    )
    return _get_bookings(snapshot, categories).withColumn(
        "is_income", is_income_category()
    )


def _get_bookings(snapshot: Snapshot, categories: DataFrame) -> DataFrame:
    versions = snapshot.transaction_versions
    return project(
        enrich_reportable_transactions(
            versions,
            categories,
            snapshot.budgets,
            snapshot.payees,
            get_version_order(versions),
        ),
        "budget_id",
        "transaction_id",
        "category_id",
        "payee_id",
        "category_group_id",
        "category_name",
        "payee_name",
        date="transaction_date",
        month=month_start("transaction_date"),
        year=year("transaction_date"),
        spend=-to_wide_integer(zeroifnull("milliunits")),
    )
