"""Named queries that run the ML models on the current snapshot of a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import defaults
from tallyhouse.learning import (
    categories,
    descriptors,
    forecast,
    late_invoices,
    profiles,
    temperature,
)
from tallyhouse.reports.bookings import get_expenses
from tallyhouse.silver.snapshot import Snapshot


def learn_transaction_category(
    spark: SparkSession,
    data_dir: str,
    predicted_from: date = defaults.CATEGORIES_PREDICTED_FROM,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Predict transaction categories from ``predicted_from`` onward, training on earlier data."""
    snapshot = Snapshot.open(spark, data_dir, warehouse_dir)
    examples = categories.build_labelled_examples(
        snapshot.live_transactions, snapshot.categories, snapshot.payees
    )
    return categories.predict_categories(examples, predicted_from)


def forecast_monthly_spend(
    spark: SparkSession,
    data_dir: str,
    first_month: date = defaults.SPEND_FORECAST_FROM,
    months: int = 3,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return each budget's forecast and actual spend for each month of the forecast horizon."""
    expenses = get_expenses(Snapshot.open(spark, data_dir, warehouse_dir))
    return forecast.forecast_spend(expenses, first_month.replace(day=1), months)


def predict_late_invoices(
    spark: SparkSession,
    data_dir: str,
    start: date = defaults.INVOICES_SCORED_FROM,
    end: date = defaults.INVOICES_SCORED_THROUGH,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Estimate the probability that each invoice in a period is not paid by its due date."""
    snapshot = Snapshot.open(spark, data_dir, warehouse_dir)
    return late_invoices.score_invoices(
        snapshot.invoices, snapshot.payments, start, end
    )


def cluster_budget_profiles(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 5,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Cluster budgets by their spending distribution over category groups."""
    snapshot = Snapshot.open(spark, data_dir, warehouse_dir)
    shares = profiles.build_spending_profiles(
        get_expenses(snapshot), snapshot.category_groups
    )
    return profiles.cluster_profiles(shares, clusters)


def fit_temperature_cycle(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit each temperature sensor's daily cycle and count outlier readings."""
    snapshot = Snapshot.open(spark, data_dir, warehouse_dir)
    return temperature.fit_daily_cycle(snapshot.sensor_reports())


def resolve_bank_descriptors(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Resolve each raw bank descriptor to a merchant, allowing for truncation and affixes."""
    snapshot = Snapshot.open(spark, data_dir, warehouse_dir)
    return descriptors.resolve(snapshot.live_transactions, snapshot.payees)
