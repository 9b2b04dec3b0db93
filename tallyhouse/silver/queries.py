"""Named queries for the silver tables. Each writes its table and returns the written data.

If ``warehouse_dir`` is omitted, output goes to a new warehouse in the cluster's shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.build import build_table


def silver_budgets(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the typed table of current budget headers."""
    return build_table(spark, data_dir, warehouse_dir, "silver_budgets")


def silver_budget_accounts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the table of current budget accounts, with balances in currency units."""
    return build_table(spark, data_dir, warehouse_dir, "silver_budget_accounts")


def silver_category_groups(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the table of current category groups for each budget."""
    return build_table(spark, data_dir, warehouse_dir, "silver_category_groups")


def silver_categories(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the typed table of current categories, enriched with group names."""
    return build_table(spark, data_dir, warehouse_dir, "silver_categories")


def silver_payees(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the table of current payees for each budget."""
    return build_table(spark, data_dir, warehouse_dir, "silver_payees")


def silver_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the typed table of current transactions, with account, payee and category names."""
    return build_table(spark, data_dir, warehouse_dir, "silver_transactions")


def silver_budget_months(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the typed table of current summaries per budget and month."""
    return build_table(spark, data_dir, warehouse_dir, "silver_budget_months")


def silver_category_months(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the table of current amounts per category and budget month."""
    return build_table(spark, data_dir, warehouse_dir, "silver_category_months")


def silver_budget_targets(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Unpivot the manually maintained plan to one row per planned budget, category and month."""
    return build_table(spark, data_dir, warehouse_dir, "silver_budget_targets")


def silver_ledger_accounts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the typed table for the current chart of accounts."""
    return build_table(spark, data_dir, warehouse_dir, "silver_ledger_accounts")


def silver_ledger_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the typed table of current customers, with flattened email and billing address."""
    return build_table(spark, data_dir, warehouse_dir, "silver_ledger_customers")


def silver_invoices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the typed table of current invoices."""
    return build_table(spark, data_dir, warehouse_dir, "silver_invoices")


def silver_payments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the typed table of current payments."""
    return build_table(spark, data_dir, warehouse_dir, "silver_payments")


def silver_activities(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the table of current time tracking activities, including inactive and archived ones."""
    return build_table(spark, data_dir, warehouse_dir, "silver_activities")


def silver_time_entries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the typed table of current time entries, with durations in minutes."""
    return build_table(spark, data_dir, warehouse_dir, "silver_time_entries")


def silver_sensor_states(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the deduplicated sensor report table, with domain, friendly name and numeric state."""
    return build_table(spark, data_dir, warehouse_dir, "silver_sensor_states")
