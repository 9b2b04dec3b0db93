"""Named queries for the gold tables.

Each query builds its upstream silver tables, writes its gold table, logs any failing data tests
and returns the written table. If ``warehouse_dir`` is omitted, it writes to a new warehouse in
the cluster's shared directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import AS_OF
from tallyhouse.plans.build import build_table


def gold_income(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return one row per income transaction, with budget and payee names."""
    return build_table(spark, data_dir, warehouse_dir, "gold_income")


def gold_expenses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return one row per expense transaction, with dimension names and spend as positive."""
    return build_table(spark, data_dir, warehouse_dir, "gold_expenses")


def gold_net_worth(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return the monthly running balance of every open account through the as-of month."""
    return build_table(spark, data_dir, warehouse_dir, "gold_net_worth", as_of)


def gold_savings_balance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each savings category's monthly balance and its change from the previous row."""
    return build_table(spark, data_dir, warehouse_dir, "gold_savings_balance")


def gold_budget(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return planned amounts per month, with budget, group and category names."""
    return build_table(spark, data_dir, warehouse_dir, "gold_budget")


def gold_plans(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each budget's id, name and range of active months."""
    return build_table(spark, data_dir, warehouse_dir, "gold_plans")


def gold_categories(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the id and current name of each category."""
    return build_table(spark, data_dir, warehouse_dir, "gold_categories")


def gold_category_groups(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the id and current name of each category group."""
    return build_table(spark, data_dir, warehouse_dir, "gold_category_groups")


def gold_payees(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the id and current name of each payee."""
    return build_table(spark, data_dir, warehouse_dir, "gold_payees")
