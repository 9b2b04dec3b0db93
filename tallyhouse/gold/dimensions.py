"""Reporting dimensions. Hidden and deleted records are kept because facts may reference them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    dayofweek,
    dayofyear,
    last_day,
    lit,
    month,
    quarter,
    weekofyear,
    year,
)

from tallyhouse.functions.clock import is_weekend, month_start
from tallyhouse.gold.cash_flow import REPORTING_START
from tallyhouse.operators.frames import project


def plans(budgets: DataFrame) -> DataFrame:
    """Return each budget and its range of active months.

    A budget is called a plan here to distinguish it from planned amounts.
    """
    return project(
        budgets,
        plan_id="budget_id",
        plan_name="budget_name",
        first_month="first_month",
        last_month="last_month",
    )


def categories(silver_categories: DataFrame) -> DataFrame:
    """Return the id and name of each budget's categories."""
    return silver_categories.select("category_id", "category_name")


def category_groups(silver_groups: DataFrame) -> DataFrame:
    """Return the id and name of each budget's category groups."""
    return silver_groups.select("category_group_id", "category_group_name")


def payees(silver_payees: DataFrame) -> DataFrame:
    """Return the id and name of each budget's payees."""
    return silver_payees.select("payee_id", "payee_name")


def dates(spark: SparkSession, as_of: date) -> DataFrame:
    """Build the date dimension from the reporting start date through the end of the as-of year.

    Weeks are ISO weeks. Days of the week are numbered from Sunday = 0.
    """
    day_count = (date(as_of.year + 1, 1, 1) - REPORTING_START).days
    offsets_df = spark.range(max(day_count, 0), numPartitions=1)
    return project(
        project(offsets_df, date=date_add(lit(REPORTING_START), col("id").cast("int"))),
        "date",
        year=year("date").cast("bigint"),
        month=month("date").cast("bigint"),
        day=dayofmonth("date").cast("bigint"),
        month_name=date_format("date", "MMMM"),
        quarter=quarter("date").cast("bigint"),
        day_of_year=dayofyear("date").cast("bigint"),
        week_of_year=weekofyear("date").cast("bigint"),
        day_of_week_number=dayofweek("date").cast("bigint") - 1,
        day_of_week_name=date_format("date", "EEEE"),
        is_weekend=is_weekend("date"),
        is_last_day_of_month=col("date") == last_day("date"),
        first_day_of_month=month_start("date"),
        last_day_of_month=last_day("date"),
        month_year=date_format("date", "yyyy-MM"),
    )
