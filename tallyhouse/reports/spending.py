"""Spending reports. Each takes a DataFrame from :mod:`tallyhouse.reports.bookings`."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    grouping,
    lag,
    month,
    row_number,
    struct,
    when,
    year,
)

from tallyhouse.functions.clock import is_weekend, month_start
from tallyhouse.functions.money import safe_divide, to_units, total
from tallyhouse.operators.frames import project, aggregate_by
from tallyhouse.operators.series import fill_gaps, running_total
from tallyhouse.storage.scratch import materialize


def monthly_cash_flow(bookings: DataFrame) -> DataFrame:
    """Compute each budget's monthly income, spend, savings rate and prior-year spend.

    Months without bookings are omitted. The savings rate is null unless income is positive.
    """
    is_income = col("is_income")
    spend = col("spend")
    monthly_totals = aggregate_by(
        bookings,
        ["budget_id", "month"],
        income=total(when(is_income, -spend)),
        spend=total(when(~is_income, spend)),
    )
    net = col("income") - spend
    month_index = year("month") * 12 + month("month")
    prior_year_window = (
        Window.partitionBy("budget_id").orderBy(month_index).rangeBetween(-12, -12)
    )
    return project(
        monthly_totals,
        "budget_id",
        "month",
        income=to_units("income"),
        spend=to_units("spend"),
        net=to_units(net),
        savings_rate=when(col("income") > 0, safe_divide(net, "income")),
        spend_year_before=to_units(F.max("spend").over(prior_year_window)),
    )


def spend_rollup(expenses: DataFrame) -> DataFrame:
    """Roll up yearly expenses by category, with group and budget subtotals and a yearly total.

    ``level`` identifies each row's aggregation level. A payee is counted once per budget.
    """
    hierarchy = ["year", "budget_id", "category_group_id", "category_id"]
    by_payee = aggregate_by(
        expenses, [*hierarchy, "payee_id"], expenses=count("*"), spend=F.sum("spend")
    ).withColumn("payee", struct("budget_id", "payee_id"))
    level = (
        when(grouping("budget_id") == 1, "total")
        .when(grouping("category_group_id") == 1, "budget")
        .when(grouping("category_id") == 1, "group")
        .otherwise("category")
    )
    grouping_sets = [hierarchy[:depth] for depth in range(1, len(hierarchy) + 1)]
    totals = by_payee.groupingSets(grouping_sets, *hierarchy).agg(
        level.alias("level"),
        F.sum("expenses").alias("expense_count"),
        to_units(F.sum("spend")).alias("spend"),
        count_distinct("payee").alias("payee_count"),
    )
    return totals.select(
        "year", "level", *hierarchy[1:], "expense_count", "spend", "payee_count"
    )


def top_payees(expenses: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` payees by spend per budget and year, breaking ties by lowest ID.

    Payees without positive spend after refunds are excluded. ``share`` is relative to the total
    for all remaining payees.
    """
    group_keys = ["budget_id", "year"]
    by_payee = aggregate_by(
        expenses,
        [*group_keys, "payee_id", "payee_name"],
        expense_count=count("*"),
        spend=F.sum("spend"),
    )
    by_payee = materialize(by_payee.filter("spend > 0"))
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("spend"), "payee_id")
    ranked_payees = by_payee.withColumn("place", row_number().over(rank_window))
    yearly_totals = aggregate_by(by_payee, group_keys, year_spend=F.sum("spend"))
    return project(
        ranked_payees.filter(col("place") <= top_n).join(yearly_totals, group_keys),
        *group_keys,
        "place",
        "payee_id",
        payee="payee_name",
        expense_count="expense_count",
        spend=to_units("spend"),
        share=safe_divide("spend", "year_spend"),
    )


def daily_spend(expenses: DataFrame, as_of: date) -> DataFrame:
    """Return each budget's gap-filled daily spend from its first expense through ``as_of``.

    Adds month-to-date and trailing 30-day totals, both including the current day.
    """
    daily_totals = aggregate_by(expenses, ["budget_id", "date"], spend=F.sum("spend"))
    gap_filled = fill_gaps(daily_totals, ["budget_id"], "date", "day", as_of)
    total_30_days_ago = lag("ever", 30, 0).over(
        Window.partitionBy("budget_id").orderBy("date")
    )
    return project(
        gap_filled.withColumn("ever", running_total("spend", ["budget_id"], "date")),
        "budget_id",
        "date",
        is_weekend=is_weekend("date"),
        spend=to_units("spend"),
        month_to_date=to_units(
            running_total("spend", ["budget_id", month_start("date")], "date")
        ),
        trailing_30=to_units(col("ever") - total_30_days_ago),
    )
