"""Compare the manually maintained plan with actual spend."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    isnull,
    lag,
    least,
    lit,
    when,
    zeroifnull,
)

from tallyhouse.functions.money import to_units, total
from tallyhouse.operators.frames import project, aggregate_by, union_all
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.series import running_total
from tallyhouse.sources.plan_sheet import PLAN_IDS, get_month_columns

_PLAN_CELL_KEY = (*PLAN_IDS, "month")


def plan_versus_actual(plan: DataFrame, expenses: DataFrame, year: int) -> DataFrame:
    """Compare planned and actual spend for each budget, category and month of ``year`` with either.

    Variance is planned minus actual spend, reported both monthly and year to date.
    """
    combined = union_all([plan, expenses.select(*_PLAN_CELL_KEY, "spend")]).filter(
        F.year("month") == year
    )
    monthly_totals = aggregate_by(
        combined, _PLAN_CELL_KEY, planned=F.sum("planned"), actual=total("spend")
    )
    variance = zeroifnull("planned") - col("actual")
    status = (
        when(isnull("planned"), "unplanned")
        .when(col("actual") > col("planned"), "over")
        .otherwise("within")
    )
    return project(
        monthly_totals,
        *_PLAN_CELL_KEY,
        planned=to_units("planned"),
        actual=to_units("actual"),
        variance=to_units(variance),
        ytd_variance=to_units(running_total(variance, PLAN_IDS, "month")),
        status=status,
    )


def overruns(plan: DataFrame, expenses: DataFrame) -> DataFrame:
    """Return each budget, category and month where spend exceeds the planned amount."""
    monthly_spend = aggregate_by(
        expenses, _PLAN_CELL_KEY, spend=F.sum("spend"), expense_count=count("*")
    )
    return find_plan_overruns(plan, monthly_spend).select(
        *_PLAN_CELL_KEY, "planned", "spend", "expense_count", "overrun"
    )


def find_plan_overruns(plan: DataFrame, monthly_spend: DataFrame) -> DataFrame:
    """Return rows where ``spend`` exceeds ``planned``, with the ``overrun``, in currency units."""
    spend, planned = col("spend"), col("planned")
    amounts = {"planned": planned, "spend": spend, "overrun": spend - planned}
    over_plan = lookup(monthly_spend, plan, _PLAN_CELL_KEY).filter(spend > planned)
    return over_plan.withColumns(
        {name: to_units(amount) for name, amount in amounts.items()}
    )


def envelope_rollover(
    sheet: DataFrame, plan: DataFrame, expenses: DataFrame
) -> DataFrame:
    """Carry forward each planned category's unspent balance across the plan sheet's months.

    Overspending resets the balance to zero; the ``shortfall`` is reported but not carried forward.
    No recursion is needed: the balance is the running total of planned minus spend, less the lower
    of its running minimum and 0, so two window functions can compute it.
    """
    month_spine = project(
        sheet.dropna(subset=list(PLAN_IDS)),
        *PLAN_IDS,
        month=explode(lit(get_month_columns(sheet)).cast("array<date>")),
        in_sheet=lit(True),
    )
    monthly_totals = aggregate_by(
        union_all([month_spine, plan, expenses.select(*_PLAN_CELL_KEY, "spend")]),
        _PLAN_CELL_KEY,
        planned=total("planned"),
        spend=total("spend"),
        in_sheet=bool_or("in_sheet"),
    ).filter("in_sheet")

    month_window = Window.partitionBy(*PLAN_IDS).orderBy("month")
    unspent = col("planned") - col("spend")
    running_min = least(F.min("running").over(month_window), lit(0))
    envelopes = (
        monthly_totals.withColumn("running", running_total(unspent, PLAN_IDS, "month"))
        .withColumn("carried_out", col("running") - running_min)
        .withColumn("carried_in", lag("carried_out", default=0).over(month_window))
        .withColumn("shortfall", col("carried_out") - (col("carried_in") + unspent))
    )
    amount_columns = ("planned", "spend", "carried_in", "carried_out", "shortfall")
    return project(
        envelopes, *_PLAN_CELL_KEY, **{name: to_units(name) for name in amount_columns}
    )
