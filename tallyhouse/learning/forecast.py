"""Forecast each budget's monthly spend.

Household spending has a slowly drifting level, plus outlier months with little predictive value.
The forecast is therefore an exponentially weighted mean of the history, with outliers clipped to
Tukey's fences.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    month,
    percentile,
    year,
    zeroifnull,
)

from tallyhouse.functions.money import to_units
from tallyhouse.operators.frames import project, aggregate_by
from tallyhouse.operators.series import fill_gaps
from tallyhouse.storage.scratch import materialize

MIN_HISTORY_MONTHS = 6
HALF_LIFE_MONTHS = 12
IQR_MULTIPLIER = 1.5


def forecast_spend(expenses: DataFrame, first_month: date, months: int) -> DataFrame:
    """Return forecast and actual spend for ``months`` months starting at ``first_month``.

    A budget's history runs from its first expense to the month before ``first_month``, with gaps
    filled with 0. Later data does not affect the forecast. Budgets with too little history are
    omitted.
    """
    monthly = materialize(
        aggregate_by(expenses, ["budget_id", "month"], spend=to_units(F.sum("spend")))
    )
    horizon = array(*(add_months(lit(first_month), step) for step in range(months)))
    forecasts = _estimate_levels(monthly, first_month).withColumn(
        "month", explode(horizon)
    )
    return project(
        forecasts.join(monthly, ["budget_id", "month"], "left"),
        "budget_id",
        "month",
        "history_months",
        actual=zeroifnull("spend"),
        forecast="level",
    )


def _estimate_levels(monthly: DataFrame, first_month: date) -> DataFrame:
    history = fill_gaps(
        monthly, ["budget_id"], "month", "month", first_month - timedelta(days=1)
    )
    quartiles = percentile("spend", [0.25, 0.75]).over(Window.partitionBy("budget_id"))
    q1 = col("quartiles")[0]
    q3 = col("quartiles")[1]
    margin = (q3 - q1) * IQR_MULTIPLIER
    clipped_spend = greatest(q1 - margin, least(q3 + margin, "spend"))

    age_months = (
        (first_month.year - year("month")) * 12 + first_month.month - month("month")
    )
    weight = F.pow(lit(0.5), age_months / HALF_LIFE_MONTHS)
    levels = aggregate_by(
        history.withColumn("quartiles", quartiles),
        ["budget_id"],
        history_months=count("*").cast("int"),
        level=F.sum(clipped_spend * weight) / F.sum(weight),
    )
    return levels.filter(col("history_months") >= MIN_HISTORY_MONTHS)
