"""Detect unusually large expenses, such as data entry errors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_list,
    count,
    explode,
    flatten,
    inline,
    month,
    size,
    sort_array,
    struct,
    transform,
    year,
)

from tallyhouse.functions.money import to_units
from tallyhouse.operators.frames import compute_once, project, aggregate_by
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.medians import twice_the_median, doubled_median
from tallyhouse.storage.scratch import materialize_as_table

HISTORY_MONTHS = 12
MIN_HISTORY = 10
DEVIATION_THRESHOLD = 5

# A category with at most this many expenses is processed in a single task.
SHORT_SERIES = 10_000

_SERIES_KEY = ("budget_id", "category_id")
_SERIES_MONTH_KEY = (*_SERIES_KEY, "month")


def unusual_expenses(expenses: DataFrame) -> DataFrame:
    """Return expenses that exceed both twice the median and the median plus five MADs.

    The baseline median and median absolute deviation (MAD) use positive expenses from the same
    budget and category over the preceding twelve months. At least ten such expenses are required.
    """
    positive_expenses = expenses.filter("spend > 0").select(
        *_SERIES_MONTH_KEY, "transaction_id", "date", "spend"
    )
    candidates = materialize_as_table(
        positive_expenses.dropna(subset=list(_SERIES_MONTH_KEY))
    )
    series_sizes = aggregate_by(candidates, _SERIES_KEY, size=count("*"))
    long_series = materialize_as_table(series_sizes.filter(col("size") > SHORT_SERIES))
    with_baseline = _with_baseline_from_lists(
        lookup(candidates, long_series, _SERIES_KEY, "left_anti")
    )
    if not long_series.isEmpty():
        long_series_expenses = lookup(candidates, long_series, _SERIES_KEY, "left_semi")
        with_baseline = with_baseline.unionByName(
            _with_baseline_from_counts(long_series_expenses)
        )

    spend = col("spend")
    median_x2 = col("twice_usual")
    mad_x4 = col("middle")
    exceeds_mad_threshold = 4 * spend > 2 * median_x2 + DEVIATION_THRESHOLD * mad_x4
    return project(
        with_baseline.filter((spend > median_x2) & exceeds_mad_threshold),
        "budget_id",
        "transaction_id",
        "category_id",
        "date",
        spend=to_units(spend),
        history_count="size",
        usual_spend=to_units(median_x2) / 2,
        usual_deviation=to_units(mad_x4) / 4,
    )


def _with_baseline_from_lists(expenses: DataFrame) -> DataFrame:
    """Add baseline statistics in one shuffle, collecting prior months' spend over a window."""
    expense_struct = struct("transaction_id", "date", "spend")
    monthly_expenses = aggregate_by(
        expenses.repartition(*_SERIES_KEY),
        _SERIES_MONTH_KEY,
        own=collect_list(expense_struct),
    )
    month_window = Window.partitionBy(*_SERIES_KEY).orderBy(
        12 * year("month") + month("month")
    )
    prior_spend = collect_list("own.spend").over(
        month_window.rangeBetween(-HISTORY_MONTHS, -1)
    )
    monthly_expenses = monthly_expenses.withColumn("before", prior_spend)
    with_history = compute_once(monthly_expenses, past=sort_array(flatten("before")))
    eligible_months = with_history.withColumn("size", size("past").cast("long")).filter(
        f"size >= {MIN_HISTORY}"
    )
    with_median = compute_once(eligible_months, twice_usual=doubled_median("past"))
    deviations_x2 = transform(
        "past", lambda value: F.abs(2 * value - col("twice_usual"))
    )
    baselines = project(
        compute_once(with_median, gaps=sort_array(deviations_x2)),
        *_SERIES_MONTH_KEY,
        "own",
        "size",
        "twice_usual",
        middle=doubled_median("gaps"),
    )
    return baselines.select("*", inline("own")).drop("own")


def _with_baseline_from_counts(expenses: DataFrame) -> DataFrame:
    """Add baseline statistics for series of any length, distributing value counts across tasks."""
    value_counts = aggregate_by(
        project(expenses, *_SERIES_MONTH_KEY, value="spend"),
        [*_SERIES_MONTH_KEY, "value"],
        times=count("*"),
    )
    following_months = array(
        *(add_months("month", offset + 1) for offset in range(HISTORY_MONTHS))
    )
    series_months = expenses.select(*_SERIES_MONTH_KEY).distinct()
    history = lookup(
        value_counts.withColumn("month", explode(following_months)),
        series_months,
        _SERIES_MONTH_KEY,
    )
    history = materialize_as_table(history)

    medians = twice_the_median(history, _SERIES_MONTH_KEY).filter(
        col("size") >= MIN_HISTORY
    )
    medians = materialize_as_table(
        project(medians, *_SERIES_MONTH_KEY, twice_usual="middle")
    )
    deviation_x2 = F.abs(2 * col("value") - col("twice_usual"))
    deviations = lookup(history, medians, _SERIES_MONTH_KEY).withColumn(
        "value", deviation_x2
    )
    return lookup(
        expenses,
        twice_the_median(deviations, [*_SERIES_MONTH_KEY, "twice_usual"]),
        _SERIES_MONTH_KEY,
    )
