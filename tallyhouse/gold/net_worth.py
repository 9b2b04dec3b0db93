"""Net worth mart: the monthly running balance of every open account."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    sequence,
    when,
)

from tallyhouse.functions.clock import month_start
from tallyhouse.functions.money import exact_sum, to_milliunits, to_units
from tallyhouse.operators.frames import project, aggregate_by
from tallyhouse.operators.grouping import Grouping
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.latest import key_window
from tallyhouse.operators.series import fill_gaps, running_total
from tallyhouse.session import shuffle_partitions
from tallyhouse.storage.scratch import materialize

_SERIES_KEYS = ("account", "account_type", "account_note", "budget")
_NAME_KEYS = ("account", "budget")
_ACCOUNT_KEYS = ("budget_id", "account_id")


def net_worth(
    transactions: DataFrame, accounts: DataFrame, budgets: DataFrame, as_of: date
) -> DataFrame:
    """Return a row per open account and month, from its first transaction through the as-of month.

    Like its downstream dashboards, the mart identifies accounts by name. A *series* is keyed by
    account name, type, note and budget name, but activity is joined on the two names only:

    * Series that share both names each receive their combined activity, as one row per series
      active in the month, and report the sum over all those rows as their balance.
    * A series with a null name matches no activity, so its balance stays 0.

    For separate balances for such accounts, see ``reports.accounts.balances_by_account``.
    """
    monthly_df = materialize(
        _aggregate_monthly_activity(transactions, accounts, budgets)
    )
    series_df = project(
        monthly_df.filter("is_first"), *_SERIES_KEYS, first_month="year_month"
    )
    joined_df = null_safe_join(
        series_df, _aggregate_balances_by_name(monthly_df, as_of), _NAME_KEYS
    )

    has_names = isnotnull("account") & isnotnull("budget")
    num_copies = greatest(when(has_names, col("active_series")), lit(1))
    # The explode below fans out rows that share a name. Spark cannot estimate that growth, so
    # repartition with an explicit partition count, which AQE will not coalesce.
    num_partitions = shuffle_partitions(joined_df.sparkSession)
    repartitioned_df = joined_df.filter("year_month >= first_month").repartition(
        num_partitions, *_SERIES_KEYS, "year_month"
    )
    exploded_df = repartitioned_df.withColumn(
        "_copy", explode(sequence(lit(1), num_copies))
    )
    balance = when(has_names, to_units("balance")).otherwise(0.0)
    return project(exploded_df, *_SERIES_KEYS, "year_month", balance=balance)


def _aggregate_monthly_activity(
    transactions: DataFrame, accounts: DataFrame, budgets: DataFrame
) -> DataFrame:
    """Sum milliunits per series and month, resolving ids to names in a single shuffle by budget."""
    fact_df = project(
        transactions.filter("is_deleted IS NOT TRUE AND transaction_date IS NOT NULL"),
        *_ACCOUNT_KEYS,
        year_month=month_start("transaction_date"),
        milliunits=to_milliunits("amount"),
    )
    open_accounts_df = project(
        accounts.filter("is_closed IS NOT TRUE"),
        *_ACCOUNT_KEYS,
        "account_type",
        account="account_name",
        account_note="note",
        is_open=lit(True),
    )
    budget_headers_df = project(
        budgets, "budget_id", budget="budget_name", has_header=lit(True)
    )
    dimensions = [(budget_headers_df, ["budget_id"]), (open_accounts_df, _ACCOUNT_KEYS)]
    enriched_df = Grouping.of(
        fact_df, [*_ACCOUNT_KEYS, "milliunits", "year_month"]
    ).resolve(fact_df, dimensions)
    monthly_df = aggregate_by(
        enriched_df.filter("is_open AND has_header"),
        [*_SERIES_KEYS, "year_month"],
        activity=exact_sum("milliunits"),
    )
    first_month = F.min("year_month").over(key_window(_SERIES_KEYS))
    return monthly_df.withColumn("is_first", col("year_month") == first_month)


def _aggregate_balances_by_name(monthly_df: DataFrame, as_of: date) -> DataFrame:
    """Compute one balance per account name, budget name and month, across all matching series."""
    totals_df = aggregate_by(
        monthly_df,
        [*_NAME_KEYS, "year_month"],
        activity=F.sum("activity"),
        active_series=count("*"),
        new_series=count_if("is_first"),
    )
    gap_filled_df = fill_gaps(totals_df, _NAME_KEYS, "year_month", "month", as_of)
    cumulative_series_count = running_total("new_series", _NAME_KEYS, "year_month")
    weighted_df = gap_filled_df.withColumn(
        "taken_on", col("activity") * cumulative_series_count
    )
    return weighted_df.withColumn(
        "balance", running_total("taken_on", _NAME_KEYS, "year_month")
    )
