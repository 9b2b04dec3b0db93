"""Detect duplicate transactions and recurring monthly charges."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    datediff,
    equal_null,
    lag,
    negative,
)

from tallyhouse.functions.money import to_units
from tallyhouse.operators.frames import project, aggregate_by
from tallyhouse.operators.ordered import uuid_range_chunk, with_previous

DUPLICATE_WINDOW_DAYS = 3

# A recurring charge needs a minimum number of distinct dates and share of monthly intervals.
MIN_CHARGE_DAYS = 4
MIN_MONTHLY_SHARE = 0.75
MONTHLY_GAP_DAYS = (26, 35)


def find_duplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Find transactions with the same account, payee and amount as one up to three days earlier.

    Each is paired only with its immediate predecessor, ordered by date and id, so n identical
    entries produce n - 1 rows. Transfers and zero amounts are excluded.
    """
    match_key = ["budget_id", "account_id", "payee_id", "milliunits"]
    order_columns = ["transaction_date", "transaction_id"]
    candidates = (
        transactions.filter("milliunits <> 0 AND transfer_account_id IS NULL")
        .select(*match_key, *order_columns, "matched_transaction_id")
        .dropna(subset=["account_id", "payee_id", "transaction_date"])
    )
    lagged = with_previous(
        candidates,
        match_key,
        order_columns,
        chunks=[col("transaction_date"), uuid_range_chunk("transaction_id")],
        values=[*order_columns, "matched_transaction_id"],
    )
    references_previous = equal_null(
        "matched_transaction_id", "previous.transaction_id"
    )
    referenced_by_previous = equal_null(
        "previous.matched_transaction_id", "transaction_id"
    )
    pairs = project(
        lagged,
        "budget_id",
        "transaction_id",
        earlier_id="previous.transaction_id",
        transaction_date="transaction_date",
        amount=to_units("milliunits"),
        days_apart=datediff("transaction_date", "previous.transaction_date"),
        already_matched=references_previous | referenced_by_previous,
    )
    return pairs.filter(col("days_apart") <= DUPLICATE_WINDOW_DAYS)


def find_recurring_charges(transactions: DataFrame, as_of: date) -> DataFrame:
    """Find roughly monthly charges with the same payee and amount, such as subscriptions."""
    charge_key = ["budget_id", "payee_id", "charge_milliunits"]
    outflows = transactions.filter(
        "milliunits < 0 AND payee_id IS NOT NULL AND transfer_account_id IS NULL"
    )
    charge_dates = project(
        outflows.filter(col("transaction_date") <= as_of),
        "budget_id",
        "payee_id",
        charge_milliunits=negative("milliunits"),
        day="transaction_date",
    ).distinct()
    gap_days = datediff(
        "day", lag("day").over(Window.partitionBy(*charge_key).orderBy("day"))
    )
    charges = aggregate_by(
        charge_dates.withColumn("is_monthly", gap_days.between(*MONTHLY_GAP_DAYS)),
        charge_key,
        charge_days=count("*"),
        monthly_gaps=count_if("is_monthly"),
        first_date=F.min("day"),
        last_date=F.max("day"),
        next_expected=add_months(F.max("day"), 1),
    )
    is_regular = col("monthly_gaps") >= MIN_MONTHLY_SHARE * (col("charge_days") - 1)
    return charges.filter((col("charge_days") >= MIN_CHARGE_DAYS) & is_regular)
