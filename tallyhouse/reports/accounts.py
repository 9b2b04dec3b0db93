"""Budget account reports: balance history, reconciliation and transfer audits."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    expr,
    isnull,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.clock import month_start
from tallyhouse.functions.money import to_wide_integer, exact_sum, to_units
from tallyhouse.operators.frames import project, aggregate_by
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.series import fill_gaps, running_total
from tallyhouse.storage.scratch import materialize, materialize_as_table

_ACCOUNT_KEY = ("budget_id", "account_id")


def balances_by_account(
    transactions: DataFrame, accounts: DataFrame, as_of: date
) -> DataFrame:
    """Return each open account's monthly activity and balance, with its budget's net worth.

    Unlike the net worth mart, this groups by id, so accounts with the same name are not merged.
    """
    activity = aggregate_by(
        transactions.withColumn("year_month", month_start("transaction_date")),
        [*_ACCOUNT_KEY, "year_month"],
        activity=exact_sum("milliunits"),
    )
    open_account_activity = lookup(
        activity, accounts.filter("is_closed IS NOT TRUE"), _ACCOUNT_KEY, "left_semi"
    )
    filled_activity = fill_gaps(
        open_account_activity, _ACCOUNT_KEY, "year_month", "month", as_of
    )
    balances = materialize(
        filled_activity.withColumn(
            "balance", running_total("activity", _ACCOUNT_KEY, "year_month")
        )
    )
    budget_totals = aggregate_by(
        balances, ["budget_id", "year_month"], net_worth=F.sum("balance")
    )
    return project(
        lookup(balances, budget_totals, ["budget_id", "year_month"]),
        *_ACCOUNT_KEY,
        "year_month",
        activity=to_units("activity"),
        balance=to_units("balance"),
        budget_net_worth=to_units("net_worth"),
    )


def reconcile_balances(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Reconcile each account's reported balance with the sum of its transactions.

    A difference is marked ``stale`` if a transaction was ingested after the account record, since
    the reported balance may be out of date. Otherwise it is marked ``mismatch``.
    """
    is_cleared = col("cleared_status").isin("cleared", "reconciled")
    transaction_totals = aggregate_by(
        transactions,
        _ACCOUNT_KEY,
        transaction_count=count("*"),
        computed=exact_sum("milliunits"),
        cleared=exact_sum(when(is_cleared, col("milliunits"))),
        last_landed=F.max("ingested_at"),
    )
    difference = to_wide_integer("reported_milliunits") - zeroifnull("computed")
    status = (
        when(isnull(difference), "unknown")
        .when(difference == 0, "matched")
        .when(col("last_landed") > col("ingested_at"), "stale")
        .otherwise("mismatch")
    )
    return project(
        accounts.join(transaction_totals, list(_ACCOUNT_KEY), "left"),
        *_ACCOUNT_KEY,
        transaction_count=zeroifnull("transaction_count"),
        reported_balance=to_units("reported_milliunits"),
        computed_balance=to_units(zeroifnull("computed")),
        computed_cleared=to_units(zeroifnull("cleared")),
        difference=to_units(difference),
        status=status,
    )


def audit_transfers(transactions: DataFrame) -> DataFrame:
    """Validate each non-deleted transfer leg against its partner leg.

    ``verdict`` is the first failed check, or ``ok``. ``imbalance`` is the net amount of the two
    legs, which should be zero.
    """
    comparison_columns = (
        "is_deleted",
        "transfer_transaction_id",
        "account_id",
        "milliunits",
    )
    # Materialize before the self-join so the source log is scanned and deduplicated only once.
    projected = materialize_as_table(
        transactions.select(
            "budget_id", "transaction_id", "transfer_account_id", *comparison_columns
        )
    )
    legs = projected.filter(
        "is_deleted IS NOT TRUE AND transfer_account_id IS NOT NULL"
    )
    partners = project(
        projected,
        "budget_id",
        partner_id="transaction_id",
        partner=struct(*comparison_columns),
    )
    pairs = lookup(
        legs.withColumnRenamed("transfer_transaction_id", "partner_id"),
        partners,
        ["budget_id", "partner_id"],
        "left",
    )
    unmatched_reason = (
        when(expr("partner_id IS NULL OR partner_id = transaction_id"), "unlinked")
        .when(isnull("partner"), "partner_missing")
        .when(col("partner.is_deleted"), "partner_deleted")
    )
    imbalance = to_wide_integer("milliunits") + to_wide_integer("partner.milliunits")
    match_status = (
        when(
            ~equal_null("partner.transfer_transaction_id", "transaction_id"),
            "not_mutual",
        )
        .when(~equal_null("partner.account_id", "transfer_account_id"), "wrong_account")
        .when(imbalance == 0, "ok")
        .otherwise("amount_differs")
    )
    return project(
        pairs,
        "budget_id",
        "transaction_id",
        "partner_id",
        verdict=coalesce(unmatched_reason, match_status),
        imbalance=when(isnull(unmatched_reason), to_units(imbalance)),
    )
