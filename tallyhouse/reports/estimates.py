"""Approximate statistics across all budgets, computed with fixed-size mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_estimate, percentile_approx

from tallyhouse.functions.money import to_units
from tallyhouse.functions.parsing import fold_name
from tallyhouse.functions.sketches import distinct_sketch
from tallyhouse.operators.frames import project, aggregate_by
from tallyhouse.operators.joins import lookup
from tallyhouse.storage.scratch import materialize

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def spend_quantiles(expenses: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 spend per normalized category name, excluding refunds."""
    positive_expenses = project(
        expenses.filter("spend > 0"),
        category=fold_name("category_name"),
        spend=to_units("spend"),
    )
    quantiles = percentile_approx("spend", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return aggregate_by(
        positive_expenses,
        ["category"],
        expense_count=count("*"),
        p50=quantiles[0],
        p90=quantiles[1],
        p99=quantiles[2],
    )


def frequent_merchants(
    transactions: DataFrame, payees: DataFrame, min_share: float
) -> DataFrame:
    """Return payee names with at least ``min_share`` of all purchases, and their budget counts.

    Pre-aggregating by payee makes exact transaction counts cheap. The distinct budget count is
    approximate.
    """
    payee_key = ["budget_id", "payee_id"]
    merchant_names = project(
        payees.filter("transfer_account_id IS NULL"),
        *payee_key,
        merchant=fold_name("payee_name"),
    )
    payee_counts = aggregate_by(transactions, payee_key, transactions=count("*"))
    merchants = materialize(
        aggregate_by(
            lookup(payee_counts, merchant_names.filter("merchant <> ''"), payee_key),
            ["merchant"],
            transaction_estimate=F.sum("transactions"),
            budget_estimate=hll_sketch_estimate(distinct_sketch("budget_id")),
        )
    )
    total_purchases = merchants.select(F.sum("transaction_estimate")).scalar()
    return merchants.filter(col("transaction_estimate") / total_purchases >= min_share)
