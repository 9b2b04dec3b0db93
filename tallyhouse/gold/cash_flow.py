"""Income and expense marts, and the shared rules for classifying transactions as either."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, equal_null, expr, lit

from tallyhouse.operators.frames import project
from tallyhouse.operators.grouping import Grouping
from tallyhouse.operators.sieve import Sieve

# Bookkeeping conventions: the reporting start date, the keyword that marks a category as income,
# and the flag that marks a transaction as a reimbursement or transfer.
REPORTING_START = date(2025, 1, 1)
INCOME_KEYWORD = "Inflow"
EXCLUDED_FLAG = "blue"

_CATEGORY_KEYS = ("budget_id", "category_id")
_PAYEE_KEYS = ("budget_id", "payee_id")


def is_reportable() -> Column:
    """Check whether a transaction is in the reporting period and neither deleted nor excluded."""
    return (
        expr("is_deleted IS NOT TRUE")
        & ~equal_null("flag_color", lit(EXCLUDED_FLAG))
        & (col("transaction_date") >= REPORTING_START)
    )


def is_income_category() -> Column:
    """Check whether a category's name contains the income keyword, even if it is hidden."""
    return col("category_name").contains(INCOME_KEYWORD)


def is_expense_category() -> Column:
    """Check whether a category has a non-income name and is not hidden."""
    return ~is_income_category() & expr("is_hidden IS NOT TRUE")


def enrich_reportable_transactions(
    transactions: DataFrame,
    categories: DataFrame,
    budgets: DataFrame,
    payees: DataFrame,
    latest_by: Sequence[str] = (),
) -> DataFrame:
    """Return reportable transactions that match a budget header, a payee and one of ``categories``.

    Adds ``budget_name``, ``payee_name`` and the ``category_`` columns in a single shuffle. If
    ``latest_by`` is set, the same shuffle also deduplicates each transaction to its latest version.
    """
    category_columns = [
        name for name in categories.columns if name.startswith("category_")
    ]
    match_flag = lit(True)
    dimensions = [
        (
            project(
                categories, "budget_id", *category_columns, has_category=match_flag
            ),
            _CATEGORY_KEYS,
        ),
        (
            project(payees, *_PAYEE_KEYS, "payee_name", has_payee=match_flag),
            _PAYEE_KEYS,
        ),
        (
            project(budgets, "budget_id", "budget_name", has_header=match_flag),
            ["budget_id"],
        ),
    ]
    fact_df = transactions.drop(
        "payee_name", *(set(category_columns) - set(_CATEGORY_KEYS))
    )
    if latest_by:
        group_keys = ["budget_id", "transaction_id"]
    else:
        fact_df = fact_df.filter(is_reportable())
        group_keys = [*_PAYEE_KEYS, "category_id", "transaction_date"]
    enriched_df = Grouping.of(fact_df, group_keys).resolve(
        fact_df, dimensions, latest_by
    )
    return enriched_df.filter(is_reportable()).filter(
        "has_category AND has_payee AND has_header"
    )


def income(
    transactions: DataFrame,
    categories: DataFrame,
    budgets: DataFrame,
    payees: DataFrame,
) -> DataFrame:
    """Return one row per transaction in an income category, regardless of the amount's sign.

    Few transactions are income, so the input is prefiltered before the shuffle.
    """
    income_categories_df = categories.filter(is_income_category())
    candidates_df = Sieve.of(income_categories_df, _CATEGORY_KEYS).passing(
        transactions, _CATEGORY_KEYS
    )
    return project(
        enrich_reportable_transactions(
            candidates_df, income_categories_df, budgets, payees
        ),
        budget="budget_name",
        payee="payee_name",
        date="transaction_date",
        amount="amount",
        category_id="category_id",
        payee_id="payee_id",
    )


def expenses(
    transactions: DataFrame,
    categories: DataFrame,
    budgets: DataFrame,
    payees: DataFrame,
) -> DataFrame:
    """Return one row per transaction in an expense category: spend positive, refunds negative."""
    return project(
        enrich_reportable_transactions(
            transactions, categories.filter(is_expense_category()), budgets, payees
        ),
        budget="budget_name",
        category_group="category_group_name",
        category="category_name",
        payee="payee_name",
        date="transaction_date",
        amount=0 - col("amount"),
        category_id="category_id",
        payee_id="payee_id",
    )
