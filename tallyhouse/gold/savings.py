"""Savings mart: monthly balances and balance changes for the savings categories."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, zeroifnull

from tallyhouse.operators.frames import project
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import uuid_range_chunk, with_previous
from tallyhouse.operators.sieve import Sieve

# Savings include the savings category in any budget, plus every category in the shared budget
# except the one for unassigned funds.
SAVINGS_CATEGORY = "Savings"
SHARED_BUDGET = "Joint Accounts"
UNASSIGNED_CATEGORY = "Inflow: Ready to Assign"


def savings_balance(category_months: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return each savings category's monthly balance and its change from the previous row.

    Rows are partitioned by budget name and category name, and the previous row may be several
    months earlier. A missing or null previous balance is treated as 0.
    """
    category_name = col("category_name")
    shared_budget_filter = Sieve.of(
        budgets.filter(col("budget_name") == SHARED_BUDGET), ["budget_id"]
    )
    flagged_df = shared_budget_filter.marked(
        category_months, ["budget_id"], "may_be_shared"
    )
    candidates_df = flagged_df.filter(
        (category_name == SAVINGS_CATEGORY) | col("may_be_shared")
    )
    enriched_df = lookup(
        candidates_df, budgets.select("budget_id", "budget_name"), ["budget_id"], "left"
    )
    is_shared_savings = (col("budget_name") == SHARED_BUDGET) & (
        category_name != UNASSIGNED_CATEGORY
    )
    order_columns = ["month", "budget_id", "category_id"]
    savings_df = enriched_df.filter(
        (category_name == SAVINGS_CATEGORY) | is_shared_savings
    ).select("budget_name", "category_name", "balance", *order_columns)
    # The keys can be skewed: any number of budgets may share a name or have a null name.
    lagged_df = with_previous(
        savings_df,
        keys=["budget_name", "category_name"],
        order=order_columns,
        chunks=[col("month"), uuid_range_chunk("budget_id")],
        values=["balance"],
    )
    return project(
        lagged_df,
        "category_name",
        account_name="budget_name",
        budget_month="month",
        amount="balance",
        amount_delta=col("balance") - zeroifnull("previous.balance"),
    )
