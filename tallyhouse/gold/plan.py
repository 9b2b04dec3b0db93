"""Plan mart: planned amounts with the same dimension names as the income and expense marts."""

from pyspark.sql import DataFrame

from tallyhouse.operators.frames import project
from tallyhouse.operators.grouping import Grouping


def planned_amounts(
    targets: DataFrame, categories: DataFrame, budgets: DataFrame
) -> DataFrame:
    """Return one row per planned amount.

    Unmatched rows are kept with null names so that mistyped ids remain visible.
    """
    category_keys = ["budget_id", "category_id"]
    dimensions = [
        (budgets.select("budget_id", "budget_name"), ["budget_id"]),
        (
            categories.select(*category_keys, "category_group_name", "category_name"),
            category_keys,
        ),
    ]
    return project(
        Grouping.of(targets, [*category_keys, "budget_month"]).resolve(
            targets, dimensions
        ),
        budget="budget_name",
        category_group="category_group_name",
        category="category_name",
        budget_month="budget_month",
        budget_amount="budget_amount",
        budget_id="budget_id",
        category_id="category_id",
    )
