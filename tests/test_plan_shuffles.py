"""Tests that the plan mart looks up all dimension names in a single shuffle."""

from tallyhouse.gold.plan import planned_amounts
from tallyhouse.silver import budget
from tallyhouse.silver.snapshot import Snapshot
from tallyhouse.sources import schemas
from tests.support import NO_BROADCASTS, session_settings
from tests.test_grouping import count_shuffles


def test_planned_amounts_are_shuffled_once(spark, folders, capsys):
    snapshot = Snapshot.open(spark, folders["awkward"])
    categories = budget.categories(
        snapshot.versions(schemas.CATEGORIES), snapshot.category_groups
    )
    with session_settings(spark, NO_BROADCASTS):
        mart_df = planned_amounts(
            budget.budget_targets(snapshot.plan_sheet), categories, snapshot.budgets
        )
        assert count_shuffles(mart_df, "budget_amount", capsys) == 1
