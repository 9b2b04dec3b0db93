"""Tests that the marts join transactions to their dimensions without a shuffle per dimension."""

import pytest

from tallyhouse.gold import cash_flow
from tallyhouse.silver import budget
from tallyhouse.silver.snapshot import Snapshot
from tallyhouse.sources import schemas
from tests.support import NO_BROADCASTS, session_settings
from tests.test_grouping import count_shuffles


@pytest.mark.parametrize("mart", [cash_flow.expenses, cash_flow.income])
def test_mart_shuffles_transactions_once(spark, folders, place, capsys, mart):
    snapshot = Snapshot.open(spark, folders["awkward"])
    transactions = place.replace(
        snapshot.transactions.withColumnRenamed("milliunits", "amount")
    )
    categories = budget.categories(
        snapshot.versions(schemas.CATEGORIES), snapshot.category_groups
    )
    with session_settings(spark, NO_BROADCASTS):
        mart_df = mart(transactions, categories, snapshot.budgets, snapshot.payees)
        assert count_shuffles(mart_df, "transaction_date", capsys) == 1
