"""Tests that the net worth mart joins accounts and budgets in a single shuffle."""

from unittest import mock

from tallyhouse.defaults import AS_OF
from tallyhouse.gold import net_worth
from tallyhouse.silver import budget
from tallyhouse.silver.snapshot import Snapshot
from tallyhouse.sources import schemas
from tests.support import NO_BROADCASTS, session_settings
from tests.test_grouping import count_shuffles


def test_ids_are_shuffled_once(spark, folders, place, capsys):
    snapshot = Snapshot.open(spark, folders["awkward"])
    silver_dfs = {
        "transactions": snapshot.transactions.withColumnRenamed("milliunits", "amount"),
        "accounts": budget.accounts(snapshot.versions(schemas.BUDGET_ACCOUNTS)),
        "budgets": snapshot.budgets,
    }
    stored_dfs = {name: (place / name).replace(df) for name, df in silver_dfs.items()}
    with session_settings(spark, NO_BROADCASTS):
        with mock.patch.object(
            net_worth, "materialize", side_effect=lambda df: df
        ) as mock_materialize:
            net_worth.net_worth(**stored_dfs, as_of=AS_OF)
        assert (
            count_shuffles(mock_materialize.call_args.args[0], "budget_id", capsys) == 1
        )
