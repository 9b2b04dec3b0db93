"""Materialized monthly totals per account, refreshed by rewriting only the months that changed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from tallyhouse.functions.money import to_wide_integer, to_units
from tallyhouse.maintenance.changes import compute_aggregate_changes
from tallyhouse.maintenance.current_transactions import CurrentTransactions
from tallyhouse.maintenance.keyed_table import SIGN_COL, KeyedTable
from tallyhouse.operators.frames import project
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.storage.files import Location

_GROUP_KEY = ("budget_id", "account_id", "month")


class MonthlyActivity:
    """The count and sum of non-deleted, dated transactions per budget, account and month.

    Totals are maintained incrementally from the changes to a companion current transactions table.
    Bronze rows may therefore arrive out of order or be replayed, and never need to be reread.
    """

    def __init__(self, folder: Location) -> None:
        self.transactions = CurrentTransactions(folder / "transactions")
        self.table = KeyedTable(
            folder,
            "budget_id string, account_id string, transaction_count bigint,"
            " milliunits decimal(38,0), month date",
            _GROUP_KEY,
            partition="month",
        )
        self._finished = folder / "finished"

    def is_stored(self) -> bool:
        """Return whether any refresh has completed."""
        return bool(self._finished.child_names())

    def refresh(self, bronze_df: DataFrame) -> DataFrame:
        """Apply a batch and return the full table, with updated groups flagged as ``changed``.

        An interrupted refresh is completed first, using its persisted changes.
        """
        batch = len(self._finished.child_names())
        if self.transactions.table.last_batch() == str(batch):
            self._take(bronze_df.limit(0), batch)
            batch += 1
        changes = self._take(bronze_df, batch)
        changed_keys = project(
            changes.filter(col(SIGN_COL) > 0), *_GROUP_KEY, changed=lit(True)
        )
        return project(
            null_safe_join(self.table.read(), changed_keys, _GROUP_KEY, "left"),
            *_GROUP_KEY,
            "transaction_count",
            activity=to_units("milliunits"),
            changed=isnotnull("changed"),
        )

    def _take(self, bronze_df: DataFrame, batch: int) -> DataFrame:
        transaction_changes = self.transactions.merge(bronze_df, batch)
        eligible = transaction_changes.filter(
            "is_deleted IS NOT TRUE AND month IS NOT NULL"
        )
        deltas = project(
            eligible, *_GROUP_KEY, SIGN_COL, milliunits=to_wide_integer("milliunits")
        )
        aggregate_changes = compute_aggregate_changes(
            self.table, deltas, "transaction_count"
        )
        applied = self.table.update(aggregate_changes, batch)
        (self._finished / str(batch)).touch()
        return applied
