"""Streaming jobs that maintain tables from the transaction stream.

Any version may be superseded at any time, so the state is a stored table of current versions.
Merging a micro-batch into it yields the removed and added rows, from which aggregates are updated
incrementally. Updates are recorded under the batch id, so replaying a batch is idempotent.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.concurrency import map_concurrently
from tallyhouse.functions.money import to_wide_integer, to_units
from tallyhouse.gold.cash_flow import is_expense_category, is_reportable
from tallyhouse.maintenance.appended_table import AppendOnlyTable
from tallyhouse.maintenance.changes import merge_versions, compute_aggregate_changes
from tallyhouse.maintenance.current_transactions import (
    TRANSACTION_KEY,
    CurrentTransactions,
    prepare_transaction_versions,
)
from tallyhouse.maintenance.keyed_table import SIGN_COL, as_upserts, as_deletes
from tallyhouse.operators.frames import fingerprint, project
from tallyhouse.operators.grouping import Grouping
from tallyhouse.operators.joins import lookup
from tallyhouse.reports.planning import find_plan_overruns
from tallyhouse.silver.snapshot import Snapshot
from tallyhouse.silver.versions import get_version_order
from tallyhouse.sources.schemas import TRANSACTIONS
from tallyhouse.storage.files import Location
from tallyhouse.storage.scratch import materialize_as_table
from tallyhouse.streaming.job import StreamJob

_ACCOUNT_KEY = ("budget_id", "account_id")
_CATEGORY_KEY = ("budget_id", "category_id")
_PAYEE_KEY = ("budget_id", "payee_id")
_PLAN_CELL_KEY = (*_CATEGORY_KEY, "month")


class TransactionJob(StreamJob):
    """Base class for jobs that apply micro-batches of bronze transactions to their own tables."""

    log = "budget_transactions"
    schema = TRANSACTIONS.stored

    @abstractmethod
    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. It may be a retry of the previous batch."""

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"transactions": stream_df.writeStream.foreachBatch(self.take_batch)}


class LatestTransactions(TransactionJob):
    """Maintains the latest version of each transaction, ignoring late-arriving older versions."""

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self.transactions = CurrentTransactions(folder / "transactions")

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the transactions changed by the batch."""
        self.transactions.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return one row per transaction, including deleted transactions."""
        return self.transactions.read().drop("payee_id")


class AccountBalances(TransactionJob):
    """Maintains account balances, retracting versions that are edited, moved or deleted."""

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self.transactions = CurrentTransactions(folder / "transactions")
        self.balances = AppendOnlyTable(
            folder / "balances",
            "budget_id string, account_id string, transaction_count bigint,"
            " milliunits decimal(38,0), uncleared_milliunits decimal(38,0)",
            _ACCOUNT_KEY,
        )

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the balances incrementally from the batch's changes."""
        changes_df = self.transactions.merge(batch_df, batch_id)
        is_uncleared = col("cleared_status") == "uncleared"
        deltas_df = project(
            changes_df.filter("is_deleted IS NOT TRUE"),
            *_ACCOUNT_KEY,
            SIGN_COL,
            milliunits=to_wide_integer("milliunits"),
            uncleared_milliunits=when(is_uncleared, to_wide_integer("milliunits")),
        )
        updates_df = compute_aggregate_changes(
            self.balances, deltas_df, "transaction_count"
        )
        self.balances.update(updates_df, batch_id)

    def result(self) -> DataFrame:
        """Return one row per account that has non-deleted transactions."""
        return project(
            self.balances.read(),
            *_ACCOUNT_KEY,
            "transaction_count",
            balance=to_units("milliunits"),
            uncleared_balance=to_units("uncleared_milliunits"),
        )


class PlanOverruns(TransactionJob):
    """Tracks categories whose monthly spend exceeds the plan, retracting those that no longer do.

    The plan, headers, categories and payees are read from ``snapshot`` once, when the job is
    created. Each batch checks only the plan cells it affects, unless the plan has changed since
    the previous batch. A version's expense flag is computed on arrival and stored with it, so a
    retraction subtracts exactly what was added, even if a later job sees different categories.
    """

    def __init__(self, folder: Location, snapshot: Snapshot) -> None:
        super().__init__(folder)
        valid_categories_df = lookup(
            snapshot.categories, snapshot.budgets, ["budget_id"], "left_semi"
        )
        static_dfs = [
            snapshot.plan,
            project(
                valid_categories_df, *_CATEGORY_KEY, is_spending=is_expense_category()
            ),
            project(snapshot.payees, *_PAYEE_KEY, has_payee=lit(True)),
        ]
        self.plan, self.categories, self.payees = map_concurrently(
            folder.spark, materialize_as_table, static_dfs
        )
        self._plan_digest = fingerprint(self.plan)
        self.versions = AppendOnlyTable(
            folder / "versions",
            "budget_id string, transaction_id string, ingested_at timestamp_ntz,"
            " category_id string, milliunits bigint, is_expense boolean, month date",
            TRANSACTION_KEY,
        )
        self.spend = AppendOnlyTable(
            folder / "spend",
            "budget_id string, category_id string, expense_count bigint, spend decimal(38,0),"
            " month date",
            _PLAN_CELL_KEY,
        )
        self.overruns = AppendOnlyTable(
            folder / "overruns",
            "budget_id string, category_id string, planned double, spend double,"
            " expense_count bigint, overrun double, month date",
            _PLAN_CELL_KEY,
        )

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Insert, update and delete overruns based on the batch's changes."""
        expenses_df = self._merge(batch_df, batch_id).filter("is_expense")
        deltas_df = project(
            expenses_df, *_PLAN_CELL_KEY, SIGN_COL, spend=-to_wide_integer("milliunits")
        )
        updates_df = compute_aggregate_changes(self.spend, deltas_df, "expense_count")
        spend_changes_df = self.spend.update(updates_df, batch_id)
        last_batch = self.overruns.last_batch()
        if last_batch is None or last_batch.endswith(self._plan_digest):
            changes_df = find_plan_overruns(self.plan, spend_changes_df)
        else:
            recomputed_df = as_upserts(find_plan_overruns(self.plan, self.spend.read()))
            changes_df = as_deletes(self.overruns.read()).unionByName(recomputed_df)
        self.overruns.update(changes_df, f"{batch_id}-{self._plan_digest}")

    def result(self) -> DataFrame:
        """Return one row per budget, category and month whose spend exceeds the plan."""
        metric_cols = ("planned", "spend", "expense_count", "overrun")
        return self.overruns.read().select(*_PLAN_CELL_KEY, *metric_cols)

    def _merge(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Classify and store a batch's latest versions, and return the signed changes.

        The first batch has no stored versions to merge with, so the tasks that classify it write
        it directly. Later batches are read repeatedly, so each is staged first, overwriting the
        previously staged batch.
        """
        versions_df = prepare_transaction_versions(batch_df)
        dimensions = [(self.categories, _CATEGORY_KEY), (self.payees, _PAYEE_KEY)]
        by_budget = Grouping.of(versions_df, TRANSACTION_KEY)
        latest_df = by_budget.resolve(
            versions_df, dimensions, get_version_order(versions_df)
        )
        is_expense = is_reportable() & col("is_spending") & col("has_payee")
        classified_df = latest_df.withColumn("is_expense", is_expense).select(
            *self.versions.columns
        )
        if not self.versions.is_stored():
            return self.versions.update(
                as_upserts(classified_df), batch_id, gathered=by_budget
            )
        staged_df = (self.folder / "arriving").replace(classified_df)
        return merge_versions(self.versions, staged_df, batch=batch_id)
