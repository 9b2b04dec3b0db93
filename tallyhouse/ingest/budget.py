"""Incremental budget ingestion, tracked by one cursor per budget."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.money import exact_sum, to_units
from tallyhouse.ingest.job import RunBatch, Source
from tallyhouse.operators.frames import project, aggregate_by, union_all
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.silver.budget import RECORD_KEY
from tallyhouse.silver.versions import get_current_records
from tallyhouse.sources.documents import BronzeRows, budget_documents, budget_rows
from tallyhouse.sources.schemas import RUN_STAMP_COL
from tallyhouse.storage.scratch import materialize

# A transaction counts as updated when any of these columns changes.
_CHANGE_DETECTION_COLUMNS = (
    "date",
    "amount",
    "account_id",
    "payee_id",
    "category_id",
    "cleared",
)


def compute_cursor_updates(stored: DataFrame, runs: RunBatch) -> DataFrame:
    """Return each budget's cursor before and after the successful runs.

    Cursors are opaque, so the most recently fetched value is used even if it is smaller. Budgets
    that were not fetched keep their stored cursor.
    """
    fetches = project(
        runs.clean_documents(),
        "response_id",
        budget_id="request_key",
        fetched="budget_detail.data.server_knowledge",
        advanced_in="run_stamp",
    ).dropna()
    latest_fetches = latest_per_key(
        fetches, ["budget_id"], ["advanced_in", "response_id"]
    )
    old_cursors = project(stored, budget_id="mark_key", old_cursor="cursor")
    return project(
        old_cursors.join(latest_fetches, "budget_id", "full"),
        "budget_id",
        "old_cursor",
        first_fetch=when(isnull("old_cursor"), "full").otherwise("delta"),
        new_cursor=coalesce("fetched", "old_cursor"),
        advanced_in="advanced_in",
    )


def cursor_updates_to_watermarks(cursor_updates: DataFrame) -> DataFrame:
    """Convert the output of :func:`compute_cursor_updates` to watermark rows."""
    return project(cursor_updates, mark_key="budget_id", cursor="new_cursor")


def _advance_watermarks(stored: DataFrame, runs: RunBatch) -> DataFrame:
    return cursor_updates_to_watermarks(compute_cursor_updates(stored, runs))


BUDGET = Source("budget", budget_documents, budget_rows, _advance_watermarks)


def build_ingest_report(tables: BronzeRows) -> DataFrame:
    """Report row counts, deletion counts and transaction totals per budget, entity and run."""
    rows = union_all(
        project(
            df,
            budget_id="_budget_id",
            entity=lit(table.entity),
            run_stamp=RUN_STAMP_COL,
            **{
                name: name
                for name in ("deleted", "amount")
                if name in table.members.names
            },
        )
        for table, df in tables.items()
    )
    return aggregate_by(
        rows,
        ["budget_id", "entity", "run_stamp"],
        row_count=count("*"),
        deleted_count=count_if("deleted"),
        amount_milliunits=F.sum("amount"),
    )


def transaction_control_totals(change_log: DataFrame) -> DataFrame:
    """Count and sum each budget's current transactions. Re-ingestion must not change the totals."""
    return aggregate_by(
        get_current_records(change_log, RECORD_KEY).withColumnRenamed(
            "_budget_id", "budget_id"
        ),
        ["budget_id"],
        transaction_count=count("*"),
        deleted_count=count_if("deleted"),
        live_amount=to_units(
            exact_sum(when(expr("deleted IS NOT TRUE"), col("amount")))
        ),
        last_stamp=F.max(RUN_STAMP_COL),
    )


def classify_pending_changes(existing: DataFrame, pending: DataFrame) -> DataFrame:
    """Compare each transaction's latest pending version with its existing version.

    The ``change`` column is one of insert, delete, restore, update or unchanged.
    """

    def get_latest_versions(change_log: DataFrame, alias: str) -> DataFrame:
        version = struct(
            struct(*_CHANGE_DETECTION_COLUMNS).alias("content"),
            expr("deleted IS TRUE").alias("deleted"),
            col(RUN_STAMP_COL).alias("stamp"),
        )
        return project(
            get_current_records(change_log, RECORD_KEY), *RECORD_KEY, **{alias: version}
        )

    new_df = materialize(
        get_latest_versions(pending.dropna(subset=list(RECORD_KEY)), "new")
    )
    old_df = get_latest_versions(
        lookup(existing, new_df, RECORD_KEY, "left_semi"), "old"
    )
    change_type = (
        when(isnull("old"), "insert")
        .when(expr("new.deleted AND NOT old.deleted"), "delete")
        .when(expr("old.deleted AND NOT new.deleted"), "restore")
        .when(expr("new.content <> old.content"), "update")
        .otherwise("unchanged")
    )
    return project(
        lookup(new_df, old_df, RECORD_KEY, "left"),
        budget_id="_budget_id",
        transaction_id="id",
        change=change_type,
        old_amount=to_units("old.content.amount"),
        new_amount=to_units("new.content.amount"),
        run_stamp="new.stamp",
    )
