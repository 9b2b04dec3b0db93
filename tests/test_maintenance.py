"""Tests that incremental tables match a full rebuild regardless of batch order or job failures."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tallyhouse.maintenance.current_transactions import CurrentTransactions
from tallyhouse.maintenance.dumps import compact_dumps
from tallyhouse.maintenance.monthly_activity import MonthlyActivity
from tallyhouse.maintenance.queries import refresh_monthly_activity
from tallyhouse.silver.time_tracking import time_entries
from tallyhouse.sources import bronze
from tallyhouse.sources.data_folder import DataFolder
from tallyhouse.sources.schemas import RUN_STAMP_COL, TRANSACTIONS
from tallyhouse.sql_definitions import load_definition
from tests.awkward_data import STAMPS
from tests.support import (
    NO_BROADCASTS,
    SimulatedJobFailure,
    as_frame,
    assert_tables_equal,
    data_files,
    corrupt_file,
    collect_rows,
    run_sql,
    session_settings,
    run_timestamp,
    stop_after_update,
    to_arrow,
    write_folder,
)


def version(key, run_day, transaction_date, amount, **fields):
    row = {
        "id": key,
        "_budget_id": "b",
        "account_id": "a",
        "_ingested_at": run_timestamp(run_day),
    }
    return {**row, "date": transaction_date, "amount": amount, **fields}


def test_merge_handles_late_and_replayed_batches(spark, folders, place):
    log_df = DataFolder(spark, folders["awkward"]).log("budget_transactions")
    table = CurrentTransactions(place)
    for timestamps in (STAMPS[2:4], [], STAMPS[5:], [*STAMPS[:2], STAMPS[4]]):
        with session_settings(spark, NO_BROADCASTS):
            table.merge(log_df.filter(col(RUN_STAMP_COL).isin(timestamps)))

    files_before = data_files(place)
    assert table.merge(log_df).isEmpty()
    assert data_files(place) == files_before
    expected = run_sql(folders["awkward"], load_definition("silver_transactions"))
    assert_tables_equal(table.read(), expected.select(table.read().columns))


INITIAL_ROWS = [
    version("stays", 1, "2026-01-05", 1_000),
    version("moves", 1, "2026-02-05", 2_000),
    version("goes", 1, "2026-03-05", 4_000),
    version("remains", 1, "2026-03-06", 8_000),
]
INCREMENTAL_ROWS = [
    version("stays", 2, "2026-01-05", 1_000, memo="only the memo"),
    version("moves", 2, "2026-04-05", 2_500),
    version("goes", 2, "2026-03-05", 4_000, deleted=True),
]


def test_refresh_rewrites_only_changed_month_partitions(spark, place):
    activity = MonthlyActivity(place)
    activity.refresh(as_frame(spark, "budget_transactions", INITIAL_ROWS))
    january_files = data_files(activity.table.rows / "month=2026-01-01")

    log_df = as_frame(spark, "budget_transactions", INITIAL_ROWS + INCREMENTAL_ROWS)
    assert collect_rows(
        activity.refresh(log_df), "month", "transaction_count", "activity", "changed"
    ) == [
        (date(2026, 1, 1), 1, 1.0, False),
        (date(2026, 3, 1), 1, 8.0, True),
        (date(2026, 4, 1), 1, 2.5, True),
    ]
    assert data_files(activity.table.rows / "month=2026-01-01") == january_files
    assert collect_rows(activity.refresh(log_df), "changed") == [(False,)] * 3


def test_retrying_failed_refresh_with_new_data_does_not_double_count(spark, place):
    activity = MonthlyActivity(place)
    activity.refresh(as_frame(spark, "budget_transactions", INITIAL_ROWS))
    with stop_after_update(1), pytest.raises(SimulatedJobFailure):
        activity.refresh(
            as_frame(spark, "budget_transactions", INITIAL_ROWS + INCREMENTAL_ROWS)
        )

    rows = [*INITIAL_ROWS, *INCREMENTAL_ROWS, version("new", 3, "2026-04-09", 500)]
    refreshed = MonthlyActivity(place).refresh(
        as_frame(spark, "budget_transactions", rows)
    )
    assert collect_rows(refreshed, "transaction_count", "activity") == [
        (1, 1.0),
        (1, 8.0),
        (2, 3.0),
    ]


def test_backfill_updates_totals_without_rereading_processed_bronze(
    spark, warehouse, tmp_path
):
    data_dir = write_folder(
        tmp_path / "data", budget_transactions=INITIAL_ROWS + INCREMENTAL_ROWS
    )
    refresh_monthly_activity(spark, data_dir, warehouse.root.path)
    corrupt_file(tmp_path / "data" / "budget_transactions.parquet")

    backfill = [
        version("late", 1, "2026-01-09", 4_000),
        version("moves", 1, "2026-01-09", 9),
    ]
    bronze.append(
        warehouse, {TRANSACTIONS: as_frame(spark, "budget_transactions", backfill)}
    )
    for changed in (True, False):
        refreshed = refresh_monthly_activity(spark, data_dir, warehouse.root.path)
        totals = collect_rows(refreshed, "transaction_count", "activity", "changed")
        assert totals == [(1, 2.5, False), (1, 8.0, False), (2, 5.0, changed)]


def test_compaction_preserves_silver_output(spark, folders):
    log_df = DataFolder(spark, folders["sample"]).log("time_entries")
    compacted_df = compact_dumps(log_df)
    assert compacted_df.count() < log_df.count() / 2
    rebuilt_df = time_entries(
        compacted_df.withColumnRenamed("last_stamp", RUN_STAMP_COL)
    )
    assert_tables_equal(rebuilt_df, to_arrow(time_entries(log_df)))


def test_reverted_content_starts_new_interval(spark):
    notes = {1: None, 2: None, 4: None, 5: "edited", 6: None}
    rows = [
        {"id": "1", "note": note, RUN_STAMP_COL: run_timestamp(day)}
        for day, note in notes.items()
    ]
    compacted_df = compact_dumps(as_frame(spark, "time_entries", rows + rows[:1]))
    assert collect_rows(compacted_df, "first_stamp", "last_stamp", "dump_count") == [
        (run_timestamp(1), run_timestamp(4), 3),
        (run_timestamp(5), run_timestamp(5), 1),
        (run_timestamp(6), run_timestamp(6), 1),
    ]
