"""Tests that record versions are merged into a table without materializing extra copies."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyhouse.maintenance import appended_table
from tallyhouse.maintenance.appended_table import AppendOnlyTable
from tallyhouse.maintenance.current_transactions import CurrentTransactions
from tallyhouse.maintenance.keyed_table import SIGN_COL, as_upserts
from tests.support import (
    NO_BROADCASTS,
    as_frame,
    collect_rows,
    session_settings,
    run_timestamp,
)


def versions(spark, **days):
    rows = [
        {
            "_budget_id": "b",
            "id": key,
            "amount": day * 1000,
            "_ingested_at": run_timestamp(day),
        }
        for key, day in days.items()
    ]
    return as_frame(spark, "budget_transactions", rows)


@pytest.mark.parametrize("settings", [{}, NO_BROADCASTS])
def test_merge_writes_only_changed_rows(spark, place, settings):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    table = CurrentTransactions(place)
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    with session_settings(spark, settings):
        table.merge(versions(spark, kept=2, late=2, edited=2))
        batch = versions(spark, late=1, edited=3, new=1)
        changes = collect_rows(table.merge(batch), "transaction_id", SIGN_COL)
        assert changes == [("edited", -1), ("edited", 1), ("new", 1)]
        assert table.merge(batch).isEmpty()
        amounts = dict(collect_rows(table.read(), "transaction_id", "amount"))
    assert amounts == {"kept": 2, "late": 2, "edited": 3, "new": 1}
    assert set(checkpoint_dir.glob("*/rdd-*")) <= checkpoints_before


def test_key_lookup_supports_segments_bucketed_by_full_key(spark, place):
    table = AppendOnlyTable(place, "id bigint", ["id"], rows_per_bucket=10)
    full_key_bucket = pmod(xxhash64("id"), lit(8))
    with mock.patch.object(appended_table, "_BUCKET", "key_bucket"):
        with mock.patch.object(
            AppendOnlyTable, "_bucket", return_value=full_key_bucket
        ):
            table.update(as_upserts(spark.range(80)))
    assert collect_rows(table.rows_with_keys_of(spark.range(3))) == [(0,), (1,), (2,)]
