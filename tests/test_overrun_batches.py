"""Tests that the overrun stream writes its first batch once, then processes only affected rows."""

from tallyhouse.silver.snapshot import Snapshot
from tallyhouse.streaming.transactions import PlanOverruns
from tests.support import NO_BROADCASTS, collect_rows, session_settings
from tests.test_merging import versions


def test_first_batch_is_written_once_then_filtered_by_key(spark, folders, place):
    job = PlanOverruns(place, Snapshot.open(spark, folders["empty"]))
    with session_settings(spark, NO_BROADCASTS):
        job.take_batch(versions(spark, **{f"t{i}": 1 for i in range(50)}), 0)
        assert not (place / "arriving").exists()
        assert job.versions.read().count() == 50
        updates_df = job.versions.read().filter("transaction_id = 't7'")
        assert collect_rows(
            job.versions.changes_near(updates_df), "transaction_id"
        ) == [("t7",)]
