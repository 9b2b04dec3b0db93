"""Tests for keyed, append-only and published tables, and the shared scratch directory."""

import random
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest

from tallyhouse.maintenance.appended_table import AppendOnlyTable
from tallyhouse.maintenance.keyed_table import SIGN_COL, KeyedTable, as_upserts
from tallyhouse.operators.frames import literal_frame
from tallyhouse.storage.published import PublishedTable
from tallyhouse.storage.scratch import materialize, new_scratch_dir, get_checkpoint_dir
from tests.support import SimulatedJobFailure, data_files, sort_rows, collect_rows

SCHEMA = "key string, value int, part int"


@pytest.fixture
def table(spark, place):
    keyed_table = KeyedTable(place, SCHEMA, ["key"], "part")
    keyed_table.overwrite(
        literal_frame(spark, [("a", 1, 1), (None, 2, 1), ("c", 3, 2)], SCHEMA)
    )
    return keyed_table


def changes_frame(spark, *rows):
    return literal_frame(spark, rows, f"{SCHEMA}, {SIGN_COL} int")


def test_update_rewrites_only_affected_partitions(spark, table):
    files_before = data_files(table.rows / "part=2")
    table.update(changes_frame(spark, (None, 20, 1, 1), ("d", 4, 3, 1)))
    assert collect_rows(table.read()) == [
        (None, 20, 1),
        ("a", 1, 1),
        ("c", 3, 2),
        ("d", 4, 3),
    ]
    assert data_files(table.rows / "part=2") == files_before


def test_deleting_last_row_empties_partition(spark, table):
    table.update(changes_frame(spark, ("c", 3, 2, -1), ("c", 3, 5, 1), ("a", 1, 1, -1)))
    assert collect_rows(table.read()) == [(None, 2, 1), ("c", 3, 5)]


def test_retried_batch_keeps_original_changes(spark, table):
    table.update(changes_frame(spark, ("a", 11, 1, 1)), batch=7)
    retry_changes = table.update(changes_frame(spark, ("a", 21, 1, 1)), batch=7)
    assert collect_rows(retry_changes) == [("a", 11, 1, 1)]
    assert ("a", 11, 1) in collect_rows(table.read())


def test_key_lookup_returns_matching_rows(spark, table):
    keys_df = literal_frame(
        spark, [("c", 2), (None, 1), ("unknown", 9)], "key string, part int"
    )
    assert collect_rows(table.rows_with_keys_of(keys_df)) == [(None, 2, 1), ("c", 3, 2)]


def test_append_only_table_matches_reference_dict_across_updates_and_compaction(
    spark, place
):
    table = AppendOnlyTable(
        place, SCHEMA, ["key"], rows_per_bucket=8, segments_per_merge=3
    )
    rng, keys, expected = random.Random(1), [None, *map(str, range(30))], {}
    for batch_id in range(7):
        changed_keys = rng.sample(keys, 5 if batch_id else 20)
        changes = [
            (key, expected.pop(key), 0, -1) for key in changed_keys if key in expected
        ]
        expected |= dict.fromkeys(changed_keys[2:], batch_id)
        changes += [(key, batch_id, 0, 1) for key in changed_keys[2:]]
        table.update(changes_frame(spark, *changes), batch_id)
        assert dict(collect_rows(table.read(), "key", "value")) == expected

    assert collect_rows(table.update(changes_frame(spark), batch_id)) == sort_rows(
        changes
    )
    assert collect_rows(table.rows_with_keys_of(table.read())) == collect_rows(
        table.read()
    )
    assert len({Path(file).parts[-3] for file in table.read().inputFiles()}) < 4


@pytest.mark.parametrize("size", [2_000, 20_000])
def test_small_batch_io_is_independent_of_table_size(spark, place, size):
    table = AppendOnlyTable(place, SCHEMA, ["key"], rows_per_bucket=400)
    initial_df = spark.range(size).selectExpr(
        "string(id) AS key", "0 AS value", "0 AS part"
    )
    table.update(as_upserts(initial_df))
    files_before = data_files(place)

    batch_df = changes_frame(spark, ("7", 1, 0, 1), ("1500", 1, 0, 1))
    matched_df = table.rows_with_keys_of(batch_df)
    assert 0 < count_scanned_files(matched_df) <= 2 == matched_df.count()
    table.update(batch_df)
    (new_file,) = data_files(place).items() - files_before.items()
    assert spark.read.parquet(new_file[0]).count() == 2


def count_scanned_files(df):
    """Count the files in the DataFrame's Parquet scans after partition pruning."""
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    leaves = (scans.apply(i) for i in range(scans.size()))
    listings = (
        leaf.selectedPartitions() for leaf in leaves if "parquet" in leaf.nodeName()
    )
    return sum(listing.totalNumberOfFiles() for listing in listings)


@pytest.mark.parametrize("dated_by", [None, "day"])
def test_failed_write_preserves_rows_and_interrupted_copy_is_recovered(
    spark, warehouse, dated_by
):
    def make_dated_df(value):
        return spark.range(3).selectExpr(
            f"{value} AS value", "make_date(2026, id + 1, 9) AS day"
        )

    table = warehouse.published("gold", "trial", dated_by)
    assert table.write(make_dated_df("1L")) == {"row_count": 3}
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.write(make_dated_df("1 div (id - 2)"))
    assert collect_rows(spark.read.parquet(table.folder.path), "value") == [(1,)] * 3

    with mock.patch.object(PublishedTable, "_load", side_effect=SimulatedJobFailure):
        with pytest.raises(SimulatedJobFailure):
            table.write(make_dated_df("2L"))
    assert collect_rows(table.read()) == collect_rows(make_dated_df("2L"))
    table.write(make_dated_df("3L").limit(0))
    assert (table.read().columns, table.read().count()) == (["value", "day"], 0)


def test_has_data_ignores_files_hidden_from_spark(place):
    for name in ("_SUCCESS", "_temporary/0/part.parquet", ".staging/part.parquet"):
        (place / name).touch()
    assert not place.has_data()
    (place / "day=1" / "part.parquet").touch()
    assert place.has_data()


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(new_scratch_dir(spark, "trial").path).parent == checkpoint_dir
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before
    assert materialized_df.count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
