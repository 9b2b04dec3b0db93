"""Tests that subsequent incremental runs recompute only changed rows and write them once."""

from datetime import date
from unittest import mock

import pytest

from tallyhouse.defaults import AS_OF
from tallyhouse.maintenance.appended_table import AppendOnlyTable
from tallyhouse.maintenance.keyed_table import as_upserts
from tallyhouse.operators.frames import literal_frame
from tallyhouse.plans.incremental import IncrementalBuild
from tallyhouse.silver import budget
from tallyhouse.sources import bronze
from tallyhouse.sources.schemas import PAYEES, TRANSACTIONS
from tests.support import as_frame, collect_rows, run_timestamp, write_folder


def landed_rows(run_day, *records):
    return [
        {"_budget_id": "b", "_ingested_at": run_timestamp(run_day), **record}
        for record in records
    ]


def transaction_row(key, payee_id, month=1):
    return {"id": key, "payee_id": payee_id, "date": f"2026-0{month}-09"}


def test_recomputes_only_transactions_with_new_versions_or_payee_names(
    spark, warehouse, tmp_path
):
    data_dir = write_folder(
        tmp_path / "data",
        budget_payees=landed_rows(
            2, {"id": "p", "name": "Same"}, {"id": "q", "name": "Old"}
        ),
        budget_transactions=landed_rows(
            2,
            transaction_row("kept", "p"),
            transaction_row("moved", "p", 2),
            transaction_row("renamed", "q"),
            transaction_row("found", "r"),
        ),
    )
    build = IncrementalBuild.open(spark, data_dir, warehouse.root.path, AS_OF)
    build.run_or_raise(["+silver_transactions"])

    payee_names = {"p": "Same", "q": "New", "r": "Late"}
    payees = landed_rows(
        3, *({"id": key, "name": name} for key, name in payee_names.items())
    )
    versions = landed_rows(3, transaction_row("moved", "p", 3)) + landed_rows(
        1, transaction_row("kept", "q")
    )
    bronze.append(warehouse, {PAYEES: as_frame(spark, "budget_payees", payees)})
    bronze.append(
        warehouse, {TRANSACTIONS: as_frame(spark, "budget_transactions", versions)}
    )
    with mock.patch.object(
        budget, "current_in_groups", wraps=budget.current_in_groups
    ) as spy:
        result_df = build.run_or_raise(["+silver_transactions"])[
            "silver_transactions"
        ].table

    assert collect_rows(
        result_df, "transaction_id", "payee_name", "transaction_date"
    ) == [
        ("found", "Late", date(2026, 1, 9)),
        ("kept", "Same", date(2026, 1, 9)),
        ("moved", "Same", date(2026, 3, 9)),
        ("renamed", "New", date(2026, 1, 9)),
    ]
    assert set(collect_rows(spy.call_args.args[0], "id")) == {
        ("found",),
        ("moved",),
        ("renamed",),
    }
    assert not warehouse.published("silver", "silver_transactions").staging.exists()


def test_failed_update_preserves_existing_rows_and_clears_label(spark, warehouse):
    def make_df(value, month):
        return spark.range(3).selectExpr(
            f"{value} AS value", f"make_date(2026, {month}, 9) AS day"
        )

    table = warehouse.published("gold", "trial", "day")
    table.update(make_df("1L", "nullif(id, 0)"))
    table.set_label("first")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.update(make_df("1 div (id - 2)", "id + 1"))
    assert collect_rows(spark.read.parquet(table.folder.path), "value") == [(1,)] * 3
    assert table.label() is None

    for df in (
        make_df("2L", "id + 2"),
        make_df("3L", "1").limit(0),
        make_df("4L", "nullif(id, 0)"),
    ):
        assert table.update(df) == {"row_count": df.count()}
        assert collect_rows(table.read()) == collect_rows(df)
    table.set_label("another")
    assert table.label() == "another"


def test_segment_merge_deduplicates_initial_load(spark, place):
    schema = "key string, time int"
    table = AppendOnlyTable(
        place, schema, ["key"], segments_per_merge=2, latest_by=["time"]
    )
    table.begin_with(literal_frame(spark, [("a", 1), ("a", 3), ("a", 2)], schema))
    assert collect_rows(table.read()) == [("a", 3)]
    new_rows = [(key, 1) for key in "bcd"]
    table.update(as_upserts(literal_frame(spark, new_rows, schema)))
    assert collect_rows(table.entered()) == [("a", 3), *new_rows]
