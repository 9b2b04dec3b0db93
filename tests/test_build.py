"""Tests for builds and refreshes: dependency order, model selection and failure handling."""

import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.defaults import AS_OF
from tallyhouse.plans.build import Build, ModelStatus, build_table
from tallyhouse.plans.models import MODELS
from tallyhouse.plans.selection import select
from tallyhouse.quality.data_tests import count_failures, not_null, unique
from tallyhouse.sources.bronze import Bronze
from tallyhouse.sources.data_folder import DataFolder
from tallyhouse.sources.drift import MissingSourceError
from tallyhouse.sql_definitions import load_definition
from tests.awkward_data import make_edge_case_tables
from tests.support import (
    as_frame,
    data_files,
    run_sql,
    run_timestamp,
    write_folder,
)


def select_model_names(*selectors):
    return [model.name for model in select(selectors)]


def test_models_are_in_topological_order():
    for index, model in enumerate(MODELS.values()):
        assert set(model.parents) <= set(list(MODELS)[:index])
    assert (len(MODELS), sum(len(model.tests) for model in MODELS.values())) == (27, 29)


def test_selectors_follow_the_dependency_graph():
    assert select_model_names("+gold_categories") == [
        "silver_category_groups",
        "silver_categories",
        "gold_categories",
    ]
    assert select_model_names("budget_plan+") == [
        "budget_plan",
        "silver_budget_targets",
        "gold_budget",
    ]
    assert select_model_names("gold_p*", "gold_plans") == ["gold_plans", "gold_payees"]
    with pytest.raises(ValueError, match="gold_nothing"):
        select(["gold_nothing"])


def test_data_tests_count_null_rows_and_duplicate_values(spark):
    rows = [{"id": key} for key in ("a", "a", "a", "b", "", None, None)]
    tests = not_null("id") + unique("id")
    assert list(
        count_failures(as_frame(spark, "time_entries", rows), tests).values()
    ) == [2, 1]


def test_failed_data_test_blocks_all_downstream_models(spark, folders, warehouse):
    build = Build.open(spark, folders["awkward"], warehouse.root.path, AS_OF)
    outcomes = build.run(["budget_plan+"])
    assert [(o.status, o.blocked_by) for o in outcomes.values()] == [
        (ModelStatus.TEST_FAILED, None),
        (ModelStatus.SKIPPED, "budget_plan"),
        (ModelStatus.SKIPPED, "budget_plan"),
    ]
    assert warehouse.root.child_names() == ["seeds"]


def test_missing_source_fails_only_dependent_models(
    spark, folders, warehouse, tmp_path
):
    data = DataFolder(
        spark, folders["sample"], {"budget_payees": str(tmp_path / "nowhere")}
    )
    outcomes = Build(Bronze(data, warehouse), AS_OF).run(
        ["+gold_payees", "+gold_plans"]
    )
    assert isinstance(outcomes["silver_payees"].error, MissingSourceError)
    assert outcomes["gold_payees"].blocked_by == "silver_payees"
    assert (warehouse.root / "silver").child_names() == ["silver_budgets"]
    assert (warehouse.root / "gold").child_names() == ["gold_plans"]


def test_partial_build_reads_unselected_tables_without_rewriting_them(
    spark, folders, warehouse
):
    first_run = Build.open(spark, folders["sample"], warehouse.root.path, AS_OF).run(
        ["+gold_payees"]
    )
    silver_files = data_files(warehouse.root / "silver")
    rerun = Build.open(spark, folders["empty"], warehouse.root.path, AS_OF).run(
        ["gold_payees"]
    )
    assert rerun["gold_payees"].table.count() == first_run["gold_payees"].row_count > 0
    assert data_files(warehouse.root / "silver") == silver_files


def test_malformed_timestamp_fails_model_and_preserves_existing_table(
    spark, warehouse, tmp_path
):
    valid_row = {"id": "p", "_budget_id": "b", "_ingested_at": run_timestamp(1)}
    valid_dir = write_folder(tmp_path / "sound", budget_payees=[valid_row])
    table = build_table(spark, valid_dir, warehouse.root.path, "silver_payees")

    # The timestamp is deliberately malformed and sorts before the valid one.
    invalid_dir = write_folder(
        tmp_path / "faulty",
        budget_payees=[valid_row, {**valid_row, "_ingested_at": "1"}],
    )
    with pytest.raises(Exception, match="CANNOT_PARSE_TIMESTAMP"):
        build_table(spark, invalid_dir, warehouse.root.path, "silver_payees")
    assert table.count() == 1


LOG_TABLE_BY_KIND = {
    "budgets": "budget_headers",
    "accounts": "budget_accounts",
    "category_groups": "budget_groups",
    "categories": "budget_categories",
    "payees": "budget_payees",
    "transactions": "budget_transactions",
    "months": "budget_months",
    "all": "time_entries",
}


def upsert_sequentially(tables, records):
    """Upsert records into the log tables in arrival order; the later row wins on a key conflict."""
    labelled_entities = {
        (r["run_stamp"], json.loads(r["item"]))
        for r in records
        if r["kind"] == "labels"
    }
    data_records = [record for record in records if record["kind"] != "labels"]
    for record in sorted(data_records, key=lambda r: (r["response_id"], r["place"])):
        kind, key = record["kind"], record["request_key"]
        item = json.loads(record["item"]) or {}
        row = {**item, "_ingested_at": record["run_stamp"]}
        if kind == "objects":
            ledger_row = {
                "id": item.get("Id"),
                "entity": key,
                "payload": json.loads(record["item"]),
            }
            tables["ledger_records"].append(
                {**ledger_row, "_ingested_at": record["run_stamp"]}
            )
        elif kind == "reports" and (record["run_stamp"], key) in labelled_entities:
            tables["sensor_states"].append(row)
        elif kind in LOG_TABLE_BY_KIND:
            if kind != "all":
                row["_budget_id"] = item.get("id") if kind == "budgets" else key
            tables[LOG_TABLE_BY_KIND[kind]] = upsert_row(
                tables[LOG_TABLE_BY_KIND[kind]], row
            )
    return tables


def upsert_row(log, row):
    key_cols = ("_budget_id", "id", "month", "_ingested_at")
    matches = [
        existing
        for existing in log
        if all(existing.get(name) == row.get(name) for name in key_cols)
    ]
    if matches and matches[0].get("categories"):
        row["categories"] = matches[0]["categories"] + (row.get("categories") or [])
    return [existing for existing in log if existing not in matches] + [row]


@pytest.fixture(scope="module")
def enlarged(folders, tmp_path_factory):
    """Return a folder of the edge-case tables with their API responses upserted in plain Python."""
    records = run_sql(
        folders["awkward"], load_definition("response_records")
    ).to_pylist()
    tables = upsert_sequentially(make_edge_case_tables(1), records)
    return write_folder(tmp_path_factory.mktemp("enlarged"), **tables)
