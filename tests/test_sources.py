"""Tests for the plan CSV, schema drift and legacy migration. The malformed files are synthetic."""

import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.build import ModelStatus, build_table, load_plan_csv
from tallyhouse.silver import budget, ledger
from tallyhouse.sources import bronze, legacy, schemas
from tallyhouse.sources.bronze import Bronze
from tallyhouse.sources.drift import (
    MissingSourceError,
    list_files,
    read_with_schema_drift,
    read_files,
)
from tallyhouse.sources.plan_sheet import summarize_plan, read_plan_csv
from tallyhouse.sources.schemas import FLAG, REAL, WHOLE, make_struct
from tests.support import data_files, collect_rows, run_timestamp

HEADER = "budget_id,category_id," + ",".join(
    f"2027-{month:02}-01" for month in range(1, 13)
)


def write_csv(folder: Path, *lines: str) -> str:
    (folder / "plan.csv").write_text("\n".join(lines) + "\n")
    return str(folder / "plan.csv")


def write_parquet(path: Path, **columns) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def test_plan_csv_preserves_blank_and_duplicate_rows(warehouse, tmp_path):
    lines = [
        "b,c,,0,7,,,,,,,,,",
        "b,c,,,,,,,,,,,,-2",
        ",,,,,,,,,,,,,",
        'b,"x, ""y""",,,,,,,,,,,,',
    ]
    path = write_csv(tmp_path, HEADER, *lines)
    result = load_plan_csv(warehouse, path, 2027)
    assert (result.status, result.row_count, result.failed_tests) == (
        ModelStatus.TEST_FAILED,
        4,
        2,
    )
    assert collect_rows(summarize_plan(result.table)) == [
        (None, None, 1, 0, None, None, False),
        ("b", "c", 2, 3, date(2027, 2, 1), 5, True),
        ("b", 'x, "y"', 1, 0, None, None, False),
    ]
    assert collect_rows(
        budget.budget_targets(result.table), "budget_month", "budget_amount"
    ) == [
        (date(2027, 2, 1), 0.0),
        (date(2027, 3, 1), 7.0),
        (date(2027, 12, 1), -2.0),
    ]


@pytest.mark.parametrize(
    "lines",
    [
        (HEADER, "b,c,ten" + "," * 11),
        (HEADER.replace("2027", "2026"), "b,c,1" + "," * 11),
    ],
)
def test_plan_csv_rejects_malformed_values_and_wrong_year(spark, tmp_path, lines):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_plan_csv(spark, write_csv(tmp_path, *lines), 2027).collect()


def test_files_with_schema_drift_are_read_as_one_table(spark, tmp_path):
    folder = tmp_path / "with space and 100%"
    write_parquet(
        folder / "a.parquet", id=["1"], n=[7], note=pa.array([None], pa.int32())
    )
    write_parquet(
        folder / "b.parquet",
        note=pa.nulls(2),
        n=[8.0, None],
        ID=[2.0, 2.5],
        more=[1, 2],
    )
    write_parquet(
        folder / "c.parquet", id=[3], n=["9.0"], note=["x"], ok=["Yes"], rate=["12d"]
    )
    write_parquet(
        folder / "deep" / "d.parquet", id=["4"], n=["?"], note=[{"k": 1}], rate=[2]
    )
    df = read_with_schema_drift(
        spark, str(folder), make_struct("id", "note", n=WHOLE, ok=FLAG, rate=REAL)
    )
    assert collect_rows(df) == [
        ("1", None, 7, None, None),
        ("2", None, 8, None, None),
        ("2.5", None, None, None, None),
        ("3", "x", 9, True, None),
        ("4", '{"k":1}', None, None, 2.0),
    ]


def test_empty_folder_raises_missing_source_error(spark, tmp_path):
    with pytest.raises(MissingSourceError):
        read_with_schema_drift(spark, str(tmp_path), make_struct("id"))
    with pytest.raises(MissingSourceError, match="budget_payees"):
        Bronze.open(spark, str(tmp_path)).read(schemas.PAYEES)


def test_migration_routes_files_by_name_and_is_idempotent(
    warehouse, place, tmp_path, caplog
):
    names = [
        "b1_months_1",
        "b1_categorymonths_1",
        "months_categories_2",
        "b1_category_groups_1",
    ]
    for month, name in enumerate([*names, "b1_months_2", "b1_old_months_1"], start=1):
        path = tmp_path / "flat" / f"{name}.parquet"
        write_parquet(
            path, _budget_id=["b1", "b1"], _ingested_at=[run_timestamp(1, month)] * 2
        )
    files_before = data_files(place / "flat")

    for _ in range(2):
        legacy.migrate(str(tmp_path / "flat"), "budget", warehouse)

    assert collect_rows(legacy.budget_inventory(warehouse)) == [
        ("categories", date(2026, 3, 1), 2, 1),
        ("category_groups", date(2026, 4, 1), 2, 1),
        ("categorymonths", date(2026, 2, 1), 2, 1),
        ("months", date(2026, 1, 1), 2, 1),
        ("months", date(2026, 5, 1), 2, 1),
    ]
    assert (
        "ingest_month=2026-05-01" in warehouse.bronze("budget", "months").child_names()
    )
    assert "b1_old_months_1.parquet is named for no entity" in caplog.text
    assert data_files(place / "flat") == files_before


def test_migrated_ledger_records_are_parsed_into_silver(warehouse, tmp_path):
    write_parquet(
        tmp_path / "flat" / "invoices_1.parquet",
        Id=["1", "2"],
        TotalAmt=[12.5, None],
        CustomerRef=[
            json.dumps({"value": "9", "name": 'Ash "&" Oak'}),
            '{"value": "cut',
        ],
        PrivateNote=['{"not": "nested"}', None],
        BillEmail=pa.array([None, None], pa.int32()),
        _ingested_at=[run_timestamp(1)] * 2,
    )
    legacy.migrate(str(tmp_path / "flat"), "ledger", warehouse)
    invoices = ledger.invoices(bronze.read_landed_rows(warehouse, schemas.INVOICES))
    assert collect_rows(
        invoices, "invoice_id", "customer_name", "total_amount", "private_note"
    ) == [
        ("1", 'Ash "&" Oak', 12.5, '{"not": "nested"}'),
        ("2", None, None, None),
    ]


def test_migration_preserves_undeclared_columns(warehouse, tmp_path):
    metadata = {"_ingested_at": [run_timestamp(1)]}
    write_parquet(
        tmp_path / "flat" / "b_payees_1.parquet", id=["1"], rank=[7], **metadata
    )
    write_parquet(
        tmp_path / "flat" / "b_payees_2.parquet", id=[2], where=[{"x": 1}], **metadata
    )
    legacy.migrate(str(tmp_path / "flat"), "budget", warehouse)
    payees = bronze.read_landed_rows(warehouse, schemas.PAYEES).select(
        "id", "_undeclared"
    )
    assert dict(payees.collect()) == {"1": {"rank": "7"}, "2": {"where": '{"x":1}'}}


def test_files_are_read_in_bounded_batches(spark, tmp_path):
    for i in range(7):
        write_parquet(tmp_path / f"{i}.parquet", n=[[int, float, str][i % 3](i)])
    df = read_files(
        list_files(spark, str(tmp_path)), make_struct(n=WHOLE), files_per_batch=3
    )
    assert collect_rows(df) == [(i,) for i in range(7)]


def test_silver_is_built_from_history_with_schema_drift(spark, tmp_path):
    metadata = {"_budget_id": ["b"], "_ingested_at": [run_timestamp(1)]}
    folder = "budget_payees.parquet"
    for key, account in {"1": pa.array([None], pa.int32()), "2": ["a"]}.items():
        write_parquet(
            tmp_path / folder / key, id=[key], transfer_account_id=account, **metadata
        )
    payees = build_table(spark, str(tmp_path), None, "silver_payees")
    assert collect_rows(payees, "payee_id", "transfer_account_id") == [
        ("1", None),
        ("2", "a"),
    ]
