"""Tests for when ingestion commits rows and watermarks. Failed and corrupt inputs are synthetic."""

import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from tallyhouse.ingest import queries
from tallyhouse.ingest.job import Ingest
from tallyhouse.ingest.marks import WATERMARK_SCHEMA, WatermarkStore
from tallyhouse.ingest.sources import SOURCES
from tallyhouse.operators.frames import literal_frame
from tallyhouse.sources import bronze, schemas
from tallyhouse.storage.scratch import materialize_as_table
from tests.support import as_frame, data_files, collect_rows, run_timestamp

NOON = "2026-01-01T12:00:00Z"


def responses(spark, *rows):
    columns = ("source", "endpoint", "request_key", "run_stamp", "status", "body")
    records = [
        {"response_id": n, **dict(zip(columns, row))} for n, row in enumerate(rows)
    ]
    return as_frame(spark, "api_responses", records)


def budget_detail_response(day, cursor, *transactions, status=200):
    body = {
        "data": {"server_knowledge": cursor, "budget": {"transactions": transactions}}
    }
    return "budget", "budget_detail", "b1", run_timestamp(day), status, body


def stored_watermarks(source, watermarks):
    return "store", "marks", source, run_timestamp(1), 200, watermarks


def test_failed_run_writes_rows_without_advancing_the_cursor(spark, warehouse):
    responses_df = responses(
        spark,
        stored_watermarks("budget", {"b1": 1, "idle": 4}),
        budget_detail_response(1, 10, {"id": "t1"}),
        budget_detail_response(2, 20, {"id": "t2"}),
        budget_detail_response(2, 30, {"id": "never"}, status=500),
    )
    ingest = Ingest(SOURCES["budget"], responses_df, warehouse)
    assert ingest.run() == {run_timestamp(1): 0, run_timestamp(2): 1}
    assert collect_rows(
        bronze.read_landed_rows(warehouse, schemas.TRANSACTIONS), "id"
    ) == [("t1",), ("t2",)]
    assert collect_rows(ingest.marks.saved()) == [("b1", 10, None), ("idle", 4, None)]
    assert (warehouse.root / "bronze" / "budget").child_names() == ["transactions"]


def test_restart_ingests_only_new_runs(spark, warehouse):
    first = budget_detail_response(1, 10, {"id": "t1"})
    second = budget_detail_response(2, 5, {"id": "t2"})
    Ingest(SOURCES["budget"], responses(spark, first), warehouse).run()
    ingest = Ingest(SOURCES["budget"], responses(spark, first, second), warehouse)
    assert list(ingest.run()) == [run_timestamp(2)]
    assert collect_rows(ingest.marks.saved()) == [("b1", 5, None)]

    files_before = data_files(warehouse.root)
    assert ingest.run() == {}
    assert data_files(warehouse.root) == files_before


def test_interrupt_before_cursor_commit_loses_no_data(spark, warehouse):
    def interrupt(watermarks, runs):
        raise KeyboardInterrupt

    responses_df = responses(spark, budget_detail_response(1, 10, {"id": "t1"}))
    with pytest.raises(KeyboardInterrupt):
        Ingest(
            replace(SOURCES["budget"], advance=interrupt), responses_df, warehouse
        ).run()
    restarted = Ingest(SOURCES["budget"], responses_df, warehouse)
    assert restarted.marks.saved() is None

    restarted.run()
    assert collect_rows(
        bronze.read_landed_rows(warehouse, schemas.TRANSACTIONS), "id"
    ) == [("t1",), ("t1",)]
    assert collect_rows(restarted.marks.saved()) == [("b1", 10, None)]


def test_malformed_record_does_not_affect_other_records(spark, warehouse):
    records = [
        {"id": 1, "amount": "-5", "deleted": "yes"},
        7,
        {"id": "x", "amount": 1500.0},
        None,
    ]
    Ingest(
        SOURCES["budget"],
        responses(spark, budget_detail_response(1, 1, *records)),
        warehouse,
    ).run()
    bronze_df = bronze.read_landed_rows(warehouse, schemas.TRANSACTIONS)
    assert collect_rows(bronze_df, "_position", "id", "amount", "deleted") == [
        (0, "1", -5, True),
        (1, None, None, None),
        (2, "x", 1500, None),
        (3, None, None, None),
    ]


def test_ledger_fields_are_stored_as_columns_and_nested_fields_as_json(
    spark, warehouse
):
    invoice = {
        "Id": "7",
        "TotalAmt": 1.5,
        "CustomerRef": {"value": "9"},
        "Undeclared": [1],
    }
    page = ("ledger", "ledger_page", "invoices", run_timestamp(1), 200, [invoice])
    Ingest(SOURCES["ledger"], responses(spark, page), warehouse).run()
    row = bronze.read_landed_rows(warehouse, schemas.INVOICES).first()
    assert (row.Id, row.TotalAmt, row.CustomerRef) == ("7", "1.5", '{"value":"9"}')
    assert json.loads(row["_payload"]) == invoice
    assert row["_undeclared"] == {"Undeclared": "[1]"}


def test_sensor_watermarks_respect_labels_and_lookback_window(spark, warehouse):
    state = {"entity_id": "busy", "last_updated": "2026-03-30T20:00:00-05:00"}
    stale_watermark = "2026-01-01T00:00:00Z"
    responses_df = responses(
        spark,
        stored_watermarks(
            "sensor", {"idle": stale_watermark, "unlabelled": stale_watermark}
        ),
        ("sensor", "entity_list", None, run_timestamp(31, 3), 200, ["busy", "idle"]),
        (
            "sensor",
            "state_history",
            "busy",
            run_timestamp(31, 3),
            200,
            [[state], [state]],
        ),
        ("sensor", "state_history", "unlabelled", run_timestamp(31, 3), 200, [[state]]),
    )
    ingest = Ingest(SOURCES["sensor"], responses_df, warehouse)
    ingest.run()
    assert bronze.read_landed_rows(warehouse, schemas.SENSOR_STATES).count() == 1
    assert collect_rows(ingest.marks.saved(), "mark_key", "mark_at") == [
        ("busy", datetime(2026, 3, 31, 1)),
        ("idle", datetime(2026, 3, 1, 12)),
    ]


def test_malformed_run_timestamp_fails_before_writing(spark, warehouse):
    responses_df = responses(
        spark, ("time", "time_entries", "1", "../up", 200, {"timeEntries": [{}]})
    )
    with pytest.raises(Exception, match="CANNOT_PARSE_TIMESTAMP"):
        Ingest(SOURCES["time"], responses_df, warehouse).run()
    assert not warehouse.root.exists()


def test_uncommitted_watermarks_are_ignored_and_corrupt_ones_force_full_load(
    spark, warehouse, caplog
):
    store = WatermarkStore(warehouse, "budget")
    store.save(literal_frame(spark, [("b1", 3, None)], WATERMARK_SCHEMA))
    versions_dir = warehouse.state("budget") / "marks"
    (versions_dir / "000000002").replace(
        literal_frame(spark, [("b1", 99, None)], WATERMARK_SCHEMA)
    )
    assert collect_rows(store.saved()) == [("b1", 3, None)]

    for path in Path(versions_dir.path).glob("000000001/*.parquet"):
        path.write_bytes(b"no longer parquet")
    assert collect_rows(store.saved()) == []
    assert "corrupt" in caplog.text


def test_corrupt_captured_watermarks_are_logged(spark, folders, caplog):
    queries.load_stored_marks(spark, folders["awkward"])
    assert "1 stored budget mark documents are corrupt" in caplog.text
    assert "1 stored sensor mark documents are corrupt" in caplog.text


def test_failed_responses_are_quarantined_with_their_bodies(spark, folders, warehouse):
    validation_df = queries.validate_responses(
        spark, folders["awkward"], warehouse.root.path
    )
    failed_df = validation_df.filter("verdict NOT IN ('usable', 'throttled')")
    responses_df = spark.read.parquet(f"{folders['awkward']}/api_responses.parquet")
    expected = collect_rows(
        responses_df.join(failed_df, "response_id"), "verdict", "body"
    )
    quarantined_df = spark.read.parquet(warehouse.table("quarantine", "responses").path)
    assert expected
    assert collect_rows(quarantined_df, "verdict", "body") == expected


def test_repeated_ledger_extract_returns_no_rows(spark, folders, warehouse):
    extracted_count = queries.ledger_delta_extract(
        spark, folders["awkward"], warehouse.root.path
    ).count()
    assert (
        sum(
            bronze.read_landed_rows(warehouse, t).count() for t in schemas.LEDGER_TABLES
        )
        == extracted_count
        > 0
    )
    assert queries.ledger_delta_extract(
        spark, folders["awkward"], warehouse.root.path
    ).isEmpty()


def test_late_response_is_ingested_once_and_its_run_is_reevaluated(spark, warehouse):
    def run_ingest(*rows):
        ingest = Ingest(SOURCES["budget"], responses(spark, *rows), warehouse)
        ingest.run(runs_per_commit=1)
        bronze_rows = collect_rows(
            bronze.read_landed_rows(warehouse, schemas.TRANSACTIONS), "id"
        )
        return [key for (key,) in bronze_rows], ingest.marks.saved().first().cursor

    rows = [
        budget_detail_response(1, 10, {"id": "t1"}),
        budget_detail_response(2, 20, {"id": "t2"}),
    ]
    assert run_ingest(*rows) == (["t1", "t2"], 20)
    rows.append(budget_detail_response(1, 11, {"id": "late"}))
    assert run_ingest(*rows) == (["late", "t1", "t2"], 20)
    rows.append(budget_detail_response(2, 21, status=500))
    assert run_ingest(*rows) == run_ingest(*rows) == (["late", "t1", "t2"], 11)


def labels(day, *entities):
    return "sensor", "entity_list", None, run_timestamp(day), 200, list(entities)


def state_history_response(day, entity):
    return (
        "sensor",
        "state_history",
        entity,
        run_timestamp(day),
        200,
        [[{"last_updated": NOON}]],
    )


def test_state_history_is_ingested_when_its_entity_label_arrives_late(spark, warehouse):
    rows = [
        labels(1, "a"),
        state_history_response(1, "a"),
        state_history_response(1, "b"),
    ]
    for batch in (rows, [*rows, labels(1, "b")]):
        Ingest(SOURCES["sensor"], responses(spark, *batch), warehouse).run()
    bronze_df = bronze.read_landed_rows(warehouse, schemas.SENSOR_STATES)
    assert collect_rows(bronze_df, "_requested_entity") == [("a",), ("b",)]


@pytest.mark.parametrize("runs_per_commit", [1, 2, 100])
def test_watermark_is_retained_when_a_run_omits_its_entity(
    spark, warehouse, runs_per_commit
):
    responses_df = responses(
        spark,
        labels(1, "a"),
        state_history_response(1, "a"),
        labels(2, "b"),
        labels(3, "a"),
    )
    ingest = Ingest(SOURCES["sensor"], responses_df, warehouse)
    ingest.run(runs_per_commit)
    assert collect_rows(ingest.marks.saved()) == [("a", None, datetime(2026, 1, 1, 12))]


def test_ledger_report_includes_previously_ingested_runs(spark, folders, warehouse):
    first, second = (
        collect_rows(
            queries.ingest_ledger(spark, folders["awkward"], warehouse.root.path)
        )
        for _ in range(2)
    )
    assert first == second != []


def test_month_categories_are_stored_separately_and_long_strings_are_not_truncated(
    spark, warehouse
):
    month = {
        "month": "2026-01-01",
        "note": "x" * 21_000_000,
        "categories": [{"id": "c"}],
        "new": 1,
    }
    body = {"data": {"budget": {"months": [month]}}}
    responses_df = responses(
        spark, ("budget", "budget_detail", "b1", run_timestamp(1), 200, body)
    )
    assert (
        Ingest(SOURCES["budget"], materialize_as_table(responses_df), warehouse).run()[
            run_timestamp(1)
        ]
        == 0
    )
    bronze_df = bronze.read_landed_rows(warehouse, schemas.MONTHS).selectExpr(
        "length(note)", "_undeclared"
    )
    assert tuple(bronze_df.first()) == (21_000_000, {"new": "1"})
    assert bronze.read_landed_rows(warehouse, schemas.CATEGORY_MONTHS).count() == 1
