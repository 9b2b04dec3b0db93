"""Tests that streaming and batch results match on the same input, across restarts and failures."""

import random
import time
import uuid
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.silver.snapshot import Snapshot
from tallyhouse.sql_definitions import load_definition
from tallyhouse.streaming.landing import LedgerLanding
from tallyhouse.streaming.sensors import (
    HourlyStatistics,
    MotionSessions,
    DeduplicatedReports,
)
from tallyhouse.streaming.transactions import (
    AccountBalances,
    LatestTransactions,
    PlanOverruns,
)
from tests.awkward_data import BUDGETS, make_edge_case_tables
from tests.support import (
    as_table,
    assert_tables_equal,
    sort_rows,
    collect_rows,
    run_sql,
    run_timestamp,
    stop_after_update,
    write_folder,
)

TABLES = make_edge_case_tables(seed=1)
MOTION_SENSOR_ID = "binary_sensor.old_mill_motion"


def get_inbox_path(job):
    return Path(job.folder.path) / "inbox"


def write_inbox_file(job, rows):
    """Atomically write a Parquet file to the job's inbox."""
    get_inbox_path(job).mkdir(exist_ok=True)
    staging_path = get_inbox_path(job) / "_arriving"
    pq.write_table(as_table(job.log, rows), staging_path)
    staging_path.rename(get_inbox_path(job) / f"{uuid.uuid4().hex}.parquet")


def deliver_files(job, *files):
    for rows in files:
        write_inbox_file(job, rows)
    job.catch_up(job.arrivals(str(get_inbox_path(job)), files_per_batch=1))
    return job


def stream_with_restarts(job_factory, failing_update=None):
    """Stream a randomly ordered log over three runs, optionally failing partway through the second."""
    rows = TABLES[job_factory().log]
    rows = random.Random(2).sample(rows, len(rows))
    deliver_files(job_factory(), rows[0::3])
    if failing_update is None:
        deliver_files(job_factory(), rows[1::3], [])
    else:
        with stop_after_update(failing_update), pytest.raises(StreamingQueryException):
            deliver_files(job_factory(), rows[1::3])
    return deliver_files(job_factory(), rows[2::3] + rows[:50])


def parse_utc_timestamp(text):
    try:
        timestamp = datetime.fromisoformat(text or "")
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def test_latest_transactions(folders, place):
    result = stream_with_restarts(lambda: LatestTransactions(place)).result()
    expected = run_sql(folders["awkward"], load_definition("silver_transactions"))
    assert_tables_equal(result, expected.select(result.columns))


@pytest.mark.parametrize("failing_update", [1, 2])
def test_account_balances_apply_retried_batch_exactly_once(
    folders, place, failing_update
):
    rows_by_account = defaultdict(list)
    for row in run_sql(
        folders["awkward"], load_definition("live_transactions")
    ).to_pylist():
        rows_by_account[row["budget_id"], row["account_id"]].append(row)

    def sum_amounts(rows):
        return float(sum(row["milliunits"] or 0 for row in rows)) / 1000

    expected = [
        (
            *account,
            len(rows),
            sum_amounts(rows),
            sum_amounts(r for r in rows if r["cleared"] == "uncleared"),
        )
        for account, rows in rows_by_account.items()
    ]
    job = stream_with_restarts(lambda: AccountBalances(place), failing_update)
    assert collect_rows(job.result()) == sort_rows(expected)


def test_account_balance_is_deleted_when_no_transactions_remain(place):
    transaction = {"id": "t", "_budget_id": "b", "amount": 500, "account_id": "old"}
    job = deliver_files(
        AccountBalances(place), [{**transaction, "_ingested_at": run_timestamp(1)}]
    )
    deliver_files(
        job, [{**transaction, "account_id": None, "_ingested_at": run_timestamp(2)}]
    )
    assert collect_rows(job.result()) == [("b", None, 1, 0.5, 0.0)]


def test_plan_overruns_are_inserted_and_retracted(spark, place, tmp_path):
    targets = {f"m2026_{month:02}": 5 for month in range(1, 10)}
    plan_rows = [
        {"budget_id": b, "category_id": f"c{c}", **targets}
        for b in BUDGETS
        for c in "1234"
    ]
    data_dir = write_folder(tmp_path / "data", **{**TABLES, "budget_plan": plan_rows})
    planned = run_sql(data_dir, load_definition("planned_milliunits"))
    plan = {row[:3]: int(row[3]) for row in collect_rows(planned)}
    expected = [
        (*key, count, (int(spent) - plan[tuple(key)]) / 1000)
        for *key, spent, count in collect_rows(
            run_sql(data_dir, load_definition("category_month_spend"))
        )
        if spent > plan.get(tuple(key), spent)
    ]
    job = stream_with_restarts(
        lambda: PlanOverruns(place, Snapshot.open(spark, data_dir)), 2
    )
    assert expected
    assert collect_rows(job.result().drop("planned", "spend")) == expected


def test_overrun_is_retracted_after_refund_or_plan_increase(spark, place, tmp_path):
    metadata = {"_budget_id": "b", "_ingested_at": run_timestamp(1)}

    def make_job_with_plan(amount):
        data_dir = write_folder(
            tmp_path / f"plan-{amount}",
            budget_headers=[{"id": "b", **metadata}],
            budget_payees=[{"id": "p", **metadata}],
            budget_categories=[{"id": "c", "name": "Food", **metadata}],
            budget_plan=[
                {
                    "budget_id": "b",
                    "category_id": "c",
                    "m2026_01": amount,
                    "m2026_02": 5,
                }
            ],
        )
        return PlanOverruns(place, Snapshot.open(spark, data_dir))

    def transaction_row(day, amount):
        ids = {"id": day, "payee_id": "p", "category_id": "c"}
        return {**ids, "date": day, "amount": amount, **metadata}

    job = deliver_files(
        make_job_with_plan(5),
        [transaction_row("2026-01-02", -6_000), transaction_row("2026-02-02", -7_000)],
    )
    assert collect_rows(job.result(), "overrun") == [(1.0,), (2.0,)]
    assert collect_rows(
        deliver_files(job, [transaction_row("2026-02-09", 2_000)]).result(), "overrun"
    ) == [(1.0,)]
    assert deliver_files(make_job_with_plan(6), []).result().isEmpty()


def test_micro_batches_enable_adaptive_execution_for_skew_handling(place):
    aqe_settings = []

    class LatestTransactionsSpy(LatestTransactions):
        def take_batch(self, batch_df, batch_id):
            aqe_settings.append(
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
            )

    deliver_files(LatestTransactionsSpy(place), [{"id": "t"}])
    assert aqe_settings == ["true"]


def test_sensor_reports_are_deduplicated(place):
    job = stream_with_restarts(lambda: DeduplicatedReports(place))
    columns = ("entity_id", "last_updated", "state", "attributes")
    rows = collect_rows(as_table(job.log, TABLES[job.log]), *columns)
    valid_rows = {row for row in rows if parse_utc_timestamp(row[1])}

    output_rows = collect_rows(job.result(), *columns)
    assert [row[:2] for row in output_rows] == sorted({row[:2] for row in valid_rows})
    assert set(output_rows) <= valid_rows
    assert set(collect_rows(job.set_aside(), *columns)) == set(rows) - valid_rows


def motion_events(*minute_offsets):
    times = (
        datetime(2026, 8, 1, 23, 45) + timedelta(minutes=offset)
        for offset in minute_offsets
    )
    return [
        {"entity_id": MOTION_SENSOR_ID, "state": "on", "last_updated": t.isoformat()}
        for t in times
    ]


@pytest.mark.parametrize(
    ("job_class", "column", "expected"),
    [
        (
            DeduplicatedReports,
            "last_updated",
            [row["last_updated"] for row in motion_events(0, 5, 500_000)],
        ),
        (HourlyStatistics, "observation_count", [1, 2]),
        (MotionSessions, "detection_count", [1, 2]),
    ],
)
def test_report_arriving_a_year_late_is_counted_once(
    place, job_class, column, expected
):
    job = deliver_files(job_class(place), motion_events(0, 0, 500_000))
    deliver_files(job, motion_events(0, 5))
    assert collect_rows(job.result(), column) == [(value,) for value in expected]


def test_hourly_statistics(place):
    numeric_states = {
        "20.5": 20.5,
        "21": 21.0,
        " 19.25 ": 19.25,
        "2e1": 20.0,
        "0": 0.0,
        "-4.5": -4.5,
    }
    hourly_observations = defaultdict(set)
    for row in TABLES["sensor_states"]:
        if event_time := parse_utc_timestamp(row["last_updated"]):
            hour = event_time.replace(minute=0, second=0, microsecond=0)
            hourly_observations[row["entity_id"], hour].add((event_time, row["state"]))

    expected = []
    for hour, observations in hourly_observations.items():
        values = [
            numeric_states[state]
            for _, state in observations
            if state in numeric_states
        ]
        stats = (
            (min(values), max(values), sum(values) / len(values))
            if values
            else [None] * 3
        )
        expected.append((*hour, len(observations), len(values), *stats))
    job = stream_with_restarts(lambda: HourlyStatistics(place), failing_update=1)
    assert collect_rows(job.result()) == sort_rows(expected)


def test_motion_sessions_apply_retried_batch_exactly_once(place):
    rows = [
        r
        for r in TABLES["sensor_states"]
        if (r["entity_id"], r["state"]) == (MOTION_SENSOR_ID, "on")
    ]
    sessions = []
    for event_time in sorted(
        {parse_utc_timestamp(row["last_updated"]) for row in rows} - {None}
    ):
        if not sessions or event_time - sessions[-1][-1] > timedelta(minutes=10):
            sessions.append([])
        sessions[-1].append(event_time)
    job = stream_with_restarts(lambda: MotionSessions(place), failing_update=1)
    assert collect_rows(job.result()) == [
        (MOTION_SENSOR_ID, s[0], s[-1], len(s)) for s in sessions
    ]


def test_late_event_merges_two_sessions_across_midnight(place):
    job = deliver_files(MotionSessions(place), motion_events(0, 20, 21, 60))
    assert collect_rows(job.result(), "detection_count") == [(1,), (1,), (2,)]
    deliver_files(job, motion_events(10, 20))
    assert collect_rows(
        job.result(), "session_start", "session_end", "detection_count"
    ) == [
        (datetime(2026, 8, 1, 23, 45), datetime(2026, 8, 2, 0, 6), 4),
        (datetime(2026, 8, 2, 0, 45), datetime(2026, 8, 2, 0, 45), 1),
    ]


def test_each_run_ingests_only_new_files(place):
    invoice = {
        "id": "1",
        "entity": "invoices",
        "payload": "{}",
        "_ingested_at": run_timestamp(1),
    }
    payment = {**invoice, "entity": "payments", "_ingested_at": run_timestamp(2)}
    for files in ([[invoice, invoice]], [[payment]], []):
        job = deliver_files(LedgerLanding(place), *files)
    assert [row for row in collect_rows(job.landings_by_start()) if row[2]] == [
        (1, "invoices", 2, 1, run_timestamp(1)),
        (2, "payments", 1, 1, run_timestamp(2)),
    ]
    assert job.landings_by_start().count() == 6


def test_running_job_processes_new_files_and_preserves_session_config(spark, place):
    job = LatestTransactions(place)
    original_settings = spark.conf.getAll
    get_inbox_path(job).mkdir()
    (query,) = job.start(
        job.arrivals(str(get_inbox_path(job))), every="200 milliseconds"
    )
    try:
        write_inbox_file(
            job, [{"id": "t", "_budget_id": "b", "_ingested_at": run_timestamp(1)}]
        )
        deadline = time.monotonic() + 120
        while not job.transactions.table.is_stored() and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(job.result(), "transaction_id") == [("t",)]
    assert spark.conf.getAll == original_settings
