"""Boundary tests for the reports, using inputs small enough to verify by hand."""

from datetime import date, datetime

import pytest

from tallyhouse.reports import queries
from tests.support import collect_rows, run_timestamp, write_folder

INGEST_METADATA = {"_ingested_at": run_timestamp(1)}


def budget_row(key, **members):
    return {"id": key, "_budget_id": "b", **INGEST_METADATA, **members}


def purchase_rows(amount, *dates, **members):
    ids = {"account_id": "a", "payee_id": "p", "category_id": "c"}
    return [
        budget_row(f"{amount}/{index}", date=day, amount=-amount, **ids, **members)
        for index, day in enumerate(dates)
    ]


def ledger_row(entity, key, **members):
    return {"id": key, "entity": entity, "payload": members, **INGEST_METADATA}


def payment_row(key, txn_date, *amounts):
    links = [{"TxnId": "1", "TxnType": "Deposit"}, {"TxnId": "2", "TxnType": "Invoice"}]
    lines = [{"Amount": amount, "LinkedTxn": links} for amount in amounts]
    return ledger_row("payments", key, TxnDate=txn_date, Line=lines)


def entry(start, stop, *tags):
    return {
        "id": f"{start}/{stop}",
        "activity": {"folderId": "w"},
        "duration": {"startedAt": f"2026-03-{start}", "stoppedAt": f"2026-03-{stop}"},
        "note": {"tags": [{"label": tag} for tag in tags]},
        **INGEST_METADATA,
    }


def report(entity_id, time, state, **attributes):
    row = {"entity_id": entity_id, "last_updated": f"2026-08-{time}", "state": state}
    return {**row, "attributes": attributes, **INGEST_METADATA}


@pytest.fixture
def run(spark, tmp_path):
    dimensions = {
        "budget_headers": [budget_row("b")],
        "budget_payees": [budget_row("p")],
        "budget_categories": [budget_row("c", name="Food")],
    }
    return lambda query, **tables: query(
        spark, write_folder(tmp_path, **dimensions, **tables)
    )


def test_overspent_envelope_rollover_resets_to_zero(run):
    plan = {
        "budget_id": "b",
        "category_id": "c",
        "m2026_01": 5,
        "m2026_02": 5,
        "m2026_03": 5,
    }
    purchases = purchase_rows(4_000, "2026-01-09", "2026-03-09") + purchase_rows(
        30_000, "2026-02-09"
    )
    result = run(
        queries.plan_envelope_rollover,
        budget_plan=[plan] * 2,
        budget_transactions=purchases,
    )
    months = [
        row[1:]
        for row in collect_rows(
            result, "month", "carried_in", "carried_out", "shortfall"
        )
    ]
    assert months == [(0, 6, 0), (6, 0, 14), (0, 6, 0), *[(6, 6, 0)] * 9]


def test_duplicate_transactions_pair_only_consecutive_rows_within_three_days(run):
    purchases = purchase_rows(1, "2026-01-01", "2026-01-01", "2026-01-04", "2026-01-08")
    result = run(queries.duplicate_transactions, budget_transactions=purchases)
    assert collect_rows(result, "transaction_id", "earlier_id", "days_apart") == [
        ("1/1", "1/0", 0),
        ("1/2", "1/1", 3),
    ]


def test_charge_is_recurring_when_three_of_four_gaps_are_monthly(run):
    dates = ["2025-09-01", "2025-09-27", "2025-11-01", "2026-01-01", "2026-01-31"]
    purchases = (
        purchase_rows(1, *dates)
        + purchase_rows(2, *dates[1:])
        + purchase_rows(3, *dates[:3])
    )
    result = run(queries.recurring_charges, budget_transactions=purchases)
    assert collect_rows(
        result, "charge_milliunits", "monthly_gaps", "next_expected"
    ) == [(1, 3, date(2026, 2, 28))]


def test_aging_bucket_upper_bounds_are_inclusive(run):
    due_dates = {
        1: "2026-09-03",
        2: "2026-08-04",
        4: "2026-08-03",
        8: "2026-06-05",
        16: "2026-06-04",
    }
    invoices = [
        ledger_row("invoices", str(n), Balance=n, DueDate=day)
        for n, day in due_dates.items()
    ]
    result = run(queries.receivables_aging, ledger_records=invoices)
    assert collect_rows(result) == [
        (None, None, 5, 31, 1, 2, 4, 8, 16, 0, date(2026, 6, 4))
    ]


def test_invoice_settlement_sums_cents_exactly(run):
    records = [
        ledger_row("invoices", "1", TotalAmt=5),
        ledger_row("invoices", "2", TotalAmt="0.80", TxnDate="2026/01/01"),
        payment_row("1", "2026-01-03", 0.1, -9),
        payment_row("2", "2026-01-11", 0.7),
        payment_row("3", "2026-02-01", 1, 1),
        payment_row("4", "someday", 50),
    ]
    assert collect_rows(run(queries.invoice_settlement, ledger_records=records)) == [
        ("1", 5.0, 0.0, 0, None, None, "unpaid"),
        ("2", 0.8, 2.8, 3, date(2026, 1, 11), 10, "settled"),
    ]


def test_customers_are_clustered_transitively_by_email_and_phone(run):
    # The contact details are synthetic.
    def customer_row(key, email, phone):
        address = {"Address": email}
        number = {"FreeFormNumber": phone}
        return ledger_row(
            "customers", key, PrimaryEmailAddr=address, PrimaryPhone=number
        )

    records = [
        customer_row("9", "Desk@example.org ", "n/a"),
        customer_row("11", "desk@example.org", "(555) 01"),
        customer_row("10", "", "555-01"),
        customer_row("3", "55501", "-"),
    ]
    assert collect_rows(
        run(queries.duplicate_customer_clusters, ledger_records=records)
    ) == [
        ("10", "10", 3),
        ("11", "10", 3),
        ("3", "3", 1),
        ("9", "10", 3),
    ]


def test_timesheet_splits_at_midnight_and_counts_overlaps_once(run):
    entries = [
        entry("02T23:00:00", "03T01:00:00"),
        entry("02T23:30:00", "03T00:00:00"),
        entry("03T01:00:00.900", "03T01:00:10.100"),
    ]
    assert collect_rows(run(queries.daily_timesheet, time_entries=entries)) == [
        ("w", date(2026, 3, 2), 2, 5_400, 3_600, 1_800),
        ("w", date(2026, 3, 3), 2, 3_610, 3_610, 0),
    ]


def test_entry_counts_under_each_tag_but_once_in_weekly_total(run):
    entries = [
        entry("02T09:00:00", "02T09:30:00", "Rush", " rush", "billable"),
        entry("08T23:55:00", "09T00:05:00", " "),
    ]
    shares = collect_rows(
        run(queries.time_by_tag, time_entries=entries), "tag", "week_share"
    )
    assert shares == [(None, 0.25), ("billable", 0.75), ("rush", 0.75)]


def test_sensor_value_is_forward_filled_across_days_until_outage(run):
    states = {
        "01T18:00:00Z": "10",
        "03T06:00:00Z": "30",
        "03T12:00:00Z": "",
        "04T01:00:00Z": "99",
    }
    reports = [report("sensor.a", time, state) for time, state in states.items()]
    result = run(queries.sensor_daily_time_weighted, sensor_states=reports)
    daily_stats = [
        row[1:] for row in collect_rows(result, "day", "covered_seconds", "mean_value")
    ]
    assert daily_stats == [(21_600, 10), (86_400, 10), (43_200, 20)]


def test_meter_decrease_is_treated_as_reset_to_zero(run):
    states = {
        "01T10:00:00Z": "10",
        "01T23:00:00Z": "14",
        "02T01:00:00Z": "3",
        "02T02:00:00Z": "5",
    }
    reports = [
        report("m", *reading, state_class="total_increasing")
        for reading in states.items()
    ]
    assert collect_rows(
        run(queries.meter_daily_consumption, sensor_states=reports)
    ) == [
        ("m", date(2026, 8, 1), 4, 2, 0),
        ("m", date(2026, 8, 2), 5, 2, 1),
    ]


def test_thermostat_setting_is_valid_for_exactly_one_day(run):
    times = ["01T11:59:59Z", "01T07:00:00-05:00", "02T12:00:00Z", "02T12:00:00.000001Z"]
    reports = [report("sensor.top_floor_temperature", time, "20") for time in times]
    reports.append(
        report("climate.top_floor_thermostat", "01T12:00:00", "heat", temperature="21")
    )
    result = run(queries.temperature_by_thermostat_mode, sensor_states=reports)
    unset = (None, None, None)
    heating = ("heat", datetime(2026, 8, 1, 12), 21.0)
    assert [row[3:] for row in collect_rows(result)] == [unset, heating, heating, unset]
