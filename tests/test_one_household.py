"""Tests for report, history and audit queries against hand-computed results for one household."""

from datetime import UTC, date, datetime

import pytest

from tallyhouse.catalog import QUERIES
from tests.support import collect_rows, run_timestamp, write_folder

JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)
MARCH_1 = run_timestamp(1, 3)
MARCH_2 = run_timestamp(2, 3)


def budget_row(key, ingested_at=run_timestamp(1), **members):
    return {"id": key, "_budget_id": "b", "_ingested_at": ingested_at, **members}


def transaction_row(
    key, day, amount, payee_id, category_id, ingested_at=MARCH_1, **members
):
    foreign_keys = {
        "account_id": "bank",
        "payee_id": payee_id,
        "category_id": category_id,
    }
    return budget_row(
        key, ingested_at, date=day, amount=amount * 1000, **foreign_keys, **members
    )


def transfer_row(key, day, amount, account_id, other_account_id, other_leg_id):
    foreign_keys = {
        "transfer_account_id": other_account_id,
        "transfer_transaction_id": other_leg_id,
    }
    return budget_row(
        key,
        MARCH_1,
        date=day,
        amount=amount * 1000,
        account_id=account_id,
        **foreign_keys,
    )


def ledger_row(entity, **members):
    return {"id": "1", "entity": entity, "payload": members, "_ingested_at": MARCH_1}


def time_entry_rows(key, day, end_time, tag, *dump_timestamps):
    duration = {"startedAt": f"{day}T09:00:00", "stoppedAt": f"{day}T{end_time}:00"}
    fields = {
        "activity": {"name": " ASH"},
        "duration": duration,
        "note": {"tags": [{"label": tag}]},
    }
    return [
        {"id": key, **fields, "_ingested_at": timestamp}
        for timestamp in dump_timestamps
    ]


def sensor_reading_row(entity_id, updated_at, state, ingested_at):
    return {
        "entity_id": entity_id,
        "last_updated": updated_at,
        "state": state,
        "_ingested_at": ingested_at,
    }


DIMENSIONS = {
    "budget_headers": [budget_row("b", name="Home")],
    "budget_payees": [budget_row(name, name=name) for name in ("boss", "shop", "cafe")],
    "budget_categories": [
        budget_row(name, name=name, category_group_id="g")
        for name in ("Inflow", "food", "fun")
    ],
}
PENDING_TRANSACTIONS = [
    transaction_row("coffee", "2026-02-01", -4, "cafe", "food"),
    transaction_row("game", "2026-02-02", -5, "shop", "fun", deleted=True),
    transaction_row("new", "2026-02-09", -1, "shop", "fun"),
    transaction_row("week", "2026-01-30", -12, "shop", "food", memo="again"),
]
HOUSEHOLD_TABLES = DIMENSIONS | {
    "budget_accounts": [
        budget_row("bank", balance=60_000),
        budget_row("jar", balance=20_000),
    ],
    "budget_transactions": [
        transaction_row(
            "pay", "2026-01-01", 100, "boss", "Inflow", cleared="reconciled"
        ),
        transaction_row("week", "2026-01-30", -10, "shop", "food", run_timestamp(31)),
        transaction_row("week", "2026-01-30", -12, "shop", "food"),
        transaction_row(
            "week", "2026-01-30", -12, "shop", "food", MARCH_2, memo="only a memo"
        ),
        transaction_row("coffee", "2026-02-01", -3, "cafe", "food"),
        transaction_row("game", "2026-02-02", -5, "shop", "fun"),
        transfer_row("out", "2026-02-03", -20, "bank", "jar", "in"),
        transfer_row("in", "2026-02-03", 19, "jar", "bank", "out"),
        transfer_row("lost", "soon", -1, "jar", "bank", "nowhere"),
    ],
    "budget_months": [
        {
            "month": "2026-01-01",
            "categories": [
                {"id": "food", "activity": -10_000},
                {"id": "fun", "activity": -2_000},
            ],
            "_budget_id": "b",
            "_ingested_at": MARCH_1,
        }
    ],
    "budget_plan": [
        {"budget_id": "b", "category_id": "food", "m2026_01": 10, "m2026_02": 4}
    ],
    "ledger_records": [
        ledger_row("customers", DisplayName="Ash"),
        ledger_row(
            "invoices",
            CustomerRef={"value": 1},
            TxnDate="2026-01-10",
            TotalAmt=30,
            Balance=30,
        ),
        ledger_row(
            "payments",
            CustomerRef={"value": 1},
            TxnDate="2026-02-05",
            TotalAmt=10,
            Line=[{"Amount": 10, "LinkedTxn": [{"TxnId": "1", "TxnType": "Invoice"}]}],
        ),
    ],
    "time_entries": [
        *time_entry_rows(
            "invoiced", "2026-01-10", "10:00", "billable", MARCH_1, MARCH_2
        ),
        *time_entry_rows("open", "2026-01-11", "10:00", " Billable ", MARCH_1, MARCH_2),
        *time_entry_rows("own", "2026-01-12", "09:30", "internal", MARCH_2),
        *time_entry_rows("gone", "2026-01-13", "09:30", "billable", MARCH_1),
    ],
    "sensor_states": [
        sensor_reading_row("busy", "2026-08-01T00:00:00Z", "20", run_timestamp(1, 8)),
        sensor_reading_row(
            "busy", "2026-08-01T10:00:00Z", "unavailable", run_timestamp(1, 8)
        ),
        sensor_reading_row("busy", "2026-08-01T12:00:00Z", "21", run_timestamp(2, 8)),
        sensor_reading_row("busy", "2026-08-03T00:00:00Z", "22", run_timestamp(3, 8)),
        sensor_reading_row("idle", "2026-06-01T00:00:00Z", "5", run_timestamp(1, 6)),
    ],
    "api_responses": [
        {
            "response_id": 1,
            "source": "budget",
            "endpoint": "budget_detail",
            "request_key": "b",
            "run_stamp": run_timestamp(1, 9),
            "status": 200,
            "body": {"data": {"budget": {"transactions": PENDING_TRANSACTIONS}}},
        }
    ],
}


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    """Return a function that runs a query on the household data and collects the given columns."""
    data_dir = write_folder(tmp_path_factory.mktemp("household"), **HOUSEHOLD_TABLES)

    def run_query(name, columns, where="true", **kwargs):
        return collect_rows(
            QUERIES[name](spark, data_dir, **kwargs).filter(where), *columns.split()
        )

    return run_query


def test_accounts(result):
    assert result(
        "account_reconciliation", "account_id computed_cleared difference status"
    ) == [
        ("bank", 100, 0, "matched"),
        ("jar", 0, 2, "stale"),
    ]
    assert result("transfer_pair_audit", "transaction_id verdict imbalance") == [
        ("in", "amount_differs", -1),
        ("lost", "partner_missing", None),
        ("out", "amount_differs", -1),
    ]
    columns = "account_id year_month balance budget_net_worth"
    assert result("net_worth_by_account_id", columns, as_of=FEBRUARY) == [
        ("bank", JANUARY, 88, 88),
        ("bank", FEBRUARY, 60, 79),
        ("jar", FEBRUARY, 19, 79),
    ]


def test_plan_and_cash_flow(result):
    assert result(
        "plan_versus_actual", "category_id month planned actual ytd_variance status"
    ) == [
        ("food", JANUARY, 10, 12, -2, "over"),
        ("food", FEBRUARY, 4, 3, -1, "within"),
        ("fun", FEBRUARY, None, 5, -5, "unplanned"),
    ]
    assert result("monthly_cash_flow", "month income spend net savings_rate") == [
        (JANUARY, 100, 12, 88, 0.88),
        (FEBRUARY, 0, 8, -8, None),
    ]


def test_spending(result):
    assert result(
        "spend_rollup", "level category_id expense_count spend payee_count"
    ) == [
        ("budget", None, 3, 20, 2),
        ("category", "food", 2, 15, 2),
        ("category", "fun", 1, 5, 1),
        ("group", None, 3, 20, 2),
        ("total", None, 3, 20, 2),
    ]
    assert result("top_payees", "place payee share") == [
        (1, "shop", 0.85),
        (2, "cafe", 0.15),
    ]
    columns = "date is_weekend spend month_to_date trailing_30"
    assert result("daily_spend_calendar", columns, as_of=date(2026, 2, 2)) == [
        (date(2026, 1, 30), False, 12, 12, 12),
        (date(2026, 1, 31), True, 0, 12, 12),
        (date(2026, 2, 1), True, 3, 3, 15),
        (date(2026, 2, 2), False, 5, 8, 20),
    ]


def test_history(result):
    columns = "month spend_then spend_now restated"
    assert result("expense_restatements", columns, closed_on=FEBRUARY) == [
        (JANUARY, 10, 12, 2)
    ]
    columns = "version amount valid_to is_current"
    assert result(
        "transaction_version_history", columns, "transaction_id = 'week'"
    ) == [
        (1, -10, datetime(2026, 3, 1, 12), False),
        (2, -12, None, True),
    ]
    assert result(
        "budget_delta_changes", "transaction_id change old_amount new_amount"
    ) == [
        ("coffee", "update", -3, -4),
        ("game", "delete", -5, -5),
        ("new", "insert", None, -1),
        ("week", "unchanged", -12, -12),
    ]


def test_audits(result):
    assert result(
        "orphan_reference_audit", "reference problem transaction_count gross_amount"
    ) == [
        ("category", "missing", 3, 40),
        ("payee", "missing", 3, 40),
    ]
    columns = "column_name row_count unreadable_count commonest_unreadable"
    unparseable = result("unreadable_value_audit", columns, "unreadable_count > 0")
    assert unparseable == [("date", 9, 1, "soon"), ("state", 5, 1, "unavailable")]
    assert result("category_activity_audit", "differing_count net_gap gross_gap") == [
        (2, 0, 4)
    ]
    assert result("invoice_balance_audit", "expected_balance finding") == [
        (20, "too_high")
    ]


def test_time_tracking_and_invoices(result):
    columns = "month opening_balance invoiced paid closing_balance"
    assert result("customer_statement", columns, as_of=date(2026, 3, 1)) == [
        (JANUARY, 0, 30, 0, 30),
        (FEBRUARY, 30, 0, 10, 20),
        (date(2026, 3, 1), 20, 0, 0, 20),
    ]
    assert result("effective_hourly_rate", "minutes invoiced hourly_rate") == [
        (180, 30, 10)
    ]
    columns = "time_entry_id missing_since dumps_missed"
    assert result("vanished_time_entries", columns) == [("gone", MARCH_2, 1)]
    columns = "customer_name entry_count minutes days_waiting"
    assert result("unbilled_time", columns, as_of=FEBRUARY) == [("Ash", 1, 60, 21)]


def test_sensors(result):
    columns = "entity_id outage_seconds silent_seconds availability"
    assert result("sensor_availability", columns) == [
        ("busy", 2 * 3600, 12 * 3600, pytest.approx(34 / 48)),
        ("idle", 0, 0, None),
    ]
    kwargs = {"paused_at": run_timestamp(2, 8), "now": datetime(2026, 8, 2, tzinfo=UTC)}
    assert result(
        "sensor_catch_up_window", "start_at report_count next_mark", **kwargs
    ) == [
        (datetime(2026, 7, 3), 0, datetime(2026, 7, 3)),
        (datetime(2026, 8, 1, 10), 2, datetime(2026, 8, 1, 12)),
    ]


def test_outlier_must_exceed_both_thresholds_and_have_enough_history(spark, tmp_path):
    """History of 1 to 10 has median 5.5 and median absolute deviation 2.5, so the cutoff is 18."""
    expenses = [("2025-01-15", amount) for amount in range(1, 11)]
    expenses += [
        ("2026-01-31", 18),
        ("2026-01-31", 19),
        ("2026-02-01", 500),
        ("2025-06-01", -40),
    ]
    rows = [
        transaction_row(str(i), day, -amount, "shop", "food")
        for i, (day, amount) in enumerate(expenses)
    ]
    data_dir = write_folder(tmp_path, **DIMENSIONS, budget_transactions=rows)
    columns = ["spend", "history_count", "usual_spend", "usual_deviation"]
    assert collect_rows(QUERIES["unusual_expenses"](spark, data_dir), *columns) == [
        (19, 10, 5.5, 2.5)
    ]
