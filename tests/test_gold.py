"""Tests for the gold marts' business rules, on data small enough to verify by hand."""

from datetime import date

import pytest

from tallyhouse.gold import dimensions
from tallyhouse.plans.build import Build, DataTestMode
from tests.support import collect_rows, run_timestamp, write_folder


def landed_row(key, budget="b", day=1, **members):
    return {
        "id": key,
        "_budget_id": budget,
        "_ingested_at": run_timestamp(day),
        **members,
    }


def transaction_row(key, amount, on="2026-01-15", **members):
    defaults = {"account_id": "elsewhere", "payee_id": "p", "category_id": "food"}
    return landed_row(key, **{**defaults, **members}, amount=amount, date=on)


def account_transaction_row(key, account_id, on, amount):
    return landed_row(key, account_id=account_id, date=on, amount=amount)


def savings_month_row(month, balance):
    categories = [
        {"id": "s", "name": "Savings", "balance": balance},
        {"id": "f", "name": "Food"},
    ]
    return {
        "month": month,
        "categories": categories,
        "_budget_id": "b",
        "_ingested_at": run_timestamp(1),
    }


@pytest.fixture(scope="module")
def marts(spark, tmp_path_factory):
    data_dir = write_folder(
        tmp_path_factory.mktemp("by-hand"),
        budget_headers=[landed_row("b", name="Home")],
        budget_payees=[landed_row("p", name="Shop", deleted=True)],
        budget_categories=[
            landed_row("food", name="Food"),
            landed_row("secret", name="Gifts", hidden=True),
            landed_row("pay", name="Side Inflow", hidden=True),
        ],
        budget_accounts=[
            landed_row("plain", name="Bank", deleted=True),
            landed_row("twin1", name="Twin", type="cash"),
            landed_row("twin2", name="Twin", type="card"),
            landed_row("nameless"),
            landed_row("shut", name="Old", closed=True),
        ],
        budget_transactions=[
            transaction_row("first day", -1_000, on="2025-01-01"),
            transaction_row("refund", 2_000, flag_color="Blue"),
            transaction_row("too early", -3_000, on="2024-12-31"),
            transaction_row("flagged", -4_000, flag_color="blue"),
            transaction_row("hidden", -5_000, category_id="secret"),
            transaction_row("no payee", -6_000, payee_id=None),
            transaction_row("withdrawn", -7_000),
            transaction_row("withdrawn", -7_000, day=2, deleted=True),
            transaction_row("wages", 8_000, category_id="pay"),
            account_transaction_row("m1", "plain", "2026-01-31", 100),
            account_transaction_row("m2", "plain", "2026/03/01", 200),
            account_transaction_row("m3", "plain", "2026-04-01", 999),
            account_transaction_row("m4", "twin1", "2026-02-10", 1_000),
            account_transaction_row("m5", "twin1", "2026-03-10", 2_000),
            account_transaction_row("m6", "twin2", "2026-03-10", 4_000),
            account_transaction_row("m7", "nameless", "2026-03-10", 5_000),
            account_transaction_row("m8", "shut", "2026-03-10", 6_000),
        ],
        budget_months=[
            savings_month_row("2026-01-01", 1_000),
            savings_month_row("2026-04-01", 1_500),
            savings_month_row("2026-05-01", None),
            savings_month_row("2026-06-01", 700),
        ],
    )
    build = Build.open(spark, data_dir, None, date(2026, 3, 5), DataTestMode.OFF)
    return {
        name: outcome.table for name, outcome in build.run_or_raise(["+gold_*"]).items()
    }


def test_expenses_are_positive_and_refunds_negative(marts):
    assert collect_rows(marts["gold_expenses"], "amount") == [(-2.0,), (1.0,)]


def test_income_includes_hidden_categories(marts):
    assert collect_rows(marts["gold_income"]) == [
        ("Home", "Shop", date(2026, 1, 15), 8.0, "pay", "p")
    ]


def balances(marts, condition):
    rows = collect_rows(
        marts["gold_net_worth"].filter(condition), "year_month", "balance"
    )
    return [(month.month, balance) for month, balance in rows]


def test_balance_is_exact_forward_filled_and_ends_at_the_as_of_month(marts):
    assert balances(marts, "account = 'Bank'") == [(1, 0.1), (2, 0.1), (3, 0.3)]


def test_duplicate_account_names_fan_out(marts):
    assert balances(marts, "account = 'Twin'") == [(2, 1.0)] + [(3, 13.0)] * 4


def test_unnamed_account_has_zero_balance_and_closed_account_is_excluded(marts):
    assert balances(marts, "account IS NULL OR account = 'Old'") == [(3, 0.0)]


def test_savings_delta_is_relative_to_the_previous_row(marts):
    rows = collect_rows(marts["gold_savings_balance"], "budget_month", "amount_delta")
    assert [delta for _, delta in rows] == [1.0, 0.5, None, 0.7]


def test_date_dimension_extends_to_the_end_of_the_as_of_year(spark):
    days = {
        row.date: row for row in dimensions.dates(spark, date(2028, 2, 1)).collect()
    }
    assert (min(days), max(days), len(days)) == (
        date(2025, 1, 1),
        date(2028, 12, 31),
        1461,
    )
    assert days[date(2027, 1, 1)].week_of_year == 53
    assert days[date(2028, 2, 29)].is_last_day_of_month
    sunday = days[date(2025, 1, 5)]
    assert (sunday.day_of_week_number, sunday.day_of_week_name) == (0, "Sunday")
    assert dimensions.dates(spark, date(2023, 6, 1)).isEmpty()
