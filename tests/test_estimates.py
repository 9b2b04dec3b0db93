"""Approximate aggregations stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tallyhouse.quality.queries import approx_bronze_key_counts
from tallyhouse.reports.estimates import spend_quantiles
from tallyhouse.reports.queries import approx_frequent_merchants, approx_spend_quantiles
from tallyhouse.sql_definitions import load_definition
from tests.support import collect_rows, run_sql

parametrize_folders = pytest.mark.parametrize("folder", ["sample", "awkward", "empty"])


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


@parametrize_folders
def test_key_counts(spark, folders, folder):
    exact = collect_rows(run_sql(folders[folder], load_definition("exact_key_counts")))
    estimated = collect_rows(approx_bronze_key_counts(spark, folders[folder]))
    assert estimated == [
        (*row[:3], approx_count(row[3]), approx_count(row[4])) for row in exact
    ]


@parametrize_folders
def test_spend_quantiles(spark, folders, folder):
    spends = defaultdict(list)
    expenses = run_sql(folders[folder], load_definition("expenses"))
    for spend, name in collect_rows(expenses, "spend", "category_name"):
        if spend > 0:
            spends[name.strip(" ").lower()].append(spend / 1000)

    actual = collect_rows(approx_spend_quantiles(spark, folders[folder]))
    assert {row[0]: row[1] for row in actual} == {
        name: len(spends[name]) for name in spends
    }
    for name, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(spends[name], estimate) + 1
            max_rank = bisect_right(spends[name], estimate)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_quantiles_of_a_group_larger_than_the_sketch(spark):
    amounts_df = spark.range(1, 400_001, numPartitions=16)
    expenses_df = amounts_df.selectExpr("id * 1000 AS spend", "'rent' AS category_name")
    (row,) = collect_rows(spend_quantiles(expenses_df), "p50", "p90", "p99")
    assert row == pytest.approx((200_000, 360_000, 396_000), abs=400)


@parametrize_folders
def test_frequent_merchants(spark, folders, folder):
    payees = run_sql(folders[folder], load_definition("silver_payees")).to_pylist()
    merchant_names = {
        (payee["budget_id"], payee["payee_id"]): (payee["payee_name"] or "")
        .strip(" ")
        .lower()
        for payee in payees
        if payee["transfer_account_id"] is None
    }
    purchases = defaultdict(list)
    transactions = run_sql(folders[folder], load_definition("live_transactions"))
    for payee_key in collect_rows(transactions, "budget_id", "payee_id"):
        if merchant_names.get(payee_key):
            purchases[merchant_names[payee_key]].append(payee_key[0])

    total_purchases = sum(map(len, purchases.values()))
    assert collect_rows(approx_frequent_merchants(spark, folders[folder])) == [
        (name, len(budget_ids), approx_count(len(set(budget_ids))))
        for name, budget_ids in sorted(purchases.items())
        if len(budget_ids) * 200 >= total_purchases
    ]
