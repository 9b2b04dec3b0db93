"""Short and long series of expenses are judged alike, and only long ones copy their history."""

import random
from datetime import date
from statistics import median
from unittest import mock

import pytest

from tallyhouse.functions.money import to_wide_integer
from tallyhouse.operators.frames import literal_frame
from tallyhouse.reports import outliers
from tests.support import collect_rows


@pytest.mark.parametrize("short_series", [150, 1_000])
def test_unusual_expenses_follow_their_definition(spark, short_series):
    chance, rows, expected = random.Random(1), [], []
    for number in range(400):
        month = date(chance.choice([2025, 2026]), chance.randint(1, 12), 1)
        spend = chance.randint(1, 40) * chance.choice([1000] * 9 + [50_000])
        rows.append(("b", chance.choice("aaab"), month, str(number), month, spend))
    for _, category, month, key, _, spend in rows:
        since = month.replace(year=month.year - 1)
        past = [
            row[5] for row in rows if row[1] == category and since <= row[2] < month
        ]
        if len(past) >= 10:
            usual = median(past)
            deviation = median(abs(value - usual) for value in past)
            if spend > max(2 * usual, usual + 5 * deviation):
                expected.append((key, len(past), usual / 1000, deviation / 1000))

    cell = "budget_id string, category_id string, month date"
    spent = literal_frame(
        spark, rows, f"{cell}, transaction_id string, date date, spend bigint"
    )
    in_bands = mock.Mock(wraps=outliers.twice_the_median)
    with mock.patch.multiple(
        outliers, SHORT_SERIES=short_series, twice_the_median=in_bands
    ):
        found = outliers.unusual_expenses(
            spent.withColumn("spend", to_wide_integer("spend"))
        )
    columns = ("transaction_id", "history_count", "usual_spend", "usual_deviation")
    assert expected and collect_rows(found, *columns) == sorted(expected)
    assert in_bands.called == (short_series == 150)
