"""Tests that the Sieve key filter has no false negatives and a bounded size for any key count."""

from unittest import mock

import pytest

from tallyhouse.operators import sieve
from tallyhouse.operators.sieve import Sieve
from tests.support import sort_rows, collect_rows


@pytest.mark.parametrize(("words", "most_passing"), [(4, 600), (sieve.WORDS, 105)])
def test_filter_splits_all_rows_without_false_negatives(spark, words, most_passing):
    df = spark.range(1_000).selectExpr("string(nullif(id, 0)) AS key")
    keys_df = df.filter("key IS NULL OR key LIKE '%7'")
    with mock.patch.object(sieve, "WORDS", words):
        key_filter = Sieve.of(keys_df, ["key"])
        passed = collect_rows(key_filter.passing(df, ["key"]))
        rejected = collect_rows(key_filter.held_back(df, ["key"]))
    assert set(collect_rows(keys_df)) <= set(passed)
    assert sort_rows(passed + rejected) == collect_rows(df)
    assert len(passed) <= most_passing
    assert key_filter.words.count() <= words
