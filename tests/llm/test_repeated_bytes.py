"""Tests that the suffix index finds the same repeated bytes as brute-force window counting."""

import random
from collections import Counter
from itertools import groupby

import pytest

from tallyhouse.llm.repeated_bytes import remove_indexed_repeats, remove_repeated_bytes
from tallyhouse.llm.suffix_index import SuffixIndex, merge_scan
from tests.llm.corpora import documents, make_random_words, make_corpus_with_duplicates
from tests.support import sort_rows, collect_rows


def brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [text[start : start + length] for start in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        removed_mask = bytearray(len(text))
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                removed_mask[start : start + length] = b"\1" * length
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        n_spans = sum(is_removed for is_removed, _ in groupby(removed_mask))
        results.append((doc_id, len(text), sum(removed_mask), n_spans, retained_bytes))
    return sort_rows(results)


def summary(result_df):
    return collect_rows(
        result_df.selectExpr("doc_id", "n_bytes", "n_removed", "size(removed)", "kept")
    )


def test_matches_brute_force_on_duplicates_edge_cases_and_long_texts(spark):
    rng = random.Random(2)
    long_text = " ".join(make_random_words(rng, 30_000))
    random_hex = rng.randbytes(400).hex()
    rows = make_corpus_with_duplicates(1)
    rows += [
        (900, long_text),
        (901, long_text[100_000:140_000]),
        (902, "-" * 200_000),
        (903, "é" * 201),
    ]
    rows += [(904, f"<{random_hex[:399]}>"), (905, f"[{random_hex[:399]}]")]
    rows += [(906, f"<{random_hex[400:]}>"), (907, random_hex[400:]), (908, "=" * 400)]
    assert summary(remove_repeated_bytes(documents(spark, rows))) == brute_force(
        rows, 400
    )


def test_merges_equal_size_levels_and_splits_large_tie_groups(spark, place):
    rng = random.Random(3)
    rows = make_corpus_with_duplicates(2)
    rows += [
        (1000 + n, "".join(rng.choices("ab\0", [20, 1, 1], k=300))) for n in range(20)
    ]
    rng.shuffle(rows)
    level_sizes = []
    for batch_idx in range(5):
        index = SuffixIndex(place / "index", buckets=3, length=90, depth=8)
        index.add(documents(spark, rows[batch_idx::5]))
        level_sizes.append([len(level) for level in index.levels()])
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    result_df = remove_indexed_repeats(index, documents(spark, rows), ties_per_sort=3)
    assert summary(result_df) == brute_force(rows, 90)

    scan_plan = (
        merge_scan(*map(index.read, index.levels()))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert (
        "SortMergeJoin" in scan_plan.toString()
        and "Exchange" not in scan_plan.toString()
    )
    assert not [table for table in spark.catalog.listTables() if "suffix" in table.name]


def test_handles_empty_input(spark):
    assert summary(remove_repeated_bytes(documents(spark, []), batches=2)) == []


def test_rejects_repeat_length_below_sort_depth(place):
    with pytest.raises(ValueError, match="depth"):
        SuffixIndex(place, buckets=1, length=20, depth=32)


def test_reopening_index_requires_matching_parameters(spark, place):
    SuffixIndex(place, buckets=2, length=40).add(
        documents(spark, [(1, "some words " * 9)])
    )
    assert SuffixIndex(place, buckets=2, length=40).batch_count() == 1
    for buckets, length, depth in [(3, 40, 32), (2, 50, 32), (2, 40, 16)]:
        with pytest.raises(ValueError, match="has buckets=2,length=40,depth=32"):
            SuffixIndex(place, buckets, length, depth)
