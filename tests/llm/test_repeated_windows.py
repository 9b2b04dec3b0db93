"""Tests that window deduplication matches a brute-force scan over all windows."""

import hashlib
import random

import pytest

from tallyhouse.llm.repeated_windows import remove_repeated_windows
from tests.llm.corpora import (
    documents,
    make_random_words,
    split,
    make_corpus_with_duplicates,
)
from tests.support import sort_rows, collect_rows


def brute_force(rows, window):
    def sort_key(row):
        return row[0] is None, row[0], hashlib.md5((row[1] or "").encode()).digest()

    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=sort_key):
        words, removed_indices = split(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        retained_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed_indices),
            retained_text,
        )
    return sort_rows(results[row] for row in rows)


def clean_documents(spark, rows, **options):
    result_df = remove_repeated_windows(documents(spark, rows), **options)
    return collect_rows(result_df, "doc_id", "n_words", "n_removed", "text")


@pytest.mark.parametrize(("window", "block_bytes"), [(20, 1 << 20), (3, 4000)])
def test_matches_brute_force_on_duplicates_and_edge_cases(spark, window, block_bytes):
    rows = make_corpus_with_duplicates(window)
    rows += [(-2, f"{text} and more") for doc_id, text in rows if doc_id == -2]
    assert clean_documents(
        spark, rows, window=window, block_bytes=block_bytes
    ) == brute_force(rows, window)


def test_keeps_first_occurrence_and_reports_removed_spans(spark):
    rows = [(2, "p a b c d q a b c"), (1, "a b c\n\nd"), (3, "a b")]
    result = (
        remove_repeated_windows(documents(spark, rows), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == ["a b c d", "p q", "a b"]
    assert [list(map(tuple, row.removed)) for row in result] == [
        [],
        [(1, 5), (6, 9)],
        [],
    ]


def test_handles_long_texts_and_many_duplicates(spark):
    words = make_random_words(random.Random(1), 150_000)
    rows = [(0, " ".join(words + words[:500])), (1, "z" * 1_000_000)]
    rows += [
        (doc_id, " ".join(words[100:130])) for doc_id in range(-5, 3000) if doc_id > 1
    ]
    assert clean_documents(spark, rows) == brute_force(rows, 20)


def test_handles_empty_input(spark):
    assert clean_documents(spark, []) == []
