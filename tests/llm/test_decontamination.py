"""Check that winnowing finds the same contaminated windows as a brute-force search."""

import random

import pytest

from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    documents,
    lower_ascii,
    make_edge_case_rows,
    make_random_words,
    split,
)
from tests.support import NO_BROADCASTS, sort_rows, collect_rows, session_settings


def brute_force(rows, items, window=10):
    def tokenize(text):
        return tuple(split(lower_ascii(text), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"))

    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index.setdefault(words[start : start + window], set()).add(item_id)
    results = []
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if ids := ngram_index.get(words[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= ids - {None}
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids)),
                bool(hit_positions),
            )
        )
    return sort_rows(results)


def make_benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def run_contamination_report(spark, rows, items, **options):
    report_df = find_contamination(
        documents(spark, rows), make_benchmark(spark, items), **options
    )
    return collect_rows(
        report_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )


@pytest.mark.parametrize("gram", [2, 5, 10])
def test_matches_brute_force_on_injected_passages_short_items_and_edge_cases(
    spark, gram
):
    rng = random.Random(gram)
    passages = [
        make_random_words(rng, length) for length in (1, 2, 6, 9, 10, 11, 30, 30, 60)
    ]
    passages += [
        passages[-1][5:25],
        ["again"] * 14,
        make_random_words(rng, 60, vocabulary=2),
    ]
    items = [(n, " ".join(words)) for n, words in enumerate(passages)]
    items += [items[6], (7, "a second text"), (None, "x y"), (20, None), (21, "?!")]
    rows = make_edge_case_rows(500) + [
        (600, " ".join(make_random_words(rng, 200_000) + passages[4]))
    ]
    rows += [
        (601, "A second, TEXT."),
        (602, " ".join(make_random_words(rng, 400, vocabulary=2))),
    ]
    for doc_id in range(200):
        start = rng.randrange(3)
        excerpt = rng.choice(passages)[start : start + rng.choice([9, 10, 11, 40])]
        words = (
            make_random_words(rng, rng.randrange(3))
            + excerpt * rng.randrange(1, 3)
            + make_random_words(rng, doc_id % 4)
        )
        rows.append(
            (doc_id, rng.choice([" ", ", ", "_\n"]).join(words).replace("w1", "W1"))
        )
    with session_settings(spark, NO_BROADCASTS):
        assert run_contamination_report(spark, rows, items, gram=gram) == brute_force(
            rows, items
        )


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    rows = [
        (1, "so two plus two."),
        (1, "two plus three"),
        (2, None),
        (2, None),
        (None, "fine"),
    ]
    df = documents(spark, rows)
    clean_df = drop_contaminated(df, make_benchmark(spark, [(0, "Two plus two")]))
    assert clean_df.columns == df.columns
    assert collect_rows(clean_df, "doc_id", "text") == sort_rows(rows[1:])


def test_empty_tables(spark):
    assert run_contamination_report(spark, [], [(1, "a b")]) == []
    assert run_contamination_report(spark, [(1, "a b")], []) == [(1, 2, 0, [], False)]
