"""Tests that the prefix-tree join matches an all-pairs comparison on components and edges."""

import random
from fractions import Fraction

import pytest

from tallyhouse.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tests.llm.corpora import (
    documents,
    make_near_duplicate,
    lower_ascii,
    make_random_words,
    split,
    make_corpus_with_duplicates,
)
from tests.support import sort_rows, collect_rows


def brute_force(rows, width, threshold):
    def get_shingles(text):
        words = split(lower_ascii(text))
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [get_shingles(text) for _, text in rows]
    min_similarity = Fraction(str(threshold))
    adjacency = [
        {
            n
            for n, right in enumerate(shingle_sets)
            if left and len(left & right) >= min_similarity * len(left | right)
        }
        for left in shingle_sets
    ]
    results = []
    for i, (doc_id, _) in enumerate(rows):
        component, frontier = set(), {i}
        while frontier:
            component |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - component
        component_id = min({rows[node][0] for node in component} - {None}, default=None)
        results.append(
            (doc_id, len(shingle_sets[i]), component_id, len(adjacency[i] - {i}))
        )
    return sort_rows(results)


def corpus_with_near_duplicates(seed):
    """Build a corpus with a near-duplicate cluster of varying similarity and a chain of edits."""
    rng = random.Random(seed)
    base_words = make_random_words(rng, 120)
    chain = [make_random_words(rng, 100)]
    for _ in range(40):
        chain.append(make_near_duplicate(rng, chain[-1], 1))
    texts = [
        base_words,
        *(
            make_near_duplicate(rng, base_words, rng.randrange(1, 5))
            for _ in range(150)
        ),
        *chain,
    ]
    texts += [[word.upper() for word in chain[0]], ["É", "b"], ["é", "B"], ["é", "b"]]
    rng.shuffle(texts)
    return make_corpus_with_duplicates(seed) + [
        (1000 + n, " ".join(words)) for n, words in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "cell_sets"), [(4, 0.85, 2), (5, 0.8, 128)]
)
def test_components_match_brute_force(spark, width, threshold, cell_sets):
    rows = corpus_with_near_duplicates(width)
    components_df = jaccard_components(
        documents(spark, rows), width, threshold, cell_sets=cell_sets
    )
    assert collect_rows(components_df) == [
        row[:3] for row in brute_force(rows, width, threshold)
    ]


def test_counts_each_edge_once(spark):
    rows = corpus_with_near_duplicates(6)
    components_df = jaccard_components(
        documents(spark, rows), 3, 0.8, count_links=True, cell_sets=2
    )
    assert collect_rows(components_df) == brute_force(rows, 3, 0.8)


def test_threshold_is_exact_and_inclusive_for_long_texts(spark):
    def make_text(prefix, length):
        return " ".join(f"{prefix}{i}" for i in range(length))

    texts = [
        make_text("a", 100_000),
        make_text("a", 85_000),
        make_text("b", 100_000),
        make_text("b", 84_999),
    ]
    components_df = jaccard_components(documents(spark, enumerate(texts)), 1, 0.85)
    assert collect_rows(components_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_deduplication_keeps_one_full_row_per_component(spark):
    text = " ".join(make_random_words(random.Random(1), 200))
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (None, "alone"),
    ]
    df = documents(spark, [*rows, (7, ""), (8, ""), (9, None)])
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_rows(deduplicated_df, "doc_id", "text") == [
        rows[4],
        rows[1],
        (7, ""),
        (8, ""),
        (9, None),
    ]


def test_handles_empty_input(spark):
    assert collect_rows(jaccard_components(documents(spark, []))) == []
