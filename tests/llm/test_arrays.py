"""Check the executor-side array helpers against plain Python reference implementations."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import (
    find_component_roots,
    lengths_to_offsets,
    sliding_argmin,
)
from tallyhouse.llm.count_min import estimate_counts
from tallyhouse.llm.set_trie import TokenSets, SetTrie
from tallyhouse.llm.words import NON_SPACE, Words

no_deadline = settings(deadline=None, database=None)
token_sets = st.lists(
    st.tuples(st.sets(st.integers(0, 11), min_size=1), st.integers(0, 2)),
    min_size=1,
    max_size=12,
)


@no_deadline
@given(st.lists(st.text("ab \n\x00é", max_size=40)))
def test_splits_words_and_hashes_match_only_for_equal_words(texts):
    blobs = [text.encode() for text in texts]
    words = Words.split(pa.array(blobs, pa.binary()), NON_SPACE)
    expected = [word for blob in blobs for word in blob.split()]
    assert words.between(0, len(expected)) == expected
    assert words.counts.tolist() == [len(blob.split()) for blob in blobs]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@no_deadline
@given(st.lists(st.integers(0, 5)), st.integers(1, 9))
def test_sliding_argmin_returns_first_minimum_per_window(values, width):
    windows = (range(start, start + width) for start in range(len(values) - width + 1))
    expected = [min(window, key=values.__getitem__) for window in windows]
    assert sliding_argmin(np.array(values, np.uint64) << 32, width).tolist() == expected


def test_finds_connected_components_of_long_shuffled_chains():
    chains = np.random.default_rng(0).permutation(3000).reshape(3, -1)
    nodes, roots = find_component_roots(chains[:, 1:].ravel(), chains[:, :-1].ravel())
    assert nodes.tolist() == list(range(3000))
    assert (roots[chains] == chains.min(axis=1, keepdims=True)).all()


def test_count_min_never_underestimates_and_is_exact_for_most_singletons():
    rng = np.random.default_rng(0)
    hashes = rng.choice(rng.integers(0, 2**32, 200_000, np.uint32), 50_000)
    counter = Counter(hashes.tolist())
    true_counts = np.array([counter[item_hash] for item_hash in hashes.tolist()])
    estimates = estimate_counts(hashes, np.ones(len(hashes), np.uint32))
    assert (estimates >= true_counts).all()
    assert (estimates[true_counts == 1] == 1).mean() > 0.98


@no_deadline
@given(token_sets, token_sets, st.sampled_from(["1/3", "3/5", "17/20", "1"]))
def test_set_trie_matches_brute_force_jaccard(indexed, probes, threshold):
    def to_token_sets(rows):
        tokens = np.array([token for shared, _ in rows for token in sorted(shared)])
        sizes = np.array([len(shared) + num_unique for shared, num_unique in rows])
        return TokenSets(
            tokens, lengths_to_offsets([len(shared) for shared, _ in rows]), sizes
        )

    threshold = Fraction(threshold)
    expected = [
        [
            len(a & b) >= threshold * (len(a | b) + unique_a + unique_b)
            for b, unique_b in probes
        ]
        for a, unique_a in indexed
    ]
    assert (
        SetTrie(to_token_sets(indexed))
        .similar(to_token_sets(probes), threshold)
        .tolist()
        == expected
    )
