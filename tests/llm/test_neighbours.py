"""Tests that approximate nearest-neighbour search has high recall and returns exact scores."""

import math

import numpy as np
import pytest

from tallyhouse.llm.dimension_scan import compute_pruning_thresholds, prune_candidates
from tallyhouse.llm.neighbours import measure_recall, nearest_neighbours
from tallyhouse.llm.vector_index import build_index
from tallyhouse.operators.frames import literal_frame
from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_rows


def embeddings_frame(spark, rows):
    return with_conflicting_columns(
        literal_frame(spark, rows, "vec_id LONG, embedding ARRAY<FLOAT>")
    )


def scattered(rng):
    return rng.normal(size=(3000, 64))


def clustered_with_unequal_lengths(rng):
    centres = rng.normal(size=(30, 70))[rng.integers(30, size=3000)]
    return (centres + 0.5 * rng.normal(size=centres.shape)) * rng.lognormal(
        0, 0.5, (3000, 1)
    )


def a_third_alike(rng):
    vectors = rng.normal(size=(3000, 24))
    vectors[::3] = vectors[0]
    return vectors


@pytest.mark.parametrize(
    "make", [scattered, clustered_with_unequal_lengths, a_third_alike]
)
def test_recall_and_scores_against_brute_force(spark, make):
    vectors = make(np.random.default_rng(1)).astype(np.float32).astype(float)
    df = embeddings_frame(spark, enumerate(vectors.tolist()))
    index = build_index(df, sample_size=1000)
    queries_df = df.filter("vec_id % 10 = 0")
    neighbours_df = nearest_neighbours(
        index, queries_df, trial_queries=60, max_shard_size=400
    )
    rows, hits = collect_rows(neighbours_df), 0
    for i, query_id in enumerate(range(0, 3000, 10)):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        query_ids, ranks, ids, actual_scores = zip(*rows[20 * i : 20 * i + 20])
        assert set(query_ids) == {query_id} and ranks == tuple(range(1, 21))
        assert actual_scores == pytest.approx(scores[list(ids)], rel=1e-12)
        assert list(ids) == sorted(ids, key=lambda vec_id: (-scores[vec_id], vec_id))
        hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:20]))
    assert hits / len(rows) >= 0.93
    assert measure_recall(index, neighbours_df) == pytest.approx(
        hits / len(rows), abs=0.005
    )


def test_prunes_distant_candidates_early_and_keeps_near_ones():
    rng = np.random.default_rng(2)
    directions = rng.normal(size=(4000, 64))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    candidates = np.split(directions * np.repeat([0.99, 2.0], 2000)[:, None], 4, axis=1)
    query = np.split(np.zeros((1, 64)), 4, axis=1)
    radii = np.ones((1, 4000))
    _, retained_indices = prune_candidates(
        query[:2],
        candidates[:2],
        radii,
        compute_pruning_thresholds([16] * 4, 0.002)[:2],
    )
    assert (retained_indices < 2000).sum() >= 1985 and (
        retained_indices >= 2000
    ).sum() <= 5


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (1, [1, 0]),
        (2, [2, 1]),
        (3, [2, -1]),
        (3, [2, -1]),
        (4, [-1, 0]),
        (4, [5, 5]),
    ]
    rows += enumerate(
        [None, [], [0, 0], [1, None], [math.nan, 1], [math.inf, 1], [1, 1, 1]], 10
    )
    df = embeddings_frame(spark, [*rows, (None, [9, 9])])
    neighbours_df = nearest_neighbours(
        build_index(df), df.filter("nvl(vec_id, 1) NOT IN (2, 3, 4)")
    )
    assert collect_rows(neighbours_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    df = embeddings_frame(spark, rows)
    assert collect_rows(nearest_neighbours(build_index(df), df)) == []
