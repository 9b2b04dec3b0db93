"""Tests for the named queries on sample data, against their SQL definitions or brute force."""

import hashlib

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.production import read_table
from tallyhouse.sql_definitions import load_definition
from tests.llm.test_repeated_bytes import brute_force
from tests.support import assert_tables_equal, collect_rows, run_sql, sample_folder


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "substring_dedup", "jaccard_groups"]
)
def test_query_matches_sql_definition(spark, name):
    data_dir = sample_folder("sf0.01")
    assert_tables_equal(
        getattr(queries, name)(spark, data_dir),
        run_sql(data_dir, load_definition(name)),
    )


def test_suffix_array_dedup(spark):
    data_dir = sample_folder("sf0.01")
    rows = collect_rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = [
        (*row, hashlib.sha256(retained_bytes).hexdigest())
        for *row, retained_bytes in brute_force(rows, 400)
    ]
    assert collect_rows(queries.suffix_array_dedup(spark, data_dir)) == expected


def test_embedding_neighbours(spark):
    data_dir = sample_folder("sf0.1")
    rows = collect_rows(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    ids, vectors = map(np.array, zip(*rows))
    expected_pairs = set()
    for query_idx in np.flatnonzero(ids % 20 == 0):
        ranked_ids = ids[np.argsort(-vectors @ vectors[query_idx], kind="stable")]
        expected_pairs |= {
            (ids[query_idx], vec_id)
            for vec_id in ranked_ids[ranked_ids != ids[query_idx]][:20]
        }
    actual_pairs = set(
        collect_rows(
            queries.embedding_neighbours(spark, data_dir), "query_id", "vec_id"
        )
    )
    assert len(actual_pairs) == len(expected_pairs) and len(
        actual_pairs & expected_pairs
    ) >= 0.95 * len(expected_pairs)
