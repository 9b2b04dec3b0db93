"""Tests for the generic DataFrame operators against pure Python reference implementations."""

import random
from datetime import date
from itertools import groupby

import pytest
from pyspark.sql.functions import col, floor

from tallyhouse.operators.components import connected_components, link_by_shared_value
from tallyhouse.operators.frames import literal_frame, project
from tallyhouse.operators.hierarchy import roll_up
from tallyhouse.operators.joins import null_safe_join, lookup
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.ordered import (
    as_of_join,
    collapse_into_intervals,
    with_next,
    with_previous,
)
from tallyhouse.operators.series import fill_gaps, split_at_midnight
from tests.support import sort_rows, collect_rows

SERIES_SCHEMA = "key string, time int, value string"
CHUNK_WIDTHS = [1, 7, 1000]


def random_series(seed):
    """Generate time-ordered rows per key, including a null key and a single-row key."""
    rng = random.Random(seed)
    return {
        key: [
            (key, time, rng.choice(["a", "a", "a", "b", None, None]))
            for time in sorted(rng.sample(range(-20, 200), size))
        ]
        for key, size in {"hot": 150, None: 12, "lone": 1}.items()
    }


def series_frame(spark, series):
    rows = [row for rows in series.values() for row in rows]
    return literal_frame(spark, random.Random(0).sample(rows, len(rows)), SERIES_SCHEMA)


def chunk_id(width):
    return floor(col("time") / width)


def test_latest_per_key_groups_null_keys_and_ranks_nulls_lowest(spark):
    rows = [
        ("a", 1, "z"),
        ("a", 2, None),
        ("a", 2, "b"),
        (None, None, "x"),
        (None, 0, "y"),
    ]
    latest_df = latest_per_key(
        literal_frame(spark, rows, SERIES_SCHEMA), ["key"], ["time", "value"]
    )
    assert collect_rows(latest_df) == [(None, 0, "y"), ("a", 2, "b")]


def test_null_keys_match_in_null_safe_join_but_not_in_lookup(spark):
    facts = literal_frame(spark, [("a", 1), (None, 2)], "key string, n int")
    names = literal_frame(
        spark, [("a", "first"), (None, "none")], "key string, name string"
    )
    assert collect_rows(lookup(facts, names, ["key"], "left")) == [
        (None, 2, None),
        ("a", 1, "first"),
    ]
    assert collect_rows(null_safe_join(facts, names, ["key"]))[0] == (None, 2, "none")


@pytest.mark.parametrize("width", CHUNK_WIDTHS)
def test_lag_and_lead_cross_chunk_boundaries(spark, width):
    series = random_series(1)
    df = series_frame(spark, series)
    for operator in (with_previous, with_next):
        df = operator(df, ["key"], ["time"], [chunk_id(width)], ["time"])

    expected = []
    for key, rows in series.items():
        times = [None, *(time for _, time, _ in rows), None]
        expected += [(key, *window) for window in zip(times, times[1:], times[2:])]
    result_df = project(
        df, "key", before="previous.time", time="time", after="next.time"
    )
    assert collect_rows(result_df) == sort_rows(expected)


def test_with_previous_sorts_nulls_last(spark):
    df = literal_frame(
        spark, [("k", None, "c"), ("k", 1, "a"), ("k", 50, "b")], SERIES_SCHEMA
    )
    lagged_df = with_previous(df, ["key"], ["time"], [chunk_id(7)], ["value"])
    result_df = project(lagged_df, "value", before="previous.value")
    assert collect_rows(result_df) == [("a", None), ("b", "a"), ("c", "b")]


@pytest.mark.parametrize("width", CHUNK_WIDTHS)
def test_intervals_are_merged_across_chunks(spark, width):
    series = random_series(2)
    expected = []
    for key, rows in series.items():
        runs = [list(run) for _, run in groupby(rows, key=lambda row: row[2])]
        ends = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (key, run[0][2], run[0][1], end, len(run)) for run, end in zip(runs, ends)
        ]
    result_df = collapse_into_intervals(
        series_frame(spark, series), ["key"], "time", "value", chunk_id(width)
    )
    assert collect_rows(result_df) == sort_rows(expected)


@pytest.mark.parametrize("width", CHUNK_WIDTHS)
def test_as_of_join_matches_latest_row_at_or_before_timestamp(spark, width):
    left = random_series(3)
    right = {key: rows[5::9] for key, rows in random_series(4).items()}
    expected = []
    for key, rows in left.items():
        for _, time, _ in rows:
            candidates = [row[1:] for row in right[key] if row[1] <= time]
            expected.append(
                (key, time, *(candidates[-1] if candidates else (None, None)))
            )
    joined_df = as_of_join(
        series_frame(spark, left),
        series_frame(spark, right),
        ["key"],
        "time",
        chunk_id(width),
    )
    result_df = project(joined_df, "key", "time", at="match.time", value="match.value")
    assert collect_rows(result_df) == sort_rows(expected)


def test_gaps_are_filled_through_the_last_period(spark):
    rows = [
        ("a", date(2025, 12, 1), 5),
        ("a", date(2026, 2, 1), 7),
        ("a", date(2026, 9, 1), 9),
    ]
    totals = literal_frame(
        spark, [*rows, ("b", None, 1)], "key string, month date, n int"
    )
    filled = fill_gaps(totals, ["key"], "month", "month", date(2026, 3, 31))
    assert [(day.month, n) for _, day, n in collect_rows(filled)] == [
        (12, 5),
        (1, 0),
        (2, 7),
        (3, 0),
    ]


def test_intervals_are_split_at_midnight(spark):
    intervals = literal_frame(
        spark, [(-2, 48), (5, 5), (9, 3), (1, None)], "start long, end long"
    )
    assert collect_rows(split_at_midnight(intervals, "start", "end", 24)) == [
        (-2, 0, date(1969, 12, 31)),
        (0, 24, date(1970, 1, 1)),
        (24, 48, date(1970, 1, 2)),
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(6)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(900, 950)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    ]
    result_df = connected_components(literal_frame(spark, edges, "node int, other int"))
    assert collect_rows(result_df) == sort_rows(expected)


def test_link_by_shared_value_emits_one_edge_per_node(spark):
    df = literal_frame(
        spark, ((n, "shared") for n in range(200)), "node int, value string"
    )
    assert collect_rows(link_by_shared_value(df)) == [(n, 0) for n in range(200)]


def random_parents(size):
    rng = random.Random(size)
    return {
        n: rng.choice([None, -1, *rng.sample(range(size), 30)]) for n in range(size)
    }


HIERARCHIES = {
    "long chain": {n: n + 1 for n in range(300)},
    "long cycle with a longer tail": {**{n: n + 1 for n in range(110)}, 110: 70},
    "cycles of one, two, four and six": {
        start + n: start + (n + 1) % length
        for start, length in ((0, 1), (10, 2), (20, 4), (30, 6))
        for n in range(length)
    },
    "random": random_parents(200),
    "only roots": {1: None, 2: 99},
    "nothing": {},
}


@pytest.mark.parametrize("shape", HIERARCHIES)
def test_roll_up_matches_naive_parent_traversal(spark, shape):
    parents = HIERARCHIES[shape]
    paths = {}
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        paths[node] = path

    expected = []
    for node, path in paths.items():
        root_and_depth = (
            (None, None) if parents[path[-1]] in parents else (path[-1], len(path) - 1)
        )
        subtree = [other for other in parents if node in paths[other]]
        expected.append((node, *root_and_depth, len(subtree), sum(subtree)))

    rows = [(node, parent, node) for node, parent in parents.items()]
    nodes = literal_frame(spark, rows, "node int, parent int, value bigint")
    assert collect_rows(roll_up(nodes)) == sort_rows(expected)
