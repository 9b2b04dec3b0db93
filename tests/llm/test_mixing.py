"""Tests that a mixture meets its targets and samples documents at their inclusion probabilities."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import avg, col, lit

from tallyhouse.llm.mixing import plan_mixture, apply_mixture_plan
from tallyhouse.llm.production import build_default_mixture_plan
from tallyhouse.operators.frames import literal_frame
from tests.llm.corpora import make_edge_case_rows, split, with_conflicting_columns
from tests.support import sort_rows, collect_rows


def corpus_frame(spark, rows):
    df = literal_frame(spark, rows, "doc_id LONG, text STRING, source STRING")
    return with_conflicting_columns(df)


def targets_by_redistribution(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: position % 3 + 1 for position, source in enumerate(sources)}
    capped_targets = {}
    while True:
        scale = (sum(source_sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * source_sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3 * source_sizes[source]
            del weights[source]


def test_meets_targets_and_caps_deterministically_with_skew_and_edge_cases(spark):
    rng = random.Random(1)
    shares = {
        "big": 30,
        "B": 3,
        "a10": 1,
        "a2": 5,
        "\uff5e": 8,
        "😀": 4,
        "": 0.3,
        None: 6,
    }
    sources = rng.choices(list(shares), list(shares.values()), k=3000)
    rows = [
        (n, "word\t" * rng.randrange(60), source) for n, source in enumerate(sources)
    ]
    rows += [(*row, "B") for row in make_edge_case_rows(5000)]
    rows += [(6000, None, "empty"), (6001, "long " * 20_000, "long")]
    df = corpus_frame(spark, rows)
    plan_df = build_default_mixture_plan(df)

    source_sizes = defaultdict(int)
    plan_by_source = defaultdict(list)
    for row in plan_df.collect():
        assert row.size == len(split(row.row.text))
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        source_sizes[row.row.source] += row.size
        plan_by_source[row.row.source].append(row)
    assert sum(map(len, plan_by_source.values())) == len(rows)
    for source, target in targets_by_redistribution(source_sizes).items():
        source_rows = plan_by_source[source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            source_sizes[source],
            pytest.approx(target),
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        copies = [row.copies for row in source_rows if row.size]
        assert max(copies, default=0) - min(copies, default=0) <= 1

    mixture_df = apply_mixture_plan(build_default_mixture_plan(df.repartition(5)))
    expected = (
        row.row[:3]
        for source_rows in plan_by_source.values()
        for row in source_rows
        for _ in range(row.copies)
    )
    assert mixture_df.columns == df.columns
    assert collect_rows(mixture_df, "doc_id", "text", "source") == sort_rows(expected)


def test_sample_has_fixed_size_and_unequal_inclusion_probabilities(spark):
    df = corpus_frame(spark, [(n, "one two", "only") for n in range(12_000)])
    plan_df = plan_mixture(
        df, lit(1), preference=col("row.doc_id") % 3 + 1, share=1.4, seed=7
    )
    by_preference_df = plan_df.groupBy(col("row.doc_id") % 3).agg(
        avg("inclusion"), avg("copies")
    )
    _, inclusion, copies = zip(*collect_rows(by_preference_df))
    assert inclusion == pytest.approx([0.2, 0.4, 0.6])
    assert copies == pytest.approx([1.2, 1.4, 1.6], abs=0.025)
    assert sum(copies) == pytest.approx(4.2)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "blank")]])
def test_corpus_without_words_produces_empty_mixture(spark, rows):
    assert collect_rows(
        build_default_mixture_plan(corpus_frame(spark, rows)), "target", "copies"
    ) == [(0.0, 0)] * len(rows)
