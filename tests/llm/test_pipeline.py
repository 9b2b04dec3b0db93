"""Tests that each pipeline stage handles its injected cases and leaves other rows unchanged.

The toxic term and the PII in this module are synthetic.
"""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tallyhouse.llm.production import read_table
from tallyhouse.llm.tables import stored
from tallyhouse.operators.frames import literal_frame
from tests.llm.corpora import (
    make_near_duplicate,
    make_random_words,
    with_conflicting_columns,
)
from tests.support import collect_rows

CARD_NUMBER = "4111111111111111"


def write_tables(spark, data_dir, documents, labels, benchmark):
    tables = {
        "documents": (
            documents,
            "doc_id LONG, text STRING, lang STRING, source STRING",
        ),
        "labels": (labels, "doc_id LONG, toxic INT"),
        "benchmark": (benchmark, "item_id LONG, text STRING"),
    }
    for name, (rows, schema) in tables.items():
        df = with_conflicting_columns(literal_frame(spark, rows, schema))
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the pipeline input and the output of each stage, keyed by name."""
    rng = random.Random(1)
    words_by_id = {doc_id: make_random_words(rng, 150) for doc_id in range(200)}
    benchmark_words = make_random_words(rng, 20)
    for doc_id in range(0, 200, 8):
        words_by_id[doc_id].append("grobnik")
    words_by_id |= {
        201: words_by_id[1],
        202: make_near_duplicate(rng, words_by_id[2], 1),
        203: words_by_id[8][:-1],
    }
    words_by_id[3] += benchmark_words[4:14]
    words_by_id[4] += benchmark_words[4:13]
    words_by_id[5].append(CARD_NUMBER)
    words_by_id[6] = [CARD_NUMBER, *make_random_words(rng, 40_000, vocabulary=10**6)]

    rows = [
        (n, " ".join(words), "en", f"source{n % 3}") for n, words in words_by_id.items()
    ]
    rows += [rows[7], (None, "without an id", None, None)]
    rows += [(300, None, "en", None), (301, "", None, "")]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(160)] + [
        (None, 1),
        (9, None),
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    data_dir = write_tables(
        spark, data_dir, rows, labels, [(0, " ".join(benchmark_words)), (None, None)]
    )

    results = {"input": (docs_df := read_table(spark, data_dir, "documents"))}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = stored(stage(spark, docs_df, data_dir))
    return results


def ids(df):
    return Counter(doc_id for (doc_id,) in collect_rows(df, "doc_id"))


def test_every_stage_preserves_schema(stages):
    assert len({tuple(df.dtypes) for df in stages.values()}) == 1


def test_filters_drop_only_injected_cases(stages):
    id_counts = [ids(df) for df in stages.values()]
    assert id_counts[0] - id_counts[1] == Counter(range(0, 200, 8))
    assert id_counts[1] - id_counts[2] == Counter([7, 201, 202])
    assert id_counts[2] - id_counts[3] == Counter([3])
    assert id_counts[3] == id_counts[4]


def test_pseudonymization_rewrites_only_pii(stages):
    before, after = (
        dict(collect_rows(stages[name], "doc_id", "text"))
        for name in ("decontamination", "pseudonyms")
    )
    assert {doc_id for doc_id in before if before[doc_id] != after[doc_id]} == {5, 6}
    assert CARD_NUMBER != after[5][-16:] == after[6][:16]


def test_mixture_downsamples_and_upsamples_input_documents(stages):
    input_counts = ids(stages["pseudonyms"])
    output_counts = ids(stages["source_mix"])
    assert (
        set(output_counts) < set(input_counts) - {300, 301}
        and max(output_counts.values()) == output_counts[None] == 3
    )
    assert set(collect_rows(stages["source_mix"])) < set(
        collect_rows(stages["pseudonyms"])
    )


def test_empty_tables_produce_empty_mixture(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).count()
        == 0
    )
