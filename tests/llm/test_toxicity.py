"""Tests that the model learns sentence-level toxicity from document-level labels."""

import random

import pytest

from tallyhouse.llm.production import read_table
from tallyhouse.llm.queries import toxicity_scores
from tallyhouse.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tallyhouse.operators.frames import literal_frame
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_words,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_rows, sample_folder

# Synthetic insults. The last is a bigram whose words are non-toxic on their own.
INSULTS = ["grobnik", "zarfle", "wet sock"]


def labelled_corpus(seed, size):
    """Yield rows of a document ID, its text, and its single toxic sentence or None."""
    rng = random.Random(seed)
    for doc_id in range(size):
        sentences = [
            make_random_words(rng, 8, vocabulary=300)
            for _ in range(rng.randrange(1, 12))
        ]
        sentences += [["sock", "got", "wet"], ["sock", "on"]]
        toxic_sentence_words = [
            *make_random_words(rng, 3, 300),
            rng.choice(INSULTS).title(),
            *make_random_words(rng, 3, 300),
        ]
        toxic_sentence = " ".join(toxic_sentence_words) if doc_id % 5 == 0 else None
        texts = [" ".join(words) for words in sentences] + [toxic_sentence] * bool(
            toxic_sentence
        )
        rng.shuffle(texts)
        yield doc_id, rng.choice([". ", "!\n", "\n"]).join(texts), toxic_sentence


def labels(spark, rows):
    return with_conflicting_columns(
        literal_frame(spark, rows, "doc_id LONG, toxic INT")
    )


@pytest.fixture(scope="module")
def model(spark):
    corpus = list(labelled_corpus(1, 600))
    rows = [row[:2] for row in corpus] + make_edge_case_rows(600)
    label_rows = [
        (doc_id, int(bool(toxic_sentence))) for doc_id, _, toxic_sentence in corpus
    ]
    label_rows += [
        (0, 0),
        (1, None),
        (None, 1),
        (600, 1),
        (602, 0),
        (-1, 0),
        (-1, 0),
        (9999, 1),
    ]
    return fit_toxicity(
        documents(spark, rows), labels(spark, label_rows), sample_bytes=300_000
    )


def test_classifies_unseen_documents_and_locates_toxic_sentences(spark, model):
    corpus = list(labelled_corpus(2, 300))
    scored_df = score_toxicity(documents(spark, [row[:2] for row in corpus]), model)
    for (_, text, toxic_sentence), row in zip(
        corpus, scored_df.orderBy("doc_id").collect(), strict=True
    ):
        assert (row.score >= 0.5) == bool(toxic_sentence)
        assert [span.text for span in row.offences] == [toxic_sentence] * bool(
            toxic_sentence
        )
        assert all(
            text.encode().startswith(span.text.encode(), span.start)
            for span in row.offences
        )


def test_combines_sentence_scores_with_noisy_or(spark, model):
    df = documents(spark, [(1, "You grobnik. Fine day. Zarfle!")])
    row = score_toxicity(df, model).first()
    first_score, second_score = (span.score for span in row.offences)
    assert row.score == pytest.approx(
        1 - (1 - model.leak) * (1 - first_score) * (1 - second_score)
    )


def test_edge_case_rows_are_non_toxic_and_long_texts_are_not_truncated(spark, model):
    long_text = "All is well here. " * 100_000
    non_toxic_rows = [*make_edge_case_rows(0), (50, long_text)]
    df = documents(
        spark, [*non_toxic_rows, (51, f"{long_text} grobnik"), (-2, "zarfle")]
    )
    filtered_df = drop_toxic(df, model)
    assert filtered_df.columns == df.columns
    assert collect_rows(filtered_df, "doc_id", "text") == sort_rows(non_toxic_rows)
    scores = dict(collect_rows(score_toxicity(df, model), "doc_id", "score"))
    assert [scores[0], scores[2], scores[50]] == pytest.approx([model.leak] * 3)


def test_skewed_id_does_not_overfill_or_underfill_training_sample(spark):
    first_sampled_id_expr = "min_by(id, shiftrightunsigned(xxhash64(id), 32))"
    (skewed_id,) = spark.range(1000, 2000).selectExpr(first_sampled_id_expr).first()
    corpus = list(labelled_corpus(1, 300))
    rows = [row[:2] for row in corpus] + [(skewed_id, "Plenty more. " * 200)] * 2000
    label_rows = [
        (doc_id, int(bool(toxic_sentence))) for doc_id, _, toxic_sentence in corpus
    ] + [(skewed_id, 1)]
    model = fit_toxicity(
        documents(spark, rows), labels(spark, label_rows), sample_bytes=300_000
    )
    unseen_df = documents(
        spark, [(1, "Plenty more. " * 200), (2, "grobnik"), (3, "zarfle")]
    )
    assert collect_rows(drop_toxic(unseen_df, model), "doc_id") == [(1,)]


def test_predicts_non_toxic_without_training_data(spark):
    empty_model = fit_toxicity(documents(spark, []), labels(spark, []))
    assert (
        score_toxicity(documents(spark, [(1, "grobnik")]), empty_model).first().score
        < 0.5
    )
    assert score_toxicity(documents(spark, []), empty_model).count() == 0


def test_held_out_precision_and_recall_on_sample_data(spark):
    data_dir = sample_folder("sf0.1")
    predictions_df = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    agg_exprs = ["sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"]
    true_positives, predicted_positives, actual_positives = (
        predictions_df.filter("held_out").selectExpr(*agg_exprs).first()
    )
    assert (
        true_positives >= 0.95 * predicted_positives
        and true_positives >= 0.85 * actual_positives
    )
