"""Tests that token counts from the shared trie match segmenting each full text independently."""

import os
import random
from pathlib import Path

import pytest
import sentencepiece

from tallyhouse.llm.token_counts import Vocabulary, count_tokens
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_corpus_with_duplicates,
)
from tests.support import sort_rows, collect_rows


def brute_force(text, vocabulary):
    text = f" {text}".replace(" ", "▁") if text else ""
    unknown_score = min(vocabulary.scores.values()) - 10
    max_piece_length = max(map(len, vocabulary.scores))
    best = [(0.0, 0)]
    for end, character in enumerate(text, 1):
        n_fallback_tokens = len(character.encode()) if vocabulary.byte_fallback else 1
        candidates = [(best[-1][0] + unknown_score, best[-1][1] - n_fallback_tokens)]
        for start in range(max(0, end - max_piece_length), end):
            if (score := vocabulary.scores.get(text[start:end])) is not None:
                candidates.append((best[start][0] + score, best[start][1] - 1))
        best.append(max(candidates))
    return -best[-1][1]


def assert_counts(spark, rows, vocabulary, **options):
    counts_df = count_tokens(documents(spark, rows), vocabulary, **options)
    expected = sort_rows(
        (doc_id, brute_force(text, vocabulary)) for doc_id, text in rows
    )
    assert collect_rows(counts_df, "doc_id", "n_tokens") == expected


@pytest.fixture(scope="module")
def model_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return str(Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model")


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_handles_tied_scores_unknown_characters_and_edge_cases(spark, byte_fallback):
    rng = random.Random(1)
    pieces = ["".join(rng.choices("abé▁", k=rng.randrange(1, 5))) for _ in range(60)]
    scores = {piece: -float(rng.randrange(1, 5)) for piece in [*pieces, "aa"]}
    texts = [
        "".join(rng.choices("aabé ▁語\n", k=rng.randrange(60))) for _ in range(300)
    ]
    rows = [
        *enumerate([*texts, "a" * 20_000, "ab é " * 40_000]),
        *make_edge_case_rows(400),
    ]
    assert_counts(spark, rows, Vocabulary(scores, byte_fallback), trie_bytes=2000)


def test_uses_optimal_rather_than_greedy_segmentation(spark):
    vocabulary = Vocabulary({"▁ab": -1, "c": -5, "d": -5, "▁a": -2, "bcd": -2})
    counts_df = count_tokens(documents(spark, [(1, "abcd abc")]), vocabulary)
    assert collect_rows(counts_df) == [(1, 2, 4)]


def test_counts_tokens_with_pretrained_vocabulary(spark, model_file):
    vocabulary = Vocabulary.load(model_file)
    assert_counts(spark, make_corpus_with_duplicates(1), vocabulary)

    text = (
        "The quick brown fox jumps over the lazy dog, then counts 12 naïve sheep.\n" * 5
    )
    reference_count = len(
        sentencepiece.SentencePieceProcessor(model_file=model_file).encode(text)
    )
    row = count_tokens(documents(spark, [(1, text)]), vocabulary).first()
    assert row.n_tokens == pytest.approx(reference_count, rel=0.05)


def test_handles_empty_input(spark):
    assert_counts(spark, [], Vocabulary({"a": -1}))
