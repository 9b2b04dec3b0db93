"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.frames import literal_frame

Document = tuple[int | None, str | None]

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "size",
    "rank",
    "score",
    "block",
    "tokens",
    "_rank",
    "_key_hash",
    "a.b",
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to check that operators handle column name collisions."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the conflicting columns."""
    return with_conflicting_columns(
        literal_frame(spark, rows, "doc_id LONG, text STRING")
    )


def make_random_words(
    rng: random.Random, length: int, vocabulary: int = 5000
) -> list[str]:
    """Generate random words, including long and non-ASCII ones."""
    word_ids = (rng.randrange(vocabulary) for _ in range(length))
    return [
        f"w{word_id}" + ["", "", "é", "longandwinding語"][word_id % 4]
        for word_id in word_ids
    ]


def make_near_duplicate(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = make_random_words(rng, rng.randrange(3))
    return words


def make_edge_case_rows(first_id: int) -> list[Document]:
    """Generate null, blank and very short texts, null ids, duplicate rows and duplicate ids."""
    rng = random.Random(first_id)
    text_a, text_b, text_c, text_d = (
        " ".join(make_random_words(rng, 90)) for _ in range(4)
    )
    texts = [
        None,
        None,
        "",
        " \t\r\n",
        "x",
        "X",
        "x y",
        "\x00",
        "a\u00a0b\x1cc",
        "😀 😀",
    ]
    duplicates = [
        (-1, text_a),
        (-1, text_a),
        (-2, text_b),
        (-2, text_c),
        (None, text_d),
        (None, text_b),
    ]
    return [*enumerate(texts, first_id), *duplicates, (None, None)]


def make_corpus_with_duplicates(seed: int) -> list[Document]:
    """Generate exact and near duplicates, shared passages, repetitive texts and edge cases."""
    rng = random.Random(seed)
    passages = [make_random_words(rng, length) for length in (12, 25, 45, 70)]
    texts = []
    for _ in range(60):
        words = make_random_words(rng, rng.choice([3, 19, 20, 21, 60, 150]))
        if rng.random() < 0.6:
            index = rng.choice([0, len(words), rng.randrange(len(words))])
            words[index:index] = rng.choice(passages)
        texts.append(words)
    texts += [
        make_near_duplicate(rng, rng.choice(texts[:20]), rng.randrange(3))
        for _ in range(50)
    ]
    texts += [
        make_random_words(rng, 7) * 30,
        ["same"] * 200,
        make_random_words(rng, 300, vocabulary=2),
    ]
    rng.shuffle(texts)
    joined = [rng.choice([" ", " ", " ", "\n", " \t"]).join(words) for words in texts]
    return [*enumerate(joined), *make_edge_case_rows(len(joined))]


def split(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Return the tokens matching ``pattern``, splitting on ASCII whitespace by default."""
    return re.findall(pattern, text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()
