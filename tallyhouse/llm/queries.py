"""Queries that run the corpus operators with production settings on a data directory's tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size

from tallyhouse.llm import production
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.jaccard_join import jaccard_components
from tallyhouse.llm.neighbours import nearest_neighbours
from tallyhouse.llm.production import read_table
from tallyhouse.llm.pseudonyms import pseudonymize
from tallyhouse.llm.repeated_bytes import remove_repeated_bytes
from tallyhouse.llm.repeated_windows import remove_repeated_windows
from tallyhouse.llm.token_counts import Vocabulary, count_tokens
from tallyhouse.llm.toxicity import score_toxicity
from tallyhouse.llm.url_filter import classify_urls, mine_rules
from tallyhouse.llm.vector_index import build_index
from tallyhouse.operators.frames import project


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, offending sentences and holdout flag."""
    documents = read_table(spark, data_dir, "documents")
    model = production.train_toxicity_model(
        documents, read_table(spark, data_dir, "labels")
    )
    return project(
        score_toxicity(documents, model),
        "doc_id",
        held_out=production.is_held_out(),
        score="score",
        predicted=(col("score") >= 0.5).cast("int"),
        offences="offences",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the URL list, falling back to mined rules."""
    pages = read_table(spark, data_dir, "pages")
    examples = production.build_url_examples(
        pages, read_table(spark, data_dir, "labels")
    )
    return classify_urls(pages, production.URL_LIST, mine_rules(examples))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return project(
        find_contamination(*tables, window=10),
        "doc_id",
        "n_words",
        "n_hit",
        n_items=size("item_ids").cast("long"),
        items_sha256=sha2(array_join("item_ids", ","), 256),
        contaminated="contaminated",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document counts and checksums."""
    return project(
        remove_repeated_bytes(read_table(spark, data_dir, "documents"), length=400),
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans=size("removed").cast("long"),
        kept_sha256=sha2("kept", 256),
    )


def token_counts(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Count tokens per document, defaulting to the 32k vocabulary in ``TOKENIZER_DIR``."""
    model_file = model_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )
    return count_tokens(
        read_table(spark, data_dir, "documents"), Vocabulary.load(model_file)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows, keeping the first, and return per-document counts and checksums."""
    deduplicated = remove_repeated_windows(
        read_table(spark, data_dir, "documents"), window=20
    )
    return project(
        deduplicated, "doc_id", "n_words", "n_removed", kept_sha256=sha2("text", 256)
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each ``vec_id`` divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mix, and its source's target."""
    plan = production.build_default_mixture_plan(
        read_table(spark, data_dir, "documents")
    )
    return plan.select("row.doc_id", "size", "source_size", "target", "taken", "copies")


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text with the types and count of PII values replaced."""
    documents = read_table(spark, data_dir, "documents")
    pseudonymized = pseudonymize(documents, production.get_pseudonym_key(spark))
    return pseudonymized.withColumn("n_replaced", size("kinds").cast("long"))
