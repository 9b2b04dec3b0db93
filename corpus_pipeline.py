"""Build a training mix from a raw corpus: filter, deduplicate, decontaminate, pseudonymize, mix.

Each stage takes a session, the previous stage's output and the data directory, and preserves all
input columns regardless of their names. Null and blank texts pass through every stage except
mixing, which drops documents with no words. Null ids and sources are allowed, duplicate rows are
reduced to one in the second stage, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.llm import production
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.mixing import apply_mixture_plan
from tallyhouse.llm.production import read_table
from tallyhouse.llm.pseudonyms import pseudonymize_text
from tallyhouse.llm.tables import stored
from tallyhouse.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels table and drop the documents it classifies as toxic."""
    return drop_toxic(
        docs, production.train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or a whole shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def with_pseudonyms(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms, preserving the length of each text."""
    pseudonymized = pseudonymize_text(col("text"), production.get_pseudonym_key(spark))
    return docs.withColumn("text", pseudonymized["text"])


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to meet its source's mixture target."""
    return apply_mixture_plan(production.build_default_mixture_plan(docs))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("pseudonyms", with_pseudonyms),
    ("source_mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
