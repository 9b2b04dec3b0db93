"""Inputs and settings shared by the named queries and the corpus pipeline."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    equal_null,
    greatest,
    lit,
    log2,
    when,
)

from tallyhouse.llm.mixing import plan_mixture
from tallyhouse.llm.toxicity import ToxicityModel, fit_toxicity
from tallyhouse.llm.url_filter import ALLOW, BLOCK, ListRule, apply_list_rules
from tallyhouse.operators.frames import project, aggregate_by
from tallyhouse.operators.joins import lookup
from tallyhouse.storage.files import Location

log = logging.getLogger(__name__)

PSEUDONYM_KEY_SETTING = "spark.tallyhouse.pseudonyms.secret"

URL_LIST = (
    ListRule(BLOCK, "net", "/"),
    ListRule(ALLOW, "example.net", "/en/"),
    ListRule(BLOCK, "example.com", "/de/"),
    ListRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet((Location(spark, data_dir) / f"{name}.parquet").path)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% test split. Null ids are never held out."""
    return equal_null(crc32(col("doc_id").cast("string")) % 5, lit(0))


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on all labels outside the test split."""
    return fit_toxicity(documents, labels.filter(~is_held_out()))


def build_url_examples(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each URL a verdict from ``URL_LIST``, falling back to the labels for its page id.

    The fallback blocks a page if any label marks it as toxic or low quality.
    """
    should_block = greatest(col("toxic") == 1, col("quality") == 0)
    page_labels = aggregate_by(labels, ["doc_id"], bad=F.max(should_block)).toDF(
        "page_id", "bad"
    )
    labelled_pages = lookup(
        apply_list_rules(pages, URL_LIST), page_labels, ["page_id"], "left"
    )
    label_verdict = when(col("bad"), BLOCK).when(~col("bad"), ALLOW)
    return project(labelled_pages, "url", verdict=coalesce("verdict", label_verdict))


def build_default_mixture_plan(documents: DataFrame) -> DataFrame:
    """Plan a mixture the size of the corpus, with source weights cycling through 1, 2, 3.

    Each document is included at most three times. Sampling mildly favours long documents over
    fragments, in proportion to the logarithm of their size.
    """
    weight = col("position") % 3 + 1
    preference = log2(col("size") + 2)
    return plan_mixture(documents, weight, preference, share=1.0, max_copies=3)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the pseudonym key from the session config.

    If it is unset, log a warning and fall back to a publicly known key suitable only for testing.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return key or "public trial key"
