"""Predict transaction categories from transactions that users have already categorised.

The model is a decision list over categorical features (*cues*), such as the payee name. Each
feature seen in training predicts its most frequent label. Its confidence is that label's relative
frequency, smoothed to penalise rare features. The highest-confidence rule gives the prediction.

Training is a grouped count and prediction is a join, so the model is an ordinary table that
scales with the number of payees and category names.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    coalesce,
    concat,
    count,
    desc_nulls_last,
    explode,
    explode_outer,
    isnotnull,
    lit,
    min_by,
    negative,
    struct,
    substring_index,
    when,
    xxhash64,
)

from tallyhouse.functions.parsing import fold_name, null_if_empty
from tallyhouse.operators.frames import project, aggregate_by
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.latest import first_per_key
from tallyhouse.storage.scratch import materialize

# Pseudocount of incorrect predictions added to each feature when computing confidence.
CONFIDENCE_SMOOTHING = 1.0

_TRANSACTION_KEYS = ("budget_id", "transaction_id")


def build_labelled_examples(
    transactions: DataFrame, categories: DataFrame, payees: DataFrame
) -> DataFrame:
    """Return dated, non-transfer transactions with their features (``cues``) and optional ``label``.

    The label is the category name, normalised so that training data is shared across budgets.
    """
    df = transactions.filter(
        "transaction_date IS NOT NULL AND transfer_account_id IS NULL"
    )
    for entity, dimension_df in (("category", categories), ("payee", payees)):
        join_keys = ["budget_id", f"{entity}_id"]
        df = lookup(
            df, dimension_df.select(*join_keys, f"{entity}_name"), join_keys, "left"
        )
    return project(
        df,
        *_TRANSACTION_KEYS,
        "transaction_date",
        label=fold_name("category_name"),
        cues=_hash_features(),
    )


def _hash_features() -> Column:
    """Return an array of 64-bit hashes, one for each non-null feature of the transaction."""
    payee_name = null_if_empty(fold_name("payee_name"))
    imported_name = null_if_empty(fold_name("import_payee_name"))
    features = {
        "own payee": concat("budget_id", lit("/"), "payee_id"),
        "payee name": payee_name,
        "imported name": imported_name,
        # Merchant names often end in the business type, which generalises to unseen merchants.
        "trade": substring_index(coalesce(imported_name, payee_name), " ", -1),
        "inflow": when(F.col("milliunits") > 0, "yes"),
    }
    hashes = (
        when(col.isNotNull(), xxhash64(lit(name), col))
        for name, col in features.items()
    )
    return array_compact(array(*hashes))


def learn_rules(training_df: DataFrame) -> DataFrame:
    """Return one rule per feature (``cue``), with its ``predicted_label`` and ``confidence``."""
    features = project(training_df, "label", cue=explode("cues"))
    counts = aggregate_by(features, ["cue", "label"], times=count("*"))
    return aggregate_by(
        counts,
        ["cue"],
        predicted_label=_most_frequent_label(),
        confidence=F.max("times") / (F.sum("times") + CONFIDENCE_SMOOTHING),
    )


def predict_categories(examples: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on labelled examples before ``cutoff_date`` and predict all examples on or after it.

    Examples with no known features fall back to the most frequent training label.
    """
    examples = materialize(examples)
    in_prediction_set = F.col("transaction_date") >= cutoff_date
    training_df = examples.filter(~in_prediction_set & isnotnull("label"))
    label_counts = aggregate_by(training_df, ["label"], times=count("*"))
    fallback_label, fallback_confidence = label_counts.agg(
        _most_frequent_label(), F.max("times") / F.sum("times")
    ).first()

    features = project(
        examples.filter(in_prediction_set),
        *_TRANSACTION_KEYS,
        "label",
        cue=explode_outer("cues"),
    )
    candidates = lookup(features, learn_rules(training_df), ["cue"], "left")
    return project(
        first_per_key(
            candidates,
            _TRANSACTION_KEYS,
            [desc_nulls_last("confidence"), asc("predicted_label")],
        ),
        *_TRANSACTION_KEYS,
        actual_label="label",
        predicted_label=coalesce("predicted_label", lit(fallback_label)),
        confidence=coalesce("confidence", lit(fallback_confidence or 0.0)),
    )


def _most_frequent_label() -> Column:
    return min_by("label", struct(negative("times"), "label"))
