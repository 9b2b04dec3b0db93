"""Validate captured responses before ingestion and quarantine the failures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, sha2, when

from tallyhouse.operators.frames import project, aggregate_by
from tallyhouse.operators.joins import null_safe_join, lookup
from tallyhouse.sources.responses import has_failed, classify_responses
from tallyhouse.storage.files import Location
from tallyhouse.storage.scratch import materialize

_RUN_KEYS = ("source", "run_stamp")
_RESPONSE_DEDUP_KEYS = (*_RUN_KEYS, "endpoint", "request_key", "status", "body_digest")


def validate(responses: DataFrame, quarantine: Location) -> DataFrame:
    """Return each response's validation result, run success flag and duplicate flag.

    Overwrites the ``quarantine`` table with the failed responses, including their bodies. All other
    bodies are read once and replaced by their SHA-256 digest to avoid shuffling them.
    """
    classified = classify_responses(responses.filter("source <> 'store'")).withColumns(
        {"body_digest": sha2("body", 256), "body": when(has_failed(), col("body"))}
    )
    classified = materialize(classified)
    quarantine.replace(classified.filter(has_failed()).drop("body_digest"))

    run_statuses = aggregate_by(classified, _RUN_KEYS, run_clean=~bool_or(has_failed()))
    first_ids = aggregate_by(
        classified, _RESPONSE_DEDUP_KEYS, first_id=F.min("response_id")
    )
    return project(
        lookup(
            null_safe_join(classified, first_ids, _RESPONSE_DEDUP_KEYS),
            run_statuses,
            _RUN_KEYS,
        ),
        "response_id",
        "source",
        "endpoint",
        "run_stamp",
        "verdict",
        "run_clean",
        is_repeat=col("response_id") > col("first_id"),
    )
