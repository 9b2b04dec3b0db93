"""Deduplicate bronze logs to the current version of each record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.parsing import read_stamp
from tallyhouse.operators.grouping import Dimension, Grouping
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.sources.schemas import POSITION_COL, RESPONSE_ID_COL, RUN_STAMP_COL


def with_ingest_time(log: DataFrame) -> DataFrame:
    """Add ``ingested_at``, the run timestamp as UTC wall-clock time. Fails the job if malformed."""
    return log.withColumn("ingested_at", read_stamp(RUN_STAMP_COL))


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], ties: Sequence[str] = ()
) -> DataFrame:
    """Return the version with the latest ``ingested_at`` for each key.

    Ties within a run are broken by the greatest ``ties`` values, then by latest arrival; historical
    rows without lineage count as arriving first. The result is independent of row order and
    duplicates, so re-ingesting a batch is idempotent.
    """
    return latest_per_key(df, keys, get_version_order(df, ties))


def get_version_order(df: DataFrame, ties: Sequence[str] = ()) -> list[str]:
    """Return the ordering columns used by :func:`get_latest_versions`, highest priority first."""
    return get_version_order_from_columns(df.columns, ties)


def get_version_order_from_columns(
    columns: Sequence[str], ties: Sequence[str] = ()
) -> list[str]:
    """Return the same ordering as :func:`get_version_order`, given only the column names."""
    lineage_cols = [name for name in (RESPONSE_ID_COL, POSITION_COL) if name in columns]
    return ["ingested_at", *ties, *lineage_cols]


def get_current_records(
    log: DataFrame, keys: Sequence[str], ties: Sequence[str] = ()
) -> DataFrame:
    """Add ``ingested_at`` to a bronze log and deduplicate it with :func:`get_latest_versions`."""
    return get_latest_versions(with_ingest_time(log), keys, ties)


def current_in_groups(
    log: DataFrame,
    keys: Sequence[str],
    ties: Sequence[str] = (),
    dimensions: Sequence[Dimension] = (),
) -> DataFrame:
    """Deduplicate a large log and left join ``dimensions`` in the same shuffle.

    Selects the same versions as :func:`get_current_records`.
    """
    df = with_ingest_time(log)
    return Grouping.of(log, keys).resolve(df, dimensions, get_version_order(df, ties))
