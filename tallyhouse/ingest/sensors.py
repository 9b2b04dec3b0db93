"""Sensor ingestion: each labelled entity resumes from its latest reading, within a lookback period."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    when,
)

from tallyhouse.functions.clock import truncate_to_utc_hour
from tallyhouse.functions.money import total
from tallyhouse.functions.parsing import read_instant
from tallyhouse.ingest.job import RunBatch, Source
from tallyhouse.operators.frames import compute_once, project, aggregate_by, union_all
from tallyhouse.sources.documents import (
    labelled_entities,
    sensor_documents,
    sensor_rows,
)
from tallyhouse.sources.schemas import SENSOR_STATES, RUN_STAMP_COL

# Sensor history has limited retention, so backfills never go further back than this.
LOOKBACK_PERIOD = timedelta(days=30)


def _advance_watermarks(stored: DataFrame, runs: RunBatch) -> DataFrame:
    """Advance watermarks, flagging entities not labelled in the last successful run as dormant."""
    last_run_ts = runs.clean_stamps[-1]
    documents = runs.clean_documents()
    reading_times = project(
        sensor_rows(documents)[SENSOR_STATES],
        mark_key="_requested_entity",
        mark_at=read_instant("last_updated"),
    )
    lower_bounds = project(
        labelled_entities(documents).filter(col("run_stamp") == last_run_ts),
        mark_key="entity_id",
        mark_at=lit(datetime.fromisoformat(last_run_ts) - LOOKBACK_PERIOD),
        is_labelled=lit(True),
    )
    watermarks = aggregate_by(
        union_all([stored, reading_times, lower_bounds]),
        ["mark_key"],
        mark_at=F.max("mark_at"),
        is_labelled=bool_or("is_labelled"),
    )
    return project(watermarks, "mark_key", "mark_at", dormant=isnull("is_labelled"))


SENSOR = Source("sensor", sensor_documents, sensor_rows, _advance_watermarks)


def landing_report(
    responses: DataFrame, ingested: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Report the ingested row count and watermark, if any, for each entity labelled in any run."""
    entity_lists = sensor_documents(responses.filter("endpoint = 'entity_list'"))
    entities = labelled_entities(entity_lists).select("entity_id").distinct()
    counts = aggregate_by(
        project(ingested, entity_id="_requested_entity"),
        ["entity_id"],
        row_count=count("*"),
    )
    saved_watermarks = project(watermarks, entity_id="mark_key", saved_mark="mark_at")
    report = entities.join(counts, "entity_id", "left").join(
        saved_watermarks, "entity_id", "left"
    )
    return report.fillna({"row_count": 0})


def compute_backfill_windows(
    states: DataFrame, paused_at: str, now: datetime
) -> DataFrame:
    """Compute each entity's backfill window for a job paused at ``paused_at`` and resumed ``now``.

    The window starts at the latest reading ingested before the pause or the start of the lookback
    period, whichever is later. Both bounds are inclusive. An idle entity's next watermark is the
    start of its window, so that watermarks do not fall behind the lookback period.

    To scan the input only once, readings are pre-aggregated by hour, using each hour's latest
    pre-pause reading as a provisional watermark. The counts are then summed from the hour of the
    actual watermark onward.
    """
    lookback_start = lit(now - LOOKBACK_PERIOD)
    watermark = F.max("landed_early")
    # Readings before the lookback period only affect the watermark, so collapse them into one row.
    readings = compute_once(states, at=read_instant("last_updated")).withColumns(
        {
            "landed_early": when(col(RUN_STAMP_COL) < paused_at, col("at")),
            "at": when(col("at") >= lookback_start, col("at")),
        }
    )
    deduplicated = aggregate_by(
        readings,
        ["entity_id", "at"],
        landed_early=watermark,
        hour=truncate_to_utc_hour("at"),
    )
    needs_backfill = col("at").between(greatest("hour_mark", lookback_start), lit(now))
    hourly_stats = aggregate_by(
        deduplicated.withColumn(
            "hour_mark", watermark.over(Window.partitionBy("hour", "entity_id"))
        ),
        ["hour", "entity_id"],
        landed_early=watermark,
        due=count_if(needs_backfill),
        newest_due=F.max(when(needs_backfill, col("at"))),
    )
    start_at = greatest("old_mark", lookback_start)
    return aggregate_by(
        hourly_stats.withColumn(
            "old_mark", watermark.over(Window.partitionBy("entity_id"))
        ),
        ["entity_id", "old_mark"],
        start_at=F.max(start_at),
        report_count=total(
            when(col("hour") >= truncate_to_utc_hour(start_at), col("due"))
        ),
        next_mark=F.max(greatest("newest_due", start_at)),
    )
