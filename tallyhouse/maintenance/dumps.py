"""Compaction and delete detection for the time entry log, where every run is a full dump."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    desc,
    equal_null,
    lag,
    max_by,
    row_number,
    struct,
)

from tallyhouse.functions.json_text import read_json
from tallyhouse.operators.frames import project, aggregate_by
from tallyhouse.operators.joins import lookup
from tallyhouse.silver.time_tracking import ACTIVITY_SCHEMA, with_start_stop_times
from tallyhouse.silver.versions import get_current_records
from tallyhouse.sources.schemas import RUN_STAMP_COL

_CONTENT_COLUMNS = ("activity", "duration", "note")


def compact_dumps(log: DataFrame) -> DataFrame:
    """Collapse consecutive dumps of an unchanged entry into one row per version.

    An entry's absence from a dump does not end its version. The last version holds the current
    content, so silver can be built from the result using ``last_stamp`` as the run timestamp.
    """
    deduplicated = get_current_records(log, ["id", RUN_STAMP_COL])
    entry_window = Window.partitionBy("id").orderBy(RUN_STAMP_COL)
    content = struct(*_CONTENT_COLUMNS)
    versioned = deduplicated.withColumn(
        "is_edit", ~equal_null(content, lag(content).over(entry_window))
    ).withColumn("stretch", count_if("is_edit").over(entry_window))
    return aggregate_by(
        versioned,
        ["id", "stretch", *_CONTENT_COLUMNS],
        first_stamp=F.min(RUN_STAMP_COL),
        last_stamp=F.max(RUN_STAMP_COL),
        dump_count=count("*"),
    ).drop("stretch")


def find_deleted_entries(log: DataFrame) -> DataFrame:
    """Return entries missing from the latest dump: deleted at the source but still in silver."""
    # There is only one row per run, so an unpartitioned window is safe.
    newest_first = Window.orderBy(desc(RUN_STAMP_COL))
    dumps = project(
        log.select(RUN_STAMP_COL).distinct(),
        last_seen=RUN_STAMP_COL,
        missing_since=lag(RUN_STAMP_COL).over(newest_first),
        dumps_missed=row_number().over(newest_first).cast("bigint") - 1,
    )
    entries = aggregate_by(
        log,
        ["id"],
        first_seen=F.min(RUN_STAMP_COL),
        last_seen=F.max(RUN_STAMP_COL),
        activity=max_by("activity", RUN_STAMP_COL),
        duration=max_by("duration", RUN_STAMP_COL),
    )
    return project(
        with_start_stop_times(
            lookup(entries, dumps.filter("dumps_missed > 0"), ["last_seen"])
        ),
        time_entry_id="id",
        first_seen="first_seen",
        last_seen="last_seen",
        missing_since="missing_since",
        dumps_missed="dumps_missed",
        activity_id=read_json("activity", ACTIVITY_SCHEMA)["id"],
        started_at="started_at",
    )
