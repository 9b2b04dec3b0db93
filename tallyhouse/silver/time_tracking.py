"""Silver models for the time tracking source.

Every run is a full extract. A record missing from later extracts keeps its last known version.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import VariantType

from tallyhouse.functions.clock import count_minute_boundaries
from tallyhouse.functions.json_text import member_as_json, read_json
from tallyhouse.functions.parsing import read_clock_time
from tallyhouse.operators.frames import compute_once, project
from tallyhouse.silver.versions import get_current_records
from tallyhouse.sources.schemas import make_struct

# Schemas of a time entry's JSON columns.
ACTIVITY_SCHEMA = make_struct("id", "name", "folderId")
DURATION_SCHEMA = make_struct("startedAt", "stoppedAt")
NOTE_SCHEMA = make_struct("text", tags=VariantType())


def activities(log: DataFrame) -> DataFrame:
    """Return the current version of each activity, whether active, inactive or archived."""
    return project(
        get_current_records(log, ["id"]),
        activity_id="id",
        activity_name="name",
        color="color",
        folder_id="folderId",
        status="status",
        ingested_at="ingested_at",
    )


def with_start_stop_times(entries_df: DataFrame) -> DataFrame:
    """Add ``started_at`` and ``stopped_at``, parsed from the ``duration`` JSON."""
    parsed_df = compute_once(entries_df, _times=read_json("duration", DURATION_SCHEMA))
    return compute_once(
        parsed_df,
        started_at=read_clock_time("_times.startedAt"),
        stopped_at=read_clock_time("_times.stoppedAt"),
    ).drop("_times")


def time_entries(log: DataFrame) -> DataFrame:
    """Return the current time entries. The duration is negative if the stop precedes the start."""
    entries_df = compute_once(
        with_start_stop_times(get_current_records(log, ["id"])),
        worked_on=read_json("activity", ACTIVITY_SCHEMA),
        noted=read_json("note", NOTE_SCHEMA),
    )
    return project(
        entries_df,
        time_entry_id="id",
        activity_id="worked_on.id",
        activity_name="worked_on.name",
        started_at="started_at",
        stopped_at="stopped_at",
        duration_minutes=count_minute_boundaries("started_at", "stopped_at"),
        note_text="noted.text",
        note_tags=member_as_json("note", "tags", "noted.tags"),
        ingested_at="ingested_at",
    )
