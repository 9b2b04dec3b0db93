"""Streaming jobs that maintain tables from sensor reports, which may be late or duplicated."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.clock import floor_div, to_utc_date
from tallyhouse.functions.parsing import is_finite, read_instant, read_number
from tallyhouse.maintenance.keyed_table import KeyedTable, as_upserts, as_deletes
from tallyhouse.operators.frames import compute_once, project, aggregate_by, union_all
from tallyhouse.operators.joins import lookup
from tallyhouse.silver.sensors import REPORT_KEY, extract_domain
from tallyhouse.sources.data_folder import LANDED_LOG_SCHEMAS
from tallyhouse.storage.files import Location
from tallyhouse.streaming.job import StreamJob

# A gap longer than this between consecutive motion detections starts a new session.
SESSION_GAP = timedelta(minutes=10)

_GAP_MICROS = SESSION_GAP // timedelta(microseconds=1)


class SensorDeduplicationJob(StreamJob):
    """Base class for streaming jobs that deduplicate sensor reports.

    State is kept on disk indefinitely, with no watermark, so late reports are never dropped.
    """

    log = "sensor_states"
    schema = LANDED_LOG_SCHEMAS[log]

    def _first_copies(self, stream_df: DataFrame, *extra_keys: str) -> DataFrame:
        """Deduplicate by entity, event time ``at`` and ``extra_keys``, dropping invalid times."""
        parsed_df = compute_once(stream_df, at=read_instant("last_updated")).filter(
            "at IS NOT NULL"
        )
        return parsed_df.dropDuplicates(["entity_id", "at", *extra_keys])


class DeduplicatedReports(SensorDeduplicationJob):
    """Appends the first occurrence of each report and quarantines rows with no valid timestamp."""

    def result(self) -> DataFrame:
        """Return one row per entity and raw ``last_updated`` string."""
        return (self.folder / "reports").read(
            "entity_id string, last_updated string, last_updated_at timestamp, domain string,"
            " state string, attributes string"
        )

    def set_aside(self) -> DataFrame:
        """Return the raw rows quarantined for a missing or unparseable timestamp."""
        return (self.folder / "set_aside").read(self.schema)

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        streams = {
            "reports": project(
                self._first_copies(stream_df, "last_updated"),
                *REPORT_KEY,
                last_updated_at="at",
                domain=extract_domain("entity_id"),
                state="state",
                attributes="attributes",
            ),
            "set_aside": stream_df.filter(read_instant("last_updated").isNull()),
        }
        return {
            name: df.writeStream.format("parquet").option(
                "path", (self.folder / name).path
            )
            for name, df in streams.items()
        }


class HourlyStatistics(SensorDeduplicationJob):
    """Maintains observation counts and numeric statistics per entity and UTC hour of event time.

    An observation is a distinct timestamp and state. A late report updates the row for its hour
    and rewrites only that day's partition.
    """

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self.hours = KeyedTable(
            folder / "hours",
            "entity_id string, hour_start timestamp, observation_count bigint,"
            " numeric_count bigint, min_value double, max_value double, mean_value double,"
            " day date",
            ("entity_id", "hour_start"),
            partition="day",
        )

    def result(self) -> DataFrame:
        """Return one row per entity and hour with observations, including the latest hours."""
        return self.hours.read().drop("day")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the changed hours. Rows hold complete aggregates, so this is idempotent."""
        time_cols = {"hour_start": col("hour.start"), "day": to_utc_date("hour.start")}
        self.hours.update(as_upserts(batch_df.withColumns(time_cols).drop("hour")))

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        reports_df = stream_df.select("entity_id", "last_updated", "state")
        observations_df = self._first_copies(reports_df, "state")
        values_df = project(
            compute_once(observations_df, number=read_number("state")),
            "entity_id",
            hour=F.window("at", "1 hour"),
            value=when(is_finite("number"), col("number")),
        )
        hourly_df = aggregate_by(
            values_df,
            ["entity_id", "hour"],
            observation_count=count("*"),
            numeric_count=count("value"),
            min_value=F.min("value"),
            max_value=F.max("value"),
            mean_value=avg("value"),
        )
        return {
            "hours": hourly_df.writeStream.outputMode("update").foreachBatch(
                self._store
            )
        }


class MotionSessions(SensorDeduplicationJob):
    """Groups each motion detector's detections into occupancy sessions.

    Spark's session windows either drop late rows or re-emit every session in each batch. This job
    instead deduplicates detections and merges each micro-batch with the nearby stored sessions,
    so a late detection can extend an existing session or merge two sessions.
    """

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self.sessions = KeyedTable(
            folder / "sessions",
            "entity_id string, session_start timestamp, session_end timestamp,"
            " detection_count bigint, day date",
            ("entity_id", "session_start"),
            partition="day",
        )

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge previously unseen detections (``entity_id``, ``at``) into the stored sessions."""
        # Detections in the same gap-sized bucket always share a session, so pre-aggregate them.
        bucketed_df = batch_df.withColumn(
            "slot", floor_div(unix_micros("at"), _GAP_MICROS)
        )
        intervals_df = aggregate_by(
            bucketed_df,
            ["entity_id", "slot"],
            session_start=F.min("at"),
            session_end=F.max("at"),
            detection_count=count("*"),
        ).persist()
        try:
            earliest = intervals_df.agg(unix_micros(F.min("session_start"))).first()[0]
            if earliest is not None:
                self.sessions.update(
                    self._merged(intervals_df.drop("slot"), earliest), batch_id
                )
        finally:
            intervals_df.unpersist()

    def result(self) -> DataFrame:
        """Return one row per session, from first to last detection, including open sessions."""
        return self.sessions.read().drop("day")

    def _merged(self, intervals_df: DataFrame, earliest_micros: int) -> DataFrame:
        """Return deletes for the affected stored sessions and upserts for the merged sessions."""
        start = unix_micros("session_start")
        end = unix_micros("session_end")
        cutoffs_df = aggregate_by(
            intervals_df, ["entity_id"], since=F.min(start) - _GAP_MICROS
        )
        recent_df = self.sessions.read().filter(
            col("session_end") >= timestamp_micros(lit(earliest_micros - _GAP_MICROS))
        )
        candidates_df = (
            lookup(recent_df, cutoffs_df, ["entity_id"])
            .filter(end >= col("since"))
            .drop("since")
        )

        window = Window.partitionBy("entity_id").orderBy("session_start")
        max_previous_end = F.max(end).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new = isnull("day")
        affected_df = (
            union_all([candidates_df, intervals_df])
            .withColumn("after_gap", start - max_previous_end > _GAP_MICROS)
            .withColumn("session", count_if("after_gap").over(window))
            .withColumn(
                "grows",
                bool_or(is_new).over(Window.partitionBy("entity_id", "session")),
            )
            .filter("grows")
        )
        merged_df = aggregate_by(
            affected_df,
            ["entity_id", "session"],
            session_start=F.min("session_start"),
            session_end=F.max("session_end"),
            detection_count=F.sum("detection_count"),
            day=to_utc_date(F.min("session_start")),
        )
        superseded_df = affected_df.filter(~is_new).select(*self.sessions.columns)
        return as_deletes(superseded_df).unionByName(
            as_upserts(merged_df.drop("session"))
        )

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        entity = col("entity_id")
        is_detector = entity.startswith("binary_sensor.") & entity.endswith("_motion")
        detections_df = stream_df.filter(is_detector & (col("state") == "on"))
        deduplicated_df = self._first_copies(detections_df.select(*REPORT_KEY))
        return {"sessions": deduplicated_df.writeStream.foreachBatch(self.take_batch)}
