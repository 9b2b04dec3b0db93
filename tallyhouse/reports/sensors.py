"""Sensor time series. Reports are bucketed by hour so no task sorts an entity's full history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    length,
    lit,
    substr,
    try_divide,
    unix_micros,
    when,
)

from tallyhouse.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    to_utc_date,
    truncate_to_utc_hour,
)
from tallyhouse.functions.json_text import read_json
from tallyhouse.functions.money import total
from tallyhouse.functions.parsing import is_finite, read_number
from tallyhouse.operators.frames import compute_once, project, aggregate_by
from tallyhouse.operators.ordered import (
    as_of_join,
    collapse_into_intervals,
    with_next,
    with_previous,
)
from tallyhouse.operators.series import split_at_midnight
from tallyhouse.silver.sensors import extract_domain
from tallyhouse.sources.schemas import make_struct

# The state class of entities that report a running total, such as energy meters.
METER_STATE_CLASS = "total_increasing"

# Thermostat settings older than this are stale, and the mode is treated as unknown.
SETTING_MAX_AGE_MICROS = MICROS_PER_DAY

# States indicating that a device is unreachable or has no value.
OUTAGE_STATES = ("unavailable", "unknown", "")


def daily_time_weighted_stats(reports: DataFrame) -> DataFrame:
    """Compute each entity's daily time-weighted mean, minimum and maximum.

    A value is forward-filled until the next report, across any number of UTC days. Intervals whose
    state is not a finite number, such as ``unavailable``, are excluded.
    """
    paired = with_next(
        reports, ["entity_id"], ["at"], [truncate_to_utc_hour("at")], ["at"]
    )
    intervals = compute_once(
        paired,
        value=read_number("state"),
        start=unix_micros("at"),
        end=unix_micros("next.at"),
    )
    duration_micros = col("end") - col("start")
    return aggregate_by(
        split_at_midnight(
            intervals.filter(is_finite("value")), "start", "end", MICROS_PER_DAY
        ),
        ["entity_id", "day"],
        covered_seconds=F.sum(duration_micros) / MICROS_PER_SECOND,
        mean_value=F.sum(col("value") * duration_micros) / F.sum(duration_micros),
        min_value=F.min("value"),
        max_value=F.max("value"),
    )


def compute_state_intervals(reports: DataFrame) -> DataFrame:
    """Return intervals of constant state for each door, light, motion detector and thermostat.

    An outage is treated like any other state, and reporting gaps do not close an interval.
    The last interval is open-ended.
    """
    discrete_reports = reports.filter(extract_domain("entity_id") != "sensor")
    duration_micros = unix_micros("ended_at") - unix_micros("started_at")
    return project(
        collapse_into_intervals(
            discrete_reports, ["entity_id"], "at", "state", truncate_to_utc_hour("at")
        ),
        "entity_id",
        "started_at",
        "state",
        "ended_at",
        duration_seconds=duration_micros / MICROS_PER_SECOND,
        report_count="row_count",
    )


def compute_availability(reports: DataFrame, silent_after_hours: int) -> DataFrame:
    """Compute each entity's uptime ratio between its first and last report.

    Downtime is time in an outage or null state, plus any part of a reporting gap beyond
    ``silent_after_hours``. The other queries forward-fill across such gaps without flagging them.
    """
    paired = with_next(
        reports, ["entity_id"], ["at"], [truncate_to_utc_hour("at")], ["at"]
    )
    gap_micros = unix_micros("next.at") - unix_micros("at")
    is_outage = isnull("state") | col("state").isin(*OUTAGE_STATES)
    stale_micros = greatest(gap_micros - silent_after_hours * MICROS_PER_HOUR, lit(0))
    outage = total(when(is_outage, gap_micros))
    silence = total(when(~is_outage, stale_micros))
    return aggregate_by(
        paired,
        ["entity_id"],
        report_count=count("*"),
        last_report_at=F.max("at"),
        longest_gap_seconds=F.max(gap_micros) / MICROS_PER_SECOND,
        outage_seconds=outage / MICROS_PER_SECOND,
        silent_seconds=silence / MICROS_PER_SECOND,
        availability=1 - try_divide(outage + silence, F.sum(gap_micros)),
    )


def meter_consumption(sensor_rows: DataFrame) -> DataFrame:
    """Compute daily consumption per meter, assigning each delta to the later reading's UTC day.

    A reading lower than the previous one is treated as a counter reset to 0.
    """
    parsed = compute_once(sensor_rows, value=read_number("state"))
    with_state_class = compute_once(
        parsed.filter(is_finite("value") & (col("value") >= 0)),
        state_class=read_json("attributes", make_struct("state_class"))["state_class"],
    )
    readings = aggregate_by(
        with_state_class.filter(col("state_class") == METER_STATE_CLASS),
        ["entity_id", "at"],
        value=F.max("value"),
    )
    paired = with_previous(
        readings, ["entity_id"], ["at"], [truncate_to_utc_hour("at")], ["value"]
    )
    value = col("value")
    prev_value = coalesce("previous.value", "value")
    return aggregate_by(
        paired.withColumn("day", to_utc_date("at")),
        ["entity_id", "day"],
        consumption=F.sum(
            when(value < prev_value, value).otherwise(value - prev_value)
        ),
        reading_count=count("*"),
        reset_count=count_if(value < prev_value),
    )


def temperature_by_mode(reports: DataFrame) -> DataFrame:
    """As-of join each temperature reading to its home's latest thermostat mode and target.

    Readings with no thermostat report in the preceding 24 hours are kept with null settings.
    """
    readings = compute_once(
        _select_home_reports(reports, "sensor.", "_temperature"),
        temperature=read_number("state"),
    )
    settings = compute_once(
        _select_home_reports(reports, "climate.", "_thermostat"),
        target=read_json("attributes", make_struct("temperature"))["temperature"],
    )
    joined = as_of_join(
        readings.filter(is_finite("temperature")).select("home", "at", "temperature"),
        settings.select("home", "at", "state", "target"),
        ["home"],
        "at",
        truncate_to_utc_hour("at"),
    )
    age_micros = unix_micros("at") - unix_micros("match.at")
    return project(
        joined.withColumn(
            "setting", when(age_micros <= SETTING_MAX_AGE_MICROS, col("match"))
        ),
        "home",
        measured_at="at",
        temperature="temperature",
        mode="setting.state",
        mode_reported_at="setting.at",
        target=read_number("setting.target"),
    )


def _select_home_reports(reports: DataFrame, prefix: str, suffix: str) -> DataFrame:
    """Filter to entity IDs of the form ``<prefix><home><suffix>`` and add a ``home`` column."""
    entity_id = col("entity_id")
    home = substr(
        entity_id, lit(len(prefix) + 1), length(entity_id) - len(prefix + suffix)
    )
    matching_reports = reports.filter(
        entity_id.startswith(prefix) & entity_id.endswith(suffix)
    )
    return matching_reports.withColumn("home", home)
