"""Silver model for the home sensor source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, substring_index, when

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.functions.json_text import is_json, read_json
from tallyhouse.functions.parsing import read_instant, read_number
from tallyhouse.operators.frames import compute_once, project
from tallyhouse.silver.versions import current_in_groups
from tallyhouse.sources.schemas import make_struct

# The key uses the raw timestamp string, so the same instant in two formats counts as two reports.
REPORT_KEY = ("entity_id", "last_updated")

# Tiebreakers for conflicting versions of a report ingested in the same run.
REPORT_TIEBREAKERS = ("state", "attributes", "last_changed")


def extract_domain(entity_id: ColumnOrName) -> Column:
    """Extract the device type (e.g. ``sensor`` or ``light``) preceding the first dot in the ID."""
    return substring_index(entity_id, ".", 1)


def states(log: DataFrame) -> DataFrame:
    """Deduplicate and parse sensor reports. Every run re-ingests the report at its watermark."""
    reports_df = compute_once(
        current_in_groups(log, REPORT_KEY, REPORT_TIEBREAKERS),
        described=read_json("attributes", make_struct("friendly_name")),
    )
    is_valid_json = isnotnull("described") | is_json("attributes")
    return project(
        reports_df,
        "entity_id",
        domain=extract_domain("entity_id"),
        friendly_name="described.friendly_name",
        state="state",
        state_numeric=read_number("state"),
        attributes=when(is_valid_json, col("attributes")),
        last_changed_at=read_instant("last_changed"),
        last_updated_at=read_instant("last_updated"),
        ingested_at="ingested_at",
    )
