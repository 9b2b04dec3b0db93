"""Read-only access to the data folder: historical logs, the plan sheet and captured responses."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType

from tallyhouse.sources import schemas
from tallyhouse.sources.drift import MissingSourceError, list_files, read_table
from tallyhouse.sources.plan_sheet import with_date_headers
from tallyhouse.sources.schemas import (
    RUN_STAMP_COL,
    TEXT,
    WHOLE,
    extend_struct,
    make_struct,
)
from tallyhouse.storage.files import Location

LANDED_LOG_SCHEMAS = {
    "budget_headers": schemas.BUDGETS.stamped,
    "budget_accounts": schemas.BUDGET_ACCOUNTS.stamped,
    "budget_groups": schemas.CATEGORY_GROUPS.stamped,
    "budget_categories": schemas.CATEGORIES.stamped,
    "budget_payees": schemas.PAYEES.stamped,
    "budget_transactions": schemas.TRANSACTIONS.stamped,
    "budget_months": extend_struct(
        schemas.MONTHS.stamped, categories=ArrayType(schemas.CATEGORY_MONTHS.members)
    ),
    "ledger_records": make_struct("id", "entity", "payload", RUN_STAMP_COL),
    "time_entries": schemas.TIME_ENTRIES.stamped,
    "sensor_states": extend_struct(schemas.SENSOR_STATES.members, RUN_STAMP_COL),
}
RESPONSES_SCHEMA = make_struct(
    response_id=WHOLE,
    source=TEXT,
    endpoint=TEXT,
    request_key=TEXT,
    run_stamp=TEXT,
    status=IntegerType(),
    body=TEXT,
)


@dataclass(frozen=True)
class DataFolder:
    """Reads tables stored at ``<path>/<name>.parquet``, each a single file or a folder of files.

    ``relocated`` holds path overrides for tables stored elsewhere.
    """

    spark: SparkSession
    path: str
    relocated: Mapping[str, str] = field(default_factory=dict)

    def log(self, name: str) -> DataFrame:
        """Read a log with its schema from :data:`LANDED_LOG_SCHEMAS`, tolerating schema drift."""
        return read_table(self.spark, self._locate(name).path, LANDED_LOG_SCHEMAS[name])

    def files(self, name: str) -> DataFrame:
        """List a table's files."""
        return list_files(self.spark, self._locate(name).path)

    def responses(self) -> DataFrame:
        """Read the captured API responses and the watermarks stored before they were fetched."""
        return self._locate("api_responses").read(RESPONSES_SCHEMA)

    def plan_sheet(self) -> DataFrame:
        """Read the manually maintained plan, renaming each month column to its ISO date."""
        return with_date_headers(
            self.spark.read.parquet(self._locate("budget_plan").path)
        )

    def _locate(self, name: str) -> Location:
        location = Location(self.spark, self.path) / f"{name}.parquet"
        if name in self.relocated:
            location = Location(self.spark, self.relocated[name])
        if not location.has_data():
            raise MissingSourceError(f"No files for {name} at {location.path}")
        return location
