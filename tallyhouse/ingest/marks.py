"""Watermarks that track each source's incremental ingestion progress.

Each watermark has a ``mark_key`` identifying a budget or an entity. Budgets use an opaque integer
``cursor``; ledger and sensor entities use a timestamp, ``mark_at``. Unreadable state never raises
an error. It triggers a full load, which is safe because silver deduplicates records.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, posexplode, schema_of_variant, when
from pyspark.sql.types import MapType, VariantType

from tallyhouse.functions.json_text import read_json
from tallyhouse.functions.parsing import read_instant
from tallyhouse.operators.frames import compute_once, literal_frame, project, union_all
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.sources.responses import HTTP_OK
from tallyhouse.sources.schemas import TEXT
from tallyhouse.storage.files import Location
from tallyhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

WATERMARK_SCHEMA = "mark_key string, cursor bigint, mark_at timestamp"
WATERMARKED_SOURCES = ("budget", "ledger", "sensor")

_COMMIT_MARKER = "_complete"


def parse_captured_watermarks(
    responses: DataFrame, sources: tuple[str, ...] = WATERMARKED_SOURCES
) -> DataFrame:
    """Parse the watermarks that were stored before the captured responses were fetched.

    Each document is a JSON object mapping keys to watermarks. Duplicate keys use the last value.
    Corrupt documents are logged and skipped; a value of the wrong type produces a row with
    ``full_load`` set.
    """
    stored = responses.filter(
        (col("endpoint") == "marks") & col("request_key").isin(*sources)
    )
    parsed_body = when(
        col("status") == HTTP_OK, read_json("body", MapType(TEXT, VariantType()))
    )
    documents = compute_once(stored, members=parsed_body)
    corrupt_counts = documents.filter("members IS NULL").groupBy("request_key").count()
    for source, count in corrupt_counts.collect():
        logger.warning(
            "%d stored %s mark documents are corrupt and ignored", count, source
        )

    entries = documents.select("request_key", "response_id", posexplode("members"))
    json_type = schema_of_variant("value")
    is_budget = col("request_key") == "budget"
    value = col("value")
    watermarks = project(
        entries,
        "response_id",
        "pos",
        source="request_key",
        mark_key="key",
        cursor=when(is_budget & (json_type == "BIGINT"), value.try_cast("bigint")),
        mark_at=when(~is_budget, read_instant(value.try_cast("string"))),
    )
    return project(
        latest_per_key(watermarks, ["source", "mark_key"], ["response_id", "pos"]),
        "source",
        "mark_key",
        "cursor",
        "mark_at",
        full_load=isnull("cursor") & isnull("mark_at"),
    )


@dataclass(frozen=True)
class _WatermarkVersion:
    """A saved watermark version and the first and last runs it covers (empty strings if unknown)."""

    folder: Location
    first_run: str = ""
    last_run: str = ""


@dataclass(frozen=True)
class WatermarkStore:
    """Versioned storage for one source's watermarks in a warehouse.

    Each save writes a new numbered version followed by a commit marker, so an interrupted job
    leaves the previous version active and nothing is overwritten while it is being read.
    Earlier versions also allow runs to be reprocessed. A ``dormant`` watermark is inactive and is
    retained only in case its key reappears.
    """

    warehouse: Warehouse
    source: str

    def saved(self) -> DataFrame | None:
        """Return the last saved active watermarks, if any. Corrupt data is logged and read as empty."""
        version = self._version()
        return None if version is None else _in_force(self._read(version.folder))

    def load(self, responses: DataFrame) -> DataFrame:
        """Return the last saved active watermarks, falling back to those captured in ``responses``."""
        return _in_force(self.as_before(None, responses))

    def as_before(self, run_ts: str | None, responses: DataFrame) -> DataFrame:
        """Return the latest watermarks, including dormant ones, unaffected by runs from ``run_ts`` on."""
        version = self._version(run_ts)
        if version is None:
            return parse_captured_watermarks(responses, (self.source,)).to(
                self._no_marks().schema
            )
        return self._read(version.folder)

    def last_run_before(self, run_ts: str | None) -> str:
        """Return the last run covered by :meth:`as_before` for ``run_ts``, or an empty string."""
        version = self._version(run_ts)
        return "" if version is None else version.last_run

    def save(self, watermarks: DataFrame, run_timestamps: Collection[str] = ()) -> None:
        """Commit ``watermarks`` as a new version covering the given runs. Missing columns are null."""
        version_numbers = [
            int(name) for name in self._folder.child_names() if name.isdecimal()
        ]
        version_dir = self._folder / f"{max(version_numbers, default=0) + 1:09d}"
        version_dir.replace(union_all([self._no_marks(), watermarks]))
        run_range = [min(run_timestamps), max(run_timestamps)] if run_timestamps else []
        (version_dir / "-".join([_COMMIT_MARKER, *run_range])).touch()

    @property
    def _folder(self) -> Location:
        return self.warehouse.state(self.source) / "marks"

    def _version(self, cutoff_ts: str | None = None) -> _WatermarkVersion | None:
        for name in reversed(self._folder.child_names()):
            for marker in (self._folder / name).child_names():
                if marker.startswith(_COMMIT_MARKER):
                    version = _WatermarkVersion(
                        self._folder / name, *marker.split("-")[1:]
                    )
                    if cutoff_ts is None or version.last_run < cutoff_ts:
                        return version
                    # This version supersedes older versions that cover the same runs.
                    cutoff_ts = min(cutoff_ts, version.first_run)
        return None

    def _read(self, version_dir: Location) -> DataFrame:
        try:
            stored = self.warehouse.spark.read.parquet(
                version_dir.path, mergeSchema=True
            )
            return stored.to(self._no_marks().schema)
        except (PySparkException, Py4JJavaError):
            logger.warning("The marks at %s are corrupt and ignored", version_dir.path)
            return self._no_marks()

    def _no_marks(self) -> DataFrame:
        return literal_frame(
            self.warehouse.spark, [], f"{WATERMARK_SCHEMA}, dormant boolean"
        )


def _in_force(watermarks: DataFrame) -> DataFrame:
    return watermarks.filter("dormant IS NOT TRUE").drop("dormant")
