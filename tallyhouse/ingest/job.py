"""Ingestion job shared by all sources.

A *run* is the set of responses from one source with the same run timestamp. It is successful
(*clean*) if none of its responses failed. The job has three steps:

1. Append valid responses to bronze, including those from failed runs.
2. Save watermarks for successful runs. Failed runs do not advance them, so missed data is refetched.
3. Checkpoint the responses as processed, so that later executions skip them.

The job can be interrupted at any point without data loss: responses that were not checkpointed
are ingested again and deduplicated in silver. A response may arrive after its run was committed.
In that case only the late response is ingested, and watermarks are recomputed from their state
before that run, since the run may no longer be successful.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, isnull

from tallyhouse.functions.parsing import read_stamp
from tallyhouse.ingest.marks import WatermarkStore
from tallyhouse.operators.frames import literal_frame, project, aggregate_by
from tallyhouse.operators.joins import null_safe_semi_join, null_safe_join
from tallyhouse.sources import bronze
from tallyhouse.sources.documents import BronzeRows
from tallyhouse.sources.responses import has_failed
from tallyhouse.sources.schemas import RESPONSE_ID_COL, RUN_STAMP_COL
from tallyhouse.storage.files import Location
from tallyhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

_RESPONSE_KEYS = ("run_stamp", "response_id")
_PROCESSED_RESPONSES_SCHEMA = "run_stamp string, response_id bigint, failed boolean"


@dataclass(frozen=True)
class RunBatch:
    """A batch of runs from one source, with parsed documents and failure counts per run."""

    documents: DataFrame
    failures: dict[str, int]

    @property
    def clean_stamps(self) -> list[str]:
        """Timestamps of the successful runs, in ascending order."""
        return sorted(
            run_ts
            for run_ts, failure_count in self.failures.items()
            if not failure_count
        )

    def clean_documents(self) -> DataFrame:
        """Return the documents from successful runs."""
        return self.documents.filter(col("run_stamp").isin(self.clean_stamps))


@dataclass(frozen=True)
class Source:
    """Source-specific ingestion logic.

    ``parse`` converts responses to documents, and ``split`` converts documents to bronze rows.
    ``advance`` computes the next watermarks from the current ones and a batch that contains at
    least one successful run.
    """

    name: str
    parse: Callable[[DataFrame], DataFrame]
    split: Callable[[DataFrame], BronzeRows]
    advance: Callable[[DataFrame, RunBatch], DataFrame] | None = None


@dataclass(frozen=True)
class Ingest:
    """Ingests the ``responses`` that belong to one source. All state is stored in the warehouse."""

    source: Source
    responses: DataFrame
    warehouse: Warehouse

    @property
    def marks(self) -> WatermarkStore:
        """The watermark store for this source."""
        return WatermarkStore(self.warehouse, self.source.name)

    def run(self, runs_per_commit: int = 100) -> dict[str, int]:
        """Process the runs in :meth:`pending_stamps` and return the failed response count per run.

        Runs are processed in timestamp order, in batches of ``runs_per_commit``. The batch size
        only affects how much work must be repeated after an interruption.
        """
        pending, failures = self.pending_stamps(), {}
        for start in range(0, len(pending), runs_per_commit):
            with self.opened(pending[start : start + runs_per_commit]) as batch:
                self.land(batch)
                self.commit(batch)
            failures.update(batch.failures)
        return failures

    def pending_stamps(self) -> list[str]:
        """Return the timestamps of pending runs, in ascending order.

        A run is pending if it has unprocessed responses or must be applied to the watermarks.
        A malformed timestamp raises an error.
        """
        response_keys = self.responses.filter(col("source") == self.source.name).select(
            *_RESPONSE_KEYS
        )
        with_status = null_safe_join(
            response_keys, self._taken(), _RESPONSE_KEYS, "left"
        )
        runs = aggregate_by(
            with_status, ["run_stamp"], has_grown=bool_or(isnull("failed"))
        )
        sorted_runs = sorted(runs.select(read_stamp("run_stamp"), "*").collect())
        changed_runs = [
            run_ts for _, run_ts, has_new_responses in sorted_runs if has_new_responses
        ]
        if self.source.advance is None:
            return changed_runs
        last_applied_ts = self.marks.last_run_before(min(changed_runs, default=None))
        return [run_ts for _, run_ts, _ in sorted_runs if run_ts > last_applied_ts]

    def finished_runs(self) -> dict[str, int]:
        """Return the failed response count per processed run, including earlier executions."""
        return dict(
            aggregate_by(
                self._taken(), ["run_stamp"], failed=count_if("failed")
            ).collect()
        )

    @contextmanager
    def opened(self, run_timestamps: Sequence[str]) -> Iterator[RunBatch]:
        """Yield the given runs as a batch, caching the parsed documents for reuse across tables."""
        batch_responses = self.responses.filter(
            col("run_stamp").isin(list(run_timestamps))
        )
        documents = self.source.parse(batch_responses).persist()
        try:
            failures = aggregate_by(
                documents, ["run_stamp"], failed=count_if(has_failed())
            )
            yield RunBatch(documents, dict(failures.collect()))
        finally:
            documents.unpersist()

    def land(self, batch: RunBatch) -> None:
        """Append the batch's records to bronze, skipping those ingested by an earlier execution.

        A processed response that produced no rows may produce some now. For example, a sensor
        history is ingested once a late-arriving entity list labels its entity.
        """
        tables = self.source.split(batch.documents)
        processed = self._taken(batch)
        if not processed.isEmpty():
            join_keys = [RUN_STAMP_COL, RESPONSE_ID_COL]
            ingested = self.source.split(
                null_safe_semi_join(batch.documents, processed, _RESPONSE_KEYS)
            )
            for table, df in ingested.items():
                ingested_keys = df.select(*join_keys).distinct()
                tables[table] = null_safe_join(
                    tables[table], ingested_keys, join_keys, "left_anti"
                )
        bronze.append(self.warehouse, tables)

    def commit(self, batch: RunBatch) -> None:
        """Save watermarks for an ingested batch's successful runs, then checkpoint its responses."""
        if self.source.advance is not None:
            watermarks = self.marks.as_before(min(batch.failures), self.responses)
            watermarks = (
                self.source.advance(watermarks, batch)
                if batch.clean_stamps
                else watermarks
            )
            self.marks.save(watermarks, batch.failures)
        for run_ts, failure_count in sorted(batch.failures.items()):
            if failure_count:
                logger.warning(
                    "%s run %s failed in %d responses",
                    self.source.name,
                    run_ts,
                    failure_count,
                )
        statuses = project(batch.documents, *_RESPONSE_KEYS, failed=has_failed())
        new_statuses = null_safe_join(
            statuses, self._taken(batch).drop("failed"), _RESPONSE_KEYS, "left_anti"
        )
        new_statuses.write.parquet(self._taken_folder.path, "append")

    def _taken(self, batch: RunBatch | None = None) -> DataFrame:
        """Read the checkpoint of processed responses, optionally filtered to the batch's runs."""
        if not self._taken_folder.has_data():
            return literal_frame(self.warehouse.spark, [], _PROCESSED_RESPONSES_SCHEMA)
        processed = self._taken_folder.read(_PROCESSED_RESPONSES_SCHEMA)
        return (
            processed
            if batch is None
            else processed.filter(col("run_stamp").isin(list(batch.failures)))
        )

    @property
    def _taken_folder(self) -> Location:
        return self.warehouse.state(self.source.name) / "taken"
