"""Warehouse store that persists the current version of every bronze record across runs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, count, xxhash64

from tallyhouse.maintenance.appended_table import AppendOnlyTable
from tallyhouse.maintenance.changes import merge_versions
from tallyhouse.operators.frames import literal_frame, union_all
from tallyhouse.silver.budget import CATEGORY_MONTH_KEY, RECORD_KEY
from tallyhouse.silver.sensors import REPORT_KEY, REPORT_TIEBREAKERS
from tallyhouse.silver.versions import get_version_order_from_columns, with_ingest_time
from tallyhouse.sources import schemas
from tallyhouse.sources.arrivals import IncrementalFileSource
from tallyhouse.sources.bronze import Bronze
from tallyhouse.sources.schemas import BronzeTable

# Each table's record key and the tiebreaker columns for versions from the same run.
_DEDUP_SPECS = {
    **dict.fromkeys(schemas.BUDGET_TABLES, (RECORD_KEY, ())),
    **dict.fromkeys((schemas.BUDGETS, *schemas.TIME_TABLES), (("id",), ())),
    schemas.MONTHS: (("_budget_id", "month"), ()),
    schemas.CATEGORY_MONTHS: (CATEGORY_MONTH_KEY, ()),
    **dict.fromkeys(schemas.LEDGER_TABLES, (("Id",), ("_payload",))),
    schemas.SENSOR_STATES: (REPORT_KEY, REPORT_TIEBREAKERS),
}


@dataclass(frozen=True)
class CurrentRecordStore:
    """A replacement for ``bronze`` for readers that need only current record versions."""

    bronze: Bronze

    def update(self, table: BronzeTable) -> int:
        """Merge new files and return the store's version number, which increases on each change.

        An initial batch of mostly current records is stored without deduplication: the shuffle
        would cost more than retaining the superseded versions, which the models drop anyway.
        """
        store = self._store(table)
        with self._arrivals(table).take() as batch:
            if batch is not None:
                empty_with_schema = literal_frame(
                    batch.sparkSession, [], table.stored.toDDL()
                )
                versions = with_ingest_time(union_all([empty_with_schema, batch]))
                if not store.is_stored() and _is_mostly_current(batch, store.keys):
                    store.begin_with(versions)
                else:
                    merge_versions(store, versions, ties=_DEDUP_SPECS[table][1])
        return store.version()

    def stored(self, table: BronzeTable, since: int = 0) -> DataFrame:
        """Return the record versions current at the last :meth:`update`, plus some superseded ones.

        ``since`` is a version returned by :meth:`update`; records stored by then may be omitted.
        """
        return self._store(table).entered(since).drop("ingested_at")

    def read(self, table: BronzeTable) -> DataFrame:
        """Return a log containing every current version: any stored records plus unmerged rows."""
        if not self._store(table).is_stored():
            return self.bronze.read(table)
        pending = self._arrivals(table).peek()
        return (
            self.stored(table)
            if pending is None
            else union_all([self.stored(table), pending])
        )

    def _store(self, table: BronzeTable) -> AppendOnlyTable:
        table_dir = self.bronze.warehouse.table("current", table.source) / table.entity
        schema = f"{table.stored.toDDL()}, ingested_at timestamp_ntz"
        keys, tiebreakers = _DEDUP_SPECS[table]
        version_order = get_version_order_from_columns(table.stored.names, tiebreakers)
        return AppendOnlyTable(table_dir, schema, keys, latest_by=version_order)

    def _arrivals(self, table: BronzeTable) -> IncrementalFileSource:
        return IncrementalFileSource(
            self.bronze, table, self._store(table).folder / "taken"
        )


def _is_mostly_current(log: DataFrame, keys: Sequence[str]) -> bool:
    return log.agg(2 * approx_count_distinct(xxhash64(*keys)) > count("*")).first()[0]
