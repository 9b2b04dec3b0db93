"""Incremental ledger ingestion, using each entity's latest update time as its high watermark.

Update times have mixed UTC offsets, so they are always compared as timestamps, never as strings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    from_json,
    greatest,
    lit,
    when,
    zeroifnull,
)

from tallyhouse.functions.json_text import read_json
from tallyhouse.functions.parsing import read_instant
from tallyhouse.ingest.job import RunBatch, Source
from tallyhouse.ingest.marks import WatermarkStore
from tallyhouse.operators.frames import (
    compute_once,
    literal_frame,
    project,
    aggregate_by,
    union_all,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.sources import bronze
from tallyhouse.sources.documents import BronzeRows, ledger_documents, ledger_rows
from tallyhouse.sources.schemas import LEDGER_TABLES, RUN_STAMP_COL, make_struct
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import Warehouse

_UPDATE_TIME_SCHEMA = make_struct("LastUpdatedTime")


def with_update_time(records: DataFrame) -> DataFrame:
    """Add ``updated_at`` from each record's full JSON ``payload``, or null if it cannot be parsed."""
    return _parse_updated_at(
        records,
        read_json("payload", make_struct(MetaData=_UPDATE_TIME_SCHEMA))["MetaData"],
    )


def _parse_updated_at(df: DataFrame, metadata: Column) -> DataFrame:
    with_raw_time = compute_once(df, _updated=metadata["LastUpdatedTime"])
    return compute_once(with_raw_time, updated_at=read_instant("_updated")).drop(
        "_updated"
    )


def _union_updates(tables: BronzeRows) -> DataFrame:
    """Union the tables, returning each row's ``entity``, ``run_stamp``, ``Id`` and ``updated_at``."""
    rows = union_all(
        project(df, "Id", "MetaData", entity=lit(table.entity), run_stamp=RUN_STAMP_COL)
        for table, df in tables.items()
    )
    return _parse_updated_at(rows, from_json("MetaData", _UPDATE_TIME_SCHEMA))


def compute_high_watermarks(
    updates: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Return each entity's latest ``updated_at``, never regressing below its stored watermark."""
    observed = project(updates, mark_key="entity", mark_at="updated_at")
    candidates = observed if stored is None else union_all([stored, observed])
    return aggregate_by(candidates, ["mark_key"], mark_at=F.max("mark_at"))


def _advance_watermarks(stored: DataFrame, runs: RunBatch) -> DataFrame:
    return compute_high_watermarks(
        _union_updates(ledger_rows(runs.clean_documents())), stored
    )


LEDGER = Source("ledger", ledger_documents, ledger_rows, _advance_watermarks)


def landing_report(
    tables: BronzeRows, failures: dict[str, int], initial_watermarks: DataFrame
) -> DataFrame:
    """Report ingested row counts and the resulting watermark per entity and run."""
    runs = literal_frame(
        initial_watermarks.sparkSession,
        (
            (table.entity, run_ts, not failure_count)
            for table in LEDGER_TABLES
            for run_ts, failure_count in failures.items()
        ),
        "entity string, run_stamp string, run_clean boolean",
    )
    run_stats = aggregate_by(
        _union_updates(tables),
        ["entity", "run_stamp"],
        row_count=count("*"),
        distinct_ids=count_distinct("Id"),
        newest=F.max("updated_at"),
    )
    report = runs.join(run_stats, ["entity", "run_stamp"], "left").join(
        project(initial_watermarks, "mark_at", entity="mark_key"), "entity", "left"
    )
    cumulative_window = Window.partitionBy("entity").orderBy("run_stamp")
    running_watermark = F.max(when(col("run_clean"), col("newest"))).over(
        cumulative_window
    )
    return project(
        report,
        "entity",
        "run_stamp",
        row_count=zeroifnull("row_count"),
        distinct_ids=zeroifnull("distinct_ids"),
        run_clean="run_clean",
        saved_mark=greatest("mark_at", running_watermark),
    )


def extract_delta(
    source_df: DataFrame, watermarks: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Ingest records updated strictly after their entity's watermark, then save new watermarks.

    Used when Spark reads the ledger directly: ``source_df`` holds each record's ``entity``,
    ``id``, ``payload`` and run timestamp. Entities without a watermark get a full load.
    Returns the extracted keys with their update time and their entity's old and new watermarks.
    """
    old_watermarks = project(watermarks, entity="mark_key", old_mark="mark_at")
    with_watermarks = lookup(
        with_update_time(source_df), old_watermarks, ["entity"], "left"
    )
    delta = materialize(
        with_watermarks.filter("old_mark IS NULL OR updated_at > old_mark")
    )

    bronze.append(
        warehouse, {t: bronze.ledger_table_rows(delta, t) for t in LEDGER_TABLES}
    )
    store = WatermarkStore(warehouse, LEDGER.name)
    store.save(compute_high_watermarks(delta, watermarks))

    new_watermarks = project(store.saved(), entity="mark_key", next_mark="mark_at")
    report = lookup(delta, new_watermarks, ["entity"]).withColumnRenamed(
        "id", "record_id"
    )
    return report.select("entity", "record_id", "updated_at", "old_mark", "next_mark")
