"""Monitor bronze logs to surface stale data, since a refresh continues when a source fails."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    max_by,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.clock import wall_clock_seconds
from tallyhouse.functions.money import total
from tallyhouse.functions.parsing import (
    start_of_day_stamp,
    read_stamp,
    run_stamp_to_month,
)
from tallyhouse.functions.sketches import distinct_sketch
from tallyhouse.operators.frames import literal_frame, project, aggregate_by, union_all
from tallyhouse.silver.budget import RECORD_KEY
from tallyhouse.silver.sensors import REPORT_KEY
from tallyhouse.sources.schemas import RUN_STAMP_COL

# Record key columns for each log monitored for growth.
MONITORED_KEYS = {
    "budget_transactions": RECORD_KEY,
    "ledger_records": ("entity", "id"),
    "time_entries": ("id",),
    "sensor_states": REPORT_KEY,
}


def measure_freshness(logs: Mapping[str, DataFrame], checked_on: date) -> DataFrame:
    """Return each log's ingestion statistics, longest gap between runs, and age.

    Age is measured from the latest run to the start of ``checked_on``.
    """
    run_stamps = union_all(
        project(log, RUN_STAMP_COL, table_name=lit(name)) for name, log in logs.items()
    )
    runs = aggregate_by(run_stamps, ["table_name", RUN_STAMP_COL], rows=count("*"))
    parsed_runs = runs.withColumn("at", read_stamp(RUN_STAMP_COL)).withColumn(
        "second", wall_clock_seconds("at")
    )
    previous_run_at = lag("second").over(
        Window.partitionBy("table_name").orderBy("second")
    )
    all_logs = literal_frame(
        run_stamps.sparkSession, ((name,) for name in logs), "table_name string"
    )
    checked_at = wall_clock_seconds(read_stamp(lit(start_of_day_stamp(checked_on))))
    return aggregate_by(
        union_all(
            [parsed_runs.withColumn("gap", col("second") - previous_run_at), all_logs]
        ),
        ["table_name"],
        row_count=total("rows"),
        run_count=count("at"),
        first_ingested_at=F.min("at"),
        last_ingested_at=F.max("at"),
        last_run_rows=zeroifnull(max_by("rows", "at")),
        longest_gap_seconds=F.max("gap"),
        age_seconds=checked_at - F.max("second"),
    )


def estimate_key_growth(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and estimate monthly and cumulative distinct keys, per log and ingest month.

    Far more rows than keys indicates that the same records are being re-ingested. Both estimates
    share one HyperLogLog sketch per month, which avoids shuffling the keys.
    """
    hashed_keys = union_all(
        project(
            log,
            table_name=lit(name),
            ingest_month=run_stamp_to_month(RUN_STAMP_COL),
            key=xxhash64(*MONITORED_KEYS[name]),
        )
        for name, log in logs.items()
    )
    monthly_sketches = aggregate_by(
        hashed_keys,
        ["table_name", "ingest_month"],
        row_count=count("*"),
        sketch=distinct_sketch("key"),
    )
    cumulative_window = Window.partitionBy("table_name").orderBy("ingest_month")
    return project(
        monthly_sketches,
        "table_name",
        "ingest_month",
        "row_count",
        keys_in_month=hll_sketch_estimate("sketch"),
        keys_to_date=hll_sketch_estimate(
            hll_union_agg("sketch").over(cumulative_window)
        ),
    )
