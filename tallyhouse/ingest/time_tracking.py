"""Time tracking ingestion: the source has no change feed, so runs are full loads with no watermark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallyhouse.ingest.job import Source
from tallyhouse.operators.frames import project, aggregate_by, union_all
from tallyhouse.operators.latest import key_window
from tallyhouse.sources.documents import BronzeRows, time_documents, time_rows
from tallyhouse.sources.schemas import RUN_STAMP_COL

TIME = Source("time", time_documents, time_rows)


def landing_report(tables: BronzeRows) -> DataFrame:
    """Report counts of rows, distinct IDs and new IDs per entity, status and run.

    Time entries have no status and are reported under ``all``.
    """
    rows = union_all(
        project(
            df,
            "id",
            entity=lit(table.entity),
            status="status" if "status" in table.context else lit("all"),
            run_stamp=RUN_STAMP_COL,
        )
        for table, df in tables.items()
    )
    id_counts = aggregate_by(
        rows, ["entity", "id", "status", "run_stamp"], copies=count("*")
    )
    first_run_ts = F.min("run_stamp").over(key_window(["entity", "id"]))
    return aggregate_by(
        id_counts.withColumn(
            "new_id", when(col("run_stamp") == first_run_ts, col("id"))
        ),
        ["entity", "status", "run_stamp"],
        row_count=F.sum("copies"),
        distinct_ids=count("id"),
        new_ids=count("new_id"),
    )
