"""Ingest incoming ledger files exactly once across any number of scheduled runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, explode, lit, sequence
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType

from tallyhouse.operators.frames import aggregate_by
from tallyhouse.sources.data_folder import LANDED_LOG_SCHEMAS
from tallyhouse.sources.schemas import RUN_STAMP_COL, extend_struct
from tallyhouse.streaming.job import StreamJob


class LedgerLanding(StreamJob):
    """Appends ledger records, tagged with the run number, to a bronze table partitioned by entity.

    The checkpoint tracks processed files, so the job needs no separate high-water marks and files
    can stay in the input directory.
    """

    log = "ledger_records"
    schema = LANDED_LOG_SCHEMAS[log]

    def result(self) -> DataFrame:
        """Return the ingested records, each with its ``start_number``."""
        schema = extend_struct(self.schema, start_number=IntegerType())
        return (self.folder / "bronze").read(schema)

    def start_count(self) -> int:
        """Return the number of times the job has been started."""
        return len((self.folder / "starts").child_names())

    def landings_by_start(self) -> DataFrame:
        """Summarize ingestion per run and entity, with zero counts where nothing was ingested."""
        counts_df = aggregate_by(
            self.result(),
            ["start_number", "entity"],
            row_count=count("*"),
            record_count=count_distinct("id"),
            last_stamp=F.max(RUN_STAMP_COL),
        )
        run_numbers = explode(sequence(lit(1), lit(self.start_count())))
        spine_df = (
            self.result()
            .select("entity")
            .distinct()
            .withColumn("start_number", run_numbers)
        )
        summary_df = spine_df.join(counts_df, ["start_number", "entity"], "left")
        return summary_df.fillna({"row_count": 0, "record_count": 0})

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        run_number = self.start_count() + 1
        (self.folder / "starts" / str(run_number)).touch()
        tagged_df = stream_df.withColumn("start_number", lit(run_number))
        writer = tagged_df.writeStream.format("parquet").partitionBy("entity")
        return {"bronze": writer.option("path", (self.folder / "bronze").path)}
