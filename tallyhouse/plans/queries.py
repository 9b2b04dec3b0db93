"""Build jobs exposed as named queries, each returning a report with one row per model.

Without ``warehouse_dir``, they write to a new warehouse in the cluster's shared directory.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import AS_OF
from tallyhouse.operators.frames import literal_frame
from tallyhouse.plans.build import Build, DataTestMode, results_to_frame
from tallyhouse.plans.totals import sum_amounts, count_null_cells


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build and test every table. A failing test blocks downstream models."""
    results = Build.open(spark, data_dir, warehouse_dir, as_of).run()
    return results_to_frame(spark, results).select(
        "node", "status", "row_count", "failed_tests"
    )


def warehouse_build_selected(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
    selectors: Sequence[str] = ("+gold_net_worth",),
) -> DataFrame:
    """Build and test only the selected models, by default net worth and its dependencies."""
    results = Build.open(spark, data_dir, warehouse_dir, as_of).run(selectors)
    report = results_to_frame(spark, results).withColumnRenamed("node", "model")
    return report.select("model", "level", "status", "row_count")


def warehouse_run_untested(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild every silver and gold table without data tests, and profile the output."""
    results = Build.open(
        spark, data_dir, warehouse_dir, as_of, DataTestMode.OFF
    ).run_or_raise()
    layer_results = {
        name: r for name, r in results.items() if r.model.layer in ("silver", "gold")
    }
    table_stats = literal_frame(
        spark,
        (
            (name, r.model.layer, r.row_count, len(r.table.columns))
            for name, r in layer_results.items()
        ),
        "model string, layer string, row_count bigint, column_count bigint",
    )
    return table_stats.join(
        count_null_cells(spark, layer_results).withColumnRenamed("node", "model"),
        "model",
    )
