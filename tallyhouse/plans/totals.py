"""Control totals for a build's output tables, used to compare runs."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.money import to_milliunits, to_units
from tallyhouse.operators.frames import literal_frame, project, aggregate_by, union_all
from tallyhouse.plans.build import ModelResult

# Monetary column used for each table's control total.
_AMOUNT_COLUMNS = {
    "silver_transactions": "amount",
    "gold_income": "amount",
    "gold_expenses": "amount",
    "gold_savings_balance": "amount",
    "gold_net_worth": "balance",
}


def sum_amounts(spark: SparkSession, results: Mapping[str, ModelResult]) -> DataFrame:
    """Return the exact ``amount_total`` for each ``node`` with a configured amount column."""
    amount_dfs = [
        project(table, node=lit(name), amount=_AMOUNT_COLUMNS[name])
        for name, table in _get_written_tables(results).items()
        if name in _AMOUNT_COLUMNS
    ]
    amounts = union_all(
        [literal_frame(spark, [], "node string, amount double"), *amount_dfs]
    )
    return aggregate_by(
        amounts, ["node"], amount_total=to_units(F.sum(to_milliunits("amount")))
    )


def count_null_cells(
    spark: SparkSession, results: Mapping[str, ModelResult]
) -> DataFrame:
    """Count nulls across all rows and columns of each written ``node``, as ``null_cells``."""
    row_null_counts = {
        name: table.selectExpr(
            " + ".join(f"int(`{column}` IS NULL)" for column in table.columns)
        )
        for name, table in _get_written_tables(results).items()
    }
    return _sum_by_node(spark, row_null_counts).toDF("node", "null_cells")


def count_fresh_rows(
    spark: SparkSession, results: Mapping[str, ModelResult], since: date
) -> DataFrame:
    """Count rows ingested on or after ``since`` for each ``node`` that has ``ingested_at``."""
    freshness_flags = {
        name: table.select((col("ingested_at").cast("date") >= since).cast("int"))
        for name, table in _get_written_tables(results).items()
        if "ingested_at" in table.columns
    }
    return _sum_by_node(spark, freshness_flags).toDF("node", "fresh_rows")


def _get_written_tables(results: Mapping[str, ModelResult]) -> dict[str, DataFrame]:
    return {
        name: result.table
        for name, result in results.items()
        if result.table is not None
    }


def _sum_by_node(spark: SparkSession, counts: Mapping[str, DataFrame]) -> DataFrame:
    zero_counts = literal_frame(
        spark, ((name, 0) for name in counts), "node string, n int"
    )
    count_dfs = (
        df.toDF("n").withColumn("node", lit(name)) for name, df in counts.items()
    )
    return aggregate_by(union_all([zero_counts, *count_dfs]), ["node"], n=F.sum("n"))
