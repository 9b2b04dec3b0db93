"""Manual plan sheet: a row per budget and category, a column per month, in whole currency units."""

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    isnotnull,
    to_date,
    when,
    zeroifnull,
)

from tallyhouse.operators.frames import project, aggregate_by
from tallyhouse.sources.schemas import WHOLE, make_struct

PLAN_IDS = ("budget_id", "category_id")

_DATE_HEADER = re.compile(r"\d{4}-\d\d-01")
_IDENTIFIER_HEADER = re.compile(r"^m(\d{4})_(\d\d)$")


def read_plan_csv(spark: SparkSession, path: str, year: int) -> DataFrame:
    """Read one year's plan sheet, with month headers like ``2026-01-01``.

    Empty cells are null. Unexpected headers or non-integer amounts fail the load, so that a typo
    cannot silently shift or drop a planned amount.
    """
    month_fields = {date(year, month, 1).isoformat(): WHOLE for month in range(1, 13)}
    return spark.read.csv(
        path,
        schema=make_struct(*PLAN_IDS, **month_fields),
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        escape='"',
    )


def with_date_headers(sheet: DataFrame) -> DataFrame:
    """Rename month columns like ``m2026_01`` to ``2026-01-01``."""
    return sheet.toDF(
        *(_IDENTIFIER_HEADER.sub(r"\1-\2-01", name) for name in sheet.columns)
    )


def get_month_columns(sheet: DataFrame) -> list[str]:
    """Return the sheet's month column names in chronological order."""
    return sorted(name for name in sheet.columns if _DATE_HEADER.fullmatch(name))


def unpivot_plan(sheet: DataFrame) -> DataFrame:
    """Unpivot non-null cells into rows of IDs, ``month`` and ``amount``, keeping duplicates."""
    unpivoted_df = sheet.unpivot(
        list(PLAN_IDS), get_month_columns(sheet), "month", "amount"
    )
    return unpivoted_df.dropna(subset="amount").withColumn("month", to_date("month"))


def summarize_plan(sheet: DataFrame) -> DataFrame:
    """Aggregate the plan by budget and category, and flag duplicate keys."""
    month_cols = get_month_columns(sheet)
    non_null_amounts = array_compact(array(*month_cols))
    planned_months = (
        when(isnotnull(name), date.fromisoformat(name)) for name in month_cols
    )
    row_stats_df = project(
        sheet,
        *PLAN_IDS,
        cells=array_size(non_null_amounts),
        first_month=coalesce(*planned_months),
        planned=sum(zeroifnull(name) for name in month_cols),
    )
    summary_df = aggregate_by(
        row_stats_df,
        PLAN_IDS,
        sheet_rows=count("*"),
        filled_cells=F.sum("cells"),
        first_month=F.min("first_month"),
        planned_total=F.sum(when(col("cells") > 0, col("planned"))),
    )
    has_ids = isnotnull("budget_id") & isnotnull("category_id")
    return summary_df.withColumn("is_repeated", has_ids & (col("sheet_rows") > 1))
