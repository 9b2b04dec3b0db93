"""Classify captured API responses and extract their records.

A body is parsed in two steps. Its *envelope* is parsed with the records left as JSON strings, and
each record is then parsed separately, so one malformed record never affects the others.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, posexplode, shiftleft, when
from pyspark.sql.types import DataType, StructField

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.functions.json_text import is_json, parse_json
from tallyhouse.operators.frames import compute_once, project
from tallyhouse.sources.schemas import (
    POSITION_COL,
    RESPONSE_ID_COL,
    RUN_STAMP_COL,
    UNDECLARED_COL,
    WHOLE,
    BronzeTable,
)

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429


def classify_responses(responses_df: DataFrame) -> DataFrame:
    """Add each response's ``verdict``: no_answer, throttled, http_error, malformed or usable."""
    status = col("status")
    verdict = (
        when(isnull(status), "no_answer")
        .when(status == HTTP_TOO_MANY_REQUESTS, "throttled")
        .when(status != HTTP_OK, "http_error")
        .when(is_json("body"), "usable")
        .otherwise("malformed")
    )
    return compute_once(responses_df, verdict=verdict)


def has_failed() -> Column:
    """Return whether a response's ``verdict`` fails its run. Throttling only causes a retry."""
    return ~col("verdict").isin("usable", "throttled")


def parse_envelopes(
    responses_df: DataFrame, source: str, envelope_schemas: Mapping[str, DataType]
) -> DataFrame:
    """Parse a source's responses into *documents*.

    The body is replaced by a ``verdict`` and one column per endpoint in ``envelope_schemas``, which
    holds the parsed envelope for that endpoint's usable responses and is null for all others.
    """
    source_df = responses_df.filter(col("source") == source)
    usable_endpoint = when(col("verdict") == "usable", col("endpoint"))
    envelope_cols = {
        endpoint: when(usable_endpoint == endpoint, parse_json("body", schema))
        for endpoint, schema in envelope_schemas.items()
    }
    return compute_once(classify_responses(source_df), **envelope_cols).drop("body")


def explode_records(documents_df: DataFrame, array_col: ColumnOrName) -> DataFrame:
    """Explode an envelope's array into rows with the JSON ``record`` and its position."""
    return documents_df.select("*", posexplode(array_col).alias(POSITION_COL, "record"))


def nested_position(outer_col: str, inner_col: str) -> Column:
    """Combine outer and inner array positions into one sort key that preserves document order."""
    return shiftleft(col(outer_col).cast("bigint"), 32) + col(inner_col)


def as_bronze_rows(
    records_df: DataFrame, table: BronzeTable, **context: ColumnOrName
) -> DataFrame:
    """Parse :func:`explode_records` output into the table's declared fields and add lineage.

    Fields are parsed as strings and then cast, because Spark's parser would drop quoted numbers
    and booleans, as well as integers written like ``1500.0``.
    """
    lineage = {
        RUN_STAMP_COL: "run_stamp",
        RESPONSE_ID_COL: "response_id",
        POSITION_COL: col(POSITION_COL).cast("bigint"),
    }
    field_map = parse_json("record", "map<string, string>")
    parsed_df = project(records_df, members=field_map, **context, **lineage)
    known_fields = ", ".join(
        f"'{name}'" for name in (*table.members.names, *table.split_off)
    )
    return parsed_df.selectExpr(
        *map(_field_cast_expr, table.members),
        *table.context,
        *lineage,
        f"map_filter(members, (name, value) -> name NOT IN ({known_fields})) AS {UNDECLARED_COL}",
    )


def _field_cast_expr(member: StructField) -> str:
    value_expr = f"members['{member.name}']"
    if member.dataType == WHOLE:
        value_expr = f"try_cast({value_expr} AS decimal(38, 0))"
    return (
        f"try_cast({value_expr} AS {member.dataType.simpleString()}) AS {member.name}"
    )
