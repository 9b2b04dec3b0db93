"""Migrate a flat legacy bronze directory, where file names identify entities, to a warehouse."""

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    lit,
    map_concat,
    map_from_arrays,
    struct,
    substr,
    substring_index,
    to_json,
    when,
)

from tallyhouse.concurrency import map_concurrently
from tallyhouse.functions.json_text import is_json
from tallyhouse.functions.parsing import run_stamp_to_month
from tallyhouse.operators.frames import project, aggregate_by, union_all
from tallyhouse.sources import bronze, schemas
from tallyhouse.sources.drift import list_files, read_files
from tallyhouse.sources.schemas import RUN_STAMP_COL, UNDECLARED_COL, BronzeTable
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# The keyword that identifies each budget table in file names. Category months have no underscore
# so that their files do not match the pattern for months.
BUDGET_FILE_KEYWORDS = {table: table.entity for table in schemas.BUDGET_TABLES} | {
    schemas.CATEGORY_MONTHS: "categorymonths"
}

# File name regex for each table, without ".parquet". The variable parts (budget ID and run
# timestamp) contain no underscores, so a name cannot match two tables of the same source.
FILE_NAME_PATTERNS = {
    **{
        table: f"[^_]*_{keyword}_[^_]*"
        for table, keyword in BUDGET_FILE_KEYWORDS.items()
    },
    **{
        table: f"{table.entity}_[^_]*"
        for table in (*schemas.LEDGER_TABLES, *schemas.TIME_TABLES)
    },
    schemas.SENSOR_STATES: ".*",
}

# Ledger fields that legacy files store as JSON strings.
_NESTED_FIELDS = {
    "BillAddr",
    "BillEmail",
    "CustomerRef",
    "DepositToAccountRef",
    "Line",
    "MetaData",
    "ParentRef",
    "PaymentMethodRef",
    "PrimaryEmailAddr",
    "PrimaryPhone",
}


def migrate(legacy_dir: str, source: str, warehouse: Warehouse) -> None:
    """Copy a source's legacy files into one table per entity, partitioned by ingest month.

    Drifted columns are cast to their declared types, and extra columns are kept as strings in the
    undeclared fields map. The legacy files are not modified. Tables completed by an earlier attempt
    are skipped, so a migration can be restarted.
    """
    spark = warehouse.spark
    tables = [table for table in FILE_NAME_PATTERNS if table.source == source]
    listing_df = list_files(spark, legacy_dir, "*.parquet")
    files_df = materialize(
        listing_df.withColumn("entity", _entity_from_file_name(tables))
    )
    stats_df = aggregate_by(
        files_df, ["entity"], files=count("*"), example=F.min("path")
    )
    stats = {row.entity: row for row in stats_df.collect()}
    if unmatched := stats.get(None):
        message = "%s is named for no entity; %d such files are not migrated"
        logger.warning(message, unmatched.example, unmatched.files)

    def migrate_table(table: BronzeTable) -> None:
        success_marker = warehouse.state(source) / "migrated" / table.entity
        if success_marker.exists():
            logger.warning("%s has been migrated before and is skipped", table.name)
            return
        df = read_files(files_df.filter(col("entity") == table.entity), table.stored)
        if table in schemas.LEDGER_TABLES:
            df = _with_payload(df, table)
        bronze.append(warehouse, {table: df}, regroup=True)
        success_marker.touch()

    map_concurrently(
        spark, migrate_table, [table for table in tables if table.entity in stats]
    )


def budget_inventory(warehouse: Warehouse) -> DataFrame:
    """Count rows and distinct budgets per budget table and ingest month to validate a migration."""
    df = union_all(
        project(
            bronze.read_landed_rows(warehouse, table),
            "_budget_id",
            entity=lit(keyword),
            ingest_month=run_stamp_to_month(RUN_STAMP_COL),
        )
        for table, keyword in BUDGET_FILE_KEYWORDS.items()
    )
    return aggregate_by(
        df,
        ["entity", "ingest_month"],
        row_count=count("*"),
        budget_count=count_distinct("_budget_id"),
    )


def ledger_field_inventory(warehouse: Warehouse) -> DataFrame:
    """Profile how often and when each ledger field, declared or not, was non-null."""

    def unpivot_fields(table: BronzeTable) -> DataFrame:
        names = table.members.names
        declared_fields = map_from_arrays(lit(names), array(*names))
        fields = coalesce(map_concat(declared_fields, UNDECLARED_COL), declared_fields)
        df = bronze.read_landed_rows(warehouse, table).withColumn(
            "entity", lit(table.entity)
        )
        return df.select(
            "entity", "Id", RUN_STAMP_COL, explode(fields).alias("member", "value")
        )

    return aggregate_by(
        union_all(map(unpivot_fields, schemas.LEDGER_TABLES)).filter(
            "value IS NOT NULL"
        ),
        ["entity", "member"],
        filled_rows=count("*"),
        record_count=count_distinct("Id"),
        first_stamp=F.min(RUN_STAMP_COL),
        last_stamp=F.max(RUN_STAMP_COL),
    )


def _entity_from_file_name(tables: Iterable[BronzeTable]) -> Column:
    name = substring_index("path", "/", -1)
    patterns = {
        table.entity: rf"\A{FILE_NAME_PATTERNS[table]}\.parquet\z" for table in tables
    }
    return coalesce(
        *(when(name.rlike(regex), entity) for entity, regex in patterns.items())
    )


def _with_payload(df: DataFrame, table: BronzeTable) -> DataFrame:
    """Rebuild each ledger record's JSON ``_payload`` from its columns."""
    names = table.members.names
    scalar_json = to_json(
        struct(*(name for name in names if name not in _NESTED_FIELDS)),
        {"ignoreNullFields": "false"},
    )
    nested_entries = (
        when(is_json(name), concat(lit(f'"{name}":'), name))
        for name in names
        if name in _NESTED_FIELDS
    )
    json_body = concat_ws(",", *nested_entries, substr(scalar_json, lit(2)))
    return df.withColumn("_payload", concat(lit("{"), json_body))
