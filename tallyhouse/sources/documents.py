"""Parse the API response documents of the four sources and extract their bronze rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, get, lit, posexplode, struct
from pyspark.sql.types import ArrayType

from tallyhouse.functions.json_text import parse_json
from tallyhouse.operators.frames import project
from tallyhouse.operators.joins import lookup
from tallyhouse.sources import schemas
from tallyhouse.sources.responses import (
    as_bronze_rows,
    explode_records,
    nested_position,
    parse_envelopes,
)
from tallyhouse.sources.schemas import (
    POSITION_COL,
    TEXT,
    WHOLE,
    BronzeTable,
    make_struct,
)

BronzeRows = dict[BronzeTable, DataFrame]

# An array of records in a response envelope, each an unparsed JSON string.
RECORD_ARRAY_TYPE = ArrayType(TEXT)

# Each of these tables comes from an array in the budget detail document, keyed by entity name.
_DETAIL_TABLES = (
    schemas.BUDGET_ACCOUNTS,
    schemas.PAYEES,
    schemas.TRANSACTIONS,
    schemas.CATEGORY_GROUPS,
    schemas.CATEGORIES,
    schemas.MONTHS,
)

# Maps each array in an activities document to the status of its records.
_ACTIVITY_STATUSES = {
    "activities": "active",
    "inactiveActivities": "inactive",
    "archivedActivities": "archived",
}


def budget_documents(responses: DataFrame) -> DataFrame:
    """Parse budget lists, and each budget's full or incremental payload with its new cursor."""
    budget_schema = make_struct(
        **{table.entity: RECORD_ARRAY_TYPE for table in _DETAIL_TABLES}
    )
    envelope_schemas = {
        "budget_list": make_struct(data=make_struct(budgets=RECORD_ARRAY_TYPE)),
        "budget_detail": make_struct(
            data=make_struct(server_knowledge=WHOLE, budget=budget_schema)
        ),
    }
    return parse_envelopes(responses, "budget", envelope_schemas)


def budget_detail_rows(documents: DataFrame, table: BronzeTable) -> DataFrame:
    """Extract one table's records from detail documents, tagged with the requested budget ID."""
    records_df = explode_records(documents, f"budget_detail.data.budget.{table.entity}")
    return as_bronze_rows(records_df, table, _budget_id="request_key")


def budget_rows(documents: DataFrame) -> BronzeRows:
    """Split budget documents into their eight tables."""
    headers_df = explode_records(documents, "budget_list.data.budgets")
    budget_id = parse_json("record", make_struct("id"))["id"]
    return {
        schemas.BUDGETS: as_bronze_rows(
            headers_df, schemas.BUDGETS, _budget_id=budget_id
        ),
        **{table: budget_detail_rows(documents, table) for table in _DETAIL_TABLES},
        schemas.CATEGORY_MONTHS: _category_month_rows(documents),
    }


def _category_month_rows(documents: DataFrame) -> DataFrame:
    months_df = project(
        explode_records(documents, "budget_detail.data.budget.months"),
        "response_id",
        "request_key",
        "run_stamp",
        month_position=POSITION_COL,
        parent=parse_json("record", make_struct("month", categories=RECORD_ARRAY_TYPE)),
    )
    records_df = explode_records(months_df, "parent.categories").withColumn(
        POSITION_COL, nested_position("month_position", POSITION_COL)
    )
    return as_bronze_rows(
        records_df,
        schemas.CATEGORY_MONTHS,
        _month="parent.month",
        _budget_id="request_key",
    )


def ledger_documents(responses: DataFrame) -> DataFrame:
    """Parse pages of accounting objects. The request key identifies the entity type."""
    return parse_envelopes(responses, "ledger", {"ledger_page": RECORD_ARRAY_TYPE})


def ledger_rows(documents: DataFrame) -> BronzeRows:
    """Route each object in the ledger pages to the table for its entity type."""
    records_df = explode_records(documents, "ledger_page")
    return {
        table: as_bronze_rows(
            records_df.filter(col("request_key") == table.entity),
            table,
            _payload="record",
        )
        for table in schemas.LEDGER_TABLES
    }


def time_documents(responses: DataFrame) -> DataFrame:
    """Parse each worker's three activity lists and the full extract of their time entries."""
    envelope_schemas = {
        "activities": make_struct(
            **dict.fromkeys(_ACTIVITY_STATUSES, RECORD_ARRAY_TYPE)
        ),
        "time_entries": make_struct(timeEntries=RECORD_ARRAY_TYPE),
    }
    return parse_envelopes(responses, "time", envelope_schemas)


def activity_rows(documents: DataFrame) -> DataFrame:
    """Extract the activities from all three lists, tagged with their status.

    Inactive and archived activities are kept because old time entries still reference them.
    """
    status_structs = (
        struct(
            lit(status).alias("status"), col(f"activities.{array_name}").alias("listed")
        )
        for array_name, status in _ACTIVITY_STATUSES.items()
    )
    lists_df = documents.select(
        "*", posexplode(array(*status_structs)).alias("list_position", "list")
    )
    records_df = explode_records(lists_df, "list.listed").withColumn(
        POSITION_COL, nested_position("list_position", POSITION_COL)
    )
    return as_bronze_rows(records_df, schemas.ACTIVITIES, status="list.status")


def time_rows(documents: DataFrame) -> BronzeRows:
    """Split time documents into activities and time entries."""
    entries_df = explode_records(documents, "time_entries.timeEntries")
    return {
        schemas.ACTIVITIES: activity_rows(documents),
        schemas.TIME_ENTRIES: as_bronze_rows(entries_df, schemas.TIME_ENTRIES),
    }


def sensor_documents(responses: DataFrame) -> DataFrame:
    """Parse the lists of entities labelled for logging and the state history of each entity."""
    envelope_schemas = {
        "entity_list": ArrayType(TEXT),
        "state_history": ArrayType(RECORD_ARRAY_TYPE),
    }
    return parse_envelopes(responses, "sensor", envelope_schemas)


def labelled_entities(documents: DataFrame) -> DataFrame:
    """Return distinct (``run_stamp``, ``entity_id``) pairs for each run's labelled entities."""
    entities_df = project(documents, "run_stamp", entity_id=explode("entity_list"))
    return entities_df.dropna(subset="entity_id").distinct()


def sensor_rows(documents: DataFrame) -> BronzeRows:
    """Extract the reports of labelled entities.

    Each request targets a single entity, so only the first series in the response is used.
    """
    labelled_df = labelled_entities(documents).withColumnRenamed(
        "entity_id", "request_key"
    )
    histories_df = lookup(
        documents, labelled_df, ["run_stamp", "request_key"], "left_semi"
    )
    records_df = explode_records(histories_df, get("state_history", 0))
    table = schemas.SENSOR_STATES
    return {table: as_bronze_rows(records_df, table, _requested_entity="request_key")}
