"""Audits of data that lenient parsing and inner joins would otherwise drop silently."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.clock import month_start
from tallyhouse.functions.json_text import is_json
from tallyhouse.functions.money import to_wide_integer, exact_sum, to_units, total
from tallyhouse.functions.parsing import read_date, read_instant, read_number
from tallyhouse.operators.frames import literal_frame, project, aggregate_by, union_all
from tallyhouse.operators.grouping import Grouping
from tallyhouse.operators.joins import lookup
from tallyhouse.silver.snapshot import Snapshot
from tallyhouse.silver.versions import get_version_order


def _make_parse_check(parser: Callable[[str], Column]) -> Callable[[str], Column]:
    return lambda column: parser(column).isNotNull()


# String fields that the silver layer parses leniently, each mapped to its validity check.
TOLERANT_FIELDS = {
    "budget_transactions": {"date": _make_parse_check(read_date)},
    "budget_accounts": {"last_reconciled_at": _make_parse_check(read_instant)},
    "ledger_records": {"payload": is_json},
    "time_entries": {"activity": is_json, "duration": is_json, "note": is_json},
    "sensor_states": {
        "state": _make_parse_check(read_number),
        "attributes": is_json,
        "last_changed": _make_parse_check(read_instant),
        "last_updated": _make_parse_check(read_instant),
    },
}


def audit_unparseable_values(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count null and unparseable values for each leniently parsed field.

    Also reports the most frequent unparseable value. Includes all ingested rows, even superseded
    versions. Each log is scanned once.
    """
    field_key = ["table_name", "column_name"]
    value_counts = aggregate_by(
        union_all(_unpivot_fields(name, log) for name, log in logs.items()),
        [*field_key, "is_null", "unreadable"],
        rows=count("*"),
    )
    all_fields = literal_frame(
        value_counts.sparkSession,
        ((name, column) for name in logs for column in TOLERANT_FIELDS[name]),
        "table_name string, column_name string",
    )
    row_count = col("rows")
    is_unparseable = isnotnull("unreadable")
    return aggregate_by(
        union_all([value_counts, all_fields]),
        field_key,
        row_count=total(row_count),
        null_count=total(when(col("is_null"), row_count)),
        unreadable_count=total(when(is_unparseable, row_count)),
        commonest_unreadable=F.min(
            when(is_unparseable, struct(-row_count, "unreadable"))
        ).unreadable,
    )


def _unpivot_fields(table_name: str, log: DataFrame) -> DataFrame:
    field_structs = (
        struct(
            lit(column).alias("column_name"),
            isnull(column).alias("is_null"),
            when(~is_parseable(column), col(column)).alias("unreadable"),
        )
        for column, is_parseable in TOLERANT_FIELDS[table_name].items()
    )
    return log.select(
        lit(table_name).alias("table_name"), inline(array(*field_structs))
    )


def audit_orphan_transactions(snapshot: Snapshot) -> DataFrame:
    """Summarize non-deleted transactions with invalid foreign keys, per budget.

    Checks budget, account, payee and category references. ``problem`` indicates a missing id, an
    unknown id or a deleted record. ``gross_amount`` is the sum of absolute amounts. Transactions
    are pre-aggregated by referenced id before joining.
    """
    dimensions = {
        "budget": snapshot.budgets.withColumn("is_deleted", lit(False)),
        "account": snapshot.accounts,
        "payee": snapshot.payees,
        "category": snapshot.categories,
    }
    join_key = ["budget_id", "reference", "id"]
    versions = snapshot.transaction_versions
    grouping = Grouping.of(versions, ["budget_id", "transaction_id"])
    transaction_refs = project(
        grouping.resolve(versions, latest_by=get_version_order(versions)).filter(
            "is_deleted IS NOT TRUE"
        ),
        "budget_id",
        "milliunits",
        **{entity: f"{entity}_id" for entity in dimensions},
    )
    reference_totals = aggregate_by(
        transaction_refs.unpivot(
            ["budget_id", "milliunits"], list(dimensions), "reference", "id"
        ),
        join_key,
        transactions=count("*"),
        gross=total(F.abs(to_wide_integer("milliunits"))),
    )
    known_ids = union_all(
        project(
            dimension_df,
            "budget_id",
            reference=lit(entity),
            id=f"{entity}_id",
            is_deleted=expr("is_deleted IS TRUE"),
        )
        for entity, dimension_df in dimensions.items()
    )
    problem = (
        when(isnull("id"), "missing")
        .when(isnull("is_deleted"), "unknown")
        .when(col("is_deleted"), "deleted")
    )
    return aggregate_by(
        lookup(reference_totals, known_ids, join_key, "left")
        .withColumn("problem", problem)
        .dropna(subset="problem"),
        ["budget_id", "reference", "problem"],
        transaction_count=F.sum("transactions"),
        gross_amount=to_units(F.sum("gross")),
    )


def reconcile_category_activity(
    category_months: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Reconcile reported category activity with transaction totals, per budget and month.

    The source provides the two independently. A difference suggests transactions that were never
    ingested, and means the savings and expense marts are inconsistent. ``gross_gap`` sums absolute
    differences over categories with reported activity, so opposite signs do not cancel out.
    """
    join_key = ["budget_id", "category_id", "month"]
    transaction_totals = aggregate_by(
        transactions.withColumn("month", month_start("transaction_date")),
        join_key,
        booked=exact_sum("milliunits"),
    )
    difference = to_wide_integer("reported_milliunits") - zeroifnull("booked")
    return aggregate_by(
        category_months.dropna().join(transaction_totals, join_key, "left"),
        ["budget_id", "month"],
        category_count=count("*"),
        differing_count=count_if(difference != 0),
        net_gap=to_units(F.sum(difference)),
        gross_gap=to_units(F.sum(F.abs(difference))),
    )
