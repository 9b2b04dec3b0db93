"""Time-tracking reports by worker, tag and customer. Each takes a snapshot's time entries."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_remove,
    asc_nulls_last,
    col,
    count,
    datediff,
    greatest,
    lit,
    posexplode_outer,
    to_date,
    transform,
    trunc,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from tallyhouse.functions.clock import SECONDS_PER_DAY, wall_clock_seconds
from tallyhouse.functions.json_text import read_json
from tallyhouse.functions.money import safe_divide
from tallyhouse.functions.parsing import fold_name
from tallyhouse.operators.frames import compute_once, project, aggregate_by
from tallyhouse.operators.joins import null_safe_join, lookup
from tallyhouse.operators.latest import first_per_key
from tallyhouse.operators.series import split_at_midnight
from tallyhouse.sources.schemas import make_struct
from tallyhouse.storage.scratch import materialize


def daily_timesheet(entries: DataFrame) -> DataFrame:
    """Compute each worker's daily tracked and worked seconds; worked time counts overlaps once.

    Intervals that start in the same second are merged first, so each worker-day window partition
    has at most 86,400 rows to sort.
    """
    intervals = compute_once(
        entries.filter("folder_id IS NOT NULL"),
        start=wall_clock_seconds("started_at"),
        end=wall_clock_seconds("stopped_at"),
    )
    by_start = aggregate_by(
        split_at_midnight(intervals, "start", "end", SECONDS_PER_DAY),
        ["folder_id", "day", "start"],
        entries=count("*"),
        tracked=F.sum(col("end") - col("start")),
        end=F.max("end"),
    )
    preceding_window = (
        Window.partitionBy("folder_id", "day")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    non_overlap_seconds = col("end") - greatest(
        "start", F.max("end").over(preceding_window)
    )
    daily_totals = aggregate_by(
        by_start.withColumn("worked", greatest(non_overlap_seconds, lit(0))),
        ["folder_id", "day"],
        entry_count=F.sum("entries"),
        tracked_seconds=F.sum("tracked"),
        worked_seconds=F.sum("worked"),
        overlap_seconds=F.sum("tracked") - F.sum("worked"),
    )
    return daily_totals.withColumnRenamed("day", "work_date")


def time_by_tag(entries: DataFrame) -> DataFrame:
    """Sum each worker's weekly minutes by tag, grouping untagged entries under a null tag.

    An entry counts in full for each of its tags but only once in the weekly total, so a week's
    shares may sum to more than 1.
    """
    week_keys = ["folder_id", "week_start"]
    entry_tags = entries.select(
        "folder_id",
        trunc(to_date("started_at"), "week").alias("week_start"),
        "minutes",
        posexplode_outer(_extract_tags()).alias("tag_number", "tag"),
    )
    by_tag = materialize(
        aggregate_by(
            entry_tags,
            [*week_keys, "tag"],
            entry_count=count("*"),
            minutes=F.sum("minutes"),
            as_first_tag=F.sum(when(zeroifnull("tag_number") == 0, col("minutes"))),
        )
    )
    weekly_totals = aggregate_by(by_tag, week_keys, week_minutes=F.sum("as_first_tag"))
    return project(
        null_safe_join(by_tag, weekly_totals, week_keys),
        *week_keys,
        "tag",
        "entry_count",
        "minutes",
        week_share=safe_divide("minutes", "week_minutes"),
    )


def effective_hourly_rate(
    entries: DataFrame, customers: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Compute the amount invoiced per hour worked, by customer and calendar quarter.

    Activities are joined to customers by name, ignoring case and surrounding spaces. If several
    customers share a name, the one with the lowest ID is used.
    """
    by_activity = aggregate_by(
        entries.withColumns(
            {
                "name": fold_name("activity_name"),
                "quarter_start": trunc(to_date("started_at"), "quarter"),
            }
        ),
        ["name", "quarter_start"],
        minutes=F.sum("minutes"),
    )
    invoice_totals = aggregate_by(
        invoices.withColumn("quarter_start", trunc("txn_date", "quarter")),
        ["customer_id", "quarter_start"],
        invoiced=F.sum("total_amount"),
    )
    by_quarter = lookup(
        by_activity, _deduplicate_customers_by_name(customers), ["name"]
    ).join(invoice_totals, ["customer_id", "quarter_start"], "left")
    invoiced = zeroifnull("invoiced")
    return project(
        by_quarter,
        "customer_id",
        "quarter_start",
        "minutes",
        invoiced=invoiced.cast("double"),
        hourly_rate=safe_divide(invoiced * 60, "minutes"),
    )


def unbilled_time(
    entries: DataFrame, customers: DataFrame, invoices: DataFrame, as_of: date
) -> DataFrame:
    """Summarize each customer's entries tagged billable that start after their last invoice date.

    Entries are matched to customers as in :func:`effective_hourly_rate`. Overlaps count in full.
    """
    billable = project(
        entries.filter(array_contains(_extract_tags(), "billable")),
        "minutes",
        name=fold_name("activity_name"),
        day=to_date("started_at"),
    )
    by_day = aggregate_by(
        billable, ["name", "day"], entries=count("*"), minutes=F.sum("minutes")
    )
    last_invoices = aggregate_by(
        invoices, ["customer_id"], last_invoiced=F.max("txn_date")
    )
    customer_dim = lookup(
        _deduplicate_customers_by_name(customers),
        last_invoices,
        ["customer_id"],
        "left",
    )
    return aggregate_by(
        lookup(by_day, customer_dim, ["name"]).filter(
            "last_invoiced IS NULL OR day > last_invoiced"
        ),
        ["customer_id", "customer_name", "last_invoiced"],
        entry_count=F.sum("entries"),
        minutes=F.sum("minutes"),
        oldest_work=F.min("day"),
        days_waiting=datediff(lit(as_of), F.min("day")),
    )


def _extract_tags() -> Column:
    """Extract the distinct tag labels from an entry's note, trimmed and lowercased."""
    tags = read_json("note", make_struct(tags=ArrayType(make_struct("label"))))["tags"]
    labels = transform(tags["label"], fold_name)
    return array_remove(array_distinct(array_compact(labels)), "")


def _deduplicate_customers_by_name(customers: DataFrame) -> DataFrame:
    """Return the customer with the lowest ID for each normalized ``name``."""
    names = project(
        customers, "customer_id", "customer_name", name=fold_name("customer_name")
    )
    return first_per_key(
        names.filter("name <> ''"), ["name"], [asc_nulls_last("customer_id")]
    )
