"""Views of the current records for reporting, with exact monetary amounts.

The silver tables store money as doubles, include names that require joins, and omit some fields.
A snapshot applies the same deduplication rules but is evaluated lazily, so each report reads only
the columns it uses and does not wait for a build. If an incremental refresh has persisted the
current records, the snapshot starts from those and reads only the bronze data added since.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from tallyhouse.functions.clock import count_minute_boundaries
from tallyhouse.functions.json_text import read_json
from tallyhouse.functions.money import MILLIUNITS_PER_UNIT, exact_sum, to_cents
from tallyhouse.functions.parsing import read_date, read_instant, read_number
from tallyhouse.operators.frames import compute_once, project, aggregate_by
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.silver import budget, time_tracking
from tallyhouse.silver.kept import CurrentRecordStore
from tallyhouse.silver.ledger import REFERENCE_SCHEMA, get_current_objects
from tallyhouse.silver.sensors import REPORT_KEY
from tallyhouse.silver.versions import (
    get_current_records,
    current_in_groups,
    with_ingest_time,
)
from tallyhouse.sources import schemas
from tallyhouse.sources.bronze import Bronze
from tallyhouse.sources.plan_sheet import PLAN_IDS, unpivot_plan
from tallyhouse.sources.schemas import BronzeTable, make_struct


def to_transaction_facts(versions_df: DataFrame) -> DataFrame:
    """Map bronze transactions with ``ingested_at`` to silver column names, keeping milliunits."""
    renamed_df = versions_df.withColumnsRenamed(
        {
            "_budget_id": "budget_id",
            "id": "transaction_id",
            "amount": "milliunits",
            "cleared": "cleared_status",
            "deleted": "is_deleted",
        }
    )
    return renamed_df.withColumn("transaction_date", read_date("date")).drop("date")


@dataclass(frozen=True)
class Snapshot:
    """The current version of every record in ``bronze``."""

    bronze: Bronze

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
    ) -> "Snapshot":
        """Open a snapshot of a data folder and all rows ingested into it or its warehouse."""
        return cls(Bronze.open(spark, data_dir, warehouse_dir))

    def versions(self, table: BronzeTable) -> DataFrame:
        """Read a table's log, skipping most versions already superseded in the warehouse."""
        return CurrentRecordStore(self.bronze).read(table)

    @cached_property
    def transaction_versions(self) -> DataFrame:
        """The :meth:`versions` of all transactions, converted by :func:`to_transaction_facts`."""
        return to_transaction_facts(
            with_ingest_time(self.versions(schemas.TRANSACTIONS))
        )

    @cached_property
    def transactions(self) -> DataFrame:
        """All current transactions, converted by :func:`to_transaction_facts`."""
        return to_transaction_facts(
            get_current_records(self.versions(schemas.TRANSACTIONS), budget.RECORD_KEY)
        )

    @cached_property
    def live_transactions(self) -> DataFrame:
        """The current transactions, excluding soft-deleted ones."""
        return self.transactions.filter("is_deleted IS NOT TRUE")

    @cached_property
    def budgets(self) -> DataFrame:
        """The ``budget_id`` and ``budget_name`` of each budget that has a header."""
        return budget.budgets(self.versions(schemas.BUDGETS)).select(
            "budget_id", "budget_name"
        )

    @cached_property
    def accounts(self) -> DataFrame:
        """Budget accounts, with the source-reported balance in milliunits."""
        return project(
            get_current_records(
                self.versions(schemas.BUDGET_ACCOUNTS), budget.RECORD_KEY
            ),
            "ingested_at",
            budget_id="_budget_id",
            account_id="id",
            reported_milliunits="balance",
            is_closed="closed",
            is_deleted="deleted",
        )

    @cached_property
    def payees(self) -> DataFrame:
        """Payees, matching the silver table."""
        return budget.payees(self.versions(schemas.PAYEES))

    @cached_property
    def category_groups(self) -> DataFrame:
        """Category groups, matching the silver table."""
        return budget.category_groups(self.versions(schemas.CATEGORY_GROUPS))

    @cached_property
    def categories(self) -> DataFrame:
        """Categories, without amounts or group names."""
        return project(
            get_current_records(self.versions(schemas.CATEGORIES), budget.RECORD_KEY),
            "category_group_id",
            budget_id="_budget_id",
            category_id="id",
            category_name="name",
            is_hidden="hidden",
            is_deleted="deleted",
        )

    @cached_property
    def category_months(self) -> DataFrame:
        """Source-reported activity per category and month, in milliunits."""
        return project(
            get_current_records(
                self.versions(schemas.CATEGORY_MONTHS), budget.CATEGORY_MONTH_KEY
            ),
            budget_id="_budget_id",
            category_id="id",
            month=read_date("_month"),
            reported_milliunits="activity",
        )

    @cached_property
    def plan_sheet(self) -> DataFrame:
        """The manually maintained plan in its original wide format."""
        return self.bronze.plan_sheet()

    @cached_property
    def plan(self) -> DataFrame:
        """The ``planned`` milliunits per budget, category and month. Duplicate rows are summed."""
        return aggregate_by(
            unpivot_plan(self.plan_sheet).dropna(subset=list(PLAN_IDS)),
            [*PLAN_IDS, "month"],
            planned=exact_sum("amount") * MILLIUNITS_PER_UNIT,
        )

    @cached_property
    def ledger_accounts(self) -> DataFrame:
        """Ledger accounts, with parent ID and balance in cents, excluding sub-account balances."""
        payload_schema = make_struct("CurrentBalance", ParentRef=REFERENCE_SCHEMA)
        return project(
            get_current_objects(self.versions(schemas.LEDGER_ACCOUNTS), payload_schema),
            account_id="Id",
            parent_id="ParentRef.value",
            balance=to_cents(read_number("CurrentBalance")),
        )

    @cached_property
    def customers(self) -> DataFrame:
        """Customers, with their name and contact details as entered."""
        payload_schema = make_struct(
            "DisplayName",
            PrimaryEmailAddr=make_struct("Address"),
            PrimaryPhone=make_struct("FreeFormNumber"),
        )
        return project(
            get_current_objects(self.versions(schemas.CUSTOMERS), payload_schema),
            customer_id="Id",
            customer_name="DisplayName",
            email="PrimaryEmailAddr.Address",
            phone="PrimaryPhone.FreeFormNumber",
        )

    @cached_property
    def invoices(self) -> DataFrame:
        """Invoices, with amounts in cents."""
        payload_schema = make_struct(
            "TxnDate", "DueDate", "TotalAmt", "Balance", CustomerRef=REFERENCE_SCHEMA
        )
        return project(
            get_current_objects(self.versions(schemas.INVOICES), payload_schema),
            invoice_id="Id",
            customer_id="CustomerRef.value",
            txn_date=read_date("TxnDate"),
            due_date=read_date("DueDate"),
            total_amount=to_cents(read_number("TotalAmt")),
            balance=to_cents(read_number("Balance")),
        )

    @cached_property
    def payments(self) -> DataFrame:
        """Payments, with their amount in cents and the ``lines`` that link them to invoices."""
        line_schema = make_struct(
            "Amount", LinkedTxn=ArrayType(make_struct("TxnId", "TxnType"))
        )
        payload_schema = make_struct(
            "TxnDate",
            "TotalAmt",
            CustomerRef=REFERENCE_SCHEMA,
            Line=ArrayType(line_schema),
        )
        return project(
            get_current_objects(self.versions(schemas.PAYMENTS), payload_schema),
            payment_id="Id",
            customer_id="CustomerRef.value",
            txn_date=read_date("TxnDate"),
            total_amount=to_cents(read_number("TotalAmt")),
            lines="Line",
        )

    @cached_property
    def worked_entries(self) -> DataFrame:
        """Time entries with a positive duration. Each ``folder_id`` identifies one worker."""
        entries_df = get_current_records(self.versions(schemas.TIME_ENTRIES), ["id"])
        valid_df = time_tracking.with_start_stop_times(entries_df).filter(
            "stopped_at > started_at"
        )
        return project(
            compute_once(
                valid_df, worked_on=read_json("activity", time_tracking.ACTIVITY_SCHEMA)
            ),
            "started_at",
            "stopped_at",
            "note",
            "ingested_at",
            minutes=count_minute_boundaries("started_at", "stopped_at"),
            folder_id="worked_on.folderId",
            activity_name="worked_on.name",
        )

    @cached_property
    def listed_entries(self) -> DataFrame:
        """The :attr:`worked_entries` in the latest full extract. The rest were deleted upstream."""
        versions_df = with_ingest_time(self.versions(schemas.TIME_ENTRIES))
        max_ingested_at = versions_df.agg(F.max("ingested_at")).scalar()
        return self.worked_entries.filter(col("ingested_at") == max_ingested_at)

    def sensor_rows(self, with_attributes: bool = False) -> DataFrame:
        """Return the current sensor rows that have a valid timestamp, parsed into ``at``.

        Attributes account for most of the log's size, so they are only read on request.
        """
        value_cols = _report_value_columns(with_attributes)
        current_df = current_in_groups(
            self.versions(schemas.SENSOR_STATES), REPORT_KEY, ties=value_cols
        )
        parsed_df = compute_once(current_df, at=read_instant("last_updated"))
        return parsed_df.filter("at IS NOT NULL").select("entity_id", "at", *value_cols)

    def sensor_reports(self, with_attributes: bool = False) -> DataFrame:
        """Deduplicate :meth:`sensor_rows` by entity and instant, regardless of timestamp format."""
        value_cols = _report_value_columns(with_attributes)
        return latest_per_key(
            self.sensor_rows(with_attributes), ["entity_id", "at"], value_cols
        )


def _report_value_columns(with_attributes: bool) -> Sequence[str]:
    return ("state", "attributes") if with_attributes else ("state",)
