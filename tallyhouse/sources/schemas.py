"""Schemas and bronze table definitions for every source entity."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
WHOLE = LongType()
REAL = DoubleType()
FLAG = BooleanType()

# Lineage columns added at ingestion: the run timestamp and the record's position within the run.
RUN_STAMP_COL = "_ingested_at"
RESPONSE_ID_COL = "_response_id"
POSITION_COL = "_position"

# Map column that captures fields outside the declared schema, so that none are lost.
UNDECLARED_COL = "_undeclared"


def make_struct(*texts: str, **members: DataType) -> StructType:
    """Build a struct of nullable fields: positional names as strings, then the typed keywords."""
    field_types = {**dict.fromkeys(texts, TEXT), **members}
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def extend_struct(base: StructType, *texts: str, **members: DataType) -> StructType:
    """Return ``base`` with extra fields appended, specified as for :func:`make_struct`."""
    return StructType([*base, *make_struct(*texts, **members)])


@dataclass(frozen=True)
class BronzeTable:
    """An append-only table of record versions for one entity.

    ``context`` names the string columns that come from the request or the enclosing document.
    ``split_off`` names the fields that are excluded because they are loaded into a separate table.
    """

    source: str
    entity: str
    members: StructType
    context: tuple[str, ...] = ()
    split_off: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The qualified table name used in messages."""
        return f"{self.source}.{self.entity}"

    @property
    def stamped(self) -> StructType:
        """The schema common to all record versions: declared fields, context and run timestamp."""
        return extend_struct(self.members, *self.context, RUN_STAMP_COL)

    @property
    def stored(self) -> StructType:
        """The full schema of the table as stored in a warehouse."""
        extras = {
            RESPONSE_ID_COL: WHOLE,
            POSITION_COL: WHOLE,
            UNDECLARED_COL: MapType(TEXT, TEXT),
        }
        return extend_struct(self.stamped, **extras)


def _budget_table(
    entity: str, split_off: tuple[str, ...] = (), **members: DataType
) -> BronzeTable:
    return BronzeTable(
        "budget", entity, make_struct(**members), ("_budget_id",), split_off
    )


def _ledger_table(entity: str, *members: str) -> BronzeTable:
    """Define an all-string table, since the ledger quotes numbers and booleans inconsistently.

    Nested fields are JSON. ``_payload`` holds the full object and is used to compare versions.
    """
    schema = make_struct("Id", "SyncToken", *members, "MetaData")
    return BronzeTable("ledger", entity, schema, ("_payload",))


BUDGETS = _budget_table(
    "budgets",
    id=TEXT,
    name=TEXT,
    first_month=TEXT,
    last_month=TEXT,
    last_modified_on=TEXT,
)
BUDGET_ACCOUNTS = _budget_table(
    "accounts",
    id=TEXT,
    name=TEXT,
    type=TEXT,
    on_budget=FLAG,
    closed=FLAG,
    note=TEXT,
    balance=WHOLE,
    cleared_balance=WHOLE,
    uncleared_balance=WHOLE,
    transfer_payee_id=TEXT,
    direct_import_linked=FLAG,
    direct_import_in_error=FLAG,
    last_reconciled_at=TEXT,
    deleted=FLAG,
)
CATEGORY_GROUPS = _budget_table(
    "category_groups", id=TEXT, name=TEXT, hidden=FLAG, internal=FLAG, deleted=FLAG
)
CATEGORIES = _budget_table(
    "categories",
    id=TEXT,
    category_group_id=TEXT,
    name=TEXT,
    hidden=FLAG,
    internal=FLAG,
    note=TEXT,
    budgeted=WHOLE,
    activity=WHOLE,
    balance=WHOLE,
    goal_type=TEXT,
    goal_target=REAL,
    goal_percentage_complete=REAL,
    deleted=FLAG,
)
PAYEES = _budget_table(
    "payees", id=TEXT, name=TEXT, transfer_account_id=TEXT, deleted=FLAG
)
TRANSACTIONS = _budget_table(
    "transactions",
    id=TEXT,
    date=TEXT,
    amount=WHOLE,
    memo=TEXT,
    cleared=TEXT,
    approved=FLAG,
    flag_color=TEXT,
    account_id=TEXT,
    payee_id=TEXT,
    category_id=TEXT,
    transfer_account_id=TEXT,
    transfer_transaction_id=TEXT,
    matched_transaction_id=TEXT,
    import_id=TEXT,
    import_payee_name=TEXT,
    import_payee_name_original=TEXT,
    deleted=FLAG,
)
MONTHS = _budget_table(
    "months",
    split_off=("categories",),
    month=TEXT,
    note=TEXT,
    income=WHOLE,
    budgeted=WHOLE,
    activity=WHOLE,
    to_be_budgeted=WHOLE,
    age_of_money=WHOLE,
    deleted=FLAG,
)
CATEGORY_MONTHS = BronzeTable(
    "budget",
    "category_months",
    make_struct(
        id=TEXT,
        category_group_id=TEXT,
        name=TEXT,
        hidden=FLAG,
        internal=FLAG,
        budgeted=WHOLE,
        activity=WHOLE,
        balance=WHOLE,
        goal_type=TEXT,
        goal_target=WHOLE,
        deleted=FLAG,
    ),
    ("_month", "_budget_id"),
)
BUDGET_TABLES = (
    BUDGETS,
    BUDGET_ACCOUNTS,
    CATEGORY_GROUPS,
    CATEGORIES,
    PAYEES,
    TRANSACTIONS,
    MONTHS,
    CATEGORY_MONTHS,
)

LEDGER_ACCOUNTS = _ledger_table(
    "accounts",
    "Name",
    "FullyQualifiedName",
    "AccountType",
    "AccountSubType",
    "Classification",
    "AcctNum",
    "Description",
    "Active",
    "ParentRef",
    "CurrentBalance",
    "CurrentBalanceWithSubAccounts",
)
CUSTOMERS = _ledger_table(
    "customers",
    "DisplayName",
    "CompanyName",
    "GivenName",
    "FamilyName",
    "Active",
    "Balance",
    "PrimaryEmailAddr",
    "PrimaryPhone",
    "BillAddr",
)
INVOICES = _ledger_table(
    "invoices",
    "DocNumber",
    "CustomerRef",
    "TxnDate",
    "DueDate",
    "TotalAmt",
    "Balance",
    "EmailStatus",
    "PrintStatus",
    "BillEmail",
    "PrivateNote",
)
PAYMENTS = _ledger_table(
    "payments",
    "CustomerRef",
    "TxnDate",
    "TotalAmt",
    "UnappliedAmt",
    "PaymentMethodRef",
    "DepositToAccountRef",
    "PrivateNote",
    "Line",
)
LEDGER_TABLES = (LEDGER_ACCOUNTS, CUSTOMERS, INVOICES, PAYMENTS)

ACTIVITIES = BronzeTable(
    "time", "activities", make_struct("id", "name", "color", "folderId"), ("status",)
)
TIME_ENTRIES = BronzeTable(
    "time", "time_entries", make_struct("id", "activity", "duration", "note")
)
TIME_TABLES = (ACTIVITIES, TIME_ENTRIES)

SENSOR_STATES = BronzeTable(
    "sensor",
    "states",
    make_struct("entity_id", "state", "attributes", "last_changed", "last_updated"),
    ("_requested_entity",),
)
