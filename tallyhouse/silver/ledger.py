"""Silver models for the accounting source.

Each payload is parsed once, after deduplication. A record with invalid JSON keeps its row, with
all payload fields null. Timestamps are wall-clock times as recorded by the ledger.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.functions.json_text import read_json
from tallyhouse.functions.parsing import (
    read_clock_time,
    read_date,
    read_flag,
    read_number,
)
from tallyhouse.operators.frames import compute_once, project
from tallyhouse.silver.versions import get_current_records
from tallyhouse.sources.schemas import make_struct

REFERENCE_SCHEMA = make_struct("value", "name")
_METADATA_SCHEMA = make_struct("CreateTime", "LastUpdatedTime")


def get_current_objects(log: DataFrame, payload_schema: StructType) -> DataFrame:
    """Return ``Id``, ``ingested_at`` and the parsed fields of each object's current version.

    If one run ingests conflicting versions of an object, the greatest payload breaks the tie.
    """
    current_df = get_current_records(log, ["Id"], ties=["_payload"])
    parsed_df = compute_once(current_df, members=read_json("_payload", payload_schema))
    return parsed_df.select("Id", "ingested_at", "members.*")


def accounts(log: DataFrame) -> DataFrame:
    """Return the current chart of accounts."""
    payload_schema = make_struct(
        "Name",
        "FullyQualifiedName",
        "AccountType",
        "AccountSubType",
        "Classification",
        "AcctNum",
        "Description",
        "Active",
        "CurrentBalance",
        "CurrentBalanceWithSubAccounts",
        MetaData=_METADATA_SCHEMA,
    )
    return project(
        get_current_objects(log, payload_schema),
        account_id="Id",
        account_name="Name",
        fully_qualified_name="FullyQualifiedName",
        account_type="AccountType",
        account_sub_type="AccountSubType",
        classification="Classification",
        account_number="AcctNum",
        description="Description",
        is_active=read_flag("Active"),
        current_balance=read_number("CurrentBalance"),
        current_balance_with_sub_accounts=read_number("CurrentBalanceWithSubAccounts"),
        **_timestamp_columns(),
    )


def customers(log: DataFrame) -> DataFrame:
    """Return the current customers, with email and billing address flattened into columns."""
    payload_schema = make_struct(
        "DisplayName",
        "CompanyName",
        "GivenName",
        "FamilyName",
        "Active",
        "Balance",
        PrimaryEmailAddr=make_struct("Address"),
        BillAddr=make_struct("City", "CountrySubDivisionCode", "PostalCode"),
        MetaData=_METADATA_SCHEMA,
    )
    return project(
        get_current_objects(log, payload_schema),
        customer_id="Id",
        display_name="DisplayName",
        company_name="CompanyName",
        given_name="GivenName",
        family_name="FamilyName",
        is_active=read_flag("Active"),
        balance=read_number("Balance"),
        email="PrimaryEmailAddr.Address",
        billing_city="BillAddr.City",
        billing_state="BillAddr.CountrySubDivisionCode",
        billing_postal_code="BillAddr.PostalCode",
        **_timestamp_columns(),
    )


def invoices(log: DataFrame) -> DataFrame:
    """Return the current invoices."""
    payload_schema = make_struct(
        "DocNumber",
        "TxnDate",
        "DueDate",
        "TotalAmt",
        "Balance",
        "EmailStatus",
        "PrintStatus",
        "PrivateNote",
        CustomerRef=REFERENCE_SCHEMA,
        BillEmail=make_struct("Address"),
        MetaData=_METADATA_SCHEMA,
    )
    return project(
        get_current_objects(log, payload_schema),
        invoice_id="Id",
        doc_number="DocNumber",
        customer_id="CustomerRef.value",
        customer_name="CustomerRef.name",
        txn_date=read_date("TxnDate"),
        due_date=read_date("DueDate"),
        total_amount=read_number("TotalAmt"),
        balance=read_number("Balance"),
        email_status="EmailStatus",
        print_status="PrintStatus",
        bill_email="BillEmail.Address",
        private_note="PrivateNote",
        **_timestamp_columns(),
    )


def payments(log: DataFrame) -> DataFrame:
    """Return the current payments."""
    payload_schema = make_struct(
        "TxnDate",
        "TotalAmt",
        "UnappliedAmt",
        "PrivateNote",
        CustomerRef=REFERENCE_SCHEMA,
        PaymentMethodRef=REFERENCE_SCHEMA,
        DepositToAccountRef=REFERENCE_SCHEMA,
        MetaData=_METADATA_SCHEMA,
    )
    return project(
        get_current_objects(log, payload_schema),
        payment_id="Id",
        customer_id="CustomerRef.value",
        customer_name="CustomerRef.name",
        txn_date=read_date("TxnDate"),
        total_amount=read_number("TotalAmt"),
        unapplied_amount=read_number("UnappliedAmt"),
        payment_method="PaymentMethodRef.name",
        deposit_to_account="DepositToAccountRef.name",
        private_note="PrivateNote",
        **_timestamp_columns(),
    )


def _timestamp_columns() -> dict[str, ColumnOrName]:
    return {
        "created_at": read_clock_time("MetaData.CreateTime"),
        "updated_at": read_clock_time("MetaData.LastUpdatedTime"),
        "ingested_at": "ingested_at",
    }
