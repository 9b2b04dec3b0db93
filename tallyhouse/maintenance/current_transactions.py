"""A table of current transactions, updated incrementally without rereading old bronze data."""

from pyspark.sql import DataFrame

from tallyhouse.functions.clock import month_start
from tallyhouse.functions.money import to_units
from tallyhouse.maintenance.appended_table import AppendOnlyTable
from tallyhouse.maintenance.changes import merge_versions
from tallyhouse.operators.frames import project
from tallyhouse.silver.snapshot import to_transaction_facts
from tallyhouse.silver.versions import with_ingest_time
from tallyhouse.storage.files import Location

TRANSACTION_KEY = ("budget_id", "transaction_id")


def prepare_transaction_versions(bronze_df: DataFrame) -> DataFrame:
    """Convert bronze transactions to typed facts and add the transaction ``month``."""
    facts = to_transaction_facts(with_ingest_time(bronze_df))
    return facts.withColumn("month", month_start("transaction_date"))


class CurrentTransactions:
    """The latest version of every transaction merged so far, including soft-deleted ones."""

    def __init__(self, folder: Location) -> None:
        self.table = AppendOnlyTable(
            folder,
            "budget_id string, transaction_id string, transaction_date date, milliunits bigint,"
            " account_id string, payee_id string, category_id string, cleared_status string,"
            " is_deleted boolean, ingested_at timestamp_ntz, month date",
            TRANSACTION_KEY,
        )

    def merge(self, bronze_df: DataFrame, batch: int | str | None = None) -> DataFrame:
        """Upsert a batch of bronze transactions and return the resulting signed changes.

        Batches may arrive out of order or be replayed. Pass a ``batch`` ID if the changes feed
        downstream tables, so that a retry returns the same changes instead of an empty result.
        """
        return merge_versions(
            self.table, prepare_transaction_versions(bronze_df), batch=batch
        )

    def read(self) -> DataFrame:
        """Read the stored transactions, with amounts in currency units."""
        return project(
            self.table.read(),
            *TRANSACTION_KEY,
            "transaction_date",
            amount=to_units("milliunits"),
            account_id="account_id",
            payee_id="payee_id",
            category_id="category_id",
            cleared_status="cleared_status",
            is_deleted="is_deleted",
            ingested_at="ingested_at",
        )
