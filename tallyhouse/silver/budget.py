"""Silver models for the budgeting source.

IDs are unique only within a budget, so every record key and join key includes the budget ID.
Amounts are converted from milliunits to currency units. Soft-deleted records are retained with
a flag and are still used in name lookups.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, rint

from tallyhouse.functions.money import to_units
from tallyhouse.functions.parsing import read_date, read_instant
from tallyhouse.operators.frames import project
from tallyhouse.silver.versions import get_current_records, current_in_groups
from tallyhouse.sources.plan_sheet import PLAN_IDS, unpivot_plan

RECORD_KEY = ("_budget_id", "id")
CATEGORY_MONTH_KEY = ("_budget_id", "_month", "id")


def budgets(log: DataFrame) -> DataFrame:
    """Return the current header record for each budget."""
    return project(
        get_current_records(log, ["id"]),
        budget_id="id",
        budget_name="name",
        first_month=read_date("first_month"),
        last_month=read_date("last_month"),
        last_modified_on=read_instant("last_modified_on"),
        ingested_at="ingested_at",
    )


def accounts(log: DataFrame) -> DataFrame:
    """Return the current record for each account, with balances as reported by the source."""
    return project(
        get_current_records(log, RECORD_KEY),
        account_id="id",
        budget_id="_budget_id",
        account_name="name",
        account_type="type",
        is_on_budget="on_budget",
        is_closed="closed",
        note="note",
        balance=to_units("balance"),
        cleared_balance=to_units("cleared_balance"),
        uncleared_balance=to_units("uncleared_balance"),
        transfer_payee_id="transfer_payee_id",
        is_direct_import_linked="direct_import_linked",
        has_direct_import_error="direct_import_in_error",
        last_reconciled_at=read_instant("last_reconciled_at"),
        is_deleted="deleted",
        ingested_at="ingested_at",
    )


def category_groups(log: DataFrame) -> DataFrame:
    """Return the current record for each category group."""
    return project(
        get_current_records(log, RECORD_KEY),
        category_group_id="id",
        budget_id="_budget_id",
        category_group_name="name",
        is_hidden="hidden",
        is_internal="internal",
        is_deleted="deleted",
        ingested_at="ingested_at",
    )


def categories(log: DataFrame, groups: DataFrame) -> DataFrame:
    """Return current categories with their group names. Percentages are rounded half to even."""
    return project(
        current_in_groups(
            log, RECORD_KEY, dimensions=[_build_name_lookup("category_group", groups)]
        ),
        category_id="id",
        budget_id="_budget_id",
        category_group_id="category_group_id",
        category_group_name="category_group_name",
        category_name="name",
        is_hidden="hidden",
        is_internal="internal",
        note="note",
        budgeted=to_units("budgeted"),
        activity=to_units("activity"),
        balance=to_units("balance"),
        goal_type="goal_type",
        goal_target=to_units("goal_target"),
        goal_percentage_complete=rint("goal_percentage_complete").try_cast("int"),
        is_deleted="deleted",
        ingested_at="ingested_at",
    )


def payees(log: DataFrame) -> DataFrame:
    """Return the current record for each payee. Payees with the same name are not merged."""
    return project(
        get_current_records(log, RECORD_KEY),
        payee_id="id",
        budget_id="_budget_id",
        payee_name="name",
        transfer_account_id="transfer_account_id",
        is_deleted="deleted",
        ingested_at="ingested_at",
    )


def transactions(
    log: DataFrame,
    account_rows: DataFrame,
    payee_rows: DataFrame,
    category_rows: DataFrame,
) -> DataFrame:
    """Return the current record for each transaction, with account, payee and category names.

    A null or unmatched ID yields a null name. The source's detail documents don't include
    ``flag_name``; the column is kept for downstream consumers.
    """
    name_lookups = [
        _build_name_lookup("account", account_rows),
        _build_name_lookup("payee", payee_rows),
        _build_name_lookup("category", category_rows),
    ]
    return project(
        current_in_groups(log, RECORD_KEY, dimensions=name_lookups),
        transaction_id="id",
        budget_id="_budget_id",
        transaction_date=read_date("date"),
        amount=to_units("amount"),
        memo="memo",
        cleared_status="cleared",
        is_approved="approved",
        flag_color="flag_color",
        flag_name=lit(None).cast("string"),
        account_id="account_id",
        account_name="account_name",
        payee_id="payee_id",
        payee_name="payee_name",
        category_id="category_id",
        category_name="category_name",
        transfer_account_id="transfer_account_id",
        transfer_transaction_id="transfer_transaction_id",
        matched_transaction_id="matched_transaction_id",
        import_id="import_id",
        import_payee_name="import_payee_name",
        import_payee_name_original="import_payee_name_original",
        is_deleted="deleted",
        ingested_at="ingested_at",
    )


def months(log: DataFrame) -> DataFrame:
    """Return the current summary for each budget and month. Missing months are not gap-filled."""
    return project(
        get_current_records(log, ["_budget_id", "month"]),
        month=read_date("month"),
        budget_id="_budget_id",
        note="note",
        income=to_units("income"),
        budgeted=to_units("budgeted"),
        activity=to_units("activity"),
        to_be_budgeted=to_units("to_be_budgeted"),
        age_of_money="age_of_money",
        is_deleted="deleted",
        ingested_at="ingested_at",
    )


def category_months(log: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the current amounts for each category and month, with the category group name.

    Later versions of a month list only changed categories; the rest retain their previous values.
    """
    name_lookups = [_build_name_lookup("category_group", groups)]
    return project(
        current_in_groups(log, CATEGORY_MONTH_KEY, dimensions=name_lookups),
        category_id="id",
        budget_id="_budget_id",
        month=read_date("_month"),
        category_group_id="category_group_id",
        category_group_name="category_group_name",
        category_name="name",
        is_hidden="hidden",
        is_internal="internal",
        budgeted=to_units("budgeted"),
        activity=to_units("activity"),
        balance=to_units("balance"),
        goal_type="goal_type",
        goal_target=to_units("goal_target"),
        is_deleted="deleted",
        ingested_at="ingested_at",
    )


def budget_targets(sheet: DataFrame) -> DataFrame:
    """Unpivot the plan sheet to one row per non-empty cell, preserving the sheet's total."""
    return project(
        unpivot_plan(sheet),
        *PLAN_IDS,
        budget_month="month",
        budget_amount=col("amount").cast("double"),
    )


def _build_name_lookup(
    kind: str, silver_table: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return a ``<kind>_name`` lookup from a silver table and its join keys for bronze rows."""
    name_lookup = project(
        silver_table, f"{kind}_id", f"{kind}_name", _budget_id="budget_id"
    )
    return name_lookup, ["_budget_id", f"{kind}_id"]
