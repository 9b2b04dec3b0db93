"""Named report queries. None of them writes a table.

Each query reads the current records in a data directory. If ``warehouse_dir`` is given, it also
includes the rows ingested and the plan loaded into that warehouse.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import AS_OF, PLAN_YEAR
from tallyhouse.reports import (
    accounts,
    estimates,
    ledger_structure,
    outliers,
    patterns,
    planning,
    receivables,
    sensors,
    spending,
    timesheets,
)
from tallyhouse.reports.bookings import get_expenses, get_income_and_expenses
from tallyhouse.silver.snapshot import Snapshot


def net_worth_by_account_id(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return each open account's monthly running balance by ID, with its budget's net worth."""
    snapshot = Snapshot.open(spark, data_dir, warehouse_dir)
    return accounts.balances_by_account(
        snapshot.live_transactions, snapshot.accounts, as_of
    )


def account_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile each budget account's reported balance with the sum of its transactions."""
    snapshot = Snapshot.open(spark, data_dir, warehouse_dir)
    return accounts.reconcile_balances(snapshot.accounts, snapshot.live_transactions)


def transfer_pair_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check that every transfer has a matching opposite leg; broken pairs distort net worth."""
    return accounts.audit_transfers(
        Snapshot.open(spark, data_dir, warehouse_dir).transactions
    )


def plan_versus_actual(
    spark: SparkSession,
    data_dir: str,
    year: int = PLAN_YEAR,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compare planned and actual spend per budget, category and month, with variance to date."""
    snapshot = Snapshot.open(spark, data_dir, warehouse_dir)
    return planning.plan_versus_actual(snapshot.plan, get_expenses(snapshot), year)


def plan_envelope_rollover(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Roll each category's unspent planned amount over from month to month, floored at zero."""
    snapshot = Snapshot.open(spark, data_dir, warehouse_dir)
    return planning.envelope_rollover(
        snapshot.plan_sheet, snapshot.plan, get_expenses(snapshot)
    )


def monthly_cash_flow(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each budget's monthly income, spend, savings rate and prior-year spend."""
    snapshot = Snapshot.open(spark, data_dir, warehouse_dir)
    return spending.monthly_cash_flow(get_income_and_expenses(snapshot))


def spend_rollup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Roll up yearly expenses by budget, category group and category, with subtotals."""
    return spending.spend_rollup(
        get_expenses(Snapshot.open(spark, data_dir, warehouse_dir))
    )


def top_payees(
    spark: SparkSession,
    data_dir: str,
    places: int = 5,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the top payees by spend for each budget and year, with their share of spend."""
    return spending.top_payees(
        get_expenses(Snapshot.open(spark, data_dir, warehouse_dir)), places
    )


def daily_spend_calendar(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return gap-filled daily spend per budget, with month-to-date and trailing 30-day totals."""
    return spending.daily_spend(
        get_expenses(Snapshot.open(spark, data_dir, warehouse_dir)), as_of
    )


def duplicate_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find likely duplicates: same account, payee and amount under two IDs within three days."""
    return patterns.find_duplicate_transactions(
        Snapshot.open(spark, data_dir, warehouse_dir).live_transactions
    )


def unusual_expenses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find outlier expenses far above the typical amount for their budget and category."""
    return outliers.unusual_expenses(
        get_expenses(Snapshot.open(spark, data_dir, warehouse_dir))
    )


def recurring_charges(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Find monthly recurring charges and subscriptions, with their next expected dates."""
    snapshot = Snapshot.open(spark, data_dir, warehouse_dir)
    return patterns.find_recurring_charges(snapshot.live_transactions, as_of)


def approx_spend_quantiles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile expense for each category name."""
    return estimates.spend_quantiles(
        get_expenses(Snapshot.open(spark, data_dir, warehouse_dir))
    )


def approx_frequent_merchants(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.005,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the most frequent merchants across all budgets, with their estimated reach."""
    snapshot = Snapshot.open(spark, data_dir, warehouse_dir)
    return estimates.frequent_merchants(
        snapshot.live_transactions, snapshot.payees, min_share
    )


def receivables_aging(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return each customer's open invoice balances by aging bucket."""
    snapshot = Snapshot.open(spark, data_dir, warehouse_dir)
    return receivables.build_aging_report(snapshot.invoices, snapshot.customers, as_of)


def customer_statement(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return gap-filled monthly invoiced, paid and outstanding amounts for each customer."""
    snapshot = Snapshot.open(spark, data_dir, warehouse_dir)
    return receivables.build_customer_statements(
        snapshot.invoices, snapshot.payments, as_of
    )


def invoice_settlement(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each invoice's paid amount and settlement date, based on its payment lines."""
    snapshot = Snapshot.open(spark, data_dir, warehouse_dir)
    return receivables.build_settlement_report(snapshot.invoices, snapshot.payments)


def invoice_balance_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find invoices whose reported balance does not reconcile with their linked payments."""
    snapshot = Snapshot.open(spark, data_dir, warehouse_dir)
    return receivables.audit_invoice_balances(snapshot.invoices, snapshot.payments)


def ledger_account_rollup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Roll balances up a chart of accounts of any depth, tolerating missing parents and cycles."""
    snapshot = Snapshot.open(spark, data_dir, warehouse_dir)
    return ledger_structure.account_rollup(snapshot.ledger_accounts)


def duplicate_customer_clusters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster duplicate customers by shared email addresses and phone numbers."""
    snapshot = Snapshot.open(spark, data_dir, warehouse_dir)
    return ledger_structure.cluster_customers(snapshot.customers)


def daily_timesheet(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each worker's tracked time per day, split at midnight, with overlaps counted once."""
    return timesheets.daily_timesheet(
        Snapshot.open(spark, data_dir, warehouse_dir).worked_entries
    )


def time_by_tag(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each worker's weekly tracked minutes by note tag, such as billable or internal."""
    return timesheets.time_by_tag(
        Snapshot.open(spark, data_dir, warehouse_dir).worked_entries
    )


def effective_hourly_rate(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the amount invoiced per tracked hour, by customer and quarter."""
    snapshot = Snapshot.open(spark, data_dir, warehouse_dir)
    return timesheets.effective_hourly_rate(
        snapshot.worked_entries, snapshot.customers, snapshot.invoices
    )


def unbilled_time(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the billable time worked for each customer since their last invoice."""
    snapshot = Snapshot.open(spark, data_dir, warehouse_dir)
    return timesheets.unbilled_time(
        snapshot.listed_entries, snapshot.customers, snapshot.invoices, as_of
    )


def sensor_daily_time_weighted(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate irregular sensor reports into daily time-weighted means, minima and maxima."""
    snapshot = Snapshot.open(spark, data_dir, warehouse_dir)
    return sensors.daily_time_weighted_stats(snapshot.sensor_reports())


def sensor_state_spells(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return intervals of constant state for doors, lights, motion detectors and thermostats."""
    return sensors.compute_state_intervals(
        Snapshot.open(spark, data_dir, warehouse_dir).sensor_reports()
    )


def sensor_availability(
    spark: SparkSession,
    data_dir: str,
    silent_after_hours: int = 24,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the fraction of time each sensor entity was neither in an outage nor stale."""
    snapshot = Snapshot.open(spark, data_dir, warehouse_dir)
    return sensors.compute_availability(snapshot.sensor_reports(), silent_after_hours)


def meter_daily_consumption(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute daily energy consumption from cumulative meter readings, handling counter resets."""
    snapshot = Snapshot.open(spark, data_dir, warehouse_dir)
    return sensors.meter_consumption(snapshot.sensor_rows(with_attributes=True))


def temperature_by_thermostat_mode(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join each temperature reading to its home's thermostat mode and target as of that time."""
    snapshot = Snapshot.open(spark, data_dir, warehouse_dir)
    return sensors.temperature_by_mode(snapshot.sensor_reports(with_attributes=True))
