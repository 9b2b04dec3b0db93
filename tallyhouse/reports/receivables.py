"""Accounts receivable reports. Amounts are summed exactly, to the cent."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    when,
)

from tallyhouse.functions.clock import month_start
from tallyhouse.functions.money import to_cents, total
from tallyhouse.functions.parsing import read_number
from tallyhouse.operators.frames import compute_once, project, aggregate_by, union_all
from tallyhouse.operators.series import fill_gaps, running_total


def build_aging_report(
    invoices: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Return each customer's open invoice balances, bucketed by days overdue."""
    days_overdue = datediff(lit(as_of), "due_date")
    buckets = {
        "not_due": days_overdue <= 0,
        "days_1_30": days_overdue.between(1, 30),
        "days_31_60": days_overdue.between(31, 60),
        "days_61_90": days_overdue.between(61, 90),
        "days_over_90": days_overdue > 90,
        "undated": days_overdue.isNull(),
    }
    open_balances = aggregate_by(
        invoices.filter("balance > 0"),
        ["customer_id"],
        open_invoices=count("*"),
        total_open=F.sum("balance").cast("double"),
        **{
            name: total(when(condition, col("balance"))).cast("double")
            for name, condition in buckets.items()
        },
        oldest_due=F.min("due_date"),
    )
    joined = open_balances.join(customers, "customer_id", "left")
    return joined.select("customer_id", "customer_name", *open_balances.columns[1:])


def build_customer_statements(
    invoices: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Build monthly statements from each customer's first active month through the as-of month."""

    def to_postings(documents: DataFrame, amount_col: str) -> DataFrame:
        aliases = {amount_col: "total_amount"}
        return project(
            documents, "customer_id", month=month_start("txn_date"), **aliases
        ).dropna()

    active_months = aggregate_by(
        union_all([to_postings(invoices, "invoiced"), to_postings(payments, "paid")]),
        ["customer_id", "month"],
        invoiced=total("invoiced"),
        paid=total("paid"),
    )
    net_change = col("invoiced") - col("paid")
    balances = fill_gaps(
        active_months, ["customer_id"], "month", "month", as_of
    ).withColumn("closing", running_total(net_change, ["customer_id"], "month"))
    return project(
        balances,
        "customer_id",
        "month",
        opening_balance=(col("closing") - net_change).cast("double"),
        invoiced=col("invoiced").cast("double"),
        paid=col("paid").cast("double"),
        closing_balance=col("closing").cast("double"),
    )


def with_settlement(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``paid_amount``, ``payment_count`` and ``settled_on`` to invoices.

    Only invoices with a positive total are returned. An invoice is settled on the first day that
    the running total of its linked payment lines reaches the invoice total.
    """
    daily_payments = aggregate_by(
        _extract_payment_lines(payments),
        ["invoice_id", "paid_on"],
        paid=F.sum("amount"),
        payments=count_distinct("payment_id"),
    )
    cumulative_payments = (
        invoices.filter("total_amount > 0")
        .join(daily_payments, "invoice_id", "left")
        .withColumn("paid_so_far", running_total("paid", ["invoice_id"], "paid_on"))
    )
    return aggregate_by(
        cumulative_payments,
        invoices.columns,
        paid_amount=total("paid"),
        payment_count=total("payments"),
        settled_on=F.min(when(expr("paid_so_far >= total_amount"), col("paid_on"))),
    )


def build_settlement_report(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each invoice's paid amount and days to settle, ignoring its reported balance."""
    status = (
        when(isnotnull("settled_on"), "settled")
        .when(col("paid_amount") > 0, "partial")
        .otherwise("unpaid")
    )
    return project(
        with_settlement(
            invoices.select("invoice_id", "txn_date", "total_amount"), payments
        ),
        "invoice_id",
        total_amount=col("total_amount").cast("double"),
        paid_amount=col("paid_amount").cast("double"),
        payment_count="payment_count",
        settled_on="settled_on",
        days_to_settle=datediff("settled_on", "txn_date"),
        status=status,
    )


def audit_invoice_balances(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Find invoices whose reported balance differs from their total minus linked payments.

    The aging report relies on the reported balance: ``too_high`` means a customer is chased for
    money already paid, and ``too_low`` understates a debt. The other findings are ``overpaid``
    (payments exceed the total) and ``unreadable`` (the balance is null).
    """
    expected_balance = col("total_amount") - col("paid_amount")
    finding = (
        when(expected_balance < 0, "overpaid")
        .when(isnull("balance"), "unreadable")
        .when(col("balance") > expected_balance, "too_high")
        .when(col("balance") < expected_balance, "too_low")
    )
    audited_invoices = project(
        with_settlement(invoices.drop("txn_date", "due_date"), payments),
        "invoice_id",
        "customer_id",
        reported_balance=col("balance").cast("double"),
        expected_balance=expected_balance.cast("double"),
        finding=finding,
    )
    return audited_invoices.dropna(subset="finding")


def _extract_payment_lines(payments: DataFrame) -> DataFrame:
    """Return the positive lines of dated payments, each applied to its first linked invoice."""
    invoice_links = F.filter(
        "line.LinkedTxn", lambda link: link["TxnType"] == "Invoice"
    )
    lines = compute_once(
        project(payments, "payment_id", paid_on="txn_date", line=explode("lines")),
        invoice_id=get(invoice_links, 0)["TxnId"],
        amount=to_cents(read_number("line.Amount")),
    )
    return lines.filter("amount > 0 AND paid_on IS NOT NULL")
