"""Estimate the probability that new invoices will not be paid by their due date.

Uses an empirical Bayes beta-binomial model. Each customer's late-payment rate is drawn from a
shared beta prior, which is fitted to all customers and updated with that customer's payment
history. Estimates for customers with little or no history shrink toward the overall rate.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    when,
    zeroifnull,
)

from tallyhouse.operators.frames import project, aggregate_by
from tallyhouse.operators.joins import lookup
from tallyhouse.reports.receivables import with_settlement
from tallyhouse.storage.scratch import materialize

# Bounds on the intraclass correlation: the share of variance attributed to the customer.
_MIN_CORRELATION, _MAX_CORRELATION = 0.01, 0.9


def score_invoices(
    invoices: DataFrame, payments: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the late probability of each invoice issued and due from ``start`` through ``end``.

    The model is trained on invoices due before ``start``, whose outcome no later payment can
    change. ``was_late`` is the actual outcome and is not used in the prediction.
    """
    dated_invoices = invoices.drop("balance").dropna(subset=["txn_date", "due_date"])
    outcomes = materialize(
        project(
            with_settlement(dated_invoices, payments),
            "invoice_id",
            "customer_id",
            "txn_date",
            "due_date",
            was_late=expr("(settled_on <= due_date) IS NOT TRUE"),
        )
    )
    customer_history = aggregate_by(
        outcomes.filter(col("due_date") < start),
        ["customer_id"],
        due=count("*"),
        late=count_if("was_late"),
    )
    rate, strength = fit_prior(customer_history)

    new_invoices = outcomes.filter(
        col("txn_date").between(start, end) & col("due_date").between(start, end)
    )
    posterior_mean = (zeroifnull("late") + rate * strength) / (
        zeroifnull("due") + strength
    )
    scored = lookup(new_invoices, customer_history, ["customer_id"], "left")
    return project(
        scored, "invoice_id", "customer_id", "was_late", late_probability=posterior_mean
    )


def fit_prior(customer_history: DataFrame) -> tuple[float, float]:
    """Return the prior's mean (the overall late rate) and strength (a pseudo-count of invoices).

    Uses the method of moments: the more often two invoices of the same customer are both late,
    relative to independence, the more customers differ and the weaker the prior.
    """
    due, late = col("due"), col("late")
    has_pairs = (due > 1) & isnotnull("customer_id")
    rate, paired_rate, both_late_rate = customer_history.agg(
        (zeroifnull(F.sum(late)) + 1) / (zeroifnull(F.sum(due)) + 2),
        avg(when(has_pairs, late / due)),
        avg(when(has_pairs, late / due * (late - 1) / (due - 1))),
    ).first()
    correlation = 0.0
    if paired_rate is not None and 0 < paired_rate < 1:
        correlation = (both_late_rate - paired_rate**2) / (
            paired_rate * (1 - paired_rate)
        )
    return rate, 1 / min(max(correlation, _MIN_CORRELATION), _MAX_CORRELATION) - 1
