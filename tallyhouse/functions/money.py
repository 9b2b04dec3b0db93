"""Exact money arithmetic.

Budget amounts are integer milliunits and ledger amounts have cent precision. Both are summed as
decimals and cast to double last, so totals neither overflow nor depend on partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    rint,
    try_divide,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.functions.parsing import is_finite

MILLIUNITS_PER_UNIT = 1000
WIDE_INTEGER_TYPE = "decimal(38,0)"


def to_wide_integer(value: ColumnOrName) -> Column:
    """Cast an integer to a decimal wide enough for any sum or difference of 64-bit values."""
    return as_column(value).cast(WIDE_INTEGER_TYPE)


def total(value: ColumnOrName) -> Column:
    """Sum a column, treating nulls and empty groups as 0."""
    return coalesce(F.sum(value), lit(0))


def exact_sum(value: ColumnOrName) -> Column:
    """Compute the :func:`total` of an integer column without overflow."""
    return total(to_wide_integer(value))


def to_units(milliunits: ColumnOrName) -> Column:
    """Convert milliunits to currency units as an unrounded double."""
    return try_divide(milliunits, lit(float(MILLIUNITS_PER_UNIT)))


def to_milliunits(units: ColumnOrName) -> Column:
    """Convert currency units to milliunits. Inverts :func:`to_units` exactly up to 15 digits."""
    return to_wide_integer(rint(as_column(units) * MILLIUNITS_PER_UNIT))


def to_cents(number: ColumnOrName) -> Column:
    """Cast a double to a decimal rounded to cents, returning null if it is not finite.

    Amounts of more than 36 digits cannot be summed exactly and fail the job.
    """
    number = as_column(number)
    overflow_error = raise_error(
        concat(lit("Amount too large: "), number.cast("string"))
    )
    return coalesce(
        number.try_cast("decimal(38,2)"), when(is_finite(number), overflow_error)
    )


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if ``denominator`` is 0.

    Decimal division would keep only six decimal places.
    """
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
