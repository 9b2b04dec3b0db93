"""Parse strings as dates, timestamps, numbers and booleans. Invalid input returns null.

Spark's casts are too permissive for the source formats: they accept ``12d`` as a number, ``2026``
as a date, and a timestamp without an offset as local time. Each parser therefore validates the
format before casting, and none depends on the session's time zone or ANSI mode.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    raise_error,
    replace,
    rlike,
    to_timestamp_ntz,
    trim,
    trunc,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, as_column

# Formats used by the source systems.
_YEAR = r"(?!0000)\d{4}"
_DATE = _YEAR + r"(?:-\d\d-|/\d\d/)\d\d"
_DATE_TIME = _YEAR + r"-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_NUMBER = r" *(?:[+-]?(?:(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|(?i:inf|infinity))|(?i:nan)) *"
_TRUE_VALUES = ("true", "t", "yes", "y", "1")
_FALSE_VALUES = ("false", "f", "no", "n", "0")

# Timestamp format for ingestion runs, always in UTC: 20260831T230026Z.
_STAMP_FORMAT = "yyyyMMdd'T'HHmmss'Z'"


def _matches_fully(text: Column, pattern: str) -> Column:
    return rlike(text, lit(rf"\A{pattern}\z"))


def read_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date formatted as ``2026-03-09`` or ``2026/03/09``."""
    text = as_column(text)
    return when(
        _matches_fully(text, _DATE), replace(text, lit("/"), lit("-")).try_cast("date")
    )


def read_instant(text: ColumnOrName) -> Column:
    """Parse an ISO datetime as a timestamp, applying its offset or defaulting to UTC."""
    text = as_column(text)
    with_offset = when(_matches_fully(text, _DATE_TIME + _OFFSET), text)
    return with_offset.when(
        _matches_fully(text, _DATE_TIME), concat(text, lit("Z"))
    ).try_cast("timestamp")


def read_clock_time(text: ColumnOrName) -> Column:
    """Parse an ISO datetime as a wall-clock ``timestamp_ntz``, ignoring any offset."""
    text = as_column(text)
    return when(
        _matches_fully(text, f"{_DATE_TIME}{_OFFSET}?"), text.try_cast("timestamp_ntz")
    )


def read_number(text: ColumnOrName) -> Column:
    """Parse a double with optional sign, exponent and surrounding spaces, or ``nan`` or ``inf``."""
    text = as_column(text)
    return when(_matches_fully(text, _NUMBER), text.try_cast("double"))


def is_finite(number: ColumnOrName) -> Column:
    """Check whether a double is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def read_flag(text: ColumnOrName) -> Column:
    """Parse a case-insensitive boolean string such as ``true``, ``no`` or ``1``."""
    text = as_column(text)
    is_true, is_false = (
        _matches_fully(text, f"(?i:{'|'.join(values)})")
        for values in (_TRUE_VALUES, _FALSE_VALUES)
    )
    return when(is_true, True).when(is_false, False)


def read_stamp(stamp: ColumnOrName) -> Column:
    """Parse a run timestamp as a ``timestamp_ntz`` in UTC.

    This is the only parser that raises on invalid input. Run timestamps determine the latest
    version of a record, so a malformed one fails the job instead of silently ranking last.
    """
    error_message = concat_ws(" ", lit("Malformed ingest stamp:"), stamp)
    return coalesce(
        to_timestamp_ntz(stamp, lit(_STAMP_FORMAT)), raise_error(error_message)
    )


def run_stamp_to_month(stamp: ColumnOrName) -> Column:
    """Return the first day of a run timestamp's month."""
    return trunc(read_stamp(stamp).cast("date"), "month")


def start_of_day_stamp(day: date) -> str:
    """Format midnight at the start of ``day`` as a run timestamp."""
    return f"{day:%Y%m%d}T000000Z"


def fold_name(text: ColumnOrName) -> Column:
    """Trim and lowercase a name for matching manually entered values."""
    return lower(trim(text))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))
