"""Date and time arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    hour,
    lit,
    minute,
    pmod,
    second,
    timestamp_micros,
    to_date,
    trunc,
    unix_date,
    unix_micros,
    weekday,
)

from tallyhouse.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

_SATURDAY = 5


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def is_weekend(day: ColumnOrName) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return weekday(day) >= _SATURDAY


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide an integer column by ``divisor``, rounding down."""
    dividend = as_column(dividend)
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_div(unix_micros(timestamp), MICROS_PER_DAY))


def truncate_to_utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(MICROS_PER_HOUR)))


def _wall_clock_minutes(timestamp_ntz: ColumnOrName) -> Column:
    epoch_days = unix_date(to_date(timestamp_ntz)).cast("bigint")
    return (epoch_days * 24 + hour(timestamp_ntz)) * 60 + minute(timestamp_ntz)


def wall_clock_seconds(timestamp_ntz: ColumnOrName) -> Column:
    """Return wall-clock seconds since 1970-01-01, truncating fractional seconds."""
    return _wall_clock_minutes(timestamp_ntz) * 60 + second(timestamp_ntz)


def count_minute_boundaries(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count minute boundaries between two wall-clock times: 10:00:59 to 10:01:01 returns 1."""
    return _wall_clock_minutes(end) - _wall_clock_minutes(start)
