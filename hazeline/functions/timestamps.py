"""Timestamp parsing and calendar arithmetic in UTC.

All values are derived from epoch offsets, so results are independent of the session and system time zones.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The morning and evening rush hours.
PEAK_HOURS = (7, 8, 9, 17, 18, 19)

_TIMESTAMP_PATTERN = r"^ *(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?Z? *\z"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def parse_timestamp(column: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC, returning null for other formats and invalid timestamps.

    Accepts a ``T`` separator, fractional seconds and a ``Z`` suffix. Leading and trailing spaces are ignored.
    """
    utc_string = f"if(contains({column}, 'Z'), {column}, rtrim({column}) || 'Z')"
    return F.expr(
        f"if({column} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({utc_string} AS TIMESTAMP_LTZ), NULL)"
    )


def from_utc_wall_clock(ts_ntz: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to an instant, interpreting it as UTC."""
    return F.expr(
        f"timestamp_seconds(CAST({ts_ntz} - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(18, 6)))"
    )


def period_number(ts: str, period: timedelta) -> Column:
    """Return the number of whole periods between the epoch and ``ts``; negative before 1970."""
    return F.expr(_period_number_sql(ts, period))


def period_start(ts: str, period: timedelta) -> Column:
    """Truncate ``ts`` to the start of its period, such as the hour."""
    return period_start_from_number(_period_number_sql(ts, period), period)


def period_start_from_number(number: str, period: timedelta) -> Column:
    """Return the start of the period with the given :func:`period_number`."""
    return F.expr(f"timestamp_micros(({number}) * {to_micros(period)}L)")


def shift_timestamp(ts: str, duration: timedelta) -> Column:
    """Add an exact duration to ``ts``."""
    return F.expr(f"timestamp_micros(unix_micros({ts}) + {to_micros(duration)}L)")


def micros_between(start: str, end: str) -> Column:
    """Return the exact time from ``start`` to ``end`` in microseconds."""
    return F.expr(f"unix_micros({end}) - unix_micros({start})")


def seconds_between(start: str, end: str) -> Column:
    """Return the time from ``start`` to ``end`` in fractional seconds."""
    return micros_between(start, end) / 1e6


def utc_date(ts: str) -> Column:
    """Return the UTC calendar date."""
    return F.expr(_date_sql(ts))


def hour_of_day(ts: str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return F.expr(_hour_sql(ts))


def calendar_features(
    ts: str, peak_hours: Sequence[int] = PEAK_HOURS
) -> dict[str, Column]:
    """Return the hour, day of week (Monday is 1), month and a 0/1 peak-hour flag, keyed by column name."""
    return {
        "hour": hour_of_day(ts),
        "day_of_week": F.expr(f"weekday({_date_sql(ts)}) + 1"),
        "month": F.month(utc_date(ts)),
        "is_peak_hour": hour_of_day(ts).isin(list(peak_hours)).cast("int"),
    }


def _period_number_sql(ts: str, period: timedelta) -> str:
    return f"((unix_micros({ts}) - pmod(unix_micros({ts}), {to_micros(period)}L)) DIV {to_micros(period)}L)"


def _date_sql(ts: str) -> str:
    return f"date_from_unix_date(int({_period_number_sql(ts, DAY)}))"


def _hour_sql(ts: str) -> str:
    return f"int(pmod(unix_micros({ts}), {to_micros(DAY)}L) DIV {to_micros(HOUR)}L)"
