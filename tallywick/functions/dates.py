"""Date and time helpers that are independent of the session time zone. Dates are UTC unless a zone is given."""

from __future__ import annotations

import calendar
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MIN_TIMESTAMP = datetime(1, 1, 2, tzinfo=UTC)
MAX_TIMESTAMP = datetime(8000, 1, 1, tzinfo=UTC)
ONE_DAY = timedelta(days=1)
UTC_ZONE = "UTC"


def start_of_day(day: date, zone: str = UTC_ZONE) -> datetime:
    """Return the start of ``day`` in ``zone`` as a UTC datetime."""
    return datetime.combine(day, time.min, ZoneInfo(zone)).astimezone(UTC)


def to_micros(instant: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    aware = instant if instant.tzinfo else instant.replace(tzinfo=UTC)
    return (aware - EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def day_of(instant: datetime, zone: str = UTC_ZONE) -> date:
    """Return the local date of ``instant`` in ``zone``."""
    return from_micros(to_micros(instant)).astimezone(ZoneInfo(zone)).date()


def add_months(day: date, months: int) -> date:
    """Shift a date forward or back by ``months``, clamping to the last day of a shorter month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def first_retained_day(as_of: date, months: int) -> date:
    """Return the start of the retention window: the earliest date that falls after ``as_of`` when ``months`` are added."""
    day = add_months(as_of, -months)
    while add_months(day, months) <= as_of:
        day += ONE_DAY
    return day


def to_month_key(day: date) -> int:
    """Return the month partition key for a date, such as 202506."""
    return day.year * 100 + day.month


def date_literal(day: date) -> str:
    """Format a date as a SQL literal."""
    return f"DATE'{day.isoformat()}'"


def timestamp_literal(instant: datetime) -> str:
    """Format a datetime as a constant SQL timestamp expression."""
    return f"timestamp_micros({to_micros(instant)})"


def utc_day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp expression."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def local_date_sql(timestamp: str, zone: str) -> str:
    """Return SQL for the local date of a timestamp expression in ``zone``. DST transition days have 23 or 25 hours."""
    return utc_day(
        timestamp
        if zone == UTC_ZONE
        else f"from_utc_timestamp({timestamp}, '{ZoneInfo(zone).key}')"
    )


def start_of_day_sql(day: str, zone: str) -> str:
    """Return SQL for the start-of-day timestamp of a date expression in ``zone``."""
    return f"to_utc_timestamp(timestamp_seconds(unix_date({day}) * 86400L), '{ZoneInfo(zone).key}')"


def month_key_sql(day: str) -> str:
    """Return SQL for the month partition key of a date expression, such as 202506."""
    return f"(year({day}) * 100 + month({day}))"


def month_index_sql(day: str) -> str:
    """Return SQL for a sequential index that increases by one each calendar month."""
    return f"(year({day}) * 12 + month({day}))"


def truncate_to_seconds(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to whole seconds."""
    return f"timestamp_seconds(unix_seconds({timestamp}))"


def floor_div(dividend: str, divisor: int | str) -> str:
    """Return SQL for exact integer floor division. The divisor must be positive."""
    return f"((({dividend}) - pmod({dividend}, {divisor})) div ({divisor}))"


def epoch_millis(day: str) -> str:
    """Return SQL for UTC midnight of a date expression in epoch milliseconds, or 0 if the date is null."""
    return f"coalesce(unix_date({day}) * 86400000L, 0)"
