"""Date and time expressions that are independent of the session time zone."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# US federal holidays for 2024.
HOLIDAYS = {
    date(2024, 1, 1): "New Year's Day",
    date(2024, 1, 15): "Martin Luther King Jr. Day",
    date(2024, 2, 19): "Presidents' Day",
    date(2024, 5, 27): "Memorial Day",
    date(2024, 6, 19): "Juneteenth",
    date(2024, 7, 4): "Independence Day",
    date(2024, 9, 2): "Labor Day",
    date(2024, 10, 14): "Columbus Day",
    date(2024, 11, 11): "Veterans Day",
    date(2024, 11, 28): "Thanksgiving Day",
    date(2024, 12, 25): "Christmas Day",
}

MONTHLY, DAILY = "yyyy-MM", "yyyy-MM-dd"

_SATURDAY = 5


def is_weekend(day: Column) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.weekday(day) >= _SATURDAY


def is_holiday(day: Column) -> Column:
    """Return whether the date is in ``HOLIDAYS``."""
    return day.isin(list(HOLIDAYS))


def holiday_name(day: Column) -> Column:
    """Return the holiday name for a date, or null if it is not a holiday."""
    holiday_map = F.create_map(
        *[F.lit(item) for holiday in HOLIDAYS.items() for item in holiday]
    )
    return F.try_element_at(holiday_map, day)


def is_in_dates(day: Column, dates: Sequence[date | None]) -> Column:
    """Return whether the date is in ``dates``, where None matches null. Never returns null."""
    is_listed = day.isNotNull() & day.isin([value for value in dates if value])
    return is_listed | day.isNull() if None in dates else is_listed


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour.

    Avoids ``date_trunc``, which converts through the session time zone and shifts timestamps
    that fall in a daylight-saving gap.
    """
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def minutes_between(start: Column, end: Column) -> Column:
    """Return the minutes between two ``timestamp_ntz`` values, rounded down.

    ``timestamp_diff`` would be off by an hour across a DST transition in the session time zone.
    """
    return F.floor((end - start).cast("bigint") / 60)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the month. This is a cheaper grouping key than a formatted string."""
    return F.trunc(day, "month")


def year_month(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(day, MONTHLY)


def partition_period(day: Column | str, period_format: str = MONTHLY) -> Column:
    """Return the partition value for a date or timestamp, or ``undated`` if it is null."""
    return F.coalesce(F.date_format(F.to_date(day), period_format), F.lit("undated"))
