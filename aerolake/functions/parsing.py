"""Strict string parsers. Malformed values become null and no rows are dropped.

Spark's casts are lenient: they accept padding, missing fields and time zone suffixes. Each parser
therefore validates the format with a regex and relies on the cast only for range checks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN} \d\d:[0-5]\d:[0-5]\d"


def _match_or_null(column: str, pattern: str) -> Column:
    return F.when(F.col(column).rlike(rf"\A{pattern}\z"), F.col(column))


def parse_time(column: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a ``timestamp_ntz``."""
    return _match_or_null(column, _TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def parse_hour(column: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` to the start of its hour, faster than parsing it in full."""
    return (
        _match_or_null(column, _TIMESTAMP_PATTERN)
        .substr(1, len("yyyy-MM-dd HH"))
        .try_cast("timestamp_ntz")
    )


def hour_text(column: str) -> Column:
    """Extract the unvalidated ``yyyy-MM-dd HH`` prefix if the remainder is a valid ``:mm:ss``."""
    prefix_length = len("yyyy-MM-dd HH")
    suffix = F.substr(column, F.lit(prefix_length + 1))
    return F.when(
        suffix.rlike(r"\A:[0-5]\d:[0-5]\d\z"), F.col(column).substr(1, prefix_length)
    )


def parse_date(column: str) -> Column:
    """Parse ``yyyy-MM-dd`` as a date."""
    return _match_or_null(column, _DATE_PATTERN).try_cast("date")


def parse_int(column: str) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    return _match_or_null(column, r"[+-]?\d+").try_cast("int")
