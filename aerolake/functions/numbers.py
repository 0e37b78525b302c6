"""Numeric expressions with exact tie rounding and safe handling of nulls, NaN and zero divisors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any bigint. Dividing two such values keeps 19 decimal places, enough to
# distinguish an exact rounding tie from a near tie for any realistic row count.
_INTEGER_DECIMAL_TYPE = "decimal(19,0)"


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return F.when(~F.isnan(value), value)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def sum_or_zero(value: Column | str) -> Column:
    """Return a group's sum, or 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 on division by zero or null input."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def share_pct(condition: Column) -> Column:
    """Return the unrounded percentage of a group's rows that match the condition."""
    return F.try_divide(100 * F.count_if(condition), F.count("*"))


def rounded_ratio(
    numerator: Column, denominator: Column, scale: int = 2, *, half_even: bool = False
) -> Column:
    """Divide two integers with exact decimal rounding, returning null on division by zero.

    Ties round away from zero, or to the nearest even digit if ``half_even`` is set.
    """
    quotient = F.try_divide(
        numerator.cast(_INTEGER_DECIMAL_TYPE), denominator.cast(_INTEGER_DECIMAL_TYPE)
    )
    return (F.bround if half_even else F.round)(quotient, scale).cast("double")


def rounded_pct(
    part: Column, total: Column, scale: int = 2, *, half_even: bool = False
) -> Column:
    """Return ``part`` as a percentage of ``total``, with exact rounding."""
    return rounded_ratio(100 * part, total, scale, half_even=half_even)


def rounded_share_pct(
    condition: Column, scale: int = 2, *, half_even: bool = False
) -> Column:
    """Return the percentage of a group's rows that match the condition, with exact rounding."""
    return rounded_pct(F.count_if(condition), F.count("*"), scale, half_even=half_even)


def rounded_mean(
    value: Column | str, scale: int = 2, *, half_even: bool = False
) -> Column:
    """Return the mean of a group's non-null integers, with exact rounding."""
    return rounded_ratio(F.sum(value), F.count(value), scale, half_even=half_even)
