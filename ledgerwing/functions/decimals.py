"""Exact decimal sums, means and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(38, 2)
PERCENT = DecimalType(5, 2)

# Spark preserves at least six decimal places when it reduces the scale of a decimal result.
_WIDE_DECIMAL = DecimalType(38, 6)


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts; null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def money_or_zero(amount: Column) -> Column:
    """Cast an amount to ``MONEY_TOTAL``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def rounded_ratio(
    numerator: Column, denominator: Column, result_type: DecimalType
) -> Column:
    """Divide and round half away from zero to ``result_type``; null if the denominator is 0.

    Decimal division already rounds, and double rounding can be off by one in the last place.
    The quotient is therefore truncated one digit beyond the target scale and rounded only once.
    """
    if result_type.scale >= _WIDE_DECIMAL.scale:
        raise ValueError(
            f"at most {_WIDE_DECIMAL.scale - 1} places can be rounded exactly"
        )
    scale_factor = 10 ** (result_type.scale + 1)
    scaled = numerator.cast(_WIDE_DECIMAL) * scale_factor
    truncated = F.try_divide(scaled - F.try_mod(scaled, denominator), denominator)
    return (truncated / scale_factor).cast(result_type)


def rounded_mean(value: Column | str, result_type: DecimalType) -> Column:
    """Return the exact mean of non-null values, rounded half away from zero to ``result_type``."""
    return rounded_ratio(F.sum(value), F.count(value), result_type)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimal places; null if total is 0."""
    return rounded_ratio(part * 100, total, PERCENT)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double; null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
