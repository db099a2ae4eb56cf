"""Exact decimal arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, try_divide, when

from tillhouse.schemas import MONEY, MONEY_TOTAL


def to_money(amount: str) -> Column:
    """Round an amount to cents, returning null if it is non-finite or overflows.

    Doubles are rounded half away from zero from their decimal representation: 1.005 becomes 1.01.
    """
    return F.col(amount).try_cast(MONEY)


def total(amount: Column | str) -> Column:
    """Sum amounts, keeping the same decimal type across repeated aggregations."""
    return F.sum(amount).cast(MONEY_TOTAL)


def amount_or_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def divide_money(amount: str, count: str) -> Column:
    """Return ``amount / count`` rounded half away from zero to cents; null if the count is zero.

    Uses integer division on cents, because decimal division would first reduce the quotient's
    scale and could introduce a double-rounding error.
    """
    divisor = nullif(F.col(count), lit(0)).cast("decimal(20,0)")
    numerator = F.abs(amount) * 200 + divisor
    cents = (numerator - numerator % (divisor * 2)) / (divisor * 2)
    return (when(F.col(amount) < 0, -cents).otherwise(cents) / 100).cast(MONEY_TOTAL)


def ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Return ``dividend / divisor`` as a double, or null if the divisor is zero."""
    dividend, divisor = (
        F.col(col) if isinstance(col, str) else col for col in (dividend, divisor)
    )
    return try_divide(dividend.cast("double"), divisor.cast("double"))
