"""Exact money arithmetic on decimals.

Spark's ``round`` on DECIMAL rounds half up on the exact value, which is the shop's rule; money is
never turned into floating point.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

TAX_RATE = Decimal("0.0875")  # sales tax on the net amount (subtotal less discount)
FREE_SHIPPING_FROM = Decimal("75.00")  # net amount from which standard shipping is free
SHIP_STANDARD = Decimal("5.99")
SHIP_EXPRESS = Decimal("14.99")
SHIP_OVERNIGHT = Decimal("29.99")


def dec(value: str | Decimal, precision: int = 10, scale: int = 2) -> Column:
    return F.lit(Decimal(str(value))).cast(DecimalType(precision, scale))


def half_up(col: Column, scale: int, precision: int = 20) -> Column:
    """Round a decimal half up to ``scale`` digits and fix its type."""
    return F.round(col, scale).cast(DecimalType(precision, scale))


def mean_half_up(total: Column, count: Column, scale: int = 2, precision: int = 14) -> Column:
    """Exact mean ``total / count`` rounded half up; null when count is 0.

    Dividing a DECIMAL(20,2) sum by a count keeps about 20 fraction digits, far more than any
    count can bring near a rounding boundary, so the rounded result is exact.
    """
    return half_up(F.try_divide(total.cast(DecimalType(20, 2)), count.cast(DecimalType(20, 0))), scale, precision)


def percent_half_up(part: Column, whole: Column, scale: int = 1, precision: int = 6) -> Column:
    """``100 * part / whole`` rounded half up; null when whole is 0."""
    return half_up(F.try_divide(part.cast(DecimalType(24, 2)) * F.lit(100), whole.cast(DecimalType(24, 2))),
                   scale, precision)


def tax_on(net: Column) -> Column:
    """Sales tax on a net amount, rounded half up to cents."""
    return half_up(net * F.lit(TAX_RATE), 2)
