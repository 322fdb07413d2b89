"""Money arithmetic on prices held as binary floats.

Sums of binary floats depend on the order rows are added in, which a distributed aggregate does not
fix.  Totals are therefore accumulated in 64-bit integers, exact, order-free and fully inside generated
code, and turned back into pounds at the end.  One unit is a ten-thousandth of a pound, so unit prices
of fractions of a penny count too; totals reach 9e14 pounds, and Spark raises an error beyond that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS_PER_POUND = 10_000


def price_units(price: Column) -> Column:
    """Signed price in whole units."""
    return F.round(price * F.lit(UNITS_PER_POUND)).cast("long")


def value_units(price: Column, quantity: Column) -> Column:
    """Line value |price| x |quantity| in whole units."""
    return F.abs(price_units(price)) * F.abs(quantity)


def signed_value_units(price: Column, quantity: Column) -> Column:
    """Signed line value price x quantity in whole units."""
    return price_units(price) * quantity


def pounds(units: Column) -> Column:
    """Whole units back to pounds as a double."""
    return units.cast("double") / F.lit(float(UNITS_PER_POUND))


def line_value(price: Column, quantity: Column) -> Column:
    """Line value |price| x |quantity| in pounds."""
    return pounds(value_units(price, quantity))
