"""Per-line money measures, kept in exact decimal arithmetic.

A null operand makes a measure null; aggregates then skip it. The discount
is a percent (20.00 means 20 %), so it is scaled by the decimal literal 0.01
rather than divided by 100, which keeps the result a decimal.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def one() -> Column:
    """The decimal literal 1."""
    return F.lit(Decimal("1"))


def hundredth() -> Column:
    """The decimal literal 0.01; a Python float here would turn results into doubles."""
    return F.lit(Decimal("0.01"))


def col(c: str | Column) -> Column:
    """A column given by name or as a column."""
    return F.col(c) if isinstance(c, str) else c


def discount_factor(discount: str | Column = "discount_perc") -> Column:
    """1 - discount / 100."""
    return one() - col(discount) * hundredth()


def gross(quantity: str | Column = "quantity", price: str | Column = "unit_price") -> Column:
    """quantity * unit price."""
    return col(quantity) * col(price)


def net_unit(price: str | Column = "unit_price", discount: str | Column = "discount_perc") -> Column:
    """Unit price after discount."""
    return col(price) * discount_factor(discount)


def net(quantity: str | Column = "quantity", price: str | Column = "unit_price",
        discount: str | Column = "discount_perc") -> Column:
    """quantity * unit price * (1 - discount / 100)."""
    return gross(quantity, price) * discount_factor(discount)


def shipping(quantity: str | Column = "quantity", cost: str | Column = "unit_shipping_cost") -> Column:
    """quantity * unit shipping cost."""
    return col(quantity) * col(cost)


def profit(quantity: str | Column = "quantity", price: str | Column = "unit_price",
           discount: str | Column = "discount_perc",
           making: str | Column = "unit_manufacturing_cost",
           ship: str | Column = "unit_shipping_cost") -> Column:
    """net - quantity * manufacturing cost - shipping."""
    return net(quantity, price, discount) - col(quantity) * col(making) - shipping(quantity, ship)


def exact_sum(c: Column, scale: int) -> Column:
    """Sum as decimal(38, scale), the width reports publish."""
    return F.sum(c).cast(f"decimal(38,{scale})")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null when either is null or the divisor is 0."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def percent_of(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double; null when whole is 0 or null."""
    return F.when(whole != 0, F.lit(100.0) * part.cast("double") / whole.cast("double"))


def floor_div(a: Column, b: Column) -> Column:
    """Exact integer division of a non-negative integral column by a positive one."""
    a = a.cast("decimal(38,0)")
    b = b.cast("decimal(38,0)")
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def rounded_percent(part: Column, whole: Column, precision: int = 5) -> Column:
    """100 * part / whole rounded half away from zero to 2 places, exactly.

    Both counts are non-negative integers, so the share in hundredths of a
    percent is ``(20000 * part + whole) div (2 * whole)``: integer arithmetic
    with no intermediate rounding. Null when whole is 0.
    """
    part_d = part.cast("decimal(38,0)")
    whole_d = whole.cast("decimal(38,0)")
    hundredths = floor_div(F.lit(20000) * part_d + whole_d, F.lit(2) * whole_d)
    return F.when(whole != 0, (hundredths * hundredth()).cast(f"decimal({precision},2)"))
