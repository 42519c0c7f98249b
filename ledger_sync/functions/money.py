"""Exact decimal arithmetic on monetary amounts.

Amounts use the maximum decimal precision of 38, so Spark reduces the scale of the result of ``+``, ``-`` and ``*``
to make room for a carry. These functions avoid that precision loss.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledger_sync.schemas import AMOUNT_TYPE


def total(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are none."""
    return F.zeroifnull(F.sum(amount))


def add(left: Column, right: Column) -> Column:
    """Add two amounts, returning null on overflow. The tenth decimal place is only rounded beyond 10^27."""
    exact = left.try_cast("decimal(37,10)") + right.try_cast("decimal(37,10)")
    return F.coalesce(exact, F.try_add(left, right).try_cast(AMOUNT_TYPE))


def subtract(left: Column, right: Column) -> Column:
    """Subtract ``right`` from ``left`` with the same precision as :func:`add`."""
    exact = left.try_cast("decimal(37,10)") - right.try_cast("decimal(37,10)")
    return F.coalesce(exact, F.try_subtract(left, right).try_cast(AMOUNT_TYPE))


def product_to_cents(left: Column, right: Column) -> Column:
    """Multiply and round once, half away from zero, to a ``decimal(38,2)``. Return null on overflow.

    At this precision Spark rounds a product to six decimal places, and double rounding would turn 0.0049999 into 0.01.
    Shifting the decimal point by four places first makes Spark round directly to the cent.
    """
    scaled = F.try_multiply(_shift_decimal_point(left, -4, "decimal(38,14)"), right)
    return _shift_decimal_point(scaled, 4, "decimal(38,2)")


def _shift_decimal_point(amount: Column, places: int, dtype: str) -> Column:
    return F.concat(amount.try_cast("string"), F.lit(f"e{places}")).try_cast(dtype)
