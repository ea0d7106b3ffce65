"""Exact decimal arithmetic for order lines and charge allocation.

Money never passes through double. Spark multiplies and divides decimals
exactly and rounds the result half up to the declared scale, which is the
rounding the allocation rules ask for at every step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(19,4)"
LINE_TOTAL_TYPE = "decimal(38,6)"


def line_total(unit_price: Column, discount: Column, qty: Column) -> Column:
    """``unit_price * (1 - discount) * qty``, rounded half up once to six places.

    Price times quantity is exact (four places); multiplying by the discount
    factor gives the exact eight-place value, which Spark rounds to six.
    """
    gross = unit_price.cast(MONEY_TYPE) * qty.cast("decimal(5,0)")
    factor = F.lit(1).cast("decimal(1,0)") - discount.cast(MONEY_TYPE)
    return F.round(gross * factor, 6).cast(LINE_TOTAL_TYPE)


def allocate(line: Column, sub_total: Column, charge: Column) -> Column:
    """Share of a header charge for one line, in proportion to the stored subtotal.

    ratio = line / sub_total, half up to six places; ratio * charge, half up to
    six places, then half up to four. NULL when the subtotal is zero or NULL.
    Remainders are not redistributed.
    """
    ratio = F.round(F.try_divide(line.cast(LINE_TOTAL_TYPE), sub_total.cast(MONEY_TYPE)), 6)
    share = F.round(ratio.cast(LINE_TOTAL_TYPE) * charge.cast(MONEY_TYPE), 6)
    return F.round(share.cast(LINE_TOTAL_TYPE), 4).cast(MONEY_TYPE)
