"""Money arithmetic for sale lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def net_line_total(quantity: str | Column, price: str | Column, discount: str | Column) -> Column:
    """quantity x (price - price x discount), exact, then rounded half away from zero to 2 places.

    With decimal(18,2) prices and decimal(6,2) discounts the product is exact in
    decimal(37,4); one cast rounds it.  A NULL input gives NULL.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    d = F.col(discount) if isinstance(discount, str) else discount
    exact = q.cast("decimal(10,0)") * (p - p * d)
    return exact.try_cast("decimal(18,2)")
