"""Calendar keys.

The calendar dimension numbers days from its first date, starting at 1, so a
date's key is arithmetic on the date.  Facts compute it directly instead of
joining the calendar, which removes a join from the fact load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar range of the mart: every day from 2000-01-01 to 2100-12-31.
CALENDAR_START = dt.date(2000, 1, 1)
CALENDAR_END = dt.date(2100, 12, 31)


def date_key(
    c: str | Column, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> Column:
    """Calendar key of a date: days since ``start`` plus one; NULL outside the calendar."""
    d = F.col(c) if isinstance(c, str) else c
    inside = (d >= F.lit(start)) & (d <= F.lit(end))
    return F.when(inside, F.datediff(d, F.lit(start)) + 1).cast("int")


def date_of_key(c: str | Column, start: dt.date = CALENDAR_START) -> Column:
    """Inverse of :func:`date_key`."""
    k = F.col(c) if isinstance(c, str) else c
    return F.date_add(F.lit(start), k - 1)
