"""Parsing of raw feed text into typed values.

All parsers are built from Spark SQL expressions so they run inside
whole-stage code generation.  A value that cannot be parsed becomes NULL;
callers that must reject such rows do so through the domain checks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly eight ASCII digits: the compact yyyyMMdd form used by the sales feed.
COMPACT_DATE_PATTERN = r"^[0-9]{8}$"
# 'yyyy-MM-dd HH:mm:ss' with an optional fraction of up to nine digits.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"
# 'yyyy-MM-dd', optionally followed by a time part that is ignored.
DATE_PREFIX_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})( .*)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Text or number to decimal(precision, scale), halves rounded away from zero.

    NULL when the value is not a number or does not fit.
    """
    return _col(c).cast("string").try_cast(f"decimal({precision},{scale})")


def parse_compact_date(c: str | Column) -> Column:
    """Parse 'yyyyMMdd' text; NULL unless it is eight digits forming a real date."""
    c = _col(c)
    return F.when(c.rlike(COMPACT_DATE_PATTERN), F.try_to_date(c, "yyyyMMdd"))


def default_discount(c: str | Column) -> Column:
    """Discount text to decimal(6,2); a missing or empty discount means zero."""
    c = _col(c).cast("string")
    return F.when(c.isNull() | (c == ""), F.lit(0).cast("decimal(6,2)")).otherwise(
        to_decimal(c, 6, 2)
    )


def clean_price(c: str | Column) -> Column:
    """Price text with thousands commas to decimal(18,2); every comma is removed."""
    return to_decimal(F.replace(_col(c).cast("string"), F.lit(","), F.lit("")), 18, 2)


def parse_timestamp(c: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss[.fff]' text to a zone-less timestamp, fraction kept."""
    c = _col(c).cast("string")
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def date_part(c: str | Column) -> Column:
    """The date at the start of 'yyyy-MM-dd[ time]' text; the time part is dropped."""
    c = _col(c).cast("string")
    return F.try_to_date(F.regexp_extract(c, DATE_PREFIX_PATTERN, 1), "yyyy-MM-dd")


def parse_flag(c: str | Column) -> Column:
    """'true'/'false' in any case to a boolean; any other text is NULL."""
    low = F.lower(_col(c).cast("string"))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
