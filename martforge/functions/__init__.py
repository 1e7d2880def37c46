"""Column-level functions: parsing raw feed text, ordering keys, dates and money."""

from martforge.functions.parsing import (
    clean_price,
    date_part,
    default_discount,
    parse_compact_date,
    parse_flag,
    parse_timestamp,
    to_decimal,
)
from martforge.functions.ordering import asc_nulls_last_key, desc_nulls_first_key
from martforge.functions.dates import date_key, date_of_key
from martforge.functions.money import net_line_total
from martforge.functions.compare import differs, n_changed

__all__ = [
    "asc_nulls_last_key",
    "clean_price",
    "date_key",
    "date_of_key",
    "date_part",
    "default_discount",
    "desc_nulls_first_key",
    "differs",
    "n_changed",
    "net_line_total",
    "parse_compact_date",
    "parse_flag",
    "parse_timestamp",
    "to_decimal",
]
