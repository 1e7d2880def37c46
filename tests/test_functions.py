import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martforge.functions import (
    clean_price, date_key, default_discount, net_line_total, parse_compact_date, parse_flag, parse_timestamp, date_part,
)
from martforge.plans.calendar import dim_time


def one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_compact_dates(spark):
    got = one(spark, parse_compact_date("v"), ["20240102", "20240230", "20241301", "2024-01-15", "N/A", "0", None, " 20240102"])
    assert got == [dt.date(2024, 1, 2), None, None, None, None, None, None, None]


def test_discounts(spark):
    got = one(spark, default_discount("v"), [None, "", "0.125", "0.1", "0.10", "abc", "123456"])
    assert got == [Decimal("0.00"), Decimal("0.00"), Decimal("0.13"), Decimal("0.10"), Decimal("0.10"), None, None]


def test_prices(spark):
    got = one(spark, clean_price("v"), ["1,234.50", "1234.5", "12,34", "x", None])
    assert got == [Decimal("1234.50"), Decimal("1234.50"), Decimal("1234.00"), None, None]


def test_timestamps_and_dates(spark):
    ts = one(spark, parse_timestamp("v"), ["2015-03-04 05:06:07.890", "2024-01-02 10:00:00", "2024-1-2", None])
    assert ts == [dt.datetime(2015, 3, 4, 5, 6, 7, 890000), dt.datetime(2024, 1, 2, 10), None, None]
    ds = one(spark, date_part("v"), ["1998-12-25 00:00:00.000", "1998-12-25", "junk"])
    assert ds == [dt.date(1998, 12, 25), dt.date(1998, 12, 25), None]
    assert one(spark, parse_flag("v"), ["True", "FALSE", "Unknown", None]) == [True, False, None, None]


def test_net_line_total_rounds_half_away(spark):
    df = spark.createDataFrame([(3, Decimal("10.05"), Decimal("0.10"))], "q int, p decimal(18,2), d decimal(6,2)")
    assert df.select(net_line_total("q", "p", "d")).first()[0] == Decimal("27.14")


def test_calendar(spark):
    cal = dim_time(spark)
    assert cal.count() == 36890
    row = cal.where(F.col("date") == F.lit(dt.date(2018, 5, 8))).first()
    assert (row["sk_date"], row["days"], row["month_id"], row["month_name"], row["year"]) == (6703, "May 08, 2018", 5, "May", 2018)
    keys = one(spark, date_key("v"), [dt.date(2018, 5, 8), dt.date(1999, 12, 31), dt.date(2101, 1, 1)], "v date")
    assert keys == [6703, None, None]
