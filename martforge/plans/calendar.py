"""The calendar dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.dates import CALENDAR_END, CALENDAR_START


def dim_time(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``: sk_date (1 for ``start``), date, a
    label such as 'May 08, 2018', month number, month name and year.

    Generated with ``range`` so the days are spread over tasks rather than
    exploded from one row.
    """
    n = (end - start).days + 1
    days = spark.range(0, n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"), F.col("id"))
    return days.select(
        (F.col("id") + 1).cast("int").alias("sk_date"),
        F.col("date"),
        F.date_format("date", "MMMM dd, yyyy").alias("days"),
        F.month("date").alias("month_id"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.year("date").alias("year"),
    )
