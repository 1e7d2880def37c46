"""Staging tables: typed copies of the feeds of the batch being loaded.

Staging replaces exactly the tables whose feed the batch carries; the other
tables keep the rows of the last batch that touched them, which is what the
dimension loads of that batch then see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import parsing as P
from martforge.plans.retail import TYPING, Sources, as_staged, conform

# Staging types of the sales table as appended from parsed records.
SALES_STAGING_TYPES = {
    "salesid": "bigint", "salespersonid": "bigint", "customerid": "bigint", "productid": "bigint",
    "quantity": "int", "discount": "decimal(6,2)", "totalprice": "decimal(18,2)", "salesdate": "date",
    "transactionnumber": "string",
}


# Sub-folder for the rows as the files hold them, from which the mart is loaded.
RAW = "raw"


class UnknownColumn(ValueError):
    """A parsed file has a column that its staging table lacks."""


def typed_sales_records(records: DataFrame) -> DataFrame:
    """Parsed sales records (``fields`` map plus ``batchid``) as typed staging rows, bound by name."""
    f = F.col("fields")
    return records.select(
        F.col("fields")["salesid"].try_cast("bigint").alias("salesid"),
        f["salespersonid"].try_cast("bigint").alias("salespersonid"),
        f["customerid"].try_cast("bigint").alias("customerid"),
        f["productid"].try_cast("bigint").alias("productid"),
        f["quantity"].try_cast("int").alias("quantity"),
        P.default_discount(f["discount"]).alias("discount"),
        P.clean_price(f["totalprice"]).alias("totalprice"),
        P.parse_compact_date(f["salesdate"]).alias("salesdate"),
        f["transactionnumber"].alias("transactionnumber"),
        F.col("batchid"),
    )


def staging_append(records: DataFrame, table_path: str) -> DataFrame:
    """Append parsed sales records to the typed staging table at ``table_path``.

    Fails when a record carries a column the table lacks.  The check reads
    only the distinct column names, a handful of values.
    """
    names = records.select(F.explode(F.map_keys("fields")).alias("k")).distinct().collect()
    unknown = sorted({r["k"] for r in names} - set(SALES_STAGING_TYPES))
    if unknown:
        raise UnknownColumn(f"columns without a staging column: {unknown}")
    typed_sales_records(records).write.mode("append").parquet(table_path)
    return records.sparkSession.read.parquet(table_path)


def stage_tables(
    spark: SparkSession,
    feed_rows: dict[str, DataFrame],
    touched: dict[str, dt.date],
    staging_root: str,
) -> None:
    """Replace the staging tables in ``touched`` (table -> batch) with that batch's
    typed feed rows; other tables are left as they are."""
    for table, batch in touched.items():
        rows = conform(feed_rows[table].where(F.col("batchid") == F.lit(batch)), table)
        rows.write.mode("overwrite").parquet(f"{staging_root}/{table}")


def staging_summary(spark: SparkSession, staging_root: str, tables: list[str]) -> DataFrame:
    """Per staging table: the batch its rows carry (NULL if never staged) and its row count."""
    frames = []
    for table in tables:
        try:
            df = spark.read.parquet(f"{staging_root}/{table}")
            frames.append(df.agg(F.lit(table).alias("table_name"), F.max("batchid").alias("batchid"),
                                 F.count(F.lit(1)).alias("rows")))
        except AnalysisException:
            frames.append(spark.createDataFrame([(table, None, 0)], "table_name string, batchid date, rows bigint"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


STAGING_TABLES = list(TYPING)


def stage_files(spark: SparkSession, routed: DataFrame, batch: dt.date, staging_root: str) -> list[str]:
    """Stage one batch straight from its feed files.

    ``routed`` is the output of feed routing.  For every staging table the
    batch touches, its files are read with the feed's delimiter and layout
    (a file whose header differs fails the read), stamped with the batch
    date, typed, and written over the table; other tables keep their rows.
    Only the file paths of the batch reach the driver.
    """
    from martforge.plans.retail import FEEDS, LAYOUTS
    from martforge.sources.delimited import read_feed_files

    files = routed.where(F.col("batch_date") == F.lit(batch)).select("path", "feed").collect()
    by_feed: dict[str, list[str]] = {}
    for r in files:
        by_feed.setdefault(r["feed"], []).append(r["path"])
    staged = []
    for feed, paths in sorted(by_feed.items()):
        table, sep = FEEDS[feed]
        rows = read_feed_files(spark, sorted(paths), sep, LAYOUTS[feed]).withColumn("batchid", F.lit(batch))
        as_staged(rows, table).write.mode("overwrite").parquet(f"{staging_root}/{RAW}/{table}")
        conform(rows, table).write.mode("overwrite").parquet(f"{staging_root}/{table}")
        staged.append(table)
    return staged


def read_staging(spark: SparkSession, staging_root: str) -> Sources:
    """The staging area as loader input: the staged files' rows as raw text.

    The loader applies the domain rules to raw text and types the rows that
    pass, so it must not see rows typed before.  A table never staged reads as
    an empty one.  Tables keep the rows of the last batch that touched them,
    so a batch without a cities file finds no cities of its own date and its
    customers get no geography.
    """
    frames = {}
    for table, columns in TYPING.items():
        try:
            frames[table] = spark.read.parquet(f"{staging_root}/{RAW}/{table}")
        except AnalysisException:
            text = ", ".join(f"{c} string" for c in columns)
            frames[table] = as_staged(spark.createDataFrame([], f"{text}, batchid date"), table)
    return Sources(**frames)


def sources_from_records(records: DataFrame, feeds: dict[str, tuple[str, str]]) -> Sources:
    """Parsed records (``member_path``, ``fields`` and ``batchid``) of any batches as loader input.

    Fields are bound by header name; one that a file lacks is NULL.
    """
    feed = F.split_part(F.substring_index("member_path", "/", -1), F.lit("."), F.lit(2))

    def rows(table: str) -> DataFrame:
        mine = records.where(feed.isin([f for f, (t, _) in feeds.items() if t == table]))
        return as_staged(mine.select(*[F.col("fields")[c].alias(c) for c in TYPING[table]], "batchid"), table)

    return Sources(**{table: rows(table) for table in TYPING})
