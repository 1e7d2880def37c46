"""Batch discovery in a landing folder listing.

The listing is a table of file paths (for example ``binaryFile`` with
``recursiveFileLookup`` selecting only ``path``, or a stored inventory).
Batches are first-level folders named ``yyyyMMdd``; a feed file sits at any
depth below its folder and is named ``<folder>.<feed>...csv``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions.parsing import parse_compact_date
from martforge.plans.retail import FEEDS


class NoPendingFolder(RuntimeError):
    """No batch folder is newer than the watermark."""


def batch_manifest(listing: DataFrame, root: str) -> DataFrame:
    """Feed files of every dated batch folder: path, batch_date, feed.

    A batch folder is a first-level folder under ``root`` whose name is a
    valid yyyyMMdd date; a file belongs to it when its name starts with the
    folder name and ends with '.csv' (case-sensitive).
    """
    prefix = root.rstrip("/") + "/"
    rel = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    folder = F.substring_index(rel, "/", 1)
    name = F.substring_index(F.col("path"), "/", -1)
    batch = parse_compact_date(folder)
    return (
        listing.select("path")
        .where(F.col("path").startswith(prefix))
        .withColumn("_folder", folder)
        .withColumn("_name", name)
        .withColumn("batch_date", batch)
        .where(
            F.col("batch_date").isNotNull()
            & F.col("path").startswith(F.concat(F.lit(prefix), F.col("_folder"), F.lit("/")))
            & F.col("_name").startswith(F.col("_folder"))
            & F.col("_name").endswith(".csv")
        )
        .select("path", "batch_date", F.split_part(F.col("_name"), F.lit("."), F.lit(2)).alias("feed"))
    )


def feed_table(spark: SparkSession) -> DataFrame:
    """The feed mapping as a table: feed, table_name, delimiter (a fixed handful of rows)."""
    rows = [(feed, table, sep) for feed, (table, sep) in FEEDS.items()]
    return spark.createDataFrame(rows, "feed string, table_name string, delimiter string")


def feed_routing(manifest: DataFrame) -> DataFrame:
    """Manifest files of known feeds with their staging table and delimiter.

    The mapping has one row per known feed, so it is broadcast.
    """
    feeds = feed_table(manifest.sparkSession)
    return manifest.join(F.broadcast(feeds), "feed", "inner").select(
        "path", "batch_date", "feed", "table_name", "delimiter"
    )


def next_batch(manifest: DataFrame, after: dt.date) -> dt.date:
    """The earliest batch folder strictly after ``after``; fails when there is none.

    Folders delivered late but dated at or before ``after`` are never chosen.
    """
    top = manifest.where(F.col("batch_date") > F.lit(after)).agg(F.min("batch_date")).first()[0]
    if top is None:
        raise NoPendingFolder(f"no batch folder after {after}")
    return top


def staging_refresh(routed: DataFrame, tables: list[str]) -> DataFrame:
    """Which batch each staging table holds right after each batch is staged.

    Staging a batch replaces exactly the tables it touches.  One row per
    (batch_date, table_name): held_batch is the latest batch at or before it
    that touched the table (NULL if none).  Rows are generated per batch date
    with ``explode`` over the fixed table list, and the carry-forward window is
    partitioned by table, holding one row per batch date.
    """
    touched = routed.select("batch_date", "table_name").distinct().withColumn("_touched", F.col("batch_date"))
    grid = (
        routed.select("batch_date").distinct()
        .withColumn("table_name", F.explode(F.array(*[F.lit(t) for t in tables])))
    )
    carried = Window.partitionBy("table_name").orderBy("batch_date").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(touched, ["batch_date", "table_name"], "left").select(
        "batch_date", "table_name", F.last("_touched", ignorenulls=True).over(carried).alias("held_batch")
    )


def landing_listing(spark: SparkSession, root: str) -> DataFrame:
    """List every file below ``root`` (any depth) as path, size, modified.

    Uses the binary-file source without reading contents: only the file
    metadata columns are selected, so the scan prunes the content column.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(
        "path", F.col("length").alias("size"), F.col("modificationTime").cast("timestamp_ntz").alias("modified")
    )


def check_delivery(manifest: DataFrame, notes: DataFrame) -> DataFrame:
    """Files that arrived per batch folder and feed, beside the number the sender announced.

    Of several notes for one batch and feed the largest number counts.
    """
    arrived = manifest.groupBy("batch_date", "feed").agg(F.count("*").alias("arrived"))
    announced = notes.groupBy("batch_date", "feed").agg(F.max("files").alias("announced"))
    both = announced.join(arrived, ["batch_date", "feed"], "full_outer").withColumn(
        "arrived", F.coalesce("arrived", F.lit(0).cast("bigint"))
    )
    status = (
        F.when(F.col("announced").isNull(), "unannounced").when(F.col("arrived") == F.col("announced"), "complete")
        .when(F.col("arrived") == 0, "missing").when(F.col("arrived") < F.col("announced"), "partial").otherwise("extra")
    )
    return both.select("batch_date", "feed", "announced", "arrived", status.alias("status"))
