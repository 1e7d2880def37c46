"""Watching the landing folder: decide for each newly arrived batch folder whether to load it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martforge.sources.landing import batch_manifest


def _decided(spark: SparkSession, log: str, micro_batch: int) -> DataFrame | None:
    try:
        out = spark.read.parquet(log)
    except AnalysisException:
        return None
    return out.where(F.col("micro_batch") < micro_batch)


def arrivals_batch(
    listing: DataFrame,
    micro_batch: int,
    log: str,
    root: str,
    load: Callable[[dt.date], None] | None = None,
) -> None:
    """Decide the folders that first appear in this micro-batch of listing rows.

    A folder arrives with its earliest manifest file.  New folders are taken
    in arrival order; one is loaded when its date is later than every folder
    decided before it (so later than every loaded batch), otherwise skipped
    for good.  Decisions go to the log partition of this micro-batch; ``load``
    is called for each folder to load.
    """
    spark = listing.sparkSession
    manifest = batch_manifest(listing.select("path", "modified"), root).join(
        listing.select("path", "modified"), "path"
    )
    folders = manifest.groupBy("batch_date").agg(F.min("modified").cast("timestamp_ntz").alias("arrived"))
    earlier = _decided(spark, log, micro_batch)
    top = None
    if earlier is not None:
        folders = folders.join(earlier.select("batch_date"), "batch_date", "left_anti")
        top = earlier.agg(F.max("batch_date")).first()[0]
    order = Window.orderBy("arrived", "batch_date").rowsBetween(Window.unboundedPreceding, -1)
    before = F.max("batch_date").over(order)
    if top is not None:
        before = F.greatest(before, F.lit(top))
    decided = folders.withColumn("loaded", before.isNull() | (F.col("batch_date") > before))
    decided.write.mode("overwrite").parquet(f"{log}/micro_batch={micro_batch}")
    if load is not None:
        written = spark.read.parquet(f"{log}/micro_batch={micro_batch}")
        for row in written.where("loaded").orderBy("arrived", "batch_date").collect():
            load(row["batch_date"])


def start_batch_arrivals(
    stream: DataFrame, log: str, checkpoint: str, root: str,
    load: Callable[[dt.date], None] | None = None, available_now: bool = True,
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(
        lambda df, i: arrivals_batch(df, i, log, root, load)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_arrivals(spark: SparkSession, log: str) -> DataFrame:
    """Every decided folder: batch_date, arrived, loaded."""
    return spark.read.parquet(log).select("batch_date", "arrived", "loaded")
