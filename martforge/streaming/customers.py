"""A latest-known customer table kept current from the customer feed stream."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martforge.functions.ordering import asc_nulls_last_key
from martforge.operators.dedup import first_per_key
from martforge.plans.prepare import passing
from martforge.plans.retail import conform

COLUMNS = ["customerid", "firstname", "middleinitial", "lastname", "cityid", "address", "batchid"]


# Every so many micro-batches the whole table is written, the others write only the rows they bring.
MERGE_EVERY = 16


def _latest(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The rows that micro-batches (up to but without ``before``) left, one per customer."""
    try:
        versions = spark.read.parquet(table)
    except AnalysisException:
        return None
    if before is not None:
        versions = versions.where(F.col("version") < before)
    merged = versions.where("whole = 1").agg(F.max("version")).first()[0]
    rows = versions.where(F.col("version") >= F.lit(merged or 0)).select(*COLUMNS, "version")
    return first_per_key(rows, ["customerid"], [-F.col("version")]).select(*COLUMNS)


def upsert_customers_batch(raw: DataFrame, micro_batch: int, table: str) -> None:
    """Upsert one micro-batch of customer rows into the stored table.

    The table is kept as versions, one folder per micro-batch, which hold the
    rows that it brought; readers take each customer's latest.  Now and then a
    version holds the whole table, so that they needn't read what is older.
    Replaying a micro-batch after a restart rewrites the same version.
    """
    typed = conform(passing(raw, "customers"), "customers").where(F.col("customerid").isNotNull())
    rest = ["firstname", "middleinitial", "lastname", "cityid", "address"]
    # The latest batch in the micro-batch wins; within it the fixed order decides.
    newest_first = -F.datediff(F.col("batchid"), F.lit("1970-01-01"))
    rows = first_per_key(typed, ["customerid"], [newest_first, *asc_nulls_last_key(rest)]).select(*COLUMNS)
    whole = micro_batch % MERGE_EVERY == MERGE_EVERY - 1
    current = _latest(raw.sparkSession, table, micro_batch) if whole else None
    if current is not None:
        rows = current.join(rows.select("customerid"), "customerid", "left_anti").unionByName(rows)
    rows.write.mode("overwrite").parquet(f"{table}/whole={int(whole)}/version={micro_batch}")


def start_customer_upserts(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(lambda df, i: upsert_customers_batch(df, i, table)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_customers(spark: SparkSession, table: str) -> DataFrame:
    """The customer table after the latest micro-batch."""
    return _latest(spark, table)
