"""Dimensions stored as versions, from which the rows as of any batch are cut on reading.

A dimension's folder holds:

* ``versions/batch_date=B`` - the versions that batch B opened;
* ``replaced/batch_date=B`` - key and start of the versions that B replaced;
* ``merged/upto=C`` - all versions up to batch C with the batch that replaced
  each, written by :func:`merge_versions` so that readers join fewer folders.

Each version is written once, so a load writes in proportion to what its
batches change, not to the size of the dimension.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martforge.operators.scd import CLOSE_DAY_BEFORE, CLOSE_ON_BATCH, OPEN_END, end_of

INTERVAL = ["end_date", "is_current"]


@dataclass(frozen=True)
class Dimension:
    """What the store needs to know of a dimension; without ``close`` it keeps only the latest row per key."""

    name: str
    schema: str
    start: str
    close: str | None = None

    @property
    def sk(self) -> str:
        return self.name.replace("dim_", "sk_")

    @property
    def key(self) -> str:
        return self.name.replace("dim_", "") + "_id"

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def stored(self) -> StructType:
        """The columns kept for each version; the rest follow from the batch that replaced it."""
        return StructType([f for f in StructType.fromDDL(self.schema) if f.name not in INTERVAL])


DIMENSIONS = {
    d.name: d
    for d in (
        Dimension(
            "dim_product",
            "sk_product bigint, product_id bigint, product_name string, product_price decimal(18,2), "
            "category_id bigint, category_name string, modify_datetime timestamp_ntz, insert_date date",
            "insert_date",
        ),
        Dimension(
            "dim_customer",
            "sk_customer bigint, customer_id bigint, customer_first_name string, "
            "customer_middle_initial_name string, customer_last_name string, customer_address string, "
            "customer_city_id bigint, customer_city_name string, customer_zipcode string, customer_country_id bigint, "
            "customer_country_name string, customer_country_code string, start_date date, end_date date, "
            "is_current boolean",
            "start_date", CLOSE_ON_BATCH,
        ),
        Dimension(
            "dim_employee",
            "sk_employee bigint, employee_id bigint, employee_first_name string, "
            "employee_middle_initial string, employee_last_name string, employee_birth_date date, "
            "employee_gender string, employee_city_id bigint, employee_city_name string, employee_country_id bigint, "
            "employee_country_code string, employee_country_name string, employee_hire_date timestamp_ntz, "
            "start_date date, end_date date, is_current boolean",
            "start_date", CLOSE_DAY_BEFORE,
        ),
    )
}


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table under ``path``; one without rows if nothing was written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def with_interval(dim: Dimension, versions: DataFrame) -> DataFrame:
    """``versions`` with ``end_date`` and ``is_current``, from the batch that replaced each (``replaced_on``)."""
    end = F.coalesce(end_of(F.col("replaced_on"), dim.close), F.lit(OPEN_END))
    return versions.withColumn("end_date", end).withColumn("is_current", F.col("replaced_on").isNull())


def empty_partition(table: DataFrame, path: str, part: str, date: dt.date) -> None:
    """Replace one partition of the ``table`` stored under ``path`` by one without rows."""
    table.drop(part).limit(0).write.mode("overwrite").parquet(f"{path}/{part}={date}")


def empty_after(spark: SparkSession, path: str, part: str, after: dt.date, inclusive: bool = False) -> None:
    """Empty the partitions later than ``after`` (or from it on) of the table under ``path``, if there is one."""
    try:
        table = spark.read.parquet(path)
    except AnalysisException:
        return
    later = F.col(part) >= F.lit(after) if inclusive else F.col(part) > F.lit(after)
    for row in table.where(later).select(part).distinct().collect():
        empty_partition(table, path, part, row[0])


def publish(df: DataFrame, path: str, part: str, after: dt.date, order: str | None = None) -> None:
    """Write ``df`` as one partition per batch under ``path``, its files in the order of column ``order``.

    Partitions later than ``after`` are leftovers of a load that stopped
    before logging its batches, or of batches taken back; they are emptied first.
    """
    empty_after(df.sparkSession, path, part, after)
    # A file per batch, and several for a large batch.
    dealt = df.hint("rebalance", part)
    if order:
        dealt = dealt.sortWithinPartitions(part, order)
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path)


def publish_versions(dim: Dimension, rows: DataFrame, folder: str, after: dt.date) -> None:
    """Store what the batches after ``after`` changed.

    ``rows`` holds the versions in force after ``after`` and those opened
    since, with ``replaced_on``.
    """
    # Merged versions later than the batch that the load starts from are of batches taken back.
    empty_after(rows.sparkSession, f"{folder}/merged", "upto", after)
    opened = rows.where(F.col(dim.start) > F.lit(after)).select(*dim.stored.names, F.col(dim.start).alias("batch_date"))
    publish(opened, f"{folder}/versions", "batch_date", after)
    replaced = rows.where("replaced_on is not null").select(dim.sk, dim.start, F.col("replaced_on").alias("batch_date"))
    publish(replaced, f"{folder}/replaced", "batch_date", after)


def read_versions(spark: SparkSession, dim: Dimension, folder: str, batch: dt.date) -> DataFrame:
    """Every version opened up to ``batch``, with the batch up to then that replaced it (``replaced_on``)."""

    def table(name: str, fields: list, more: str) -> DataFrame:
        return read_or_empty(spark, f"{folder}/{name}", StructType([*fields, *StructType.fromDDL(more)]))

    fields = dim.stored.fields
    merged = table("merged", fields, "replaced_on date, upto date")
    upto = merged.agg(F.max("upto")).first()[0]
    since = (F.col("batch_date") <= F.lit(batch)) & (F.lit(upto is None) | (F.col("batch_date") > F.lit(upto)))
    opened = table("versions", fields, "batch_date date").where(since).select(*dim.stored.names)
    replaced = table("replaced", [], f"{dim.sk} bigint, {dim.start} date, batch_date date").where(since)
    opened = opened.withColumn("replaced_on", F.lit(None).cast("date"))
    if upto is not None:
        known = merged.where((F.col("upto") == F.lit(upto)) & (F.col(dim.start) <= F.lit(batch))).drop("upto")
        known = known.withColumn("replaced_on", F.when(F.col("replaced_on") <= F.lit(batch), F.col("replaced_on")))
        opened = known.unionByName(opened)
    return opened.join(replaced, [dim.sk, dim.start], "left").select(
        *dim.stored.names, F.coalesce("replaced_on", "batch_date").alias("replaced_on")
    )


def read_dimension(spark: SparkSession, dim: Dimension, folder: str, batch: dt.date) -> DataFrame:
    """The dimension as it stood right after ``batch``."""
    versions = read_versions(spark, dim, folder, batch)
    if dim.close is None:
        return versions.where("replaced_on is null").select(*dim.columns)
    return with_interval(dim, versions).select(*dim.columns)


def merge_versions(spark: SparkSession, dim: Dimension, folder: str, batch: dt.date) -> None:
    """Store all versions up to ``batch``, the last loaded one, together; what readers see stays the same."""
    read_versions(spark, dim, folder, batch).write.mode("overwrite").parquet(f"{folder}/merged/upto={batch}")
