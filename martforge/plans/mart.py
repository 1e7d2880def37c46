"""The star mart as a set of DataFrames, and its set-based rebuild."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException

from martforge.plans import facts, history
from martforge.plans.retail import Sources
from martforge.session import work_dir


@dataclass
class Mart:
    """Dimensions and facts of the star schema."""

    dim_product: DataFrame
    dim_customer: DataFrame
    dim_employee: DataFrame
    fact_sales: DataFrame

    TABLES = ("dim_product", "dim_customer", "dim_employee", "fact_sales")

    def write(self, path: str) -> "Mart":
        """Write every table under ``path`` (facts partitioned by insert_date) and
        return the mart read back, which cuts the lineage of the rebuild."""
        spark = self.fact_sales.sparkSession
        for name in self.TABLES:
            writer = getattr(self, name).write.mode("overwrite")
            if name == "fact_sales":
                writer = writer.partitionBy("insert_date")
            writer.parquet(f"{path}/{name}")
        return read_mart(spark, path)


def read_mart(spark: SparkSession, path: str) -> Mart:
    """A mart written by :meth:`Mart.write`."""
    tables = {n: spark.read.parquet(f"{path}/{n}") for n in Mart.TABLES}
    fact = tables["fact_sales"].select(*facts.FACT_COLUMNS)
    tables["fact_sales"] = fact
    return Mart(**tables)


def rebuild_dimension(src: Sources, path: str, name: str) -> DataFrame:
    """Dimension ``name`` after loading all staged batches in order, computed from
    the whole history at once and written under ``path``."""

    def written(df: DataFrame, table: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{path}/{table}")
        return df.sparkSession.read.parquet(f"{path}/{table}")

    if name == "dim_customer":
        return written(history.customer_history(src), name)
    if name == "dim_employee":
        return written(history.employee_history(src), name)
    deliveries = written(history.product_deliveries(src), "product_deliveries")
    return written(history.product_dimension_from(deliveries, history.product_keys(deliveries)), name)


def rebuild_mart(src: Sources, path: str) -> Mart:
    """Every dimension and the fact table as loading all staged batches in order
    gives them, computed from the whole history at once (not batch by batch)
    and written under ``path``.

    Each dimension is written and read back before the facts bind to it, so
    the fact job starts from stored dimensions instead of recomputing them.
    """
    customers, employees, products = (
        rebuild_dimension(src, path, name) for name in ("dim_customer", "dim_employee", "dim_product")
    )
    spark = customers.sparkSession
    validity = facts.product_validity(spark.read.parquet(f"{path}/product_deliveries"), products)
    fact = facts.fact_sales(src, customers, employees, validity)
    fact.write.mode("overwrite").partitionBy("insert_date").parquet(f"{path}/fact_sales")
    _complete(spark, path)
    return read_mart(spark, path)


def _complete(spark: SparkSession, path: str) -> None:
    spark.createDataFrame([(1,)], "done int").write.mode("overwrite").parquet(f"{path}/_complete")


def _is_complete(spark: SparkSession, path: str) -> bool:
    try:
        return spark.read.parquet(f"{path}/_complete").count() > 0
    except AnalysisException:
        return False


def rebuilt_mart(spark: SparkSession, src: Sources, reuse_key: str | None = None) -> Mart:
    """:func:`rebuild_mart` into a folder under the work directory.

    With ``reuse_key`` (a fingerprint of the inputs), a complete rebuild made
    earlier from the same inputs is reused instead of recomputed.
    """
    path = f"{work_dir(spark)}/mart-rebuild-{reuse_key or uuid.uuid4().hex}"
    return read_mart(spark, path) if reuse_key and _is_complete(spark, path) else rebuild_mart(src, path)


def rebuilt_dimension(spark: SparkSession, src: Sources, name: str, reuse_key: str) -> DataFrame:
    """:func:`rebuild_dimension` into a folder under the work directory, or an earlier
    rebuild from the same inputs (``reuse_key`` is their fingerprint)."""
    path = f"{work_dir(spark)}/{name}-rebuild-{reuse_key}"
    if not _is_complete(spark, path):
        rebuild_dimension(src, path, name)
        _complete(spark, path)
    return spark.read.parquet(f"{path}/{name}")
