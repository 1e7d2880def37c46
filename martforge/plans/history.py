"""Set-based rebuild of the dimensions from every staged batch in one job.

These give exactly the rows that loading the batches one by one gives, with
surrogate keys numbered in (first batch, business key) order - the order in
which an incremental load hands them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.operators.keys import assign_dense_keys
from martforge.operators.scd import CLOSE_DAY_BEFORE, CLOSE_ON_BATCH, scd2_history
from martforge.plans.prepare import (
    CUSTOMER_TRACKED,
    EMPLOYEE_TRACKED,
    PRODUCT_COLUMNS,
    prepared_customers,
    prepared_employees,
    prepared_products,
)
from martforge.plans.retail import Sources

DIM_CUSTOMER_COLUMNS = ["sk_customer", "customer_id", *CUSTOMER_TRACKED, "start_date", "end_date", "is_current"]
DIM_EMPLOYEE_COLUMNS = ["sk_employee", "employee_id", *EMPLOYEE_TRACKED, "start_date", "end_date", "is_current"]
DIM_PRODUCT_COLUMNS = ["sk_product", *PRODUCT_COLUMNS, "insert_date"]


def customer_versions(src: Sources) -> DataFrame:
    """Every customer version, without surrogate keys; versions end on the replacing batch."""
    return scd2_history(prepared_customers(src), "customer_id", CUSTOMER_TRACKED, "batchid", CLOSE_ON_BATCH)


def employee_versions(src: Sources) -> DataFrame:
    """Every employee version, without surrogate keys; versions end the day before the next."""
    return scd2_history(prepared_employees(src), "employee_id", EMPLOYEE_TRACKED, "batchid", CLOSE_DAY_BEFORE)


def keyed_customers(versions: DataFrame) -> DataFrame:
    """Customer versions with surrogate keys in (start date, customer id) order."""
    keyed = assign_dense_keys(versions, ["start_date", "customer_id"], "sk_customer")
    return keyed.select(*DIM_CUSTOMER_COLUMNS)


def keyed_employees(versions: DataFrame) -> DataFrame:
    """Employee versions with surrogate keys in (start date, employee id) order."""
    keyed = assign_dense_keys(versions, ["start_date", "employee_id"], "sk_employee")
    return keyed.select(*DIM_EMPLOYEE_COLUMNS)


def customer_history(src: Sources) -> DataFrame:
    """The type 2 customer dimension after every batch."""
    return keyed_customers(customer_versions(src))


def employee_history(src: Sources) -> DataFrame:
    """The type 2 employee dimension after every batch."""
    return keyed_employees(employee_versions(src))


def product_deliveries(src: Sources) -> DataFrame:
    """Each product's chosen row in every batch that delivered it, with the batch
    it stays in force until (the next delivering batch, NULL for the last)."""
    rows = prepared_products(src)
    by_product = Window.partitionBy("product_id").orderBy("batchid")
    return rows.withColumn("valid_until", F.lead("batchid").over(by_product))


def product_keys(deliveries: DataFrame) -> DataFrame:
    """product_id -> (sk_product, first_batch): keys in (first batch, product id) order."""
    first = deliveries.groupBy("product_id").agg(F.min("batchid").alias("first_batch"))
    return assign_dense_keys(first, ["first_batch", "product_id"], "sk_product")


def product_dimension(src: Sources) -> DataFrame:
    """The type 1 product dimension after every batch: each product's row from its
    last delivering batch, that batch as insert_date."""
    deliveries = product_deliveries(src)
    return product_dimension_from(deliveries, product_keys(deliveries))


def product_dimension_from(deliveries: DataFrame, keys: DataFrame) -> DataFrame:
    """:func:`product_dimension` from already computed deliveries and keys."""
    last = deliveries.where(F.col("valid_until").isNull()).withColumnRenamed("batchid", "insert_date")
    return last.join(keys.select("product_id", "sk_product"), "product_id", "inner").select(
        *DIM_PRODUCT_COLUMNS
    )
