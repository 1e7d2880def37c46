"""Starting a mart at a date, taking batches back, and links that arrive late.

All rows are made up for the test.
"""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from martforge.plans import audits, loader
from tests.oracle import diff
from tests.test_loader_paths import D1, D2, D3, D4, feeds

TABLES = ("dim_product", "dim_customer", "dim_employee", "fact_sales")


def new_mart(spark):
    return f"{spark.conf.get('spark.checkpoint.dir')}/mart-{uuid.uuid4().hex}"


def contents(spark, mart):
    return {name: loader.read_loaded(spark, mart)[name].collect() for name in TABLES}


def assert_same(got, expected):
    for name in TABLES:
        assert not diff(got[name], expected[name]), name


def test_start_date_leaves_older_batches_out_for_good(spark):
    src, mart, expected = feeds(spark), new_mart(spark), new_mart(spark)
    assert loader.load_batches_after(spark, src, mart, D2) == [D3, D4]
    loader.load_pending_batches(spark, src.where_batch(F.col("batchid") > F.lit(D2)), expected)
    assert_same(contents(spark, mart), contents(spark, expected))
    assert {r["sales_id"] for r in contents(spark, mart)["fact_sales"]} == {4, 5}
    assert {r["category_name"] for r in contents(spark, mart)["dim_product"]} == {None}
    with pytest.raises(ValueError):
        loader.load_batches_after(spark, src, mart, D3)
    assert loader.load_pending_batches(spark, src, mart) == []


def test_start_date_without_later_batches_still_holds(spark):
    src, mart = feeds(spark), new_mart(spark)
    assert loader.load_batches_after(spark, src, mart, dt.date(2024, 2, 1)) == []
    assert loader.load_pending_batches(spark, src, mart) == []
    assert loader.read_loaded(spark, mart)["fact_sales"].count() == 0


def test_rollback_equals_a_mart_loaded_up_to_the_batch(spark):
    src, mart, expected = feeds(spark), new_mart(spark), new_mart(spark)
    loader.load_pending_batches(spark, src, mart)
    full = contents(spark, mart)
    loader.load_pending_batches(spark, src, expected, upto=D2)
    with pytest.raises(ValueError):
        loader.rollback_to_batch(spark, mart, dt.date(2024, 1, 6))
    assert_same(contents(spark, mart), full)
    assert loader.rollback_to_batch(spark, mart, D2) == [D4, D3]
    assert_same(contents(spark, mart), contents(spark, expected))
    assert spark.read.parquet(f"{mart}/fact_sales").where(F.col("insert_date") > F.lit(D2)).count() == 0
    assert loader.rollback_to_batch(spark, mart, D2) == []
    assert loader.load_next_batch(spark, src, mart).select("insert_date").distinct().first()[0] == D3
    loader.load_pending_batches(spark, src, mart)
    assert_same(contents(spark, mart), full)


def test_late_links_name_the_first_version(spark):
    fact = spark.createDataFrame(
        [(1, None, 5, None, D1), (2, None, 5, 9, D1), (3, None, None, 9, D2), (4, 1, 5, 9, D4)],
        "sales_id bigint, sk_customer bigint, sk_employee bigint, sk_product bigint, insert_date date",
    )
    sales = spark.createDataFrame(
        [(1, 10, 7, 100), (2, None, 7, 101), (3, 77, 8, 101), (4, 10, 7, 101)],
        "salesid bigint, customerid bigint, salespersonid bigint, productid bigint",
    )
    customers = spark.createDataFrame([(1, 10, D2), (2, 10, D4)], "sk_customer bigint, customer_id bigint, start_date date")
    employees = spark.createDataFrame([(5, 7, D1), (6, 8, D3)], "sk_employee bigint, employee_id bigint, start_date date")
    products = spark.createDataFrame([(8, 100, D4), (9, 101, D1)], "sk_product bigint, product_id bigint, first_batch date")
    got = audits.late_arriving_links(fact, sales, customers, employees, products)
    assert sorted(map(tuple, got.collect())) == [
        (1, "customer", 10, D1, D2, 1, 1), (1, "product", 100, D1, D4, 3, 8), (3, "employee", 8, D2, D3, 1, 6),
    ]
