import os
import uuid

import pytest
from pyspark.sql import functions as F

from martforge import jobs
from martforge.plans import loader, mart_sql
from martforge.plans.retail import read_sources
from tests.oracle import data_dir, diff, duckdb_rows

SCALES = ["odd", "sf0.001"]

CASES = {
    "customer_history_backfill": mart_sql.DIM_CUSTOMER_SQL,
    "employee_history_backfill": mart_sql.DIM_EMPLOYEE_SQL,
    "product_dimension_backfill": mart_sql.DIM_PRODUCT_SQL,
    "fact_sales_backfill": mart_sql.FACT_SALES_SQL,
    "fact_sales_wide": mart_sql.FACT_SALES_WIDE_SQL,
    "revenue_by_category": mart_sql.REVENUE_BY_CATEGORY_SQL,
    "revenue_by_month": mart_sql.REVENUE_BY_MONTH_SQL,
    "revenue_by_customer_country": mart_sql.REVENUE_BY_CUSTOMER_COUNTRY_SQL,
    "revenue_by_employee": mart_sql.REVENUE_BY_EMPLOYEE_SQL,
    "top_products_by_revenue": mart_sql.TOP_PRODUCTS_BY_REVENUE_SQL,
    "top_customers_by_revenue": mart_sql.TOP_CUSTOMERS_BY_REVENUE_SQL,
    "revenue_rollup_geo": mart_sql.REVENUE_ROLLUP_GEO_SQL,
    "current_rows": mart_sql.CURRENT_ROWS_SQL,
    "customer_snapshot_as_of": mart_sql.CUSTOMER_SNAPSHOT_AS_OF_SQL,
    "employee_snapshot_as_of": mart_sql.EMPLOYEE_SNAPSHOT_AS_OF_SQL,
    "customer_change_counts": mart_sql.CUSTOMER_CHANGE_COUNTS_SQL,
    "scd2_expire": mart_sql.SCD2_EXPIRE_SQL,
    "assign_surrogate_keys": mart_sql.ASSIGN_SURROGATE_KEYS_SQL,
}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_jobs_equal_sql(spark, scale, name):
    root = data_dir(scale)
    got = getattr(jobs, name)(spark, root).collect()
    assert not diff(got, duckdb_rows(CASES[name], root))


@pytest.mark.parametrize("scale", SCALES)
def test_batch_loader_equals_rebuild_and_sql(spark, scale):
    root = data_dir(scale)
    src = read_sources(spark, root)
    mart = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"mart-{uuid.uuid4().hex}")
    batches = loader.pending_batches(src, loader.FLOOR)
    loader.load_next_batch(spark, src, mart)
    loader.load_next_batch(spark, src, mart)
    assert loader.watermark(spark, mart) == batches[1]
    done = loader.load_pending_batches(spark, src, mart)
    assert done == batches[2:]
    assert loader.load_pending_batches(spark, src, mart) == []
    with pytest.raises(loader.NoPendingBatch):
        loader.load_next_batch(spark, src, mart)
    m = loader.read_loaded(spark, mart)
    for name, sql in [("dim_customer", mart_sql.DIM_CUSTOMER_SQL), ("dim_employee", mart_sql.DIM_EMPLOYEE_SQL),
                      ("dim_product", mart_sql.DIM_PRODUCT_SQL), ("fact_sales", mart_sql.FACT_SALES_SQL)]:
        assert not diff(m[name].collect(), duckdb_rows(sql, root)), name


def test_retry_after_partial_writes_equals_clean_load(spark):
    root = data_dir("sf0.001")
    src = read_sources(spark, root)
    base = spark.conf.get("spark.checkpoint.dir")
    batches = loader.pending_batches(src, loader.FLOOR)
    clean, broken = f"{base}/mart-{uuid.uuid4().hex}", f"{base}/mart-{uuid.uuid4().hex}"
    for mart in (clean, broken):
        loader.load_pending_batches(spark, src, mart, upto=batches[4])
    want = loader.load_next_batch(spark, src, clean).collect()
    # A stopped attempt: a stray fact partition for the batch, nothing logged.
    loader.facts_as_of(spark, broken, batches[4]).limit(5).drop("insert_date").write.mode("overwrite").parquet(
        f"{broken}/fact_sales/insert_date={batches[5]}")
    got = loader.retry_batch_load(spark, src, broken, batches[5]).collect()
    assert not diff(got, want)
    with pytest.raises(ValueError):
        loader.retry_batch_load(spark, src, broken, batches[5])
    a, b = loader.read_loaded(spark, clean), loader.read_loaded(spark, broken)
    for name in a:
        assert not diff(a[name].collect(), b[name].collect()), name


def test_checks_on_loaded_mart_are_empty(spark):
    root = data_dir("sf0.001")
    assert jobs.check_unique(spark, root).count() == 0
    assert jobs.check_references(spark, root).count() == 0
    wm = jobs.load_watermark(spark, root).first()[0]
    assert wm == read_sources(spark, root).sales.agg(F.max("batchid")).first()[0]


def test_reconciliation_law(spark):
    rows = jobs.batch_reconciliation(spark, data_dir("odd")).collect()
    assert rows
    for r in rows:
        assert r["staged"] == r["rejected"] + r["repeats"] + r["resent"] + r["added"]
