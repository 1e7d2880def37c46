"""The stored versions of a dimension; the feeds are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martforge.plans import catchup, loader
from martforge.plans.versions import DIMENSIONS
from tests.oracle import diff
from tests.test_loader_paths import D1, D3, feeds

NAMES = list(DIMENSIONS)


def dimensions(spark, mart, batch):
    return {n: df.collect() for n, df in loader.state_as_of(spark, mart, batch).items()}


def test_each_version_is_stored_once(spark, scratch):
    src = feeds(spark)
    loader.load_pending_batches(spark, src, scratch)
    held = loader.read_loaded(spark, scratch)
    for name in ("dim_customer", "dim_employee"):
        stored = spark.read.parquet(f"{scratch}/{name}/versions")
        assert stored.count() == held[name].count(), name
    # Of products, a row for each batch that delivered them.
    products = spark.read.parquet(f"{scratch}/dim_product/versions").select("product_id", "batch_date").collect()
    delivered = src.products.where("productid is not null").select("productid", "batchid").distinct().collect()
    assert sorted(map(tuple, products)) == sorted(map(tuple, delivered))


def test_readers_see_the_same_before_and_after_merging(spark, scratch):
    src = feeds(spark)
    merged, plain = f"{scratch}/merged", f"{scratch}/plain"
    loader.merge_dimensions(spark, merged)
    for mart in (merged, plain):
        loader.load_pending_batches(spark, src, mart, upto=D3)
    loader.merge_dimensions(spark, merged)
    batches = list(loader.loaded_batches(spark, merged))
    for batch in [*batches, dt.date(2020, 1, 1)]:
        a, b = dimensions(spark, merged, batch), dimensions(spark, plain, batch)
        assert all(not diff(a[n], b[n]) for n in NAMES), batch
    # Later batches go on from merged versions, and a rollback to before the merge forgets them.
    for mart in (merged, plain):
        loader.load_next_batch(spark, src, mart)
    last = loader.watermark(spark, merged)
    a, b = dimensions(spark, merged, last), dimensions(spark, plain, last)
    assert all(not diff(a[n], b[n]) for n in NAMES)
    loader.merge_dimensions(spark, merged)
    for mart in (merged, plain):
        loader.rollback_to_batch(spark, mart, D1)
        changed = feeds(spark)
        changed.customers = changed.customers.withColumn("lastname", F.upper("lastname"))
        loader.load_pending_batches(spark, changed, mart)
    a, b = dimensions(spark, merged, last), dimensions(spark, plain, last)
    assert all(not diff(a[n], b[n]) for n in NAMES)


@pytest.mark.parametrize("name, start", [("dim_customer", "start_date"), ("dim_employee", "start_date"), ("dim_product", "insert_date")])
def test_a_repeated_key_among_new_versions_is_found(spark, name, start):
    dim, none = DIMENSIONS[name], spark.createDataFrame([], catchup.facts.FACT_SCHEMA)

    def versions(*keys):
        row = lambda sk, key: {dim.sk: sk, dim.key: key, start: D3}
        return spark.createDataFrame([row(*k) for k in keys], dim.schema + ", replaced_on date")

    def check(*keys):
        catchup.raise_on_problems({name: versions(*keys)}, none, {dim.sk: 7}, D1)

    check((8, 1), (9, 2))
    with pytest.raises(catchup.IntegrityError):
        check((8, 1), (8, 2))
    with pytest.raises(catchup.IntegrityError):
        check((8, 1), (9, 1)) if name == "dim_product" else check((7, 1), (8, 2))
