"""Sales that were loaded before are found by reading only the id ranges that a batch delivers."""

import datetime as dt

from pyspark.sql import functions as F

from martforge.plans.facts import MOST_RANGES, id_ranges, not_loaded
from martforge.plans.versions import publish

SPAN = 1 << 16


def ids(spark, values):
    return spark.createDataFrame([(v,) for v in values], "salesid bigint")


def test_resent_sales_are_left_out(spark, scratch):
    day = dt.date(2024, 1, 2)
    stored = spark.range(0, 3_000_000, 3).select(F.col("id").alias("sales_id"), F.lit(day).alias("insert_date"))
    publish(stored, f"{scratch}/facts", "insert_date", dt.date(1900, 1, 1), order="sales_id")
    loaded = spark.read.parquet(f"{scratch}/facts")
    # Resent: 0, 3, 2999997. New: the others, among them ids between loaded ones, negative ones and the largest possible.
    sales = ids(spark, [0, 1, 3, 2_999_997, 2_999_998, 5_000_000, -3, 2**63 - 1, None])
    left = not_loaded(sales, sales, loaded)
    assert {r.salesid for r in left.collect()} == {1, 2_999_998, 5_000_000, -3, 2**63 - 1, None}
    plan = left._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(sales_id" in plan.split("PushedFilters")[-1]
    assert not_loaded(sales, ids(spark, []), loaded).count() == 9


def test_id_ranges_are_few_and_hold_every_id(spark):
    assert id_ranges(ids(spark, [5, SPAN + 1, 9 * SPAN])) == [(0, 2 * SPAN - 1), (9 * SPAN, 10 * SPAN - 1)]
    assert id_ranges(ids(spark, [-1, None])) == [(-SPAN, -1)]
    for step, count in ((3, 400), (2, 10_500)):
        found = id_ranges(spark.range(count).select((F.col("id") * step * SPAN + 7).alias("salesid")))
        assert len(found) <= MOST_RANGES
        covers = lambda x: any(a <= x <= b for a, b in found)
        assert all(covers(i * step * SPAN + 7) for i in range(count))
