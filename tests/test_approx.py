"""Approximate reports checked against exact answers on the same facts."""

import bisect

from pyspark.sql import functions as F

from martforge import jobs
from martforge.plans import mart_sql
from tests.oracle import data_dir, duckdb_rows


def test_distinct_customers_within_five_percent(spark):
    root = data_dir("odd")
    est = {(r["year"], r["month_id"]): r["customers_est"] for r in jobs.approx_distinct_customers_by_month(spark, root).collect()}
    exact = duckdb_rows(mart_sql.STAR_MART + """SELECT CAST(year(sale_date) AS INT), CAST(month(sale_date) AS INT),
        count(DISTINCT customer_id) FROM fact_wide WHERE sale_date IS NOT NULL GROUP BY 1, 2""", root)
    assert len(est) == len(exact)
    for y, m, n in exact:
        assert abs(est[(y, m)] - n) <= 0.05 * n


def test_quantiles_within_rank_tolerance(spark):
    root = data_dir("sf0.001")
    values = sorted(r[0] for r in duckdb_rows(mart_sql.STAR_MART + "SELECT total_price FROM fact_sales WHERE total_price IS NOT NULL", root))
    n = len(values)
    for row in jobs.approx_net_total_quantiles(spark, root).collect():
        lo, hi = bisect.bisect_left(values, row["value"]), bisect.bisect_right(values, row["value"])
        # Some position i (1-based) holding the value has i/n within q +- 0.01.
        assert any(abs(i / n - row["q"]) <= 0.01 for i in range(lo + 1, hi + 1))


def test_top_products_bounds(spark):
    root = data_dir("odd")
    got = {r["product_id"]: r["count_est"] for r in jobs.approx_top_products(spark, root).collect()}
    rows = duckdb_rows(mart_sql.STAR_MART + """SELECT p.product_id, count(*) FROM fact_sales f
        JOIN dim_product p ON p.sk_product = f.sk_product GROUP BY p.product_id""", root)
    n = sum(c for _, c in rows)
    for pid, c in rows:
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.005 * n:
            assert pid not in got
        if pid in got:
            assert abs(got[pid] - c) <= 0.001 * n
