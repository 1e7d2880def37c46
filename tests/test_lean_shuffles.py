"""Steps that send only what they need across the network."""

import datetime as dt
import re

from martforge.functions.ordering import asc_nulls_last_key, sort_struct
from martforge.operators.checks import check_unique
from martforge.operators.keys import assign_dense_keys
from martforge.plans import audits, facts, reports
from martforge.plans.retail import Sources
from martforge.plans.versions import DIMENSIONS

DAY = dt.date(2024, 1, 2)
SALES = (
    "salesid bigint, salespersonid bigint, customerid bigint, productid bigint, quantity int, discount string, "
    "totalprice string, salesdate string, transactionnumber string, batchid date"
)


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_ordering_columns_are_held_once(spark):
    row, fields = sort_struct(asc_nulls_last_key(["a"]), ["a", "b"])
    held = spark.createDataFrame([(1, "x")], "a int, b string").select(row.alias("r")).first()["r"]
    assert len(held) == 3
    assert (held[fields["a"]], held[fields["b"]]) == (1, "x")


def test_wide_facts_join_only_the_dimensions_asked_for(spark):
    customers, employees, products = (
        spark.createDataFrame([], DIMENSIONS[d].schema) for d in ("dim_customer", "dim_employee", "dim_product")
    )
    fact = spark.createDataFrame([(None, 1, 1, 1, 7, "t", None, None, None, DAY)], facts.FACT_SCHEMA)
    for columns in (["product_name", "total_price"], ["sale_date", "customer_id"]):
        wide = facts.fact_sales_wide(fact, customers, employees, products, columns)
        assert wide.columns == columns
        assert wide._jdf.queryExecution().analyzed().toString().count("Join") == 1


def test_baskets_are_not_joined_with_themselves(spark):
    products = spark.createDataFrame([(10, 1), (20, 2), (30, 3)], "sk_product bigint, product_id bigint")
    sold = [("a", 10), ("a", 20), ("a", 20), ("b", 10), ("b", 20), ("b", 30), ("c", 10), (None, 10), ("d", None)]
    best = reports.bought_together(spark.createDataFrame(sold, "transaction_no string, sk_product bigint"), products)
    assert sorted(tuple(r) for r in best.collect()) == [
        (1, 1, 2, 2, 2 / 3), (1, 2, 3, 1, 1 / 3), (2, 1, 1, 2, 1.0), (2, 2, 3, 1, 0.5), (3, 1, 1, 1, 1.0), (3, 2, 2, 1, 1.0),
    ]
    assert not re.search(r"transaction_no#\d+ = transaction_no#", plan(best))


def test_only_the_sales_of_given_facts_are_looked_up(spark):
    rows = [(i, 1, 1, 1, q, "0", "1.00", "20240101", "t", DAY) for i in (1, 2) for q in (5, 3)]
    src = Sources(sales=spark.createDataFrame(rows, SALES))
    of = spark.createDataFrame([(2,)], "sales_id bigint")
    assert [(r["salesid"], r["quantity"]) for r in facts.first_deliveries(src, of).collect()] == [(2, 3)]


def test_contents_are_compared_for_repeated_sales_only(spark):
    rows = [(i, 1, 1, 1, q, None, "1.00", "20240101", "t", DAY) for i, q in ((1, 5), (2, 5), (2, 5), (3, 5), (3, 6), (None, 1), (None, 1))]
    found = audits.duplicate_sales_audit(spark.createDataFrame(rows, SALES))
    assert sorted(tuple(r) for r in found.collect()) == [(2, 2, 1, 1, DAY, DAY), (3, 2, 1, 2, DAY, DAY)]
    assert "LeftSemi" in plan(found)


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_that_seldom_repeat_are_dealt_out_before_they_are_combined(spark):
    rows = [(i, 1, 1, 1, q, "0", "1.00", "20240101", "t", DAY) for i, q in ((1, 5), (2, 4), (2, 3))]
    chosen = facts.first_deliveries(Sources(sales=spark.createDataFrame(rows, SALES)))
    assert sorted((r["salesid"], r["quantity"]) for r in chosen.collect()) == [(1, 5), (2, 3)]
    repeated = check_unique(spark.createDataFrame([(1,), (2,), (2,), (None,), (None,)], "id bigint"), "t", "id")
    assert [tuple(r) for r in repeated.collect()] == [("t", "id", "2", 2)]
    for df, partial in ((chosen, "partial_min"), (repeated, "partial_count")):
        steps = physical(df)  # from the last step down to the scan
        assert 0 < steps.index(partial) < steps.index("Exchange")


def test_keys_are_numbered_without_a_second_shuffle_of_the_rows(spark):
    keyed = assign_dense_keys(spark.createDataFrame([(3,), (1,), (2,)], "id bigint"), ["id"], "sk", ranges=2)
    assert sorted(tuple(r) for r in keyed.collect()) == [(1, 1), (2, 2), (3, 3)]
    assert "row_number" not in plan(keyed)
