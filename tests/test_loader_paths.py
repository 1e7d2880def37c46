"""The three ways of building the mart agree on small invented feeds with edge cases.

All rows below are made up for the test.
"""

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martforge.plans import loader
from martforge.plans.mart import rebuild_mart
from martforge.plans.retail import Sources
from tests.oracle import diff

D1, D2, D3, D4 = (dt.date(2024, 1, d) for d in (2, 3, 4, 5))

SALES = "salesid bigint, salespersonid bigint, customerid bigint, productid bigint, quantity int, discount string, " \
        "totalprice string, salesdate string, transactionnumber string, batchid date"
CUSTOMERS = "customerid bigint, firstname string, middleinitial string, lastname string, cityid bigint, " \
            "address string, batchid date"
PRODUCTS = "productid bigint, productname string, price string, categoryid bigint, class string, " \
           "modifydate string, resistant string, isallergic string, vitalitydays string, batchid date"
EMPLOYEES = "employeeid bigint, firstname string, middleinitial string, lastname string, birthdate string, " \
            "gender string, cityid bigint, hiredate string, batchid date"


def feeds(spark):
    sales = [
        (1, 7, 10, 100, 3, "0.10", "1", "20240102", "T1", D1),
        (1, 7, 10, 100, 5, "0.10", "1", "20240102", "T1", D1),      # same id, other quantity: first by order wins
        (2, 7, 11, 999, 1, None, "1", "19991231", "T2", D1),        # unknown product, date before the calendar
        (None, 7, 10, 100, 1, "0", "1", "20240102", "T3", D1),      # no id: rejected
        (3, 8, 10, 101, 2, "abc", "1", "20240103", "T4", D2),       # discount not a number: rejected
        (1, 7, 10, 100, 9, "0.5", "1", "20240103", "T1", D2),       # resent, changed: ignored
        (4, 8, 11, 101, 2, "", "1", "2024-01-03", "T5", D3),        # employee 8 first seen in this batch
        (5, 7, 10, 100, 1, "0.125", "1,000.00", "20240104", "T6", D4),
    ]
    customers = [
        (10, "Ann", None, "Lee", 1, "1 Main", D1),
        (11, "Bob", None, "Ray", 2, "2 Elm", D1),
        (11, "Bob", None, "Ray", 2, "2 Elm", D1),                    # exact repeat
        (10, "Ann", None, "Lee", 1, "1 Main", D2),                   # unchanged resend
        (11, "Bob", "Q", "Ray", 2, "2 Elm", D2),                     # NULL -> value
        (10, "Ann", None, "Lee", 1, "1 Main", D3),                   # the city is renamed in this batch
        (11, "Bob", "Q", "Ray", 2, "2 Elm", D4),                     # no cities sent in this batch
    ]
    cities = [(1, "Alpha", "00123", 1, D1), (2, "Beta", "99999", 5, D1), (1, "Alpha", "00123", 1, D2),
              (2, "Beta", "99999", 5, D2), (1, "ALPHA", "00123", 1, D3), (2, "Beta", "99999", 5, D3)]
    countries = [(1, "Land", "LA", D1), (1, "Land", "LA", D2), (1, "Land", "LA", D3), (1, "Land", "LA", D4)]
    categories = [(1, "Food", D1), (2, "Drink", D1)]
    products = [
        (100, "Tea", "1,234.50", 2, "A", "2024-01-01 10:00:00", "x", "True", "5", D1),
        (100, "Tea", "9.00", 2, "A", None, "x", "True", "5", D1),    # NULL time ranks latest
        (101, "Bun", "2.00", 1, "B", "2024-01-01 10:00:00", "x", "False", "5", D2),
        (100, "Tea", "3.00", 1, "A", "2023-01-01 00:00:00", "x", "Unknown", "5", D3),  # older time, later batch wins
    ]
    employees = [
        (7, "Eve", "A", "Kim", "1990-01-01 00:00:00.000", "F", 1, "2020-01-01 00:00:00.000", D1),
        (7, "Eve", "A", "Kim", "1990-01-01", "F", 1, "2020-01-01 00:00:00.000", D2),  # same date, other spelling
        (8, "Max", None, "Roe", "1985-05-05", "M", 2, "2021-01-01 00:00:00.000", D3),
        (7, "Eve", "A", "Kim", "1990-01-01", "F", 2, "2020-01-01 00:00:00.000", D3),  # moves city
    ]
    mk = spark.createDataFrame
    return Sources(
        sales=mk(sales, SALES), customers=mk(customers, CUSTOMERS), products=mk(products, PRODUCTS),
        employee=mk(employees, EMPLOYEES), cities=mk(cities, "cityid bigint, cityname string, zipcode string, countryid bigint, batchid date"),
        countries=mk(countries, "countryid bigint, countryname string, countrycode string, batchid date"),
        categories=mk(categories, "categoryid bigint, categoryname string, batchid date"),
    )


@pytest.fixture(scope="module")
def built(spark):
    src = feeds(spark)
    base = spark.conf.get("spark.checkpoint.dir")
    one_by_one, at_once, mixed = (f"{base}/mart-{uuid.uuid4().hex}" for _ in range(3))
    for _ in range(4):
        loader.load_next_batch(spark, src, one_by_one)
    loader.load_pending_batches(spark, src, at_once)
    loader.load_pending_batches(spark, src, mixed, upto=D1)
    loader.load_next_batch(spark, src, mixed)
    loader.load_pending_batches(spark, src, mixed)
    rebuilt = rebuild_mart(src, f"{base}/mart-{uuid.uuid4().hex}")
    marts = [loader.read_loaded(spark, p) for p in (one_by_one, at_once, mixed)]
    marts.append({"dim_product": rebuilt.dim_product, "dim_customer": rebuilt.dim_customer,
                  "dim_employee": rebuilt.dim_employee, "fact_sales": rebuilt.fact_sales})
    return marts


@pytest.mark.parametrize("table", ["dim_product", "dim_customer", "dim_employee", "fact_sales"])
def test_paths_agree(built, table):
    first = built[0][table].collect()
    for other in built[1:]:
        assert not diff(other[table].collect(), first), table


def test_expected_rows(built):
    m = built[0]
    facts = {r["sales_id"]: r for r in m["fact_sales"].collect()}
    assert set(facts) == {1, 2, 4, 5}
    assert facts[1]["quantity"] == Decimal("3.00") and facts[1]["total_price"] == Decimal("24.30")
    assert facts[2]["sk_product"] is None and facts[2]["total_price"] is None and facts[2]["sk_date"] is None
    assert facts[4]["sk_date"] is None and facts[4]["discount"] == Decimal("0.00")
    assert facts[5]["discount"] == Decimal("0.13") and facts[5]["total_price"] == Decimal("2.61")
    assert facts[1]["insert_date"] == D1
    cust = m["dim_customer"].orderBy("customer_id", "start_date").collect()
    ann = [r for r in cust if r["customer_id"] == 10]
    assert [(r["start_date"], r["end_date"], r["is_current"]) for r in ann] == [
        (D1, D3, False), (D3, dt.date(9999, 12, 31), True)]
    bob = [r for r in cust if r["customer_id"] == 11]
    assert [r["start_date"] for r in bob] == [D1, D2, D4]
    assert bob[-1]["customer_city_name"] is None and bob[0]["customer_country_id"] is None
    emp = m["dim_employee"].orderBy("employee_id", "start_date").collect()
    eve = [r for r in emp if r["employee_id"] == 7]
    assert [(r["start_date"], r["end_date"]) for r in eve] == [(D1, D2), (D3, dt.date(9999, 12, 31))]
    assert [r for r in emp if r["employee_id"] == 8][0]["employee_country_id"] == 5
    prod = {r["product_id"]: r for r in m["dim_product"].collect()}
    assert prod[100]["product_price"] == Decimal("3.00") and prod[100]["insert_date"] == D3
    assert prod[100]["category_name"] == "Food" and prod[100]["sk_product"] == 1 and prod[101]["sk_product"] == 2
