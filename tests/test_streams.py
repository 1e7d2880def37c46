"""Micro-batches applied by hand, some of them twice, as after a restart."""

import datetime as dt
import os

from martforge.streaming import customers

D = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(40)]


def test_customer_upserts_write_what_a_batch_brings(spark, scratch):
    table = f"{scratch}/customers"
    schema = "customerid bigint, firstname string, middleinitial string, lastname string, cityid bigint, address string, batchid date"
    want = {}
    for i in range(customers.MERGE_EVERY + 2):
        rows = [(k, f"n{i}", None, "x", 1, None, D[i]) for k in (i, i // 2)]
        want |= {k: (f"n{i}", D[i]) for k, *_ in rows}
        for _ in range(1 + i % 2):
            customers.upsert_customers_batch(spark.createDataFrame(rows, schema), i, table)
    assert {r["customerid"]: (r["firstname"], r["batchid"]) for r in customers.read_customers(spark, table).collect()} == want
    assert spark.read.parquet(f"{table}/whole=0").where("version = 14").count() == 2
    assert os.listdir(f"{table}/whole=1") == [f"version={customers.MERGE_EVERY - 1}"]
