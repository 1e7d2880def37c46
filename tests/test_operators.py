import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from martforge.operators.dedup import latest_per_key, one_per_key
from martforge.operators.keys import assign_dense_keys
from tests.oracle import diff
from martforge.operators.scd import CLOSE_DAY_BEFORE, CLOSE_ON_BATCH, scd1_upsert, scd2_apply, scd2_history

B1, B2, B3 = dt.date(2018, 5, 8), dt.date(2018, 5, 9), dt.date(2018, 5, 10)
DIM = "sk bigint, id bigint, a string, b string, start_date date, end_date date, is_current boolean"


def test_one_per_key_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(1, 5), rnd.choice([None, 1, 2]), rnd.choice([None, "x", "y"])) for _ in range(200)]
    df = spark.createDataFrame(rows, "k int, a int, b string")
    got = {r["k"]: (r["a"], r["b"]) for r in one_per_key(df, ["k"]).collect()}

    def key(r):
        return (r[1] is None, r[1] or 0, r[2] is None, r[2] or "")

    want = {}
    for r in sorted(rows, key=key):
        want.setdefault(r[0], (r[1], r[2]))
    assert got == want


def test_latest_per_key_null_time_wins(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), "jan"), (1, None, "null"), (1, dt.datetime(2024, 2, 1), "feb"),
         (2, dt.datetime(2024, 1, 1), "b"), (2, dt.datetime(2024, 1, 1), "a")],
        "k int, t timestamp_ntz, v string",
    )
    got = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], "t", ["v"]).collect()}
    assert got == {1: "null", 2: "a"}


def test_dense_keys_equal_row_number_across_buckets(spark):
    rnd = random.Random(3)
    rows = list({(rnd.randint(1, 4), rnd.randint(-1000, 10**9)) for _ in range(3000)})
    df = spark.createDataFrame(rows, "b int, id bigint")
    got = assign_dense_keys(df, ["b", "id"], "sk", offset=10, ranges=7)
    want = df.withColumn("sk", F.row_number().over(Window.orderBy("b", "id")) + 10)
    assert sorted(got.collect()) == sorted(want.collect())


def test_scd2_history_equals_batch_by_batch(spark):
    # A -> B -> A gives three versions; NULL -> NULL is no change; an absent key stays open.
    batches = {
        B1: [(1, "A", None), (2, "x", None), (3, "k", "m")],
        B2: [(1, "B", None), (2, "x", None)],
        B3: [(1, "A", None), (2, "x", "Q")],
    }
    rows = [(i, a, b, d) for d, rs in batches.items() for (i, a, b) in rs]
    allrows = spark.createDataFrame(rows, "id bigint, a string, b string, batchid date")
    for close in (CLOSE_ON_BATCH, CLOSE_DAY_BEFORE):
        dim = spark.createDataFrame([], DIM)
        for d in sorted(batches):
            inc = allrows.where(F.col("batchid") == F.lit(d)).drop("batchid")
            dim = spark.createDataFrame(scd2_apply(dim, inc, "id", "sk", ["a", "b"], d, close).collect(), DIM)
        hist = scd2_history(allrows, "id", ["a", "b"], "batchid", close)
        got = [tuple(r)[1:] for r in dim.collect()]
        assert not diff(got, hist.collect())
        assert dim.where("id = 1").count() == 3
        assert dim.where("id = 2").count() == 2
        assert dim.where("is_current").groupBy("id").count().where("count > 1").count() == 0
    end = dim.where("id = 1 and start_date = date'2018-05-08'").first()["end_date"]
    assert end == dt.date(2018, 5, 8)


def test_scd1_upsert_overwrites_to_null_and_keeps_keys(spark):
    schema = "sk bigint, id bigint, v string, insert_date date"
    dim = spark.createDataFrame([(1, 10, "a", B1), (2, 20, "b", B1)], schema)
    inc = spark.createDataFrame([(20, None, B2), (5, "n", B2)], "id bigint, v string, insert_date date")
    got = {r["id"]: (r["sk"], r["v"], r["insert_date"]) for r in scd1_upsert(dim, inc, "id", "sk").collect()}
    assert got == {10: (1, "a", B1), 20: (2, None, B2), 5: (3, "n", B2)}
