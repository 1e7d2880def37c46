"""Laws of the type 2 history over random batch sequences (small invented rows)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martforge.operators.scd import CLOSE_ON_BATCH, OPEN_END, scd2_apply, scd2_history
from tests.oracle import diff

DIM = "sk bigint, id bigint, a string, b string, start_date date, end_date date, is_current boolean"
BATCHES = [dt.date(2024, 1, d) for d in (2, 3, 4, 5)]
value = st.sampled_from([None, "x", "y"])
delivery = st.lists(st.tuples(st.integers(1, 4), value, value), max_size=6)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(delivery, min_size=4, max_size=4))
def test_history_laws(spark, per_batch):
    rows = []
    for d, items in zip(BATCHES, per_batch):
        seen = {}
        for i, a, b in items:
            seen.setdefault(i, (a, b))  # one row per key and batch
        rows += [(i, a, b, d) for i, (a, b) in seen.items()]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, batchid date")
    hist = scd2_history(df, "id", ["a", "b"], "batchid", CLOSE_ON_BATCH).collect()

    dim = spark.createDataFrame([], DIM)
    for d in BATCHES:
        inc = df.where(F.col("batchid") == F.lit(d)).drop("batchid")
        dim = spark.createDataFrame(scd2_apply(dim, inc, "id", "sk", ["a", "b"], d).collect(), DIM)
    loaded = dim.collect()
    assert not diff([tuple(r)[1:] for r in loaded], hist)

    by_id = {}
    for r in hist:
        by_id.setdefault(r["id"], []).append(r)
    for versions in by_id.values():
        versions.sort(key=lambda r: r["start_date"])
        assert sum(r["is_current"] for r in versions) == 1
        for v, w in zip(versions, versions[1:]):
            assert v["end_date"] == w["start_date"] and (v["a"], v["b"]) != (w["a"], w["b"])
        assert versions[-1]["end_date"] == OPEN_END
    keys = [r["sk"] for r in loaded]
    assert sorted(keys) == list(range(1, len(keys) + 1))
