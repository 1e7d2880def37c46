"""Slowly changing dimensions, generic over key and tracked columns.

Type 1 (:func:`scd1_upsert`) overwrites a key's row; type 2 keeps one row per
version with ``start_date``, ``end_date`` and ``is_current``.  Both exist in
two forms that give the same rows:

* incremental - apply one batch to the dimension as it stood before it
  (:func:`scd2_classify`, :func:`scd2_apply`), used by the batch loader;
* set-based - rebuild the whole history from every batch at once
  (:func:`scd2_history`), used for backfills.  A batch opens a version
  exactly when its row differs from the key's previous delivery, because
  after every delivery the open version equals that delivery's values.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.compare import differs
from martforge.operators.keys import assign_dense_keys

OPEN_END = dt.date(9999, 12, 31)
# How a closed version ends relative to the batch that replaces it.
CLOSE_ON_BATCH = "on_batch"        # end_date = the replacing batch's date (half-open)
CLOSE_DAY_BEFORE = "day_before"    # end_date = the day before (closed interval)


def end_of(next_start, close: str):
    """The end date of a version replaced by one starting on ``next_start``."""
    if close == CLOSE_ON_BATCH:
        return next_start
    if close == CLOSE_DAY_BEFORE:
        return F.date_sub(next_start, 1)
    raise ValueError(f"unknown close rule {close!r}")


def scd2_history(
    rows: DataFrame,
    key: str,
    tracked: Sequence[str],
    batch_col: str,
    close: str = CLOSE_ON_BATCH,
) -> DataFrame:
    """Every version that loading the batches in order would create.

    ``rows`` holds at most one row per (key, batch).  Output columns: key,
    tracked columns, start_date, end_date, is_current.  The windows are
    partitioned by key and hold at most one row per batch, so no window grows
    with a key's share of the data.
    """
    by_key = Window.partitionBy(key).orderBy(batch_col)
    prev = F.lag(F.struct(*[F.col(t) for t in tracked])).over(by_key)
    first = F.lag(F.col(batch_col)).over(by_key).isNull()
    changed = differs([prev[t] for t in tracked], [F.col(t) for t in tracked])
    opened = rows.withColumn("_opens", first | changed).where("_opens")
    nxt = F.lead(F.col(batch_col)).over(by_key)
    return opened.select(
        F.col(key),
        *[F.col(t) for t in tracked],
        F.col(batch_col).alias("start_date"),
        F.coalesce(end_of(nxt, close), F.lit(OPEN_END)).alias("end_date"),
        nxt.isNull().alias("is_current"),
    )


def scd2_classify(
    incoming: DataFrame,
    dim: DataFrame,
    key: str,
    tracked: Sequence[str],
    new_when: str = "no_current",
) -> DataFrame:
    """Incoming rows with ``kind``: 'new', 'changed' or NULL (unchanged).

    ``new_when='no_current'``: new means the key has no open version;
    ``new_when='no_version'``: new means the key has no version at all, and
    a key whose versions are all closed is neither new nor changed.
    Also adds ``n_changed`` (tracked columns that differ, NULL for new keys).
    """
    cur = dim.where(F.col("is_current")).select(
        F.col(key), F.lit(True).alias("_has_current"), *[F.col(t).alias(f"_old_{t}") for t in tracked]
    )
    joined = incoming.join(cur, key, "left")
    n_diff = F.lit(0)
    for t in tracked:
        n_diff = n_diff + F.when(F.col(f"_old_{t}").eqNullSafe(F.col(t)), 0).otherwise(1)
    has_cur = F.col("_has_current").isNotNull()
    if new_when == "no_current":
        is_new = ~has_cur
    elif new_when == "no_version":
        ever = dim.select(key).distinct().withColumn("_has_any", F.lit(True))
        joined = joined.join(ever, key, "left")
        is_new = F.col("_has_any").isNull()
    else:
        raise ValueError(f"unknown new_when {new_when!r}")
    kind = F.when(is_new, F.lit("new")).when(has_cur & (n_diff > 0), F.lit("changed"))
    out = joined.withColumn("kind", kind).withColumn(
        "n_changed", F.when(has_cur, n_diff.cast("int"))
    )
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def scd2_apply(
    dim: DataFrame,
    incoming: DataFrame,
    key: str,
    sk: str,
    tracked: Sequence[str],
    batch: dt.date,
    close: str = CLOSE_ON_BATCH,
    new_when: str = "no_current",
    top_key: int | None = None,
) -> DataFrame:
    """The dimension after loading one batch.

    Changed keys have their open version closed; new and changed keys get a
    version opening on ``batch``.  Absent keys stay as they are; nothing is
    deleted.  New versions take keys after the largest key so far (``top_key``,
    computed when not given), in key order.
    """
    classified = scd2_classify(incoming, dim, key, tracked, new_when)
    changed = classified.where(F.col("kind") == "changed").select(key).withColumn("_chg", F.lit(True))
    closed = (
        dim.join(changed, key, "left")
        .withColumn("_close", F.col("is_current") & F.col("_chg").isNotNull())
        .withColumn("end_date", F.when(F.col("_close"), end_of(F.lit(batch), close)).otherwise(F.col("end_date")))
        .withColumn("is_current", F.when(F.col("_close"), F.lit(False)).otherwise(F.col("is_current")))
        .select(*dim.columns)
    )
    opened = classified.where(F.col("kind").isNotNull()).select(
        key,
        *tracked,
        F.lit(batch).alias("start_date"),
        F.lit(OPEN_END).alias("end_date"),
        F.lit(True).alias("is_current"),
    )
    top = top_key if top_key is not None else (dim.agg(F.max(sk)).first()[0] or 0)
    opened = assign_dense_keys(opened, [key], sk, offset=int(top))
    return closed.unionByName(opened.select(*dim.columns))


def scd1_upsert(
    dim: DataFrame,
    incoming: DataFrame,
    key: str,
    sk: str,
    top_key: int | None = None,
) -> DataFrame:
    """Insert new keys and overwrite matched ones unconditionally; keep absent ones.

    A matched key takes every incoming value, NULLs included, and keeps its
    surrogate key.  The side is chosen by a presence flag rather than
    ``coalesce``, which would block an update to NULL.
    """
    cols = [c for c in dim.columns if c not in (key, sk)]
    old = dim.select(key, sk, *[F.col(c).alias(f"_old_{c}") for c in cols], F.lit(True).alias("_in_dim"))
    new = incoming.select(key, *cols, F.lit(True).alias("_in_new"))
    merged = old.join(new, key, "full_outer").select(
        key,
        sk,
        *[
            F.when(F.col("_in_new").isNotNull(), F.col(c)).otherwise(F.col(f"_old_{c}")).alias(c)
            for c in cols
        ],
    )
    top = top_key if top_key is not None else (dim.agg(F.max(sk)).first()[0] or 0)
    fresh = assign_dense_keys(merged.where(F.col(sk).isNull()).drop(sk), [key], sk, offset=int(top))
    kept = merged.where(F.col(sk).isNotNull())
    return kept.select(*dim.columns).unionByName(fresh.select(*dim.columns))
