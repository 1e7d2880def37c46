"""Incremental loading of the mart, one batch at a time.

Layout under the mart folder:

* ``dim_product``, ``dim_customer``, ``dim_employee`` - the versions that each
  batch opened and replaced (see :mod:`martforge.plans.versions`);
* ``fact_sales/insert_date=B`` - the facts batch B added;
* ``domain_report/batch_date=B`` - rule violations of B's staged rows;
* ``batch_log`` - one file per load, written last, and one per rollback;
* ``skipped/after=A`` - that batches after A up to ``upto`` stay out for good.

Parquet has no MERGE and a job must not overwrite the folder it reads, so
every batch writes new folders and reads only state as of the last logged
batch W.  A load that stopped midway left folders for B that nobody reads;
running it again overwrites them, so a retry ends as a clean run would.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.plans import catchup, facts
from martforge.plans.retail import Sources, batch_dates
from martforge.plans.versions import (
    DIMENSIONS, empty_after, merge_versions, publish_versions, read_dimension, read_or_empty,
)
from martforge.session import stored

log = logging.getLogger(__name__)

FLOOR = dt.date(1900, 1, 1)


class NoPendingBatch(RuntimeError):
    """No staged batch is newer than the last loaded one."""


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


LOG_SCHEMA = "entry int, taken_back boolean, batch_date date, sk_product bigint, sk_customer bigint, sk_employee bigint"


def loaded_batches(spark: SparkSession, mart: str) -> dict[dt.date, dict[str, int]]:
    """The loaded batches in date order, each with the largest surrogate keys after it.

    The log has a row per batch, so it is small.  A rollback to a batch voids
    the earlier entries of later batches.
    """
    out: dict[dt.date, dict[str, int]] = {}
    rows = read_or_empty(spark, f"{mart}/batch_log", LOG_SCHEMA).collect()
    for row in sorted(rows, key=lambda r: (r["entry"], r["batch_date"])):
        if row["taken_back"]:
            out = {batch: keys for batch, keys in out.items() if batch <= row["batch_date"]}
        else:
            out[row["batch_date"]] = {dim.sk: row[dim.sk] for dim in DIMENSIONS.values()}
    return dict(sorted(out.items()))


def _log(spark: SparkSession, mart: str, batches: dict[dt.date, dict[str, int]], taken_back: bool = False) -> None:
    """Append one entry to the log, in a single file, so that it counts as a whole or not at all."""
    last = read_or_empty(spark, f"{mart}/batch_log", LOG_SCHEMA).agg(F.max("entry")).first()[0] or 0
    rows = [(last + 1, taken_back, b, *(keys.get(d.sk) for d in DIMENSIONS.values())) for b, keys in batches.items()]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{mart}/batch_log")


def watermark(spark: SparkSession, mart: str, override: dt.date | None = None) -> dt.date:
    """The last loaded batch date, ``FLOOR`` for an empty mart; ``override`` wins if given."""
    return override or max(loaded_batches(spark, mart), default=FLOOR)


def pending_batches(sources: Sources, after: dt.date) -> list[dt.date]:
    """Staged batch dates strictly after ``after``, ascending (one date per batch)."""
    dates = batch_dates(sources).where(F.col("batchid") > F.lit(after)).orderBy("batchid")
    return [r[0] for r in dates.collect()]


def next_staged_batch(sources: Sources, after: dt.date) -> dt.date:
    """The smallest staged batch date strictly after ``after``; fails when there is none."""
    top = batch_dates(sources).where(F.col("batchid") > F.lit(after)).agg(F.min("batchid")).first()[0]
    if top is None:
        raise NoPendingBatch(f"no staged batch after {after}")
    return top


def state_as_of(spark: SparkSession, mart: str, batch: dt.date) -> dict[str, DataFrame]:
    """The three dimensions as they stood after ``batch`` (empty before the first batch)."""
    return {name: read_dimension(spark, dim, f"{mart}/{name}", batch) for name, dim in DIMENSIONS.items()}


def facts_as_of(spark: SparkSession, mart: str, batch: dt.date) -> DataFrame:
    """Facts of every batch up to ``batch`` (partition-pruned; later partitions are ignored)."""
    return read_or_empty(spark, f"{mart}/fact_sales", facts.FACT_SCHEMA).where(F.col("insert_date") <= F.lit(batch))


def without_skipped(spark: SparkSession, sources: Sources, mart: str) -> Sources:
    """``sources`` without the batches that the mart leaves out for good."""
    skipped = _read(spark, f"{mart}/skipped")
    if skipped is None:
        return sources
    b = F.col("batchid")
    for row in skipped.select("after", "upto").collect():
        sources = sources.where_batch((b <= F.lit(row["after"])) | (b > F.lit(row["upto"])))
    return sources


def load_batches(spark: SparkSession, sources: Sources, mart: str, after: dt.date, batches: list[dt.date]) -> DataFrame:
    """Apply ``batches`` to the mart as stored after ``after`` and return the facts they add.

    Dimensions first (product type 1, customer and employee type 2), then
    facts, then the domain report and integrity checks, then the log entry,
    which also records the largest surrogate keys after each batch.
    """
    state, loaded = state_as_of(spark, mart, after), facts_as_of(spark, mart, after)
    keys = loaded_batches(spark, mart).get(after) or {dim.sk: 0 for dim in DIMENSIONS.values()}
    _log(spark, mart, catchup.load_range(spark, sources, mart, state, loaded, keys, after, batches))
    log.info("loaded batches %s to %s", batches[0], batches[-1])
    return facts_as_of(spark, mart, batches[-1]).where(F.col("insert_date") > F.lit(after))


def load_next_batch(spark: SparkSession, sources: Sources, mart: str) -> DataFrame:
    """Load the earliest staged batch after the last logged one; fails when none is pending."""
    after = watermark(spark, mart)
    sources = without_skipped(spark, sources, mart)
    batch = next_staged_batch(sources, after)
    return load_batches(spark, sources, mart, after, [batch])


def retry_batch_load(spark: SparkSession, sources: Sources, mart: str, batch: dt.date) -> DataFrame:
    """Reload ``batch`` after a stop before its log entry, ignoring its partial outputs.

    Refuses a batch that is already logged, or one that is not the next pending batch.
    """
    after = watermark(spark, mart)
    if batch <= after:
        raise ValueError(f"batch {batch} is already loaded (last logged batch {after})")
    sources = without_skipped(spark, sources, mart)
    expected = next_staged_batch(sources, after)
    if batch != expected:
        raise ValueError(f"batch {batch} is not the next pending batch ({expected})")
    return load_batches(spark, sources, mart, after, [batch])


def load_pending_batches(
    spark: SparkSession, sources: Sources, mart: str, upto: dt.date | None = None
) -> list[dt.date]:
    """Load every staged batch after the last logged one, in date order; return the batches loaded.

    All pending batches are applied in one set-based pass (see
    :mod:`martforge.plans.catchup`), which leaves the mart exactly as loading
    them one by one would.  They are logged together at the end, so a stopped
    run starts again from the last logged batch.
    Stops quietly when nothing is pending.  With ``upto``, batches after it
    stay pending.
    """
    after = watermark(spark, mart)
    sources = without_skipped(spark, sources, mart)
    batches = [b for b in pending_batches(sources, after) if upto is None or b <= upto]
    if not batches:
        return []
    load_batches(spark, sources, mart, after, batches)
    return batches


def load_batches_after(spark: SparkSession, sources: Sources, mart: str, start: dt.date) -> list[dt.date]:
    """Load every staged batch dated after ``start`` and leave out those before it that aren't loaded yet.

    The batches left out are noted in the mart, so no later load takes them
    or looks names up in them.  Refuses a start before the last logged batch.
    """
    after = watermark(spark, mart)
    if start < after:
        raise ValueError(f"batches up to {after} are already loaded; cannot start after {start}")
    if start > after:
        spark.createDataFrame([(start,)], "upto date").coalesce(1).write.mode("overwrite").parquet(
            f"{mart}/skipped/after={after}"
        )
    return load_pending_batches(spark, sources, mart)


def rollback_to_batch(spark: SparkSession, mart: str, batch: dt.date) -> list[dt.date]:
    """Take the mart back to its state right after ``batch``; return the batches taken back, latest first.

    Dimensions and facts are read as of the last loaded batch, so one log
    entry takes the later ones back.  Their facts are emptied afterwards; if
    that stops midway, running the rollback again finishes it.  Refuses a date
    that isn't loaded.
    """
    loaded = loaded_batches(spark, mart)
    if batch not in loaded:
        raise ValueError(f"{batch} is not a loaded batch")
    later = sorted((d for d in loaded if d > batch), reverse=True)
    if later:
        _log(spark, mart, {batch: {}}, taken_back=True)
    empty_after(spark, f"{mart}/skipped", "after", batch, inclusive=True)
    empty_after(spark, f"{mart}/fact_sales", "insert_date", batch)
    return later


def merge_dimensions(spark: SparkSession, mart: str) -> None:
    """Store the dimensions' versions of all loaded batches together.

    Readers then join only what later batches changed; what they see stays
    the same.  Worth running after many small batches, while no load runs.
    """
    batch = watermark(spark, mart)
    if batch != FLOOR:
        for name, dim in DIMENSIONS.items():
            merge_versions(spark, dim, f"{mart}/{name}", batch)


def load_dimension(spark: SparkSession, sources: Sources, mart: str, name: str) -> list[dt.date]:
    """Load every batch into dimension ``name`` of an empty mart, reading only the feeds it needs.

    Returns the batches.
    """
    dates = batch_dates(sources, catchup.DIMENSION_TABLES[name]).orderBy("batchid").collect()
    batches = [r[0] for r in dates]
    if batches:
        dim = DIMENSIONS[name]
        rows = stored(catchup.continue_dimension(name, sources, spark.createDataFrame([], dim.schema), 0), name)
        publish_versions(dim, rows, f"{mart}/{name}", FLOOR)
    return batches


def read_loaded(spark: SparkSession, mart: str) -> dict[str, DataFrame]:
    """The mart as of its last logged batch: the three dimensions and all facts."""
    w = watermark(spark, mart)
    out = state_as_of(spark, mart, w)
    out["fact_sales"] = facts_as_of(spark, mart, w)
    return out
