"""Set-based loading of many batches onto a stored mart in one pass.

Loading batches one by one repeats the same joins for every batch.  Here
all pending batches are applied together, starting from the mart as stored
after the last logged batch W:

* type 2: each key's open version at W seeds the key's sequence of
  deliveries; a delivery opens a version when it differs from the previous
  element of the sequence (the open version before it);
* type 1: each product's row in force is the latest delivery, or the stored
  row when none came after W;
* facts: each sale id's first passing delivery after W, unless already
  loaded, bound to the versions in force right after its batch.

The versions that the batches open and replace are stored once each
(:mod:`martforge.plans.versions`), and every batch gets its own fact partition,
all before any of the batches is logged; the result equals loading the batches
one after another.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions.compare import differs
from martforge.operators.checks import check_references, check_unique, union_all
from martforge.operators.keys import assign_dense_keys
from martforge.plans import facts, prepare
from martforge.plans.audits import domain_report
from martforge.plans.retail import Sources
from martforge.plans.versions import DIMENSIONS, Dimension, publish, publish_versions, read_or_empty, with_interval
from martforge.session import stored


def scd2_continue_versions(
    state: DataFrame,
    rows: DataFrame,
    key: str,
    sk: str,
    tracked: list[str],
) -> DataFrame:
    """The versions that applying every batch of ``rows`` (one row per key and
    batch) to ``state`` leaves open or opens, before new versions get keys.

    Each key's open version in ``state`` seeds its sequence (``_seed``); a
    delivery opens a version when it differs from the element before it.
    ``_next_start`` is the start of the version that replaced a row.
    """
    seed = state.where(F.col("is_current")).select(
        F.col(key), *[F.col(t) for t in tracked], F.col("start_date").alias("batchid"),
        F.col(sk), F.lit(True).alias("_seed"),
    )
    incoming = rows.select(
        F.col(key), *[F.col(t) for t in tracked], F.col("batchid"), F.lit(None).cast("bigint").alias(sk),
        F.lit(False).alias("_seed"),
    )
    seq = seed.unionByName(incoming)
    by_key = Window.partitionBy(key).orderBy("batchid")
    prev = F.lag(F.struct(*[F.col(t) for t in tracked])).over(by_key)
    has_prev = F.lag(F.col("batchid")).over(by_key).isNotNull()
    opens = F.col("_seed") | ~has_prev | differs([prev[t] for t in tracked], [F.col(t) for t in tracked])
    kept = seq.withColumn("_opens", opens).where("_opens")
    return kept.withColumn("_next_start", F.lead("batchid").over(by_key))


def scd2_continue_keys(versions: DataFrame, dim: Dimension, top_key: int) -> DataFrame:
    """The rows of :func:`scd2_continue_versions` as versions to store: new ones take
    keys after ``top_key`` in (start, key) order."""
    fresh = assign_dense_keys(versions.where("not _seed").drop(dim.sk), ["batchid", dim.key], dim.sk, offset=top_key)
    both = versions.where("_seed").unionByName(fresh.select(*versions.columns))
    return both.withColumnsRenamed({"batchid": dim.start, "_next_start": "replaced_on"}).select(*dim.stored.names, "replaced_on")


def product_versions_continue(state: DataFrame, deliveries: DataFrame, top_key: int) -> DataFrame:
    """Product rows after applying ``deliveries`` (batches after W) to ``state``, each until its ``replaced_on``.

    Products new to the dimension get keys in (first batch, product id) order.
    """
    first_new = deliveries.groupBy("product_id").agg(F.min("batchid").alias("first_after"))
    stored = state.join(first_new, "product_id", "left").withColumnRenamed("first_after", "replaced_on")
    known = state.select("product_id", "sk_product")
    unknown = first_new.join(known, "product_id", "left_anti")
    new_keys = assign_dense_keys(unknown, ["first_after", "product_id"], "sk_product", offset=top_key)
    all_keys = known.unionByName(new_keys.select("product_id", "sk_product"))
    delivered = deliveries.join(all_keys, "product_id").withColumnsRenamed(
        {"batchid": "insert_date", "valid_until": "replaced_on"}
    )
    return stored.unionByName(delivered.select(*stored.columns))


def _restrict(sources: Sources, after: dt.date, upto: dt.date) -> Sources:
    """Feeds of the batches in (after, upto]; categories keep earlier batches for carry-forward."""
    window = (F.col("batchid") > F.lit(after)) & (F.col("batchid") <= F.lit(upto))
    out = sources.where_batch(window)
    out.categories = sources.categories.where(F.col("batchid") <= F.lit(upto))
    return out


# The staged tables that each dimension is made from.
DIMENSION_TABLES = {
    "dim_product": ("products", "categories"),
    "dim_customer": ("customers", "cities", "countries"),
    "dim_employee": ("employee", "cities", "countries"),
}


def continue_dimension(name: str, src: Sources, state: DataFrame, top_key: int) -> DataFrame:
    """The versions of dimension ``name`` in force in ``state`` and those that the batches of ``src``
    open after it, each with the batch that replaced it (``replaced_on``)."""
    dim = DIMENSIONS[name]
    if name == "dim_product":
        by_product = Window.partitionBy("product_id").orderBy("batchid")
        deliveries = prepare.prepared_products(src).withColumn("valid_until", F.lead("batchid").over(by_product))
        return product_versions_continue(state, deliveries, top_key)
    if name == "dim_customer":
        rows, tracked = prepare.prepared_customers(src), prepare.CUSTOMER_TRACKED
    else:
        rows, tracked = prepare.prepared_employees(src), prepare.EMPLOYEE_TRACKED
    # Written once, so that numbering the new versions doesn't prepare the rows again.
    versions = stored(scd2_continue_versions(state, rows, dim.key, dim.sk, tracked), name)
    return scd2_continue_keys(versions, dim, top_key)


class IntegrityError(RuntimeError):
    """A loaded batch broke a key or reference rule; it was not logged."""


def raise_on_problems(rows: dict[str, DataFrame], added: DataFrame, keys: dict[str, int], after: dt.date) -> None:
    """Fail the load when a new key repeats or a new fact names a missing dimension row.

    The log records the largest key after each batch (``keys``), so keys are
    unique for good if the new ones are among themselves and all larger.
    Only new rows and versions in force are read, never a whole dimension.
    """
    problems = [check_unique(added, "fact_sales", "sales_id").select(F.col("table_name").alias("what"), "value")]
    for name, versions in rows.items():
        dim = DIMENSIONS[name]
        new = versions.where(F.col(dim.start) > F.lit(after))
        if name == "dim_product":
            # A product keeps its key in every version, and no two products share one.
            held = versions.groupBy("product_id").agg(F.min(dim.sk).alias(dim.sk), F.max(dim.sk).alias("_top"))
            problems.append(held.where(f"{dim.sk} <> _top").select(F.lit("product_id").alias("what"), F.col("product_id").cast("string").alias("value")))
            new = held
        else:
            low = new.where(F.col(dim.sk) <= keys[dim.sk])
            problems.append(low.select(F.lit(dim.sk).alias("what"), F.col(dim.sk).cast("string").alias("value")))
        problems.append(check_unique(new, name, dim.sk).select(F.col("table_name").alias("what"), "value"))
        problems.append(
            check_references(added, dim.sk, versions, dim.sk).select(F.col("key_name").alias("what"), F.col("value").cast("string"))
        )
    found = union_all(problems).limit(5).collect()
    if found:
        raise IntegrityError(f"batches after {after} break key rules: {found}")


def load_range(
    spark: SparkSession,
    sources: Sources,
    mart: str,
    state: dict[str, DataFrame],
    loaded_ids: DataFrame,
    keys: dict[str, int],
    after: dt.date,
    batches: list[dt.date],
) -> dict[dt.date, dict[str, int]]:
    """Apply ``batches`` (all pending batches after ``after``, ascending) to ``state``.

    Writes the dimension versions that the batches open, every batch's fact
    partition and domain report, and checks the new rows' keys; returns the
    largest surrogate keys after each batch, for the log.
    """
    upto = batches[-1]
    src = _restrict(sources, after, upto)
    rows = {}
    for name, dim in DIMENSIONS.items():
        rows[name] = stored(continue_dimension(name, src, state[name], keys[dim.sk]), name)
        publish_versions(dim, rows[name], f"{mart}/{name}", after)
    customers, employees = (with_interval(DIMENSIONS[n], rows[n]) for n in ("dim_customer", "dim_employee"))
    products = rows["dim_product"].withColumnsRenamed({"insert_date": "valid_from", "replaced_on": "valid_until"})

    first = facts.not_loaded(facts.first_deliveries(src), prepare.typed_sales(src), loaded_ids)
    bound = facts.bind_sales(first, customers, employees, products)
    publish(bound.select(*facts.FACT_COLUMNS), f"{mart}/fact_sales", "insert_date", after, order="sales_id")

    report = domain_report(sources.where_batch((F.col("batchid") > F.lit(after)) & (F.col("batchid") <= F.lit(upto))))
    publish(report.withColumnRenamed("batchid", "batch_date"), f"{mart}/domain_report", "batch_date", after)

    written = read_or_empty(spark, f"{mart}/fact_sales", facts.FACT_SCHEMA)
    raise_on_problems(rows, written.where(F.col("insert_date") > F.lit(after)), keys, after)

    # Largest key opened in each batch (at most one row per batch), then a running maximum.
    per_batch = union_all([
        rows[name].groupBy(F.col(dim.start).alias("b")).agg(F.lit(dim.sk).alias("k"), F.max(dim.sk).alias("m"))
        for name, dim in DIMENSIONS.items()
    ]).collect()
    opened = {(r["k"], r["b"]): int(r["m"]) for r in per_batch}
    out = {}
    running = dict(keys)
    for b in batches:
        for name in running:
            running[name] = max(running[name], opened.get((name, b), 0))
        out[b] = dict(running)
    return out
