"""Sharding by balanced label propagation.

Documents start on arbitrary shards.  In every round the members of a group
of linked documents vote for the shard that already holds most of them, and
move there as far as the shard has room for them; whole groups are admitted
or turned away, except those too large for a small share of a shard.  At the
end the shards' sizes are made even by moving documents without links first.

Votes are counts per group and shard, so no pair of documents is ever
listed.  The driver only sees one number for each shard.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.session import stored

ROUNDS = 3
# A group is split into units of at most this share of a shard, and moves as a whole up to the second.
UNIT_SHARE, WHOLE_SHARE = 0.5, 0.1
# Rows numbered within one window.
WINDOW_ROWS = 1 << 19


def by_shard(values: dict[int, float], shard: Column, otherwise: float = 0) -> Column:
    """The value that belongs to a shard number."""
    return F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in values.items() for x in kv]), shard), F.lit(otherwise))


def chance(*columns: str | Column) -> Column:
    """A number from 0 to 1 that depends on the columns alone."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / F.lit(float(1 << 30))


def propagate(items: DataFrame, shards: int, capacity: float) -> DataFrame:
    """One round or more of votes and moves for linked items (unit, unit_size, item, shard)."""
    closed: list[int] = []
    for number in range(ROUNDS):
        votes = items.groupBy("unit", "unit_size", "shard").agg(F.count("*").alias("members"))
        # A shard that turned groups away only counts for those that have most members there.
        counted = F.when(~F.col("shard").isin(closed) | (2 * F.col("members") > F.col("unit_size")), F.col("members"))
        wish = F.max_by("shard", F.struct(F.coalesce(counted, F.lit(0)), F.xxhash64("unit", "shard"))).alias("wish")
        wishes = stored(votes.groupBy("unit").agg(wish), "wishes")
        moves = votes.join(wishes, "unit").groupBy("wish").agg(
            F.sum(F.when(F.col("shard") == F.col("wish"), F.col("members"))).alias("stay"),
            F.sum(F.when(F.col("shard") != F.col("wish"), F.col("members"))).alias("arrive"),
        ).collect()
        admitted = {r["wish"]: min(1.0, max(0.0, capacity - (r["stay"] or 0)) / (r["arrive"] or 1)) for r in moves}
        if not admitted:
            break
        closed = [s for s, share in admitted.items() if share < 1]
        draw = F.when(F.col("unit_size") <= capacity * WHOLE_SHARE, chance("unit", F.lit(number)))
        moves_on = F.coalesce(draw, chance("item", F.lit(number))) < by_shard(admitted, F.col("wish"))
        items = stored(
            items.join(wishes, "unit").withColumn("shard", F.when(moves_on, F.col("wish")).otherwise(F.col("shard")))
            .drop("wish"), "labels",
        )
    return items


def even_out(items: DataFrame, shards: int) -> DataFrame:
    """``items`` with final ``shard`` and ``slot`` such that the shards' row counts differ by one at most.

    Within a shard, items of large units come first and those without links
    last.  Items beyond the shard's quota fill up the shards that lack some.
    Slots are numbered from 0 without gaps.
    """
    loads = {r["shard"]: r["count"] for r in items.groupBy("shard").count().collect()}
    total = sum(loads.values())
    quota = {s: total // shards + (s < total % shards) for s in range(shards)}
    surplus, lacking, first_free, extra, missing = {}, [], {}, 0, 0
    for s in range(shards):
        here = loads.get(s, 0)
        surplus[s] = extra
        extra += max(0, here - quota[s])
        if here < quota[s]:
            lacking.append((missing, s))
            first_free[s] = here - missing
            missing += quota[s] - here
    buckets = 1 + total // (shards * WINDOW_ROWS)
    order = F.struct(
        (-F.floor(F.log2(F.col("unit_size").cast("double")))).alias("size_class"),
        F.pmod(F.xxhash64("item"), F.lit(buckets)).alias("bucket"),
    )
    placed = items.withColumn("chunk", order)
    chunks = placed.groupBy("shard", "chunk").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select("shard", "chunk", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("item", "doc_id")) - 1
    ranked = placed.withColumn("within", within).join(offsets, ["shard", "chunk"]).withColumn(
        "place", F.col("within") + F.col("offset")
    )
    over = F.col("place") - by_shard(quota, F.col("shard"))
    index = over + by_shard(surplus, F.col("shard"))
    target = reduce(lambda c, x: F.when(index >= x[0], F.lit(x[1])).otherwise(c), lacking, F.lit(0))
    moved = ranked.withColumn("index", F.when(over >= 0, index)).withColumn("target", F.when(over >= 0, target))
    return moved.withColumn("shard", F.coalesce("target", "shard")).withColumn(
        "slot", F.when(F.col("index").isNull(), F.col("place"))
        .otherwise(F.col("index") + by_shard(first_free, F.col("target"))).cast("bigint")
    ).drop("chunk", "within", "offset", "place", "index", "target", "unit", "unit_size", "item")


def assign_shards(documents: DataFrame, shards: int, group: str) -> DataFrame:
    """``documents`` with ``shard`` (from 0) and ``slot`` (from 0, gapless in the shard).

    Rows that share a value in the bigint column ``group`` are linked and
    brought together where the quotas allow; rows without a value have no
    links.  Row counts of shards differ by one at most.  ``documents`` needs
    ``doc_id`` to tell rows apart; repeated rows are placed one by one.
    """
    total = documents.count()
    capacity = max(1.0, total / shards)
    rows = documents.withColumn("item", F.xxhash64("doc_id", group))
    sizes = documents.where(F.col(group).isNotNull()).groupBy(group).agg(F.count("*").alias("n")).where("n > 1")
    pieces = F.ceil(F.col("n") / F.lit(max(1.0, capacity * UNIT_SHARE)))
    start = F.pmod(F.xxhash64("item", F.lit(0)), F.lit(shards)).cast("int")
    units = stored(
        rows.join(sizes, group, "left").select(
            *rows.columns,
            F.when(F.col("n").isNotNull(), F.xxhash64(group, F.pmod("item", pieces))).alias("unit"),
            F.coalesce(F.ceil(F.col("n") / pieces), F.lit(1)).alias("unit_size"), start.alias("shard"),
        ),
        "units",
    )
    linked = propagate(units.where("unit is not null"), shards, capacity)
    labelled = linked.select(*units.columns).unionByName(units.where("unit is null"))
    return even_out(stored(labelled, "labelled"), shards)
