"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge; the component is its smallest node.

    ``edges`` has two id columns.  Each round links every node's larger
    neighbours to the smallest node near it, then every node's smaller
    neighbours likewise; the stars that remain are the components.  No group
    of neighbours is ever gathered in one place: the smallest is an
    aggregate, and the rest are joins.
    """
    x, y = edges.columns
    links = stored(
        edges.where(F.col(x) != F.col(y))
        .select(F.greatest(x, y).alias("u"), F.least(x, y).alias("v")).distinct(),
        "links",
    )
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large, "links")
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u")
        links = stored(
            small.select("u", F.col("m").alias("v"))
            .unionByName(small.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct(),
            "links",
        )
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
