"""Near-duplicates by SimHash fingerprints.

A text's fingerprint takes each of 64 bits from the majority among the hashes
of its word shingles.  To find fingerprints that differ in few bits, each is
mapped to the bit counts of its sixteen 4-bit segments.  The Manhattan
distance between two such points never exceeds the number of differing bits,
so only points on near grid cells are compared, and then exactly.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.batches import add_columns
from martforge.llm.components import connected_components
from martforge.session import stored

SEED = 42
SEGMENTS = 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit number; zero without words.

    Words are runs of other characters than ASCII white space, with A to Z in
    lower case; fewer words than a shingle holds make one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*[words[i:] for i in range(shingle)]) if len(words) > shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in map(b" ".join, shingles)], "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, 1 + len(hashes) // 4096):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprint(documents: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """``documents`` with ``simhash``, the fingerprint of each text as a bigint."""

    def start():
        return lambda texts: [[fingerprint(t, shingle) for t in texts]]

    return add_columns(documents, [text], {"simhash": "bigint"}, start)


def segment_counts(half: Column) -> Column:
    """The bit count of each 4-bit segment of a 32-bit number, itself written in that segment's four bits."""
    pairs = half - F.shiftright(half, 1).bitwiseAND(F.lit(0x55555555))
    return pairs.bitwiseAND(F.lit(0x33333333)) + F.shiftright(pairs, 2).bitwiseAND(F.lit(0x33333333))


def near_fingerprints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct values in ``simhash`` that differ in 1 to ``distance`` bits.

    Of two points at a Manhattan distance of at most ``distance``, the halves
    with eight segments each cannot both differ by more than half of it.  So
    for each half, the cells within ``distance // 2`` steps of a point are
    joined with the cells that points lie on.  ``distance`` is 3 or less.
    """
    if not 0 <= distance <= 3:
        raise ValueError("the grid reaches up to three differing bits")
    bits = F.col("simhash")
    halves = F.array(*[
        F.struct(F.lit(i).alias("half"), segment_counts(h).alias("cell"))
        for i, h in enumerate((bits.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(bits, 32)))
    ])
    points = prints.select("simhash", F.explode(halves).alias("p")).select("simhash", "p.half", "p.cell")
    steps = [0] + [sign * (1 << 4 * s) for s in range(SEGMENTS // 2) for sign in (1, -1) if distance > 1]
    reached = points.select(
        F.col("simhash").alias("a"), "half", F.explode(F.array(*[F.col("cell") + F.lit(s) for s in steps])).alias("cell")
    )
    b = F.col("simhash")
    differing = F.bit_count(F.col("a").bitwiseXOR(b))
    return reached.join(points, ["half", "cell"]).where((F.col("a") < b) & (differing <= distance)).select(
        "a", b.alias("b")
    ).distinct()


def near_duplicate_groups(
    documents: DataFrame, shingle: int = 3, distance: int = 3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per row of ``documents``: its id, ``simhash`` and ``component_id``.

    Texts whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest id reachable over links, the row's own
    included.  Texts without words have fingerprint zero and are linked like
    any other.  Rows without an id take part, but never name a component.
    """
    printed = stored(
        add_fingerprint(documents.select(doc_id, text), text, shingle).select(F.col(doc_id).alias("doc_id"), "simhash"),
        "fingerprints",
    )
    # Copies share a fingerprint; the search and the components only see distinct ones.
    classes = stored(printed.groupBy("simhash").agg(F.min("doc_id").alias("node")), "fingerprint-classes")
    pairs = near_fingerprints(classes.select("simhash"), distance)
    named = pairs.join(classes.select(F.col("simhash").alias("a"), F.col("node").alias("x")), "a").join(
        classes.select(F.col("simhash").alias("b"), F.col("node").alias("y")), "b"
    )
    members = connected_components(named.where("x is not null and y is not null").select("x", "y"))
    components = classes.join(members, "node", "left").select(
        "simhash", F.coalesce("component", "node").alias("component_id")
    )
    return printed.join(components, "simhash").select(F.col("doc_id").alias(doc_id), "simhash", "component_id")
