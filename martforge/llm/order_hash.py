"""Document fingerprints by Order MinHash, which follow edit distance.

A text is the sequence of its word k-mers.  The n-th occurrence of a k-mer
counts as an element of its own, so repeats matter.  Elements are dealt into
slots by hash and the smallest of each slot is selected.  Two slots make one
value of the fingerprint: their elements, put back in text order, are hashed
together.  Two texts agree in a value when they share both elements and the
elements' order.

Everything is built from SQL functions.  K-mers are produced, numbered and
reduced within the task that holds the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.session import stored

KMER = 3
VALUES = 64
# Characters of text that a task should hold.
TASK_CHARS = 1 << 23


def word_hashes(text: Column) -> Column:
    """Hashes of the white-space separated words of a text."""
    return F.transform(F.filter(F.split(text, r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w))


def kmer_hashes(words: str, k: int = KMER) -> Column:
    """A hash for every word and the ``k - 1`` words after it, from a column of word hashes.

    At the end of the text there are fewer words to follow.
    """
    following = [lambda i, n=n: F.get(F.col(words), i + F.lit(n)) for n in range(1, k)]
    return F.transform(words, lambda w, i: F.xxhash64(w, *[f(i) for f in following]))


def order_min_hash(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One row per distinct combination of ``keys``, with its ``fingerprint``.

    The fingerprint is a sorted array of up to ``VALUES`` integers: a value's
    number in the upper and its hash in the lower 16 bits.  Values whose slots
    no element fell into are left out, so a missing or empty text has an empty
    array.  Rows that share their keys count as one text.  Texts already
    partitioned by some of the keys are not moved.
    """
    # The words are a column of their own, so that they are not hashed anew for every k-mer.
    words = texts.select(*keys, word_hashes(F.coalesce(F.col(text), F.lit(""))).alias("words"))
    kmers = words.select(*keys, F.posexplode_outer(kmer_hashes("words")).alias("pos", "kmer"))
    # The k-mer comes first, so that sorting mostly compares one number.
    nth = F.row_number().over(Window.partitionBy("kmer", *keys).orderBy("pos"))
    ranked = kmers.select(*keys, "pos", F.when(F.col("kmer").isNotNull(), F.xxhash64("kmer", nth)).alias("rank"))
    # The upper half of the hash and the position in one number, whose minimum selects the element.
    element = F.shiftright("rank", 32) * F.lit(1 << 32) + F.col("pos")
    odd = F.col("rank").bitwiseAND(F.lit(1)) == 1
    slots = ranked.groupBy(*keys, F.shiftright("rank", 1).bitwiseAND(F.lit(VALUES - 1)).alias("value")).agg(
        F.min(F.when(odd, element)).alias("x"), F.min(F.when(~odd, element)).alias("y")
    )
    hashes = [F.shiftright(c, 32) for c in ("x", "y")]
    x_first = F.col("x").bitwiseAND(F.lit(0xFFFFFFFF)) < F.col("y").bitwiseAND(F.lit(0xFFFFFFFF))
    joined = F.when(x_first, F.xxhash64(*hashes)).otherwise(F.xxhash64(*reversed(hashes)))
    packed = (F.col("value") * F.lit(1 << 16) + joined.bitwiseAND(F.lit(0xFFFF))).cast("int")
    return slots.groupBy(*keys).agg(F.sort_array(F.collect_list(packed)).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The share of values in which two fingerprints agree, among those filled in either; 1 if none is."""
    numbers = [F.transform(f, lambda v: F.shiftright(v, 16)) for f in (a, b)]
    filled = F.size(F.array_union(*numbers))
    return F.when(filled == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / filled)


def written(fingerprint: Column) -> Column:
    """A fingerprint as text, six hexadecimal digits for each value."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda v: F.lpad(F.hex(v), 6, "0")), ""))


def next_ids(documents: DataFrame) -> DataFrame:
    """``documents`` with ``next_id``, the next smaller ``doc_id``; the smallest is followed by the largest.

    Ids should be unique; rows without one are left out.  They are sorted
    into ranges, and neighbours across ranges come from a table with one row
    for each range.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(
        documents.where("doc_id is not null").repartitionByRange(parts, "doc_id")
        .withColumn("part", F.spark_partition_id()), "id-ranges",
    )
    ends = ranged.groupBy("part").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    by_range = Window.orderBy("part")
    every = by_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = ends.select("part", F.coalesce(F.lag("high").over(by_range), F.max("high").over(every)).alias("before"))
    within = F.lag("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return ranged.withColumn("within", within).join(F.broadcast(before), "part").select(
        *documents.columns, F.coalesce("within", "before").alias("next_id")
    )


def with_edited_text(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``next_id``, ``text`` and ``edited``: the text with its last third replaced.

    The replacement is the beginning of the next document's text (see
    :func:`next_ids`), as long as the part removed, or all of it.  Missing
    texts count as empty.  The result is partitioned by ``doc_id``.
    """
    third = F.coalesce(F.floor(F.length("text") / 3), F.lit(0)).cast("int").alias("third")
    wanted = next_ids(documents.select("doc_id", third))
    chars = wanted.agg(F.sum("third")).first()[0] or 0
    parts = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + 3 * chars // TASK_CHARS)
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartition(parts, "doc_id")
    asked = wanted.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("for_id"), "third")
    beginnings = docs.join(asked.repartition(parts, "doc_id").hint("merge"), "doc_id").select(
        F.col("for_id").alias("doc_id"), F.col("doc_id").alias("next_id"), "third",
        F.expr("left(text, third)").alias("beginning"),
    )
    kept = F.expr("left(text, length(text) - third)")
    return docs.join(beginnings.repartition(parts, "doc_id").hint("merge"), "doc_id").select(
        "doc_id", "next_id", "text", F.concat(kept, "beginning").alias("edited")
    )
