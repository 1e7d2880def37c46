"""Spelling variants: which words of a corpus are most likely misspellings of more frequent ones.

Words that differ by one letter share their first or their second half.  Each
word therefore searches twice: among words with the same first half, allowing
one error after it, and, read backwards, among words with the same second half.
Spark brings the words that share a half together; within a task they are
searched through suffix ranks (:mod:`martforge.llm.suffix_ranks`).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.batches import ddl, record_batch, text_slices
from martforge.llm.suffix_ranks import SuffixRanks
from martforge.session import stored

LETTER = "A-Za-zÀ-ÿ"
LEAST_LENGTH = 7
LEAST_COUNT = 2
# A word's form is this many times as frequent as the word.
TIMES_AS_FREQUENT = 10
# Words that a task indexes, about, and the size from which a group of words with the same half is split.
INDEXED_AT_ONCE = 50_000
SPLIT_ABOVE = 10_000


def count_words(documents: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): how often each word of at least ``LEAST_LENGTH`` letters occurs in all texts.

    Words are unbroken runs of Latin letters; only A to Z are lower-cased.
    """
    run = re.compile(f"[{LETTER}]{{{LEAST_LENGTH},}}")
    fields = {"word": "string", "n": "bigint"}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            words = Counter()
            for t in batch.column(text).to_pylist():
                # Bytes are lower-cased as ASCII, which leaves accented letters as they are.
                words.update(run.findall((t or "").encode().lower().decode()))
            yield record_batch(fields, [list(words), list(words.values())])

    return documents.select(text).mapInArrow(count, ddl(fields)).groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, n_near, best) for distinct ``words`` (word, n) of at least two letters.

    ``n_near`` counts the words that differ by exactly one inserted, deleted
    or replaced letter; ``best`` is the most frequent of them as a struct of
    its negative count and itself, null if there is none.
    """
    # Forwards, a word of length m asks for its first floor(m/2) letters; words of length m-1 to m+1 ask for
    # floor((m-1)/2) to floor((m+1)/2), so it is held under both.  Backwards, the longer half counts.
    size = F.length("word")
    sides = [
        words.select(
            "word", "n", F.lit(back).alias("backwards"), F.floor((size + back) / 2).alias("asked"),
            F.explode(F.array(F.floor((size + back - 1) / 2), F.floor((size + back + 1) / 2))).alias("half"),
            (F.reverse("word") if back else F.col("word")).alias("read"),
        )
        for back in (0, 1)
    ]
    rows = sides[0].unionByName(sides[1]).select(
        "word", "n", "backwards", "half", F.expr("left(read, int(half))").alias("part"),
        (F.col("asked") == F.col("half")).alias("asks"),
    )
    # A large group is cut into shares, and every share that asks meets every share that is held in a block of its own.
    key = ["backwards", "half", "part"]
    large = rows.groupBy(*key).count().where(F.col("count") > SPLIT_ABOVE).select(
        *key, F.ceil(F.col("count") / SPLIT_ABOVE).alias("shares")
    )
    rows = rows.join(large, key, "left").withColumn("shares", F.coalesce("shares", F.lit(1).cast("bigint")))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("word"), "shares"))
    blocks = F.expr("""array_union(
        transform(sequence(0, shares - 1), asking -> own * shares + asking),
        if(asks, transform(sequence(0, shares - 1), held -> held * shares + own), array()))""")
    dealt = rows.withColumn("block", F.explode(blocks)).select(
        "word", "n", *key, "block", (F.col("asks") & (F.col("block") % F.col("shares") == F.col("own"))).alias("asks"),
        (F.floor(F.col("block") / F.col("shares")) == F.col("own")).alias("held"),
    )
    dealt = dealt.repartition(4 * words.count() // INDEXED_AT_ONCE + 1, *key, "block").drop("part")
    fields = {"word": "string", "n": "bigint", "n_near": "bigint", "near_n": "bigint", "near": "string"}
    found = dealt.mapInArrow(lambda batches: search(list(batches), fields), ddl(fields))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("minus_n"), "near")))
    return found.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best.alias("best"))


def search(batches: list[pa.RecordBatch], fields: dict[str, str]) -> Iterator[pa.RecordBatch]:
    """Per asking word: how many of the held words are near it, and the most frequent of them."""
    if not sum(b.num_rows for b in batches):
        return
    rows = pa.Table.from_batches(batches)
    backwards = rows["backwards"].to_numpy()
    for side in (0, 1):
        part = rows.filter(pa.array(backwards == side))
        if not part.num_rows:
            continue
        words, n, half = np.array(part["word"].to_pylist(), object), part["n"].to_numpy(), part["half"].to_numpy()
        read = np.array([w[::-1] for w in words], object) if side else words
        # Words are found only within their group: the same half and the same block.
        marks = np.unique(np.stack([half, part["block"].to_numpy()]), axis=1, return_inverse=True)[1].ravel()
        asks, held = np.flatnonzero(part["asks"].to_numpy()), np.flatnonzero(part["held"].to_numpy())
        if not len(asks):
            continue
        one, other = np.empty((2, 0), np.int64)
        if len(held):
            one, other = SuffixRanks(read[held], marks[held]).one_error(read[asks], marks[asks], half[asks])
        one, other = asks[one.astype(np.int64)], held[other.astype(np.int64)]
        if side:
            # Pairs that agree in the first half as well were found from there.
            new = np.array([a[: len(a) // 2] != b[: len(a) // 2] for a, b in zip(words[one], words[other])], bool)
            one, other = one[new], other[new]
        counts = np.bincount(one, minlength=len(words))[asks]
        best: dict[int, tuple[int, str]] = {}
        for a, b in zip(one.tolist(), other.tolist()):
            candidate = (-int(n[b]), words[b])
            best[a] = min(best.get(a, candidate), candidate)
        chosen = [best.get(a) for a in asks.tolist()]
        yield record_batch(fields, [
            words[asks].tolist(), n[asks].tolist(), counts.tolist(),
            [c and -c[0] for c in chosen], [c and c[1] for c in chosen],
        ])


def spelling_variants(words: DataFrame) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for every word of ``words`` (word, n) seen at least ``LEAST_COUNT`` times.

    The form of a word is the most frequent word near it (of equally frequent
    ones, the first in code-point order), if it is ``TIMES_AS_FREQUENT`` times
    as frequent; else null.  The root follows forms to the last; a word
    without a form is its own root.  Words are distinct and have at least two
    letters; other columns are dropped.
    """
    found = near_words(stored(words.where(F.col("n") >= LEAST_COUNT).select("word", "n"), "words"))
    taken = -F.col("best.minus_n") >= TIMES_AS_FREQUENT * F.col("n")
    found = stored(found.select(
        "word", "n", "n_near", F.when(taken, F.col("best.near")).alias("form"),
        F.when(taken, -F.col("best.minus_n")).alias("form_n"),
    ), "forms")
    formed = found.where("form is not null")
    steps = formed.select(F.col("word").alias("step"), F.col("form").alias("next"))
    # Each form is many times as frequent as the last word, so chains are short at every size.
    most = found.agg(F.max("n")).first()[0] or 1
    roots = formed.select("word", F.col("form").alias("root"))
    for _ in range(int(math.log(most / LEAST_COUNT, TIMES_AS_FREQUENT) + 1e-9) - 1 if most > LEAST_COUNT else 0):
        roots = roots.join(steps, F.col("root") == F.col("step"), "left").select(
            "word", F.coalesce("next", "root").alias("root")
        )
    return found.join(roots, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")
    )
