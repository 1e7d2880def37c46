"""Alignment of the tokens of two tokenizers over a corpus.

Short texts are aligned whole.  Very long ones are dealt to many tasks as byte
ranges, whose fragments (:mod:`martforge.llm.token_fragments`) a tree of joins
composes.  How often two token ids are linked is then counted over all texts:
the frequent pairs, whose number has a fixed bound, are looked up in memory,
and all others are joined.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martforge.llm.batches import slices, text_slices
from martforge.llm.token_fragments import EDGE, Aligner, Fragment, windows
from martforge.session import stored

# Characters of a byte range; longer texts are cut.
RANGE = 50_000
# Fragments composed by one task at a time.
FAN_IN = 8
# Pairs with at least this share of all links are held in memory, so at most its inverse.
FREQUENT = 1 / 300_000

COUNTS = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint"
ALIGNED = f"{COUNTS}, groups string, pairs array<bigint>, pair_links array<bigint>"
FRAGMENT = (
    f"closed boolean, a1 array<bigint>, b1 array<bigint>, {COUNTS}, groups string, pairs array<bigint>, "
    "counts array<bigint>, a2 array<bigint>, b2 array<bigint>"
)


def vocabulary_size(piece_model: bytes) -> int:
    return sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.astype(np.int64)))


def align_short(aligner: Aligner, ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
    """Whole texts; those that are empty or that a tokenizer alters have no tokens."""
    none = np.empty(0, np.int64)
    tokens = [t or (none, none) for t in aligner.encode([" " + t if t else "" for t in texts])]
    s = aligner.summarise(tokens)
    sizes = [pa.array([len(t[side]) for t in tokens], pa.int64()) for side in (0, 1)]
    columns = [ids, *sizes, pa.array(s.n_groups), pa.array(s.n_links), s.groups, lists(s.pairs, s.offsets), lists(s.counts, s.offsets)]
    names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "pair_links"]
    return pa.RecordBatch.from_arrays(columns, names=names)


def written(rows: list[dict], schema: str) -> pa.RecordBatch:
    """Rows of a fragment table as an Arrow batch."""
    types = {"bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "array<bigint>": pa.list_(pa.int64())}
    fields = [part.strip().split(" ") for part in schema.split(",")]
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, types[kind]) for name, kind in fields]))


def composed(aligner: Aligner, parts: list[dict]) -> dict:
    """One fragment from neighbours in order; null fields if any of them could not be aligned."""
    if any(p["closed"] is None for p in parts):
        return dict.fromkeys(Fragment._fields)
    return reduce(aligner.compose, [Fragment(*(p[f] for f in Fragment._fields)) for p in parts])._asdict()


def align_tokens(documents: DataFrame, byte_vocabulary: str, piece_model: bytes, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its id, token counts, groups and links of the tokens of A (byte-level) and B (pieces).

    ``groups`` lists, in order, the ids of A and B between common ends
    (``a1,a2|b1;a3|b2,b3``).  Each A and B token whose bytes overlap are
    linked; ``pairs`` holds a * (number of pieces) + b for linked ids, and
    ``pair_links`` how many links that entry stands for.  Missing and empty
    texts, and those with characters that a tokenizer alters, have no tokens.
    Ids may repeat or be missing; each row is aligned by itself.
    """
    id_type = documents.schema[id].dataType

    def typed(ddl: str) -> StructType:
        return StructType(StructType().add("id", id_type).fields + StructType.fromDDL(ddl).fields)

    rows = documents.select(F.col(id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    is_long = F.length("text") > RANGE

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_vocabulary, piece_model)
        for batch in text_slices(batches, "text", 500_000):
            yield align_short(aligner, batch["id"], batch["text"].to_pylist())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            for doc, whole in zip(batch["id"], batch["text"].to_pylist()):
                found, key = windows(whole, RANGE), uuid.uuid4().hex
                for n, (window, low, high) in enumerate(found):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc.as_py()], doc.type), *(pa.array([x]) for x in (key, n, window, low, high))],
                        names=["id", "key", "part", "text", "low", "high"],
                    )

    def per_row(make, schema: str, passed: list[str]):
        """A stage that makes one row, of much data, from each row."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            aligner = Aligner(byte_vocabulary, piece_model)
            for batch in batches:
                for row in range(batch.num_rows):
                    one = batch.slice(row, 1)
                    made = written([make(aligner, {c: one[c][0].as_py() for c in one.schema.names})], schema)
                    yield pa.RecordBatch.from_arrays([*(one[c] for c in passed), *made.columns], names=passed + made.schema.names)

        return run

    def align_range(aligner: Aligner, r: dict) -> dict:
        found = aligner.fragment(r["text"], r["low"], r["high"])
        return found._asdict() if found else {}

    def finish(aligner: Aligner, r: dict) -> dict:
        whole = composed(aligner, [EDGE._asdict(), *r["parts"], EDGE._asdict()])
        return (whole if whole["closed"] else EDGE._asdict()) | {"pair_links": whole["counts"] if whole["closed"] else []}

    aligned = rows.where(~is_long).mapInArrow(short, typed(ALIGNED))
    ranges = stored(rows.where(is_long).mapInArrow(cut, typed("key string, part bigint, text string, low bigint, high bigint")), "ranges")
    parts = ranges.agg(F.max("part")).first()[0]
    if parts is not None:
        schema = typed("key string, part bigint, " + FRAGMENT)
        place = ["id", "key", "part"]
        fragments = ranges.repartition("key", "part").mapInArrow(per_row(align_range, FRAGMENT, place), schema)
        while True:
            grouped = fragments.groupBy("key", F.expr(f"part div {FAN_IN}").alias("part")).agg(
                F.first("id").alias("id"), F.sort_array(F.collect_list(F.struct("part", *Fragment._fields))).alias("parts")
            )
            parts //= FAN_IN
            if not parts:
                break
            fragments = grouped.mapInArrow(per_row(lambda a, r: composed(a, r["parts"]), FRAGMENT, place), schema)
        # The last composition also finishes the text, so that no task needs two Python workers.
        aligned = aligned.unionByName(grouped.mapInArrow(per_row(finish, ALIGNED, ["id"]), typed(ALIGNED)))
    return aligned.withColumnRenamed("id", id)


def summed(pairs: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs in order, with their links added up."""
    distinct, at = np.unique(pairs, return_inverse=True)
    return distinct, np.bincount(at, links, len(distinct)).astype(np.int64)


def flat(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False)


def pair_counts(aligned: DataFrame, pieces: int) -> DataFrame:
    """(pair, n, best): how many links of all documents each pair has, and whether its B id has no more frequent one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in summed(flat(batch["pairs"]), flat(batch["pair_links"]))], names=["pair", "n"])

    counts = aligned.select("pairs", "pair_links").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = stored(counts, "pairs").withColumn("b", F.col("pair") % pieces)
    # One row per piece of the vocabulary, which does not grow with the corpus.
    highest = F.broadcast(counts.groupBy("b").agg(F.max("n").alias("highest")))
    return counts.join(highest, "b").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def score_links(aligned: DataFrame, pieces: int) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of its pairs.

    A pair of ids counts as often as it is linked in all documents.
    ``n_best`` is the number of a document's links whose pair is the most
    frequent of its B id, ties included; ``count_sum`` adds up the counts of
    the document's links.  ``pieces`` is the size of B's vocabulary.
    """
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = pair_counts(aligned, pieces)
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where(F.col("n") >= total * FREQUENT).toArrow().sort_by("pair")
    known, known_n, known_best = (frequent[c].to_numpy() for c in ("pair", "n", "best"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            pairs, links = flat(batch["pairs"]), flat(batch["pair_links"])
            rows = np.repeat(np.arange(batch.num_rows), batch["pairs"].value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            best, sums = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(best, rows[found], links[found] * known_best[at[found]])
            np.add.at(sums, rows[found], links[found] * known_n[at[found]])
            ends = np.concatenate([[0], np.cumsum(np.bincount(rows[~found], minlength=batch.num_rows))])
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(best), pa.array(sums), lists(pairs[~found], ends), lists(links[~found], ends)],
                names=["row", "n_best", "count_sum", "pairs", "pair_links"],
            )

    schema = "row bigint, n_best bigint, count_sum bigint, pairs array<bigint>, pair_links array<bigint>"
    looked_up = stored(aligned.select("row", "pairs", "pair_links").mapInArrow(look_up, schema), "looked_up")
    rare = looked_up.select("row", F.inline(F.arrays_zip("pairs", "pair_links"))).join(
        counts, F.col("pairs") == F.col("pair")
    ).select("row", (F.col("pair_links") * F.col("best").cast("int")).alias("n_best"), (F.col("pair_links") * F.col("n")).alias("count_sum"))
    scores = looked_up.select("row", "n_best", "count_sum").unionByName(rare).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
    )
    return aligned.drop("pairs", "pair_links").join(scores, "row").drop("row")
