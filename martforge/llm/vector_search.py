"""Exact top-k search by inner product, with segment statistics to skip candidates.

A vector is cut into segments; from their means and deviations follows a
lower bound on the distance of two vectors, and with their lengths an upper
bound on the inner product.  Few long segments rule out most candidates,
more and shorter ones most of the rest, and only the survivors are compared
component by component.  Vectors travel in blocks of a bounded size: every
block of queries meets every block of candidates once, in parallel tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.batches import ddl, record_batch, slices
from martforge.session import stored

# Segments of a vector, from coarse to fine.
RESOLUTIONS = (4, 16)
# Vectors of a block, queries compared at a time, and how many parts the candidates are dealt into.
BLOCK, QUERIES_AT_ONCE, PARTS = 4096, 256, 48

PACKED = {"dimension": "int", "ids": "binary", "vectors": "binary"}
FOUND = {"query_id": "bigint", "vec_id": "bigint", "score": "bigint"}


def pack_blocks(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, vector of integers) as blocks of up to ``BLOCK`` vectors of one dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, BLOCK):
            ids, lists = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes).tolist():
                chosen = np.flatnonzero(sizes == size)
                rows = lists.take(pa.array(chosen)).flatten().to_numpy(zero_copy_only=False)
                yield record_batch(PACKED, [[size], [ids[chosen].tobytes()], [rows.astype("<i8").tobytes()]])

    return vectors.mapInArrow(run, ddl(PACKED))


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Weighted means and deviations per segment, whose inner products bound those of the vectors from above."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    return np.stack([f(p, axis=1) * p.shape[1] ** 0.5 for p in parts for f in (np.mean, np.std)], axis=1)


def nearest(query_ids, queries, ids, vectors, k: int) -> tuple[list, list, list]:
    """For each query its ``k`` highest inner products among ``vectors``, ties to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    if largest < 2**53:  # sums of products are then exact in floating point, which is faster
        queries, vectors = queries.astype(float), vectors.astype(float)
    coarse, fine = ((segment_statistics(queries, s), segment_statistics(vectors, s)) for s in RESOLUTIONS)
    slack = 1e-9 * largest + 1e-6
    out = ([], [], [])
    for first in range(0, len(queries), QUERIES_AT_ONCE):
        bounds = coarse[0][first : first + QUERIES_AT_ONCE] @ coarse[1].T + slack
        tried = min(2 * k + 1, len(ids))
        promising = np.argpartition(-bounds, tried - 1, axis=1)[:, :tried]
        for row, bound, some in zip(range(first, len(queries)), bounds, promising):
            query, own = queries[row], query_ids[row]
            scores = (vectors[some] @ query)[ids[some] != own]
            least = np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf
            left = np.flatnonzero(bound >= least)
            left = left[fine[1][left] @ fine[0][row] + slack >= least]
            left = left[ids[left] != own]
            scores = (vectors[left] @ query).astype(np.int64)
            if len(scores) > k:
                kth = np.partition(scores, -k)[-k]
                left, scores = left[scores >= kth], scores[scores >= kth]
            best = np.argsort(-scores, kind="stable")[:k]
            for column, values in zip(out, ([own] * len(best), ids[left[best]].tolist(), scores[best].tolist())):
                column.extend(values)
    return out


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """Each query's ``k`` candidates with the highest inner product: query_id, rank, vec_id, score.

    Both inputs have ``vec_id`` and ``vector`` (array of bigint).  Ranks start
    at 1, ties go to the smaller ``vec_id``, and a candidate with the query's
    own id is left out.  Rows with a missing id or vector or a missing
    component, and empty vectors, take no part; vectors of different
    dimensions are not compared.
    """
    usable = "vec_id is not null and size(vector) > 0 and forall(vector, x -> x is not null)"
    asked = stored(pack_blocks(queries.where(usable).select("vec_id", "vector")), "query-blocks")
    pool = stored(pack_blocks(candidates.where(usable).select("vec_id", "vector")), "candidate-blocks")
    # Every part of the candidates gets a copy of the query blocks.
    parts = asked.select("*", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    dealt = pool.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(PARTS)).cast("int"))
    pairs = (
        parts.repartition(PARTS, "part", "dimension")
        .join(
            dealt.select("part", "dimension", F.col("ids").alias("c_ids"), F.col("vectors").alias("c_vectors"))
            .repartition(PARTS, "part", "dimension").hint("merge"),
            ["part", "dimension"],
        )
        .select("dimension", "ids", "vectors", "c_ids", "c_vectors")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            size, *blocks = (column[0].as_py() for column in batch.columns)
            q_ids, q, ids, c = (np.frombuffer(b, "<i8") for b in blocks)
            yield record_batch(FOUND, nearest(q_ids, q.reshape(-1, size), ids, c.reshape(-1, size), k))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = pairs.mapInArrow(run, ddl(FOUND)).withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
