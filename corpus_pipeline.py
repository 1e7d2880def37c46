"""From raw documents to packed training sequences, in four stages.

Each stage takes (spark, documents, folder of tables) and returns a
DataFrame; :func:`run` writes every stage's result to the shared work folder
and hands it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm import packing, queries, secret_scan, simhash, toxicity
from martforge.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold; empty ones are kept."""
    scored = toxicity.score_toxicity(docs, queries.toxicity_model(spark, sf_dir))
    return scored.where(F.col("toxicity") < queries.TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, and any without an id."""
    groups = simhash.near_duplicate_groups(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the name of its kind in place of each secret."""
    return secret_scan.mask_secrets(docs).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    ).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, placed in sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, queries.vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the table ``documents`` in ``sf_dir``."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
