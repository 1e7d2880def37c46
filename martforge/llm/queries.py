"""Packaged queries over a folder of tables; each returns a digest row per input row.

Large intermediate results stay on the cluster: files go to the session's
``spark.checkpoint.dir``.  The vocabulary file lies in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm import (
    alignment, bpe, html_text, licenses, order_hash, packing, secret_scan, sharding, simhash, toxicity, url_filter,
    vector_search,
)
from martforge.session import stored

VOCABULARY_FILE = "word_bpe_49k.json"
BYTE_VOCABULARY_FILE, PIECE_MODEL_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
TOXIC_FROM = 0.3
SHARDS = 24
BASE_SECRETS = ["assign", "access", "hex"]
URL_RULES = [
    url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"), url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary() -> str:
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def unsigned_hex(bits: str) -> F.Column:
    """A bigint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(bits)), 16, "0")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document: token count, digest of its token ids and of the text decoded from them."""
    coded = bpe.encode_documents(table(spark, root, "documents").select("doc_id", "text"), vocabulary())
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its SimHash and the smallest id among the documents it is linked with."""
    groups = simhash.near_duplicate_groups(table(spark, root, "documents"))
    return groups.select("doc_id", unsigned_hex("simhash").alias("fingerprint"), "component_id")


def secret_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many assignments, access keys and hexadecimal keys it holds, and where."""
    found = secret_scan.find_secrets(table(spark, root, "documents").select("doc_id", "text"))
    base = secret_scan.findings_of(F.col("secrets"), BASE_SECRETS)
    counts = [
        F.size(secret_scan.findings_of(F.col("secrets"), [kind])).cast("bigint").alias(f"n_{kind}")
        for kind in BASE_SECRETS
    ]
    return found.select(
        "doc_id", *counts, F.sha2(F.array_join(base, ","), 256).alias("base_sha256"), F.col("secrets").alias("spans")
    )


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document's label is kept for measuring and never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """The model learned from the labelled documents that are not held out."""
    labels = table(spark, root, "labels").where(~held_out()).select("doc_id", "toxic")
    documents = table(spark, root, "documents")
    # Labels meet hashes, so that no text is shuffled to find its label.
    hashes = documents.select("doc_id", toxicity.text_hash("text").alias("hash"))
    return toxicity.train_on_hashes(documents.select("text"), hashes.join(labels, "doc_id").select("hash", "toxic"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: a toxicity score from 0 to 1, the decision, and the offending sentences."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(documents, toxicity_model(spark, root))
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"), "toxic_sentences",
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Per piece of a document: its place in the document and in a training sequence."""
    return packing_digests(packing.pack_documents(table(spark, root, "documents"), vocabulary()))


def packing_digests(pieces: DataFrame) -> DataFrame:
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every twentieth vector, the twenty others with the highest inner product in 1/64 steps."""
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = table(spark, root, "embeddings").where(finite).select("vec_id", steps.alias("vector"))
    return vector_search.top_k(vectors.where("vec_id % 20 = 0"), vectors, 20)


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how alike its fingerprint is to that of an edited copy and of the next document."""
    texts = order_hash.with_edited_text(table(spark, root, "documents"))
    versions = F.explode(F.create_map(F.lit(0), F.col("text"), F.lit(1), F.col("edited"))).alias("version", "text")
    prints = order_hash.order_min_hash(texts.select("doc_id", versions), ["doc_id", "version"])
    both = prints.groupBy("doc_id").agg(
        *[F.max(F.when(F.col("version") == v, F.col("fingerprint"))).alias(f"print{v}") for v in (0, 1)]
    )
    facts = texts.select(
        "doc_id", "next_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256")
    )
    made = stored(facts.join(both.hint("merge"), "doc_id"), "fingerprints")
    following = made.select(F.col("doc_id").alias("next_id"), F.col("print0").alias("next_print"))
    return made.join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", order_hash.written(F.col("print0")).alias("fingerprint"),
        order_hash.written(F.col("print1")).alias("edited_fingerprint"),
        order_hash.likeness(F.col("print0"), F.col("print1")).alias("near_edited"),
        order_hash.likeness(F.col("print0"), F.col("next_print")).alias("near_next"),
    )


def shards(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its shard and slot among 24 shards of even row counts, copies kept together."""
    text = F.coalesce("text", F.lit(""))
    documents = table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("copies"),
    )
    placed = sharding.assign_shards(documents, SHARDS, "copies")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per page: its main text and that text's length."""
    pages = table(spark, root, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its licence, or that of its source if a document there is a licence text.

    A document's path is its id in a folder named after its source.  One
    without a source has a folder of its own, so that it shares no licence.
    """
    own_id = F.col("doc_id").cast("string")
    place = F.coalesce("source", F.concat(F.lit("no-source-"), own_id))
    documents = table(spark, root, "documents").withColumn("path", F.concat_ws("/", place, own_id))
    found = licenses.find_licenses(documents)
    return found.select(
        F.substring_index("path", "/", -1).cast("bigint").alias("doc_id"), "path", "license", "similarity", "found_in"
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per page: host and path of its address, the rule that fits, and whether the page is wanted."""
    model = url_filter.train_urls(url_filter.word_shares(table(spark, root, "documents")))
    judged = url_filter.judge_urls(table(spark, root, "pages").select("page_id", "url"), model, URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "words")


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how the tokens of a byte-level and a piece vocabulary group and link, and how usual its links are."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, PIECE_MODEL_FILE), "rb") as file:
        model = file.read()
    vocabulary = bpe.read_vocabulary(os.path.join(folder, BYTE_VOCABULARY_FILE))
    aligned = alignment.align_tokens(table(spark, root, "documents"), vocabulary, model)
    # Groups are stored as digests only, since as text they are several times as large as the documents.
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    digests = aligned.withColumn("groups_sha256", digest).drop("groups")
    scored = alignment.score_links(digests, alignment.vocabulary_size(model))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
