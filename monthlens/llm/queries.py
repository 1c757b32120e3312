"""The operators of this package applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthlens.llm import jaccard, packing, pieces, quality, repeats, resampling, secrets, sharding, topk, toxicity, whitening


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces with their places in training sequences of 2,048 tokens."""
    with open(tokenizer or tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    return packing.pack_documents(read(spark, data_dir, "documents"), definition)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Every document's shard out of ``shards`` equal ones, and its shard with one more."""
    placed = sharding.assign_shards(read(spark, data_dir, "documents"), [1.0] * shards, [1.0] * (shards + 1))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"
    )


def document_quality(spark: SparkSession, data_dir: str, policy: str = "v1") -> DataFrame:
    """Measurements, failed rules and verdict for every document."""
    rows = quality.ledger(read(spark, data_dir, "documents"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes("base")).alias("base_failed"), quality.passes(policy).alias("kept"), "failed",
    )


def held_out() -> Column:
    """The third of the documents whose labels no model may see."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """A toxicity model from the labels of a data folder, without those of the held-out third."""
    labels = read(spark, data_dir, "labels").where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    some = F.broadcast(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(toxicity.MAX_DOCUMENTS))  # a few numbers a row
    return toxicity.train(docs.select("doc_id", "text").join(some, "doc_id"))


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """A toxicity score and verdict for every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, docs, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Every document's SentencePiece ids, as count and checksum, and whether they decode to its text."""
    with open(model or tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        data = f.read()
    return pieces.round_trip(read(spark, data_dir, "documents"), data)


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k highest inner products for every vector whose id is divisible by 20."""
    return topk.top_k(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k)


def document_secrets(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Every long token in the documents, where it starts, and whether it is a secret."""
    found = secrets.find(read(spark, data_dir, "documents"), secrets.train(secrets.example_findings(spark)))
    return found.select(
        "doc_id", "nth", "start", F.length("token").alias("length"), F.sha2(F.col("token").cast("binary"), 256).alias("token_sha256"),
        "score", (F.col("score") >= threshold).alias("secret"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies and its number of links."""
    return jaccard.near_duplicates(read(spark, data_dir, "documents")).drop("text_hash")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it already stands earlier in the corpus, and a digest of the rest."""
    cut = repeats.remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def resampled_documents(spark: SparkSession, data_dir: str, percent: int = 25) -> DataFrame:
    """Every document's weight towards the benchmark texts, and its rank among the ``percent`` drawn."""
    drawn = resampling.resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), percent)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def whitened_vectors(spark: SparkSession, data_dir: str, components: int = 4) -> DataFrame:
    """The first whitened components of every embedding."""
    return whitening.whiten(read(spark, data_dir, "embeddings"), components)
