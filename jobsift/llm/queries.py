"""Runnable corpus jobs: each takes (spark, folder) and reads ``{table}.parquet`` below it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm import decontamination, layout, passages, personal_data, pieces, secrets, severity, shingles, vectors


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings at cosine 0.95."""
    return vectors.near_duplicates(table(spark, folder, "embeddings"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.report(table(spark, folder, "documents"))


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def rate_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxic severity of every document."""
    documents = table(spark, folder, "documents")
    return severity.rate(documents, severity.fit(documents, table(spark, folder, "labels")))


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents whose word shingles overlap by three quarters."""
    return shingles.similar_documents(table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much is left of every document without the passages that earlier ones have."""
    return passages.summary(passages.without_repeats(table(spark, folder, "documents")))


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary pieces of every document, with a digest of the text decoded from them."""
    return pieces.encode(table(spark, folder, "documents"), pieces.load_vocabulary())


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.report(table(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards with equally many rows, along a curve through source, language and length."""
    placed = layout.shards_of(table(spark, folder, "documents"), ["source", "lang", "n_chars"], 16)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")
