"""Declared schemas of the workload's tables and a reader that applies them.

Reading with an explicit schema skips inference and keeps column pruning and
filter pushdown at the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CAPTURE_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("modified_ts", T.TimestampType()),
    T.StructField("size", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

SAVED_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("page_text", T.StringType()),
    T.StructField("captured_ts", T.TimestampType()),
])

STORED_OFFERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("agency", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("work_mode", T.StringType()),
    T.StructField("salary", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("captured_at", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("report", T.StringType()),
    T.StructField("content_hash", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("duplicate_of", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("status_updated_at", T.TimestampType()),
])

STATUS_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("offer_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("changed_ts", T.TimestampType()),
])

LETTER_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("offer_id", T.LongType()),
    T.StructField("language", T.StringType()),
    T.StructField("requested_ts", T.TimestampType()),
])

EXTRACT_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("description_sha256", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("stop_reason", T.StringType()),
    T.StructField("recorded_ts", T.TimestampType()),
])

SCORE_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("stop_reason", T.StringType()),
    T.StructField("recorded_ts", T.TimestampType()),
])

LETTER_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("content_blocks", T.StringType()),
    T.StructField("stop_reason", T.StringType()),
    T.StructField("recorded_ts", T.TimestampType()),
])

VECTOR_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("description_sha256", T.StringType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
    T.StructField("recorded_ts", T.TimestampType()),
])

PROFILES = T.StructType([
    T.StructField("profile_id", T.LongType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "capture_files": CAPTURE_FILES,
    "saved_pages": SAVED_PAGES,
    "stored_offers": STORED_OFFERS,
    "status_changes": STATUS_CHANGES,
    "letter_requests": LETTER_REQUESTS,
    "extract_replies": EXTRACT_REPLIES,
    "score_replies": SCORE_REPLIES,
    "letter_replies": LETTER_REPLIES,
    "vector_replies": VECTOR_REPLIES,
    "profiles": PROFILES,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{base}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, base).stored_offers``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
