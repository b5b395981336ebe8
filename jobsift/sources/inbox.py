"""The inbox: capture files waiting to be triaged.

A listing of files (``file_id, path, modified_ts, size, content``) becomes one
row per inbox file: the latest version of each path directly inside
``inbox/`` whose name matches ``ODE_*.txt``. Decoding is strict UTF-8; a file
with an invalid byte is kept and marked undecodable, never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions import text, vocab
from jobsift.operators.grouping import latest_by


def inbox_versions(capture_files: DataFrame) -> DataFrame:
    """Every version of each inbox capture file, still as bytes.

    Columns: source_file, file_id, path, modified_ts, content (binary).
    """
    prefix_len = len(vocab.INBOX_FOLDER)
    return (
        capture_files
        .where(F.col("path").startswith(vocab.INBOX_FOLDER))
        .withColumn("source_file", F.expr(f"substr(path, {prefix_len + 1})"))
        .where(text.is_capture_name("source_file"))
        .select("source_file", "file_id", "path", "modified_ts", "content")
    )


def inbox_files(capture_files: DataFrame) -> DataFrame:
    """Latest version of each inbox capture file, still as bytes.

    Columns: file_id, source_file, path, modified_ts, content (binary). Ties on
    ``modified_ts`` go to the larger ``file_id``.
    """
    return latest_by(inbox_versions(capture_files), "source_file", "modified_ts", "file_id", apart=("content",))


def decode_inbox(files: DataFrame) -> DataFrame:
    """Decode inbox bytes: adds ``content`` as text (NULL when undecodable) and
    ``undecodable``; the bytes are dropped."""
    return (
        files.withColumn("_text", text.decode_utf8("content"))
        .withColumn("undecodable", F.col("_text").isNull() & F.col("content").isNotNull())
        .drop("content")
        .withColumnRenamed("_text", "content")
    )


def scan_inbox(capture_files: DataFrame) -> DataFrame:
    """One row per inbox file with its decoded text.

    Columns: file_id, source_file, path, modified_ts, content, undecodable.
    """
    return decode_inbox(inbox_files(capture_files)).select(
        "file_id", "source_file", "path", "modified_ts", "content", "undecodable"
    )


def list_capture_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A real inbox folder as a capture-file listing (not recursive).

    Only files named ``ODE_*.txt`` directly in ``folder`` are read. The result
    has the listing columns, with ``path`` as ``inbox/<name>``, so every inbox
    operator applies to it.
    """
    raw = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "ODE_*.txt")
        .option("recursiveFileLookup", "false")
        .load(folder)
    )
    name = F.expr("try_url_decode(regexp_extract(path, '[^/]*$', 0))")
    return raw.select(
        F.xxhash64("path").alias("file_id"),
        F.concat(F.lit(vocab.INBOX_FOLDER), name).alias("path"),
        F.col("modificationTime").alias("modified_ts"),
        F.col("length").alias("size"),
        F.col("content"),
    )
