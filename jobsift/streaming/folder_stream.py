"""A real folder of capture files as a stream: new and replaced files are loaded into a table.

Spark's own file stream knows files by path only and skips empty ones, so a posting that was saved
again under its name would never be loaded. Here each run first compares the folder's listing with
the log of file versions found so far (name, size and time of change) and appends what is new. A stream
over this log then reads the files' bytes into the table, one folder for each micro-batch.

A run stopped at any point is finished by the next one: versions in the log aren't found again, and
the stream's checkpoint knows which of them are loaded. A file that changes between listing and reading
is found again as a new version. One that is gone by then leaves no row; one that is removed later keeps it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.functions import text
from jobsift.session import cut, ship_package
from jobsift.sources.staging import read_or_empty
from jobsift.streaming.runner import read_stream, run_until_caught_up

VERSIONS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("changed_ns", T.LongType()),
])

LOADED = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("content_sha256", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("batch_id", T.LongType()),
])

NAMES_AT_ONCE = 10_000
BYTES_AT_ONCE = 16 << 20


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Capture files directly in ``folder``. One task lists it; only names, sizes and times pass through."""
    ship_package(spark)

    def listing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _ in batches:
            system, root = fs.FileSystem.from_uri(folder)
            found = [(f.base_name, f.size, f.mtime_ns) for f in system.get_file_info(fs.FileSelector(root)) if f.type == fs.FileType.File]
            for start in range(0, len(found), NAMES_AT_ONCE):
                yield pd.DataFrame(found[start:start + NAMES_AT_ONCE], columns=VERSIONS.fieldNames())

    return spark.range(1, numPartitions=1).mapInPandas(listing, VERSIONS).where(text.is_capture_name("source_file"))


def read_files(names: DataFrame, folder: str) -> DataFrame:
    """``source_file`` and ``content`` of the named files that are still there."""

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            rows, held = [], 0
            for name in batch["source_file"].to_pylist():
                try:
                    with system.open_input_stream(f"{root}/{name}") as file:
                        rows.append((name, file.read()))
                except FileNotFoundError:
                    continue
                held += len(rows[-1][1])
                if held >= BYTES_AT_ONCE:
                    yield made(rows)
                    rows, held = [], 0
            yield made(rows)

    def made(rows: list[tuple[str, bytes]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())], ["source_file", "content"])

    return names.mapInArrow(contents, "source_file string, content binary")


def log_new_versions(spark: SparkSession, folder: str, out: str) -> None:
    """Append the file versions in ``folder`` that the log doesn't have yet."""
    known = read_or_empty(spark, f"{out}/versions", VERSIONS)
    fresh = cut(list_files(spark, folder).join(known, VERSIONS.fieldNames(), "left_anti"))
    if known.isEmpty() or not fresh.isEmpty():
        fresh.write.mode("append").parquet(f"{out}/versions")


def load_folder(spark: SparkSession, folder: str, out: str, max_files: int | None = None) -> DataFrame:
    """Load what is new in ``folder`` since the last run with ``out``; return the last version of every file."""
    log_new_versions(spark, folder, out)
    tasks = spark.sparkContext.defaultParallelism

    def handle(batch: DataFrame, batch_id: int) -> None:
        names = batch.select("source_file").distinct().repartition(tasks)
        files = read_files(names, folder).select(
            "source_file", F.octet_length("content").cast("long").alias("size"), F.sha2("content", 256).alias("content_sha256"), "content")
        files.write.mode("overwrite").parquet(f"{out}/files/batch_id={batch_id}")

    run_until_caught_up(read_stream(spark, f"{out}/versions", VERSIONS, max_files), handle, f"{out}/_checkpoint")
    return loaded_files(spark, out)


def loaded_files(spark: SparkSession, out: str) -> DataFrame:
    """``source_file``, ``size``, ``content_sha256`` and ``content`` of the last version of every loaded file."""
    files = read_or_empty(spark, f"{out}/files", LOADED)
    last = files.groupBy("source_file").agg(F.max("batch_id").alias("batch_id"))
    return files.join(last, ["source_file", "batch_id"]).drop("batch_id")
