"""The archive: handled capture files in folders, and a ledger of what lies there.

The ledger is written after the files. A run that failed in between is repeated and
writes the same files again; files in the ledger are never written twice. The inbox itself
is only read; emptying it is left to whoever owns it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.functions import text, vocab
from jobsift.operators.archive import archive_names
from jobsift.operators.ingest import stored_names
from jobsift.session import cut, ship_package
from jobsift.sources.staging import read_or_empty

PROCESSED, ERRORS = "ODE_processed", "ODE_errors"

LEDGER = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("archived_name", T.StringType()),
    T.StructField("modified_ts", T.TimestampType()),
    T.StructField("run", T.LongType()),
])


def handled_files(capture_files: DataFrame, stored_offers: DataFrame) -> DataFrame:
    """Every capture file in the inbox, older versions too, and the ``folder`` it goes to."""
    name = F.substring("path", len(vocab.INBOX_FOLDER) + 1, 1 << 30)
    readable = F.expr("try_validate_utf8(cast(content as string)) is not null")
    found = capture_files.where(F.col("path").startswith(vocab.INBOX_FOLDER)).select("file_id", name.alias("source_file"), "modified_ts", readable.alias("readable"))
    known = stored_names(stored_offers).select("source_file", F.lit(True).alias("known"))
    folder = F.when(F.col("readable") & F.col("known").isNull(), PROCESSED).otherwise(ERRORS)
    return found.where(text.is_capture_name("source_file")).join(known, "source_file", "left").select("file_id", "source_file", folder.alias("folder"), "modified_ts")


def write_files(files: DataFrame, target: str) -> int:
    """Write the bytes of each file (``folder``, ``archived_name``, ``content``) below ``target``; return their number."""
    ship_package(files.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(target)
        for folder in (PROCESSED, ERRORS):
            system.create_dir(f"{root}/{folder}")
        for batch in batches:
            for folder, name, content in zip(batch["folder"].to_pylist(), batch["archived_name"].to_pylist(), batch["content"]):
                with system.open_output_stream(f"{root}/{folder}/{name}") as out:
                    # The bytes are written where they lie, without a copy for each file.
                    out.write(content.as_buffer())
            yield pa.RecordBatch.from_pydict({"written": [len(batch)]})

    return files.mapInArrow(write, "written long").agg(F.sum("written")).first()[0] or 0


def archive_files(capture_files: DataFrame, stored_offers: DataFrame, target: str) -> DataFrame:
    """Archive all inbox files that the ledger below ``target`` doesn't have; return the whole ledger.

    Files of a later run come after those of earlier runs, whose names stay as they are.
    """
    spark = capture_files.sparkSession
    ledger = read_or_empty(spark, f"{target}/ledger", LEDGER)
    run = (ledger.agg(F.max("run")).first()[0] or 0) + 1
    columns = ["file_id", "source_file", "folder", "modified_ts", "run"]
    fresh = handled_files(capture_files, stored_offers).join(ledger.select("file_id"), "file_id", "left_anti").withColumn("run", F.lit(run).cast("long"))
    named = archive_names(ledger.select(columns).unionByName(fresh.select(columns)), "run", "modified_ts", "file_id").where(F.col("run") == run)
    names = cut(named.select(LEDGER.fieldNames()))
    write_files(capture_files.select("file_id", "content").join(names, "file_id").select("folder", "archived_name", "content"), target)
    names.write.mode("append").parquet(f"{target}/ledger")
    return spark.read.schema(LEDGER).parquet(f"{target}/ledger")
