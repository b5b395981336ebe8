"""An offers table laid out by capture date, which grows by batches and is compacted.

Every write makes a folder of its own with one subfolder for each capture date, and then an entry
for each date in a log. Readers take the folders that the log names, so a write that failed half-way
is never seen, and a question about one date lists and reads that date's files only.
Compaction merges the files of dates with several writes into a new folder. Older entries of
those dates no longer count; their files stay for readers at work, until the table's owner removes them.

Anything may stand in ``captured_at``. Values that don't look like a date share one subfolder, and
the column itself is stored as it is. One job writes at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.session import cut
from jobsift.sources.staging import read_or_empty
from jobsift.sources.tables import STORED_OFFERS

UNDATED = "undated"

LOG = T.StructType([
    T.StructField("write", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("merged", T.BooleanType()),
])


def day_of(captured_at: Column) -> Column:
    """The subfolder of a capture date."""
    return F.when(captured_at.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), captured_at).otherwise(UNDATED)


def live_folders(spark: SparkSession, root: str) -> DataFrame:
    """Log entries that count: for each day the last merged one and those after it."""
    log = read_or_empty(spark, f"{root}/log", LOG)
    merged = F.max(F.when(F.col("merged"), F.col("write"))).over(Window.partitionBy("day"))
    return log.withColumn("since", F.coalesce(merged, F.lit(0))).where("write >= since").drop("since")


def read_folders(root: str, entries: DataFrame) -> DataFrame:
    """The offers in the folders of some log entries. Their number depends on days and recent batches, not on rows."""
    spark = entries.sparkSession
    paths = [f"{root}/data/{row.folder}/day={row.day}" for row in entries.select("folder", "day").collect()]
    return spark.read.schema(STORED_OFFERS).parquet(*paths) if paths else spark.createDataFrame([], STORED_OFFERS)


def write_offers(offers: DataFrame, root: str, merged: bool) -> None:
    """Write offers to a new folder, files of a day together, and log it."""
    spark = offers.sparkSession
    last = read_or_empty(spark, f"{root}/log", LOG).agg(F.max("write")).first()[0] or 0
    folder = uuid.uuid4().hex
    dated = offers.select(*STORED_OFFERS.fieldNames(), day_of(F.col("captured_at")).alias("day"))
    # Small days share a task and very large ones are split.
    dated.hint("rebalance", "day").write.partitionBy("day").parquet(f"{root}/data/{folder}")
    days = dated.select("day").distinct()
    days.select(F.lit(last + 1).cast("long").alias("write"), F.lit(folder).alias("folder"), "day", F.lit(merged).alias("merged")).coalesce(1).write.mode("append").parquet(f"{root}/log")


def append_offers(offers: DataFrame, root: str) -> None:
    """Add the offers whose id the table doesn't have yet; a batch that arrives twice adds nothing.

    Ids are looked up among the capture dates of the batch only.
    """
    spark = offers.sparkSession
    days = offers.select(day_of(F.col("captured_at")).alias("day")).distinct()
    known = read_folders(root, live_folders(spark, root).join(days, "day", "left_semi")).select("id")
    fresh = cut(offers.dropDuplicates(["id"]).join(known, "id", "left_anti"))
    if not fresh.isEmpty():
        write_offers(fresh, root, merged=False)


def compact_offers(spark: SparkSession, root: str) -> int:
    """Merge the files of every day that has several writes; return the number of such days."""
    live = live_folders(spark, root)
    scattered = live.groupBy("day").count().where("count > 1").select("day")
    entries = cut(live.join(scattered, "day"))
    days = entries.select("day").distinct().count()
    if days:
        write_offers(read_folders(root, entries), root, merged=True)
    return days


def read_offers(spark: SparkSession, root: str, captured_at: str | None = None) -> DataFrame:
    """All offers, or those of one capture date."""
    live = live_folders(spark, root)
    if captured_at is None:
        return read_folders(root, live)
    return read_folders(root, live.where(F.col("day") == day_of(F.lit(captured_at)))).where(F.col("captured_at") == captured_at)
