"""Saved-page stream: pages arriving from the browser become inbox capture
files (the capture-files listing shape); pages of other sites are rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.sources import pages
from jobsift.sources.staging import read_or_empty
from jobsift.sources.tables import CAPTURE_FILES, SAVED_PAGES
from jobsift.streaming.runner import read_stream, run_until_caught_up


def pages_stream(
    spark: SparkSession, source: str, out: str, time_zone: str, max_files: int | None = None
) -> DataFrame:
    """Capture the pages that arrived at ``source`` since the last run into
    ``{out}/inbox``; other sites go to ``{out}/rejected``. Returns the inbox."""
    stream = read_stream(spark, source, SAVED_PAGES, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        postings = pages.extract_postings(batch)
        pages.captures_as_inbox(pages.render_captures(postings, time_zone)).write.mode("overwrite").parquet(
            f"{out}/inbox/batch_id={batch_id}"
        )
        postings.where(F.col("site") == pages.SITE_OTHER).select("page_id", "url", "site").write.mode(
            "overwrite"
        ).parquet(f"{out}/rejected/batch_id={batch_id}")

    run_until_caught_up(stream, handle, f"{out}/_checkpoint")
    return read_or_empty(spark, f"{out}/inbox", CAPTURE_FILES)
