"""Status change stream: validate arriving changes, keep the change log and
quarantine, and derive each offer's current status.

The current status is the latest valid change by (changed_ts, change_id), a
maximum, so the arrival order does not matter: a late, older change never
overrides a newer one, and a change delivered twice counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators import status
from jobsift.sources.staging import read_or_empty
from jobsift.sources.tables import STATUS_CHANGES
from jobsift.streaming.runner import read_stream, run_until_caught_up


def status_stream(
    spark: SparkSession, source: str, stored_offers: DataFrame, out: str, max_files: int | None = None
) -> DataFrame:
    """Apply the changes that arrived at ``source`` since the last run.

    Writes ``{out}/log`` and ``{out}/quarantine`` per micro-batch, keeps the
    checkpoint in ``{out}/_checkpoint`` and returns id, status and
    status_updated_at of every stored offer.
    """
    stream = read_stream(spark, source, STATUS_CHANGES, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        reviewed = status.review_changes(stored_offers, batch)
        reviewed.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
            f"{out}/log/batch_id={batch_id}"
        )
        reviewed.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
            f"{out}/quarantine/batch_id={batch_id}"
        )

    run_until_caught_up(stream, handle, f"{out}/_checkpoint")
    return current_status(spark, stored_offers, out)


def current_status(spark: SparkSession, stored_offers: DataFrame, out: str) -> DataFrame:
    log = read_or_empty(spark, f"{out}/log", STATUS_CHANGES)
    return status.apply_status_updates(stored_offers, log)


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    return read_or_empty(spark, f"{out}/quarantine", status.QUARANTINE_SCHEMA).dropDuplicates()
