"""Inputs shared by the jobs: the tables, the inbox batch and the current view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsift.operators import ingest, status
from jobsift.sources.tables import Tables


def tables(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def inbox_batch(t: Tables) -> DataFrame:
    """Staged inbox files (decodable, name not yet stored) with posting fields."""
    return ingest.staged_batch(t.capture_files, t.stored_offers)


def current_offers(t: Tables) -> DataFrame:
    """Stored offers with the status change log applied."""
    return status.current_view(t.stored_offers, t.status_changes)
