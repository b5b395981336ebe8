"""Ingest of the inbox against the stored history.

Each inbox file gets one outcome before any costly stage runs:
``undecodable`` (invalid UTF-8), ``known_file`` (its name is already stored)
or ``staged``. Staged files carry the parsed fields, capture date and
fingerprints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions import text
from jobsift.operators.grouping import latest_by
from jobsift.operators.parsing import parse_capture
from jobsift.sources.inbox import decode_inbox, inbox_versions, scan_inbox

OUTCOME_STAGED = "staged"
OUTCOME_UNDECODABLE = "undecodable"
OUTCOME_KNOWN = "known_file"

STAGED_COLUMNS = (
    "source_file", "title", "company", "location", "url", "description",
    "captured_at", "content_hash",
)


def stored_names(stored_offers: DataFrame) -> DataFrame:
    """Distinct stored file names with the smallest id holding each."""
    return (
        stored_offers.where(F.col("source_file").isNotNull())
        .groupBy("source_file")
        .agg(F.min("id").alias("stored_id"))
    )


def known_files(inbox: DataFrame, stored_offers: DataFrame) -> DataFrame:
    """Inbox files whose name equals a stored ``source_file`` (case and spaces count)."""
    return inbox.select("source_file").join(stored_names(stored_offers), "source_file", "inner")


def classify_inbox(capture_files: DataFrame, stored_offers: DataFrame) -> DataFrame:
    """Every inbox file with its ``outcome`` and, for decodable files, the decoded text."""
    return with_outcome(scan_inbox(capture_files), stored_offers)


def with_outcome(inbox: DataFrame, stored_offers: DataFrame) -> DataFrame:
    """Add ``outcome`` to inbox files (``source_file``, ``undecodable``)."""
    names = stored_names(stored_offers).select("source_file", F.lit(True).alias("_known"))
    return (
        inbox.join(names, "source_file", "left")
        .withColumn(
            "outcome",
            F.when(F.col("undecodable"), F.lit(OUTCOME_UNDECODABLE))
            .when(F.col("_known").isNotNull(), F.lit(OUTCOME_KNOWN))
            .otherwise(F.lit(OUTCOME_STAGED)),
        )
        .drop("_known")
    )


def add_posting_fields(decoded: DataFrame) -> DataFrame:
    """Parse fields, capture date, fingerprint and the exact-description hash."""
    return (
        parse_capture(decoded)
        .withColumn("captured_at", text.capture_date("source_file"))
        .withColumn("content_hash", text.fingerprint("description"))
        .withColumn("description_sha256", text.text_sha256("description"))
    )


def parsed_versions(capture_files: DataFrame) -> DataFrame:
    """Every version of each inbox file with its posting fields, parsed where the file is read."""
    return add_posting_fields(decode_inbox(inbox_versions(capture_files))).drop("content", "path")


def classify_postings(versions: DataFrame, stored_offers: DataFrame) -> DataFrame:
    """The latest of the parsed ``versions`` of each inbox file, with its ``outcome``.

    Descriptions are shuffled only if they are used.
    """
    return with_outcome(latest_by(versions, "source_file", "modified_ts", "file_id", apart=("description",)), stored_offers)


def staged_batch(capture_files: DataFrame, stored_offers: DataFrame) -> DataFrame:
    """Staged inbox files with their posting fields: the batch later stages work on.

    Columns: file_id, source_file, modified_ts, title, company, location, url,
    description, captured_at, content_hash, description_sha256.
    """
    staged = classify_postings(parsed_versions(capture_files), stored_offers).where(F.col("outcome") == OUTCOME_STAGED)
    return staged.select(
        "file_id", "source_file", "modified_ts", *STAGED_COLUMNS[1:], "description_sha256"
    )


def ingest_outcomes(capture_files: DataFrame, stored_offers: DataFrame) -> DataFrame:
    """One row per inbox file: outcome plus the staged fields (NULL unless staged)."""
    classified = add_posting_fields(classify_inbox(capture_files, stored_offers))
    staged = F.col("outcome") == OUTCOME_STAGED
    fields = [F.when(staged, F.col(c)).alias(c) for c in STAGED_COLUMNS[1:]]
    return classified.select("source_file", "outcome", *fields, "file_id", "modified_ts")


def summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    """One row of counts: found, staged, undecodable, known_file (zeros when empty)."""
    o = F.col("outcome")
    return outcomes.agg(
        F.count(F.lit(1)).alias("found"),
        F.count_if(o == OUTCOME_STAGED).alias("staged"),
        F.count_if(o == OUTCOME_UNDECODABLE).alias("undecodable"),
        F.count_if(o == OUTCOME_KNOWN).alias("known_file"),
    )


def outcome_view(staged: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Current outcome of every inbox file from the staged and quarantine
    tables: the newest written version of each name wins."""
    fields = [F.col(c) for c in STAGED_COLUMNS[1:]]
    both = staged.select(
        "source_file", F.lit(OUTCOME_STAGED).alias("outcome"), *fields, "file_id", "modified_ts"
    ).unionByName(
        quarantine.select(
            "source_file", "outcome",
            *[F.lit(None).cast("string").alias(c) for c in STAGED_COLUMNS[1:]],
            "file_id", "modified_ts",
        )
    )
    return latest_by(both, "source_file", "modified_ts", "file_id").select(
        "source_file", "outcome", *STAGED_COLUMNS[1:]
    )
