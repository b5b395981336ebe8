"""Exact repost matching by description fingerprint.

Two postings are exact reposts when their normalised descriptions are equal
(case and white-space runs do not count). Matches always point to an earlier
offer (smaller id). Hot fingerprints are split across tasks when pairs are
emitted, and counts and ranks are computed without emitting pairs at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions import text, vocab
from jobsift.functions.labels import show
from jobsift.functions.render import py_repr
from jobsift.operators.grouping import DEFAULT_BLOCK_WIDTH, DEFAULT_ROWS_PER_SALT, quote_earlier, rank_in_group, salt_hot_keys
from jobsift.session import cut, ship_package


def stored_fingerprints(stored_offers: DataFrame, *extra: str) -> DataFrame:
    """``id``, ``fp`` (recomputed from the description) and any ``extra`` columns."""
    return stored_offers.select("id", text.fingerprint("description").alias("fp"), *extra)


def exact_pairs(stored_offers: DataFrame, rows_per_salt: int = DEFAULT_ROWS_PER_SALT) -> DataFrame:
    """Every (offer_id, match_id) of stored offers with equal fingerprints and
    ``match_id < offer_id``. A group of k rows yields k(k-1)/2 pairs; groups
    above ``rows_per_salt`` rows are split across tasks on both sides."""
    fp = cut(stored_fingerprints(stored_offers))
    left, right = salt_hot_keys(
        fp.select("fp", F.col("id").alias("offer_id")),
        fp.select("fp", F.col("id").alias("match_id")),
        "fp",
        rows_per_salt,
    )
    return (
        left.join(right, ["fp", "_salt"])
        .where(F.col("match_id") < F.col("offer_id"))
        .select("offer_id", "match_id")
    )


def count_exact_duplicates(stored_offers: DataFrame, block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Per stored offer: earlier offers with its fingerprint, and the first of them."""
    ranked = rank_in_group(stored_fingerprints(stored_offers), "fp", "id", block_width)
    return ranked.select(
        "id",
        F.col("earlier").alias("earlier_count"),
        F.col("first").alias("first_id"),
        (F.col("earlier") > 0).alias("is_exact_duplicate"),
    )


def match_exact_capped(stored_offers: DataFrame, max_matches: int = 5) -> DataFrame:
    """At most ``max_matches`` earliest exact matches per offer, ranked from 1.

    Only the first ``max_matches`` rows of each fingerprint can ever be kept,
    so the join side is bounded per group and hot groups stay linear.
    """
    ranked = rank_in_group(stored_fingerprints(stored_offers), "fp", "id").select("fp", "id", "earlier")
    head = ranked.where(F.col("earlier") < max_matches).select(
        "fp", F.col("id").alias("match_id"), F.col("earlier").alias("match_rank")
    )
    return (
        ranked.join(head, "fp")
        .where(F.col("match_rank") < F.col("earlier"))
        .select(
            F.col("id").alias("offer_id"),
            "match_id",
            (F.col("match_rank") + 1).cast("int").alias("rank"),
        )
    )


def match_line() -> F.Column:
    """One quoted match: title in Python repr, company, agency, status, score."""
    return F.concat(
        F.lit("- "), py_repr(F.col("title")),
        F.lit(" at "), F.coalesce(F.col("company"), F.lit("")),
        F.lit(" (posted by "), F.coalesce(F.col("agency"), F.lit("")),
        F.lit("), status: "), show("status"),
        F.lit(", previous score: "), show("score"),
    )


def collect_matches(stored_offers: DataFrame) -> DataFrame:
    """Each stored offer's earlier exact matches as a count and a quoted text block."""
    ship_package(stored_offers.sparkSession)
    # An offer without a description is alone.
    group = F.coalesce(text.fingerprint("description"), F.col("id").cast("string"))
    quoted = quote_earlier(stored_offers.select(group.alias("group"), F.col("id").alias("order"), match_line().alias("line"), F.col("id").alias("key")))
    return quoted.select(
        F.col("key").alias("id"), F.col("n").alias("match_count"),
        F.when(F.col("n") > 0, F.col("quoted")).otherwise(F.lit(vocab.NO_MATCHES_TEXT)).alias("matches_text"),
    )


def match_exact_new(batch: DataFrame, stored_offers: DataFrame) -> DataFrame:
    """(source_file, stored_id) for each batch posting equal by fingerprint to a stored offer."""
    stored = stored_fingerprints(stored_offers).select(F.col("fp").alias("content_hash"), F.col("id").alias("stored_id"))
    left, right = salt_hot_keys(cut(batch.select("content_hash", "source_file")), cut(stored), "content_hash")
    return left.join(right, ["content_hash", "_salt"]).select("source_file", "stored_id")


def exact_reposts_of_tracked(batch: DataFrame, current: DataFrame) -> DataFrame:
    """Batch postings repeating a stored offer whose current status is not ``new``."""
    tracked = current.where(F.col("status") != "new")
    stored = stored_fingerprints(tracked, "status").select(
        F.col("fp").alias("content_hash"), F.col("id").alias("stored_id"), "status"
    )
    left, right = salt_hot_keys(cut(batch.select("content_hash", "source_file")), cut(stored), "content_hash")
    return left.join(right, ["content_hash", "_salt"]).select("source_file", "stored_id", "status")
