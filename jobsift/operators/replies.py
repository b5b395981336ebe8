"""Model stages replayed from recorded replies.

Extraction, embedding, scoring and letters are batch inference stages. Their
replies are recorded once and joined back by key (the SHA-256 of the exact
description, the capture file name or the letter request), so a rerun never
repeats a model call and every failure lands in an ``error`` column instead of
stopping the batch. The latest reply per key wins (``recorded_ts``, then
``reply_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions import labels, vocab
from jobsift.functions import replies as J
from jobsift.operators.grouping import latest_by

ERROR_NO_REPLY = "no reply"
ERROR_INVALID = "invalid output"
ERROR_BAD_LENGTH = "bad length"
ERROR_ZERO_VECTOR = "zero vector"
ERROR_INVALID_LANGUAGE = "invalid language"
ERROR_NO_OFFER = "no offer"
ERROR_NO_TEXT_BLOCK = "no text block"


def latest_replies(replies: DataFrame, key: str) -> DataFrame:
    """The latest reply per ``key``."""
    return latest_by(replies, key, "recorded_ts", "reply_id")


def no_parsed_output(stop_reason: F.Column) -> F.Column:
    return F.concat(F.lit("no parsed output (stop_reason="), F.coalesce(stop_reason, F.lit("None")), F.lit(")"))


def enrich_offers(batch: DataFrame, extract_replies: DataFrame) -> DataFrame:
    """Location, work mode and salary of each batch posting, or the error.

    A reply is valid when it ended normally and its body is a JSON object with
    string location and salary and a known work mode; values are taken as
    written.
    """
    latest = latest_replies(extract_replies, "description_sha256").select(
        "description_sha256", "body", "stop_reason", F.lit(True).alias("_has")
    )
    v = J.parse_body("body")
    work_mode = J.get(v, "work_mode", "string")
    valid = (
        (F.col("stop_reason") == vocab.END_TURN)
        & J.is_object(v)
        & J.has_string(v, "location")
        & J.has_string(v, "salary")
        & J.has_string(v, "work_mode")
        & F.coalesce(work_mode.isin(*vocab.WORK_MODES), F.lit(False))
    )
    joined = batch.select("source_file", "description_sha256").join(latest, "description_sha256", "left")
    ok = F.coalesce(valid, F.lit(False))
    return joined.select(
        "source_file",
        F.when(ok, J.get(v, "location", "string")).alias("location"),
        F.when(ok, work_mode).alias("work_mode"),
        F.when(ok, J.get(v, "salary", "string")).alias("salary"),
        F.when(F.col("_has").isNull(), F.lit(ERROR_NO_REPLY))
        .when(~ok, no_parsed_output(F.col("stop_reason")))
        .alias("error"),
    )


def vector_stats(vec: str = "vector") -> tuple[F.Column, F.Column]:
    """(length, squared norm in double) of a float vector column."""
    sq = F.aggregate(F.col(vec), F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    return F.size(vec), sq


def embed_offers(batch: DataFrame, vector_replies: DataFrame, dimension: int) -> DataFrame:
    """One row per distinct batch description: its recorded vector, checked.

    ``dimension`` is the length of the stored embeddings. Errors: no reply,
    bad length, zero vector; the vector is NULL whenever there is an error.
    """
    latest = latest_replies(vector_replies, "description_sha256").select(
        "description_sha256", "vector", F.lit(True).alias("_has")
    )
    distinct = batch.select("description_sha256").distinct()
    size, sq = vector_stats("vector")
    all_zero = F.forall("vector", lambda x: x == 0)
    error = (
        F.when(F.col("_has").isNull(), F.lit(ERROR_NO_REPLY))
        .when(size != F.lit(dimension), F.lit(ERROR_BAD_LENGTH))
        .when(all_zero, F.lit(ERROR_ZERO_VECTOR))
    )
    return (
        distinct.join(latest, "description_sha256", "left")
        .withColumn("error", error)
        .select("description_sha256", F.when(F.col("error").isNull(), F.col("vector")).alias("vector"), "error")
    )


ANALYSIS_FIELDS = (
    "score", "priority", "reasoning", "points_to_watch", "is_duplicate",
    "duplicate_reference", "cv_notes", "salary_target",
)


def analysis_of(body: str = "body", stop_reason: str = "stop_reason") -> tuple[F.Column, list[F.Column]]:
    """(valid flag, analysis field columns) of a scoring reply.

    Valid: normal stop and a JSON object with integer score 1-10, priority 1
    or 2, the four strings, a boolean duplicate flag and a list of strings.
    """
    v = J.parse_body(body)
    score = J.get(v, "score", "bigint")
    priority = J.get(v, "priority", "bigint")
    valid = J.all_of(
        F.col(stop_reason) == vocab.END_TURN,
        J.is_object(v),
        J.has_integer(v, "score"),
        J.has_integer(v, "priority"),
        F.coalesce(score.between(1, 10), F.lit(False)),
        F.coalesce(priority.isin(1, 2), F.lit(False)),
        J.has_string(v, "reasoning"),
        J.has_string(v, "duplicate_reference"),
        J.has_string(v, "cv_notes"),
        J.has_string(v, "salary_target"),
        J.has_boolean(v, "is_duplicate"),
        J.has_string_list(v, "points_to_watch"),
    )
    fields = [
        score.cast("int").alias("score"),
        priority.cast("int").alias("priority"),
        J.get(v, "reasoning", "string").alias("reasoning"),
        J.get(v, "points_to_watch", "array<string>").alias("points_to_watch"),
        J.get(v, "is_duplicate", "boolean").alias("is_duplicate"),
        J.get(v, "duplicate_reference", "string").alias("duplicate_reference"),
        J.get(v, "cv_notes", "string").alias("cv_notes"),
        J.get(v, "salary_target", "string").alias("salary_target"),
    ]
    return F.coalesce(valid, F.lit(False)), fields


def analyze_offers(batch: DataFrame, score_replies: DataFrame) -> DataFrame:
    """Validated, capped analysis of each batch posting, or its error."""
    latest = latest_replies(score_replies, "source_file").select(
        "source_file", "body", "stop_reason", F.lit(True).alias("_has")
    )
    joined = batch.select("source_file").join(latest, "source_file", "left")
    valid, fields = analysis_of()
    staged = joined.select("source_file", "_has", "stop_reason", valid.alias("_valid"), *fields)
    ok = F.col("_valid")
    out = [F.when(ok, F.col(c)).alias(c) for c in ANALYSIS_FIELDS]
    out[0] = F.when(ok, labels.capped_score("score", "priority")).alias("score")
    return staged.select(
        "source_file", *out,
        F.when(F.col("_has").isNull(), F.lit(ERROR_NO_REPLY))
        .when(F.col("stop_reason") != vocab.END_TURN, no_parsed_output(F.col("stop_reason")))
        .when(~ok, F.lit(ERROR_INVALID))
        .alias("error"),
    )


def cap_scores(score_replies: DataFrame) -> DataFrame:
    """Every reply with integer score and priority: raw score, priority, capped score."""
    v = J.parse_body("body")
    ok = J.is_object(v) & J.has_integer(v, "score") & J.has_integer(v, "priority")
    raw = J.get(v, "score", "int")
    prio = J.get(v, "priority", "int")
    return (
        score_replies.where(ok)
        .select("reply_id", raw.alias("raw_score"), prio.alias("priority"))
        .withColumn("score", labels.capped_score("raw_score", "priority"))
    )


def compose_reports(score_replies: DataFrame) -> DataFrame:
    """Stored report text of the latest valid reply per capture file."""
    latest = latest_replies(score_replies, "source_file")
    v = J.parse_body("body")
    ok = J.all_of(
        F.col("stop_reason") == vocab.END_TURN,
        J.is_object(v),
        J.has_string(v, "reasoning"),
        J.has_string(v, "salary_target"),
        J.has_string(v, "cv_notes"),
        J.has_string_list(v, "points_to_watch"),
    )
    report = labels.report_text(
        J.get(v, "reasoning", "string"),
        F.coalesce(J.get(v, "points_to_watch", "array<string>"), F.array().cast("array<string>")),
        J.get(v, "salary_target", "string"),
        J.get(v, "cv_notes", "string"),
    )
    return latest.where(ok).select("source_file", report.alias("report"))


def draft_letters(requests: DataFrame, stored_offers: DataFrame, letter_replies: DataFrame) -> DataFrame:
    """The letter of each request: the first text block of its latest reply.

    Checks in order: language (``fr`` or ``en``), known offer, a reply, a
    text block.
    """
    ids = stored_offers.select(F.col("id").alias("_offer")).distinct()
    latest = latest_replies(letter_replies, "request_id").select(
        "request_id", "content_blocks", F.lit(True).alias("_has")
    )
    # Blocks that aren't objects have no type; a body that isn't a list has no blocks.
    blocks = F.try_variant_get(J.parse_body("content_blocks"), "$", "array<variant>")
    first_text = F.try_element_at(F.filter(blocks, lambda b: F.try_variant_get(b, "$.type", "string") == "text"), F.lit(1))
    joined = (
        requests.join(ids, requests["offer_id"] == ids["_offer"], "left")
        .join(latest, "request_id", "left")
        .withColumn("_block", first_text)
    )
    error = (
        F.when(~F.coalesce(F.col("language").isin(*vocab.LETTER_LANGUAGES), F.lit(False)), F.lit(ERROR_INVALID_LANGUAGE))
        .when(F.col("_offer").isNull(), F.lit(ERROR_NO_OFFER))
        .when(F.col("_has").isNull(), F.lit(ERROR_NO_REPLY))
        .when(F.col("_block").isNull(), F.lit(ERROR_NO_TEXT_BLOCK))
    )
    return joined.withColumn("error", error).select(
        "request_id", "offer_id", "language",
        F.when(F.col("error").isNull(), F.try_variant_get("_block", "$.text", "string")).alias("letter"),
        "error",
    )
