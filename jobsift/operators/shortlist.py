"""The jobs behind the stored offers: reposts of one job are folded together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions import labels, text, vocab
from jobsift.operators.grouping import with_position
from jobsift.operators.links import close_links, linked_groups
from jobsift.session import cut


def jobs_of_offers(stored_offers: DataFrame, threshold: float = vocab.SIMILARITY_THRESHOLD) -> DataFrame:
    """``id`` of every offer and ``job``, one of the offers for the same job.

    Offers with equal texts (but for case and spacing) or close vectors are for the same job,
    also through others. A failed capture says nothing about its job and stays alone.
    Offers with the same text are one row when links are looked for.
    """
    normal = text.normalize_text("description")
    failed = normal.isin("", vocab.MARKER_NOT_FOUND.lower()) | normal.isNull()
    offers = cut(stored_offers.select("id", F.when(~failed, F.sha2(normal, 256)).alias("fp"), F.when(~failed, F.col("embedding")).alias("embedding")))
    texts = cut(offers.where("fp is not null").groupBy("fp").agg(F.min("id").alias("first")))
    vectors = offers.where("embedding is not null").select("fp", "embedding").distinct().join(texts, "fp")
    groups = linked_groups(close_links(vectors, "first", "embedding", threshold))
    jobs = texts.join(groups.withColumnRenamed("id", "first"), "first", "left").select("fp", F.coalesce("member_of", "first").alias("job"))
    alone = offers.where("fp is null").select("id", F.col("id").alias("job"))
    return offers.where("fp is not null").select("id", "fp").join(jobs, "fp").select("id", "job").unionAll(alone)


def shortlist_jobs(stored_offers: DataFrame, current_offers: DataFrame, threshold: float = vocab.SIMILARITY_THRESHOLD) -> DataFrame:
    """One row for each job worth applying to of which no copy was acted on, best first.

    A job is shown as its offer with the highest score (then the smallest id).
    """
    facts = current_offers.select("id", "status", "score").join(jobs_of_offers(stored_offers, threshold), "id")
    jobs = facts.groupBy("job").agg(
        F.max(F.struct("score", (-F.col("id")).alias("order"))).alias("best"), F.count(F.lit(1)).alias("captures"),
        F.bool_and(F.col("status") == vocab.STATUSES[0]).alias("untouched"))
    wanted = jobs.where(F.col("untouched") & (F.col("best.score") >= vocab.LIGHT_FROM)).select((-F.col("best.order")).alias("id"), "captures")
    rows = stored_offers.select("id", "title", "company", "score").join(wanted, "id")
    return with_position(rows, F.col("score").desc(), "id").select(
        "position", "id", "title", "company", "score", labels.action("score").alias("action"), "captures")
