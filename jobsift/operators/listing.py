"""Listings over the current view of the offers: filters, ranking and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions import labels, vocab
from jobsift.operators.grouping import with_position



def best_first() -> tuple[F.Column, F.Column]:
    """Ranking order: score descending with NULL last, then id."""
    return F.col("score").desc_nulls_last(), F.col("id").asc()


def filter_offers(view: DataFrame, date: str | None = None, status: str | None = None, actionable: bool = False) -> DataFrame:
    """Offers by optional capture date, status and the actionable test.

    Actionable means score >= 6 and, unless a status is given, status ``new``.
    All filters are plain predicates, so they reach the scan when possible.
    """
    out = view
    if date is not None:
        out = out.where(F.col("captured_at") == F.lit(date))
    effective = status if status is not None else ("new" if actionable else None)
    if effective is not None:
        out = out.where(F.col("status") == F.lit(effective))
    if actionable:
        out = out.where(F.col("score") >= vocab.LIGHT_FROM)
    return out


def rank_offers(view: DataFrame) -> DataFrame:
    """All offers best first (score descending, NULL last, then id) with position and action."""
    ranked = with_position(
        view.select("id", "title", "company", "score", "priority", "status"), *best_first()
    )
    return ranked.select(
        "position", "id", "title", "company", "score", "priority", "status",
        labels.action("score").alias("action"),
    )


def latest_capture_date(view: DataFrame) -> F.Column:
    """Scalar subquery: the most recent capture date of the offers."""
    return view.select(F.max("captured_at")).scalar()


def actionable_on_date(view: DataFrame, date: str | F.Column) -> DataFrame:
    """Offers captured on ``date``, still ``new``, score >= 6, best first."""
    kept = filter_offers(view, date=date, actionable=True)
    return rank_offers(kept).select("position", "id", "title", "company", "score", "priority", "action")


def lookup_offers(stored_offers: DataFrame, ids: DataFrame) -> DataFrame:
    """Requested ids (column ``id``) with ``found`` and the offer's main fields."""
    wanted = ids.where(F.col("id").isNotNull()).distinct()
    offers = stored_offers.select(
        F.col("id").alias("_id"), "title", "company", "description", "status", "score"
    )
    return wanted.join(offers, wanted["id"] == offers["_id"], "left").select(
        "id", F.col("_id").isNotNull().alias("found"),
        "title", "company", "description", "status", "score",
    )


def report_block(view: DataFrame, null_action: str = "None") -> F.Column:
    """The readable report of one offer (lines joined by LF).

    ``null_action`` is printed for the action of an offer without a score.
    """
    url = F.col("url")
    url_line = F.when(url.isNotNull() & (url != ""), F.concat(F.lit("URL: "), url))
    return F.concat_ws(
        "\n",
        F.concat(F.col("title"), F.lit(" - "), labels.show("company")),
        F.concat(
            F.lit("Score: "), labels.show("score"), F.lit("/10 | Priority: "), labels.show("priority"),
            F.lit(" | Action: "), F.coalesce(labels.action("score"), F.lit(null_action)),
            F.lit(" | Status: "), labels.show("status"),
        ),
        F.concat(
            F.lit("Location: "), labels.or_not_specified("location"),
            F.lit(" | Work mode: "), labels.show("work_mode"),
            F.lit(" | Salary: "), labels.or_not_specified("salary"),
        ),
        url_line,
        F.lit(""),
        F.coalesce(F.col("report"), F.lit("")),
    )


def render_reports(view: DataFrame) -> DataFrame:
    """id and the readable report text of every offer."""
    return view.select("id", report_block(view).alias("text"))


def derive_actions(stored_offers: DataFrame) -> DataFrame:
    """id, score and the recommended action."""
    return stored_offers.select("id", "score", labels.action("score").alias("action"))
