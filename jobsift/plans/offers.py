"""Jobs over the stored offers: actions, constraint checks, lookups, the
status log, listings, reports and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators import listing, status, validation
from jobsift.operators.grouping import with_position
from jobsift.plans.common import current_offers, tables
from jobsift.session import work_path
from jobsift.sources import exports
from jobsift.sources.staging import append_new_versions
from jobsift.sources.tables import STATUS_CHANGES

ACTION_SQL_CASE = """CASE WHEN score >= 8 THEN 'Postule' WHEN score >= 6 THEN 'Candidature légère'
            WHEN score IS NOT NULL THEN 'Passe' END"""

# Stored offers with the latest valid status change applied.
CURRENT_VIEW_CTE = """
latest AS (
  SELECT c.offer_id, arg_max(c.status, (c.changed_ts, c.change_id)) AS status,
         arg_max(c.changed_ts, (c.changed_ts, c.change_id)) AS changed_ts
  FROM status_changes c JOIN stored_offers s ON s.id = c.offer_id
  WHERE c.status IN ('new', 'applied', 'interview', 'rejected', 'no_response')
  GROUP BY c.offer_id
),
cur AS (
  SELECT s.* REPLACE (coalesce(l.status, s.status) AS status,
                      CASE WHEN l.offer_id IS NULL THEN s.status_updated_at ELSE l.changed_ts END AS status_updated_at)
  FROM stored_offers s LEFT JOIN latest l ON l.offer_id = s.id
)"""


def derive_actions(spark: SparkSession, base: str) -> DataFrame:
    """id, score and the recommended action of every stored offer."""
    return listing.derive_actions(tables(spark, base).stored_offers)


ACTIONS_SQL = f"SELECT id, score, {ACTION_SQL_CASE} AS action FROM stored_offers"


def validate_offers(spark: SparkSession, base: str) -> DataFrame:
    """Each stored offer's broken table constraints, sorted; empty when valid."""
    return validation.validate_offers(tables(spark, base).stored_offers)


CONSTRAINT_VIOLATIONS_SQL = """
SELECT id, list_sort(list_filter([
  CASE WHEN created_at IS NULL THEN 'created_at_null' END,
  CASE WHEN description IS NULL THEN 'description_null' END,
  CASE WHEN duplicate_of IS NOT NULL AND duplicate_of NOT IN (SELECT id FROM stored_offers) THEN 'duplicate_of_unknown' END,
  CASE WHEN priority IS NOT NULL AND priority NOT IN (1, 2) THEN 'priority_invalid' END,
  CASE WHEN source_file IS NULL THEN 'source_file_null' END,
  CASE WHEN source_file IS NOT NULL AND count(*) OVER (PARTITION BY source_file) > 1 THEN 'source_file_repeated' END,
  CASE WHEN status IS NULL OR status NOT IN ('new', 'applied', 'interview', 'rejected', 'no_response') THEN 'status_invalid' END,
  CASE WHEN title IS NULL THEN 'title_null' END,
  CASE WHEN work_mode IS NOT NULL AND work_mode NOT IN ('onsite', 'hybrid', 'remote', 'unknown') THEN 'work_mode_invalid' END
], lambda r: r IS NOT NULL)) AS reasons
FROM stored_offers
"""


def lookup_offers(spark: SparkSession, base: str) -> DataFrame:
    """The offers named by the letter requests, with ``found`` false for unknown ids."""
    t = tables(spark, base)
    return listing.lookup_offers(t.stored_offers, t.letter_requests.select(F.col("offer_id").alias("id")))


LOOKUP_SQL = """
SELECT r.id, s.id IS NOT NULL AS found, s.title, s.company, s.description, s.status, s.score
FROM (SELECT DISTINCT offer_id AS id FROM letter_requests WHERE offer_id IS NOT NULL) r
LEFT JOIN stored_offers s ON s.id = r.id
"""


def apply_status_updates(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Append accepted changes to the change log below ``out``, quarantine the
    rejected ones, and return each offer's current status from the log."""
    t = tables(spark, base)
    target = out or work_path(spark, "status")
    reviewed = status.review_changes(t.stored_offers, t.status_changes)
    log = append_new_versions(
        reviewed.where(F.col("reason").isNull()), f"{target}/log", STATUS_CHANGES, ["change_id"]
    )
    append_new_versions(
        reviewed.where(F.col("reason").isNotNull()), f"{target}/quarantine",
        status.QUARANTINE_SCHEMA, ["change_id", "reason"],
    )
    return status.apply_status_updates(t.stored_offers, log)


CURRENT_STATUS_SQL = f"WITH {CURRENT_VIEW_CTE} SELECT id, status, status_updated_at FROM cur"


def quarantine_status_changes(spark: SparkSession, base: str) -> DataFrame:
    """Distinct status changes rejected for an invalid status or an unknown offer."""
    t = tables(spark, base)
    return status.quarantine_status_changes(t.stored_offers, t.status_changes)


REJECTED_CHANGES_SQL = """
SELECT DISTINCT change_id, offer_id, status, changed_ts,
       CASE WHEN status IS NULL OR status NOT IN ('new', 'applied', 'interview', 'rejected', 'no_response') THEN 'invalid_status'
            ELSE 'unknown_offer' END AS reason
FROM status_changes
WHERE status IS NULL OR status NOT IN ('new', 'applied', 'interview', 'rejected', 'no_response')
   OR offer_id NOT IN (SELECT id FROM stored_offers)
"""


def filter_offers(
    spark: SparkSession, base: str, date: str | None = None, status_: str | None = None, actionable: bool = False
) -> DataFrame:
    """Offers by optional capture date, status and the actionable test."""
    kept = listing.filter_offers(current_offers(tables(spark, base)), date, status_, actionable)
    return kept.select("id", "title", "company", "score", "priority", "status")


FILTERED_OFFERS_SQL = f"WITH {CURRENT_VIEW_CTE} SELECT id, title, company, score, priority, status FROM cur"


def rank_offers(spark: SparkSession, base: str) -> DataFrame:
    """All offers best first with their 1-based position and action."""
    return listing.rank_offers(current_offers(tables(spark, base)))


RANKED_OFFERS_SQL = f"""
WITH {CURRENT_VIEW_CTE}
SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, id) AS position,
       id, title, company, score, priority, status, {ACTION_SQL_CASE} AS action
FROM cur
"""


def actionable_on_date(spark: SparkSession, base: str, date: str | None = None) -> DataFrame:
    """Offers captured on ``date`` that are still new and score 6 or more, best first.

    Without a date, the latest capture date of the stored offers is used.
    """
    view = current_offers(tables(spark, base))
    return listing.actionable_on_date(view, date if date is not None else listing.latest_capture_date(view))


ACTIONABLE_ON_LATEST_DATE_SQL = f"""
WITH {CURRENT_VIEW_CTE}
SELECT row_number() OVER (ORDER BY score DESC, id) AS position,
       id, title, company, score, priority, {ACTION_SQL_CASE} AS action
FROM cur
WHERE captured_at = (SELECT max(captured_at) FROM stored_offers) AND status = 'new' AND score >= 6
"""


def render_reports(spark: SparkSession, base: str) -> DataFrame:
    """Each offer as the readable report text."""
    return listing.render_reports(current_offers(tables(spark, base)))


def export_csv(spark: SparkSession, base: str, out: str | None = None, single_file: bool = False) -> DataFrame:
    """Write the CSV export of the current offers and return its rows with their
    1-based position, values as stored. ``single_file`` gives one file instead of parts."""
    current = current_offers(tables(spark, base))
    exports.write_csv(current, out or work_path(spark, "export_csv"), single_file)
    return with_position(exports.csv_rows(current), F.col("id").asc()).select("position", *exports.CSV_COLUMNS)


def status_history(spark: SparkSession, base: str) -> DataFrame:
    """Every valid status change of each offer in time order, with the status it replaced."""
    t = tables(spark, base)
    return status.history(t.stored_offers, t.status_changes)


def application_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per recommended action and priority, how many offers ever reached each status."""
    t = tables(spark, base)
    return status.funnel(t.stored_offers, t.status_changes)


def export_brief(
    spark: SparkSession, base: str, date: str | None = None, status_: str | None = None,
    actionable: bool = False, out: str | None = None,
) -> DataFrame:
    """Write the brief of the filtered, ranked offers; return its blocks by position."""
    view = current_offers(tables(spark, base))
    kept = listing.filter_offers(view, date, status_, actionable)
    blocks = with_position(
        kept.select("id", listing.report_block(kept, null_action="").alias("block")),
        *listing.best_first(),
    )
    target = out or work_path(spark, "brief")
    exports.write_brief(blocks, target)
    return blocks.select("position", "id", "block")
