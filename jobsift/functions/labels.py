"""Score and report expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsift.functions import vocab
from jobsift.functions.text import col_


def action(score: Column | str) -> Column:
    """Recommended action for a score; NULL for a NULL score."""
    s = col_(score)
    return (
        F.when(s >= vocab.APPLY_FROM, F.lit(vocab.ACTION_APPLY))
        .when(s >= vocab.LIGHT_FROM, F.lit(vocab.ACTION_LIGHT))
        .when(s.isNotNull(), F.lit(vocab.ACTION_SKIP))
    )


def capped_score(score: Column | str, priority: Column | str) -> Column:
    """Fallback-track scores above the cap become the cap; NULL stays NULL."""
    s, p = col_(score), col_(priority)
    return F.when(
        (p == vocab.FALLBACK_PRIORITY) & (s > vocab.FALLBACK_SCORE_CAP),
        F.lit(vocab.FALLBACK_SCORE_CAP),
    ).otherwise(s)


def show(c: Column | str) -> Column:
    """Text of a value as Python prints it: NULL becomes ``None``."""
    return F.coalesce(col_(c).cast("string"), F.lit("None"))


def or_not_specified(c: Column | str) -> Column:
    """Empty or NULL text prints as ``not specified``."""
    v = col_(c)
    return F.when(v.isNull() | (v == ""), F.lit("not specified")).otherwise(v)


def report_text(reasoning, points, salary_target, cv_notes) -> Column:
    """Stored report: reasoning, points to watch, salary target and CV notes."""
    bullet_lines = F.array_join(F.transform(col_(points), lambda p: F.concat(F.lit("- "), p)), "\n")
    return F.concat(
        col_(reasoning), F.lit("\n\nPoints to watch:\n"), bullet_lines,
        F.lit("\n\nSalary target: "), col_(salary_target),
        F.lit("\n\nCV notes:\n"), col_(cv_notes),
    )
