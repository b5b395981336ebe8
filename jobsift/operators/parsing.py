"""Parsing of capture text into posting fields; it never fails.

The text is split at the first ``LF DESCRIPTION:``. Header lines (Python's
line boundaries) that start exactly with a known key give that field, the last
repeat winning; the description is the stripped remainder. Everything is
built-in expressions, so the parse stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions import text, vocab

FIELD_OF_KEY = {"TITRE": "title", "ENTREPRISE": "company", "LOCALISATION": "location", "URL": "url"}

PARSED_FIELDS = ("title", "company", "location", "url", "description")

_BIG = 1 << 30


def _marker_pos(content: Column) -> Column:
    """1-based position of the first description marker, else 0."""
    return F.locate(vocab.DESCRIPTION_MARKER, content)


def description_of(content: Column | str) -> Column:
    """The stripped text after the first description marker, else ``''``."""
    c = text.col_(content)
    pos = _marker_pos(c)
    body = c.substr(pos + len(vocab.DESCRIPTION_MARKER), F.lit(_BIG))
    return F.when(pos > 0, text.py_strip(body)).otherwise(F.lit(""))


def header_of(content: Column | str) -> Column:
    c = text.col_(content)
    pos = _marker_pos(c)
    return F.when(pos > 0, c.substr(F.lit(1), pos - 1)).otherwise(c)


def header_field(lines: Column, key: str) -> Column:
    """Value of the last header line starting with ``key:``, stripped; ``''`` if none."""
    tag = key + ":"
    last = F.try_element_at(F.filter(lines, lambda line: line.startswith(tag)), F.lit(-1))
    return F.coalesce(text.py_strip(last.substr(len(tag) + 1, _BIG)), F.lit(""))


def parse_capture(df: DataFrame, content: str = "content") -> DataFrame:
    """Add title, company, location, url and description parsed from ``content``."""
    lines = F.split(header_of(content), text.LINE_BREAK, -1)
    out = df.withColumn("_lines", lines)
    for key, field in FIELD_OF_KEY.items():
        out = out.withColumn(field, header_field(F.col("_lines"), key))
    return out.withColumn("description", description_of(content)).drop("_lines")
