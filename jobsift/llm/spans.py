"""Detected spans as columns: their Arrow and Spark types and the per-document summary."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCHEMA = "id long, spans array<struct<kind string, start long, end long, score double>>"
ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def as_batch(ids: pa.Array, found: list[list[tuple]]) -> pa.RecordBatch:
    """One row per text from lists of (kind, start, end, score)."""
    rows = [[dict(zip(("kind", "start", "end", "score"), s)) for s in spans] for spans in found]
    return pa.RecordBatch.from_arrays([ids, pa.array(rows, ARROW)], ["id", "spans"])


def as_text(spans: Column) -> Column:
    """``kind:start:end`` items in their order, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def summary(found: DataFrame, id_column: str, base_kinds: Sequence[str]) -> DataFrame:
    """Counts of each base kind, a checksum of the base spans, and all spans as text."""
    base = F.filter("spans", lambda s: s["kind"].isin(*base_kinds))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("id").alias(id_column),
        *map(count, base_kinds),
        F.sha2(as_text(base), 256).alias("base_sha256"),
        as_text(F.col("spans")).alias("spans"),
    )
