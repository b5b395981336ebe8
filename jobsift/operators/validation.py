"""Constraint checks of the offers table.

Parquet has no CHECK, UNIQUE or foreign-key constraint, so each row gets the
list of rules it breaks. Uniqueness and the ``duplicate_of`` reference are
joins on narrow columns; a repeated ``source_file`` held by many rows is
counted with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions import vocab


def validate_offers(offers: DataFrame) -> DataFrame:
    """id and ``reasons``: the sorted list of broken rules, empty when valid."""
    repeated = (
        offers.where(F.col("source_file").isNotNull())
        .groupBy("source_file").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("source_file", F.lit(True).alias("_repeated"))
    )
    c = F.col
    rules = [
        ("created_at_null", c("created_at").isNull()),
        ("description_null", c("description").isNull()),
        ("priority_invalid", c("priority").isNotNull() & ~c("priority").isin(1, 2)),
        ("source_file_null", c("source_file").isNull()),
        ("status_invalid", ~F.coalesce(c("status").isin(*vocab.STATUSES), F.lit(False))),
        ("title_null", c("title").isNull()),
        ("work_mode_invalid", c("work_mode").isNotNull() & ~c("work_mode").isin(*vocab.WORK_MODES)),
    ]
    own = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    rows = offers.select("id", "source_file", "duplicate_of", own.alias("reasons"))

    def with_reason(df: DataFrame, name: str, broken: F.Column) -> DataFrame:
        return df.withColumn("reasons", F.when(broken, F.array_append("reasons", F.lit(name))).otherwise(F.col("reasons")))

    # Rows without a value have nothing to look up and would all meet in one task.
    named = with_reason(rows.where("source_file is not null").join(repeated, "source_file", "left"), "source_file_repeated", c("_repeated").isNotNull())
    rows = named.select("id", "duplicate_of", "reasons").unionAll(rows.where("source_file is null").select("id", "duplicate_of", "reasons"))
    known = offers.select(c("id").alias("_ref")).distinct()
    referring = with_reason(rows.where("duplicate_of is not null").join(known, c("duplicate_of") == c("_ref"), "left"), "duplicate_of_unknown", c("_ref").isNull())
    checked = referring.select("id", "reasons").unionAll(rows.where("duplicate_of is null").select("id", "reasons"))
    return checked.select("id", F.array_sort("reasons").alias("reasons"))
