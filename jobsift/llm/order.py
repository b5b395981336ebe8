"""Number rows in order within groups, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.session import cut


def numbered(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Sort by ``group``, then ``order``, and number the rows from 0.

    Adds ``position`` (in the whole table), ``start`` (position of the group's first row)
    and ``members`` (rows of the group). The sorted rows are split by range and written
    once. A group may span many partitions: facts about each group's slice of a partition
    are joined back by partition and group, so no task gets more than its own slice.
    Null is a group like any other and sorts first.
    """
    rows = cut(
        df.orderBy(*group, *order).withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    )
    # At most one slice for each partition and one more for each group.
    slices = rows.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"))
    parts = slices.groupBy("_part").agg(F.sum("_n").alias("_n")).select(
        F.col("_part").alias("_p"), (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    first = rows.groupBy("_part", *group).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*group)
    facts = (
        first.join(F.broadcast(parts), F.col("_part") == F.col("_p"))
        .select(
            F.col("_part").alias("_p"), *[F.col(c).alias(f"_g{i}") for i, c in enumerate(group)], "_before",
            F.min(F.col("_before") + F.col("_first")).over(whole).alias("start"), F.sum("_n").over(whole).alias("members"))
    )
    same = F.col("_part") == F.col("_p")
    for i, c in enumerate(group):
        same &= F.col(c).eqNullSafe(F.col(f"_g{i}"))
    return rows.join(facts, same).select(*df.columns, (F.col("_before") + F.col("_row")).alias("position"), "start", "members")
