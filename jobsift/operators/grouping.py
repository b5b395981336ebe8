"""Skew-safe building blocks for work inside groups of equal keys.

A single key (one fingerprint, one path) may hold a large share of all rows:
every failed page capture has the same description. These helpers never put a
whole group into one task: ranks come from windows over (key, order block)
plus per-block prefix counts, pair emission salts hot groups, and texts that
quote all earlier rows of a group are put together where they are handed on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.session import cut

# Width, in order values, of one block of a group: bounds the rows a window
# partition holds when the order column is unique (ids, ranks).
DEFAULT_BLOCK_WIDTH = 1 << 20

# Rows on each side of a hot group that are joined together. Tasks have equal work only if these parts are many and small.
DEFAULT_ROWS_PER_SALT = 1 << 10
# From this number of parts on, parts first grow, up to four times, because rows are copied for each part of the other side.
PARTS_FOR_BALANCE = 16


def rank_in_group(df: DataFrame, key: str, order: str, block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Add ``earlier`` (rows of the group with a smaller ``order``), ``first`` (the
    group's smallest ``order``) and ``group_size``.

    ``order`` must be a unique long within a group. Rows are ranked inside
    blocks ``order div block_width`` and shifted by the counts of the earlier
    blocks of their group, so no window partition exceeds one block.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block_width)))
    in_block = Window.partitionBy(key, "_blk").orderBy(order)
    local = blocked.withColumn("_local", F.row_number().over(in_block) - 1)
    blocks = (
        blocked.groupBy(key, "_blk")
        .agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias("_min"))
    )
    by_group = Window.partitionBy(key).orderBy("_blk")
    prefix = blocks.select(
        key,
        "_blk",
        F.coalesce(
            F.sum("_n").over(by_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.min("_min").over(Window.partitionBy(key)).alias("first"),
        F.sum("_n").over(Window.partitionBy(key)).alias("group_size"),
    )
    return (
        local.join(prefix, [key, "_blk"])
        .withColumn("earlier", (F.col("_before") + F.col("_local")).cast("long"))
        .drop("_blk", "_local", "_before")
    )


def salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    key: str,
    rows_per_salt: int = DEFAULT_ROWS_PER_SALT,
) -> tuple[DataFrame, DataFrame]:
    """Prepare ``left`` and ``right`` for a join on ``(key, _salt)`` that splits
    hot keys across tasks.

    A key with more than ``rows_per_salt`` squared pairs is cut into parts of about
    ``rows_per_salt`` rows on both sides, for very large keys up to four times as many, and every
    left part meets every right part under a salt of its own: a row is copied once for each
    part of the other side. Such a key has at least twice ``rows_per_salt`` rows, which
    bounds the broadcast of the hot keys. Both sides are read twice.

    Salts are dealt to a fixed number of tasks: few bytes can make very many pairs, so
    tasks must not be put together by their bytes.
    """
    def parts(rows: F.Column) -> F.Column:
        return F.greatest(F.ceil(rows / (4 * rows_per_salt)), F.least(F.ceil(rows / rows_per_salt), F.lit(PARTS_FOR_BALANCE)))

    sizes = left.groupBy(key).agg(F.count(F.lit(1)).alias("_l")).join(right.groupBy(key).agg(F.count(F.lit(1)).alias("_r")), key)
    hot = F.broadcast(sizes.where(F.col("_l") * F.col("_r") > rows_per_salt**2).select(
        key, *[parts(F.col(n)).cast("int").alias(n) for n in ("_l", "_r")]))

    tasks = 8 * left.sparkSession.sparkContext.defaultParallelism

    def salted(df: DataFrame, own: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col(own)).cast("int")
        met = F.sequence(F.lit(0), F.col(other) - 1)
        salts = F.transform(met, lambda o: part * F.col("_r") + o if own == "_l" else o * F.col("_r") + part)
        return df.join(hot, key, "left").withColumn("_salt", F.explode(F.coalesce(salts, F.array(F.lit(0))))).drop("_l", "_r").repartition(tasks, key, "_salt")

    return salted(left, "_l", "_r"), salted(right, "_r", "_l")


def quote_earlier(rows: DataFrame, parts: int = 64, part_rows: int = 1024) -> DataFrame:
    """``key``, ``n`` and ``quoted``: how many rows of its group come before each row with a ``key``, and their lines.

    ``rows`` has ``group``, ``order`` (unique in a group), ``line`` and ``key``. Each group's lines
    are put in order once. A large group is copied to several tasks, each of which
    writes the texts of some of its rows, so no text is shuffled.
    """
    groups = rows.groupBy("group").agg(F.array_sort(F.collect_list(F.struct("order", "line", "key"))).alias("rows"), F.count("key").alias("keys")).where("keys > 0")
    width = F.greatest(F.lit(part_rows), F.ceil(F.size("rows") / parts)).cast("int")
    dealt = groups.select("rows", width.alias("width"), F.explode(F.sequence(F.lit(0), F.floor((F.size("rows") - 1) / width).cast("int"))).alias("part"))
    dealt = dealt.select(F.transform("rows", lambda r: r["line"]).alias("lines"), (F.col("part") * F.col("width")).alias("start"),
                         F.transform(F.slice("rows", F.col("part") * F.col("width") + 1, F.col("width")), lambda r: r["key"]).alias("keys"))
    tasks = 4 * rows.sparkSession.sparkContext.defaultParallelism
    placed = dealt.repartition(tasks).select("lines", "start", F.posexplode("keys").alias("at", "key")).where("key is not null")
    before = F.col("start") + F.col("at")
    return placed.select("key", before.cast("long").alias("n"), F.array_join(F.slice("lines", F.lit(1), before), "\n").alias("quoted"))


def latest_by(df: DataFrame, key: str | list[str], *order: str, apart: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` columns (ties go to
    the later columns). Partial aggregation keeps hot keys cheap before the
    shuffle. Large columns named in ``apart`` are picked on their own, so a plan
    that doesn't use them doesn't shuffle them."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in apart]
    picked = (
        df.groupBy(*keys)
        .agg(*[F.max_by(value, F.struct(*order)).alias(name) for name, value in [("_row", F.struct(*rest)), *[(c, F.col(c)) for c in apart]]])
        .select(*keys, "_row.*", *apart)
    )
    return picked


def with_position(df: DataFrame, *order, sort_result: bool = True) -> DataFrame:
    """Sort globally and add a 1-based ``position`` without a single-partition window.

    The sort range-partitions the rows, and the sorted rows are materialised
    once (checkpoint), so counting and numbering read the same partitions.
    Each row's position is its index inside its partition plus the row counts
    of the partitions before it. The offsets table has one row per partition,
    so its broadcast is bounded by the partition count, not by the data.
    With ``sort_result`` the rows are also ordered by position; partitions
    are already in range order, so a sort within partitions suffices.
    """
    ordered = cut(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    index_in_part = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    positioned = (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn("position", (F.col("_offset") + index_in_part + 1).cast("long"))
        .drop("_part", "_mono", "_offset")
    )
    return positioned.sortWithinPartitions("position") if sort_result else positioned
