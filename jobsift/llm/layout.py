"""Lay rows out along a Hilbert curve, so that files can be skipped by several columns.

Every dimension is quantised into up to ``2 ** BITS`` buckets with about equally many
rows. The buckets of a row are its cell in a grid, and the curve visits all cells so that
neighbours on it are neighbours in the grid. Rows sorted by curve index and cut into runs
of equal length give shards whose values span a small range in each dimension at once.

Null is the smallest value of a dimension. Strings are told apart by their first
``COMPARED`` characters. Rows of one cell are ordered by the checksum of their text, then by
id, so equal texts lie side by side. An empty table gives no rows.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.llm.order import numbered

BITS = 5
COMPARED = 64
# Values whose counts one task adds up.
VALUES_TOGETHER = 1 << 16


@cache
def curve_steps(dimensions: int) -> list[tuple[int, int]]:
    """The Hilbert curve as a state machine.

    A state is the corner where the curve enters a cube and the axis along which it leaves.
    Entry ``state << dimensions | half`` holds the place of the half cube ``half`` on the
    curve and the state inside it; bit ``d`` of ``half`` tells the half along dimension ``d``.
    """
    size = 1 << dimensions

    def turned(bits: int, by: int) -> int:
        by %= dimensions
        return (bits << by | bits >> (dimensions - by)) & (size - 1)

    def gray(i: int) -> int:
        return i ^ i >> 1

    def axis(i: int) -> int:
        """The dimension along which the curve leaves the ``i``-th half cube."""
        if i == 0:
            return 0
        i -= i % 2 == 0
        return (~i & i + 1).bit_length() - 1

    steps = [(0, 0)] * (size * dimensions << dimensions)
    for corner in range(size):
        for along in range(dimensions):
            for place in range(size):
                half = turned(gray(place), along + 1) ^ corner
                entered = corner ^ turned(gray((place - 1) // 2 * 2) if place else 0, along + 1)
                left = (along + axis(place) + 1) % dimensions
                steps[(corner * dimensions + along) << dimensions | half] = (place, entered * dimensions + left)
    return steps


def curve_index(buckets: list[Column]) -> Column:
    """Place of a grid cell on the curve, read from the highest bit of each bucket down."""
    n = len(buckets)
    steps = curve_steps(n)
    places, states = (F.array(*[F.lit(s[i]) for s in steps]) for i in (0, 1))
    halves = [sum((F.shiftleft(F.shiftright(b, bit).bitwiseAND(1), d) for d, b in enumerate(buckets)), F.lit(0)) for bit in reversed(range(BITS))]

    def further(at: Column, half: Column) -> Column:
        step = F.shiftleft(at["state"], n) + half
        return F.struct((F.shiftleft(at["index"], n) + F.get(places, step)).alias("index"), F.get(states, step).alias("state"))

    return F.aggregate(F.array(*halves), F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("state")), further)["index"]


def comparable(df: DataFrame, column: str) -> Column:
    kind = df.schema[column].dataType
    return F.left(F.col(f"`{column}`"), F.lit(COMPARED)) if isinstance(kind, T.StringType) else F.col(f"`{column}`")


def rows_before(counts: DataFrame) -> DataFrame:
    """Add ``before``, the rows with smaller values, and ``total`` to values with their ``rows``.

    Sums are made within blocks of consecutive values and over the blocks, so no task
    holds all values.
    """
    placed = numbered(counts, [], ["value"]).withColumn("block", F.floor(F.col("position") / VALUES_TOGETHER))
    blocks = placed.groupBy("block").agg(F.sum("rows").alias("in_block")).select(
        "block", (F.sum("in_block").over(Window.orderBy("block")) - F.col("in_block")).alias("earlier"), F.sum("in_block").over(Window.partitionBy()).alias("total"))
    inside = Window.partitionBy("block").orderBy("position")
    return placed.join(blocks, "block").select("value", (F.col("earlier") + F.sum("rows").over(inside) - F.col("rows")).alias("before"), "total")


def bucket_of(df: DataFrame, column: str) -> Column:
    """Bucket of a column's value, as an expression over ``df``.

    Values are counted over all rows. Only the smallest value of each bucket, at most
    ``2 ** BITS`` in all, reaches the driver.
    """
    value = comparable(df, column)
    counted = rows_before(df.where(value.isNotNull()).groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("rows")))
    bucket = F.floor(F.col("before") * (1 << BITS) / F.col("total"))
    lowest = sorted(r.value for r in counted.groupBy(bucket).agg(F.min("value").alias("value")).collect())
    return sum((F.when(value >= F.lit(low), 1).otherwise(0) for low in lowest[1:]), F.lit(0))


def curve_key(df: DataFrame, dimensions: list[str], id_column: str, text_column: str) -> Column:
    """What rows are sorted by: curve index, checksum of the text, id."""
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    return F.struct(curve_index([bucket_of(df, d) for d in dimensions]).alias("curve"), F.crc32(text).alias("text_crc32"), F.col(f"`{id_column}`").alias("id"))


def shards_of(df: DataFrame, dimensions: list[str], shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where each row goes: ``id``, ``size`` (bytes of the text plus 1), ``text_crc32``, ``curve``, ``shard`` and ``slot``.

    Shards are runs of the curve whose row counts are at most one apart; slots number the
    rows of a shard from 0.
    """
    size = F.octet_length(F.coalesce(F.col(f"`{text_column}`"), F.lit(""))).cast("long") + 1
    placed = numbered(df.select(curve_key(df, dimensions, id_column, text_column).alias("key"), size.alias("size")), [], ["key"])
    shard = F.floor(F.col("position") * shards / F.col("members")).cast("int")
    return placed.withColumn("shard", shard).select(
        "key.id", "size", "key.text_crc32", "key.curve", "shard", (F.col("position") - F.ceil(F.col("shard") * F.col("members") / shards)).alias("slot"))


def write_shards(df: DataFrame, path: str, dimensions: list[str], shards: int, files: int = 1, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write whole rows below ``path``, one folder ``shard=N`` with about ``files`` Parquet files each.

    The first row of every shard, found from narrow rows, tells where each whole row
    belongs, so texts are shuffled once. Rows that repeat an id and its text stay together.
    """
    firsts = shards_of(df, dimensions, shards, id_column, text_column).where("slot = 0").orderBy("shard").collect()
    key = curve_key(df, dimensions, id_column, text_column)
    kind = df.schema[id_column].dataType
    cuts = [F.struct(F.lit(r.curve).alias("curve"), F.lit(r.text_crc32).alias("text_crc32"), F.lit(r.id).cast(kind).alias("id")) for r in firsts[1:]]
    placed = df.withColumn("_key", key)
    placed = placed.withColumn("shard", sum((F.when(F.col("_key") >= cut, 1).otherwise(0) for cut in cuts), F.lit(0)))
    placed = placed.repartitionByRange(shards * files, "shard", "_key").sortWithinPartitions("shard", "_key")
    placed.drop("_key").write.partitionBy("shard").parquet(path)
