"""Groups of rows that belong together, directly or through others."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions import vocab
from jobsift.operators.semantic import TILE, block_count, close_pairs, in_parts, meet_in_tasks, met_blocks, pairs_of_blocks, usable_vectors, vectors_of
from jobsift.session import cut, ship_package


def join_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Put linked rows ``a`` and ``b`` into one group; ``root`` leads from a row to the first of its group."""
    while (root[a] != root[b]).any():
        first = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], first)
        np.minimum.at(root, root[b], first)
        root = root[root]
    return root


def connect_close(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function for two blocks of vectors: links that connect all rows with a close row in the other block."""

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, right in met_blocks(batches):
            keys = (left if right is None else pa.concat_tables([left, right]))["key"].to_numpy()
            start = 0 if right is None else len(left)
            root = np.arange(len(keys))
            for i, j, _ in in_parts(close_pairs(vectors_of(left), None if right is None else vectors_of(right), threshold, TILE)):
                root = join_groups(root, i, j + start)
            while (root != root[root]).any():
                root = root[root]
            linked = np.flatnonzero(keys != keys[root])
            yield pa.RecordBatch.from_arrays([pa.array(keys[linked]), pa.array(keys[root[linked]])], ["a", "b"])

    return connect


def close_links(df: DataFrame, key: str, vector: str, threshold: float = vocab.SIMILARITY_THRESHOLD, block_rows: int | None = None) -> DataFrame:
    """Links ``a``, ``b`` between keys (long) that connect all rows at cosine >= ``threshold``.

    Two blocks of vectors meet in one task, which returns one link for each row at most:
    a posting that was reworded a thousand times gives a thousand links, not half a million pairs.
    """
    spark = df.sparkSession
    ship_package(spark)
    rows = usable_vectors(df, key, vector)
    blocks = block_count(rows, block_rows, math.sqrt(4 * spark.sparkContext.defaultParallelism))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("key", "vec"), F.lit(blocks)).cast("int"))
    return meet_in_tasks(pairs_of_blocks(rows, blocks), blocks * (blocks + 1) // 2, connect_close(threshold), "a long, b long")


def linked_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``member_of`` of every row with a link (``a``, ``b``); rows linked through others are members of one row.

    In each turn every row moves to that of its neighbours, itself included, which comes first in an
    order that is new each turn, and the links move along. At least a quarter of the rows that
    still have links disappear in a turn on average, in long chains too.
    """
    links = cut(links.where("a != b").distinct())
    places = cut(links.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("member_of", F.col("id")))
    turn = 0
    while not links.isEmpty():
        turn += 1
        ends = links.unionAll(links.select("b", "a"))
        order = [F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), F.col(c).alias("to")) for c in ("a", "b")]
        moves = cut(ends.groupBy("a").agg(F.least(F.min(order[1]), F.min(order[0]))["to"].alias("to")))
        moved = links.join(moves, "a").select("b", F.col("to").alias("from")).join(moves.toDF("b", "to"), "b")
        links = cut(moved.where("from != to").select(F.least("from", "to").alias("a"), F.greatest("from", "to").alias("b")).distinct())
        places = cut(places.join(moves.toDF("member_of", "to"), "member_of", "left").select("id", F.coalesce("to", "member_of").alias("member_of")))
    return places
