"""Link embeddings whose cosine reaches a threshold, comparing them tile by tile.

Vectors are scaled to length one and rotated onto their principal axes, which leaves
cosines as they are but puts most of each product into the leading dimensions. Sorted
along the first axis they form blocks of equal size; two blocks meet only if their
ranges on that axis are close enough. Inside a pair of blocks, tiles of products
accumulate a few dimensions at a time. What the remaining dimensions can still add is
at most the product of the two remaining lengths, so a tile is left as soon as none of
its pairs can reach the threshold, and few survivors are finished one by one. Pairs
within rounding of the threshold are decided by the unrotated vectors.

Vectors that are null, empty, zero or hold null or non-finite components link with
nothing, nor do vectors of different lengths. Of rows with the same id the smallest
vector counts; rows without an id are left out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.batches import map_slices
from jobsift.llm.components import connected_components, local_labels
from jobsift.operators.grouping import with_position
from jobsift.session import cut, ship_package

THRESHOLD = 0.95
BLOCK_ROWS = 8192
TILE_ROWS = 1024
ROUNDING = 1e-9
# Dimensions added before each check of the bound, then all the rest.
STEPS = (8, 8, 16)
# Share of surviving pairs below which they are finished one by one.
SPARSE = 0.02


def as_matrix(column: pa.Array, size: int) -> np.ndarray:
    """A list column of equal lengths as rows of length one, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Axes of the second moments of all vectors, strongest first (``size`` x ``size`` sums reach the driver)."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        unit = as_matrix(batch["vector"], size)
        return pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array((unit.T @ unit).ravel())], ["cell", "total"])

    sums = np.zeros(size * size)
    for row in map_slices(vectors.select("vector"), run, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).collect():
        sums[row.cell] = row.total
    return np.linalg.eigh(sums.reshape(size, size))[1][:, ::-1]


def tile_links(a: np.ndarray, b: np.ndarray, rest_a: np.ndarray, rest_b: np.ndarray, exact, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of two tiles of rotated unit vectors whose cosine reaches the threshold.

    ``rest_a[:, k]`` is the length of what follows the first ``k`` dimensions;
    ``exact(i, j)`` gives the cosines of the unrotated vectors.
    """
    size, done, total = a.shape[1], 0, np.zeros((len(a), len(b)))
    for step in (*STEPS, size):
        until = min(size, done + step)
        total += a[:, done:until] @ b[:, done:until].T
        done = until
        i, j = np.nonzero(total + np.outer(rest_a[:, done], rest_b[:, done]) >= threshold - ROUNDING)
        if done == size or not len(i):
            break
        if len(i) < SPARSE * total.size:
            sums = total[i, j] + np.einsum("ij,ij->i", a[i, done:], b[j, done:])
            i, j, total = i[sums >= threshold - ROUNDING], j[sums >= threshold - ROUNDING], None
            break
    if len(i):
        sums = np.einsum("ij,ij->i", a[i], b[j]) if total is None else total[i, j]
        near = np.abs(sums - threshold) <= ROUNDING
        sure = sums >= threshold
        sure[near] = exact(i[near], j[near]) >= threshold
        i, j = i[sure], j[sure]
    return i, j


def remaining_lengths(rotated: np.ndarray) -> np.ndarray:
    tail = np.cumsum((rotated * rotated)[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.column_stack([tail, np.zeros(len(rotated))]))


def linked(vectors: DataFrame, size: int, threshold: float) -> DataFrame:
    """Links of vectors of one length: per vector and pair of blocks the number of links, and a component link.

    Each pair of blocks returns at most one row per vector: links between thousands
    of near copies are counted and joined into stars where they are found.
    """
    axes = principal_axes(vectors, size)
    first = F.aggregate(F.zip_with("vector", F.lit(axes[:, 0].tolist()), lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    placed = cut(with_position(vectors.withColumn("lead", first / length), "lead", "id", sort_result=False).withColumn("block", F.floor((F.col("position") - 1) / BLOCK_ROWS)))
    # One row per block of BLOCK_ROWS vectors reaches the driver.
    bounds = sorted(placed.groupBy("block").agg(F.min("lead").alias("low"), F.max("lead").alias("high")).collect())
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-6
    lows = np.array([b.low for b in bounds])
    last = [int(np.searchsorted(lows, b.high + reach, side="right")) - 1 for b in bounds]
    spans = placed.sparkSession.createDataFrame([(b, int(np.searchsorted(last, b)), e) for b, e in enumerate(last)], "block long, from_block long, to_block long")
    met = placed.join(spans, "block").select(
        "id", "vector", "block",
        F.explode(F.transform(F.sequence("from_block", "to_block"), lambda o: F.struct(F.least("block", o).alias("x"), F.greatest("block", o).alias("y")))).alias("pair"),
    )
    ship_package(placed.sparkSession)

    def run(table: pa.Table) -> pa.Table:
        ids, block = table["id"].to_numpy(), table["block"].to_numpy()
        unit = as_matrix(table["vector"], size)
        order = np.lexsort((ids, block))
        ids, block, unit = ids[order], block[order], unit[order]
        rotated = unit @ axes
        rest = remaining_lengths(rotated)
        split = int(np.searchsorted(block, block[-1])) if block[0] != block[-1] else 0
        sides = [(0, split), (split, len(ids))] if split else [(0, len(ids))] * 2
        counts, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for x in range(*sides[0], TILE_ROWS):
            for y in range(*sides[1], TILE_ROWS):
                if not split and y < x:
                    continue
                a, b = slice(x, min(x + TILE_ROWS, sides[0][1])), slice(y, min(y + TILE_ROWS, sides[1][1]))
                i, j = tile_links(rotated[a], rotated[b], rest[a], rest[b], lambda i, j, x=x, y=y: np.einsum("ij,ij->i", unit[x + i], unit[y + j]), threshold)
                i, j = i + x, j + y
                if x == y:
                    i, j = i[i < j], j[i < j]
                counts += np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
                labels = local_labels(labels, i, j)
        hit = np.nonzero(counts)[0]
        return pa.table({"id": ids[hit], "n": counts[hit], "other": ids[labels[hit]]})

    return met.groupBy("pair").applyInArrow(run, "id long, n long, other long")


def near_duplicates(df: DataFrame, threshold: float = THRESHOLD, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Per vector: its id, ``n_links``, ``component_id`` (smallest id reachable) and ``kept`` (it is that id)."""
    rows = (
        df.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{vector_column}`").cast("array<double>").alias("vector"))
        .where("id is not null").groupBy("id").agg(F.min("vector").alias("vector"))
    )
    usable = rows.where("size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x != 0)")
    usable = cut(usable)
    found = None
    for row in usable.select(F.size("vector").alias("size")).distinct().collect():  # a table has one length, or a few
        links = linked(usable.where(F.size("vector") == row.size), row.size, threshold)
        found = links if found is None else found.unionAll(links)
    if found is None:
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found = cut(found)
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    component = F.coalesce("component", "id")
    return rows.select("id").join(counts, "id", "left").join(components, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"),
    )
