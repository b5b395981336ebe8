"""Connected components of links between rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.session import cut


def local_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Lower the labels of linked nodes until each component has one, its smallest node.

    ``labels`` starts as ``arange`` and may be passed through several sets of links.
    """
    while len(a):
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            break
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while True:
            shorter = labels[labels]
            if np.array_equal(shorter, labels):
                break
            labels = shorter
    return labels


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every row that has a link.

    ``links`` has the columns ``a`` and ``b``. Each round hangs the neighbours of every
    node on its smallest neighbour, first the larger ones and then the smaller ones,
    so long chains shrink exponentially. Minima are aggregated before the shuffle and
    joined back, so a node with very many links never gathers in one task. The links
    of a round are checkpointed; they never reach the driver.
    """
    pairs = cut(links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where("hi != lo").distinct())
    before = None
    while True:
        state = pairs.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("hi", "lo")).alias("digest")).first()
        if state == before or not state.n:
            return pairs.select(F.col("hi").alias("id"), F.col("lo").alias("component")).unionAll(
                pairs.select("lo", "lo").toDF("id", "component").distinct()
            )
        before = state
        both = pairs.toDF("u", "v").unionAll(pairs.select("lo", "hi").toDF("u", "v"))
        least = both.groupBy("u").agg(F.min("v").alias("v")).select(F.col("u").alias("lo"), F.least("u", "v").alias("top"))
        hung = pairs.join(least, "lo").select("hi", F.col("top").alias("lo")).distinct()
        tops = hung.groupBy("hi").agg(F.min("lo").alias("top"))
        star = hung.join(tops, "hi").select(F.explode(F.array("hi", "lo")).alias("hi"), F.col("top").alias("lo"))
        pairs = cut(star.where("hi != lo").distinct())
