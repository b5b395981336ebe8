"""Hash trees over the rows of a dataset, with a proof for every row.

The rows of each group form a tree, and the roots of the groups form the top tree. A
node is the digest of up to ``WIDTH`` consecutive nodes below it. With the digests beside
its path, anyone can recompute the root from a single row and so tell whether the row is
as it was when the manifest was made.

Proofs are found by pointer jumping: every inner node holds the siblings on the way to
some ancestor, at first its parent. Joining the nodes with themselves doubles that
distance and puts the two ways together, until all reach the root. Rows then take over
the way of their parent, which at most ``WIDTH`` of them share.

An empty table gives an empty manifest. Null groups come first, as a group of their own.
Rows that repeat an id are leaves of their own, in the order of their digests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.order import numbered
from jobsift.session import cut

WIDTH = 3
# A node's id is the position of its first leaf times this, plus the round that made it.
ROUNDS = 128


def digest_of(*columns: Column | str) -> Column:
    """Digest of a row: each value as text with its length in bytes before it, null as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def as_text(digests: Column) -> Column:
    """Packed digests as lower-case hexadecimal text."""
    return F.lower(F.hex(digests))


def climb(path: Column, digest: Column) -> Column:
    """The digest at the end of ``path``, recomputed from that of the node where it starts."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.concat(as_text(step["before"]), below, as_text(step["after"])), 256))


def siblings_digest(path: Column) -> Column:
    """One digest of all siblings of a path, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: as_text(F.concat(step["before"], step["after"]))), ""), 256)


def grown(nodes: DataFrame, made: int, top: bool) -> tuple[list[DataFrame], DataFrame, int]:
    """Build all trees of a forest at once, level by level.

    ``nodes`` has ``tree``, ``at`` (number in the tree), ``members`` (nodes of the tree on
    this level), ``id`` and ``digest``. Returns the links of each level (``id``, ``up`` and
    the step between them), the roots, and the number of rounds made so far.
    """
    largest = nodes.agg(F.max("members")).first()[0] or 0
    links, roots = [], [nodes.where("members = 1")]
    partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while largest > 1:
        made += 1
        runs = cut(
            nodes.where("members > 1").groupBy("tree", F.floor(F.col("at") / WIDTH).alias("at"))
            .agg(F.array_sort(F.collect_list(F.struct("at", "id", "digest"))).alias("below"), F.max("members").alias("members"))
            .withColumn("up", F.floor(F.col("below")[0]["id"] / ROUNDS) * ROUNDS + made)
            .coalesce(partitions)
        )
        # Each level has a third of the nodes of the last one, and needs as many fewer partitions.
        partitions = max(1, partitions // WIDTH)

        def packed(start: Column | int, length: Column | int) -> Column:
            return F.aggregate(F.slice("below.digest", start, length), F.lit(b""), lambda all_, one: F.concat(all_, one))

        steps = F.transform("below", lambda node, i: F.struct(
            node["id"].alias("id"), F.struct(packed(1, i).alias("before"), packed(i + 2, WIDTH).alias("after"), F.lit(top).alias("top")).alias("step")))
        links.append(runs.select("up", F.explode(steps).alias("link")).select("link.id", "up", "link.step"))
        nodes = runs.select("tree", "at", F.ceil(F.col("members") / WIDTH).alias("members"), F.col("up").alias("id"),
                            F.unhex(F.sha2(as_text(packed(1, WIDTH)), 256)).alias("digest"))
        roots.append(nodes.where("members = 1"))
        largest = -(-largest // WIDTH)
    return links, cut(reduce(DataFrame.unionAll, roots)), made


def paths_to_root(links: DataFrame, root: int, rounds: int) -> DataFrame:
    """``id`` and ``path`` of every inner node below the root, by pointer jumping."""
    ways = links.select("id", "up", F.array("step").alias("path"))
    distance = 1
    while distance < rounds:
        ways = cut(ways)
        # A node that lies ``distance`` above another was made at least so many rounds later.
        further = ways.where(F.col("id") % ROUNDS > distance).select(F.col("id").alias("goal"), F.col("up").alias("next"), F.col("path").alias("rest"))
        # Nodes that reached the root keep keys of their own, so that they don't gather in one task.
        goal = F.when(F.col("up") == root, -F.col("id")).otherwise(F.col("up"))
        ways = ways.withColumn("goal", goal).join(further, "goal", "left").select(
            "id", F.coalesce("next", "up").alias("up"), F.coalesce(F.concat("path", "rest"), "path").alias("path"))
        distance *= 2
    return ways.select("id", "path")


def with_proofs(leaves: DataFrame, group: str, order: str, digest: str = "leaf") -> DataFrame:
    """Add ``subroot`` (of the row's group), ``root`` and ``path`` to rows with a digest.

    ``path`` lists the packed digests ``before`` and ``after`` each node on the way to the
    root, and whether the step belongs to the ``top`` tree.
    """
    columns = leaves.columns
    rows = cut(numbered(leaves.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col(f"`{group}`").alias("group"),
                                      F.col(f"`{order}`").alias("order"), F.unhex(f"`{digest}`").alias("digest")), ["group"], ["order", "digest"]))
    nodes = rows.select(F.col("start").alias("tree"), (F.col("position") - F.col("start")).alias("at"), "members", (F.col("position") * ROUNDS).alias("id"), "digest")
    below, subroots, rounds = grown(nodes, 0, top=False)
    # Groups start in their own order.
    tops = numbered(subroots.select("tree", "id", "digest"), [], ["tree"])
    above, roots, rounds = grown(tops.select(F.lit(0).alias("tree"), F.col("position").alias("at"), "members", "id", "digest"), rounds, top=True)
    root = roots.first()
    if not root:
        return leaves.select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in
                                    {"subroot": "string", "root": "string", "path": "array<struct<before:binary,after:binary,top:boolean>>"}.items()])
    none = F.array().cast("array<struct<before:binary,after:binary,top:boolean>>")
    if below or above:
        links = reduce(DataFrame.unionAll, below + above)
        inner = paths_to_root(links.where(F.col("id") % ROUNDS > 0), root["id"], rounds)
        first = links.where(F.col("id") % ROUNDS == 0)
        ways = first.join(inner.toDF("up", "rest"), "up", "left").select("id", F.concat(F.array("step"), F.coalesce("rest", none)).alias("path"))
        rows = rows.withColumn("id", F.col("position") * ROUNDS).join(ways, "id", "left")
    else:
        rows = rows.withColumn("path", none)
    rows = rows.withColumn("path", F.coalesce("path", none))
    return rows.select("row.*", climb(F.filter("path", lambda step: ~step["top"]), as_text(F.col("digest"))).alias("subroot"),
                       F.lit(bytes(root["digest"]).hex()).alias("root"), "path")
