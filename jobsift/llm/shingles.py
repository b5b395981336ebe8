"""Join documents whose word shingles overlap, exactly, as regions of a metric space.

A document is the set of its distinct shingles of five words; Jaccard distance between
sets is a metric. Documents with equal sets form one class and are compared once.

1. Seeds. All shingles have one order, common ones last. Two sets within the distance
   bound share a shingle among the first quarter of each, so every such shingle seeds a
   region of the classes that have it there.
2. Regions. The first class of a seed's region is its pivot, and classes that meet at
   pivots form that pivot's region; a class near several pivots is copied to each, so no
   close pair is separated. A class without a partner of similar size isn't sent.
3. Sketches. Inside a region classes first meet as counts of their shingles by hash range.
   These counts differ by no more than the sets do, so a class whose counts are too far
   from all others has no partner there, and its set isn't sent.
4. Recursion. A pivot is compared with the others. Those near it join its component; for
   the rest the next pivot follows, and the triangle inequality leaves only classes whose
   distances to the earlier pivots differ by the bound at most. Classes already connected
   need no comparison. A region of more than ``REGION_SHINGLES`` is split into blocks that
   all hold the pivot. Only what isn't connected to it then meets the other blocks, so a
   large group of near copies costs one comparison with its pivot each.

Null texts and texts without words have empty sets and link with nothing; shorter texts
than five words are one shingle. Of rows with the same id each counts as a text of its
own, and they share a component. Columns other than the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.batches import dealt, keyed_texts, map_slices, slices, unpacked
from jobsift.llm.components import connected_components, local_labels
from jobsift.llm.words import NOT_SPACE, U, hashed_words, mixed
from jobsift.session import cut, ship_package

SHINGLE = 5
SIMILAR = 0.75
# Common shingles that are told to every task: at most so many, 16 bytes each.
COMMON_SHINGLES = 1 << 18
# Shingles counted together in a task before the rare ones are dropped from the count.
COUNTED_TOGETHER = 2 << 20
SEEDS_PER_SHARD = 500_000
# Shingles of a region that are compared in one piece, 8 bytes each.
REGION_SHINGLES = 1 << 20
SENT_TOGETHER = 4 << 20
PIVOTS = 8
# One odd factor for each place in a shingle.
PLACES = np.random.default_rng(5).integers(1, 2**63, SHINGLE, dtype=np.uint64) | U(1)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row, and the ``rows + 1`` bounds of the rows."""
    words = hashed_words(column, NOT_SPACE)
    h, n = words.hashes, np.diff(words.bounds)
    padded = np.concatenate([h, np.zeros(SHINGLE, np.uint64)])
    place = np.arange(len(h)) - np.repeat(words.bounds[:-1], n)
    left = np.repeat(n, n) - place
    sums = np.zeros(len(h), np.uint64)
    for k, factor in enumerate(PLACES):
        sums += np.where(k < left, padded[k: len(h) + k] * factor, U(0))
    keep = (left >= SHINGLE) | (place == 0)
    row, sums = np.repeat(np.arange(len(n)), n)[keep], mixed(sums[keep])
    order = np.lexsort((sums, row))
    row, sums = row[order], sums[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (sums[1:] != sums[:-1])
    return sums[new], np.searchsorted(row[new], np.arange(len(n) + 1))


def common_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles of all texts, sorted, and the counts that order them.

    Tasks count all their shingles and report those that occur at least three times.
    """
    ship_package(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def counted() -> pa.RecordBatch:
            values, n = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(values[n >= 3].view(np.int64)), pa.array(n[n >= 3])], ["shingle", "n"])

        for batch in batches:
            for part in slices(batch):
                waiting.append(shingle_sets(part["text"])[0])
                size += len(waiting[-1])
                if size >= COUNTED_TOGETHER:
                    yield counted()
                    waiting, size = [], 0
        if waiting:
            yield counted()

    counts = texts.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toPandas()
    values = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(values)
    return values[order], top["n"].to_numpy(np.int64)[order]


def in_order(sets: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """A sort key for each shingle: rare ones first, by hash, then the common ones by count."""
    keys = sets >> U(1)
    values, counts = common
    if len(values):
        place = np.minimum(np.searchsorted(values, sets), len(values) - 1)
        at = np.flatnonzero(values[place] == sets)
        keys[at] = U(1 << 63) | (np.minimum(counts[place[at]], 2**31 - 1).astype(np.uint64) << U(32)) | (sets[at] & U(0xFFFFFFFF))
    return keys


def class_names(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each row's set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(sets ^ U(0x5BD1E995)), dtype=np.uint64)])
    return mixed(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def signatures(texts: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Per text: id, set size ``n``, class (equal sets have equal ones) and packed seeds."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets, bounds = shingle_sets(batch["text"])
        n = np.diff(bounds)
        classes = class_names(sets, bounds)
        keys, row = in_order(sets, common), np.repeat(np.arange(len(n)), n)
        keys = keys[np.lexsort((keys, row))]
        seeds = [keys[b: b + s - int(np.ceil(SIMILAR * s)) + 1].tobytes() if s else b"" for b, s in zip(bounds, n.tolist())]
        return pa.RecordBatch.from_arrays([batch["id"], pa.array(n), pa.array(classes), pa.array(seeds, pa.binary())], ["id", "n", "class", "seeds"])

    return map_slices(texts, run, "id long, n long, class long, seeds binary")


def regions(signed: DataFrame) -> DataFrame:
    """``pivot`` and ``class`` of every other class in a pivot's region."""
    total = signed.agg(F.sum(F.octet_length("seeds") / 8)).first()[0] or 0
    shards = max(1, int(total // SEEDS_PER_SHARD))

    def deal(batch: pa.RecordBatch) -> pa.RecordBatch:
        packed = [s or b"" for s in batch["seeds"].to_pylist()]
        count = np.array([len(p) // 8 for p in packed])
        seeds = np.frombuffer(b"".join(packed), np.uint64)
        classes, sizes = (np.repeat(batch[c].to_numpy(), count) for c in ("class", "n"))
        shard = (mixed(seeds) % U(shards)).astype(np.int64)
        short = (mixed(seeds) >> U(32)).astype(np.uint32)
        return dealt(shard, {"seeds": short, "classes": classes, "sizes": np.minimum(sizes, 2**32 - 1).astype(np.uint32)})

    def gather(table: pa.Table) -> pa.Table:
        seeds, classes, sizes = unpacked(table, {"seeds": np.uint32, "classes": np.int64, "sizes": np.uint32})
        order = np.lexsort((classes, sizes, seeds))
        seeds, classes, sizes = seeds[order], classes[order], sizes[order]
        new = np.ones(len(seeds), bool)
        new[1:] = (seeds[1:] != seeds[:-1]) | (classes[1:] != classes[:-1])
        seeds, classes, sizes = seeds[new], classes[new], sizes[new]
        similar = (seeds[1:] == seeds[:-1]) & (sizes[:-1] >= SIMILAR * sizes[1:])
        met = np.concatenate([similar, [False]]) | np.concatenate([[False], similar])
        seeds, classes = seeds[met], classes[met]
        starts = np.flatnonzero(np.concatenate([[True], seeds[1:] != seeds[:-1]])) if len(seeds) else np.zeros(0, np.int64)
        pivots = np.repeat(np.minimum.reduceat(classes, starts), np.diff(np.append(starts, len(seeds)))) if len(seeds) else classes
        pairs = np.unique(np.column_stack([pivots, classes])[pivots != classes], axis=0)
        return pa.table({"pivot": pairs[:, 0], "class": pairs[:, 1]})

    shares = map_slices(signed.select("class", "n", "seeds"), deal, "shard long, seeds binary, classes binary, sizes binary")
    return shares.groupBy("shard").applyInArrow(gather, "pivot long, class long").distinct()


def region_links(sets: list[np.ndarray], sides: np.ndarray) -> np.ndarray:
    """The smallest connected member for each member of a region.

    ``sides`` is 0 or 1; if both occur, only members of different sides are compared.
    """
    n = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(n)])
    values = np.unique(np.concatenate(sets), return_inverse=True)[1]
    marked = np.zeros(len(values) + 1, bool)
    labels, crossing = np.arange(len(sets)), sides.min() != sides.max()
    distances = np.full((PIVOTS, len(sets)), np.nan)
    for p in range(len(sets) - 1):
        others = np.arange(p + 1, len(sets))
        near = (labels[others] != labels[p]) & (np.minimum(n[others], n[p]) >= SIMILAR * np.maximum(n[others], n[p]))
        if crossing:
            near &= sides[others] != sides[p]
        for known in distances[: min(p, PIVOTS)]:
            near &= ~(np.abs(known[others] - known[p]) > 1 - SIMILAR + 1e-9)
        others = others[near]
        if not len(others):
            continue
        marked[values[starts[p]: starts[p + 1]]] = True
        sizes = n[others]
        ends = np.cumsum(sizes)
        at = np.repeat(starts[others] - ends + sizes, sizes) + np.arange(ends[-1])
        shared = np.add.reduceat(marked[values[at]].astype(np.int64), ends - sizes)
        marked[values[starts[p]: starts[p + 1]]] = False
        union = n[p] + sizes - shared
        if p < PIVOTS:
            distances[p, others] = 1 - shared / union
            distances[p, p] = 0
        linked = others[100 * shared >= round(100 * SIMILAR) * union]
        labels = local_labels(labels, np.full(len(linked), p), linked)
    return labels


def sketch(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each of equal hash ranges, two to four on average."""
    bits = max(0, len(shingles).bit_length() - 2)
    counts = np.bincount((shingles >> U(32) >> U(32 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def with_partners(sketches: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """Whether each member of a region may have a partner within the distance bound."""
    met, order = np.zeros(len(sizes), bool), np.argsort(sizes, kind="stable")
    widths = np.array([len(s) for s in sketches])
    for width in np.unique(widths):
        # Partners have as many ranges, or twice as many if larger; those are folded in two.
        level = order[(widths[order] == width) | (widths[order] == 2 * width)]
        counts = np.array([np.frombuffer(sketches[i], np.uint8).astype(np.int16).reshape(width, -1).sum(axis=1) for i in level], np.int16)
        n = sizes[level]
        until = np.searchsorted(n, n / SIMILAR + 1e-6, "right")
        for p in np.flatnonzero(widths[level] == width):
            others = np.arange(p + 1, until[p])
            others = others if not met[level[p]] else others[~met[level[others]]]
            if len(others):
                apart = np.abs(counts[others] - counts[p]).sum(axis=1)
                near = others[apart <= (1 - SIMILAR) / (1 + SIMILAR) * (n[others] + n[p]) + 1e-6]
                met[level[near]] = True
                met[level[p]] |= len(near) > 0
    return met


def sent_sets(texts: DataFrame, wanted: DataFrame, pack: Callable[[np.ndarray], bytes], weight: int) -> DataFrame:
    """The packed set of every class for each place where it is wanted.

    ``wanted`` has ``id`` (a text of the class), ``class``, ``size``, ``pivot``, the
    blocks ``x`` and ``y`` that meet, and the class's ``side``. Places are dealt to
    shards of about ``REGION_SHINGLES * weight`` shingles.
    """
    total = wanted.agg(F.sum("size")).first()[0] or 0
    shard = F.pmod(F.xxhash64("pivot", "x", "y"), F.lit(1 + total // (REGION_SHINGLES * weight)))
    places = wanted.groupBy("id", "class").agg(F.collect_list(F.struct(shard.alias("shard"), "pivot", "x", "y", "side")).alias("places"))
    names = ("shard", "pivot", "x", "y", "side", "class", "size", "packed")
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, waiting = [], 0
        for batch in batches:
            for part in slices(batch):
                sets, bounds = shingle_sets(part["text"])
                # Rows that repeat an id may hold other texts than the class's own.
                own = class_names(sets, bounds) == part["class"].to_numpy()
                for i in np.flatnonzero(own):
                    found, name = sets[bounds[i]: bounds[i + 1]], part["class"][i].as_py()
                    packed = pack(found)
                    for place in part["places"][i].as_py():
                        rows.append((*place.values(), name, len(found), packed))
                        waiting += len(packed)
                        if waiting >= SENT_TOGETHER:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                            rows, waiting = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    schema = "shard long, pivot long, x long, y long, side long, class long, size long, packed binary"
    return texts.join(places, "id").select("text", "class", "places").mapInArrow(run, schema)


def by_place(table: pa.Table) -> Iterator[pa.Table]:
    """The classes that meet at each place of a shard."""
    table = table.sort_by([(c, "ascending") for c in ("pivot", "x", "y", "class")])
    places = np.column_stack([table[c].to_numpy() for c in ("pivot", "x", "y")])
    cuts = np.flatnonzero(np.concatenate([[True], (places[1:] != places[:-1]).any(axis=1), [True]]))
    for a, b in zip(cuts, cuts[1:]):
        yield table.slice(a, b - a)


def linked_at(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all classes within the distance bound that meet somewhere."""

    def compare(table: pa.Table) -> pa.Table:
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for met in by_place(table):
            classes = met["class"].to_numpy()
            labels = region_links([np.frombuffer(s, np.uint64) for s in met["packed"].to_pylist()], met["side"].to_numpy())
            joined = np.flatnonzero(labels != np.arange(len(labels)))
            a.append(classes[joined])
            b.append(classes[labels[joined]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return sent_sets(texts, wanted, np.ndarray.tobytes, 1).groupBy("shard").applyInArrow(compare, "a long, b long")


def class_links(texts: DataFrame, signed: DataFrame, members: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all classes within the distance bound."""
    ship_package(texts.sparkSession)
    texts_of = signed.where("n > 0").groupBy("class").agg(F.min("id").alias("id"), F.first("n").alias("size"))
    everyone = members.unionAll(members.select("pivot", F.col("pivot").alias("class")).distinct()).join(texts_of, "class")
    blocks = everyone.groupBy("pivot").agg(F.ceil(F.sum("size") / REGION_SHINGLES).alias("blocks"))
    placed = cut(everyone.join(blocks, "pivot").withColumn("block", F.pmod(F.xxhash64("class"), "blocks")))

    def survivors(table: pa.Table) -> pa.Table:
        found = [met.select(["pivot", "class"]).filter(pa.array(with_partners(met["packed"].to_pylist(), met["size"].to_numpy()))) for met in by_place(table)]
        return pa.concat_tables(found)

    whole = placed.where("blocks = 1").withColumns({"x": F.lit(0), "y": F.lit(0), "side": F.lit(0)})
    likely = cut(sent_sets(texts, whole, sketch, 8).groupBy("shard").applyInArrow(survivors, "pivot long, class long"))
    split = placed.where("blocks > 1")
    everywhere = F.when(F.col("class") == F.col("pivot"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("block"))
    inside = split.withColumn("x", F.explode(everywhere)).withColumns({"y": F.col("x"), "side": F.lit(0)})
    columns = ("id", "class", "size", "pivot", "x", "y", "side")
    links = cut(linked_at(texts, whole.join(likely.distinct(), ["pivot", "class"], "left_semi").select(*columns).unionAll(inside.select(*columns))))
    if split.isEmpty():
        return links

    # Members of split regions that aren't connected to their pivot meet all blocks.
    component = connected_components(links)
    joined = split.join(component.toDF("class", "own"), "class", "left").join(component.toDF("pivot", "main"), "pivot", "left")
    judged = cut(joined.withColumn("apart", F.coalesce("own", "class") != F.coalesce("main", "pivot")))
    rests = judged.where("apart").groupBy("pivot").agg(F.ceil(F.sum("size") / REGION_SHINGLES).alias("rests"))
    judged = judged.join(rests, "pivot").withColumn("rest", F.pmod(F.xxhash64("class"), "rests"))
    every_rest, every_block = (F.sequence(F.lit(0).cast("long"), F.col(c) - 1) for c in ("rests", "blocks"))
    with_main = F.when(F.col("apart"), F.transform(every_block, lambda b: F.struct(b.alias("x"), F.col("rest").alias("y"), F.lit(1).alias("side")))).otherwise(
        F.transform(every_rest, lambda r: F.struct(F.col("block").alias("x"), r.alias("y"), F.lit(0).alias("side")))
    )
    # Blocks of the rest meet at places of their own, numbered below zero.
    with_rest = F.when(F.col("apart"), F.transform(every_rest, lambda r: F.struct(
        (-1 - F.least(r, "rest")).alias("x"), F.greatest(r, "rest").alias("y"), (F.col("rest") > r).cast("int").alias("side"),
    )))
    places = judged.withColumn("place", F.explode(F.concat(with_main, F.coalesce(with_rest, F.array().cast("array<struct<x:bigint,y:bigint,side:int>>")))))
    return links.unionAll(linked_at(texts, places.select("id", "class", "size", "pivot", "place.*")))


def similar_documents(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: id, ``n_shingles`` and ``component_id``, the smallest id reachable by links."""
    texts = keyed_texts(df, id_column, text_column)
    signed = cut(signatures(texts, common_shingles(texts)))
    links = cut(class_links(texts, signed, cut(regions(signed))))
    components = connected_components(links).toDF("class", "component")
    placed = signed.select("id", "n", "class").join(components, "class", "left").withColumn("component", F.coalesce("component", "class"))
    smallest = placed.where("n > 0").groupBy("component").agg(F.min("id").alias("smallest"))
    return placed.join(smallest, "component", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("id")).alias("component_id"),
    )
