"""Remove passages that an earlier document already has, byte for byte.

Every string of ``SPAN`` bytes that also starts in a document with a smaller id is
removed, overlaps included, judged on the input texts.

1. Anchors. In each string of ``SPAN`` bytes the short strings with the smallest hash
   are its anchors, so equal strings have equal anchors wherever they stand. Anchors
   that occur in one document only can't be part of a repeat.
2. Suffix groups. The other anchors are dealt to shards by their hash. In a shard the
   documents' anchors form one sequence, and its suffix array, built by linear grouping,
   brings together the suffixes that start with the same anchor.
3. Check. Around the anchors of a group every string of ``SPAN`` bytes is compared by
   hash, and those with an earlier document are reported to their own document.
4. Common anchors. A passage of very many documents would fill one group, so anchors
   with more than ``COMMON`` occurrences skip steps 2 and 3. Each slice of texts finds
   the smallest id of every string around them, and only the strings of that document
   are sent on, dealt by the hash of the whole string. No task holds all occurrences.

Exact copies of whole texts are found first and removed whole. Null and empty texts stay empty.
Rows that repeat an id with another text are documents of their own, one after the other by a
hash of their texts; rows equal in both are one document and have the same result. Rows
without an id stay whole and take nothing from others.
Columns other than the id and the text are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.batches import dealt, keyed_texts, map_slices, unpacked, utf8_bytes
from jobsift.llm.suffixes import suffix_array
from jobsift.llm.words import U, powers_of_base, mixed
from jobsift.operators.grouping import with_position
from jobsift.session import cut, ship_package

SPAN = 50
ANCHOR = 16
REACH = SPAN - ANCHOR  # an anchor lies up to so many bytes from the start of its string
CONTEXT = SPAN + REACH
SHARD_BYTES = 8 << 20
CHECKED_TOGETHER = 50_000
COMMON = 50_000
RUNS = "array<struct<start: int, end: int>>"
BYTE_VALUES = np.random.default_rng(50).integers(1, 2**63, 256, dtype=np.uint64) | U(1)


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes that start at each position, as far as they fit."""
    powers, inverse = powers_of_base(1 << max(16, int(len(data)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * powers[: len(data)], dtype=np.uint64)])
    return mixed((sums[length:] - sums[:-length]) * inverse[: len(data) - length + 1])


def spread(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (minimum or maximum) of each value and the ``width - 1`` after it."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all texts of a batch."""
    if len(data) < SPAN:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = string_hashes(data, ANCHOR)
    value = (hashes >> U(32)).astype(np.uint32)
    least = spread(value, REACH + 1, np.minimum).astype(np.int64)
    for end in offsets[1:]:  # strings that would leave their document
        least[max(0, end - SPAN + 1): end] = -1
    margin = np.full(REACH, -1, np.int64)
    chosen = np.flatnonzero(spread(np.concatenate([margin, least, margin]), REACH + 1, np.maximum) == value)
    return chosen, hashes[chosen]


def common_anchors(texts: DataFrame, limit: int) -> np.ndarray:
    """Hashes of the anchors with more than ``limit`` occurrences.

    Those that a slice has once aren't counted there, so a count may fall short by the
    number of slices. The list has at most one entry for each ``limit`` anchors.
    """

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, n = np.unique(anchors(*utf8_bytes(batch["text"]))[1], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found[n > 1].view(np.int64)), pa.array(n[n > 1].astype(np.int64))], ["anchor", "n"])

    counts = map_slices(texts.select("text"), count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    return np.array([r.anchor for r in counts.where(F.col("n") > limit).select("anchor").collect()], np.int64).view(np.uint64)


def shared_anchors(texts: DataFrame, common: np.ndarray, shards: int) -> DataFrame:
    """``id`` and ``anchor`` of anchors that occur in several documents and aren't ``common``."""

    def deal(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = utf8_bytes(batch["text"])
        position, hashes = anchors(data, offsets)
        if len(common):
            rare = ~np.isin(hashes, common)
            position, hashes = position[rare], hashes[rare]
        ids = batch["id"].to_numpy()[np.searchsorted(offsets, position, "right") - 1]
        return dealt((hashes % U(shards)).astype(np.int64), {"anchors": (hashes >> U(8)).astype(np.uint32), "ids": ids})

    def shared(table: pa.Table) -> pa.Table:
        found, ids = unpacked(table, {"anchors": np.uint32, "ids": np.int64})
        order = np.lexsort((ids, found))
        found, ids = found[order], ids[order]
        new = np.ones(len(ids), bool)
        new[1:] = (found[1:] != found[:-1]) | (ids[1:] != ids[:-1])
        found, ids = found[new], ids[new]
        again = found[1:] == found[:-1]
        several = np.concatenate([again, [False]]) | np.concatenate([[False], again])
        return pa.table({"id": ids[several], "anchor": found[several].astype(np.int64)})

    return map_slices(texts, deal, "shard long, anchors binary, ids binary").groupBy("shard").applyInArrow(shared, "id long, anchor long")


def repeated_strings(contexts: np.ndarray, before: np.ndarray, after: np.ndarray, ids: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last start, in its context, of the strings that each occurrence repeats (-1: none).

    ``contexts`` has ``CONTEXT`` bytes for each occurrence with the anchor at ``REACH``;
    ``before`` and ``after`` say how many of the bytes around the anchor's start are its document's.
    """
    powers, inverse = powers_of_base(1 << 16)
    sums = np.zeros((len(ids), CONTEXT + 1), np.uint64)
    np.cumsum(BYTE_VALUES[contexts] * powers[:CONTEXT], axis=1, out=sums[:, 1:])
    first, last = np.full(len(ids), -1), np.full(len(ids), -1)
    for start in range(REACH + 1):
        rows = np.flatnonzero((REACH - start <= before) & (start + SPAN - REACH <= after))
        if len(rows) < 2:
            continue
        keys = mixed((sums[rows, start + SPAN] - sums[rows, start]) * inverse[start] + group[rows].astype(np.uint64) * U(0x9E3779B97F4A7C15))
        order = np.argsort(keys)
        begins = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]]))
        earliest = np.repeat(np.minimum.reduceat(ids[rows[order]], begins), np.diff(np.append(begins, len(rows))))
        hit = rows[order][earliest < ids[rows[order]]]
        first[hit] = np.where(first[hit] < 0, start, first[hit])
        last[hit] = start
    return first, last


def packed(runs: np.ndarray) -> pa.Table:
    """Rows of document, start and end as one row for each document."""
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    owners, cuts = np.unique(runs[:, 0], return_index=True)
    cuts = [*cuts.tolist(), len(runs)]
    return pa.table({"id": owners, "runs": pa.array([runs[a:b, 1:].astype(np.int32).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})


def after_first(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether a smaller id has the same key."""
    order = np.lexsort((ids, keys))
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    later = np.empty(len(keys), bool)
    later[order] = ids[order] > ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    return later


def firsts_of_slices(texts: DataFrame, common: np.ndarray, shards: int) -> DataFrame:
    """The strings around common anchors, dealt by their own hash.

    Of each string a slice sends only the places in its first document. Later documents
    of the slice are known to repeat it: their runs go to shards from ``shards`` on,
    dealt by document, with the end of the run in place of the hash.
    """

    def deal(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = utf8_bytes(batch["text"])
        position, hashes = anchors(data, offsets)
        position = position[np.isin(hashes, common)]
        row = np.searchsorted(offsets, position, "right") - 1
        begin, end = np.maximum(position - REACH, offsets[row]), np.minimum(position, offsets[row + 1] - SPAN) + 1
        around = np.cumsum(np.bincount(begin, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1))
        start = np.flatnonzero(around > 0)
        keys = string_hashes(data, SPAN)[start] if len(start) else np.zeros(0, np.uint64)
        row = np.searchsorted(offsets, start, "right") - 1
        ids, places = batch["id"].to_numpy()[row], start - offsets[row]
        later = after_first(keys, ids)
        known = np.flatnonzero(later)
        opens, closes = known[np.diff(start[known], prepend=-2) != 1], known[np.diff(start[known], append=len(data) + 2) != 1]
        first = ~later
        shard = np.concatenate([(keys[first] % U(shards)).astype(np.int64), shards + ids[opens] % shards])
        return dealt(shard, {
            "keys": np.concatenate([keys[first], (places[closes] + SPAN).astype(np.uint64)]),
            "ids": np.concatenate([ids[first], ids[opens]]), "places": np.concatenate([places[first], places[opens]]).astype(np.int32),
        })

    return map_slices(texts, deal, "shard long, keys binary, ids binary, places binary")


def common_repeats(texts: DataFrame, common: np.ndarray, shards: int) -> DataFrame:
    """``id`` and ``runs`` of what earlier documents have too, around common anchors."""

    def compare(table: pa.Table) -> pa.Table:
        keys, ids, places = unpacked(table, {"keys": np.uint64, "ids": np.int64, "places": np.int32})
        if table["shard"][0].as_py() >= shards:
            return packed(np.column_stack([ids, places, keys.astype(np.int64)]))
        later = after_first(keys, ids)
        return packed(np.column_stack([ids[later], places[later], places[later] + SPAN]))

    return firsts_of_slices(texts, common, shards).groupBy("shard").applyInArrow(compare, "id long, runs binary")


def repeats(texts: DataFrame, shared: DataFrame, shards: int) -> DataFrame:
    """``id`` and ``runs`` (packed start and end bytes) of what earlier documents have too."""
    wanted = shared.groupBy("id").agg(F.collect_list("anchor").alias("anchors"))

    def deal(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = utf8_bytes(batch["text"])
        position, hashes = anchors(data, offsets)
        row = np.searchsorted(offsets, position, "right") - 1
        known = batch["anchors"]
        owner = np.repeat(np.arange(len(known)), known.value_lengths().to_numpy())
        wanted = (owner << 32) | known.flatten().to_numpy()
        keep = np.isin((row << 32) | ((hashes >> U(8)) & U(0xFFFFFFFF)).astype(np.int64), wanted)
        position, hashes, row = position[keep], hashes[keep], row[keep]
        padded = np.concatenate([np.zeros(REACH, np.uint8), data, np.zeros(CONTEXT, np.uint8)])
        contexts = np.lib.stride_tricks.sliding_window_view(padded, CONTEXT)[position]
        columns = {
            "anchors": hashes, "ids": batch["id"].to_numpy()[row], "places": position - offsets[row],
            "before": np.minimum(position - offsets[row], REACH).astype(np.uint8),
            "after": np.minimum(offsets[row + 1] - position, SPAN).astype(np.uint8), "contexts": contexts,
        }
        return dealt((hashes % U(shards)).astype(np.int64), columns)

    def compare(table: pa.Table) -> pa.Table:
        kinds = {"anchors": np.uint64, "ids": np.int64, "places": np.int64, "before": np.uint8, "after": np.uint8, "contexts": np.uint8}
        found, ids, places, before, after, contexts = unpacked(table, kinds)
        contexts = contexts.reshape(-1, CONTEXT)
        sequence = np.lexsort((places, ids))
        order = sequence[suffix_array(found[sequence])]
        begins = np.flatnonzero(np.concatenate([[True], found[order][1:] != found[order][:-1]]))
        group = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(order))))
        out, at = [], 0
        while at < len(order):  # whole groups, about CHECKED_TOGETHER occurrences at a time
            until = np.searchsorted(group, group[min(at + CHECKED_TOGETHER, len(order)) - 1], "right")
            o = order[at:until]
            first, last = repeated_strings(contexts[o], before[o], after[o], ids[o], group[at:until])
            hit = first >= 0
            start = places[o][hit] - REACH
            out.append(np.column_stack([ids[o][hit], start + first[hit], start + last[hit] + SPAN]))
            at = until
        return packed(np.concatenate(out))

    sent = map_slices(
        texts.join(wanted, "id"), deal,
        "shard long, anchors binary, ids binary, places binary, before binary, after binary, contexts binary",
    )
    return sent.groupBy("shard").applyInArrow(compare, "id long, runs binary")


def merged(runs: list[bytes]) -> list[tuple[int, int]]:
    """The union of packed runs as separate runs in order."""
    pairs = np.frombuffer(b"".join(runs), np.int32).reshape(-1, 2)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    if not len(pairs):
        return []
    reach = np.maximum.accumulate(pairs[:, 1])
    new = np.concatenate([[True], pairs[1:, 0] > reach[:-1]])
    begins = np.flatnonzero(new)
    return list(zip(pairs[begins, 0].tolist(), reach[np.append(begins[1:], len(pairs)) - 1].tolist()))


def without_repeats(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: id, ``removed`` (separate runs in order, as start and end byte) and ``kept``, the bytes that stay.

    A run may end inside a character, so ``kept`` is binary.
    """
    texts = keyed_texts(df, id_column, text_column)
    if texts.groupBy("id").count().where("id is null or count > 1").isEmpty():
        return cleaned_texts(texts).withColumnRenamed("id", id_column)
    # Ids don't tell these rows apart, so id and text together are numbered in order.
    facts = ["id", "hash", "md5"]
    hashed = texts.where("id is not null").select("id", "text", F.xxhash64("text").alias("hash"), F.coalesce(F.md5("text"), F.lit("")).alias("md5"))
    places = cut(with_position(hashed.select(facts).distinct(), *facts, sort_result=False))
    cleaned = cleaned_texts(hashed.join(places, facts).select(F.col("position").alias("id"), "text"))
    named = cleaned.withColumnRenamed("id", "position").join(places, "position").select("id", "removed", "kept")
    whole = texts.where("id is null").select("id", F.array().cast(RUNS).alias("removed"), F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("kept"))
    return named.unionAll(whole).withColumnRenamed("id", id_column)


def cleaned_texts(texts: DataFrame) -> DataFrame:
    """``id``, ``removed`` and ``kept`` of texts that are told apart by ``id``."""
    ship_package(texts.sparkSession)
    texts = texts.where("id is not null")  # as inner joins do by themselves, so that all joins share one shuffle
    facts = cut(texts.select("id", F.xxhash64("text").alias("hash"), F.md5("text").alias("md5"), F.octet_length("text").alias("size")))
    shards = max(1, int((facts.agg(F.sum("size")).first()[0] or 0) // SHARD_BYTES))
    firsts = facts.where(f"size >= {SPAN}").groupBy("hash", "md5", "size").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = cut(facts.join(firsts, ["hash", "md5", "size"]).where("id > first").select("id").distinct())
    common = common_anchors(texts, COMMON)
    # One plan from here on, so that the texts are shuffled by id once for all joins.
    own = texts.join(copies, "id", "left_anti")
    found = repeats(own, shared_anchors(own, common, shards), shards)
    if len(common):
        found = found.unionAll(common_repeats(own, common, shards))
    found = found.groupBy("id").agg(F.collect_list("runs").alias("runs"))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        removed, kept = [], []
        for text, runs in zip(batch["text"].to_pylist(), batch["runs"].to_pylist()):
            data, gone = (text or "").encode(), merged(runs or [])
            edges = [0, *(x for run in gone for x in run), len(data)]
            removed.append([{"start": a, "end": b} for a, b in gone])
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.RecordBatch.from_arrays([batch["id"], pa.array(removed, spans), pa.array(kept, pa.binary())], ["id", "removed", "kept"])

    judged = map_slices(own.join(found, "id", "left").select("id", "text", "runs"), run, f"id long, removed {RUNS}, kept binary")
    whole = F.filter(F.array(F.struct(F.lit(0).alias("start"), F.col("size").alias("end"))), lambda run: run["end"] > 0)
    return judged.unionAll(facts.join(copies, "id").select("id", whole, F.lit(b"")))


def summary(cleaned: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per result of ``without_repeats``: id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``."""
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return cleaned.select(
        F.col(f"`{id_column}`"), (F.octet_length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
