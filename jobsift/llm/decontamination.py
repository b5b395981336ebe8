"""Find benchmark passages in training documents with suffix arrays.

Every slice of the documents becomes a shard: its words in one sequence, and a suffix
array that orders all positions by the words that follow them. The order comes from
ranks of 1, 2, 4 and 8 words, each made of two ranks of half as many. Every window of
a test item is then looked up in each shard by binary search, which gives all places
where it occurs verbatim. A window has ``WINDOW`` words; a shorter item is one window.
Windows that follow each other in both texts are one match, which so has its full length.

A document is contaminated if words inside such places make up at least 1 / ``SHARE``
of its words. Null and empty texts have no words and are never contaminated; items
without words match nothing; repeated rows each get their own result; columns other
than ids and texts are ignored.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.batches import keyed_texts, map_slices
from jobsift.llm.words import ALPHANUMERIC, hashed_words
from jobsift.session import cut

WINDOW = 13
SHARE = 20
# Test items are searched in blocks of about this much text, one pass over the documents each.
BLOCK_BYTES = 16 << 20
MATCHES = "array<struct<start: long, length: long, item: string, item_start: long>>"


def found_at(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value in the sorted distinct ``values``, -1 if absent."""
    place = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return np.where(values[place] == wanted, place, -1)


def later(ranks: np.ndarray, distance: int) -> np.ndarray:
    """The ranks ``distance`` positions on, 0 past the end."""
    return np.concatenate([ranks[distance:], np.zeros(min(distance, len(ranks)), ranks.dtype)])


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.where((first < 0) | (second < 0), -1, (first << 32) | second)


class TestItems:
    """The words of a block of test items, their window starts and lengths."""

    def __init__(self, ids: list, texts: list[str]):
        words = hashed_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        self.ids = ids
        self.hashes = words.hashes
        sizes = np.diff(words.bounds)
        lengths = np.minimum(sizes, WINDOW)
        windows = np.where(sizes > 0, sizes - lengths + 1, 0)
        self.item = np.repeat(np.arange(len(ids)), windows)
        begins = np.concatenate([[0], np.cumsum(windows)])[:-1]
        self.begin = words.bounds[:-1]
        self.start = words.bounds[self.item] + np.arange(len(self.item)) - begins[self.item]
        self.length = lengths[self.item]


def occurrences(shard: np.ndarray, test: TestItems) -> tuple[np.ndarray, np.ndarray]:
    """(position in the shard, window number) of every verbatim occurrence of a test window.

    ``shard`` holds word hashes with a 0 between documents.
    """
    positions, windows = [], []
    values, ranks = np.unique(shard, return_inverse=True)
    wanted = found_at(values, test.hashes)
    span = 1
    for length in range(1, WINDOW + 1):
        if length == 2 * span:  # ranks of twice as many words
            keys = joined(ranks, later(ranks, span))
            wanted = joined(wanted, later(wanted, span))
            values, ranks = np.unique(keys, return_inverse=True)
            wanted = found_at(values, wanted)
            span = length
        of_length = np.flatnonzero(test.length == length)
        if not len(of_length):
            continue
        starts = test.start[of_length]
        keys = joined(wanted[starts], wanted[starts + length - span])
        of_length, keys = of_length[keys >= 0], keys[keys >= 0]
        if not len(keys):
            continue
        suffixes = joined(ranks, later(ranks, length - span))
        suffix_array = np.argsort(suffixes)
        in_order = suffixes[suffix_array]
        low, high = np.searchsorted(in_order, keys, "left"), np.searchsorted(in_order, keys, "right")
        n = high - low
        positions.append(suffix_array[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())])
        windows.append(np.repeat(of_length, n))
    if not positions:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(positions), np.concatenate(windows)


def longest(at: np.ndarray, window: np.ndarray, test: TestItems) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start in the shard, length, item and start in the item of every match that can't be extended."""
    item, offset = test.item[window], at - test.start[window]
    order = np.lexsort((at, offset, item))
    at, window, item, offset = at[order], window[order], item[order], offset[order]
    breaks = (np.diff(at) != 1) | (np.diff(item) != 0) | (np.diff(offset) != 0)
    opens = np.flatnonzero(np.concatenate([[True], breaks])[: len(at)])
    closes = np.append(opens[1:], len(at))[: len(opens)] - 1
    return at[opens], at[closes] + test.length[window[closes]] - at[opens], item[opens], test.start[window[opens]] - test.begin[item[opens]]


def search(texts: DataFrame, test: TestItems) -> DataFrame:
    """Per document its number of words and its ``MATCHES`` with the items."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = hashed_words(batch["text"], ALPHANUMERIC)
        rows = np.arange(batch.num_rows)
        shard = np.insert(words.hashes, words.bounds[1:], 0)  # a separator ends each document
        first = words.bounds[:-1] + rows
        at, window = occurrences(shard, test) if len(words.hashes) else (np.zeros(0, np.int64),) * 2
        start, length, item, item_start = longest(at, window, test)
        order = np.lexsort((item, length, start))
        start, length, item, item_start = start[order], length[order], item[order], item_start[order]
        owner = np.searchsorted(first, start, "right") - 1
        cuts = pa.array(np.searchsorted(owner, np.arange(len(rows) + 1)).astype(np.int32))
        names = pa.array([str(test.ids[i]) for i in item], pa.string())
        found = pa.StructArray.from_arrays([pa.array(start - first[owner]), pa.array(length), names, pa.array(item_start)], ["start", "length", "item", "item_start"])
        columns = [batch["row"], batch["id"], pa.array(np.diff(words.bounds)), pa.ListArray.from_arrays(cuts, found)]
        return pa.RecordBatch.from_arrays(columns, ["row", "id", "n_words", "matches"])

    return map_slices(texts, run, f"row long, id long, n_words long, matches {MATCHES}")


def covered(matches: list[dict]) -> int:
    """The number of words inside matches, which are in order of their start."""
    total, free = 0, 0
    for match in matches:
        start, end = match["start"], match["start"] + match["length"]
        total += max(0, end - max(start, free))
        free = max(free, end)
    return total


def benchmark_matches(
    df: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Per document: id, ``n_words`` and ``matches``, the longest verbatim matches with test items.

    A match has at least ``WINDOW`` words or is a whole shorter item. Its start in the
    document and in the item and its length are counted in words.
    """
    texts = keyed_texts(df, id_column, text_column).withColumn("row", F.monotonically_increasing_id())
    items = benchmark.select(F.col(f"`{item_column}`").alias("item"), F.coalesce(f"`{item_text_column}`", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    if blocks > 1:  # every block must see the same row numbers
        texts = cut(texts)
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        hits = search(texts, TestItems([r.item for r in rows], [r.text for r in rows]))
        found = hits if found is None else found.unionAll(hits)
    if blocks > 1:
        found = found.groupBy("row").agg(F.max("id").alias("id"), F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("matches"))).alias("matches"))
    return found.select(F.col("id").alias(id_column), "n_words", "matches")


def contamination(df: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **options: str | int) -> DataFrame:
    """Per document: id, n_words, n_hit, n_items, items_sha256 and contaminated.

    ``options`` are those of ``benchmark_matches``.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = batch.to_pylist()
        n_hit = [covered(r["matches"]) for r in rows]
        names = [sorted({match["item"] for match in r["matches"]}) for r in rows]
        columns = [
            batch[id_column], batch["n_words"], pa.array(n_hit, pa.int64()), pa.array([len(n) for n in names], pa.int64()),
            pa.array([hashlib.sha256(",".join(n).encode()).hexdigest() for n in names], pa.string()),
            pa.array([h > 0 and SHARE * h >= r["n_words"] for h, r in zip(n_hit, rows)], pa.bool_()),
        ]
        return pa.RecordBatch.from_arrays(columns, [id_column, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])

    found = benchmark_matches(df, benchmark, id_column, **options)
    return map_slices(found, run, f"`{id_column}` long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean")
