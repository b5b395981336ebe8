"""Find stretches of text that repeat with a period, and keep one turn of each.

A run is a stretch of words that equal the words one period further on, as long as it can
be, at least ``MIN_WORDS`` and two periods long. Short periods are found by comparing the
words at every lag. For longer ones, each scale doubles the window: a window's minimizer is
its smallest hash of ``reach`` consecutive words, and inside a run the same minimizer comes
again one period further on. Pairs of equal minimizers are extended to both sides as far as
the words agree.

Word groups that repeat so densely that they would form very many pairs lie inside runs of
a shorter period, which are known by then; they are left out. Only where two runs of the
same short period meet can that hide a longer one, so those places are looked at on their own.

Null and empty texts have no words. Rows are judged one by one, whatever their ids; texts of
any length are taken whole.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.batches import keyed_texts, map_slices
from jobsift.llm.words import U, mixed

MIN_WORDS = 12
# Periods below this are found by direct comparison.
SHORT = 31
# Texts handled at once; few enough for their arrays to stay in the processor's cache.
SLICE_BYTES = 256 << 10
FACTOR = U(0x9E3779B97F4A7C15)
# Hashes modulo 2**64 alone would confuse some very regular texts; a prime beside it doesn't.
PRIME = U(2**31 - 1)


@lru_cache(maxsize=1)
def powers_of_factor(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the factor modulo 2**64 and modulo the prime."""
    plain = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, FACTOR), dtype=np.uint64)])
    prime = np.ones(1, np.uint64)
    while len(prime) < size:
        prime = np.concatenate([prime, prime * (prime[-1] * (FACTOR % PRIME) % PRIME) % PRIME])
    return plain, prime[:size]


class Sequence:
    """Numbers that stand for words, with hashes that compare any two stretches at once."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.powers, self.primes = powers_of_factor(2 << max(16, len(words).bit_length()))
        values = mixed(words.astype(np.uint64) + U(1))
        self.sums, self.prime_sums = np.zeros((2, len(words) + 1), np.uint64)
        np.cumsum(values * self.powers[: len(words)], out=self.sums[1:])
        np.cumsum(values % PRIME * self.primes[: len(words)] % PRIME, out=self.prime_sums[1:])

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the words from ``a`` and those from ``b`` (later) on agree for ``length`` words."""
        plain = (self.sums[a + length] - self.sums[a]) * self.powers[b - a] == self.sums[b + length] - self.sums[b]
        left, right = ((self.prime_sums[i + length] - self.prime_sums[i]) % PRIME for i in (a, b))
        return plain & (left * self.primes[b - a] % PRIME == right)

    def agreement(self, a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
        """How many words from ``a`` and ``b`` on (or just before them) agree."""
        most = a if back else len(self.words) - b
        length = np.zeros(len(a), np.int64)
        for bit in reversed(range(int(most.max(initial=0)).bit_length())):
            longer = length + (1 << bit)
            fits = longer <= most
            tried = np.where(fits, longer, 0)
            good = self.same(a - tried, b - tried, tried) if back else self.same(a, b, tried)
            length = np.where(fits & good, longer, length)
        return length


def extended(text: Sequence, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """The runs (start, end, period) around places whose words come again after ``period``."""
    before = text.agreement(at, at + period, back=True)
    after = text.agreement(at, at + period, back=False)
    start, end = at - before, at + period + after
    long_enough = end - start >= np.maximum(MIN_WORDS, 2 * period)
    return np.unique(np.stack([start, end, period], 1)[long_enough], axis=0)


def short_runs(words: np.ndarray) -> np.ndarray:
    """All runs with a period up to ``SHORT``."""
    found = []
    for period in range(1, min(SHORT, len(words) - 1) + 1):
        same = np.zeros(len(words) - period + 2, np.int8)
        same[1:-1] = words[:-period] == words[period:]
        edges = np.flatnonzero(np.diff(same))
        start, end = edges[::2], edges[1::2] + period
        good = end - start >= max(MIN_WORDS, 2 * period)
        found.append(np.stack([start, end, np.full(len(start), period)], 1)[good])
    return smallest_periods(np.concatenate(found)) if found else np.zeros((0, 3), np.int64)


def smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Runs in order, each stretch with its smallest period only."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(1)])] if len(runs) else runs


def minimizers(hashes: np.ndarray, allowed: np.ndarray, width: int) -> np.ndarray:
    """Places that hold the smallest allowed hash of some window, the first one if equal."""
    value = np.where(allowed, hashes, np.iinfo(np.uint64).max)
    place = np.arange(len(value))
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        later = value[step:] < value[:-step]
        value, place = np.where(later, value[step:], value[:-step]), np.where(later, place[step:], place[:-step])
        reach += step
    # Windows further on never have an earlier minimizer.
    place = place[np.flatnonzero(np.diff(place, prepend=-1))]
    return place[allowed[place]]


def meeting_places(text: Sequence, runs: np.ndarray, low: int, high: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Candidates (place, period) where two runs of one short period touch.

    The second run must go on as the first one does ``period`` words earlier. That fixes
    the period up to multiples of the short one.
    """
    runs = runs[(runs[:, 2] * 3 <= reach) & (runs[:, 1] - runs[:, 0] >= low)]
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for (start, end, short), (next_start, _, next_short) in zip(runs[:-1].tolist(), runs[1:].tolist()):
        if short != next_short or next_start > end:
            continue
        ways = np.arange(end - 2 * short + 1, end - short + 1)
        fits = ways[text.same(ways, np.full(short, next_start), np.full(short, short))]
        for way in fits.tolist():
            period = np.arange(next_start - way, min(high, end - start + 1), short)
            period = period[period >= low]
            places.append(np.maximum(start, next_start - period))
            periods.append(period)
    return np.concatenate(places), np.concatenate(periods)


def find_runs(words: np.ndarray, row: np.ndarray) -> np.ndarray:
    """All runs (start, end, period) in order.

    ``row`` tells the text of each word. Longer texts come first, and each text ends with a
    word of its own, so that no run goes on into the next.
    """
    text = Sequence(words)
    runs = short_runs(words)
    lengths = np.bincount(row)
    reach = (SHORT + 1) // 2
    while 2 * (2 * reach - 1) < lengths.max(initial=0):
        low, high = 2 * reach - 1, 4 * reach - 1
        # Only texts of two periods or more matter from here on.
        n = lengths[lengths > 2 * low].sum()
        # Groups of ``reach`` words that don't lie in a run of at most a third of that period.
        dense = runs[(runs[:, 2] * 3 <= reach) & (runs[:, 1] - runs[:, 0] >= reach)]
        dense = dense[dense[:, 1] <= n]
        depth = np.bincount(dense[:, 0], minlength=n + 1) - np.bincount(dense[:, 1] - reach + 1, minlength=n + 1)
        allowed = np.cumsum(depth)[: n - reach + 1] == 0
        hashes = mixed((text.sums[reach: n + 1] - text.sums[: n - reach + 1]) * text.powers[n - reach:: -1])
        place = minimizers(hashes, allowed, reach)
        place = place[np.lexsort((place, hashes[place], row[place]))]
        at, period = meeting_places(text, runs, low, high, reach)
        found = [extended(text, at, period)]
        step = 1
        first = np.arange(len(place) - 1)
        while len(first):
            a, b = place[first], place[first + step]
            near = (hashes[a] == hashes[b]) & (row[a] == row[b]) & (b - a < high)
            first, a, b = first[near], a[near], b[near]
            far = b - a >= low
            found.append(extended(text, a[far], (b - a)[far]))
            step += 1
            first = first[first + step < len(place)]
        runs = smallest_periods(np.concatenate([runs, *found]))
        reach *= 2
    return runs


def repeated(runs: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words come after the first turn of some run."""
    return np.cumsum(np.bincount(runs[:, 0] + runs[:, 2], minlength=n) - np.bincount(runs[:, 1], minlength=n)) > 0


def collapse_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Runs and collapsed text of every row."""
    texts = [(t or "").encode().split() for t in batch["text"].to_pylist()]
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    texts = [texts[i] for i in order]
    known = dict(zip(dict.fromkeys(chain.from_iterable(texts)), count()))
    lengths = np.array([len(words) for words in texts], np.int64)
    row = np.repeat(np.arange(len(texts)), lengths + 1)
    ends = np.cumsum(lengths + 1) - 1
    sequence = np.empty(len(row), np.int64)
    sequence[ends] = len(known) + np.arange(len(texts))
    inside = np.ones(len(row), bool)
    inside[ends] = False
    sequence[inside] = np.fromiter(map(known.__getitem__, chain.from_iterable(texts)), np.int64, inside.sum())
    runs = find_runs(sequence, row)
    gone = repeated(runs, len(row))
    begins = ends - lengths
    owner = row[runs[:, 0]]
    collapsed = []
    for words, begin, changed in zip(texts, begins.tolist(), np.bincount(owner, minlength=len(texts)) > 0):
        if changed:
            words = [words[i] for i in np.flatnonzero(~gone[begin: begin + len(words)])]
        collapsed.append(b" ".join(words).decode())
    structs = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - begins[owner]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], ["start", "length", "period"])
    bounds = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32))
    return pa.RecordBatch.from_arrays([batch["id"].take(pa.array(order, pa.int64())), pa.ListArray.from_arrays(bounds, structs), pa.array(collapsed, pa.string())], ["id", "runs", "collapsed"])


def without_repeats(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row ``id``, its ``runs`` (start, length and period in words) and its words with one turn of each run, ``collapsed``."""
    return map_slices(keyed_texts(df, id_column, text_column), collapse_batch,
                      "id long, runs array<struct<start:long,length:long,period:long>>, collapsed string", SLICE_BYTES)


def summary(found: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")))
    return found.withColumn("longest", longest).select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.s")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.p")).alias("period"),
        F.floor(F.col("longest.length") * 1000 / -F.col("longest.p")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed"), 256).alias("collapsed_sha256"))
