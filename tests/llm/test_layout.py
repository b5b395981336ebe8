"""Sharding, manifests and periodic runs against plain versions over small, made-up rows."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsift.llm import layout, merkle, periods

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, shard string, position string"


def documents(spark, rows):
    return spark.createDataFrame([(*r, "clash", None) for r in rows], SCHEMA)


def made_up(n, seed=4):
    rng = random.Random(seed)
    rows = [(i, rng.choice(["hot", "hot", "hot", "é", "b", "", None]), rng.choice(["en", "fr", None]), rng.choice([None, 1, 5, 900, rng.randrange(10**6)]),
             rng.choice([None, "", "same text", "line\nline", "日本 " * rng.randrange(9)])) for i in range(n)]
    rng.shuffle(rows)
    return rows


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_curve_visits_neighbours(spark):
    side = 1 << layout.BITS
    cells = spark.range(side * side).select((F.col("id") % side).cast("int").alias("x"), (F.col("id") / side).cast("int").alias("y"))
    at = {r.i: (r.x, r.y) for r in cells.select("x", "y", layout.curve_index([F.col("x"), F.col("y")]).alias("i")).collect()}
    assert sorted(at) == list(range(side * side))
    assert all(abs(at[i][0] - at[i + 1][0]) + abs(at[i][1] - at[i + 1][1]) == 1 for i in range(side * side - 1))


@pytest.mark.parametrize("n", [0, 1, 5, 203])
def test_shards_are_equal_runs_of_the_curve(spark, n):
    rows = made_up(n)
    placed = layout.shards_of(documents(spark, rows), ["source", "lang", "n_chars"], 7).collect()
    texts = {r[0]: (r[4] or "").encode() for r in rows}
    assert {r.id: (r.size, r.text_crc32) for r in placed} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}
    counts = Counter(r.shard for r in placed)
    assert not n or max(counts[s] for s in range(7)) - min(counts[s] for s in range(7)) <= 1
    ordered = sorted(placed, key=lambda r: (r.shard, r.slot))
    assert [r.slot for r in ordered] == [i for s in sorted(counts) for i in range(counts[s])]
    assert [r.curve for r in ordered] == sorted(r.curve for r in placed)


def test_written_shards_hold_all_rows_and_narrow_ranges(spark, scratch):
    rows = [(i, f"s{i % 8}", None, i * 37 % 1024, f"text {i}") for i in range(1024)]
    df = documents(spark, rows).drop("shard")
    layout.write_shards(df, f"{scratch}/out", ["source", "n_chars"], 16, files=2)
    back = spark.read.parquet(f"{scratch}/out")
    assert sorted(map(repr, back.select(df.columns).collect())) == sorted(map(repr, df.collect()))
    ranges = back.groupBy("shard").agg(F.count_distinct("source").alias("sources"), (F.max("n_chars") - F.min("n_chars")).alias("span"), F.count("*").alias("n")).collect()
    assert [r.n for r in ranges] == [64] * 16
    # Each file spans about a quarter of either dimension.
    assert max(r.sources for r in ranges) <= 4 and max(r.span for r in ranges) < 512


def tree(nodes):
    """Root of (digest, leaves) nodes, and the siblings before and after the path of each leaf."""
    steps = {leaf: [] for _, leaves in nodes for leaf in leaves}
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        for run in runs:
            for i, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    steps[leaf].append(("".join(d for d, _ in run[:i]), "".join(d for d, _ in run[i + 1:])))
        nodes = [(sha("".join(d for d, _ in run)), [leaf for _, leaves in run for leaf in leaves]) for run in runs]
    return nodes[0][0], steps


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4, 40, 300])
def test_manifest(spark, n):
    rows = made_up(n, seed=n)
    df = documents(spark, rows).withColumn("leaf", merkle.digest_of("doc_id", "source", "text")).withColumn("other", merkle.digest_of("doc_id", "source", F.lit("changed")))
    leaf = {r[0]: sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[1], r[4]))) for r in rows}
    groups = {}
    for r in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        groups.setdefault(r[1], []).append(r[0])
    parts = [tree([(leaf[i], [i]) for i in ids]) for ids in groups.values()]
    root, above = tree([(part, ids) for (part, _), ids in zip(parts, groups.values())]) if n else (None, {})
    want = {i: (part, root, sha("".join(b + a for b, a in steps[i] + above[i])), root, False) for part, steps in parts for i in steps}
    proven = merkle.with_proofs(df, "source", "doc_id")
    path = F.col("path")
    got = proven.select("doc_id", "subroot", "root", merkle.siblings_digest(path), merkle.climb(path, F.col("leaf")), merkle.climb(path, F.col("other")) == F.col("root"))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want
    assert proven.columns == [*df.columns, "subroot", "root", "path"]


def test_rows_that_repeat_an_id_are_leaves_of_their_own(spark):
    df = documents(spark, [(1, "a", None, 1, "x"), (1, "a", None, 1, "y"), (1, "a", None, 1, "y"), (None, "a", None, 1, "z")])
    proven = merkle.with_proofs(df.withColumn("leaf", merkle.digest_of("doc_id", "text")), "source", "doc_id")
    assert [r[0] for r in proven.select(merkle.climb(F.col("path"), F.col("leaf")) == F.col("root")).collect()] == [True] * 4


def plain_runs(words):
    """All runs, by comparing the words at every lag."""
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    x, found = np.array([numbers[w] for w in words]), {}
    for period in range(1, len(words) // 2 + 1):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], (x[:-period] == x[period:]).astype(int), [0]])))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end + period - start >= max(12, 2 * period):
                found.setdefault((start, end + period - start), period)
    return sorted((start, length, period) for (start, length), period in found.items())


def regular_texts(rng):
    """Made-up word sequences that repeat in many ways, on several scales at once."""
    fibonacci, longer = ["a"], ["a", "b"]
    while len(longer) < 600:
        fibonacci, longer = longer, longer + fibonacci
    yield from (longer, [str(i.bit_count() % 2) for i in range(600)], ["x"] * 500)
    for _ in range(60):
        few = [rng.choice("abc") for _ in range(rng.randrange(1, 9))]
        root = (few * 99)[: rng.randrange(30, 260)]
        yield [rng.choice("abc") for _ in range(20)] + root + root + root[: rng.randrange(30)] + [rng.choice("abc") for _ in range(9)]
        unit = [str(rng.randrange(40)) for _ in range(rng.randrange(1, 130))]
        yield ["before"] * rng.randrange(3) + (unit * 9)[: rng.randrange(len(unit), 9 * len(unit) + 1)] + ["after"]


def test_periodic_runs(spark):
    texts = [" ".join(words) for words in regular_texts(random.Random(8))]
    texts += [None, "", " \n\t ", "one", "  x " * 20, "É é " * 7, "a\x0bb\x0cc\rd " * 5, texts[0]]
    df = spark.createDataFrame([(i // 2, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    want = []
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        want.append((i // 2, runs, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    found = periods.without_repeats(df)
    assert sorted((r.id, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()) == sorted(want)
    assert periods.without_repeats(df.limit(0)).collect() == []


def test_summary_of_runs(spark):
    df = spark.createDataFrame([(1, "x " * 12 + "y " * 12 + "z"), (2, "no run")], "doc_id long, text string")
    first, second = sorted(periods.summary(periods.without_repeats(df)).collect())
    assert tuple(first) == (1, 2, 0, 12, 1, 12000, sha("0,12,1\n12,12,1\n"), sha("x y z"))
    assert tuple(second) == (2, 0, None, None, None, None, sha(""), sha("no run"))
