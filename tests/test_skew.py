"""The skew paths: hot fingerprints split across tasks and ranks computed
block by block give the same answers as plain computation."""

from collections import defaultdict

from pyspark.sql import functions as F

from jobsift.operators import exact
from jobsift.operators.grouping import quote_earlier, salt_hot_keys
from tests.helpers import bag, rows_of


def stored(spark):
    # One hot description held by many rows, a few small groups, case and
    # spacing variants, and singletons.
    rows = [(i, "Hot posting") for i in range(1, 61)]
    rows += [(100 + i, ["Alpha job", "ALPHA  job", "beta job"][i % 3]) for i in range(9)]
    rows += [(200 + i, f"unique {i}") for i in range(5)]
    return spark.createDataFrame(rows, "id long, description string"), rows


def brute_pairs(rows):
    groups = defaultdict(list)
    for i, d in rows:
        groups[" ".join(d.lower().split())].append(i)
    return [(a, b) for ids in groups.values() for a in ids for b in ids if b < a]


def test_salted_pairs_equal_plain(spark):
    df, rows = stored(spark)
    salted = rows_of(exact.exact_pairs(df, rows_per_salt=4))
    assert bag(salted) == bag(brute_pairs(rows)) == bag(rows_of(exact.exact_pairs(df)))


def test_block_ranks_equal_plain(spark):
    df, rows = stored(spark)
    groups = defaultdict(list)
    for i, d in rows:
        groups[" ".join(d.lower().split())].append(i)
    expected = []
    for ids in groups.values():
        for i in ids:
            earlier = sum(1 for j in ids if j < i)
            expected.append((i, earlier, min(ids), earlier > 0))
    assert bag(rows_of(exact.count_exact_duplicates(df, block_width=4))) == bag(expected)
    capped = rows_of(exact.match_exact_capped(df, max_matches=3))
    want = [(a, b, r) for (a, b) in brute_pairs(rows) for r in [sorted(j for j in groups[" ".join(dict(rows)[a].lower().split())] if j < a).index(b) + 1] if r <= 3]
    assert bag(capped) == bag(want)


def test_no_task_gets_a_whole_hot_group(spark):
    df = spark.createDataFrame([(i, "hot" if i < 300 else "") for i in range(320)], "id long, fp string")
    left, right = salt_hot_keys(df.withColumnRenamed("id", "a"), df.withColumnRenamed("id", "b"), "fp", rows_per_salt=30)
    met = left.join(right, ["fp", "_salt"])
    assert met.select("a", "b").distinct().count() == met.count() == 300**2 + 20**2
    assert met.groupBy("fp", "_salt").count().agg({"count": "max"}).first()[0] < 60**2


def test_earlier_lines_of_a_large_group_are_quoted_by_several_tasks(spark):
    rows = [("g", i, f"line {i}", i if i % 3 else None) for i in range(50)] + [("alone", 99, "x", 99), ("unasked", 100, "y", None)]
    quoted = quote_earlier(spark.createDataFrame(rows, "group string, order long, line string, key long"), parts=8, part_rows=4)
    assert bag(rows_of(quoted)) == bag([(i, i, "\n".join(f"line {j}" for j in range(i))) for i in range(50) if i % 3] + [(99, 0, "")])


def test_pairs_of_a_hot_key_are_made_by_many_tasks(spark):
    rows = spark.range(200).withColumn("key", F.lit("same"))
    left, right = salt_hot_keys(rows, rows.withColumnRenamed("id", "other"), "key", rows_per_salt=20)
    pairs = left.join(right, ["key", "_salt"]).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in pairs) == 200 * 200
    assert max(r["count"] for r in pairs) <= 200 * 200 / 4


def test_parts_of_a_hot_key_stay_small_by_default(spark):
    rows = spark.range(3000).withColumn("key", F.lit("same"))
    left, right = salt_hot_keys(rows, rows.withColumnRenamed("id", "other"), "key")
    sizes = left.groupBy("_salt").count().join(right.groupBy("_salt").agg(F.count("other").alias("others")), "_salt").select(F.col("count") * F.col("others")).collect()
    assert sum(pairs for (pairs,) in sizes) == 3000**2
    assert max(pairs for (pairs,) in sizes) < 1_500_000
