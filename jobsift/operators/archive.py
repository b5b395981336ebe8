"""Names for handled capture files, so that none overwrites another.

Files leave the inbox one after another. A file keeps its name if that is free in its
folder; else it gets the smallest ``_k`` that makes a free name. Such a name may be one
that another file comes with, earlier or later, so names depend on the order of all files.

They are found without replaying the order. The files of one name form a queue: all but
the first (or all, if another file was given the name before) take the numbers 1, 2, …
in turn, and skip a number only if a file that came with that very name took it first.
Whether it did depends on the queue's files before it. So only names that others could be
given (``offer_2.txt`` beside ``offer.txt``) are looked at, until nothing changes any more;
each round settles at least the next name of every queue. A name held by very many files is
numbered in blocks, never in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions import vocab
from jobsift.operators.grouping import rank_in_group, with_position
from jobsift.session import cut

# Files of one name that a task numbers at once.
BLOCK = 1 << 16
MADE_NAME = r"^(.*)_([1-9][0-9]*)\.txt$"


def contested_names(names: DataFrame, queues: DataFrame) -> DataFrame:
    """Names that the queue of another name reaches: ``name``, ``parent``, ``number``, ``taken``
    (the queue was faster), ``skipped`` (the name's own file was) and ``passed`` (numbers skipped before it).

    ``names`` has ``name`` and the place of its first file, ``first``; ``queues`` has ``name``,
    ``earlier`` and ``position`` of each file.
    """
    number = F.regexp_extract("name", MADE_NAME, 2).try_cast("long")
    made = names.where(number.isNotNull()).select("name", "first", F.concat(F.regexp_extract("name", MADE_NAME, 1), F.lit(vocab.CAPTURE_SUFFIX)).alias("parent"), number.alias("number"))
    pairs = cut(made.join(names.select(F.col("name").alias("parent")), "parent"))
    waiting = cut(queues.join(pairs.select(F.col("parent").alias("name")).distinct(), "name", "left_semi")).select(
        F.col("name").alias("parent"), F.col("earlier").alias("place"), F.col("position").alias("at"))
    state = pairs.withColumn("taken", F.lit(0)).withColumn("skipped", F.lit(0))
    before = Window.partitionBy("parent").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    known = None
    while True:
        above = state.select(F.col("name").alias("parent"), F.col("taken").alias("parent_taken"))
        reached = state.withColumn("passed", F.coalesce(F.sum("skipped").over(before), F.lit(0))).join(above, "parent", "left")
        # The file of the queue that comes to this number.
        reached = reached.withColumn("place", F.col("number") - F.col("passed") - F.coalesce("parent_taken", F.lit(0)))
        state = cut(reached.join(waiting, ["parent", "place"], "left").select(
            "name", "parent", "number", "first", "passed",
            F.coalesce((F.col("at") < F.col("first")).cast("int"), F.lit(0)).alias("taken"),
            F.coalesce((F.col("at") > F.col("first")).cast("int"), F.lit(0)).alias("skipped")))
        now = state.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("name", "passed", "taken", "skipped"))).first()
        if now == known:
            return state
        known = now


def numbering(contested: DataFrame, names: DataFrame) -> DataFrame:
    """For parts of a queue whose numbers aren't just their places: ``name``, ``block``, ``start``, ``end`` and ``shift``."""
    taken = contested.where("taken = 1").select("name", F.lit(0).cast("long").alias("start"), F.lit(1).cast("long").alias("shift"))
    own = contested.select(F.col("name"), F.col("taken").alias("own"))
    skips = contested.where("skipped = 1").groupBy(F.col("parent").alias("name"), (F.col("number") - F.col("passed")).alias("turn")).agg(F.max("passed").alias("passed"))
    skips = skips.join(own, "name", "left").withColumn("own", F.coalesce("own", F.lit(0))).select(
        "name", (F.col("turn") - F.col("own")).alias("start"), (F.col("passed") + 1 + F.col("own")).alias("shift"))
    steps = taken.unionAll(skips).groupBy("name", "start").agg(F.max("shift").alias("shift"))
    following = F.lead("start").over(Window.partitionBy("name").orderBy("start"))
    parts = steps.withColumn("next", following).join(names.select("name", "group_size"), "name").withColumn("end", F.coalesce("next", "group_size") - 1)
    return parts.where("start <= end").select(
        "name", "start", "end", "shift", F.explode(F.sequence(F.floor(F.col("start") / BLOCK), F.floor(F.col("end") / BLOCK))).alias("block"))


def archive_names(files: DataFrame, *order: str) -> DataFrame:
    """Add ``archived_name`` to files (``source_file``, ``folder``) that are moved in the given order."""
    name = F.concat("folder", F.lit("/"), "source_file")
    placed = with_position(files.withColumn("name", name), *order, sort_result=False)
    ranked = cut(rank_in_group(placed, "name", "position"))
    names = ranked.where("earlier = 0").select("name", "first", "group_size")
    shifts = numbering(contested_names(names, ranked.select("name", "earlier", "position")), names)
    numbered = ranked.withColumn("block", F.floor(F.col("earlier") / BLOCK)).alias("f").join(
        shifts.alias("s"), (F.col("f.name") == F.col("s.name")) & (F.col("f.block") == F.col("s.block")) & F.col("earlier").between(F.col("start"), F.col("end")), "left")
    number = F.col("earlier") + F.coalesce("shift", F.lit(0))
    stem = F.expr(f"left(source_file, length(source_file) - {len(vocab.CAPTURE_SUFFIX)})")
    archived = F.when(number == 0, F.col("source_file")).otherwise(F.concat(stem, F.lit("_"), number.cast("string"), F.lit(vocab.CAPTURE_SUFFIX)))
    return numbered.select(*[F.col(f"f.{c}") for c in files.columns], archived.alias("archived_name"))
