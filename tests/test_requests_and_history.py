"""Requests, match lists, exports and histories against rows worked out by hand.

All postings, replies and pages here are made up for the tests.
"""

import csv
import datetime
import glob

from pyspark.sql import functions as F
from jobsift.operators import exact, replies
from jobsift.sources import exports

OFFER = "id long, title string, company string, agency string, status string, score int, description string, source_file string, report string, priority int"


def offers(spark, n=30):
    return spark.createDataFrame([(i, f"It's {i}", None, "Ag", "new", i % 9 or None, "Same  text" if i else "other", f"f{i:02}", "r {x}", 1) for i in range(n + 1)], OFFER)


def line(i):
    title = f'"It\'s {i}"'
    return f"- {title} at  (posted by Ag), status: new, previous score: {i % 9 or None}"


def test_every_earlier_match_is_quoted(spark):
    got = {r.id: (r.match_count, r.matches_text) for r in exact.collect_matches(offers(spark)).collect()}
    assert got[0] == (0, "None found in the database.") == got[1]
    assert got[30] == (29, "\n".join(map(line, range(1, 30))))


def test_letters_from_odd_block_lists(spark):
    bodies = ['["hello", {"type": "text", "text": "A"}]', '{"type": "text", "text": "B"}', '[{"type": "thinking", "thinking": "x"}, {"type": "text", "text": "C"}]', "[]", "no json"]
    asked = spark.createDataFrame([(i, 1, "en") for i in range(len(bodies))], "request_id long, offer_id long, language string")
    said = spark.createDataFrame([(i, i, b, "end_turn", datetime.datetime(2026, 1, 1)) for i, b in enumerate(bodies)], "reply_id long, request_id long, content_blocks string, stop_reason string, recorded_ts timestamp")
    got = {r.request_id: (r.letter, r.error) for r in replies.draft_letters(asked, offers(spark), said).collect()}
    none = (None, "no text block")
    assert got == {0: ("A", None), 1: none, 2: ("C", None), 3: none, 4: none}


def test_csv_reads_back_exactly(spark, scratch):
    odd = ["a\nb", "a\r\nb", "a\rb", 'say "x", y', " é ", "", None]
    view = spark.createDataFrame([(i, t, 8) for i, t in enumerate(odd)], "id long, title string, score int")
    for c in exports.CSV_COLUMNS[:-1]:
        if c not in view.columns:
            view = view.withColumn(c, F.lit(None).cast("string"))
    exports.write_csv(view, scratch, single_file=True)
    [file] = glob.glob(f"{scratch}/part-*")
    with open(file, encoding="utf-8-sig", newline="") as f:
        rows = list(csv.DictReader(f))
    assert [r["title"] for r in rows] == [t or "" for t in odd]
    assert {r["action"] for r in rows} == {"Postule"}
