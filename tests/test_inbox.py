"""Inbox listing, strict decoding and capture parsing on small files,
including the odd ones: CRLF, BOM, invalid bytes, empty files, repeated
keys, lower-case keys, a marker at offset 0 and key-like body lines."""

import datetime

from pyspark.sql import functions as F

from jobsift.operators import ingest
from jobsift.operators.parsing import parse_capture
from jobsift.sources import inbox

T0 = datetime.datetime(2026, 1, 15, 9, 0)

# Capture files made up for the test, including deliberately corrupted bytes.
FILES = [
    (1, "inbox/ODE_2026-01-15_a.txt", b"TITRE: A\r\nENTREPRISE: Acme\r\nURL: u\r\n\r\nDESCRIPTION:\r\nBody A\r\n"),
    (2, "inbox/ODE_2026-01-15_b.txt", "﻿TITRE: B\nDESCRIPTION:\nBody B".encode()),
    (3, "inbox/ODE_2026-01-15_c.txt", b"TITRE: C\n\nDESCRIPTION:\nbad \xff byte"),
    (4, "inbox/ODE_2026-01-15_d.txt", b""),
    (5, "inbox/ODE_2026-13-45_e.txt", "TITRE: first\nTITRE:  second  \ntitre: lower\nDESCRIPTION:\nTITRE: in body\n".encode()),
    (6, "inbox/ODE_x.txt", b"DESCRIPTION: at offset zero"),
    (7, "inbox/archive/ODE_2026-01-15_f.txt", b"TITRE: F\nDESCRIPTION:\nx"),
    (8, "inbox/notes_2026.txt", b"x"),
    (9, "inbox/ODE_2026-01-15_a.TXT", b"x"),
    (10, "inbox/ODE_2026-01-15_a.txt", b"TITRE: A old\nDESCRIPTION:\nold"),
    (11, "inbox/ODE_2026-01-15 (1).txt", b"TITRE: G\rLOCALISATION: Laval\rDESCRIPTION:\rBody G"),
]


def listing(spark, rows=FILES):
    data = [(fid, path, T0 if fid != 10 else T0 - datetime.timedelta(days=1), len(c), bytearray(c)) for fid, path, c in rows]
    return spark.createDataFrame(data, "file_id long, path string, modified_ts timestamp, size long, content binary")


def test_scan_keeps_latest_inbox_files_and_decodes_strictly(spark):
    rows = {r.source_file: r for r in inbox.scan_inbox(listing(spark)).collect()}
    assert set(rows) == {
        "ODE_2026-01-15_a.txt", "ODE_2026-01-15_b.txt", "ODE_2026-01-15_c.txt", "ODE_2026-01-15_d.txt",
        "ODE_2026-13-45_e.txt", "ODE_x.txt", "ODE_2026-01-15 (1).txt",
    }
    assert rows["ODE_2026-01-15_a.txt"].file_id == 1
    assert rows["ODE_2026-01-15_a.txt"].content.startswith("TITRE: A\nENTREPRISE: Acme\nURL: u\n\nDESCRIPTION:\n")
    assert rows["ODE_2026-01-15_b.txt"].content.startswith("﻿TITRE")
    assert rows["ODE_2026-01-15_c.txt"].undecodable and rows["ODE_2026-01-15_c.txt"].content is None
    assert rows["ODE_2026-01-15_d.txt"].content == "" and not rows["ODE_2026-01-15_d.txt"].undecodable


def test_parse_rules(spark):
    decoded = inbox.scan_inbox(listing(spark)).where(~F.col("undecodable"))
    got = {r.source_file: r for r in parse_capture(decoded).collect()}
    a = got["ODE_2026-01-15_a.txt"]
    assert (a.title, a.company, a.location, a.url, a.description) == ("A", "Acme", "", "u", "Body A")
    assert got["ODE_2026-01-15_b.txt"].title == ""  # the BOM hides the first key
    assert got["ODE_2026-01-15_d.txt"].description == "" and got["ODE_2026-01-15_d.txt"].title == ""
    e = got["ODE_2026-13-45_e.txt"]
    assert e.title == "second" and e.description == "TITRE: in body"
    assert got["ODE_x.txt"].description == ""
    g = got["ODE_2026-01-15 (1).txt"]
    assert (g.title, g.location, g.description) == ("G", "Laval", "Body G")


def test_dates_fingerprints_and_outcomes(spark):
    stored = spark.createDataFrame(
        [(7, "ODE_x.txt", "Body A")], "id long, source_file string, description string"
    )
    out = {r.source_file: r for r in ingest.ingest_outcomes(listing(spark), stored).collect()}
    assert out["ODE_2026-13-45_e.txt"].captured_at == "2026-13-45"
    assert out["ODE_x.txt"].outcome == "known_file"
    assert out["ODE_2026-01-15_c.txt"].outcome == "undecodable"
    assert out["ODE_2026-01-15_a.txt"].outcome == "staged"
    summary = ingest.summarize_outcomes(ingest.classify_inbox(listing(spark), stored)).collect()[0]
    assert tuple(summary) == (7, 5, 1, 1)
    empty = ingest.summarize_outcomes(ingest.classify_inbox(listing(spark, []), stored)).collect()[0]
    assert tuple(empty) == (0, 0, 0, 0)


def test_fingerprint_ignores_case_and_spacing_only(spark):
    from jobsift.functions import text
    df = spark.createDataFrame([("Hello  World !",), ("hello world !",), ("hello world!",), ("héllo world !",)], "d string")
    fps = [r[0] for r in df.select(text.fingerprint("d")).collect()]
    assert fps[0] == fps[1] and len(set(fps)) == 3


def test_marker_at_the_very_start(spark):
    # A made-up capture without header lines.
    rows = spark.createDataFrame([("\nDESCRIPTION:\nbody",), ("DESCRIPTION:\nbody",)], "content string")
    assert [(r.title, r.description) for r in parse_capture(rows).collect()] == [("", "body"), ("", "")]
