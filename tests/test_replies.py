"""Validation of recorded model replies: extraction, scoring, capping,
reports and letters, with malformed replies."""

import datetime

from jobsift.operators import replies

T0 = datetime.datetime(2026, 1, 1)


def score_df(spark, rows):
    data = [(i + 1, f"f{i}", body, stop, T0) for i, (body, stop) in enumerate(rows)]
    return spark.createDataFrame(data, "reply_id long, source_file string, body string, stop_reason string, recorded_ts timestamp")


GOOD = '{"score": %s, "priority": %s, "reasoning": "r", "points_to_watch": %s, "is_duplicate": false, "duplicate_reference": "", "cv_notes": "c", "salary_target": "s"}'


def test_analysis_validation_and_cap(spark):
    # Model replies made up for the test, several deliberately malformed.
    rows = [
        (GOOD % (10, 2, '["a", "b"]'), "end_turn"),
        (GOOD % (10, 1, "[]"), "end_turn"),
        (GOOD % ('"7"', 1, "[]"), "end_turn"),
        (GOOD % (11, 1, "[]"), "end_turn"),
        (GOOD % (7, 3, "[]"), "end_turn"),
        ('{"score": 7, "priority": 1}', "end_turn"),
        ('{"score": 7, "prio', "max_tokens"),
        ("", "refusal"),
        (GOOD % (7, 1, "[1]"), "end_turn"),
    ]
    sr = score_df(spark, rows)
    batch = spark.createDataFrame([(f"f{i}",) for i in range(len(rows) + 1)], "source_file string")
    got = {r.source_file: r for r in replies.analyze_offers(batch, sr).collect()}
    assert (got["f0"].score, got["f0"].priority, got["f0"].points_to_watch, got["f0"].error) == (8, 2, ["a", "b"], None)
    assert got["f1"].score == 10
    for f in ("f2", "f3", "f4", "f5", "f8"):
        assert got[f].error == "invalid output" and got[f].score is None
    assert got["f6"].error == "no parsed output (stop_reason=max_tokens)"
    assert got["f7"].error == "no parsed output (stop_reason=refusal)"
    assert got["f9"].error == "no reply"
    capped = {r.reply_id: tuple(r)[1:] for r in replies.cap_scores(sr).collect()}
    assert capped[1] == (10, 2, 8) and capped[4] == (11, 1, 11) and 3 not in capped


def test_latest_reply_wins(spark):
    data = [(1, "f", GOOD % (5, 1, "[]"), "end_turn", T0), (2, "f", '{"sc', "max_tokens", T0 + datetime.timedelta(hours=1)),
            (3, "g", '{"sc', "max_tokens", T0), (4, "g", GOOD % (6, 1, "[]"), "end_turn", T0 + datetime.timedelta(hours=1))]
    sr = spark.createDataFrame(data, "reply_id long, source_file string, body string, stop_reason string, recorded_ts timestamp")
    batch = spark.createDataFrame([("f",), ("g",)], "source_file string")
    got = {r.source_file: r for r in replies.analyze_offers(batch, sr).collect()}
    assert got["f"].error.startswith("no parsed output") and got["g"].score == 6
    reports = {r.source_file: r.report for r in replies.compose_reports(sr).collect()}
    assert reports == {"g": "r\n\nPoints to watch:\n\n\nSalary target: s\n\nCV notes:\nc"}


def test_extraction_validation(spark):
    import hashlib
    bodies = ['{"location": "Laval", "work_mode": "hybrid", "salary": ""}', '{"location": "x", "work_mode": "Hybrid", "salary": ""}',
              '{"location": "x", "salary": ""}', '{"location": "x", "work_mode": "remote", "salary": 5}']
    descs = ["d0", "d1", "d2", "d3", "d4"]
    data = [(i + 1, hashlib.sha256(d.encode()).hexdigest(), b, "end_turn", T0) for i, (d, b) in enumerate(zip(descs, bodies))]
    er = spark.createDataFrame(data, "reply_id long, description_sha256 string, body string, stop_reason string, recorded_ts timestamp")
    batch = spark.createDataFrame([(f"f{i}", hashlib.sha256(d.encode()).hexdigest()) for i, d in enumerate(descs)],
                                  "source_file string, description_sha256 string")
    got = {r.source_file: r for r in replies.enrich_offers(batch, er).collect()}
    assert (got["f0"].location, got["f0"].work_mode, got["f0"].salary, got["f0"].error) == ("Laval", "hybrid", "", None)
    for f in ("f1", "f2", "f3"):
        assert got[f].error == "no parsed output (stop_reason=end_turn)" and got[f].work_mode is None
    assert got["f4"].error == "no reply"


def test_letters_take_first_text_block(spark):
    offers = spark.createDataFrame([(1,), (2,)], "id long")
    reqs = spark.createDataFrame([(10, 1, "en"), (11, 2, "fr"), (12, 3, "fr"), (13, 1, "EN"), (14, 1, None), (15, 2, "en")],
                                 "request_id long, offer_id long, language string")
    blocks = [(1, 10, '[{"type": "thinking", "thinking": "t"}, {"type": "text", "text": "Dear"}, {"type": "text", "text": "x"}]'),
              (2, 11, '[{"type": "thinking", "thinking": "t"}]')]
    lr = spark.createDataFrame([(a, b, c, "end_turn", T0) for a, b, c in blocks],
                               "reply_id long, request_id long, content_blocks string, stop_reason string, recorded_ts timestamp")
    got = {r.request_id: (r.letter, r.error) for r in replies.draft_letters(reqs, offers, lr).collect()}
    assert got == {10: ("Dear", None), 11: (None, "no text block"), 12: (None, "no offer"),
                   13: (None, "invalid language"), 14: (None, "invalid language"), 15: (None, "no reply")}
