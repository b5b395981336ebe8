"""Jobs behind offers against plain models, and model calls on rows made up for the test."""

import datetime

import numpy as np
import pytest

from jobsift.operators import links, shortlist, usage
from jobsift.sources.tables import EXTRACT_REPLIES, LETTER_REPLIES, SCORE_REPLIES, STORED_OFFERS, VECTOR_REPLIES
from tests.helpers import rows_of


def plain_groups(pairs):
    """Groups of numbers linked by pairs, as a set of frozen sets."""
    group = {}
    for a, b in pairs:
        joined = group.get(a, {a}) | group.get(b, {b})
        group |= dict.fromkeys(joined, joined)
    return {frozenset(g) for g in group.values()}


def groups_of(df):
    found = {}
    for row, group in rows_of(df):
        found.setdefault(group, set()).add(row)
    return {frozenset(g) for g in found.values()}


@pytest.mark.parametrize("pairs", [
    [],
    [(i, i + 1) for i in range(60)],  # a long chain in order
    [(0, i) for i in range(1, 200)] + [(500, 501), (501, 502), (502, 500), (501, 501)],
    np.random.default_rng(3).integers(0, 150, (90, 2)).tolist(),
])
def test_linked_groups(spark, pairs):
    df = spark.createDataFrame([tuple(p) for p in pairs], "a long, b long")
    assert groups_of(links.linked_groups(df)) == plain_groups((a, b) for a, b in pairs if a != b)


def test_close_links_connect_the_same_rows_as_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(links, "TILE", 16)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    vectors = centres[rng.integers(0, 12, 200)] + rng.normal(size=(200, 8)) * rng.choice([0.1, 0.5], (200, 1))
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, rows[0][1][:7]), (903, [float("nan")] * 8)]
    df = spark.createDataFrame(rows + odd, "key long, vector array<float>")
    m = np.array([v for _, v in rows], np.float64)
    m /= np.linalg.norm(m, axis=1)[:, None]
    expected = plain_groups((int(a), int(b)) for a, b in np.argwhere(m @ m.T >= 0.85) if a < b)
    found = links.close_links(df, "key", "vector", block_rows=40)
    assert groups_of(links.linked_groups(found)) == expected
    assert len(expected) > 3


def offer(i, description, score, status="new", embedding=None):
    values = dict.fromkeys(STORED_OFFERS.fieldNames()) | {"id": i, "title": f"t{i}", "description": description, "score": score, "status": status, "embedding": embedding}
    return tuple(values.values())


def test_shortlist_folds_copies_and_leaves_out_what_was_acted_on(spark):
    rows = [
        offer(1, "Data engineer", 7), offer(2, " data  ENGINEER ", 9), offer(3, "reworded", 9, embedding=[1.0, 0.1]),
        offer(4, "data engineer", None, embedding=[1.0, 0.0]),
        offer(5, "analyst", 10), offer(6, "Analyst", 6, "applied"),  # acted on under another copy
        offer(7, "[Repere non trouve]", 8, embedding=[1.0, 0.0]), offer(8, "[repere non trouve]", 8, "rejected"), offer(9, "", 6),
        offer(10, "low", 5), offer(11, "unscored", None),
    ]
    offers = spark.createDataFrame(rows, STORED_OFFERS)
    found = rows_of(shortlist.shortlist_jobs(offers, offers))
    assert found == [(1, 2, "t2", None, 9, "Postule", 4), (2, 7, "t7", None, 8, "Postule", 1), (3, 9, "t9", None, 6, "Candidature légère", 1)]
    none = spark.createDataFrame([], STORED_OFFERS)
    assert rows_of(shortlist.shortlist_jobs(none, none)) == []


def test_model_use_counts_calls_made_after_an_answer(spark):
    day = lambda d, h=0: datetime.datetime(2026, 1, d, h)
    scores = [
        (1, "a", "", "refusal", day(1)), (2, "a", "é", "end_turn", day(1, 1)), (3, "a", "x", "end_turn", day(2)), (4, "a", "", "max_tokens", day(2, 1)),
        (5, "b", "xy", "end_turn", day(2)),
    ]
    vectors = [(1, "a", [1.0], day(1)), (2, "a", [1.0], day(1))]
    calls = usage.paid_calls(
        spark.createDataFrame([], EXTRACT_REPLIES), spark.createDataFrame(vectors, VECTOR_REPLIES),
        spark.createDataFrame(scores, SCORE_REPLIES), spark.createDataFrame([], LETTER_REPLIES))
    assert sorted(rows_of(usage.model_use(calls))) == [
        ("embed", datetime.date(2026, 1, 1), 2, 0, 1, None),
        ("score", datetime.date(2026, 1, 1), 2, 1, 0, 2),
        ("score", datetime.date(2026, 1, 2), 3, 1, 2, 3),
    ]
