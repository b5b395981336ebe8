"""Toxicity grades on held-out texts, and exact round trips of pieces and archives.

All texts are made up for the tests; "toxic" words are plain stand-ins.
"""

import gzip
import hashlib
import os
import random

import pytest

from jobsift.llm import archives, pieces, severity

CALM = [f"calm{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"]
HARSH = ["grumblethorpe", "snarlwick", "blightmonger", "dreadfulness", "vilespeak"]


def labelled_texts(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        toxic = i % 4 == 0
        words = rng.choices(CALM, k=rng.randrange(20, 60))
        for _ in range(rng.choice([2, 4, 8]) if toxic else 0):
            words[rng.randrange(len(words))] = rng.choice(HARSH)
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_severity_on_held_out_texts(spark):
    rows = labelled_texts(800, 1)
    documents = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows[:500]] + [(1, None), (None, 1)], "doc_id long, toxic int")
    model = severity.fit(documents, labels)
    assert list(model.thresholds) == sorted(model.thresholds)
    got = {r.doc_id: r for r in severity.rate(documents, model).collect()}
    held_out = rows[500:]
    assert sum(got[i].toxic == bool(x) for i, _, x in held_out) >= 0.97 * len(held_out)
    toxic = [got[i].severity for i, _, x in held_out if x]
    mild = [got[i].severity for i, t, x in held_out if x and sum(w in HARSH for w in t.split()) <= 2]
    assert sum(mild) / len(mild) < sum(toxic) / len(toxic)


def test_severity_of_odd_rows(spark):
    rows = labelled_texts(200, 2)
    labels = spark.createDataFrame([(i, x) for i, _, x in rows], "doc_id long, toxic int")
    documents = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, ""), (901, "")], "doc_id long, text string")
    got = severity.rate(documents, severity.fit(documents, labels)).where("doc_id >= 900").collect()
    assert len(got) == 3 and not any(r.toxic for r in got)
    unlabelled = severity.fit(documents, labels.where("toxic = 0"))
    assert severity.rate(documents, unlabelled).where("toxic or severity > 1e-9").count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary()


def test_texts_survive_encoding(spark, vocabulary):
    texts = [None, "", " ", "a  b\t\n c", "Ünïcödé 日本語 😀🏽", "▁marked▁", "\x00\x7f", "x" * 5000, "<s></s><0x41>", "the thin thing thinks " * 500]
    rows = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)], "doc_id long, text string, pieces array<int>")
    encoded = pieces.encode(rows, vocabulary)
    assert {r.doc_id: r.decoded_sha256 for r in encoded.collect()} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in pieces.decode(encoded, vocabulary).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_best_pieces_by_trying_every_split():
    scored = {"a": -2.0, "b": -2.0, "ab": -3.0, "ba": -2.5, "aba": -6.0, "bab": -3.2, " ": -1.0, " a": -2.2}
    names = list(scored)
    known = {p: (i, scored[p]) for p, i in zip(names, range(len(names)))}
    vocabulary = pieces.Vocabulary(dict.fromkeys(p[i:] for p in names for i in range(1, len(p))) | known, [100] * 256, [])

    def best(word):
        return max((best(word[:i])[0] + scored[word[i:]], best(word[:i])[1] + [word[i:]]) for i in range(len(word)) if word[i:] in scored) if word else (0.0, [])

    words = ["abab", "ababab", "abba", " ab", " abab", "b", "babab"]
    encoded = pieces.encode_words(words, vocabulary)
    for word in words:
        found = [names[i] for i in memoryview(encoded[word]).cast("i")]
        assert "".join(found) == word
        assert sum(scored[p] for p in found) == pytest.approx(best(word)[0])


def arc(version, records):
    about = {1: b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n", 2: b"2 0 test\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"}[version]
    more = b"" if version == 1 else b"200 - - 0 test.arc "
    made = b"filedesc://test.arc 0.0.0.0 20260101000000 text/plain " + more + b"%d\n" % len(about) + about + b"\n"
    for url, date, payload in records:
        block = b"HTTP/1.1 200 OK\r\nServer: test\r\n\r\n" + payload
        made += f"{url} 10.0.0.1 {date} text/html ".encode() + more + b"%d\n" % len(block) + block + b"\n"
    return made


def test_legacy_archives_become_equal_warc_records(spark):
    big = b"<p>" + bytes(range(256)) * 8
    rows = {
        1: arc(1, [("http://a.example/x y", "20260102030405", b"one\r\n\r\ntwo"), ("http://a.example/", "2026", big)]),
        2: arc(2, [("http://b.example/", "20260102030405", big), ("http://b.example/e", "20260102030405", b"")]),
        3: arc(1, [("http://c.example/", "20260102030405", b"one\r\n\r\ntwo")]),
        4: None, 5: b"", 6: b"not an archive", 7: arc(1, [("http://d.example/", "20260102030405", b"x" * 500)])[:-300],
    }
    made = archives.store(archives.convert(spark.createDataFrame([(i, bytearray(c) if c is not None else None, "z") for i, c in rows.items()], "archive_id long, content binary, offset string")))
    found = [r for r in archives.read_records(made).collect() if r.record_type != "warcinfo"]
    got = {(r.archive_id, r.url): (r.record_type, r.payload_bytes, r.payload_digest, r.refers_to, r.date) for r in found}
    sha = lambda b: hashlib.sha1(b).hexdigest()
    assert got == {
        (1, "http://a.example/x y"): ("response", 10, sha(b"one\r\n\r\ntwo"), None, "2026-01-02T03:04:05Z"),
        (1, "http://a.example/"): ("revisit", len(big), sha(big), 2, "2026-01-01T00:00:00Z"),
        (2, "http://b.example/"): ("response", len(big), sha(big), None, "2026-01-02T03:04:05Z"),
        (2, "http://b.example/e"): ("response", 0, sha(b""), None, "2026-01-02T03:04:05Z"),
        (3, "http://c.example/"): ("response", 10, sha(b"one\r\n\r\ntwo"), None, "2026-01-02T03:04:05Z"),
        (7, "http://d.example/"): ("response", 201, sha(b"x" * 201), None, "2026-01-02T03:04:05Z"),
    }
    assert len({r.record_id for r in found}) == len(found)
    first = gzip.decompress(bytes(made.where("archive_id = 1").first().content))
    assert first.startswith(b"WARC/1.0\r\nWARC-Type: warcinfo\r\n")


def test_archives_that_repeat_an_id_keep_their_payloads(spark):
    one, other = b"1" * 1500, b"2" * 1500
    rows = [(i, bytearray(arc(1, [("http://a.example/", "20260102030405", payload)]))) for i, payload in [(1, one), (1, other), (9, one), (9, other), (9, other), (None, one)]]
    found = archives.read_records(archives.convert(spark.createDataFrame(rows, "archive_id long, content binary"))).where("record_type != 'warcinfo'").collect()
    got = sorted((r.archive_id or 0, r.payload_digest, r.record_type, r.refers_to) for r in found)
    a, b = (hashlib.sha1(payload).hexdigest() for payload in (one, other))
    assert got == sorted([(0, a, "response", None), (1, a, "revisit", 9), (1, b, "revisit", 9), (9, a, "response", None), (9, b, "response", None), (9, b, "response", None)])
    assert len({r.record_id for r in found if r.archive_id == 1}) == 2
