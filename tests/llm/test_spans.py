"""Credentials and personal data: fixed rules against plain patterns, learned rules on held-out cases.

All credentials, cards and addresses here are made up for the tests.
"""

import hashlib
import random
import re

from jobsift.llm import personal_data, secrets

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def digest(found, kinds):
    return hashlib.sha256(",".join(f"{k}:{s}:{e}" for s, _, k, e in sorted((s, kinds.index(k), k, e) for k, s, e in found)).encode()).hexdigest()


def plain_secrets(text):
    names = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_?key"))
    found = [("assign", *m.span()) for m in re.finditer(rf"""({names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return found + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]


def luhn(digits):
    double = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in double) % 10 == 0


def plain_personal_data(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub(r"\D", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(re.sub(r"\D", "", m[0])) <= 15]


def random_texts(parts, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 30))) for _ in range(400)]


def check(report, texts, plain, kinds):
    got = {r.doc_id: r for r in report.collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = plain(text or "")
        assert got[i].base_sha256 == digest(want, kinds), text
        assert [got[i][f"n_{k}"] for k in kinds] == [sum(x[0] == k for x in want) for k in kinds]
        named = {tuple(s.split(":")) for s in got[i].spans.split(",") if s}
        assert {(k, str(s), str(e)) for k, s, e in want} <= named


def as_documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, id string, spans string")


def test_fixed_credential_rules(spark):
    parts = ["password", "Token", "API_KEY", "apikey", "ſecret", "toKen", "=", ":", " ", '"', "'", "abc123", "x.y", "AKIA", "ABCDEFGH1234", "0123456789abcdef", "é", "😀", "\n"]
    texts = [None, "", "token=" + "a" * 50_000, *random_texts(parts, 3)]
    check(secrets.report(as_documents(spark, texts)), texts, plain_secrets, list(secrets.BASE_KINDS))


def test_learned_formats_find_held_out_credentials(spark):
    rng = random.Random(4)

    def made_up():
        return "ghx_" + "".join(rng.choice(LETTERS) + rng.choice("0123456789") for _ in range(15))

    known = [("service", made_up()) for _ in range(200)]
    hidden = [made_up() for _ in range(100)]
    ordinary = ["version-2024-release", "chapter_12_of_the_book", "2026-01-05/2026-03-31", "internationalisation2"]
    texts = [f"the key {h} is here" for h in hidden] + [f"see {o} there" for o in ordinary]
    found = secrets.detect(as_documents(spark, texts), known).collect()
    hits = {r.id for r in found if r.spans}
    assert len(hits & set(range(100))) >= 90
    assert not hits & set(range(100, len(texts)))


def test_fixed_personal_data_rules(spark):
    parts = ["ann", "@", "b-c", ".com", ".", "+", "1", "44", "4111 1111 1111 1111", "5500-0000-0000-0004", "192.168", "256", "00", " ", "-", "(", ")", "é", "😀", "%", "7", "\n"]
    texts = [None, "", "1" * 20_000, "a" * 20_000 + "@", *random_texts(parts, 5)]
    check(personal_data.report(as_documents(spark, texts)), texts, plain_personal_data, list(personal_data.ALWAYS))


def test_checksums_and_context():
    account = "GB82 WEST 1234 5698 7654 32"
    assert [x[0] for x in personal_data.find_spans(f"account {account}")] == ["iban"]
    assert personal_data.find_spans(account.replace("82", "83")) == []
    assert personal_data.find_spans("ssn 123-45-6789")[0][0] == "national_id"
    assert personal_data.find_spans("part 123-45-6789") == []
