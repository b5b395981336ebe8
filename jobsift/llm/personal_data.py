"""Find personal data: patterns propose spans, checksums confirm them, context scores them.

Every span has a kind, code point offsets (end exclusive) and a score in 0..1. Email
addresses, IPv4 addresses, payment cards (Luhn) and international phone numbers are
always reported once their own rule holds; bank accounts (IBAN, mod 97) and national
id numbers are reported when their score reaches ``ACCEPT``, which nearby context
words can raise. A null or empty text has no spans; repeated rows each get their
own result; columns other than the id and the text are ignored.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame

from jobsift.llm import spans
from jobsift.llm.batches import keyed_texts, map_slices

KINDS = {"email": 0, "ip": 1, "card": 2, "phone": 3, "iban": 4, "national_id": 5}
ALWAYS = ("email", "ip", "card", "phone")
ACCEPT = 0.6
CONTEXT_CHARS = 40

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){13,}")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

# Words that make a proposed span more likely to be what its kind says.
CONTEXT = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "credit", "debit", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "transfer"),
    "national_id": ("ssn", "social", "security", "identity", "passport"),
}
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "national_id": 0.4}
CONTEXT_BONUS = 0.3


def luhn(digits: str) -> bool:
    """The payment card checksum: every second digit from the right counts double."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(account: str) -> bool:
    """The bank account checksum: country and check digits last, letters as 10 to 35."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from each ``@`` so that long runs stay linear."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append((start, domain.end()))
            free = domain.end()
        else:
            free = max(free, at + 1)
        at = text.find("@", free)
    return found


def accounts(text: str) -> list[tuple[int, int]]:
    """Bank accounts: of each proposal the longest beginning that ends a word and passes mod 97."""
    found = []
    for m in IBAN.finditer(text):
        for end in range(m.end(), m.start() + 14, -1):
            if text[end - 1] == " " or (end < len(text) and text[end].isascii() and text[end].isalnum()):
                continue
            compact = text[m.start():end].replace(" ", "")
            if 15 <= len(compact) <= 34 and mod97(compact):
                found.append((m.start(), end))
                break
    return found


def proposals(text: str) -> list[tuple[str, int, int]]:
    """Spans of all kinds whose own rule or checksum holds."""
    found = [("email", *s) for s in emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    found += [("iban", *s) for s in accounts(text)]
    found += [("national_id", *m.span()) for m in NATIONAL_ID.finditer(text)]
    return found


def score(text: str, kind: str, start: int, end: int) -> float:
    """The kind's base score, raised when one of its context words stands nearby."""
    near = (text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]).lower()
    words = set(re.findall(r"[a-z]+", near))
    return min(1.0, BASE_SCORE[kind] + CONTEXT_BONUS * any(w in words for w in CONTEXT[kind]))


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """All accepted spans of one text as (kind, start, end, score), ordered by start.

    An account or id number inside another accepted span is not reported again.
    """
    if not text:
        return []
    scored = [(k, s, e, score(text, k, s, e)) for k, s, e in proposals(text)]
    sure = sorted((x for x in scored if x[0] in ALWAYS), key=lambda x: x[1])
    starts = [x[1] for x in sure]
    extra = [
        x for x in scored
        if x[0] not in ALWAYS and x[3] >= ACCEPT
        and not any(y[1] < x[2] and x[1] < y[2] for y in sure[max(0, bisect_right(starts, x[1]) - 4): bisect_right(starts, x[2])])
    ]
    return sorted(sure + extra, key=lambda x: (x[1], KINDS[x[0]]))


def detect(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of every row: ``id``, ``spans`` (array of kind, start, end, score)."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return spans.as_batch(batch["id"], [find_spans(t) for t in batch["text"].to_pylist()])

    return map_slices(keyed_texts(df, id_column, text_column), run, spans.SCHEMA)


def report(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row the number of spans of each always-reported kind, their checksum, and all spans as text."""
    return spans.summary(detect(df, id_column, text_column), id_column, ALWAYS)
