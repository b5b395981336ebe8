"""Find credentials in texts: fixed rules plus formats learned from labelled credentials.

The fixed rules report assignments (``token = "…"``), access key ids and long hex
strings. Credentials they find in a bounded sample of documents (or any labelled
list) train one probabilistic automaton per kind, and every other long token of every
text is scored by the best automaton: those at least as likely as nearly all labelled
credentials are reported as kind ``format``. A null or empty text has no spans; with
no labelled credential only the fixed rules apply; repeated rows each get their own
result; columns other than the id and the text are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm import spans
from jobsift.llm.automata import FormatAutomaton
from jobsift.llm.batches import keyed_texts, map_slices

BASE_KINDS = ("assign", "access", "hex")
ORDER = {"assign": 0, "access": 1, "hex": 2, "format": 3}
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")

# Bounds of the training sample: documents searched and credentials kept of each kind.
SAMPLE_DOCUMENTS = 20_000
SAMPLE_CREDENTIALS = 400
# Share of the labelled credentials that may score below the reporting threshold.
MISSED_SHARE = 0.02

# Symbols of the automata: the character classes that tell formats apart.
CLASSES = str.maketrans(
    "bcdefghijklmnopqrstuvwxyz" + "BCDEFGHIJKLMNOPQRSTUVWXYZ" + "123456789",
    "aaaaa" + "g" * 20 + "AAAAA" + "G" * 20 + "0" * 9,
)


def base_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Matches of the fixed rules as (kind, start, end, credential)."""
    found = [("assign", *m.span(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]


def learn_formats(labelled: Iterable[tuple[str, str]]) -> list[tuple[FormatAutomaton, float]]:
    """One automaton per kind of (kind, credential) pairs, with its reporting threshold."""
    by_kind: dict[str, list[str]] = {}
    for kind, credential in labelled:
        by_kind.setdefault(kind, []).append(credential.translate(CLASSES))
    formats = []
    for _, examples in sorted(by_kind.items()):
        automaton = FormatAutomaton(sorted(examples))
        scores = sorted(map(automaton.score, examples))
        formats.append((automaton, scores[int(len(scores) * MISSED_SHARE)]))
    return formats


def find_secrets(text: str | None, formats: list[tuple[FormatAutomaton, float]]) -> list[tuple[str, int, int, float]]:
    """All spans of one text as (kind, start, end, score), ordered by start then kind."""
    if not text:
        return []
    base = base_spans(text)
    found = [(kind, start, end, 1.0) for kind, start, end, _ in base]
    for m in CANDIDATE.finditer(text):
        token = m[0]
        if not (any(c.isdigit() for c in token) and any(c.isalpha() for c in token)):
            continue
        if any(s < m.end() and m.start() < e for _, s, e, _ in base):
            continue
        shape = token.translate(CLASSES)
        margin = max((a.score(shape) - least for a, least in formats), default=-1.0)
        if margin >= 0:
            found.append(("format", *m.span(), 1.0 / (1.0 + 2.0 ** -margin)))
    return sorted(found, key=lambda s: (s[1], ORDER[s[0]]))


def labelled_credentials(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> list[tuple[str, str]]:
    """(kind, credential) pairs of the fixed rules from at most ``SAMPLE_DOCUMENTS`` documents.

    The documents are those with the smallest hashes of their ids, so the sample
    doesn't depend on the partitioning. At most ``SAMPLE_CREDENTIALS`` of each kind
    reach the driver.
    """
    texts = keyed_texts(df, id_column, text_column)
    chosen = texts.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCUMENTS)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [(k, c) for t in batch["text"].to_pylist() if t for k, _, _, c in base_spans(t) if len(c) <= 200]
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.string()) for i in (0, 1)], ["kind", "credential"])

    found = map_slices(texts.join(F.broadcast(chosen), "id", "left_semi"), run, "kind string, credential string").distinct()
    rows = None
    for kind in BASE_KINDS:
        of_kind = found.where(F.col("kind") == kind).orderBy(F.xxhash64("credential"), "credential").limit(SAMPLE_CREDENTIALS)
        rows = of_kind if rows is None else rows.unionAll(of_kind)
    return [(r.kind, r.credential) for r in rows.collect()]


def detect(df: DataFrame, labelled: Iterable[tuple[str, str]] | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of every row: ``id``, ``spans`` (array of kind, start, end, score)."""
    formats = learn_formats(labelled_credentials(df, id_column, text_column) if labelled is None else labelled)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return spans.as_batch(batch["id"], [find_secrets(t, formats) for t in batch["text"].to_pylist()])

    return map_slices(keyed_texts(df, id_column, text_column), run, spans.SCHEMA)


def report(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row the number of spans of each fixed rule, their checksum, and all spans as text."""
    return spans.summary(detect(df, None, id_column, text_column), id_column, BASE_KINDS)
