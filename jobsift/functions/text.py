"""Text expressions with Python's Unicode semantics, evaluated inside the JVM.

Python's ``str.isspace`` set is the Unicode White_Space property plus the
information separators U+001C..U+001F. Java's ``(?U)\\s`` covers the first part,
so the class below adds the separators; ``btrim`` takes the same set as a
character list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsift.functions import vocab

# Every character Python's str.strip() and re's \s treat as white space.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"

# Line boundaries of Python's str.splitlines().
LINE_BREAK = r"\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x85\u2028\u2029]"

# JavaScript's String.prototype.trim() set (also its regex \s).
JS_WHITESPACE = (
    "\t\n\x0b\x0c\r \xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)
JS_WS_CLASS = r"[\t\n\x0b\x0c\r \xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_strip(c: Column | str) -> Column:
    """``str.strip()``: remove Unicode white space at both ends."""
    return F.btrim(col_(c), F.lit(PY_WHITESPACE))


def js_trim(c: Column | str) -> Column:
    """JavaScript ``trim()``."""
    return F.btrim(col_(c), F.lit(JS_WHITESPACE))


def collapse_whitespace(c: Column | str) -> Column:
    """Each run of Unicode white space becomes one space."""
    return F.regexp_replace(col_(c), WHITESPACE_RUN, " ")


def normalize_text(c: Column | str) -> Column:
    """Lower-case, collapse white-space runs, strip: the fingerprint's input."""
    return py_strip(collapse_whitespace(F.lower(col_(c))))


def fingerprint(c: Column | str) -> Column:
    """SHA-256 hex of the normalised text: equal for case and spacing variants."""
    return F.sha2(normalize_text(c), 256)


def text_sha256(c: Column | str) -> Column:
    """SHA-256 hex of the exact UTF-8 text (the key of recorded model replies)."""
    return F.sha2(col_(c), 256)


def decode_utf8(c: Column | str) -> Column:
    """Strict UTF-8 decoding of bytes; NULL when any byte sequence is invalid.

    Line endings become LF as in text-mode reading (CRLF and lone CR); a
    leading byte order mark is kept.
    """
    text = F.expr("try_validate_utf8(cast({} as string))".format(_sql(c)))
    return F.regexp_replace(text, r"\r\n?", "\n")


def _sql(c: Column | str) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("decode_utf8 takes a column name")


def capture_date(name: Column | str) -> Column:
    """The date text of a leading ``ODE_YYYY-MM-DD_`` in a file name, else NULL."""
    return F.nullif(F.regexp_extract(col_(name), r"^ODE_(\d{4}-\d{2}-\d{2})_", 1), F.lit(""))


def is_capture_name(name: Column | str) -> Column:
    """Whether a base name matches the capture glob ``ODE_*.txt`` (case-sensitive)."""
    n = col_(name)
    return (
        n.startswith(vocab.CAPTURE_PREFIX)
        & n.endswith(vocab.CAPTURE_SUFFIX)
        & ~n.contains("/")
    )
