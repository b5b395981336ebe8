"""SQL fragments for DuckDB that state the text rules the jobs implement.

They are the building blocks of the SQL statements of results kept beside
each job and used by the tests: Python's white-space set, its line breaks,
the capture inbox selection, strict decoding and the fingerprint.
"""

# Python's str.strip()/str.split() white space as a regular-expression class.
WS_CLASS = r"[\s\x0b\x1c-\x1f\x85\p{Z}]"

# Python's str.splitlines() boundaries.
LINE_BREAKS = r"\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x85\x{2028}\x{2029}]"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def fingerprint(expr: str) -> str:
    collapsed = f"regexp_replace(lower({expr}), '{WS_CLASS}+', ' ', 'g')"
    return f"sha256({strip(collapsed)})"


# Latest version of every inbox capture file, decoded (NULL when not UTF-8).
INBOX_CTE = r"""
inbox AS (
  SELECT file_id, source_file, path, modified_ts, content AS raw,
         regexp_replace(try(decode(content)), '\r\n?', chr(10), 'g') AS content
  FROM (
    SELECT *, substr(path, 7) AS source_file,
           row_number() OVER (PARTITION BY path ORDER BY modified_ts DESC, file_id DESC) AS rn
    FROM capture_files
    WHERE starts_with(path, 'inbox/') AND strpos(substr(path, 7), '/') = 0
      AND starts_with(substr(path, 7), 'ODE_') AND ends_with(path, '.txt')
  ) WHERE rn = 1
)"""

# Marker position (1-based in content) of the first LF DESCRIPTION:, 0 if there is none.
MARKER_POS = "strpos(content, chr(10) || 'DESCRIPTION:')"

DESCRIPTION = f"(CASE WHEN {MARKER_POS} > 0 THEN {strip(f'substr(content, {MARKER_POS} + 13)')} ELSE '' END)"

HEADER = f"(CASE WHEN {MARKER_POS} > 0 THEN substr(content, 1, {MARKER_POS} - 1) ELSE content END)"


def header_field(key: str) -> str:
    tag = key + ":"
    lines = f"regexp_split_to_array({HEADER}, '{LINE_BREAKS}')"
    last = f"list_filter({lines}, lambda l: starts_with(l, '{tag}'))[-1]"
    return f"coalesce({strip(f'substr({last}, {len(tag) + 1})')}, '')"


# Staged batch: decodable inbox files whose name is not stored, with fields.
BATCH_CTE = INBOX_CTE + f""",
batch AS (
  SELECT source_file, content, {DESCRIPTION} AS description
  FROM inbox
  WHERE content IS NOT NULL
    AND source_file NOT IN (SELECT source_file FROM stored_offers WHERE source_file IS NOT NULL)
)"""
