"""File exports of the offers: a CSV of every offer and a brief of reports.

CSV: UTF-8 with a byte order mark, a header row, fields quoted only when
they hold a comma, a quote or a line break, inner quotes doubled, CRLF line
ends, NULL and empty text as empty fields. Rows are range-partitioned by id,
so part files in name order hold ascending ids; ``single_file`` asks for one
file (written by one task, streaming rows in order).

Brief: one UTF-8 text file of report blocks in rank order, separated by a
blank line, 80 ``=`` and a blank line. No matching offer writes no file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions import labels

CSV_COLUMNS = (
    "id", "title", "company", "agency", "location", "url", "work_mode", "salary",
    "priority", "score", "status", "captured_at", "source_file", "action",
)

BOM = "\ufeff"

BRIEF_SEPARATOR = "\n\n" + "=" * 80 + "\n\n"


def csv_rows(view: DataFrame) -> DataFrame:
    """The exported columns, with the action ('' for a NULL score)."""
    cols = [F.col(c) for c in CSV_COLUMNS[:-1]]
    return view.select(*cols, F.coalesce(labels.action("score"), F.lit("")).alias("action"))


def csv_field(c: str) -> Column:
    """A value as a CSV field, quoted only where it must be."""
    value = F.coalesce(F.col(c).cast("string"), F.lit(""))
    return F.when(value.rlike('[",\r\n]'), F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(value)


def write_csv(view: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the offers CSV (ordered by id) to the folder ``path``.

    The lines are put together here and written as text, because Spark's CSV writer
    would turn every line break inside a field into the one that ends the lines.
    """
    header = BOM + ",".join(CSV_COLUMNS)
    rows = csv_rows(view)
    if rows.isEmpty():
        lines = view.sparkSession.createDataFrame([(header,)], "value string").coalesce(1)
    else:
        ordered = rows.repartition(1).sortWithinPartitions("id") if single_file else rows.orderBy("id")
        line = F.concat_ws(",", *map(csv_field, CSV_COLUMNS))
        # Every file starts with the header: the first row of a partition has no low bits.
        first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
        lines = ordered.select(F.when(first, F.concat(F.lit(header + "\r\n"), line)).otherwise(line).alias("value"))
    lines.write.mode("overwrite").option("encoding", "UTF-8").option("lineSep", "\r\n").text(path)


def write_brief(blocks: DataFrame, path: str) -> bool:
    """Write ``blocks`` (position, block) as one text file in position order.

    Returns False, writing nothing, when there is no block. The separator is
    put in front of every block but the first, so it only stands between
    blocks; the text writer ends the file with one line feed.
    """
    if blocks.isEmpty():
        return False
    sep_before = BRIEF_SEPARATOR[1:]
    text = F.when(F.col("position") == 1, F.col("block")).otherwise(F.concat(F.lit(sep_before), F.col("block")))
    (
        blocks.repartition(1).sortWithinPartitions("position").select(text.alias("value"))
        .write.mode("overwrite").option("encoding", "UTF-8").text(path)
    )
    return True
