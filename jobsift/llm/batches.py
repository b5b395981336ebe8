"""Arrow helpers shared by the text operators.

The operators hand whole tables to Spark and process each partition as a stream
of small record batches, so a task's memory is bounded by one slice of text plus
the longest single document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.session import ship_package

SLICE_BYTES = 2 << 20


def slices(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``limit`` bytes (one row at least)."""
    rows = batch.num_rows
    if rows == 0:
        return
    step = max(1, min(rows, int(rows * limit / max(batch.nbytes, 1))))
    for start in range(0, rows, step):
        yield batch.slice(start, step)


def map_slices(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | T.StructType, limit: int = SLICE_BYTES) -> DataFrame:
    """Apply ``function`` to every slice of ``df``, of about ``limit`` bytes, inside the tasks."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit):
                yield function(part)

    return df.mapInArrow(run, schema)


def keyed_texts(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Only the id and the text of each row, as ``id`` and ``text``; other columns never matter."""
    return df.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").cast("string").alias("text"))


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the ``rows + 1`` offsets of its rows (null: empty)."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    every = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return every[offsets[0]: offsets[-1]], offsets - offsets[0]


def dealt(shard: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each shard with rows, its share of every column packed as bytes.

    Packing keeps a shuffle of very many small records cheap; ``unpacked`` reverses it.
    """
    order = np.argsort(shard, kind="stable")
    present, cuts = np.unique(shard[order], return_index=True)
    cuts = [*cuts.tolist(), len(order)]
    parts = [pa.array([c[order[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(present.astype(np.int64)), *parts], ["shard", *columns])


def unpacked(table: pa.Table, kinds: dict[str, type]) -> list[np.ndarray]:
    """The whole columns of a shard."""
    return [np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in kinds.items()]
