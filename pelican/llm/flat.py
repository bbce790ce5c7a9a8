"""Whole-text work in tasks: Arrow batches cut by text size and seen as flat NumPy arrays.

Spark bounds an Arrow batch by rows, so a batch of long texts can be large. The helpers here cut
each batch into runs of rows with a bounded number of text bytes (one longer text forms a run of
its own) and hand each run to a function that works on all its texts at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ..session import ship_package

RUN_BYTES = 2_000_000


def runs(column: pa.Array, limit: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``column`` (text, or lists) that hold about ``limit`` bytes or values each."""
    n = len(column)
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + n + 1] if n else np.zeros(1)
    start = 0
    while start < n:
        stop = int(np.searchsorted(ends, int(ends[start]) + limit, "right")) - 1
        stop = min(n, max(start + 1, stop))
        yield start, stop
        start = stop


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offsets at which each starts and ends.

    A null counts as an empty text.
    """
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + n + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def add_columns(df: DataFrame, column: str, compute: Callable[[pa.Array], list[pa.Array]], fields: str,
                drop: tuple[str, ...] = (), limit: int = RUN_BYTES) -> DataFrame:
    """Add the columns ``fields`` (a schema in DDL) that ``compute`` derives from ``column``.

    ``compute`` gets a run of rows at a time, of about ``limit`` bytes (or list values). All other columns pass through, except those in
    ``drop``; an input column with the name of a new one is replaced, as with ``withColumn``.
    """
    ship_package(df.sparkSession)
    new = StructType.fromDDL(fields)
    gone = {name.lower() for name in new.names} | {name.lower() for name in drop}
    kept = [name for name in df.columns if name.lower() not in gone]
    source = next(i for i, name in enumerate(df.columns) if name.lower() == column.lower())
    places = [i for i, name in enumerate(df.columns) if name in kept]
    names = kept + new.names

    def work(batches):
        for batch in batches:
            for start, stop in runs(batch.column(source), limit):
                part = batch.slice(start, stop - start)
                made = compute(part.column(source))
                yield pa.RecordBatch.from_arrays([part.column(i) for i in places] + made, names=names)
        pa.default_memory_pool().release_unused()  # Python workers live on after a task

    return df.mapInArrow(work, StructType([df.schema[i] for i in places] + new.fields))


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A list column from its flat values and the length of each row's list."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer (xor-shifts and odd multipliers): every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_POWER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every white-space separated word, A-Z taken as a-z, and words per text."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    lower = data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = solid[cuts]  # a text's first word doesn't continue the text before it
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    # Sum of byte * power**position over each word, shifted back to position 0.
    terms = np.where(solid, lower.astype(np.uint64) + np.uint64(1), np.uint64(0)) * _powers(_POWER, len(data))
    sums = np.add.reduceat(terms, starts)
    back = _powers(pow(_POWER, -1, 2**64), len(data))[starts]
    counts = np.diff(np.searchsorted(starts, offsets))
    return mixed(sums * back), counts
