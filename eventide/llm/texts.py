"""Read texts out of Arrow batches as flat byte arrays."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

#: Bytes of text handled at once.  A longer text is handled alone.
PIECE_BYTES = 1 << 21

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``documents`` table of ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def pieces(batches: Iterable[pa.RecordBatch], size: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield rows with the UTF-8 bytes of their ``text`` end to end and where each starts.

    The last entry of the starts is the total length.  A null text is empty.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        column = pc.fill_null(batch.column("text"), "").cast(pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
        row = 0
        while row < len(column):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
            yield batch.slice(row, end - row), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
            row = end


def words(flat: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts and ends, and the first word of each text.

    A word is a run of bytes other than space and 0x09 to 0x0D within one text.
    """
    inside = ~_SPACE[flat]
    before = np.zeros(len(flat), dtype=bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(flat), dtype=bool)
    after[:-1] = inside[1:]
    cuts = starts[:-1][np.diff(starts) > 0]
    before[cuts] = False
    after[cuts[1:] - 1] = False
    first = np.flatnonzero(inside & ~before)
    return first, np.flatnonzero(inside & ~after) + 1, np.searchsorted(first, starts)


def release_memory() -> None:
    """Give the memory of freed arrays back to the system, where the C library can.

    Spark keeps Python workers from task to task; what they hold on to is missing
    in later stages.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def releasing(work: Callable[[pa.Table, pa.Table], pa.Table]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """``work`` on a pair of groups, followed by :func:`release_memory`."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        try:
            return work(left, right)
        finally:
            release_memory()

    return run
