"""Runs of windows found in one pass over the texts and applied in another.

A run of windows is one 64-bit integer: its first window, how many more follow
and where its anchor is.  Per document the runs travel as one array, and only
they are shuffled between the passes, not the windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.scratch import Scratch

_BITS = 12  # a run and its anchor lie within one window's length
MAX_WINDOW = 1 << _BITS


def pack(first: np.ndarray, last: np.ndarray, anchor: np.ndarray | None = None) -> np.ndarray:
    """One integer for each run of windows ``first .. last``."""
    offset = 0 if anchor is None else anchor - first
    return (first.astype(np.int64) << (2 * _BITS)) | ((last - first) << _BITS) | offset


def unpack(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``first``, ``last`` and ``anchor`` of each packed run."""
    first = runs >> (2 * _BITS)
    return first, first + ((runs >> _BITS) & (MAX_WINDOW - 1)), first + (runs & (MAX_WINDOW - 1))


def numbered(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``docs`` with ``row_id``, which no two rows share; it is null where ``doc_id`` is.

    It equals ``doc_id`` unless rows share one.  Then all rows are numbered, and
    written, as numbers would change if they were worked out again.
    """
    shared = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
    if shared.isEmpty():
        return docs.withColumn("row_id", F.col("doc_id"))
    return scratch.save(docs.withColumn("row_id", F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id())), "rows")


def with_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """``docs`` with column ``runs``: the array of each document's runs, or null.

    Every document is kept.  The hint spares a sort of the texts; both sides are
    shuffled by ``row_id``, so a plan that calls this twice shuffles ``docs`` once.
    """
    grouped = runs.groupBy(F.col("row_id").alias("_run_row")).agg(F.collect_list("run").alias("runs"))
    return docs.join(grouped.hint("shuffle_hash"), F.col("row_id") == F.col("_run_row"), "left").drop("_run_row")


def listed(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All packed runs of a batch made by :func:`with_runs`, and the row of each."""
    column = batch.column("runs")
    counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.repeat(np.arange(len(counts)), counts)


def covered(first: np.ndarray, last: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` tokens lie in a window of ``length`` that starts in a run."""
    steps = np.zeros(n + 1, dtype=np.int64)
    np.add.at(steps, first, 1)
    np.add.at(steps, last + length, -1)
    return np.cumsum(steps[:-1]) > 0
