"""Remove word windows that already stand in an earlier document.

A window is a number of consecutive words of one document.  Each word covered
by a window whose word sequence also starts in a document with a smaller
``doc_id`` is removed.

1. Every partition fills a count-min sketch with its windows, by the rolling
   hash at each window's anchor (:mod:`eventide.llm.anchors`): equal windows
   have equal anchors, so the merged sketch never underestimates a window.
2. A second pass keeps the windows estimated to repeat.  Those are grouped
   exactly, first as whole runs of windows, then window by window where runs
   overlap in part.

The sketch has a fixed size.  When a corpus outgrows it, more windows reach the
exact grouping and none is lost; ``cells`` sets the size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm import spans
from eventide.llm.anchors import BYTE_TOKENS, Rolling, Runs, mix, second_hash, tiled_runs
from eventide.llm.scratch import Scratch
from eventide.llm.texts import pieces, words

_SLICE = 1 << 20  # cells that travel together when sketches are merged


def _word_tokens(flat: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    return Rolling(BYTE_TOKENS[flat]).spans(first, end)


def _runs(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Runs]]:
    for rows, flat, starts in pieces(batches):
        first, end, of_text = words(flat, starts)
        for runs in tiled_runs(_word_tokens(flat, first, end), of_text, window, max(1, window // 4)):
            yield rows, of_text, runs


def _cells(gram: np.ndarray, cells: int) -> list[np.ndarray]:
    """The cell of each gram in every row of the sketch."""
    return [(h % np.uint64(cells)).astype(np.int64) + i * cells for i, h in enumerate((gram, mix(gram ^ np.uint64(0x5BD1E995))))]


def repeated_cells(docs: DataFrame, window: int, cells: int) -> np.ndarray:
    """Sketch all windows and return, as packed bits, the cells counted twice or more."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * cells, dtype=np.uint8)
        for _, _, runs in _runs(batches, window):
            for at in _cells(runs.gram, cells):
                found, n = np.unique(at, return_counts=True)
                counts[found] = np.minimum(counts[found] + np.minimum(n, 2), 2)
        for i in range(0, len(counts), _SLICE):
            if counts[i : i + _SLICE].any():
                yield pa.RecordBatch.from_pydict({"slice": [i], "counts": [counts[i : i + _SLICE].tobytes()]})

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                own = np.frombuffer(counts, dtype=np.uint8)
                merged[i] = np.minimum(merged[i] + own, 2) if i in merged else own
        for i, counts in merged.items():
            yield pa.RecordBatch.from_pydict({"slice": [i], "counts": [np.packbits(counts > 1).tobytes()]})

    schema = "slice long, counts binary"
    repeated = np.zeros(2 * cells // 8, dtype=np.uint8)
    for row in docs.select("text").mapInArrow(sketch, schema).repartition("slice").mapInArrow(merge, schema).toLocalIterator():
        bits = np.frombuffer(row["counts"], dtype=np.uint8)
        repeated[row["slice"] // 8 : row["slice"] // 8 + len(bits)] = bits
    return repeated


def remove_repeated_windows(docs: DataFrame, window: int = 50, cells: int = 1 << 25) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words joined by one space.

    Words are runs of characters other than space and 0x09 to 0x0D.  A null or
    empty text, and one shorter than a window, loses nothing.  Windows repeated
    within one document only are kept, and so are those of rows that share a
    ``doc_id``.  A document without ``doc_id`` has no place in the order: it
    loses nothing and takes nothing from others.  ``cells`` (a multiple of 8)
    is the width of the sketch; it never changes the result.
    """
    if not 0 < window < spans.MAX_WINDOW or cells % 8:
        raise ValueError(f"window must be 1 to {spans.MAX_WINDOW - 1} words and cells a multiple of 8")
    spark = docs.sparkSession
    scratch = Scratch(spark, "repeated-windows")
    docs = spans.numbered(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), scratch)
    sketch = spark.sparkContext.broadcast(repeated_cells(docs, window, cells))

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = sketch.value
        for rows, of_text, runs in _runs(batches, window):
            keep = np.ones(len(runs.gram), dtype=bool)
            for at in _cells(runs.gram, cells):
                keep &= (repeated[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 > 0
            text = runs.text[keep]
            begin = of_text[text]
            yield pa.RecordBatch.from_pydict(
                {
                    "gram": runs.gram[keep].view(np.int64),
                    "content": runs.content[keep].view(np.int64),
                    "doc_id": rows.column("doc_id").take(pa.array(text)),
                    "row_id": rows.column("row_id").take(pa.array(text)),
                    "run": spans.pack(runs.first[keep] - begin, runs.last[keep] - begin),
                }
            )

    found = scratch.save(
        docs.where("doc_id is not null").mapInArrow(candidates, "gram long, content long, doc_id long, row_id long, run long"), "candidates"
    )
    # A run whose every window stands in an earlier document goes whole.  The
    # first document with a run may still share some windows with other runs
    # around the same anchor; only those are compared one by one.
    owners = found.groupBy("gram", "content").agg(F.min("doc_id").alias("owner"))
    several = owners.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram", F.lit(True).alias("several"))
    judged = (
        found.join(owners.join(several, "gram", "left"), ["gram", "content"])
        .where("doc_id > owner or several")
        .select("row_id", "run", (F.col("doc_id") > F.col("owner")).alias("repeated"))
    )
    judged = scratch.save(judged, "judged")

    def single(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, flat, starts in pieces(batches):
            first, end, of_text = words(flat, starts)
            runs, row = spans.listed(rows)
            if not len(runs):
                continue
            a, b, _ = spans.unpack(runs)
            row, at = np.repeat(row, b - a + 1), _steps(a, b)
            tokens = _word_tokens(flat, first, end)
            start = at + of_text[row]
            yield pa.RecordBatch.from_pydict(
                {
                    "h1": Rolling(tokens).spans(start, start + window).view(np.int64),
                    "h2": second_hash(tokens).spans(start, start + window).view(np.int64),
                    "doc_id": rows.column("doc_id").take(pa.array(row)),
                    "row_id": rows.column("row_id").take(pa.array(row)),
                    "run": spans.pack(at, at),
                }
            )

    windows = spans.with_runs(docs, judged.where("not repeated")).mapInArrow(single, "h1 long, h2 long, doc_id long, row_id long, run long")
    first_seen = windows.groupBy("h1", "h2").agg(F.min("doc_id").alias("owner"))
    repeated = windows.join(first_seen, ["h1", "h2"]).where("doc_id > owner").select("row_id", "run")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, flat, starts in pieces(batches):
            first, end, of_text = words(flat, starts)
            runs, row = spans.listed(rows)
            a, b, _ = spans.unpack(runs)
            gone = spans.covered(a + of_text[row], b + of_text[row], window, len(first))
            before = np.concatenate([[0], np.cumsum(gone)])
            whole = flat.tobytes()
            kept = []
            for i in range(rows.num_rows):
                if before[of_text[i]] == before[of_text[i + 1]]:
                    kept.append(b" ".join(whole[starts[i] : starts[i + 1]].split()))
                else:
                    stay = np.flatnonzero(~gone[of_text[i] : of_text[i + 1]]) + of_text[i]
                    kept.append(b" ".join([whole[x:y] for x, y in zip(first[stay].tolist(), end[stay].tolist(), strict=True)]))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": rows.column("doc_id"),
                    "n_words": np.diff(of_text),
                    "n_removed": before[of_text[1:]] - before[of_text[:-1]],
                    "text": pa.array(kept, pa.binary()).cast(pa.string()),
                }
            )

    gone = judged.where("repeated").select("row_id", "run").unionByName(repeated)
    return spans.with_runs(docs, gone).mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


def _steps(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """``first .. last`` of every pair, end to end."""
    counts = last - first + 1
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)
