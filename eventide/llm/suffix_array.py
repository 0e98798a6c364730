"""Remove byte strings that stand in more than one place, by a sparse suffix array.

Each byte covered by a string of ``length`` bytes that also starts anywhere
else, in the same document or another, is removed.

Sorting every suffix of a corpus is not needed.  Equal strings have equal
anchors (:mod:`eventide.llm.anchors`), so it is enough to sort the suffixes that
start at anchors, about one in seventy:

1. Splitters sampled from all anchors range-partition the suffixes by their
   leading bytes.  Each bucket sorts its own by multikey quicksort, and
   neighbours that agree tell which runs of strings repeat.
2. Where neighbours agree only in part, the strings of the run are compared one
   by one, again range-partitioned and sorted.
3. A group of equal suffixes may be cut by a bucket's boundary, however many
   there are.  Strings of such groups are compared across all boundaries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm import spans
from eventide.llm.anchors import BYTE_TOKENS, Rolling, mix, second_hash, tiled_runs
from eventide.llm.scratch import Scratch
from eventide.llm.texts import pieces

_BLOCK = 16  # strings compared together: all of them hold the same core
_SIDE = _BLOCK - 1  # bytes on each side of the core that only some of them hold
_U64 = np.uint64


def multikey_sort(keys: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows by several keys; return their order and the group of each place.

    Multikey quicksort: rows are sorted by one key, and only rows that tie are
    then sorted by the next.  Rows with all keys equal form one group.
    """
    order = np.argsort(keys[0], kind="stable")
    new = np.ones(len(order), dtype=bool)
    new[1:] = keys[0][order[1:]] != keys[0][order[:-1]]
    for key in keys[1:]:
        tied = ~new
        tied[:-1] |= ~new[1:]
        places = np.flatnonzero(tied)
        if not len(places):
            break
        group = np.cumsum(new)[places]
        rows = order[places]
        again = np.lexsort((key[rows], group))
        rows = rows[again]
        order[places] = rows
        new[places[1:]] |= (group[1:] == group[:-1]) & (key[rows[1:]] != key[rows[:-1]])
    return order, np.cumsum(new) - 1


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def _leading(flat: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The four bytes at each place, as the high half of an integer that sorts like them."""
    return sum((flat[at + i].astype(_U64) << _U64(56 - 8 * i)) for i in range(4))


def _low(x: np.ndarray) -> np.ndarray:
    return x & _U64(0xFFFFFFFF)


def _anchored(length: int):
    gram = max(4, length // 3)

    def suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, flat, starts in pieces(batches):
            for runs in tiled_runs(flat, starts, length, gram, BYTE_TOKENS.__getitem__):
                begin = starts[runs.text]
                yield pa.RecordBatch.from_pydict(
                    {
                        "suffix": (_leading(flat, runs.anchor) | _low(runs.gram)).view(np.int64),
                        "content": runs.content.view(np.int64),
                        "doc_id": rows.column("doc_id").take(pa.array(runs.text)),
                        "run": spans.pack(runs.first - begin, runs.last - begin, runs.anchor - begin),
                    }
                )

    return suffixes


def _judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort one bucket of suffixes; tell repeated runs and those to compare string by string."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    suffix = _column(table, "suffix")
    order, same = multikey_sort([suffix, _column(table, "content")])
    group = np.cumsum(np.diff(suffix[order], prepend=suffix[order[0]]) != 0)
    first_of_same = np.diff(same, prepend=-1) > 0
    repeated = np.bincount(same)[same] > 1
    several = np.bincount(group, weights=first_of_same)[group] > 1
    at_edge = (group == 0) | (group == group[-1])
    # One run of each content speaks for all like it.
    compare = first_of_same & (several | at_edge)
    keep = repeated | compare
    rows = pa.array(order[keep])
    yield pa.RecordBatch.from_arrays(
        [table.column(c).take(rows).combine_chunks() for c in ("doc_id", "run")] + [pa.array(repeated[keep]), pa.array(compare[keep])],
        ["doc_id", "run", "repeated", "compare"],
    )


def _blocks(length: int):
    """Blocks of up to 16 strings around one core, with the bytes on its sides."""
    core = length - _SIDE

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, flat, starts in pieces(batches):
            runs, row = spans.listed(rows)
            if not len(runs):
                continue
            first, last, anchor = (x + starts[row] for x in spans.unpack(runs))
            low, high = (anchor - last) // _BLOCK, (anchor - first) // _BLOCK
            n = high - low + 1
            i = np.repeat(np.arange(len(n)), n)
            at = anchor[i] - _BLOCK * (np.arange(len(i)) - (np.cumsum(n) - n)[i] + low[i])
            padded = np.concatenate([np.zeros(16, np.uint8), flat, np.zeros(16, np.uint8)])
            left = np.ascontiguousarray(padded[(at + 15)[:, None] - np.arange(16)]).view("<u8")
            right = np.ascontiguousarray(padded[(at + core + 16)[:, None] + np.arange(16)]).view("<u8")
            tokens = BYTE_TOKENS[flat]
            yield pa.RecordBatch.from_pydict(
                {
                    "suffix": (_leading(flat, at) | _low(Rolling(tokens).spans(at, at + core))).view(np.int64),
                    "core": second_hash(tokens).spans(at, at + core).view(np.int64),
                    **{f"{side}{k}": np.ascontiguousarray(x[:, k]).view(np.int64) for side, x in (("l", left), ("r", right)) for k in (0, 1)},
                    "doc_id": rows.column("doc_id").take(pa.array(row[i])),
                    # The core's place, and the strings in the block: they start so many bytes before it.
                    "at": ((at - starts[row[i]]) << 8) | (np.maximum(at - last[i], 0) << 4) | np.minimum(at - first[i], _SIDE),
                }
            )

    return blocks


_BLOCK_SCHEMA = "suffix long, core long, l0 long, l1 long, r0 long, r1 long, doc_id long, at long"


def _masks(n: int) -> tuple[np.uint64, np.uint64]:
    """Masks for the first ``n`` of 16 bytes."""
    return tuple(_U64((1 << (8 * max(0, min(8, k)))) - 1) for k in (n, n - 8))


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the strings of one bucket of blocks; return runs that repeat within it.

    Strings of the first and last core may also stand in other buckets.  They
    are returned one by one with a key to compare them by.
    """
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    order, group = multikey_sort([_column(table, "suffix"), _column(table, "core")])
    at_edge = (group == 0) | (group == group[-1])
    keep = at_edge | (np.bincount(group)[group] > 1)
    order, group, at_edge = order[keep], group[keep].astype(_U64), at_edge[keep]
    if not len(order):
        return
    table = table.take(pa.array(order))
    sides = [_column(table, c).view(_U64) for c in ("l0", "l1", "r0", "r1")]
    doc, at = table.column("doc_id").combine_chunks(), _column(table, "at")
    place, least, most = at >> 8, (at >> 4) & 15, at & 15
    repeated = np.zeros((len(order), _BLOCK + 2), dtype=bool)
    for before in range(_BLOCK):
        rows = np.flatnonzero((least <= before) & (before <= most))
        own = [s[rows] & m for s, m in zip(sides, _masks(before) + _masks(_SIDE - before), strict=True)]
        by, same = multikey_sort([group[rows], *own])
        repeated[rows[by], before + 1] = np.bincount(same, minlength=1)[same] > 1 if len(same) else False
        edge = np.flatnonzero(at_edge[rows])
        if len(edge):
            key = _column(table, "core").view(_U64)[rows[edge]]
            other = _column(table, "suffix").view(_U64)[rows[edge]] + _U64(before)
            for x in own:
                key, other = mix(key ^ x[edge]), mix(other + x[edge])
            start = place[rows[edge]] - before
            yield _found(key.view(np.int64), other.view(np.int64), doc.take(pa.array(rows[edge])), spans.pack(start, start))
    steps = np.diff(repeated.astype(np.int8), axis=1)
    row, begin = np.nonzero(steps == 1)
    _, end = np.nonzero(steps == -1)
    zero = np.zeros(len(row), dtype=np.int64)
    # Strings that start further before the core come first in the text.
    yield _found(None, zero, doc.take(pa.array(row)), spans.pack(place[row] - end + 1, place[row] - begin))


def _found(key: np.ndarray | None, other: np.ndarray, doc: pa.Array, run: np.ndarray) -> pa.RecordBatch:
    keys = pa.nulls(len(run), pa.int64()) if key is None else pa.array(key)
    return pa.RecordBatch.from_arrays([keys, pa.array(other), doc, pa.array(run)], ["key", "other", "doc_id", "run"])


def remove_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Return every row of ``docs`` with what is left of its text.

    Columns: ``doc_id``, ``document`` (all columns of the row but ``text``),
    ``n_bytes``, ``kept`` (binary: the remaining bytes) and ``removed``, an
    array of ``start`` and ``end`` of each maximal removed stretch, in bytes.
    A null text is empty.  Texts shorter than ``length`` lose nothing.  A row
    that repeats another is one more place, so both lose what they share.  A
    row without ``doc_id`` loses nothing and takes nothing from others.
    """
    if not 4 * _BLOCK <= length < spans.MAX_WINDOW:
        raise ValueError(f"length must be {4 * _BLOCK} to {spans.MAX_WINDOW - 1} bytes")
    scratch = Scratch(docs.sparkSession, "repeated-strings")
    document = F.struct("doc_id", *[docs[c] for c in docs.columns if c not in ("doc_id", "text")])
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", document.alias("document"))
    # From here on, each row is a document of its own.
    docs = spans.numbered(docs, scratch).select(F.col("row_id").alias("doc_id"), "row_id", "text", "document")
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    suffixes = scratch.save(texts.mapInArrow(_anchored(length), "suffix long, content long, doc_id long, run long"), "suffixes")
    judged = suffixes.repartitionByRange("suffix", "content", "doc_id", "run").mapInArrow(
        _judge, "doc_id long, run long, repeated boolean, compare boolean"
    )
    judged = scratch.save(judged, "judged")
    scratch.drop("suffixes")
    blocks = spans.with_runs(docs, judged.where("compare").withColumnRenamed("doc_id", "row_id")).mapInArrow(_blocks(length), _BLOCK_SCHEMA)
    found = scratch.save(
        blocks.repartitionByRange("suffix", "core", "doc_id", "at").mapInArrow(_compare, "key long, other long, doc_id long, run long"),
        "found",
    )
    edges = found.where("key is not null")
    across = edges.groupBy("key", "other").agg(F.count("*").alias("n")).where("n > 1")
    gone = (
        judged.where("repeated").select("doc_id", "run")
        .unionByName(found.where("key is null").select("doc_id", "run"))
        .unionByName(edges.join(across, ["key", "other"], "left_semi").select("doc_id", "run"))
        .withColumnRenamed("doc_id", "row_id")
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, flat, starts in pieces(batches):
            runs, row = spans.listed(rows)
            first, last, _ = spans.unpack(runs)
            removed = spans.covered(first + starts[row], last + starts[row], length, len(flat))
            kept, cuts = [], []
            for i in range(rows.num_rows):
                own = removed[starts[i] : starts[i + 1]]
                kept.append(flat[starts[i] : starts[i + 1]][~own].tobytes())
                edges = np.flatnonzero(np.diff(own.astype(np.int8), prepend=0, append=0)).tolist()
                cuts.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)])
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("document"),
                    pa.array(np.diff(starts)),
                    pa.array(kept, pa.binary()),
                    pa.array(cuts, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                ],
                ["document", "n_bytes", "kept", "removed"],
            )

    schema = f"document {docs.schema['document'].dataType.simpleString()}, n_bytes long, kept binary, removed array<struct<start:long,end:long>>"
    return spans.with_runs(docs, gone).mapInArrow(cut, schema).select(F.col("document.doc_id").cast("long").alias("doc_id"), "*")
