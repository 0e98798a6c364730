"""Pack documents into training sequences of a fixed number of tokens.

Only the length of a piece matters for where it fits, and there are no more
lengths than tokens in a sequence.  So the packing is planned on the counts of
each length, whatever the size of the corpus:

1. Dominance reduction after Martello and Toth: the longest piece is fixed with
   the few others that provably leave no better choice, as when they fill the
   sequence exactly.  The plan goes on with what is left.
2. The remainder is placed best-fit, longest pieces first.

The plan says for the n-th piece of each length where it goes.  Spark ranks the
pieces and looks their places up.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.encoding import encoder
from eventide.llm.scratch import Scratch
from eventide.llm.texts import pieces

#: A way to fill a sequence, ``((length, pieces), ...)``, and how many are filled so.
Pattern = tuple[tuple[tuple[int, int], ...], int]


def reduce_by_dominance(counts: np.ndarray) -> list[Pattern]:
    """Fix pieces whose best company is certain, longest first; lower ``counts`` accordingly.

    ``counts[n]`` is the number of pieces of length ``n``; its last index is the
    capacity.  With the longest piece goes the longest other that fits, if it
    fills the gap, or if no two smaller ones could hold more than it does.
    """
    capacity = len(counts) - 1
    fixed: list[Pattern] = []
    for longest in range(capacity, 0, -1):
        while counts[longest]:
            gap = capacity - longest
            counts[longest] -= 1
            there = np.flatnonzero(counts[: gap + 1])
            counts[longest] += 1
            if not len(there):
                fixed.append((((longest, 1),), int(counts[longest])))
                counts[longest] = 0
                continue
            other = int(there[-1])
            if other < gap and not _none_better(counts, there, longest, other, gap):
                break
            times = int(counts[longest]) // 2 if other == longest else int(min(counts[longest], counts[other]))
            fixed.append((((longest, 2),) if other == longest else ((longest, 1), (other, 1)), times))
            counts[longest] -= times
            counts[other] -= times
    return fixed


def _none_better(counts: np.ndarray, there: np.ndarray, longest: int, other: int, gap: int) -> bool:
    """Whether any pieces that fit the gap together are no longer than ``other`` alone."""
    smallest = [int(n) for n in there[:3] for _ in range(min(3, int(counts[n]) - (n == longest)))][:3]
    if sum(smallest[:2]) > gap or len(smallest) < 2:
        return True
    if len(smallest) > 2 and sum(smallest) <= gap:
        return False  # three could fit, which is not worth a proof
    for n in there:
        most = int(there[np.searchsorted(there, gap - n, side="right") - 1]) if gap - n >= there[0] else 0
        if most and n + most > other:
            return False
    return True


def best_fit(counts: np.ndarray) -> list[Pattern]:
    """Place all pieces best-fit, longest first; equal sequences are filled together."""
    capacity = len(counts) - 1
    room: dict[int, list[tuple[dict[int, int], int]]] = {}
    spaces: list[int] = []  # keys of room, sorted

    def put(space: int, pattern: dict[int, int], times: int) -> None:
        if times:
            if space not in room:
                room[space] = []
                insort(spaces, space)
            room[space].append((pattern, times))

    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            i = bisect_left(spaces, length)
            if i < len(spaces):
                space = spaces[i]
                pattern, times = room[space].pop()
                if not room[space]:
                    del room[space], spaces[i]
            else:
                space, pattern, times = capacity, {}, left
            each = min(space // length, left)
            full = min(times, left // each)
            put(space, pattern, times - full if i < len(spaces) or pattern else 0)
            put(space - each * length, pattern | {length: each}, full)
            left -= full * each
    return [(tuple(pattern.items()), times) for filled in room.values() for pattern, times in filled]


def plan(counts: np.ndarray) -> np.ndarray:
    """Rows ``length, first rank, end of ranks, first sequence, offset``, sorted.

    The pieces of ``length`` with these ranks go to consecutive sequences, each
    at ``offset``.
    """
    counts = counts.copy()
    patterns = reduce_by_dominance(counts)
    patterns += best_fit(counts)
    used: dict[int, int] = {}
    sequence, rows = 0, []
    for pattern, times in patterns:
        offset = 0
        for length, each in pattern:
            for _ in range(each):
                rank = used.get(length, 0)
                rows.append((length, rank, rank + times, sequence, offset))
                used[length] = rank + times
                offset += length
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenize every document and cut those longer than ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32``.  All pieces of a cut
    document but the first are full.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for rows, flat, text_starts in pieces(batches):
            ids, starts = encode(flat, text_starts)
            out: list[tuple] = []
            for i in range(rows.num_rows):
                own = np.append(ids[starts[i] : starts[i + 1]], np.uint32(end_id)).astype("<u4")
                edges = [0, *range(len(own) % capacity or min(capacity, len(own)), len(own) + 1, capacity)]
                out += [(i, k, a, b - a, zlib.crc32(own[a:b])) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            row, *columns = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(row)), pa.array(columns[0], pa.int32()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Return each piece of :func:`cut_documents` with its ``sequence_id`` and ``offset``.

    ``tokenizer`` is the content of a tokenizer file.  A null or empty text is
    a piece of one token, the end id.  Rows are packed one by one: repeated
    rows and rows without ``doc_id`` each get their own place.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    cut = scratch.save(cut_documents(docs, tokenizer, end_id, capacity), "pieces")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in cut.groupBy("length").count().collect():  # one row for each length at most
        counts[length] = n
    # A piece's rank among those of its length, from its place in a sorted table: pieces
    # of one length may fill many partitions.
    ranked = scratch.save(
        cut.repartitionByRange("length", "doc_id", "piece").sortWithinPartitions("length").withColumn("place", F.monotonically_increasing_id()),
        "ranked",
    )
    part = F.shiftright("place", 33)
    firsts = {}
    seen: dict[int, int] = {}
    for length, at, first, n in sorted(ranked.groupBy("length", part.alias("part")).agg(F.min("place"), F.count("*")).collect()):
        firsts[length, at] = first - seen.get(length, 0)  # partitions and lengths together bound the rows
        seen[length] = seen.get(length, 0) + n
    shifts = np.array([(at, length, shift) for (length, at), shift in sorted(firsts.items(), key=lambda x: (x[0][1], x[0][0]))], dtype=np.int64).reshape(-1, 3)
    places = plan(counts)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wide = np.int64(1 << 40)
        for batch in batches:
            length, at = batch.column("length").to_numpy(), batch.column("place").to_numpy()
            shift = np.searchsorted(shifts[:, 0] * (capacity + 1) + shifts[:, 1], (at >> 33) * (capacity + 1) + length)
            rank = at - shifts[shift, 2]
            row = places[np.searchsorted(places[:, 0] * wide + places[:, 1], length * wide + rank, side="right") - 1]
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(row[:, 3] + rank - row[:, 1]), pa.array(row[:, 4])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
