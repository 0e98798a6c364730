"""Keep token ids in files compressed by a grammar, and read any document back.

Documents are written in order of ``doc_id``, in shards of a few million tokens.
Each shard has a grammar of its own (Re-Pair): frequent pairs of neighbouring
ids are replaced by new symbols, round after round.  The rules and the length
each symbol expands to are stored with the shard, so a single document can be
decoded from its own symbols.

A shard is a row of a Parquet table:

``part``, ``before``
    its partition, and the tokens of the partition before it
``doc_ids``, ``symbols_end``, ``tokens_end``
    per document: id, and where its symbols and its tokens end
``rules``, ``expands``
    32-bit pairs, rule ``i`` being symbol ``first_rule + i``, and their lengths
``symbols``
    16-bit symbols of all documents, end to end
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.encoding import encoder
from eventide.llm.texts import pieces

_SHARD_TOKENS = 2_000_000
_SCHEMA = (
    "part int, before long, doc_ids array<long>, symbols_end array<long>, tokens_end array<long>, "
    "first_rule int, rules binary, expands binary, symbols binary"
)


def compress(ids: np.ndarray, ends: np.ndarray, first_rule: int, least: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs; return rules, symbols and where each document's symbols end.

    Goes on until no pair occurs ``least`` times, from which on a rule saves more
    than it takes, or all 16-bit symbols are in use.  Pairs at least a sixteenth
    as frequent as the most frequent one are replaced together.  No symbol is
    first in one of them and second in another, so only pairs of two equal
    symbols overlap, and of those every other one is replaced.  A pair never
    spans documents.
    """
    symbols, last = ids.astype(np.uint32), np.zeros(len(ids), dtype=bool)
    last[ends[np.diff(ends, prepend=0) > 0] - 1] = True
    rules: list[tuple[int, int]] = []
    free = (1 << 16) - first_rule
    rare = last.copy()  # places whose pair is known to be too rare; it cannot become frequent again
    while len(rules) < free and not rare.all():
        live = np.flatnonzero(~rare)
        pairs = ((symbols[:-1] << np.uint32(16)) | symbols[1:])[live]  # the last place is the end of a document
        by_pair = np.sort((pairs.astype(np.uint64) << np.uint64(32)) | live.view(np.uint64))
        pairs, at = (by_pair >> np.uint64(32)).view(np.int64), (by_pair & np.uint64(0xFFFFFFFF)).view(np.int64)
        first = np.append(0, np.flatnonzero(pairs[1:] != pairs[:-1]) + 1)
        n = np.diff(first, append=len(pairs))
        rare[at[np.repeat(n < least, n)]] = True
        frequent = np.flatnonzero(n >= max(least, n.max() // 16))
        frequent = frequent[np.argsort(-n[frequent], kind="stable")]
        sides: dict[int, int] = {}
        symbol = np.zeros(len(n), dtype=np.uint32)  # of each pair; 0 if it is not replaced now
        for i, pair in zip(frequent.tolist(), pairs[first[frequent]].tolist(), strict=True):
            left, right = pair >> 16, pair & 0xFFFF
            if left == right and left not in sides:
                sides[left] = 2
            elif left != right and sides.get(left, 0) == 0 and sides.get(right, 1) == 1:
                sides[left], sides[right] = 0, 1
            else:
                continue
            symbol[i] = first_rule + len(rules)
            rules.append((left, right))
            if len(rules) == free:
                break
        chosen = np.flatnonzero(symbol)  # only their places are looked at from here on
        sizes = n[chosen]
        places = np.arange(sizes.sum()) + np.repeat(first[chosen] - np.cumsum(sizes) + sizes, sizes)
        replaced = np.sort((at[places] << 16) | np.repeat(symbol[chosen], sizes))
        at, new = replaced >> 16, (replaced & 0xFFFF).astype(np.uint32)
        begin = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        every_other = (np.arange(len(at)) - np.repeat(begin, np.diff(begin, append=len(at)))) % 2 == 0
        at, new = at[every_other], new[every_other]
        symbols[at] = new
        last[at] |= last[at + 1]
        rare[at] = rare[np.maximum(at - 1, 0)] = False
        rare |= last
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols, last, rare = symbols[keep], last[keep], rare[keep]
    full = np.flatnonzero(last) + 1
    return np.array(rules, dtype="<u4").reshape(-1, 2), symbols.astype("<u2"), np.concatenate([[0], full])[np.cumsum(np.diff(ends, prepend=0) > 0)]


class Shard:
    """Random access to the documents of one stored shard."""

    def __init__(self, row: dict):
        self._first = row["first_rule"]
        self._symbols = np.frombuffer(row["symbols"], dtype="<u2")
        self._ends = row["symbols_end"]
        rules = np.frombuffer(row["rules"], dtype="<u4").reshape(-1, 2)
        lengths = np.frombuffer(row["expands"], dtype="<u4").astype(np.int64)
        self._lengths = np.concatenate([np.ones(self._first, dtype=np.int64), lengths])
        self._starts = np.concatenate([[0], np.cumsum(self._lengths)])
        self._ids = np.zeros(self._starts[-1], dtype=np.uint32)
        self._ids[: self._first] = np.arange(self._first)
        starts = self._starts.tolist()
        for i, (left, right) in enumerate(rules.tolist(), self._first):
            middle = starts[i] + starts[left + 1] - starts[left]
            self._ids[starts[i] : middle] = self._ids[starts[left] : starts[left + 1]]
            self._ids[middle : starts[i + 1]] = self._ids[starts[right] : starts[right + 1]]

    def document(self, i: int) -> np.ndarray:
        """The token ids of the shard's ``i``-th document."""
        own = self._symbols[self._ends[i - 1] if i else 0 : self._ends[i]]
        lengths = self._lengths[own]
        ends = np.cumsum(lengths)
        return self._ids[np.arange(lengths.sum()) + np.repeat(self._starts[own] - ends + lengths, lengths)]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, vocabulary_size: int = 49_408) -> None:
    """Encode every document, append ``end_id`` and write the shards to ``path``.

    ``tokenizer`` is the content of a tokenizer file.  A null text is empty.
    Rows without ``doc_id`` come first; rows that share one follow each other.
    """
    if not end_id < vocabulary_size < 1 << 16:
        raise ValueError("ids must fit in 16 bits")

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, before, held, ids, ends, docs_held = TaskContext.get().partitionId(), 0, 0, [], [], []

        def shard() -> pa.RecordBatch:
            flat, tokens_end = np.concatenate(ids), np.cumsum(np.concatenate(ends))
            rules, symbols, symbols_end = compress(flat, tokens_end, vocabulary_size)
            lengths = [1] * vocabulary_size
            for left, right in rules.tolist():
                lengths.append(lengths[left] + lengths[right])
            row = [part, before, pa.concat_arrays(docs_held).to_pylist(), symbols_end.tolist(), tokens_end.tolist(), vocabulary_size]
            row += [rules.tobytes(), np.array(lengths[vocabulary_size:], dtype="<u4").tobytes(), symbols.tobytes()]
            types = [pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.int32(), *[pa.binary()] * 3]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], [c.split()[0] for c in _SCHEMA.split(", ")])

        encode = encoder(tokenizer).encode
        for rows, flat, text_starts in pieces(batches):
            found, starts = encode(flat, text_starts)
            ids.append(np.insert(found, starts[1:], end_id))
            ends.append(np.diff(starts) + 1)
            docs_held.append(rows.column("doc_id"))
            held += len(ids[-1])
            if held >= _SHARD_TOKENS:
                yield shard()
                before, held = before + held, 0
                ids, ends, docs_held = [], [], []
        if held:
            yield shard()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, _SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Decode all documents: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    return _read(spark, path, "ids array<long>", lambda found: pa.array([x.tolist() for x in found], pa.list_(pa.int64())))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """As :func:`read_tokens`, with ``n_tokens`` and ``ids_crc32`` (32-bit little-endian ids) in place of the ids."""
    digest = lambda found: pa.array([{"n_tokens": len(x), "ids_crc32": zlib.crc32(x.astype("<u4"))} for x in found], pa.struct([("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]))
    return _read(spark, path, "digest struct<n_tokens: long, ids_crc32: long>", digest).select("doc_id", "start", "digest.*")


def _read(spark: SparkSession, path: str, column: str, convert: Callable[[list[np.ndarray]], pa.Array]) -> DataFrame:
    stored = spark.read.schema(_SCHEMA).parquet(path)
    totals = stored.groupBy("part").agg(F.sum(F.element_at("tokens_end", -1)).alias("n")).orderBy("part").collect()  # a row for each partition
    first = dict(zip([r.part for r in totals], np.cumsum([0, *[r.n for r in totals]]).tolist()))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard, ends = Shard(row), [0, *row["tokens_end"]]
                for i in range(0, len(row["doc_ids"]), 500):
                    own = range(i, min(i + 500, len(row["doc_ids"])))
                    start = [first[row["part"]] + row["before"] + ends[k] for k in own]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["doc_ids"][k] for k in own], pa.int64()), pa.array(start, pa.int64()), convert([shard.document(k) for k in own])],
                        ["doc_id", "start", column.split()[0]],
                    )

    return stored.mapInArrow(decode, f"doc_id long, start long, {column}")
