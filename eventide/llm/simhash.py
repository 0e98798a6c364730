"""Group near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint is cut into more blocks than the bits that may differ, so two
close fingerprints agree on all but a few blocks.  Fingerprints are joined on
every choice of blocks that may be left out, and the Hamming distance of each
pair found is verified.  Only distinct fingerprints are joined: a group of
exact copies counts once, however large it is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventide.llm.components import connected_components
from eventide.llm.scratch import Scratch
from eventide.llm.texts import pieces

_AT_ONCE = 1 << 16  # shingles whose bits are counted together


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, 0 without a word.

    ASCII letters are lower-cased.  A bit is set if it is set in over half the
    shingles' XXH64 hashes (seed 42).  A shorter text is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    n = max(1, len(words) - shingle + 1)
    starts, ends = (ends - lengths)[:n].tolist(), ends[-n:].tolist()
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, n, _AT_ONCE):
        part = [xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[i : i + _AT_ONCE], ends[i : i + _AT_ONCE], strict=True)]
        bits = np.unpackbits(np.array(part, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row; a null text has no word."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, flat, starts in pieces(batches):
            whole = flat.tobytes()
            found = [fingerprint(whole[a:b], shingle) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.array(found, dtype=np.uint64).view(np.int64))], ["doc_id", "fingerprint"]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def block_masks(distance: int) -> list[int]:
    """Masks such that fingerprints at most ``distance`` bits apart agree under one of them.

    64 bits are cut into ``3 * distance`` blocks; each mask leaves out ``distance``.
    """
    blocks = max(1, 3 * distance)
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for left_out in combinations(range(blocks), distance):
        mask = sum(((1 << (cuts[i + 1] - cuts[i])) - 1) << cuts[i] for i in range(blocks) if i not in left_out)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def close_pairs(distinct: DataFrame, distance: int) -> DataFrame:
    """All pairs ``a < b`` of different ``fingerprint`` values within ``distance`` bits."""
    keys = distinct.select(
        F.col("fingerprint").alias("a"),
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in block_masks(distance)])).alias("mask", "key"),
    )
    return (
        keys.join(keys.withColumnRenamed("a", "b"), ["mask", "key"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
        .select("a", "b")
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (long) and ``component_id`` for every row.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest ``doc_id`` reached over links.
    Documents without a word share the fingerprint 0 and are linked like any
    other.  A null ``doc_id`` is never the smallest; a group of such rows alone
    has a null ``component_id``.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    prints = scratch.save(fingerprints(docs, shingle), "fingerprints")
    distinct = scratch.save(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct")
    labels = connected_components(close_pairs(distinct, distance), scratch)
    labelled = distinct.join(labels, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    ids = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints.join(labelled.join(ids, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
