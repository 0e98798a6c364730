"""Rearrange documents so that a language model learns to fill in the middle.

A text is cut in two places into prefix, middle and suffix, and the middle goes
last.  Cuts lie between code points.  To find them, a batch of texts is read as
64-bit words: the bytes that end a code point are marked in each word by
arithmetic on all eight at once, the marks are counted per word, and a cut is
found by searching the running count and then the bits of one word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.texts import pieces

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_LOW_BITS = np.uint64(0x0101010101010101)
_ONE, _SIX, _SEVEN, _EIGHT, _TOP = (np.uint64(n) for n in (1, 6, 7, 8, 56))


class CodePoints:
    """Rank and select over the code points of UTF-8 bytes."""

    def __init__(self, flat: np.ndarray):
        padded = np.zeros((len(flat) // 8 + 2) * 8, dtype=np.uint8)  # a zero starts a code point, so the last one ends
        padded[: len(flat)] = flat
        words = padded.view("<u8")
        starts = ~((words >> _SEVEN) & ~(words >> _SIX)) & _LOW_BITS
        # A byte ends a code point if the next one starts one; the next of a word's last byte is in the next word.
        self._ends = (starts[:-1] >> _EIGHT) | ((starts[1:] & _ONE) << _TOP)
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._ends), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many code points end before byte ``at``."""
        word, byte = at >> 3, (at & 7).astype(np.uint64)
        below = (_ONE << (byte << np.uint64(3))) - _ONE
        return self._before[word] + np.bitwise_count(self._ends[word] & below)

    def select(self, n: np.ndarray) -> np.ndarray:
        """The byte after the first ``n`` code points."""
        word = np.maximum(np.searchsorted(self._before, n) - 1, 0)
        left = n - self._before[word]
        marks = self._ends[word]
        for i in range(1, 8):
            marks = np.where(left > i, marks & (marks - _ONE), marks)
        lowest = marks & (~marks + _ONE)
        byte = np.bitwise_count(lowest - _ONE).astype(np.int64) >> 3
        return np.where(n > 0, word * 8 + byte + 1, 0)


def _drawn(seed: int, i: int) -> Column:
    """The ``i``-th 32-bit number drawn for a row, from the hash of the seed and its ``doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """Return ``doc_id, n, form, prefix_chars, middle_chars, output`` for every row.

    ``percent`` of the texts are rearranged, ``suffix_first`` percent of these in
    the form ``spm`` (suffix, prefix, middle) and the others as ``psm`` (prefix,
    suffix, middle), each part after its marker.  The rest stay ``plain``, as do
    empty texts and those that hold a marker, which could not be told apart.

    ``n`` counts code points.  A null text is empty.  Where a text is cut depends
    on ``seed`` and ``doc_id`` alone, so rows that share a ``doc_id``, or have
    none, draw the same numbers.  Other columns of ``docs`` are not read.
    """
    text = F.coalesce("text", F.lit(""))
    holds_marker = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | holds_marker | (_drawn(seed, 2) % 100 >= percent)
    form = F.when(plain, "plain").when(_drawn(seed, 3) % 100 < suffix_first, "spm").otherwise("psm")
    drawn = docs.select("doc_id", text.alias("text"), form.alias("form"), _drawn(seed, 0).alias("one"), _drawn(seed, 1).alias("other"))

    def rearrange(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, flat, starts in pieces(batches):
            points = CodePoints(flat)
            before = points.rank(starts)
            n = np.diff(before)
            one, other = (rows.column(c).to_numpy() % (n + 1) for c in ("one", "other"))
            first, second = np.minimum(one, other), np.maximum(one, other)
            cuts = zip(starts[:-1].tolist(), points.select(before[:-1] + first).tolist(), points.select(before[:-1] + second).tolist(), starts[1:].tolist(), strict=True)
            whole, output = flat.tobytes(), []
            for (a, b, c, d), how in zip(cuts, rows.column("form").to_pylist(), strict=True):
                if how == "plain":
                    output.append(whole[a:d])
                else:
                    prefix, suffix = b"<P>" + whole[a:b], b"<S>" + whole[c:d]
                    output.append((prefix + suffix if how == "psm" else suffix + prefix) + b"<M>" + whole[b:c])
            kept = pa.array(rows.column("form").to_pylist(), pa.string())
            uncut = np.array(rows.column("form").to_pylist()) == "plain"
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(n), kept, pa.array(first, mask=uncut), pa.array(second - first, mask=uncut), pa.array(output, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return drawn.mapInArrow(rearrange, f"doc_id {doc_id}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` rearranged."""

    def between(marker: str, end: str | None = None) -> Column:
        part = F.split_part(output, F.lit(marker), F.lit(2))
        return F.split_part(part, F.lit(end), F.lit(1)) if end else part

    psm = F.concat(between(PREFIX, SUFFIX), between(MIDDLE), between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), between(MIDDLE), between(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
