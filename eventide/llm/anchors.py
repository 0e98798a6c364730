"""Content-defined anchors for finding repeated windows in token sequences.

To find every window of ``length`` tokens that occurs more than once, it is
enough to compare windows that share an *anchor*: the position inside the
window whose ``gram`` following tokens hash lowest (the leftmost on ties).  The
anchor depends on the window's content alone, so equal windows have equal
anchors at equal offsets, wherever they stand.  Consecutive windows mostly
share one anchor, which turns millions of windows into a few runs: about one
run per ``length / 2`` tokens.

All functions work on one flat array of 64-bit tokens that holds many texts
end to end, so Python's overhead is paid per batch and not per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE2 = 0xC2B2AE3D27D4EB4F


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> U64(32))
    x = x * U64(0xD6E8FEB86659FD93)
    x = x ^ (x >> U64(32))
    x = x * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


#: A random-looking 64-bit token for every byte value.
BYTE_TOKENS = mix(np.arange(1, 257, dtype=U64) * U64(0xA24BAED4963EE407))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=U64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Rolling:
    """Polynomial hashes of any stretch of ``tokens``, from one prefix sum."""

    def __init__(self, tokens: np.ndarray, base: int = _BASE):
        n = len(tokens)
        self._down = _powers(pow(base, -1, 1 << 64), n + 1)
        self._sums = np.zeros(n + 1, dtype=U64)
        np.cumsum(tokens * _powers(base, n + 1)[:n], out=self._sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of ``tokens[start:end]`` for each pair, its length included."""
        h = (self._sums[end] - self._sums[start]) * self._down[start]
        return mix(h + (end - start).astype(U64) * U64(0xFF51AFD7ED558CCD))

    def grams(self, length: int) -> np.ndarray:
        """Hash of every stretch of ``length`` tokens."""
        return mix((self._sums[length:] - self._sums[:-length]) * self._down[: len(self._sums) - length])


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, in about log2(width) passes."""
    have = 1
    while 2 * have <= width:
        x = np.minimum(x[:-have], x[have:])
        have *= 2
    return np.minimum(x[: len(x) - (width - have)], x[width - have :]) if width > have else x


@dataclass
class Runs:
    """Runs of consecutive windows of one text that share an anchor.

    Run ``i`` has the windows that start at ``first[i] .. last[i]`` in text
    ``text[i]``; positions count from the start of the flat array.
    """

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    gram: np.ndarray  # hash of the tokens at the anchor, equal for equal windows
    content: np.ndarray  # hash of all tokens the run's windows cover


def window_runs(tokens: np.ndarray, starts: np.ndarray, length: int, gram: int, rolling: Rolling | None = None) -> Runs:
    """Cut the windows of each text into runs that share an anchor.

    ``starts`` has the first position of each text, then the total length.
    Texts shorter than ``length`` have no window.  Any two equal windows lie in
    runs with equal ``gram``; two runs with equal ``gram`` and ``content`` hold
    the same windows.
    """
    none = np.zeros(0, dtype=np.int64)
    if len(tokens) < length:
        return Runs(none, none, none, none, none.astype(U64), none.astype(U64))
    rolling = rolling or Rolling(tokens)
    grams = rolling.grams(gram)
    # The high bits order anchors, the low bits break ties to the left and say where it is.
    bits = U64(max(1, int(len(tokens)).bit_length()))
    keys = (grams >> bits << bits) | np.arange(len(grams), dtype=U64)
    lowest = sliding_min(keys, length - gram + 1)
    anchor = (lowest & ((U64(1) << bits) - U64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[: len(anchor)]
    at = np.arange(len(anchor))
    inside = at + length <= starts[text + 1]
    new = np.ones(len(anchor), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new & inside)
    if not len(first):
        return Runs(none, none, none, none, none.astype(U64), none.astype(U64))
    ends = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True))
    return Runs(text[first], first, ends, anchor[first], grams[anchor[first]], rolling.spans(first, ends + length))


def tiled_runs(values: np.ndarray, starts: np.ndarray, length: int, gram: int, tokens=lambda x: x, tile: int = 1 << 20) -> Iterator[Runs]:
    """:func:`window_runs` over tiles of ``tile`` windows, so memory does not grow with a text.

    ``tokens`` turns a stretch of ``values`` into 64-bit tokens.  A tile's edge
    may cut a run in two; each window is still in exactly one run.
    """
    for t in range(0, max(len(values) - length + 1, 0), tile):
        part = tokens(values[t : t + tile + length - 1])
        runs = window_runs(part, np.clip(starts - t, 0, len(part)), length, gram)
        for positions in (runs.first, runs.last, runs.anchor):
            positions += t
        yield runs


def second_hash(tokens: np.ndarray) -> Rolling:
    """A rolling hash independent of the default one, for 128-bit keys."""
    return Rolling(mix(tokens), _BASE2)
