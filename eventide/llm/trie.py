"""Segmentations of many words into the pieces of a vocabulary, over one trie.

Words are inserted in a trie, level by level.  Whatever is computed for the
segmentations of a prefix is computed once, at its node, and shared by all
words that begin with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from eventide.llm.anchors import mix

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: The longest words that a trie takes.
MOST_CHARS = 48
_AT_ONCE = 1 << 16  # characters of a longer word whose pieces are looked up together


def _hash(chars: np.ndarray) -> np.ndarray:
    return mix(chars.astype(np.uint64) + np.uint64(1))


class Vocabulary:
    """Pieces of text, numbered in the order given.  Number ``len(pieces)`` stands for any other character."""

    def __init__(self, pieces: list[str]):
        self.size = len(pieces)
        self._by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        grouped: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            grouped.setdefault(len(piece), []).append(i)
        for length, own in sorted(grouped.items()):
            if length:
                chars = np.array([[ord(c) for c in pieces[i]] for i in own], dtype=np.uint32)
                value = np.zeros(len(own), dtype=np.uint64)
                for k in range(length):
                    value = value * _BASE + _hash(chars[:, k])
                order = np.argsort(value)
                self._by_length[length] = value[order], np.array(own)[order]

    def best_count(self, word: str, score: np.ndarray) -> int:
        """How many pieces the best segmentation of a word of any length has, chosen as by :meth:`Trie.best_counts`.

        The best scores of the last positions are carried along, as many as
        the longest piece has characters.
        """
        longest = max(self._by_length, default=1)
        best, used = [0.0], [0]  # at the positions from ``base`` on
        base = 0
        for ends, lengths, pieces in self._pieces_in(word):
            for end, length, own in zip(ends.tolist(), lengths.tolist(), score[pieces].tolist(), strict=True):
                total = best[end - length - base] + own
                if length == 1:
                    best.append(total)
                    used.append(used[-1] + 1)
                elif total > best[-1]:
                    best[-1] = total
                    used[-1] = used[end - length - base] + 1
            base += max(0, len(best) - longest)
            best, used = best[-longest:], used[-longest:]
        return used[-1]

    def log_probability(self, word: str, p: np.ndarray) -> np.ndarray:
        """Logarithm of a word's probability, summed over all segmentations, in each column of ``p``.

        For words of any length: the sums at the last positions are carried along
        and scaled, so that they do not vanish.
        """
        longest = max(self._by_length, default=1)
        sums, scale, base = [np.ones(p.shape[1])], np.zeros(p.shape[1]), 0
        for ends, lengths, pieces in self._pieces_in(word):
            for end, length, own in zip(ends.tolist(), lengths.tolist(), p[pieces], strict=True):
                if length == 1:
                    if len(sums) > 2 * longest:
                        most = np.max(sums[-longest:], axis=0)
                        base += len(sums) - longest
                        sums, scale = [s / most for s in sums[-longest:]], scale + np.log(most)
                    sums.append(sums[-1] * own)
                else:
                    sums[-1] = sums[-1] + sums[end - length - base] * own
        return np.log(sums[-1]) + scale

    def _pieces_in(self, word: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """All pieces found in ``word``: where each ends, its length and number, in order of ends and lengths."""
        chars = _hash(np.frombuffer(word.encode("utf-32-le"), dtype=np.uint32))
        longest = max(self._by_length, default=1)
        for start in range(0, len(chars), _AT_ONCE):
            stop = min(start + _AT_ONCE, len(chars))
            first = max(0, start - longest + 1)
            ends, lengths, pieces = [], [], []
            value = np.zeros(stop - first, dtype=np.uint64)
            for length in range(1, min(longest, stop - first) + 1):
                value = value[: stop - first - length + 1] * _BASE + chars[first + length - 1 : stop]
                if length > 1 and length not in self._by_length:
                    continue
                new = max(0, start + 1 - first - length)  # what ends earlier has been seen
                values, ids = self._by_length.get(length, (np.zeros(1, np.uint64), np.full(1, self.size)))
                place = np.minimum(np.searchsorted(values, value[new:]), len(values) - 1)
                known = values[place] == value[new:]
                at = np.arange(len(known)) if length == 1 else np.flatnonzero(known)
                ends.append(first + new + at + length)
                lengths.append(np.full(len(at), length))
                pieces.append(np.where(known, ids[place], self.size)[at])
            order = np.argsort(np.concatenate(ends), kind="stable")
            yield tuple(np.concatenate(x)[order] for x in (ends, lengths, pieces))

    def trie(self, words: list[str]) -> Trie:
        """Insert ``words``, each of at most :data:`MOST_CHARS` characters."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        most = int(lengths.max(initial=0))
        chars = np.array(words, dtype=f"U{max(most, 1)}").view(np.uint32).reshape(len(words), -1)
        node = np.zeros(len(words), dtype=np.int64)
        sizes, parents, hashes, edges = [1], [np.zeros(1, np.int64)], [np.zeros(1, np.uint64)], []
        for depth in range(1, most + 1):
            alive = np.flatnonzero(lengths >= depth)
            found, at = np.unique((node[alive] << 21) | chars[alive, depth - 1], return_inverse=True)
            node[alive] = at
            parents.append(found >> 21)
            hashes.append(hashes[-1][parents[-1]] * _BASE + _hash(found & 0x1FFFFF))
            sizes.append(len(found))
            up, power = np.arange(len(found)), 1
            for length in range(1, depth + 1):
                up = parents[depth - length + 1][up]
                power = power * int(_BASE) % (1 << 64)
                if length > 1 and length not in self._by_length:
                    continue
                values, ids = self._by_length.get(length, (np.zeros(1, np.uint64), np.full(1, self.size)))
                own = hashes[depth] - hashes[depth - length][up] * np.uint64(power)
                place = np.minimum(np.searchsorted(values, own), len(values) - 1)
                known = values[place] == own
                piece = np.where(known, ids[place], self.size)
                nodes = np.arange(len(found)) if length == 1 else np.flatnonzero(known)
                edges.append((depth, length, nodes, up[nodes], piece[nodes]))
        return Trie(sizes, edges, lengths, node)


@dataclass
class Trie:
    """Nodes by depth, and an edge for each piece that ends at a node: depth, length, node, node before, piece."""

    sizes: list[int]
    edges: list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]
    depth: np.ndarray  # of each word's node
    node: np.ndarray

    def _at_words(self, levels: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(self.node), *levels[0].shape[1:]), dtype=levels[0].dtype)
        for depth, level in enumerate(levels):
            own = self.depth == depth
            out[own] = level[self.node[own]]
        return out

    def _forward(self, p: np.ndarray) -> list[np.ndarray]:
        levels = [np.zeros((n, p.shape[1])) for n in self.sizes]
        levels[0][:] = 1
        for depth, length, node, before, piece in self.edges:
            levels[depth][node] += levels[depth - length][before] * p[piece]
        return levels

    def probabilities(self, p: np.ndarray) -> np.ndarray:
        """Each word's probability, summed over all segmentations, in each column of ``p``."""
        return self._at_words(self._forward(p))

    def expected_counts(self, p: np.ndarray, n: np.ndarray) -> np.ndarray:
        """How often each piece is used, in expectation, if word ``i`` occurs ``n[i]`` times."""
        levels = self._forward(p)
        flow = [np.zeros_like(level) for level in levels]
        for depth in range(len(levels)):
            own = self.depth == depth
            np.add.at(flow[depth], self.node[own], n[own])
        counts = np.zeros_like(p)
        for depth, length, node, before, piece in reversed(self.edges):
            share = flow[depth][node] * levels[depth - length][before] * p[piece] / np.maximum(levels[depth][node], 1e-300)
            np.add.at(counts, piece, share)
            np.add.at(flow[depth - length], before, share)
        return counts

    def best_counts(self, score: np.ndarray) -> np.ndarray:
        """How many pieces each word's best segmentation has.

        Scores are added up.  Of equal ones, that with the shortest last piece
        counts, and so on back to the start.
        """
        best = [np.full(n, -np.inf) for n in self.sizes]
        used = [np.zeros(n, dtype=np.int64) for n in self.sizes]
        best[0][:] = 0
        for depth, length, node, before, piece in self.edges:
            value = best[depth - length][before] + score[piece]
            better = value > best[depth][node]
            best[depth][node[better]] = value[better]
            used[depth][node[better]] = used[depth - length][before[better]] + 1
        return self._at_words(used)
