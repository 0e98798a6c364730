"""Encode texts with a public tokenizer file, each distinct word once per worker."""

from __future__ import annotations

import os
import re
import string
import sys
from array import array
from collections.abc import Iterator
from itertools import chain, repeat
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LETTER = np.isin(np.arange(256) | 0x20, np.arange(ord("a"), ord("z") + 1))
_STOP = np.isin(np.arange(256), list(string.punctuation.encode()))
#: The letters of two bytes in UTF-8 that words are often made of: Latin and Cyrillic.  Those
#: left out are signs, or become two characters in lower case.
_WIDE_LETTERS = "\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f\u0400-\u047f"
_WIDE_LETTER = np.zeros(1 << 16, dtype=bool)
_WIDE_LETTER[[int.from_bytes(chr(c).encode()) for c in range(0x80, 0x800) if re.match(f"[{_WIDE_LETTERS}]", chr(c))]] = True
#: White space of two and three bytes in UTF-8, and the bytes it starts with.
_WIDE = [int.from_bytes(c.encode()) for c in "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"]
_WIDE_STARTS = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_LETTERS_ONLY = f"^ ?[A-Za-z{_WIDE_LETTERS}]+$"
#: The characters that stand for bytes in a byte-level vocabulary, where they differ from Latin-1.
_BYTE_CHARACTERS = {b: 0x100 + i for i, b in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}
_MOST_WORDS = 500_000
_MARK = "0"  # a digit is always a token of its own where white space is dropped


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder`` (by default ``$TOKENIZER_DIR``).

    It is read once by the driver and sent along, so executors need no copy.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _white_ends(flat: np.ndarray, space: np.ndarray) -> np.ndarray:
    """Which bytes are the last of a white space character."""
    ends = space.copy()
    at = np.flatnonzero(_WIDE_STARTS[flat])
    if len(at):
        a, b, c = (np.append(flat, [0, 0])[at + i].astype(np.int64) for i in range(3))
        ends[at[np.isin(a << 8 | b, _WIDE)] + 1] = True
        ends[at[np.isin(a << 16 | b << 8 | c, _WIDE)] + 2] = True
    return ends


class WordEncoder:
    """``Tokenizer.encode`` of a byte-level tokenizer for many texts, with the ids of words seen before kept.

    The kept words are dropped when they exceed a fixed number, so memory stays
    bounded; this never changes an id.
    """

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self._tokenizer = Tokenizer.from_str(content)
        self._tokenizer.encode_special_tokens = True
        # Texts that name a special token are encoded one by one, with the token's own id in its place.
        self._whole = Tokenizer.from_str(content)
        self._special = [t.content.encode() for t in self._whole.get_added_tokens_decoder().values()]
        # Without white space in its output, words split at ASCII white space encode independently.
        self._drops_spaces = self._tokenizer.encode("a \n b", add_special_tokens=False).ids == self._tokenizer.encode("a b", add_special_tokens=False).ids
        self._lowers = self._tokenizer.encode("A", add_special_tokens=False).ids == self._tokenizer.encode("a", add_special_tokens=False).ids
        self._merges = self._tokenizer.model.tokenize
        (self._mark,) = self._tokenizer.encode(_MARK, add_special_tokens=False).ids
        self._clear()

    def _clear(self) -> None:
        self._at: dict = {}
        self._ids, self._starts = array("I"), array("q", [0])

    def _parts(self, flat: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Cut texts where no token can cross; return the parts and the first of each text.

        Such places lie between a letter and a punctuation mark, before white
        space and after a single line break or tab.  Where the tokenizer drops
        white space, so do the parts, and each word starts one.  Where it lowers
        letters, so do the parts, except before a character that may combine
        with the letter.
        """
        space, stop, new = _SPACE[flat], _STOP[flat], np.zeros(len(flat) + 1, dtype=bool)
        new[1:-1] = _LETTER[flat[:-1]] & stop[1:]
        wide = np.flatnonzero((flat[1:-1] >= 0x80) & stop[2:]) + 2
        new[wide[_WIDE_LETTER[flat[wide - 2].astype(np.uint16) << 8 | flat[wide - 1]]]] = True
        if self._drops_spaces:
            new[1:-1] |= space[:-1]
        else:
            ends = _white_ends(flat, space)
            new[1:-1] |= space[1:] & ~ends[:-1]
            new[2:-1] |= ~(space | _WIDE_STARTS[flat])[2:] & (space & (flat != 0x20))[1:-1] & ~ends[:-2]
        new[starts] = True
        if self._drops_spaces:
            new[:-1] &= ~space
        new[-1] = False
        at = np.flatnonzero(new)
        if self._lowers:
            upper = flat - np.uint8(ord("A")) < 26
            upper[:-1] &= flat[1:] < 0x80
            flat = flat | upper.view(np.uint8) << np.uint8(5)
        data, begin = flat, at
        if self._drops_spaces:
            data, begin = flat[~space], np.flatnonzero(new[:-1][~space])
        offsets = np.append(begin, len(data)).astype(np.int64)
        parts = pa.Array.from_buffers(pa.large_string(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
        return parts, np.searchsorted(at, starts)

    def _encode(self, new: list[str]) -> Iterator[list[int]]:
        letters = pc.match_substring_regex(pa.array(new, pa.large_string()), _LETTERS_ONLY).to_numpy(zero_copy_only=False).tolist()
        other = [w for w, plain in zip(new, letters, strict=True) if not plain]
        if self._drops_spaces:
            # Many words in one text, with a mark between them, take half the time of as many texts.
            unmarked = [w for w in other if _MARK not in w]
            lines = [f" {_MARK} ".join(unmarked[i : i + 1000]) for i in range(0, len(unmarked), 1000)]
            joined = chain.from_iterable(self._cut(x.ids) for x in self._tokenizer.encode_batch_fast(lines, add_special_tokens=False))
            found = (next(joined) if _MARK not in w else self._tokenizer.encode(w, add_special_tokens=False).ids for w in other)
        else:
            found = (x.ids for x in self._tokenizer.encode_batch_fast(other, add_special_tokens=False))
        return (self._word(w) if plain else next(found) for w, plain in zip(new, letters, strict=True))

    def _word(self, word: str) -> list[int]:
        """Ids of letters after at most one space: they need no splitting, only the merges."""
        if self._lowers:
            word = word.lower()
        word = word.replace(" ", "\u0120") if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return [t.id for t in self._merges(word)]

    def _cut(self, ids: list[int]) -> Iterator[list[int]]:
        begin = 0
        for end in [*np.flatnonzero(np.array(ids) == self._mark).tolist(), len(ids)]:
            yield ids[begin:end]
            begin = end + 1

    def encode(self, flat: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end (uint32), and where each text starts and the last ends.

        Texts come as UTF-8 bytes end to end, as :func:`eventide.llm.texts.pieces` gives them.
        """
        parts, of_text = self._parts(flat, text_starts)
        coded = parts.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._at) > _MOST_WORDS:
            self._clear()
        at = np.fromiter(map(self._at.get, distinct, repeat(-1)), np.int64, len(distinct))
        unseen = np.flatnonzero(at < 0)
        new = [distinct[i] for i in unseen.tolist()]
        at[unseen] = np.arange(len(new)) + len(self._starts) - 1
        for found in self._encode(new):
            self._ids.extend(found)
            self._starts.append(len(self._ids))
        self._at.update(zip(new, at[unseen].tolist(), strict=True))
        at = at[coded.indices.to_numpy()]
        starts = np.frombuffer(self._starts, dtype=np.int64)
        begin, lengths = starts[at], starts[at + 1] - starts[at]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = np.frombuffer(self._ids, dtype=np.uint32)[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], lengths)] if len(self._ids) else np.zeros(0, np.uint32)
        return self._with_special(flat.tobytes(), text_starts, ids, ends[of_text])

    def _with_special(self, whole: bytes, text_starts: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not any(s in whole for s in self._special):
            return ids, starts
        texts = [whole[a:b] for a, b in zip(text_starts[:-1].tolist(), text_starts[1:].tolist(), strict=True)]
        own = np.split(ids, starts[1:-1])
        for i, text in enumerate(texts):
            if any(s in text for s in self._special):
                own[i] = np.array(self._whole.encode(text.decode(), add_special_tokens=False).ids, dtype=np.uint32)
        return np.concatenate(own), np.cumsum([0, *map(len, own)])


def encoder(content: str) -> WordEncoder:
    """The encoder for a tokenizer file; a worker process keeps it from task to task."""
    kept = sys.modules.setdefault("_kept_encoders", ModuleType("_kept_encoders")).__dict__
    if content not in kept:
        kept[content] = WordEncoder(content)
    return kept[content]
