"""Tell a text's language by the pieces its words may be made of.

Each language has its own probabilities of the pieces of one public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, so no one
segmentation has to be right.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.scratch import Scratch
from eventide.llm.texts import pieces
from eventide.llm.trie import MOST_CHARS, Vocabulary

_MOST_WORDS = 250_000
_WORD = r"[\p{L}\p{M}]+"


def piece_probabilities(
    labelled: DataFrame, vocabulary: list[str], sample_rows: int = 5_000, rounds: int = 4
) -> tuple[list[str], np.ndarray]:
    """Learn piece probabilities from rows with ``text`` and ``lang``.

    Returns the languages and an array with a column for each.  About
    ``sample_rows`` rows are used, and of these all words of up to
    ``trie.MOST_CHARS`` characters; expectation maximisation over all
    segmentations then takes ``rounds`` rounds.
    """
    labelled = labelled.where("lang is not null and text is not null")
    share = min(1.0, sample_rows / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * share))
    counts = (
        sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0))).alias("word"))
        .groupBy("lang", "word").agg(F.count("*").alias("n"))
    )
    counts = Scratch(labelled.sparkSession, "language").save(counts, "words")
    langs = sorted(r.lang for r in counts.select("lang").distinct().collect())
    known = Vocabulary(vocabulary)
    columns = []
    for lang in langs:
        # Bounded by the sample of rows.
        own = counts.where((F.col("lang") == lang) & (F.char_length("word") < MOST_CHARS)).orderBy("word").collect()
        words = [("▁" + r.word, r.n) for r in own]
        trie, n = known.trie([w for w, _ in words]), np.array([n for _, n in words], dtype=float)[:, None]
        p = np.full((len(vocabulary) + 1, 1), 1 / (len(vocabulary) + 1))
        for _ in range(rounds):
            p = trie.expected_counts(p, n) + 0.01
            p /= p.sum()
        columns.append(p)
    return langs, np.hstack(columns) if columns else np.zeros((len(vocabulary) + 1, 0))


def identify_language(docs: DataFrame, vocabulary: list[str], langs: list[str], p: np.ndarray) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` of every row.

    ``lang_pred`` is the language in which the text is likeliest, the first of
    ``langs`` on ties, and ``score`` its share of the probability, languages
    being equally likely beforehand.  Texts that are null or have no letter, and
    all if nothing was learned, are ``und`` with score 0.
    """
    import regex

    known = Vocabulary(vocabulary)
    runs, letter = regex.compile(_WORD).findall, regex.compile(r"\p{L}").search

    def logs_of(words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), len(langs)))
        short = [i for i, w in enumerate(words) if len(w) <= MOST_CHARS]
        if short:
            out[short] = known.trie([words[i] for i in short]).probabilities(p)
        vanished = np.flatnonzero((out < 1e-250).any(axis=1))
        out = np.log(np.maximum(out, 1e-300))
        for i in vanished if len(langs) else ():  # long words, and those too unlikely for a plain product
            out[i] = known.log_probability(words[i], p)
        return out

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at: dict[str, int] = {}
        logs = np.zeros((0, len(langs)))
        for rows, flat, starts in pieces(batches):
            whole = flat.tobytes()
            split = [whole[a:b].decode().lower().split() for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)]
            if len(at) > _MOST_WORDS:
                at, logs = {}, logs[:0]
            new = list({w for own in split for w in own if w not in at})
            cut = [["▁" + w for w in runs(word) if letter(w)] for word in new]
            each = logs_of([x for own in cut for x in own])
            total = np.vstack([np.zeros((1, len(langs))), np.cumsum(each, axis=0)])
            ends = np.cumsum([0, *map(len, cut)])
            at.update(zip(new, range(len(at), len(at) + len(new)), strict=True))
            logs = np.vstack([logs, total[ends[1:]] - total[ends[:-1]]])
            names, scores = [], []
            for own in split:
                sums = logs[np.fromiter(map(at.__getitem__, own), np.int64, len(own))].sum(axis=0)
                if not len(langs) or not sums.any():
                    names.append("und")
                    scores.append(0.0)
                else:
                    names.append(langs[int(sums.argmax())])
                    scores.append(float(1 / np.exp(sums - sums.max()).sum()))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(names), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")
