"""Score texts for toxicity with a weighted grammar of finite-state patterns.

Five transducers read a clause word by word.  They mark insults, threats,
targets (``you``), negations and reported speech.  Composed, they accept these
patterns:

* an insult or a threat near a target,
* insults that follow each other, in one clause or from clause to clause.

A negation right before lowers the weight of an insult, and so does reported
speech.  A text's score comes from its matched patterns: an insult that stands
alone in a text, aimed at nobody, is a mention and weighs nothing.

Which word beginnings and whole short words are insults, and what a matched weight means, is learned
from labelled texts.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.texts import pieces

#: Function words of the grammar, in English, German, French and Spanish.
TARGETS = "you your youre they them he she du dich dir ihr euch tu te toi vous ils elle tú ti usted ustedes ellos"
NEGATIONS = "not never isnt arent wasnt dont nicht kein keine nie jamais nunca jamás"
REPORTS = "said says wrote quoted claimed reported sagte schrieb behauptete dit écrit affirmé dijo escribió afirmó"
THREATS = "kill murder strangle töten umbringen tuer égorger matar degollar"

_LENGTHS = (4, 5, 6, 8)  # bytes of a word's beginning that may mark an insult
_SHORT = range(1, min(_LENGTHS))  # bytes of words that are insults only as a whole
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_WORD = re.compile(r"[^\W\d_]+")
_CLAUSE = re.compile(r"[.!?;:\n]+")


_KEPT: dict[str, np.ndarray] = {}  # travels with the functions that use it


def _word_characters() -> np.ndarray:
    """For every code point, whether ``_WORD`` matches it."""
    if not _KEPT:
        found = np.zeros(sys.maxunicode + 1, dtype=bool)
        for run in _WORD.finditer("".join(map(chr, range(sys.maxunicode + 1)))):
            found[run.start() : run.end()] = True
        _KEPT["letters"] = found
    return _KEPT["letters"]


def _letters(flat: np.ndarray) -> np.ndarray:
    """For every byte of UTF-8 text, whether its character belongs to a word."""
    codes = np.frombuffer(flat.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    first = np.flatnonzero(flat & 0xC0 != 0x80)
    return np.repeat(_word_characters()[codes], np.diff(first, append=len(flat)))


def _beginnings(flat: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length, the beginnings of all words that have it, and their texts.

    Lengths below the least of ``_LENGTHS`` have the whole words that are so short.
    """
    folded = _FOLD[flat]
    letter = _letters(flat)
    begin = letter.copy()
    begin[1:] &= ~letter[:-1]
    cuts = starts[:-1][np.diff(starts) > 0]
    begin[cuts] = letter[cuts]
    at = np.flatnonzero(begin)
    text = np.searchsorted(starts, at, side="right") - 1
    value, whole = np.zeros(len(at), dtype=np.uint64), np.ones(len(at), dtype=bool)
    for i in range(max(_LENGTHS)):
        place = np.minimum(at + i, len(flat) - 1)
        whole &= (at + i < starts[text + 1]) & letter[place]
        value = (value << np.uint64(8)) | folded[place]
        if i + 1 in _LENGTHS:
            yield i + 1, value[whole], text[whole]
        elif i + 1 in _SHORT:
            after = np.minimum(at + i + 1, len(flat) - 1)
            ended = whole & ((at + i + 1 == starts[text + 1]) | ~letter[after])
            yield i + 1, value[ended], text[ended]


@dataclass(frozen=True)
class Grammar:
    """Weights of the insult transducer by word beginning or whole short word, and of a match in the score."""

    insults: dict[bytes, float] = field(default_factory=dict)
    slope: float = 1.0
    threshold: float = 3.0


def insult(grammar: Grammar) -> Callable[[str], float]:
    """The transducer from a word to its weight as an insult."""

    def weigh(word: str) -> float:
        folded = word.encode()
        if len(folded) in _SHORT:
            return grammar.insults.get(folded, 0.0)
        return max((grammar.insults.get(folded[:n], 0.0) for n in _LENGTHS if len(folded) >= n), default=0.0)

    return weigh


def accept(words: str) -> Callable[[str], bool]:
    """A transducer that marks the given words."""
    return frozenset(words.split()).__contains__


def clause_weights(words: list[str], insults: Callable[[str], float]) -> tuple[list[float], list[float]]:
    """Run the composed transducers over one clause.

    Return the weights of insults and threats aimed at a target, and those of
    all other insults.  State: how many words ago a negation and a target stood,
    and whether the clause reports what somebody else said.
    """
    aimed: list[float] = []
    loose: list[tuple[int, float]] = []
    negation = target = -99
    reported = False
    for at, word in enumerate(words):
        if _REPORT(word):
            reported = True
        elif _NEGATION(word):
            negation = at
        elif _TARGET(word):
            target = at
            if loose and at - loose[-1][0] <= 4:
                aimed.append(1.25 * loose.pop()[1])
        elif weight := insults(word) or (4.0 if _THREAT(word) and at - target <= 3 else 0.0):
            weight *= 0.25 if at - negation <= 2 else 1.0
            if at - target <= 4:
                aimed.append(1.25 * weight)
            else:
                loose.append((at, weight))
    scale = 0.5 if reported else 1.0
    return [scale * w for w in aimed], [scale * w for _, w in loose]


_TARGET, _NEGATION, _REPORT, _THREAT = map(accept, (TARGETS, NEGATIONS, REPORTS, THREATS))


def text_weight(text: str, insults: Callable[[str], float]) -> float:
    """The summed weight of the patterns a text matches."""
    aimed: list[float] = []
    loose: list[float] = []
    for clause in _CLAUSE.split(_lower(text)):
        own = clause_weights(_WORD.findall(clause), insults)
        aimed += own[0]
        loose += own[1]
    return sum(aimed) + (sum(loose) if len(aimed) + len(loose) > 1 else 0.0)


def _lower(text: str) -> str:
    """Lower-case as the beginnings are: ASCII letters only, so that bytes agree."""
    return text.encode().lower().decode()


def _weights(docs: DataFrame, carried: list[str], grammar: Grammar) -> DataFrame:
    """``carried`` columns and the matched ``weight`` of every text."""
    insults = insult(grammar)
    known = {n: np.array([int.from_bytes(x, "big") for x in grammar.insults if len(x) == n], dtype=np.uint64) for n in (*_SHORT, *_LENGTHS)}
    threats = {x.encode()[:4] for x in THREATS.split()}
    first4 = np.array([int.from_bytes(x, "big") for x in threats if len(x) == 4], dtype=np.uint64)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, flat, starts in pieces(batches):
            found = np.zeros(rows.num_rows, dtype=bool)
            if len(flat):
                for n, values, text in _beginnings(flat, starts):
                    found[text[np.isin(values, np.append(known[n], first4) if n == 4 else known[n])]] = True
            weight = np.zeros(rows.num_rows)
            for i in np.flatnonzero(found):  # no other text has anything for the grammar to match
                weight[i] = text_weight(flat[starts[i] : starts[i + 1]].tobytes().decode(), insults)
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in carried), pa.array(weight)], [*carried, "weight"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carried)
    return docs.mapInArrow(weigh, f"{schema}, weight double")


def learn_grammar(texts: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> Grammar:
    """Learn from about ``sample_rows`` labelled texts.

    ``texts`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (0, 1 or null).  A word beginning, or a whole word of fewer than 4
    bytes, is an insult if it stands in 8 or more toxic texts and is at least four fifths toxic, classes weighed equally.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample_rows / max(1, labels.count()))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # At most about sample_rows ids are sent, so the texts stay where they are.
    learned = texts.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, flat, starts in pieces(batches):
            if not len(flat):
                continue
            toxic = rows.column("toxic").to_numpy()
            for n, values, text in _beginnings(flat, starts):
                order = np.lexsort((text, values))
                values, text = values[order], text[order]
                once = np.ones(len(values), dtype=bool)
                once[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
                found, at = np.unique(values[once], return_inverse=True)
                hits = np.bincount(at, weights=toxic[text[once]], minlength=len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), n)), pa.array(found.view(np.int64)), pa.array(hits), pa.array(np.bincount(at, minlength=len(found)) - hits)],
                    ["size", "beginning", "toxic", "clean"],
                )

    sizes = dict(sample.groupBy("toxic").count().collect())
    toxic, clean = max(1, sizes.get(1, 0)), max(1, sizes.get(0, 0))
    ratio = ((F.col("toxic") + 0.1) / toxic) / ((F.col("clean") + 0.1) / clean)
    top = (
        learned.mapInArrow(count, "size long, beginning long, toxic long, clean long")
        .groupBy("size", "beginning").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn("ratio", ratio)
        .where("toxic >= 8 and ratio >= 4")
        .collect()  # at most an eighth of the words of the sampled texts
    )
    insults = {(r.beginning % (1 << 64)).to_bytes(8, "big")[8 - r["size"] :]: min(5.0, math.log(r.ratio)) for r in top}
    grammar = Grammar(insults)
    found = _weights(learned, ["toxic"], grammar).groupBy("toxic", F.round("weight", 1).alias("weight")).count().collect()
    return Grammar(insults, *_logistic([(r.weight, r.toxic, r["count"] / (toxic if r.toxic else clean)) for r in found]))


def _logistic(points: list[tuple[float, int, float]]) -> tuple[float, float]:
    """Fit slope and threshold of a logistic curve to weighted points; defaults if one class is missing."""
    if len({label for _, label, _ in points}) < 2:
        return Grammar.slope, Grammar.threshold
    x, y, w = (np.array(v, dtype=float) for v in zip(*points, strict=True))
    x = np.minimum(x, 20)
    features, beta = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        slope = features.T @ (w * (y - p)) - 0.01 * beta
        curve = (features * (w * p * (1 - p))[:, None]).T @ features + 0.01 * np.eye(2)
        beta = beta + np.linalg.solve(curve, slope)
    return (float(beta[0]), float(-beta[1] / beta[0])) if beta[0] > 1e-6 else (Grammar.slope, Grammar.threshold)


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """Return ``doc_id`` and ``score`` (0 to 1) of every row; a null or empty text matches nothing."""
    score = 1 / (1 + F.exp(-F.lit(grammar.slope) * (F.least(F.col("weight"), F.lit(60.0)) - F.lit(grammar.threshold))))
    return _weights(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), ["doc_id"], grammar).select("doc_id", score.alias("score"))
