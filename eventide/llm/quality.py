"""Reject documents by simple counts and by how well a language model expects them.

The model is a modified Kneser-Ney n-gram model over the bytes of the corpus,
one per language.  It stays a table, however large it gets.  Texts are dealt
into blocks.  Each block sends the n-grams it has as sorted arrays to the model
and gets arrays of their counts back, so that only the texts themselves are
shuffled row by row.  What a text adds to the counts is taken off before it is
scored: noise that stands nowhere else is not expected for being counted itself.
Texts whose perplexity lies far above or below what is usual in their language
are rejected: noise above, endless repetition below.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.llm import spans
from eventide.llm.anchors import BYTE_TOKENS, Rolling, mix
from eventide.llm.scratch import Scratch
from eventide.llm.texts import pieces, releasing, words

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_WHITE = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])
_FOLD = np.where(_WHITE, 32, np.arange(256)).astype(np.uint64)
_MOST_GRAMS = 1_000_000
_PIECE_BYTES = 1 << 19  # of text worked on at once: each byte takes some hundred bytes of memory
_BLOCK_BYTES = 8_000_000  # of text scored together
_PRIME = 1_000_003  # spreads neighbouring n-grams over the buckets
_ORDER_BITS = 56  # where a key has the order of its n-gram
_U64 = np.uint64


def _grams(flat: np.ndarray, order: int) -> np.ndarray:
    """Every ``order`` consecutive bytes as one integer, the first byte highest; white space is one symbol."""
    symbols = _FOLD[flat]
    out = np.zeros(max(0, len(flat) - order + 1), dtype=_U64)
    for i in range(order):
        out = (out << _U64(8)) | symbols[i : len(flat) - order + 1 + i]
    return out


def _mask(order: int) -> np.uint64:
    return _U64((1 << 8 * order) - 1)


def _text_grams(flat: np.ndarray, starts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams that lie within one text, and the number of that text."""
    grams, sizes = _grams(flat, order), np.diff(starts)
    whole = np.ones(len(flat), dtype=bool)
    for i in range(1, order):  # those that begin at the last bytes of a text reach into the next
        whole[(starts[1:] - i)[sizes >= i]] = False
    return np.repeat(np.arange(len(sizes)), np.maximum(sizes - order + 1, 0)), grams[whole[: len(grams)]]


def _distinct(batches: Iterable[pa.RecordBatch], order: int, owner: Callable[[pa.RecordBatch], list]) -> Iterator[tuple[object, np.ndarray, np.ndarray]]:
    """Yield the sorted n-grams of all texts of one ``owner``, with their counts.

    An owner comes again if more n-grams were found than are held at once.
    """
    owners: dict[object, int] = {}
    kept, held = [], 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        keys, n = (np.concatenate(x) for x in zip(*kept, strict=True))
        keys, at = np.unique(keys, return_inverse=True)
        return keys, np.bincount(at, weights=n).astype(np.int64)

    def each() -> Iterator[tuple[object, np.ndarray, np.ndarray]]:
        keys, n = merged()
        ends = np.searchsorted(keys, (np.arange(len(owners) + 1, dtype=_U64) << _U64(8 * order)))
        for i, who in enumerate(owners):
            if ends[i] < ends[i + 1]:
                yield who, keys[ends[i] : ends[i + 1]] & _mask(order), n[ends[i] : ends[i + 1]]

    for batch, flat, starts in pieces(batches, _PIECE_BYTES):
        own = np.array([owners.setdefault(x, len(owners)) for x in owner(batch)], dtype=_U64)
        text, grams = _text_grams(flat, starts, order)
        keys, n = np.unique((own[text] << _U64(8 * order)) | grams, return_counts=True)
        kept.append((keys, n))
        held += len(keys)
        if held > _MOST_GRAMS:
            kept[:] = [merged()]
            held = len(kept[0][0])
            if held > _MOST_GRAMS // 2:  # pass them on, to stay within memory
                yield from each()
                kept.clear()
                held = 0
    if kept:
        yield from each()


def _langs(batch: pa.RecordBatch) -> list[str]:
    return [x or "" for x in batch.column("lang").to_pylist()]


def count_grams(docs: DataFrame, order: int) -> DataFrame:
    """Counts of all byte n-grams per language: ``lang``, ``gram``, ``n``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, grams, n in _distinct(batches, order, _langs):
            yield pa.RecordBatch.from_arrays([pa.array([lang]).take(pa.array(np.zeros(len(n), dtype=np.int8))), pa.array(grams.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    return docs.select("text", "lang").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def model_levels(counts: DataFrame, order: int) -> tuple[list[DataFrame], np.ndarray]:
    """The model for n-grams of each length from 1 up, and the discounts of each for counts of 0 to 3 and more.

    A row is ``lang, gram, n``, and of the bytes before the last one the ``total``
    of counts and the ``spread`` of discounts.  Shorter n-grams have continuation
    counts: how many different bytes come before.
    """
    # Written, as each order is read several times.
    scratch, tables, discounts = Scratch(counts.sparkSession, "kneser-ney"), [], np.zeros((order + 1, 4))
    for k in range(order, 0, -1):
        counts = scratch.save(counts, f"order-{k}")
        n1, n2, n3, n4 = (x or 0 for x in counts.agg(*[F.count(F.when(F.col("n") == i, 1)) for i in (1, 2, 3, 4)]).first())
        y = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
        d = [max(0.0, min(i, i - (i + 1) * y * b / a)) if a and b else 0.5 * i for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        discounts[k, 1:] = d
        discount = F.when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])
        table = counts.withColumn("context", F.shiftright("gram", 8))
        totals = table.groupBy("lang", "context").agg(F.sum("n").alias("total"), F.sum(discount).alias("spread"))
        tables.append(table.join(totals, ["lang", "context"]).select("lang", "gram", "n", "total", "spread"))
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * (k - 1)) - 1)).alias("gram")
        counts = counts.groupBy("lang", shorter).agg(F.count("*").alias("n"))
    return tables[::-1], discounts


def kneser_ney(counts: DataFrame, order: int) -> DataFrame:
    """Interpolated modified Kneser-Ney probability ``p`` of every n-gram counted."""
    levels, discounts = model_levels(counts, order)
    lower = None
    for k, table in enumerate(levels, 1):
        discount = F.element_at(F.lit(discounts[k, 1:].tolist()), F.least("n", F.lit(3)).cast("int"))
        rest: Column = F.lit(1 / 256)
        if lower is not None:
            table = table.withColumn("shorter", F.col("gram").bitwiseAND(F.lit((1 << 8 * (k - 1)) - 1))).join(lower, ["lang", "shorter"])
            rest = F.col("lower")
        table = table.select("lang", "gram", "n", ((F.col("n") - discount + F.col("spread") * rest) / F.col("total")).alias("p"))
        lower = table.select("lang", F.col("gram").alias("shorter"), F.col("p").alias("lower"))
    return table


def _packed(batch: pa.RecordBatch) -> bytes:
    """A batch as compressed bytes, a fraction of what it takes as rows in a shuffle."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(data: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(data.as_buffer()).read_next_batch()


def in_blocks(docs: DataFrame) -> DataFrame:
    """Texts in packed ``rows`` of some megabytes, each a numbered ``block`` of its own."""

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size, number = [], 0, TaskContext.get().partitionId() << 32

        def block() -> pa.RecordBatch:
            whole = pa.Table.from_batches(kept).combine_chunks().to_batches()[0]
            return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([_packed(whole)], pa.binary())], ["block", "rows"])

        for batch in batches:
            for rows, flat, _ in pieces([batch], _BLOCK_BYTES // 8):
                if kept and size + len(flat) > _BLOCK_BYTES:
                    yield block()
                    kept, size, number = [], 0, number + 1
                kept.append(rows)
                size += len(flat)
        if kept:
            yield block()

    # In a set order, so that a task that is run again makes the same blocks.
    return docs.sortWithinPartitions(F.xxhash64(*docs.columns)).mapInArrow(deal, "block long, rows binary")


def own_counts(dealt: DataFrame, levels: list[DataFrame], blocks: int) -> DataFrame:
    """The model's rows for the n-grams that each of :func:`in_blocks` has: ``block, lang, counts``.

    ``counts`` are packed arrays of ``keys``, ``n``, ``total`` and ``spread``, one
    for each block, language and bucket of n-grams.  Both sides are dealt by
    buckets and the blocks of a bucket by parts, so no task gets all blocks.
    """
    order = len(levels)
    buckets = math.ceil(math.sqrt(blocks)) + 1
    parts = buckets // 16 + 1

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch.column("block").to_pylist(), batch.column("rows"), strict=True):
                for lang, grams, _ in _distinct([_unpacked(rows)], order, _langs):
                    keys = np.concatenate([np.unique(grams & _mask(k)) | _U64(k << _ORDER_BITS) for k in range(1, order + 1)])
                    bucket = (keys >> _U64(8)) % _U64(_PRIME) % _U64(buckets)
                    found = [(i, pa.record_batch([np.diff(keys[bucket == i], prepend=_U64(0))], ["steps"])) for i in range(buckets)]
                    i, steps = zip(*[(i, _packed(x)) for i, x in found if x.num_rows], strict=True)
                    columns = [[block] * len(i), [lang] * len(i), i, [block % parts] * len(i), steps]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "lang", "bucket", "part", "keys"])

    def filled(wanted: pa.Table, model: pa.Table) -> pa.Table:
        known = model.column("key").to_numpy()
        by = np.argsort(known)
        known, values = known[by], {c: model.column(c).to_numpy()[by] for c in ("n", "total", "spread")}
        counts = []
        for packed in wanted.column("keys"):
            steps = _unpacked(packed).column("steps").to_numpy()
            at = np.searchsorted(known, np.cumsum(steps).astype(np.int64))
            counts.append(_packed(pa.record_batch([steps, *(v[at] for v in values.values())], ["steps", *values])))
        return pa.table([wanted.column("block"), wanted.column("lang"), pa.array(counts, pa.binary())], ["block", "lang", "counts"])

    wanted = dealt.mapInArrow(listed, "block long, lang string, bucket long, part long, keys binary")
    rows = reduce(DataFrame.unionAll, [t.withColumn("key", F.col("gram").bitwiseOR(F.lit(k << _ORDER_BITS))) for k, t in enumerate(levels, 1)])
    bucket = F.shiftright("key", 8) % _PRIME % buckets
    model = rows.select("lang", bucket.alias("bucket"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"), "key", "n", "total", "spread")
    by = ["lang", "bucket", "part"]
    return wanted.groupBy(*by).cogroup(model.groupBy(*by)).applyInArrow(releasing(filled), "block long, lang string, counts binary")


def _place(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted key is among the sorted ``keys``; their number if it is not."""
    at = np.searchsorted(keys, wanted)
    return np.where(np.append(keys, ~_U64(0))[at] == wanted, at, len(keys))


def _perhaps_among(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which of ``wanted`` may be among ``keys``: true for all that are and for few others."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=bool)
    bits = _U64(64 - max(12, int(len(keys) * 64).bit_length()))
    slot = lambda x: (x * _U64(0x9E3779B97F4A7C15)) >> bits
    marks = np.zeros(1 << (64 - int(bits)), dtype=bool)
    marks[slot(keys)] = True
    return marks[slot(wanted)]


@dataclass
class Level:
    """The model's n-grams of one order that a block has, sorted: what :func:`model_levels` says of each.

    ``shorter`` is the place of its end in the order below, and ``p`` its
    probability if no text is left out.
    """

    n: np.ndarray
    total: np.ndarray
    spread: np.ndarray
    shorter: np.ndarray
    p: np.ndarray


def _mixed(count: np.ndarray, total: np.ndarray, spread: np.ndarray, discount: np.ndarray, lower: np.ndarray | float) -> np.ndarray:
    """Interpolated probability, or that of the order below where the context has no count."""
    p = (count - discount[np.minimum(count, 3)] + np.maximum(spread, 0) * lower) / np.maximum(total, 1)
    return np.where(total > 0, p, lower)


def left_out(keys: np.ndarray, times: np.ndarray, row: np.ndarray, model: list[Level], discounts: np.ndarray) -> np.ndarray:
    """Probability of each text's n-grams in a model that has not counted this text.

    ``keys`` are sorted, with the number of the text above the bytes; ``times``
    is how often the text has the n-gram and ``row`` its place in the last of
    ``model``, which has a level for each order from 1 up.  An n-gram that no
    other text has leaves the continuation counts of the next lower order.
    Most n-grams end in shorter ones whose counts do not depend on the text; only
    the others are worked out through all orders.
    """
    order = len(model)
    changed, gone, at = keys, times, row
    changes = {}
    for k in range(order, 0, -1):
        level, discount = model[k - 1], discounts[k]
        n = level.n[at]
        left = n - gone
        less = discount[np.minimum(n, 3)] - discount[np.minimum(left, 3)]
        context = changed >> _U64(8)
        begins = np.diff(context, prepend=~context[:1]) != 0
        first = np.flatnonzero(begins)
        fewer, less = (np.append(np.add.reduceat(x, first) if len(first) else x, 0) for x in (gone, less))
        changes[k] = changed, np.append(gone, 0), context[first], fewer, less
        if k == order:
            top = left, level.total[row] - fewer[:-1][np.cumsum(begins) - 1], level.spread[row] - less[:-1][np.cumsum(begins) - 1]
        alone = left == 0
        changed = ((changed[alone] >> _U64(8 * k)) << _U64(8 * (k - 1))) | (changed[alone] & _mask(k - 1))
        changed, first, gone = np.unique(changed, return_index=True, return_counts=True)
        at = level.shorter[at[alone]][first]
    if order == 1:
        return _mixed(*top, discounts[1], 1 / 256)
    text, row = keys >> _U64(8 * order), model[-1].shorter[row]
    context_of = lambda k, text, keys: (text << _U64(8 * (k - 1))) | ((keys >> _U64(8)) & _mask(k - 1))
    changing = np.zeros(len(keys), dtype=bool)
    for k in range(1, order):
        changing |= _perhaps_among(changes[k][2], context_of(k, text, keys))
    some = np.flatnonzero(changing)
    lower = model[-2].p[row]
    text, keys, row = text[some], keys[some], row[some]
    parts = []
    for k in range(order - 1, 0, -1):
        level, (changed, gone, contexts, fewer, less) = model[k - 1], changes[k]
        place = _place(contexts, context_of(k, text, keys))
        count = level.n[row] - gone[_place(changed, (text << _U64(8 * k)) | (keys & _mask(k)))]
        parts.append((count, level.total[row] - fewer[place], level.spread[row] - less[place], discounts[k]))
        row = level.shorter[row]
    exact: np.ndarray | float = 1 / 256
    for part in reversed(parts):
        exact = _mixed(*part, exact)
    lower[some] = exact
    return _mixed(*top, discounts[order], lower)


def _repeated_words(tokens: np.ndarray, of_text: np.ndarray, window: int = 5) -> np.ndarray:
    """How many words of each text lie in windows found twice or more in it."""
    if len(tokens) < window:
        return np.zeros(len(of_text) - 1, dtype=np.int64)
    text = np.repeat(np.arange(len(of_text) - 1), np.diff(of_text))[: len(tokens) - window + 1]
    at = np.flatnonzero(np.arange(len(text)) + window <= of_text[text + 1])
    keys = mix(Rolling(tokens).grams(window)[at] + mix(text[at].astype(_U64)))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(at), dtype=bool)
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    covered = np.concatenate([[0], np.cumsum(spans.covered(at[twice], at[twice], window, len(tokens)))])
    return covered[of_text[1:]] - covered[of_text[:-1]]


def _repeated_lines(text: bytes) -> int:
    seen, n = set(), 0
    for line in text.split(b"\n"):
        if line in seen:
            n += 1
        elif line.strip():
            seen.add(line)
    return n


_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, surprise double"


def _block_model(rows: pa.Table, langs: dict[str, int], discounts: np.ndarray) -> tuple[np.ndarray, list[Level]]:
    """The longest n-grams of one block, sorted, with the language above the bytes, and the ``model`` for :func:`left_out`."""
    found = [(langs[lang], _unpacked(x)) for lang, x in zip(rows.column("lang").to_pylist(), rows.column("counts"), strict=True)]
    lang = np.concatenate([np.full(x.num_rows, i, dtype=_U64) for i, x in found])
    keys = np.concatenate([np.cumsum(x.column("steps").to_numpy()) for _, x in found])
    values = [np.concatenate([x.column(c).to_numpy() for _, x in found]) for c in ("n", "total", "spread")]
    model, below = [], None
    for k in range(1, len(discounts)):
        at = np.flatnonzero(keys >> _U64(_ORDER_BITS) == k)
        known, first = np.unique((lang[at] << _U64(8 * k)) | (keys[at] & _mask(k)), return_index=True)
        shorter = ((known >> _U64(8 * k)) << _U64(8 * (k - 1))) | (known & _mask(k - 1))
        n, total, spread = (v[at[first]] for v in values)
        shorter = np.zeros(len(known), dtype=np.int64) if below is None else np.searchsorted(below, shorter)
        p = _mixed(n, total, spread, discounts[k], 1 / 256 if below is None else model[-1].p[shorter])
        model.append(Level(n, total, spread, shorter, p))
        below = known
    return below, model


def measure(blocks: DataFrame, carried: StructType, order: int, counts: DataFrame, discounts: np.ndarray) -> DataFrame:
    """The counts of every text and its mean ``surprise``, in bits per byte.

    ``carried`` columns are passed on.  ``counts`` are the :func:`own_counts` of
    each ``block``.  A text shorter than an n-gram has a null ``surprise``.
    """
    names = [m.split()[0] for m in _MEASURES.split(", ")]

    def measured(texts: pa.Table, model: pa.Table) -> pa.Table:
        batches = [_unpacked(x) for x in texts.column("rows")]
        langs = {x: i for i, x in enumerate(sorted({x for b in batches for x in _langs(b)}))}
        known, made_of = _block_model(model, langs, discounts) if model.num_rows else (np.zeros(0, dtype=_U64), [])
        out = []
        for rows, flat, starts in pieces(batches, _PIECE_BYTES):
            first, end, of_text = words(flat, starts)
            tokens = Rolling(BYTE_TOKENS[flat]).spans(first, end)
            counted = [np.diff(of_text)]
            for marks in ((flat & 0xC0 != 0x80) & ~_WHITE[flat], _SYMBOLS[flat]):
                total = np.concatenate([[0], np.cumsum(marks)])
                counted.append(total[starts[1:]] - total[starts[:-1]])
            whole = flat.tobytes()
            counted.append(np.array([_repeated_lines(whole[a:b]) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)]))
            counted.append(_repeated_words(tokens, of_text))
            text, grams = _text_grams(flat, starts, order)
            keys, times = np.unique((text.astype(_U64) << _U64(8 * order)) | grams, return_counts=True)
            surprise = np.zeros(rows.num_rows)
            if len(keys):
                own = np.array([langs[x] for x in _langs(rows)], dtype=_U64)
                bits = _U64(8 * order)
                p = left_out(keys, times, np.searchsorted(known, (own[keys >> bits] << bits) | (keys & _mask(order))), made_of, discounts)
                surprise = np.bincount((keys >> _U64(8 * order)).astype(np.int64), weights=-times * np.log2(np.maximum(p, 1e-12)), minlength=rows.num_rows)
            n_grams = np.bincount(text, minlength=rows.num_rows)
            mean = surprise / np.maximum(n_grams, 1)
            out.append(
                pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in carried.names), *(pa.array(c.astype(np.int64)) for c in counted), pa.array(mean, mask=n_grams == 0)],
                    [*carried.names, *names],
                )
            )
        return pa.Table.from_batches(out)

    schema = StructType([*carried, *StructType.fromDDL(_MEASURES)])
    return blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(releasing(measured), schema)


def _verdict(measured: DataFrame, bands: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept``."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    usual = F.coalesce(_unusual().between(F.col("_low"), F.col("_high")), F.lit(True))
    return (
        measured.join(F.broadcast(bands), F.coalesce("lang", F.lit("")) == F.col("_lang"), "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & usual)
        .drop("_lang", "_low", "_high", "_middle", "_typical")
    )


def _unusual() -> Column:
    """How far a text's surprise is from the middle of its language.

    The mean over a text that is shorter than usual varies more, by the root of its
    length, and counts for less.
    """
    return (F.col("surprise") - F.col("_middle")) / F.greatest(F.lit(1.0), F.sqrt(F.col("_typical") / F.greatest(F.col("word_chars"), F.lit(1))))


def _judged(docs: DataFrame, carried: list[str], order: int, spread: float) -> tuple[DataFrame, DataFrame]:
    scratch = Scratch(docs.sparkSession, "quality")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(docs.sparkSession.sparkContext.defaultParallelism, math.ceil(size / _BLOCK_BYTES))
    # Both uses of the dealt texts are in one query, which shuffles them once.
    dealt = in_blocks(docs).repartition(blocks, "block")
    levels, discounts = model_levels(count_grams(docs, order), order)
    measures = measure(dealt, StructType([docs.schema[c] for c in carried]), order, own_counts(dealt, levels, blocks), discounts)
    measured = scratch.save(measures, "measured")
    lang, spark = F.coalesce("lang", F.lit("")).alias("_lang"), docs.sparkSession
    middle = lambda c: F.percentile_approx(c, 0.5, 1000)
    judged = measured.where("n_words >= 10 and surprise is not null")
    # One row for each language: collected, so that its size is known before it is broadcast.
    middles = judged.groupBy(lang).agg(middle("surprise"), middle("word_chars")).collect()
    middles = spark.createDataFrame(middles, "_lang string, _middle double, _typical long")
    unusual = judged.join(F.broadcast(middles), lang == F.col("_lang")).withColumn("unusual", _unusual())
    quartiles = unusual.groupBy("_lang", "_middle", "_typical").agg(F.percentile_approx("unusual", [0.25, 0.75], 1000).alias("q"))
    wide = F.lit(spread) * F.greatest(F.col("q")[1] - F.col("q")[0], 0.01 * F.col("_middle"))
    bands = quartiles.select("_lang", "_middle", "_typical", (F.col("q")[0] - wide).alias("_low"), (F.col("q")[1] + wide).alias("_high")).collect()
    return measured, spark.createDataFrame(bands, "_lang string, _middle double, _typical long, _low double, _high double")


def judge_quality(docs: DataFrame, order: int = 5, spread: float = 2.0) -> DataFrame:
    """Return the counts, ``perplexity``, ``base_failed`` and ``kept`` of every row.

    ``base_failed``: fewer than 10 words, or over a fifth of the words in
    5-word windows that the text repeats.  ``kept``: not so, and the perplexity
    per byte lies within ``spread`` interquartile ranges of the quartiles of its
    language, in bits; the bands are wider for texts shorter than usual.  Texts
    with a null ``lang`` form a language of their own.
    A null text has no word and fails.  ``order`` (up to 5) is the length of
    the n-grams.
    """
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang")
    measured, bands = _judged(narrow, ["doc_id", "lang"], order, spread)
    return _verdict(measured, bands).withColumn("perplexity", F.pow(F.lit(2.0), "surprise")).drop("surprise", "lang")


def keep_good(docs: DataFrame, order: int = 5, spread: float = 2.0) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, unchanged."""
    rest = F.struct(*[docs[c] for c in docs.columns if c != "text"])
    measured, bands = _judged(docs.select(rest.alias("document"), "text", "lang"), ["document", "text", "lang"], order, spread)
    columns = [F.col("text" if c == "text" else f"document.`{c}`").alias(c) for c in docs.columns]
    return _verdict(measured, bands).where("kept").select(columns)
