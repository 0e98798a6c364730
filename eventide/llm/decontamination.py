"""Find benchmark items inside documents, with DataFrame and SQL functions only.

A window is as long as the item it may hold.  It can only be similar to an item
if it has one of the item's rarest shingles.  Where a document has one, windows
are cut around all shingles that both share, aligned with the item.  SimHash fingerprints of window and item are joined on blocks of
bits, each looked up with a few bits flipped, which finds every fingerprint
within the radius.  The similarity of the shingles, weighted by how often each
occurs, then decides.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.scratch import Scratch

_BLOCKS, _BITS = 8, 8
_MOST_SENT = 1_000_000  # item shingles, of some 40 bytes each


def _words(text: str, size: int) -> Column:
    """Hashes of a text column's words, none if there are fewer than ``size``.

    Words are runs of letters, marks and digits, in lower case.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(hashed) >= size, hashed).otherwise(F.array().cast("array<bigint>"))


def _joined(words: str, size: int) -> Column:
    """Shingle hashes from an array of word hashes."""
    return F.when(
        F.size(words) >= size,
        F.slice(
            F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(F.col(words), i + k) for k in range(1, size)])),
            1,
            F.greatest(F.size(words) - (size - 1), F.lit(0)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))


def _fingerprint(shingles: str) -> Column:
    """SimHash: each bit is set if it is set in over half the shingles."""
    return F.expr(
        f"aggregate(sequence(0, 63), 0L, (f, b) -> f | if("
        f"2 * size(filter({shingles}, h -> (shiftright(h, b) & 1) = 1)) > size({shingles}), shiftleft(1L, b), 0L))"
    )


def _blocks(fingerprint: str) -> Column:
    return F.array(*[F.expr(f"shiftrightunsigned({fingerprint}, {_BITS * i}) & {(1 << _BITS) - 1}") for i in range(_BLOCKS)])


def _flips(radius: int) -> list[int]:
    """A pair within ``radius`` bits has a block in which at most ``radius / blocks`` bits differ."""
    return [sum(1 << b for b in bits) for n in range(radius // _BLOCKS + 1) for bits in combinations(range(_BITS), n)]


def _shingled(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``version`` (rows that share a ``doc_id`` differ in it), ``all`` shingles and their number ``n_all``."""
    words = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("version"), _words("text", shingle).alias("words"))
    return words.select("doc_id", "version", _joined("words", shingle).alias("all")).withColumn("n_all", F.size("all"))


def shingled_items(items: DataFrame, shingle: int) -> DataFrame:
    """``item_id`` and its ``own`` shingles."""
    words = items.where("item_id is not null").select("item_id", _words("text", shingle).alias("words"))
    return words.select("item_id", _joined("words", shingle).alias("own"))


def item_places(items: DataFrame) -> DataFrame:
    """Each shingle of each item, with its place and the item's ``length`` in shingles."""
    return items.select("item_id", F.size("own").alias("length"), F.posexplode_outer("own").alias("item_at", "hash")).where("hash is not null")


def _rarest(places: DataFrame, hits: DataFrame, similarity: float) -> DataFrame:
    """``item_id`` and ``hash`` of so many of each item's rarest shingles that every window similar to it has one.

    Such a window lacks at most a share of ``1 - similarity`` of the item's
    shingles, so it cannot lack one more than that.
    """
    common = hits.groupBy("hash").agg(F.count("*").alias("n"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.coalesce("n", F.lit(0)), "hash", "item_at"))
    lacking = F.floor(F.col("length") * (1 - similarity) + 1e-6)
    return places.join(common, "hash", "left").withColumn("rank", rank).where(F.col("rank") <= lacking + 1).select("item_id", "hash").distinct()


def _windows(docs: DataFrame, places: DataFrame, shingle: int, similarity: float, scratch: Scratch) -> DataFrame:
    """The windows of documents that line up with an item, of pairs that share one of the item's rarest shingles."""
    hashes = places.select("hash").distinct()
    # Sent to the documents if they are few enough; nothing of a document but its hits is shuffled then.
    hashes = F.broadcast(hashes) if hashes.count() <= _MOST_SENT else hashes
    # With the outer form, no filter on the arrays is inferred that would compute them again.
    hits = _shingled(docs, shingle).select("doc_id", "version", "n_all", F.posexplode_outer("all").alias("at", "hash")).join(hashes, "hash")
    hits = scratch.save(hits, "hits")
    pairs = hits.join(_rarest(places, hits, similarity), "hash").select("doc_id", "version", "item_id").distinct()
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("item_at"), F.col("n_all") - F.col("length"))).alias("start")
    starts = pairs.join(hits, ["doc_id", "version"]).join(places, ["item_id", "hash"]).select("doc_id", "version", "item_id", "length", start).distinct()
    starts = scratch.save(starts, "starts")
    held = docs.withColumn("version", F.xxhash64("text")).join(starts.select("doc_id", "version").distinct(), ["doc_id", "version"], "left_semi")
    held = _shingled(held.select("doc_id", "text").distinct(), shingle)
    return held.join(starts, ["doc_id", "version"]).select("doc_id", "version", "item_id", "start", F.slice("all", F.col("start") + 1, F.col("length")).alias("window"))


def benchmark_leaks(docs: DataFrame, items: DataFrame, shingle: int = 5, similarity: float = 0.8, radius: int = 23) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``start`` and ``similarity`` for each item found in a document.

    ``start`` is the first word (from 0) of the most similar window, the
    earliest on ties.  Each pair of document and item is returned once.  Null
    texts and texts of fewer than ``shingle`` words hold nothing and are found
    nowhere; rows with a null ``doc_id`` or ``item_id`` are left out.  Of rows that
    share a ``doc_id``, each is searched.
    ``radius`` is the most bits in which fingerprints may differ: 23 of 64 is
    over four standard deviations above what a similarity of 0.8 leads to.
    """
    # Written tables keep later steps from repeating the expressions behind them.
    scratch = Scratch(docs.sparkSession, "leaks")
    item = scratch.save(shingled_items(items, shingle).withColumn("item_print", _fingerprint("own")), "items")
    places = item_places(item)
    windows = _windows(docs.select("doc_id", "text"), places, shingle, similarity, scratch)
    windows = scratch.save(windows.withColumn("print", _fingerprint("window")), "windows")
    probes = (
        item.select("item_id", "item_print", F.posexplode(_blocks("item_print")).alias("block", "value"))
        .select("item_id", "item_print", "block", F.explode(F.array(*[F.col("value").bitwiseXOR(F.lit(f)) for f in _flips(radius)])).alias("value"))
    )
    near = (
        windows.select("*", F.posexplode(_blocks("print")).alias("block", "value"))
        .join(probes, ["item_id", "block", "value"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius)
        .groupBy("doc_id", "version", "item_id", "start")
        .agg(F.first("window").alias("window"))
    )
    # Weighted Jaccard similarity: shared weight over the weight of both together.
    held = near.select("doc_id", "version", "item_id", "start", F.size("window").alias("n"), F.explode("window").alias("hash"))
    held = held.groupBy("doc_id", "version", "item_id", "start", "n", "hash").agg(F.count("*").alias("here"))
    weights = places.groupBy("item_id", "length", "hash").agg(F.count("*").alias("there"))
    return (
        held.join(weights, ["item_id", "hash"])
        .groupBy("doc_id", "version", "item_id", "start", "n", "length")
        .agg(F.sum(F.least("here", "there")).alias("shared"))
        .withColumn("similarity", F.col("shared") / (F.col("n") + F.col("length") - F.col("shared")))
        .where(F.col("similarity") >= similarity)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.before")).alias("start"), F.col("best.similarity").alias("similarity"))
    )
