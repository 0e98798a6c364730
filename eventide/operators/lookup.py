"""Enrichment of code probes against the dictionary, as of each probe's arrival.

A probe sees every dictionary line loaded at or before its arrival; the result
is the latest such name for exactly its code, or a default (``no match``).  A
later dictionary line never changes an earlier probe's result, and results
never depend on partitioning.

The dictionary's name versions are few (one per code and rename) and do not
grow with the probe feed.  Adaptive execution broadcasts them when their real
size allows it, and otherwise splits a hot code's partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import split_keep_leading
from eventide.functions.time import utc_hour_start
from eventide.operators.dictionary import change_feed, name_versions
from eventide.operators.scan import Blocks, Scan, prefix_scan

NO_MATCH = "no match"


def route_of(code: Column, marker: str = "CN") -> Column:
    """0 when the code contains ``marker`` (case-sensitive), else 1."""
    return F.when(F.coalesce(code.contains(marker), F.lit(False)), 0).otherwise(1).cast("int")


def asof_lookup(
    probes: DataFrame,
    snapshots: DataFrame,
    key: str,
    at: str,
    default: str = NO_MATCH,
) -> DataFrame:
    """Add ``result``: the name of ``key`` valid at ``at``, else ``default``.

    Empty and null keys never match.  ``valid_from <= at < valid_to`` selects
    at most one version per probe, so every probe keeps exactly one row.
    """
    versions = name_versions(snapshots).select(
        F.col("code").alias("_vcode"),
        F.col("name").alias("_vname"),
        F.col("valid_from").alias("_vfrom"),
        F.col("valid_to").alias("_vto"),
    )
    k, t = F.col(key), F.col(at)
    cond = (
        (k == F.col("_vcode"))
        & (F.col("_vfrom") <= t)
        & (F.col("_vto").isNull() | (t < F.col("_vto")))
        & (k != F.lit(""))
    )
    return (
        probes.join(versions, cond, "left")
        .withColumn("result", F.coalesce(F.col("_vname"), F.lit(default)))
        .drop("_vcode", "_vname", "_vfrom", "_vto")
    )


def current_lookup(
    probes: DataFrame,
    current: DataFrame,
    key: str,
    default: str = NO_MATCH,
) -> DataFrame:
    """Add ``result`` from one dictionary version (``code, name``)."""
    dim = current.select(F.col("code").alias("_dcode"), F.col("name").alias("_dname"))
    cond = (F.col(key) == F.col("_dcode")) & (F.col(key) != F.lit(""))
    return (
        probes.join(dim, cond, "left")
        .withColumn("result", F.coalesce(F.col("_dname"), F.lit(default)))
        .drop("_dcode", "_dname")
    )


def mixed_feed_lookup(snapshots: DataFrame, mixed: DataFrame, blocks: Blocks, default: str = NO_MATCH) -> DataFrame:
    """Lookup over one mixed feed of dictionary lines and Kafka messages.

    The feed is the lines of changed polls at ``loaded_at`` and the
    ``mixed`` rows (``seq, arrival_ts, value``) at ``arrival_ts``, ordered by
    time with dictionary lines first on ties, then ``(snapshot_no, line_no)``
    or ``seq``.  An item of more than one space token upserts its first token
    to its second; any other item is a probe keyed by its whole untrimmed
    text and gets the latest earlier name for exactly that text.  The upserts
    grow with the feed, so this is a keyed "last value" prefix scan, not a
    broadcast.  Output one row per ``mixed`` row: ``seq, kind, result``.
    """
    dict_items = change_feed(snapshots).select(
        F.col("loaded_at").alias("at"),
        F.lit(0).alias("origin"),
        F.col("snapshot_no").cast("bigint").alias("o1"),
        F.col("line_no").cast("bigint").alias("o2"),
        F.lit(None).cast("bigint").alias("seq"),
        F.col("line").alias("item"),
    )
    kafka_items = mixed.select(
        F.col("arrival_ts").alias("at"),
        F.lit(1).alias("origin"),
        F.col("seq").alias("o1"),
        F.lit(0).cast("bigint").alias("o2"),
        F.col("seq"),
        F.col("value").alias("item"),
    )
    items = dict_items.unionByName(kafka_items)
    tokens = split_keep_leading(F.col("item"), " ")
    items = items.withColumn("_tok", tokens)
    upsert = F.coalesce(F.size("_tok") > 1, F.lit(False))
    items = items.select(
        "at",
        "origin",
        "o1",
        "o2",
        "seq",
        "item",
        upsert.alias("is_upsert"),
        F.when(upsert, F.get(F.col("_tok"), 0)).otherwise(F.col("item")).alias("k"),
        F.when(upsert, F.get(F.col("_tok"), 1)).alias("upsert_name"),
        F.unix_micros("at").alias("at_us"),
    )
    scanned = prefix_scan(
        items,
        [Scan("prior_name", "last", F.col("upsert_name"), inclusive=False)],
        order=["at_us", "origin", "o1", "o2"],
        blocks=blocks,
        block_order=F.col("at_us"),
        keys=["k"],
    )
    return scanned.where(F.col("origin") == 1).select(
        "seq",
        F.when(F.col("is_upsert"), "upsert").otherwise("probe").alias("kind"),
        F.when(F.col("is_upsert"), F.col("item"))
        .otherwise(F.coalesce(F.col("prior_name"), F.lit(default)))
        .alias("result"),
    )


def hot_codes(probes: DataFrame, threshold: float = 0.05) -> DataFrame:
    """``hour_start, code, n, probes, share`` of codes above ``threshold`` of an hour's probes.

    ``probes`` has ``arrival_ts, code``; rows without a code are no probes.
    """
    hour = utc_hour_start(F.col("arrival_ts")).alias("hour_start")
    counts = probes.where("code is not null").groupBy(hour, "code").agg(F.count(F.lit(1)).alias("n"))
    hours = counts.groupBy("hour_start").agg(F.sum("n").alias("probes"))
    share = F.col("n") / F.col("probes")
    return counts.join(hours, "hour_start").select("hour_start", "code", "n", "probes", share.alias("share")).where(
        F.col("share") > threshold
    )
