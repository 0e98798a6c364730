"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Label every node of ``links`` (``a``, ``b``: long) with the smallest node it reaches.

    Alternates two steps that turn each component into a star around its
    smallest node: every node hands its larger neighbours, then its smaller
    ones, to the smallest neighbour it knows.  The number of rounds grows with
    the logarithm of the component size.  Each round is written out, so a lost
    executor costs one round.  Returns ``node`` and ``component`` for all nodes
    that have a link, the smallest node of a component excepted.
    """
    links = scratch.save(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links-0")
    seen, step = None, 0
    while (now := _checksum(links)) != seen:
        seen, step = now, step + 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        links = scratch.save(small, f"links-{step}")
        scratch.drop(f"links-{step - 1}")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
