"""Word counting over socket text lines.

Lines are identified by ``seq``; rows with the same ``seq`` are copies of one
line and count once.  Tokens come from splitting on single spaces (leading and
inner empty tokens kept) and are ordered by ``(seq, pos)``.  Running counts
use the blocked prefix scan of :mod:`eventide.operators.scan`, so a word that
makes up a third of the feed is still counted by many tasks.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import split_keep_leading
from eventide.functions.time import utc_hour_start
from eventide.operators.scan import DEFAULT_ROWS_PER_BLOCK, Blocks, Scan, plan_blocks, prefix_scan


# The partition summaries run in Python workers; ship this module's functions
# by value so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``seq``; copies of a line are dropped.

    Copies are equal in every column, so a hash ``distinct`` over the selected
    columns drops them with map-side partial aggregation and no sort.
    """
    return lines.distinct()


def tokenize(lines: DataFrame) -> DataFrame:
    """``seq, pos, token``: one row per token of each distinct line."""
    return distinct_lines(lines.select("seq", "line")).select(
        "seq", F.posexplode(split_keep_leading(F.col("line"), " ")).alias("pos", "token")
    )


def line_blocks(lines: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> Blocks:
    """Block ranges over ``seq`` for token scans.

    Planned from the line table; a line averages several tokens, so blocks are
    sized by lines with a tenth of the token budget.
    """
    return plan_blocks(lines.select("seq"), F.col("seq"), rows_per_block=max(1, rows_per_block // 10))


def running_count(tokens: DataFrame, word_col: str, blocks: Blocks, keys: list[str] | None = None, out: str = "n") -> DataFrame:
    """Running number of tokens per key (default: per word) in ``(seq, pos)`` order."""
    keys = [word_col] if keys is None else keys
    return prefix_scan(
        tokens,
        [Scan(out, "sum", F.lit(1).cast("bigint"))],
        order=["seq", "pos"],
        blocks=blocks,
        block_order=F.col("seq"),
        keys=keys,
    )


def running_word_count(tokens: DataFrame, blocks: Blocks) -> DataFrame:
    """``seq, pos, word, n``: n is the count of this word up to this token."""
    t = tokens.select("seq", "pos", F.col("token").alias("word"))
    return running_count(t, "word", blocks).select("seq", "pos", "word", "n")


def prefixed_word_count(tokens: DataFrame, blocks: Blocks, prefix: str = "xx_") -> DataFrame:
    """Running word count after prefixing every token with ``prefix``."""
    t = tokens.select("seq", "pos", F.concat(F.lit(prefix), F.col("token")).alias("word"))
    return running_count(t, "word", blocks).select("seq", "pos", "word", "n")


def bucket_running_total(tokens: DataFrame, blocks: Blocks, bucket: F.Column | None = None) -> DataFrame:
    """``seq, pos, word, total``: a counter shared by every word of a bucket.

    With the default single bucket, total is the token's 1-based position in
    ``(seq, pos)`` order over the whole input.
    """
    t = tokens.select("seq", "pos", F.col("token").alias("word"))
    keys: list[str] = []
    if bucket is not None:
        t = t.withColumn("bucket", bucket)
        keys = ["bucket"]
    return running_count(t, "word", blocks, keys=keys, out="total").select("seq", "pos", "word", "total")


def word_totals(tokens: DataFrame) -> DataFrame:
    """``word, n``: the final state of the running word count."""
    return tokens.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------------------
# Heavy hitters in bounded memory (Misra-Gries summaries)


def _misra_gries(batches: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    """Summarise one partition's words in at most ``capacity`` counters.

    Each Arrow batch is counted exactly, merged into the summary and pruned
    by subtracting the (capacity+1)-th largest counter.  A word's counter
    undercounts it by at most (tokens seen) / (capacity + 1).  A last row with
    a null word carries the number of tokens the partition saw.
    """
    summary = pd.Series(dtype="int64")
    seen = 0
    for batch in batches:
        seen += len(batch)
        counts = batch["word"].value_counts(dropna=False)
        summary = summary.add(counts, fill_value=0).astype("int64")
        if len(summary) > capacity:
            cut = summary.nlargest(capacity + 1).iloc[-1]
            summary = summary[summary > cut] - cut
    out = pd.DataFrame({"word": list(summary.index) + [None], "n": list(summary.values) + [seen]})
    out["n"] = out["n"].astype("int64")
    yield out


def heavy_hitters(tokens: DataFrame, support: float = 0.001, error: float = 0.0002) -> DataFrame:
    """Words making up at least ``support`` of all tokens, with estimates.

    Each partition keeps a Misra-Gries summary of ``ceil(1/error)`` counters,
    so the shuffle carries at most that many rows per partition.  Summaries are
    added; estimates undercount by at most ``error * N``, so reporting words
    with an estimate of at least ``(support - error) * N`` returns every word
    at or above the support and none below ``support - error``.  The summed
    table is checkpointed so the token pass runs once; only the scalar N
    reaches the driver.
    """
    capacity = math.ceil(1.0 / error)
    words = tokens.select(F.col("token").alias("word"))
    partials = words.mapInPandas(lambda it: _misra_gries(it, capacity), "word string, n bigint")
    # Summed per word (the null word sums the token counts into N), then
    # checkpointed: at most one row per word kept by some summary.
    est = partials.groupBy("word").agg(F.sum("n").cast("bigint").alias("n_est")).checkpoint(eager=True)
    n_total = est.where(F.col("word").isNull()).first()
    threshold = (support - error) * (n_total["n_est"] if n_total else 0)
    return est.where(F.col("word").isNotNull() & (F.col("n_est") >= F.lit(threshold)))


def word_summaries(lines: DataFrame, tokens: DataFrame, tracked: int = 16_384) -> DataFrame:
    """One small summary per UTC hour of arrival: ``hour_start, tokens, summary``.

    The summary is a sketch of the hour's most frequent words that follows
    ``tracked`` of them at a time.  Summaries can be merged.
    """
    hours = lines.select("seq", utc_hour_start(F.col("received_at")).alias("hour_start")).distinct()
    return tokens.join(hours, "seq").groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("tokens"), F.expr(f"approx_top_k_accumulate(token, {tracked})").alias("summary")
    )


def top_words(summaries: DataFrame, k: int = 10, tracked: int = 16_384) -> DataFrame:
    """``period, period_start, word, n_est, tokens`` for every hour and UTC day of :func:`word_summaries`.

    A day's words come from the merged summaries of its hours.  Estimates are off
    by at most 3.5 / ``tracked`` of the period's tokens.
    """
    us = F.unix_micros("hour_start")
    day = F.timestamp_micros(us - F.pmod(us, F.lit(86_400_000_000))).alias("period_start")
    days = summaries.groupBy(day).agg(F.sum("tokens").alias("tokens"), F.expr(f"approx_top_k_combine(summary, {tracked})").alias("summary"))
    hours = summaries.select(F.lit("hour").alias("period"), F.col("hour_start").alias("period_start"), "tokens", "summary")
    periods = hours.unionByName(days.withColumn("period", F.lit("day")))
    return periods.select("period", "period_start", "tokens", F.expr(f"inline(approx_top_k_estimate(summary, {k}))").alias("word", "n_est")).select(
        "period", "period_start", "word", "n_est", "tokens"
    )
