"""Approximate queries meet their stated error bounds against exact answers."""

import os

from pyspark.sql import functions as F

from eventide.operators import words as W
from eventide.plans import eventtime, feeds, words
from eventide.sources.tables import read_table
from tests.conftest import data_root


def test_heavy_hitters_bounds(spark):
    source = os.path.join(data_root(), "sf0.01")
    tokens = W.tokenize(read_table(spark, source, "word_lines"))
    exact = {r.word: r.n for r in W.word_totals(tokens).collect()}
    n = sum(exact.values())
    s, e = 0.001, 0.0002
    got = {r.word: r.n_est for r in words.approx_word_heavy_hitters(spark, source, s, e).collect()}
    for w, c in exact.items():
        if c >= s * n:
            assert w in got
        if c < (s - e) * n:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= e * n


def test_heavy_hitters_prune_when_capacity_is_small(spark):
    # Made-up lines: one frequent word among many rare ones, so summaries overflow.
    rows = [(i, None, ("hot " if i % 3 == 0 else "") + f"w{i % 997} v{i}") for i in range(6000)]
    lines = spark.createDataFrame(rows, "seq long, received_at timestamp, line string").repartition(4)
    tokens = W.tokenize(lines)
    exact = {r.word: r.n for r in W.word_totals(tokens).collect()}
    n = sum(exact.values())
    s, e = 0.05, 0.01
    got = {r.word: r.n_est for r in W.heavy_hitters(tokens, s, e).collect()}
    assert "hot" in got
    for w, c in exact.items():
        if c < (s - e) * n:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= e * n


def _check_quantiles(rows, delays):
    delays = sorted(delays)
    n = len(delays)
    for r in rows:
        assert r.n == n and r.max_delay_ms == delays[-1]
        lo = sum(1 for d in delays if d < r.delay_ms)
        hi = sum(1 for d in delays if d <= r.delay_ms)
        target = r.q * n
        assert lo - 0.001 * n <= target <= hi + 0.001 * n


def test_delay_quantiles_rank_bounds(spark):
    source = os.path.join(data_root(), "sf0.01")
    rows = eventtime.watermark_delay_quantiles(spark, source).collect()
    assert sorted(r.q for r in rows) == [0.5, 0.9, 0.99, 0.999]
    kept = eventtime.timed_word_parse(spark, source).where(F.col("status") == "kept").select("seq", "ts_ms")
    raw = read_table(spark, source, "timed_words").select("seq", F.unix_millis("received_at").alias("r"))
    delays = [r.r - r.ts_ms for r in kept.join(raw, "seq").collect()]
    _check_quantiles(rows, delays)


def test_vehicle_delay_quantiles(spark):
    source = os.path.join(data_root(), "sf0.01")
    rows = feeds.vehicle_event_delay_quantiles(spark, source).collect()
    ev = feeds.vehicle_tag_ingest(spark, source).where(F.col("reject_reason").isNull() & F.col("content").isNotNull())
    delays = [r.d for r in ev.select((F.unix_millis("kafka_ts") - F.col("event_time_ms")).alias("d")).collect()]
    _check_quantiles(rows, delays)
