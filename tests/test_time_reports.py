"""Reports of vehicles, rooms, fields and words over time, against plain versions.

All rows built here are made up for these tests.
"""

import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from eventide.operators import vehicles as V
from eventide.operators.ingest import accepted_tag_events, decode_chat_messages
from eventide.operators.scan import Blocks, plan_blocks
from eventide.operators.words import tokenize
from eventide.plans import words
from eventide.sources.current import merge_current, read_current
from eventide.sources.fs import list_names
from eventide.sources.tables import read_table
from tests.conftest import data_root

HOUR, DAY = 3_600_000, 86_400_000


def source():
    return os.path.join(data_root(), "sf0.01")


def tuples(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_blocks_follow_bursts_and_ignore_stray_values(spark):
    # Half of all rows in one second, and one row far away.
    times = spark.range(20_000).select(F.when(F.col("id") < 10_000, F.col("id") % 1000).otherwise(F.col("id") * 1000).alias("t"))
    stray = times.unionAll(spark.createDataFrame([(10**17,)], "t long"))
    blocks = plan_blocks(stray, F.col("t"), rows_per_block=1000)
    sizes = [r.n for r in blocks.number(stray, F.col("t"), "b").groupBy("b").agg(F.count("*").alias("n")).collect()]
    assert len(sizes) == blocks.count >= 20 and max(sizes) < 1200
    assert [r.b for r in Blocks((5.0,)).number(spark.createDataFrame([(None,), (4,), (5,)], "t long"), F.col("t"), "b").collect()] == [0, 0, 1]


def test_backlog_counts_vehicles_at_full_hours(spark):
    history = spark.createDataFrame(
        [(1, 5, 1000, None), (2, 5, 2000, 2 * HOUR), (3, 5, 5000, 6000), (1, 6, HOUR, 2 * HOUR), (2, 6, 2 * HOUR, None), (4, 7, -HOUR - 1, 0)],
        "vehicle_id long, tag_id int, from_ms long, to_ms long",
    )
    assert tuples(V.tag_backlog(history)) == [(5, HOUR, 2), (5, 2 * HOUR, 1), (6, HOUR, 1), (7, -HOUR, 1), (7, 0, 0)]


def test_current_record_does_not_depend_on_merges(spark, scratch):
    events = accepted_tag_events(read_table(spark, source(), "tag_feed"))
    rank = lambda r: (r.event_time_ms, r.kafka_ts, r.kafka_partition, r.kafka_offset, -r.seq)
    newest = {}
    for r in events.where("vehicle_id is not null").collect():
        newest[r.vehicle_id] = max(newest.get(r.vehicle_id, r), r, key=rank)
    for part in (2, 0, 1, 2):
        merge_current(spark, events.where(F.col("seq") % 3 == part), f"{scratch}/t")
    got = {r.vehicle_id: r for r in read_current(spark, f"{scratch}/t").collect()}
    assert {v: (r.seq, r.content, r.city_id) for v, r in got.items()} == {v: (r.seq, r.content, r.city_id) for v, r in newest.items()}
    merge_current(spark, events.where(F.col("vehicle_id") == min(newest)), f"{scratch}/t")
    assert len([n for n in list_names(spark, f"{scratch}/t/merge-4") if n.startswith("bucket=")]) == 1
    assert read_current(spark, f"{scratch}/t").count() == len(newest)
    merge_current(spark, events.limit(0), f"{scratch}/none")
    assert read_current(spark, f"{scratch}/none").collect() == []


def test_top_words_from_stored_summaries(spark):
    lines = read_table(spark, source(), "word_lines")
    at = {r.seq: r.received_at for r in lines.collect()}
    true = defaultdict(Counter)
    for r in tokenize(lines).collect():
        hour = at[r.seq].replace(minute=0, second=0, microsecond=0)
        true["hour", hour][r.token] += 1
        true["day", hour.replace(hour=0)][r.token] += 1
    got = defaultdict(dict)
    for r in words.top_words_by_period(spark, source()).collect():
        got[r.period, r.period_start][r.word] = r.n_est
        assert r.tokens == true[r.period, r.period_start].total()
    assert got.keys() == true.keys()
    for period, counts in true.items():
        slack = 0.0005 * counts.total()
        found = got[period]
        assert len(found) == min(10, len(counts))
        assert all(abs(n - counts[w]) <= slack for w, n in found.items())
        left = max((n for w, n in counts.items() if w not in found), default=0)
        assert left - min(counts[w] for w in found) <= 2 * slack
