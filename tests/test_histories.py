"""Histories, rollups and audits of the feeds, on made-up rows and by the laws they keep."""

import os
import random

import pytest
from pyspark.sql import functions as F
from eventide.operators import lookup as L
from eventide.operators import vehicles as V
from eventide.operators.dictionary import name_history
from eventide.operators.scan import Scan, plan_blocks, prefix_scan
from eventide.plans import codes, eventtime, feeds
from tests.conftest import data_root


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def tag_events(spark, records):
    """Decoded events from (seq, offset, vehicle_id, event_time_ms, tags, tag_id, tag_type)."""
    df = spark.createDataFrame(
        records,
        "seq long, kafka_offset long, vehicle_id long, event_time_ms long, all_tag_ids array<int>, tag_id int, tag_type int",
    )
    return df.select(
        "*", F.lit("t").alias("topic"), F.lit(0).alias("kafka_partition"), F.timestamp_millis("event_time_ms").alias("kafka_ts")
    )


@pytest.mark.parametrize("rows_per_block", [1, 100])
def test_tag_history_follows_event_time(spark, rows_per_block):
    events = tag_events(
        spark,
        [
            (1, 1, 7, 1000, [5, 6, 5], None, None),
            (2, 2, 7, 3000, [5], None, None),
            (3, 3, 7, 2000, [5], None, None),
            (4, 4, 7, 4000, None, None, None),
            (5, 5, 7, 5000, [6], None, None),
            (6, 5, 7, 5000, [6], None, None),
            (7, 6, None, 5000, [6], None, None),
        ],
    )
    got = V.tag_history(events, plan_blocks(events, F.col("event_time_ms"), rows_per_block))
    assert rows(got, "tag_id", "from_seq") == [(7, 5, 1, 1000, 4000), (7, 6, 1, 1000, 2000), (7, 6, 5, 5000, None)]


def test_hourly_rollup_counts_a_redelivered_event_once(spark):
    events = tag_events(
        spark,
        [
            (1, 1, 7, 10, None, 3, 2),
            (2, 1, 7, 10, None, 3, 2),
            (3, 2, 7, 3_599_999, None, 1, None),
            (4, 3, 7, 3_600_000, None, None, 2),
            (5, 4, None, -1, None, 3, 2),
        ],
    )
    assert rows(V.hourly_rollup(events), "vehicle_id", "hour_start_ms") == [
        (None, -3_600_000, [(2, 1)], [3]),
        (7, 0, [(None, 1), (2, 1)], [1, 3]),
        (7, 3_600_000, [(2, 1)], []),
    ]


def test_a_code_at_the_threshold_is_not_hot(spark):
    probes = [("a",)] * 1 + [("",)] * 2 + [(None,)] * 9 + [(f"c{i}",) for i in range(17)]
    df = spark.createDataFrame(probes, "code string").withColumn("arrival_ts", F.timestamp_seconds(F.lit(7205)))
    assert [(r.code, r.n, r.probes, r.share) for r in L.hot_codes(df).collect()] == [("", 2, 20, 0.1)]


def test_name_history_keeps_the_last_line_of_an_instant(spark):
    lines = [(1, 1, 0, 1, "A x"), (2, 1, 0, 2, "A y"), (3, 2, 60, 1, "A y z"), (4, 3, 90, 1, "A x"), (5, 3, 90, 2, "B")]
    df = spark.createDataFrame(lines, "line_id long, snapshot_no int, at int, line_no int, line string")
    got = name_history(df.withColumn("loaded_at", F.timestamp_seconds("at")))
    got = got.select("code", "name", F.unix_seconds("valid_from"), F.unix_seconds("valid_to"))
    assert rows(got, "valid_from") == [("A", "y", 0, 90), ("A", "x", 90, None)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_current_names_end_the_history(spark, scale):
    source = os.path.join(data_root(), scale)
    last = codes.dictionary_name_history(spark, source).where("valid_to is null").select("code", "name")
    assert rows(last, "code") == rows(codes.current_dictionary(spark, source).select("code", "name"), "code")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pane_ranges_list_exactly_the_panes(spark, scale):
    source = os.path.join(data_root(), scale)
    ranges = eventtime.tick_pane_ranges(spark, source)
    listed = ranges.where("first_pane is not null").select(
        "payload", "window_start_ms", F.explode(F.sequence("first_pane", "last_pane")).alias("pane_no"), "seq"
    )
    panes = eventtime.tick_allowed_lateness_panes(spark, source).select(
        "payload", "window_start_ms", "pane_no", F.explode("seqs").alias("seq")
    )
    order = ["payload", "window_start_ms", "pane_no", "seq"]
    assert rows(listed, *order) == rows(panes, *order)
    assert ranges.where("(status = 'late') != (first_pane is null)").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rollup_counts_every_event(spark, scale):
    source = os.path.join(data_root(), scale)
    n = feeds.vehicle_tag_hourly_rollup(spark, source).select(F.explode("type_counts.n").alias("n")).agg(F.sum("n")).first()[0]
    accepted = feeds.vehicle_tag_ingest(spark, source).where("reject_reason is null and content is not null")
    assert n == accepted.select("kafka_partition", "kafka_offset").distinct().count()


@pytest.mark.parametrize("rows_per_block", [3, 100])
def test_tag_history_shuffles_only_the_records(spark, rows_per_block):
    # Vehicle 1 has more records than a block holds, the others have fewer.
    records = [(i, i, 1 if i % 2 else i, 1000 * i, [i // 4 % 3, 9], None, None) for i in range(20)]
    events = tag_events(spark, records)
    blocks = plan_blocks(events, F.col("event_time_ms"), rows_per_block)
    got = V.tag_history(events, blocks)
    whole = V.tag_history(events, plan_blocks(events, F.col("event_time_ms"), 1))
    assert rows(got, "vehicle_id", "tag_id", "from_seq") == rows(whole, "vehicle_id", "tag_id", "from_seq")
    assert (1, 9, 1, 1000, None) in rows(got, "vehicle_id")
    if rows_per_block == 100:
        assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_stored_tag_events_hold_only_what_is_needed(spark):
    backlog = feeds.vehicle_tag_backlog(spark, os.path.join(data_root(), "sf0.001"))
    stored = backlog.inputFiles()
    assert stored and set(spark.read.parquet(*stored).columns) == {"vehicle_id", "all_tag_ids", *V.EVENT_ORDER}


def sequential_history(records):
    """What ``tag_history`` returns, by going through each vehicle's records in order."""
    found, on, last = [], {}, {}
    for seq, offset, vehicle, ms, tags, *_ in sorted(records, key=lambda r: (r[3], r[1], r[0])):
        if vehicle is None:
            continue
        now, before = set(tags or ()), last.get(vehicle, set())
        found += [(vehicle, t, *on.pop((vehicle, t)), ms) for t in before - now]
        on |= {(vehicle, t): (seq, ms) for t in now - before}
        last[vehicle] = now
    return [*found, *((v, t, *start, None) for (v, t), start in on.items())]


@pytest.mark.parametrize("rows_per_block", [1, 7, 30, 1000])
def test_tag_history_of_odd_records(spark, rows_per_block):
    # Null vehicles and lists, repeated tags, equal times, and records delivered twice.
    # Null elements, which decoding rejects, only where no vehicle is split.
    r = random.Random(5)
    lists = [None, [], [1], [1, 2], [2, 2, 3], [3, None if rows_per_block == 1000 else 4], [1, 2, 3]]
    records = [(i, i, r.choice([None, 7, 7, 7, 8, 9]), 1000 * r.randrange(40), r.choice(lists), None, None) for i in range(120)]
    records += [(200 + i, *records[i][1:]) for i in range(0, 120, 9)]
    events = tag_events(spark, records)
    got = V.tag_history(events, plan_blocks(events, F.col("event_time_ms"), rows_per_block))
    key = lambda row: (row[0], row[1] is not None, row[1] or 0, row[2])
    assert sorted(map(tuple, got.collect()), key=key) == sorted(sequential_history(records), key=key)


def test_a_tag_on_one_record_is_sorted_as_one_row(spark, monkeypatch):
    scanned, scan = [], V.prefix_scan
    monkeypatch.setattr(V, "prefix_scan", lambda df, *a, **k: scanned.append(df) or scan(df, *a, **k))
    events = tag_events(spark, [(i, i, 7, 1000 * i, [2 * i, 2 * i + 1], None, None) for i in range(10)])
    got = V.tag_history(events, plan_blocks(events, F.col("event_time_ms"), 100))
    assert got.count() == 20
    changes = scanned[1]
    assert changes.count() == 20
    assert not {"kafka_ts", "kafka_partition", "kafka_offset"} & set(changes.columns)


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("rows_per_block", [1, 3, 100])
def test_next_row_may_be_in_a_later_block(spark, rows_per_block, backwards):
    df = spark.createDataFrame([(i, "a" if i % 5 else "b") for i in range(12)], "seq long, k string")
    blocks = plan_blocks(df, F.col("seq"), rows_per_block)
    after = Scan("after", "next", F.col("seq"))
    got = prefix_scan(df, [after], ["seq"], blocks, F.col("seq"), keys=["k"], backwards=backwards)
    expected = []
    for k in "ab":
        seqs = sorted((i for i in range(12) if (i % 5 > 0) == (k == "a")), reverse=backwards)
        expected += [(k, *pair) for pair in zip(seqs, [*seqs[1:], None])]
    assert rows(got.select("k", "seq", "after"), "k", "seq") == sorted(expected, key=lambda r: r[:2])
