"""Golden cases on small frames built here, including odd rows.

All rows below are made up for these tests.
"""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from eventide.functions.time import local_midnight_ms
from eventide.operators import dictionary as D
from eventide.operators import eventtime as E
from eventide.operators import ingest as I
from eventide.operators import lookup as L
from eventide.operators import words as W
from eventide.operators.scan import Blocks, Scan, plan_blocks, prefix_scan
from eventide.operators.vehicles import window_argmax
from eventide.schemas import CHAT_FEED, CODE_FEED, DICT_SNAPSHOTS, READINGS, TAG_FEED, TEXT_LINES

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def lines_df(spark, lines, start_seq=1):
    rows = [(start_seq + i, T0 + dt.timedelta(seconds=i), v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, TEXT_LINES)


def tiny_blocks(df, col="seq"):
    return plan_blocks(df, F.col(col), rows_per_block=2)


# ---------------------------------------------------------------------------
# Tokens and word counts


def test_tokenize_keeps_leading_and_inner_empty_tokens(spark):
    df = lines_df(spark, ["a  b  ", " a", "", "  ", "x\ty", "A a"])
    got = {}
    for r in W.tokenize(df).collect():
        got.setdefault(r.seq, []).append((r.pos, r.token))
    assert [t for _, t in sorted(got[1])] == ["a", "", "b"]
    assert [t for _, t in sorted(got[2])] == ["", "a"]
    assert [t for _, t in sorted(got[3])] == [""]
    assert 4 not in got
    assert [t for _, t in sorted(got[5])] == ["x\ty"]
    assert [t for _, t in sorted(got[6])] == ["A", "a"]


def test_running_prefixed_and_bucket_counts(spark):
    df = lines_df(spark, ["a b a"])
    tokens = W.tokenize(df)
    b = Blocks()
    run = [(r.word, r.n) for r in W.running_word_count(tokens, b).orderBy("seq", "pos").collect()]
    pre = [(r.word, r.n) for r in W.prefixed_word_count(tokens, b).orderBy("seq", "pos").collect()]
    tot = [(r.word, r.total) for r in W.bucket_running_total(tokens, b).orderBy("seq", "pos").collect()]
    assert run == [("a", 1), ("b", 1), ("a", 2)]
    assert pre == [("xx_a", 1), ("xx_b", 1), ("xx_a", 2)]
    assert tot == [("a", 1), ("b", 2), ("a", 3)]


def test_copies_of_a_line_count_once(spark):
    rows = [(5, T0, "a a"), (5, T0, "a a"), (6, T0, "a")]
    df = spark.createDataFrame(rows, TEXT_LINES)
    tokens = W.tokenize(df)
    assert sorted((r.word, r.n) for r in W.word_totals(tokens).collect()) == [("a", 3)]


# ---------------------------------------------------------------------------
# Blocked prefix scans against a sequential model


def test_prefix_scan_matches_sequential_model_under_skew(spark):
    rnd = random.Random(7)
    rows = []
    for seq in range(1, 401):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 9)}"
        val = None if rnd.random() < 0.1 else rnd.randint(-50, 50)
        rows.append((seq * 3, key, val))
    df = spark.createDataFrame(rows, "seq long, key string, v long")
    blocks = plan_blocks(df, F.col("seq"), rows_per_block=17)
    assert blocks.count > 10
    keyed = prefix_scan(
        df,
        [Scan("s", "sum", F.coalesce(F.col("v"), F.lit(0))), Scan("last", "last", F.col("v"), inclusive=False)],
        ["seq"],
        blocks,
        F.col("seq"),
        keys=["key"],
    )
    glob = prefix_scan(df, [Scan("mx", "max", F.col("v"), inclusive=False)], ["seq"], blocks, F.col("seq"))
    sums, lasts, mx = {}, {}, None
    want_keyed, want_glob = {}, {}
    for seq, key, val in rows:
        sums[key] = sums.get(key, 0) + (val or 0)
        want_keyed[seq] = (sums[key], lasts.get(key))
        if val is not None:
            lasts[key] = val
        want_glob[seq] = mx
        if val is not None:
            mx = val if mx is None else max(mx, val)
    assert {r.seq: (r.s, r["last"]) for r in keyed.collect()} == want_keyed
    assert {r.seq: r.mx for r in glob.collect()} == want_glob


# ---------------------------------------------------------------------------
# Threshold alerts


def readings_df(spark, series):
    rows, seq = [], 0
    for sensor, values in series.items():
        for v in values:
            seq += 1
            rows.append((seq, sensor, v, T0))
    return spark.createDataFrame(rows, READINGS)


# ---------------------------------------------------------------------------
# Timed words and the windowed count


def test_timed_word_validation(spark):
    vals = ["1000,a", "1000,a,", ",a", "x,a", None, "", ",", "1000,", "1000,a,b", " 12 ,a", "+5,b", "99999999999999999999,a"]
    df = lines_df(spark, vals)
    got = {r.seq: (r.status, r.ts_ms, r.word) for r in I.parse_timed_words(df).collect()}
    assert got[1] == ("kept", 1000, "a")
    assert got[2] == ("kept", 1000, "a")
    assert got[3][0] == "rejected" and got[4][0] == "rejected"
    assert all(got[i][0] == "filtered" for i in (5, 6, 7, 8, 9))
    assert got[10][0] == "rejected"
    assert got[11] == ("kept", 5, "b")
    assert got[12][0] == "rejected"


def test_windowed_count_exact_replay(spark):
    df = lines_df(spark, ["1000,a", "29999,a", "30000,a", "2000,b", "34999,b", "3000,a"])
    kept = I.parse_timed_words(df).where(F.col("status") == "kept")
    got = sorted(tuple(r) for r in E.windowed_count(kept, tiny_blocks(df)).collect())
    assert got == [(0, "a", 1000, 2), (0, "b", 2000, 1), (30000, "a", 30000, 1), (30000, "b", 34999, 1)]


# ---------------------------------------------------------------------------
# Tick watermarks, statuses and panes

TICKS = [(1, 1000), (2, 1500), (3, 3000), (4, 1800), (5, 5000), (6, 1900), (7, 2500)]


def ticks_df(spark, marker_rows=(1, 2, 4, 5, 6, 7)):
    rows = []
    for seq, ts in TICKS:
        payload = "hetu" if seq in marker_rows else "p"
        rows.append((seq, T0, f"{ts}\t{payload}\t{ts - 1000}"))
    return spark.createDataFrame(rows, TEXT_LINES)


def test_watermark_policies(spark):
    raw = ticks_df(spark)
    ticks = I.parse_tick_lines(raw).where(F.col("reject_reason").isNull())
    b = tiny_blocks(raw)

    def after(cand):
        return [r.wm_after for r in E.watermark_audit(ticks, cand, b).orderBy("seq").collect()]

    assert after(E.bounded_candidate(10_000)) == [-9000, -8500, -7000, -7000, -5000, -5000, -5000]
    assert after(E.source_candidate()) == [0, 500, 2000, 2000, 4000, 4000, 4000]
    assert after(E.punctuated_candidate()) == [0, 500, 500, 800, 4000, 4000, 4000]
    assert after(E.ascending_candidate()) == [999, 1499, 2999, 2999, 4999, 4999, 4999]
    audit = E.watermark_audit(ticks, E.ascending_candidate(), b).orderBy("seq").collect()
    assert [r.behind for r in audit] == [False, False, False, True, False, True, True]
    assert audit[0].wm_before is None


def test_last_seen_samples_last_row_of_each_period(spark):
    # arrival periods (200 ms): rows 1-2, 3-4, 5-7
    at = {1: 0, 2: 150, 3: 200, 4: 399, 5: 400, 6: 450, 7: 599}
    rows = [(seq, T0 + dt.timedelta(milliseconds=at[seq]), f"{ts}\tp\t0") for seq, ts in TICKS]
    raw = spark.createDataFrame(rows, TEXT_LINES)
    ticks = I.parse_tick_lines(raw).where(F.col("reject_reason").isNull())
    marked = E.last_seen_candidate(ticks)
    got = [r.wm_after for r in E.watermark_audit(marked, F.col("candidate"), tiny_blocks(raw)).orderBy("seq").collect()]
    assert got == [None, 500, 500, 800, 800, 800, 1500]


def test_tick_status_panes_and_late_rows(spark):
    raw = ticks_df(spark, marker_rows=(1, 2, 3, 4, 5, 6, 7))
    ticks = I.parse_tick_lines(raw).where(F.col("reject_reason").isNull())
    cls = E.classify_ticks(ticks, tiny_blocks(raw))
    assert [r.status for r in cls.orderBy("seq").collect()] == [
        "on_time", "on_time", "on_time", "allowed", "on_time", "late", "allowed",
    ]
    panes = sorted((r.window_start_ms, r.pane_no, list(r.seqs)) for r in E.allowed_lateness_panes(cls).collect())
    assert panes == [(0, 1, [1, 2]), (0, 2, [1, 2, 4]), (2000, 1, [3]), (2000, 2, [3, 7]), (4000, 1, [5])]
    rows = E.late_data_rows(cls).collect()
    late = [r for r in rows if r.kind == "late"]
    assert [(r.seq, r.text) for r in late] == [(6, "late:1900\thetu\t900")]
    contents = E.window_contents(cls).collect()
    assert sorted(r.seq for r in contents) == [1, 2, 3, 4, 5, 7]
    assert all(r.text.startswith("on time:") for r in contents)
    assert len([r for r in rows if r.kind == "on_time"]) == 2 + 3 + 1 + 2 + 1


def test_tick_parse_rejects(spark):
    raw = lines_df(spark, ["1\ta\t0", "1\ta", "1 a 0", "1\ta\tNaN", "", "x\ta", "1\ta\t5\tEXTRA", "1\ta\t\t"])
    got = {r.seq: (r.ts_ms, r.payload, r.source_wm_ms, r.reject_reason is None) for r in I.parse_tick_lines(raw).collect()}
    assert got[1] == (1, "a", 0, True)
    assert got[2] == (1, "a", None, True)
    assert not got[3][3] and not got[4][3] and not got[5][3] and not got[6][3]
    assert got[7] == (1, "a", 5, True)
    assert got[8] == (1, "a", None, True)


# ---------------------------------------------------------------------------
# Dictionary polls and lookups


def snapshots_df(spark, polls):
    rows, line_id = [], 0
    for no, lines in enumerate(polls, start=1):
        for line_no, line in enumerate(lines, start=1):
            line_id += 1
            rows.append((line_id, no, T0 + dt.timedelta(hours=no), line_no, line))
    return spark.createDataFrame(rows, DICT_SNAPSHOTS)


def test_change_feed_compares_with_poll_just_before(spark):
    a, b = ["AR Argentina", "CN China"], ["AR Argentine"]
    snaps = snapshots_df(spark, [a, a, b, a, a + [""], a + [""]])
    assert sorted({r.snapshot_no for r in D.change_feed(snaps).collect()}) == [1, 3, 4, 5]
    current = {r.code: r.name for r in D.current_dictionary(snaps).collect()}
    assert current == {"AR": "Argentina", "CN": "China"}


def test_version_diff_and_merge(spark):
    snaps = snapshots_df(spark, [["AR X", "CN C"], ["AR Y"], ["AR X", "US U", "US V"]])
    diff = sorted(tuple(r) for r in D.version_diff(snaps).collect())
    assert diff == [
        (2, "AR", "renamed", "X", "Y"),
        (2, "CN", "removed", "C", None),
        (3, "AR", "renamed", "Y", "X"),
        (3, "US", "added", None, "V"),
    ]
    merged = sorted(tuple(r) for r in D.merged_dictionary(snaps).collect())
    assert merged == [("AR", "X", 1, 3), ("CN", "C", 1, 1), ("US", "V", 3, 3)]


def test_dict_line_tokens(spark):
    snaps = snapshots_df(spark, [["AB  Name", "AB Name ", "ONE", "", "T\tX", "CJK 名字 more"]])
    got = [(r.code, r.name, r.reject_reason is None) for r in I.parse_dict_lines(snaps).orderBy("line_no").collect()]
    assert got == [("AB", "", True), ("AB", "Name", True), (None, None, False), (None, None, False), (None, None, False), ("CJK", "名字", True)]


def probes_df(spark, topic, values, start=T0 + dt.timedelta(hours=1, minutes=30)):
    rows = [(100 + i, topic, 0, i, start + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, CODE_FEED)


def test_asof_lookup_sees_only_earlier_lines(spark):
    snaps = snapshots_df(spark, [["AR X"], ["AR Y", " E"]])  # poll 1 at +1h, poll 2 at +2h
    early = probes_df(spark, "codes", ["AR", "ar", "AR ", ""]).select("seq", F.col("value").alias("code"), "arrival_ts")
    late = probes_df(spark, "codes", ["AR", ""], start=T0 + dt.timedelta(hours=3)).select(
        "seq", F.col("value").alias("code"), "arrival_ts"
    )
    got_early = [r.result for r in L.asof_lookup(early, snaps, "code", "arrival_ts").orderBy("seq").collect()]
    got_late = [r.result for r in L.asof_lookup(late, snaps, "code", "arrival_ts").orderBy("seq").collect()]
    assert got_early == ["X", "no match", "no match", "no match"]
    assert got_late == ["Y", "no match"]


def test_mixed_feed_lookup(spark):
    snaps = spark.createDataFrame([], DICT_SNAPSHOTS)
    feed = probes_df(spark, "code-mixed", ["AR", "AR 阿根廷 Argentina", "AR", "AR Argentine", "AR", "AR ", "ar"])
    got = [(r.kind, r.result) for r in L.mixed_feed_lookup(snaps, feed, Blocks()).orderBy("seq").collect()]
    assert got == [
        ("probe", "no match"),
        ("upsert", "AR 阿根廷 Argentina"),
        ("probe", "阿根廷"),
        ("upsert", "AR Argentine"),
        ("probe", "Argentine"),
        ("probe", "no match"),
        ("probe", "no match"),
    ]


def test_route_rule(spark):
    df = spark.createDataFrame([("CN",), ("XCNX",), ("US",), ("cn",), (None,)], "code string")
    assert [r.route for r in df.select(L.route_of(F.col("code")).alias("route")).collect()] == [0, 0, 1, 1, 1]


def test_record_keys(spark):
    vals = ['{"record":"AR"}', '{"record":7}', '{"record":true}', '{"record":null}', "{}", '{"Record":"x"}', '{"record":"AB"', None, '{"record":" ar "}']
    df = probes_df(spark, "code-keys", vals)
    got = [(r.record, r.reject_reason is None) for r in I.parse_record_keys(df).orderBy("seq").collect()]
    assert got == [("AR", True), ("7", True), ("true", True), (None, True), (None, False), (None, False), (None, False), (None, False), (" ar ", True)]


# ---------------------------------------------------------------------------
# Tag events

BASE_TAG = {"bizType": 1, "cityId": 5, "vehicleId": 42, "eventTime": 1000, "opStatus": 0, "allTagIds": [1, 2], "tagId": 2,
            "tagName": "low_battery", "tagType": 1, "eventType": 1, "extra": "kept"}


def tags_df(spark, bodies):
    rows = [(i + 1, "vehicle-tags", 0, i, None, b, T0) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, TAG_FEED)


def body(**change):
    d = dict(BASE_TAG)
    for k, v in change.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return bytearray(json.dumps(d, ensure_ascii=False).encode("utf-8"))


def test_tag_decoding_rules(spark):
    bodies = [
        body(),
        body(allTagIds=[]),
        body(cityId="5"),
        body(eventTime=...),
        body(allTagIds=["x"]),
        bytearray(b'{"bizType":1,'),
        bytearray(b""),
        bytearray(b"null"),
        bytearray(b"\xff\xfe{}"),
        body(cityId=5.0),
        body(cityId=None),
        body(tagName="刹车"),
        body(vehicleId="12345678901234567890"),
        None,
    ]
    got = {r.seq: r for r in I.decode_tag_events(tags_df(spark, bodies)).collect()}
    assert got[1].outcome == "accepted" and got[1].all_tag_ids == [1, 2] and '"extra": "kept"' in got[1].content
    assert got[2].outcome == "accepted" and got[2].all_tag_ids is None
    assert got[3].city_id == 5
    assert [got[i].outcome for i in (4, 5, 6)] == ["rejected"] * 3
    assert got[6].content == '{"bizType":1,'
    assert got[7].outcome == got[8].outcome == got[14].outcome == "null_record"
    assert got[7].content is None and got[7].reject_reason is None
    assert got[9].outcome == "rejected" and got[9].content is None
    assert got[10].outcome == "rejected"
    assert got[11].outcome == "accepted" and got[11].city_id is None
    assert got[12].tag_name == "刹车"
    assert got[13].outcome == "rejected"


def test_window_argmax_ties_go_to_later_arrival(spark):
    rows = [(1, 1000, 5), (2, 3000, 9), (3, 2000, 9), (4, 5000, 1), (5, 6000, None), (6, 7000, None)]
    events = spark.createDataFrame(
        [(s, 42, t, c) for s, t, c in rows] + [(7, None, 100, 3), (8, None, 200, 1)],
        "seq long, vehicle_id long, event_time_ms long, city_id int",
    )
    for c, t in [("biz_type", "int"), ("op_status", "int"), ("all_tag_ids", "array<int>"), ("tag_id", "int"), ("tag_name", "string"),
                 ("tag_type", "int"), ("event_type", "int"), ("content", "string")]:
        events = events.withColumn(c, F.lit(None).cast(t))
    got = sorted(((r.vehicle_id or 0), r.window_start_ms, r.seq) for r in window_argmax(events).collect())
    assert got == [(0, 0, 7), (42, 0, 3), (42, 5000, 4)]


# ---------------------------------------------------------------------------
# Chat callbacks

BASE_CHAT = {"chatroomId": "r1", "handleResult": "success", "msgType": "5003", "createTime": 1705276800001}


def chat_df(spark, values):
    rows = [(i + 1, "group-callbacks", 0, i, T0, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, CHAT_FEED)


def chat(**change):
    d = dict(BASE_CHAT)
    for k, v in change.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d, ensure_ascii=False)


def test_chat_binding_and_speech_filter(spark):
    cutoff = local_midnight_ms("2024-01-15T12:00:00Z", "UTC")
    assert cutoff == 1705276800000
    values = [
        chat(),
        chat(createTime=1705363200000),
        chat(createTime=1705276800000),
        chat(createTime=...),
        chat(handleResult="Success"),
        chat(handleResult="init"),
        chat(msgType=...),
        chat(msgType="5004"),
        chat(chatroomId="\t"),
        chat(chatroomId="　"),
        "   ",
        None,
        "{chatroomId:1}",
        chat(msgType=5003),
        chat(createTime="1705276800002"),
        chat(createTime="x"),
    ]
    msgs = I.decode_chat_messages(chat_df(spark, values))
    by_seq = {r.seq: r for r in msgs.collect()}
    assert by_seq[11].reject_reason is None and by_seq[11].chatroom_id is None
    assert by_seq[12].reject_reason is None
    assert by_seq[13].reject_reason is not None
    assert by_seq[14].msg_type == "5003"
    assert by_seq[16].reject_reason is not None
    kept = sorted(r.seq for r in I.speech_message_filter(msgs, cutoff).collect())
    assert kept == [1, 2, 14, 15]
