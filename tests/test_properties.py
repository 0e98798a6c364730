"""Order-dependent operators against sequential models, on generated inputs.

Each model consumes rows one at a time in arrival order, keeping state the way
a record-at-a-time job would; the DataFrame operators must agree on every
generated input.  All inputs are made up by the generators below.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from eventide.operators import eventtime as E
from eventide.operators import ingest as I
from eventide.operators import lookup as L
from eventide.operators.scan import plan_blocks
from eventide.schemas import CODE_FEED, DICT_SNAPSHOTS, TEXT_LINES

T0 = dt.datetime(2026, 3, 2)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


CODES = ["AR", "CN", "ar", "", "X"]
NAMES = ["n1", "n2", ""]


@SETTINGS
@given(
    st.lists(st.lists(st.tuples(st.sampled_from(CODES), st.sampled_from(NAMES)), max_size=4), min_size=1, max_size=5),
    st.lists(st.tuples(st.integers(0, 6 * 60), st.sampled_from(CODES + ["AR "])), max_size=15),
)
def test_asof_lookup_model(spark, polls, probes):
    # poll p is loaded at p hours; probes arrive at a minute offset
    snap_rows, line_id = [], 0
    for p, lines in enumerate(polls, start=1):
        for n, (code, name) in enumerate(lines, start=1):
            line_id += 1
            snap_rows.append((line_id, p, T0 + dt.timedelta(hours=p), n, f"{code} {name}" if name else f"{code} "))
    snaps = spark.createDataFrame(snap_rows, DICT_SNAPSHOTS)
    probe_rows = [(i, "codes", 0, i, T0 + dt.timedelta(minutes=m), c) for i, (m, c) in enumerate(probes)]
    pdf = spark.createDataFrame(probe_rows, CODE_FEED).select("seq", F.col("value").alias("code"), "arrival_ts")
    got = {r.seq: r.result for r in L.asof_lookup(pdf, snaps, "code", "arrival_ts").collect()}
    events = sorted([(r[2], 0, r[1], r[3], r[4]) for r in snap_rows] + [(r[4], 1, r[0], 0, r[5]) for r in probe_rows])
    current, want = {}, {}
    for at, kind, a, b, text in events:
        if kind == 0:
            tokens = text.rstrip(" ").split(" ") if text.rstrip(" ") else ([""] if text == "" else [])
            if len(tokens) >= 2:
                current[tokens[0]] = tokens[1]
        else:
            want[a] = current.get(text, "no match") if text != "" else "no match"
    assert got == want


@SETTINGS
@given(st.lists(st.sampled_from(["AR", "AR x", "AR y z", "AR ", "ar", "B q", "B", ""]), max_size=20))
def test_mixed_feed_model(spark, items):
    snaps = spark.createDataFrame([], DICT_SNAPSHOTS)
    rows = [(i + 1, "code-mixed", 0, i, T0 + dt.timedelta(seconds=i // 2), v) for i, v in enumerate(items)]
    feed = spark.createDataFrame(rows, CODE_FEED)
    blocks = plan_blocks(feed, F.unix_micros("arrival_ts"), rows_per_block=3)
    got = {r.seq: (r.kind, r.result) for r in L.mixed_feed_lookup(snaps, feed, blocks).collect()}
    names, want = {}, {}
    for seq, _, _, _, _, text in rows:
        stripped = text.rstrip(" ")
        tokens = stripped.split(" ") if stripped else ([""] if text == "" else [])
        if len(tokens) > 1:
            names[tokens[0]] = tokens[1]
            want[seq] = ("upsert", text)
        else:
            want[seq] = ("probe", names.get(text, "no match"))
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 9000), st.sampled_from(["p", "q"]), st.integers(-1500, 500)), min_size=1, max_size=25))
def test_late_data_model(spark, ticks):
    lines = [f"{ts}\t{p}\t{ts + d}" for ts, p, d in ticks]
    raw = spark.createDataFrame([(i + 1, T0, line) for i, line in enumerate(lines)], TEXT_LINES)
    parsed = I.parse_tick_lines(raw).where(F.col("reject_reason").isNull())
    cls = E.classify_ticks(parsed, plan_blocks(raw, F.col("seq"), rows_per_block=4))
    got = sorted((r.kind, r.seq, r.pane_no) for r in E.late_data_rows(cls).collect())

    # Record-at-a-time model: windows fire when the watermark passes them and
    # re-fire for each row within the lateness; end of input fires the rest.
    wm, windows, out = None, {}, []
    for seq, (ts, p, d) in enumerate(ticks, start=1):
        start = ts - ts % 2000
        end = start + 2000
        key = (p, start)
        w = windows.setdefault(key, {"rows": [], "fired": 0})
        if wm is not None and wm >= end - 1 + 2000:
            out.append(("late", seq, None))
        else:
            w["rows"].append(seq)
            if wm is not None and wm >= end - 1:
                w["fired"] += 1
                out += [("on_time", s, w["fired"]) for s in w["rows"]]
        new_wm = ts + d if wm is None else max(wm, ts + d)
        for (kp, ks), kw in windows.items():
            if kw["fired"] == 0 and kw["rows"] and new_wm >= ks + 2000 - 1 and (wm is None or wm < ks + 2000 - 1):
                kw["fired"] = 1
                out += [("on_time", s, 1) for s in kw["rows"]]
        wm = new_wm
    for kw in windows.values():
        if kw["fired"] == 0 and kw["rows"]:
            out += [("on_time", s, 1) for s in kw["rows"]]
    assert got == sorted(out, key=lambda x: (x[0], x[1], x[2] or 0))
