"""Continuous jobs over many micro-batches, stopped and restarted midway.

Each landing table is split into part files in arrival order (copies of a
line and whole dictionary polls stay in one part), landed in two rounds with
a restart in between, one file per micro-batch.  The final result must equal
the batch query over the whole table.
"""

import json
import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from eventide.plans import  words
from eventide.schemas import TABLES
from eventide.streaming import jobs as J
from tests.compare import spark_rows
from tests.conftest import data_root

SCALE = "sf0.001"


def _land(source_dir: str, name: str, dest_dir: str, parts: int, first: int | None, order: list[str]) -> list[str]:
    """Write ``parts`` part files of table ``name``; land only the first ``first`` now."""
    table = pq.read_table(os.path.join(source_dir, f"{name}.parquet"))
    table = table.sort_by([(c, "ascending") for c in order])
    key = table.column(order[0]).to_pylist()
    n = len(key)
    cuts = [0]
    for i in range(1, parts):
        c = max(cuts[-1], n * i // parts)
        while 0 < c < n and key[c] == key[c - 1]:
            c += 1
        cuts.append(c)
    cuts.append(n)
    folder = os.path.join(dest_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    pending = []
    for i in range(parts):
        chunk = table.slice(cuts[i], cuts[i + 1] - cuts[i])
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        staged = os.path.join(dest_dir, f".{name}-{i:04d}.parquet")
        pq.write_table(chunk, staged)
        os.utime(staged, (1_700_000_000 + i, 1_700_000_000 + i))
        pending.append((staged, path))
    landed = pending[:first] if first is not None else pending
    for staged, path in landed:
        os.rename(staged, path)
    return [p for p in pending[len(landed):]]


def _land_rest(rest):
    for staged, path in rest:
        os.rename(staged, path)


ORDER = {
    "tag_feed": ["seq"],
    "chat_feed": ["seq"],
    "word_lines": ["seq"],
    "readings": ["seq"],
    "timed_words": ["seq"],
    "tick_lines": ["seq"],
    "dict_snapshots": ["snapshot_no", "line_no"],
    "code_feed": ["seq"],
}


def test_late_file_loses_no_word(spark, scratch):
    source = os.path.join(data_root(), SCALE)
    landing = os.path.join(scratch, "landing")
    (first, *rest) = _land(source, "word_lines", landing, parts=4, first=0, order=["seq"])
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for files in (rest, [first]):
        _land_rest(files)
        J.run_word_count_fanout_stream(spark, landing, out, ckpt, max_files_per_trigger=1)
    got = J.read_word_count_fanout_stream(spark, out).where("branch = 'running'").select("seq", "pos", "word")
    assert spark_rows(got) == spark_rows(words.running_word_count(spark, source).select("seq", "pos", "word"))


def test_output_of_another_checkpoint_is_refused(spark, scratch):
    source = os.path.join(data_root(), SCALE)
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    _land(source, "chat_feed", landing, parts=2, first=None, order=["seq"])
    J.run_chat_message_stream_ingest(spark, landing, out, os.path.join(scratch, "ckpt"))
    before = J.read_chat_message_stream_ingest(spark, out).count()
    with pytest.raises(ValueError, match="another checkpoint"):
        J.run_chat_message_stream_ingest(spark, landing, out, os.path.join(scratch, "fresh"))
    assert J.read_chat_message_stream_ingest(spark, out).count() == before


def _land_with_late_copies(source_dir, name, dest_dir, n_copies=5):
    """Two part files where the second repeats the last rows of the first (made-up redeliveries)."""
    import pyarrow as pa

    table = pq.read_table(os.path.join(source_dir, f"{name}.parquet")).sort_by([("seq", "ascending")])
    half = table.num_rows // 2
    first, second = table.slice(0, half), table.slice(half)
    second = pa.concat_tables([first.slice(half - n_copies), second])
    folder = os.path.join(dest_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate([first, second]):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def land_tag_bodies(spark, landing, bodies):
    """Land made-up tag records, ``(seq, body)``, as one more file of the feed."""
    rows = [(seq, "tags", 0, seq, None, body and bytearray(body.encode()), datetime(2026, 3, 1)) for seq, body in bodies]
    spark.createDataFrame(rows, TABLES["tag_feed"]).coalesce(1).write.mode("append").parquet(f"{landing}/tag_feed.parquet")


@pytest.mark.parametrize("rows_per_block", [3, 100])
def test_argmax_finds_winners_without_sorting_bodies(spark, scratch, monkeypatch, rows_per_block):
    # (seq, vehicle, city, event time): nulls, ties, rows that come twice, late rows, a window open over both batches.
    first = [(1, 7, 3, 1000), (2, 7, 3, 1000), (2, 7, 3, 1000), (3, None, None, 2000), (4, None, -5, 2500), (5, 8, None, 11_000), (6, 7, 9, 4000)]
    second = [(7, 8, 1, 12_000), (8, 8, 1, 10_000), (9, 7, 2, 9999), (10, 9, 4, 40_000), (11, 8, 5, 14_000), (12, 9, None, 41_000)]
    scanned, scan = [], J.prefix_scan
    monkeypatch.setattr(J, "prefix_scan", lambda df, *a, **k: scanned.append(df.columns) or scan(df, *a, **k))
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    best, newest = {}, None
    for batch in (first, second):
        bodies = [(s, json.dumps({"vehicleId": v, "cityId": c, "eventTime": t, "tagName": f"n{s}"})) for s, v, c, t in batch]
        land_tag_bodies(spark, landing, [*bodies, (90, None), (91, "{}")])
        J.run_vehicle_city_argmax_stream(spark, landing, out, ckpt, rows_per_block=rows_per_block)
        for s, v, c, t in batch:
            start = t // 5000 * 5000
            if newest is None or newest - 5000 < start + 4999:
                best[v, start] = max(best.get((v, start), ()), (c is not None, c or 0, s, c, t))
            newest = max(t, newest or t)
    got = J.read_vehicle_city_argmax_stream(spark, out).collect()
    assert len(got) == len(best)
    assert {(r.vehicle_id, r.window_start_ms): (r.seq, r.city_id, r.event_time_ms, r.tag_name) for r in got} == {
        k: (s, c, t, f"n{s}") for k, (_, _, s, c, t) in best.items()
    }
    assert scanned and not any({"content", "tag_name", "all_tag_ids"} & set(columns) for columns in scanned)
