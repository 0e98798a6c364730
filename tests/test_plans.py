"""Physical plans stay JVM-side and never order event rows in one task."""

import os
import re

import pytest

from eventide.plans import codes, eventtime, feeds, words
from tests.conftest import data_root

BATCH = [
    (words, "running_word_count"),
    (words, "prefixed_word_count"),
    (words, "bucket_running_total"),
    (words, "word_count_fanout"),
    (eventtime, "windowed_word_count"),
    (eventtime, "tick_watermark_bounded"),
    (eventtime, "tick_watermark_last_seen"),
    (eventtime, "tick_late_data_windows"),
    (eventtime, "lateness_policy_audit"),
    (codes, "dictionary_change_feed"),
    (codes, "dictionary_version_diff"),
    (codes, "code_lookup_keyed"),
    (codes, "code_lookup_mixed_feed"),
    (feeds, "vehicle_city_argmax"),
    (feeds, "chat_room_daily_activity"),
    (feeds, "threshold_alerts"),
]

# Windows without a partition key are allowed only over bounded tables: the
# per-block carry of a scan (ordered by block) and the list of polls.
BOUNDED_ORDER = ("_blk", "snapshot_no")


@pytest.mark.parametrize("module,name", BATCH, ids=[n for _, n in BATCH])
def test_plan_shape(spark, module, name):
    df = getattr(module, name)(spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    unpartitioned = []
    for m in re.finditer(r"windowspecdefinition\(([^,]*),", plan):
        first = m.group(1)
        if " ASC" in first or " DESC" in first:
            unpartitioned.append(first.split("#")[0].strip())
    assert all(c in BOUNDED_ORDER for c in unpartitioned), unpartitioned


def test_global_scan_window_is_over_blocks_only(spark):
    df = eventtime.tick_watermark_bounded(spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    heads = [m.group(1) for m in re.finditer(r"windowspecdefinition\(([^,]*),", plan)]
    assert any(h.startswith("_blk") and " ASC" in h for h in heads)
    assert any(h.startswith("_blk") and " ASC" not in h for h in heads)


def test_keyed_scan_partitions_by_key_and_block(spark):
    df = words.running_word_count(spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(word#\d+, _blk#\d+", plan)


def test_scan_filters_reach_parquet(spark):
    df = codes.code_lookup_keyed(spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "code_feed.parquet" in line][0]
    assert "EqualTo(topic,codes)" in scan
    assert "kafka_offset" not in scan.split("ReadSchema")[1]
