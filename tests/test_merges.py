"""Merged tables: chunked and repeated merges equal one merge of everything."""

import os

from pyspark.sql import functions as F

from eventide.operators.dictionary import merged_dictionary
from eventide.sources.merge import merge_dictionary, read_dictionary_table
from eventide.sources.tables import read_table
from tests.compare import spark_rows
from tests.conftest import data_root


def test_dictionary_merge_in_chunks_is_idempotent(spark, scratch):
    snaps = read_table(spark, os.path.join(data_root(), "sf0.01"), "dict_snapshots")
    table = os.path.join(scratch, "dictionary")
    for lo, hi in [(1, 10), (11, 40), (5, 20), (41, 72), (1, 72)]:
        merge_dictionary(spark, snaps.where(F.col("snapshot_no").between(lo, hi)), table)
    assert spark_rows(read_dictionary_table(spark, table)) == spark_rows(merged_dictionary(snaps))
    before = spark_rows(read_dictionary_table(spark, table))
    merge_dictionary(spark, snaps, table)
    assert spark_rows(read_dictionary_table(spark, table)) == before


def test_late_polls_take_their_place(spark, scratch):
    snaps = read_table(spark, os.path.join(data_root(), "sf0.01"), "dict_snapshots")
    table = os.path.join(scratch, "dictionary")
    for lo, hi in [(30, 50), (1, 12), (51, 72), (13, 29)]:
        merge_dictionary(spark, snaps.where(F.col("snapshot_no").between(lo, hi)), table)
    assert spark_rows(read_dictionary_table(spark, table)) == spark_rows(merged_dictionary(snaps))


def test_command_line_writes_query_result(spark, scratch):
    from eventide.__main__ import find_job

    kind, fn = find_job("word_totals")
    assert kind == "query"
    kind, fn = find_job("code_lookup_routed")
    assert kind == "writer"
    out = os.path.join(scratch, "routed")
    fn(spark, os.path.join(data_root(), "sf0.001"), out)
    assert sorted(d for d in os.listdir(out) if d.startswith("route=")) == ["route=0", "route=1"]


def test_shuffle_partitions_follow_input_size(spark):
    from eventide.session import input_bytes, size_shuffles

    before = spark.conf.get("spark.sql.shuffle.partitions")
    advisory = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    try:
        n = input_bytes(spark, os.path.join(data_root(), "sf0.01"))
        assert n > 0
        assert size_shuffles(spark, 100 * 1024**4) == 100 * 1024**4 // (256 * 1024**2)
        assert size_shuffles(spark, n) == spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory)
