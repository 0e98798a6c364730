"""Dictionary and code lookup jobs (``dict_snapshots`` and ``code_feed``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import split_keep_leading
from eventide.operators import dictionary as D
from eventide.operators import lookup as L
from eventide.operators.ingest import parse_dict_lines, parse_record_keys, valid_dict_lines
from eventide.operators.scan import DEFAULT_ROWS_PER_BLOCK, plan_blocks
from eventide.plans import write_table
from eventide.sources.tables import read_table


def _dict(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "dict_snapshots")


def _probes(spark: SparkSession, source_dir: str, topic: str) -> DataFrame:
    return read_table(spark, source_dir, "code_feed").where(F.col("topic") == topic)


# ---------------------------------------------------------------------------
# Parsing


def dict_line_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_dict_lines(_dict(spark, source_dir)).select("line_id", "snapshot_no", "line_no", "code", "name", "reject_reason")


def record_key_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_record_keys(_probes(spark, source_dir, "code-keys")).select("seq", "record", "reject_reason")


# ---------------------------------------------------------------------------
# Dictionary versions


def dictionary_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.change_feed(_dict(spark, source_dir))


def current_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.current_dictionary(_dict(spark, source_dir))


def dictionary_name_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which name each code had from when to when."""
    return D.name_history(_dict(spark, source_dir))


def dictionary_version_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.version_diff(_dict(spark, source_dir))


def dictionary_merge(spark: SparkSession, source_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge every poll into the persistent dictionary table and read it back."""
    from eventide.session import scratch_dir
    from eventide.sources.merge import merge_dictionary, read_dictionary_table

    table = table_dir or scratch_dir(spark, "dictionary_merge")
    merge_dictionary(spark, _dict(spark, source_dir), table)
    return read_dictionary_table(spark, table)


def run_dictionary_merge(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Merge the polls found in ``source_dir`` into the table at ``output_dir``."""
    return dictionary_merge(spark, source_dir, table_dir=output_dir)


# ---------------------------------------------------------------------------
# Lookups


def code_lookup_keyed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ``codes`` probe with the name valid at its arrival, or ``no match``."""
    probes = _probes(spark, source_dir, "codes").select("seq", F.col("value").alias("code"), "arrival_ts")
    return L.asof_lookup(probes, _dict(spark, source_dir), "code", "arrival_ts").select("seq", "code", "result")


def run_code_lookup_keyed(spark: SparkSession, source_dir: str, output_dir: str) -> str:
    return write_table(code_lookup_keyed(spark, source_dir), output_dir)


def code_lookup_broadcast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ``codes`` probe against the dictionary after all polls."""
    probes = _probes(spark, source_dir, "codes").select("seq", F.col("value").alias("code"))
    current = D.current_dictionary(_dict(spark, source_dir))
    return L.current_lookup(probes, current, "code").select("seq", "code", "result")


def run_code_lookup_broadcast(spark: SparkSession, source_dir: str, output_dir: str) -> str:
    return write_table(code_lookup_broadcast(spark, source_dir), output_dir)


def code_lookup_json_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """JSON ``code-keys`` probes looked up as of arrival; rejected probes get null."""
    keys = parse_record_keys(_probes(spark, source_dir, "code-keys")).select("seq", "record", "reject_reason", "arrival_ts")
    looked = L.asof_lookup(keys, _dict(spark, source_dir), "record", "arrival_ts")
    return looked.select(
        "seq", "record", F.when(F.col("reject_reason").isNull(), F.col("result")).alias("result"), "reject_reason"
    )


def run_code_lookup_json_key(spark: SparkSession, source_dir: str, output_dir: str) -> str:
    return write_table(code_lookup_json_key(spark, source_dir), output_dir)


def code_lookup_routed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed lookup with each probe's route (0 when the code contains CN)."""
    return code_lookup_keyed(spark, source_dir).select("seq", "code", L.route_of(F.col("code")).alias("route"), "result")


def run_code_lookup_routed(spark: SparkSession, source_dir: str, output_dir: str) -> str:
    """Write the routed lookup with one partition folder per route.

    Range partitioning on ``(route, seq)`` keeps each task within one route,
    so folders hold few files and a busy route spans many tasks.
    """
    placed = code_lookup_routed(spark, source_dir).repartitionByRange("route", "seq")
    return write_table(placed, output_dir, partition_by=["route"])


def code_lookup_mixed_feed(spark: SparkSession, source_dir: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """The union lookup over changed dictionary lines and ``code-mixed`` messages."""
    mixed = _probes(spark, source_dir, "code-mixed").select("seq", "arrival_ts", "value")
    blocks = plan_blocks(mixed, F.unix_micros("arrival_ts"), rows_per_block)
    return L.mixed_feed_lookup(_dict(spark, source_dir), mixed, blocks)


def run_code_lookup_mixed_feed(spark: SparkSession, source_dir: str, output_dir: str, **params) -> str:
    return write_table(code_lookup_mixed_feed(spark, source_dir, **params), output_dir)


def code_lookup_miss_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probe codes that missed the dictionary at arrival, with counts."""
    probes = _probes(spark, source_dir, "codes").select("seq", F.col("value").alias("code"), "arrival_ts")
    looked = L.asof_lookup(probes, _dict(spark, source_dir), "code", "arrival_ts")
    miss = F.col("result") == F.lit(L.NO_MATCH)
    return (
        looked.groupBy("code")
        .agg(
            F.sum(F.when(miss, 1).otherwise(0)).cast("bigint").alias("misses"),
            F.count(F.lit(1)).alias("probes"),
            F.min(F.when(miss, F.col("arrival_ts"))).alias("first_miss_ts"),
        )
        .where(F.col("misses") > 0)
    )


def code_probe_hot_codes(spark: SparkSession, source_dir: str, threshold: float = 0.05) -> DataFrame:
    """Codes with more than ``threshold`` of an hour's probes, over all three probe topics."""
    mixed = _probes(spark, source_dir, "code-mixed").where(F.size(split_keep_leading(F.col("value"), " ")) <= 1)
    plain = _probes(spark, source_dir, "codes").unionByName(mixed).select("arrival_ts", F.col("value").alias("code"))
    keys = parse_record_keys(_probes(spark, source_dir, "code-keys")).select("arrival_ts", F.col("record").alias("code"))
    return L.hot_codes(plain.unionByName(keys), threshold)


# ---------------------------------------------------------------------------
# Routing and union


def code_route_partition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid dictionary lines and ``codes`` probes, each with its route."""
    lines = valid_dict_lines(_dict(spark, source_dir)).select(
        F.lit("dict").alias("side"), F.col("line_id").alias("id"), "code"
    )
    probes = _probes(spark, source_dir, "codes").select(F.lit("probe").alias("side"), F.col("seq").alias("id"), F.col("value").alias("code"))
    items = lines.unionByName(probes)
    return items.withColumn("route", L.route_of(F.col("code")))


def run_code_route_partition(spark: SparkSession, source_dir: str, output_dir: str, partitions: int | None = None) -> str:
    """Write items into one folder per route (``route=0`` and ``route=1``).

    Items are range-partitioned on ``(route, side, id)``: each task holds a
    contiguous slice of one route, so a route holding most items is written
    by many tasks, each folder gets about one file per task, and
    ``partitions`` (the task count) never changes a route.
    """
    items = code_route_partition(spark, source_dir)
    cols = [F.col("route"), F.col("side"), F.col("id")]
    placed = items.repartitionByRange(partitions, *cols) if partitions else items.repartitionByRange(*cols)
    return write_table(placed, output_dir, partition_by=["route"])


def code_feed_union(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changed dictionary lines and ``code-mixed`` messages as one text stream."""
    dict_lines = D.change_feed(_dict(spark, source_dir)).select(
        F.lit("dict").alias("origin"), F.col("loaded_at").alias("at_ts"), "line"
    )
    kafka = _probes(spark, source_dir, "code-mixed").select(
        F.lit("kafka").alias("origin"), F.col("arrival_ts").alias("at_ts"), F.col("value").alias("line")
    )
    return dict_lines.unionByName(kafka)
