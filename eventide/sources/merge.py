"""Tables maintained by merging new input: the dictionary and first deliveries.

Without a transactional table format, a merge writes a new version of the
table next to the old ones and commits it with a marker file
(:class:`~eventide.streaming.state.VersionedState`); readers take the newest
committed version, so a failed merge leaves the table as it was and no
earlier version is overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from eventide.operators.dictionary import fold_polls, poll_finals
from eventide.operators.feeds import KAFKA_IDENTITY, first_delivery
from eventide.operators.ingest import valid_dict_lines
from eventide.sources.fs import exists
from eventide.streaming.state import VersionedState

DICTIONARY_TABLE = StructType(
    [
        StructField("code", StringType()),
        StructField("name", StringType()),
        StructField("first_snapshot_no", IntegerType()),
        StructField("changed_snapshot_no", IntegerType()),
    ]
)
#: The name each merged poll gives each code.
POLL_NAMES = StructType(
    [
        StructField("code", StringType()),
        StructField("snapshot_no", IntegerType()),
        StructField("loaded_at", TimestampType()),
        StructField("name", StringType()),
    ]
)


def _dictionary_state(spark: SparkSession, table_dir: str) -> VersionedState:
    return VersionedState(spark, table_dir, {"dictionary": DICTIONARY_TABLE})


def read_dictionary_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest committed version of the merged dictionary table."""
    state = _dictionary_state(spark, table_dir)
    return state.load("dictionary", state.latest())


def merge_dictionary(spark: SparkSession, snapshots: DataFrame, table_dir: str) -> int | None:
    """Merge dictionary polls into the table keyed by code; never delete.

    Polls may come in any order: the names of every merged poll are kept next
    to the table, and a late poll takes its place by ``(loaded_at,
    snapshot_no)``.  A poll merged before is skipped.  Returns the committed
    version, or None when the table is empty and stays so.
    """
    state = _dictionary_state(spark, table_dir)
    v = state.latest()
    merged = state.read("polls", POLL_NAMES)
    known = merged.select(F.col("loaded_at").alias("_at"), F.col("snapshot_no").alias("_no")).distinct()
    fresh = poll_finals(valid_dict_lines(snapshots)).select(*POLL_NAMES.fieldNames())
    fresh = fresh.join(known, F.col("loaded_at").eqNullSafe(F.col("_at")) & F.col("snapshot_no").eqNullSafe(F.col("_no")), "left_anti").persist()
    if fresh.isEmpty():
        return None if v is None else state.batch_of(v)
    attempt = state.begin(0 if v is None else state.batch_of(v) + 1)
    state.write(fresh, "polls", attempt)
    state.save({"dictionary": fold_polls(merged.unionByName(fresh))}, attempt)
    fresh.unpersist()
    return state.batch_of(attempt)


def merge_first_deliveries(spark: SparkSession, feed: DataFrame, table_dir: str) -> DataFrame:
    """Insert records whose identity the table does not hold yet; return what was added.

    Within the input the first delivery (smallest ``seq``) of each identity is
    kept; identities already in the table are skipped by an anti join, so
    merging the same input, or any part of it, again adds nothing.  The table
    is partitioned by ``topic`` and ``kafka_partition``.  Only table rows at or
    above the input's smallest offset per topic-partition can match, so that
    bound (one row per Kafka partition) cuts the table down before the anti
    join, which reads the identity columns only.  Inputs are
    expected in arrival order, as a feed delivers them.
    """
    # Range partitioning on the identity clusters each record for the dedupe
    # (no second exchange) and gives each task a contiguous offset range, so
    # the partitioned write makes about one file per task and Kafka partition
    # it holds, and a busy Kafka partition spans many tasks.
    fresh = first_delivery(feed.repartitionByRange(*KAFKA_IDENTITY), KAFKA_IDENTITY).persist()
    if exists(spark, table_dir):
        bounds = fresh.groupBy(F.col("topic").alias("_topic"), F.col("kafka_partition").alias("_partition")).agg(F.min("kafka_offset").alias("_lo"))
        held = spark.read.schema(_identity_schema(feed)).parquet(table_dir).select(*KAFKA_IDENTITY)
        reached = (F.col("topic") == F.col("_topic")) & (F.col("kafka_partition") == F.col("_partition")) & (F.col("kafka_offset") >= F.col("_lo"))
        fresh_new = fresh.join(held.join(bounds, reached, "left_semi"), KAFKA_IDENTITY, "left_anti").repartitionByRange(*KAFKA_IDENTITY)
    else:
        fresh_new = fresh
    added = fresh_new.persist()
    added.write.mode("append").partitionBy("topic", "kafka_partition").parquet(table_dir)
    fresh.unpersist()
    return added


def read_first_deliveries(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The deduplicated table with the feed's column order."""
    return spark.read.schema(schema).parquet(table_dir).select(*schema.fieldNames())


def _identity_schema(feed: DataFrame) -> StructType:
    return StructType([f for f in feed.schema.fields if f.name in KAFKA_IDENTITY])
