"""Kafka topics to raw landing tables.

``read_topics`` is the live reader (``readStream.format("kafka")``); it needs
the Spark Kafka connector on the classpath and a reachable broker.  Progress
lives in the query checkpoint, which replaces consumer-group offsets; a fresh
start begins at ``starting_offsets`` (``latest`` by default).
``to_landing`` maps Kafka's record layout (``key, value, topic, partition,
offset, timestamp``) to the landing tables' columns and is independent of the
connector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def read_topics(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str],
    starting_offsets: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Raw Kafka records of ``topics`` as a stream."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def to_landing(records: DataFrame, seq: F.Column | None = None) -> DataFrame:
    """Kafka records in landing layout: ``seq, topic, kafka_partition, kafka_offset,
    msg_key, value, value_text, kafka_ts``.

    ``seq`` (arrival order) defaults to the broker timestamp in microseconds
    times 1000 plus the partition, which rises with arrival within a partition.
    """
    if seq is None:
        seq = F.unix_micros("timestamp") * F.lit(1000) + F.col("partition").cast("bigint")
    return records.select(
        seq.alias("seq"),
        F.col("topic"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("binary").alias("value"),
        F.col("value").cast("string").alias("value_text"),
        F.col("timestamp").alias("kafka_ts"),
    )


TAG_TOPICS = {"vehicle-tags"}
CODE_TOPICS = {"codes", "code-keys", "code-mixed"}


def landing_columns(landed: DataFrame, topic: str) -> DataFrame:
    """The landing table's columns for ``topic``.

    Tag bodies stay bytes and keep the message key; chat and code messages
    become text, and the code table calls the broker time ``arrival_ts``.
    """
    if topic in TAG_TOPICS:
        return landed.select("seq", "topic", "kafka_partition", "kafka_offset", "msg_key", "value", "kafka_ts")
    text = F.col("value_text").alias("value")
    if topic in CODE_TOPICS:
        return landed.select("seq", "topic", "kafka_partition", "kafka_offset", F.col("kafka_ts").alias("arrival_ts"), text)
    return landed.select("seq", "topic", "kafka_partition", "kafka_offset", "kafka_ts", text)


def land_topics(
    spark: SparkSession,
    bootstrap_servers: str,
    topic_tables: dict[str, str],
    tables_dir: str,
    checkpoint_dir: str,
    starting_offsets: str = "latest",
    options: dict[str, str] | None = None,
) -> list:
    """Append each topic to its landing table (``topic -> table name``), exactly once.

    One query per topic: Spark's Kafka source tracks offsets in the
    checkpoint and the Parquet file sink commits each micro-batch through its
    metadata log, so a restart neither loses nor repeats records.
    """
    queries = []
    for topic, table in topic_tables.items():
        records = read_topics(spark, bootstrap_servers, [topic], starting_offsets, options)
        q = (
            landing_columns(to_landing(records), topic)
            .writeStream.format("parquet")
            .option("checkpointLocation", f"{checkpoint_dir}/{table}")
            .start(f"{tables_dir}/{table}.parquet")
        )
        queries.append(q)
    return queries


def write_topic(
    df: DataFrame,
    bootstrap_servers: str,
    topic: str,
    key: str = "seq",
    value: str = "value",
    options: dict[str, str] | None = None,
) -> None:
    """Publish ``value`` (keyed by ``key``) to a Kafka topic.

    Records are delimited by the topic, so text is sent exactly as it is even
    when it holds line breaks; for example ``tag_event_export`` bodies.  Needs
    the Spark Kafka connector.
    """
    writer = (
        df.select(F.col(key).cast("string").alias("key"), F.col(value).alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def as_kafka_records(landing: DataFrame) -> DataFrame:
    """Landing rows back in Kafka's record layout, to replay a landed topic."""
    value = F.col("value").cast("binary")
    key = F.col("msg_key").cast("binary") if "msg_key" in landing.columns else F.lit(None).cast("binary")
    ts = F.col("kafka_ts") if "kafka_ts" in landing.columns else F.col("arrival_ts")
    return landing.select(
        key.alias("key"),
        value.alias("value"),
        "topic",
        F.col("kafka_partition").alias("partition"),
        F.col("kafka_offset").alias("offset"),
        ts.alias("timestamp"),
        F.col("seq"),
    )
