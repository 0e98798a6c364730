"""Jobs over the vehicle tag, group chat and sensor reading feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import local_midnight_ms
from eventide.operators import alerts as A
from eventide.operators import feeds as FD
from eventide.operators import ingest as I
from eventide.operators.scan import DEFAULT_ROWS_PER_BLOCK, plan_blocks
from eventide.operators.vehicles import EVENT_ORDER, city_flows, hourly_rollup, tag_backlog, tag_history, window_argmax
from eventide.plans import stored, write_table
from eventide.sources.tables import read_table

# ---------------------------------------------------------------------------
# Vehicle tags


def vehicle_tag_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """One decoded row per tag record, rejects flagged with a reason."""
    return I.decode_tag_events(read_table(spark, source_dir, "tag_feed")).select(*I.TAG_EVENT_COLUMNS)


def run_vehicle_tag_ingest(spark: SparkSession, source_dir: str, output_dir: str) -> dict[str, str]:
    """Write accepted (and null) records to ``events`` and rejects to ``quarantine``."""
    decoded = I.decode_tag_events(read_table(spark, source_dir, "tag_feed"))
    return {
        "events": write_table(decoded.where(F.col("reject_reason").isNull()).select(*I.TAG_EVENT_COLUMNS), f"{output_dir}/events"),
        "quarantine": write_table(
            decoded.where(F.col("reject_reason").isNotNull()).select(*I.TAG_EVENT_COLUMNS), f"{output_dir}/quarantine"
        ),
    }


def vehicle_city_argmax(spark: SparkSession, source_dir: str, size_ms: int = 5000) -> DataFrame:
    """Per vehicle and 5 s event-time window, the record with the largest city id."""
    return window_argmax(I.accepted_tag_events(read_table(spark, source_dir, "tag_feed")), size_ms)


def run_vehicle_city_argmax(spark: SparkSession, source_dir: str, output_dir: str, size_ms: int = 5000) -> str:
    return write_table(vehicle_city_argmax(spark, source_dir, size_ms), output_dir)


def vehicle_tag_hourly_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vehicle and UTC hour of event time, how many events of each tag type and which tags."""
    return hourly_rollup(I.accepted_tag_events(read_table(spark, source_dir, "tag_feed")))


def vehicle_tag_history(spark: SparkSession, source_dir: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """From when to when each tag was on each vehicle.

    The decoded columns that it needs are stored: bodies are parsed once for
    choosing blocks and for the scans.
    """
    accepted = I.accepted_tag_events(read_table(spark, source_dir, "tag_feed"))
    events = stored(accepted.select("vehicle_id", *EVENT_ORDER, "all_tag_ids"), "vehicle_tag_history")
    return tag_history(events, plan_blocks(events, F.col("event_time_ms"), rows_per_block))


def vehicle_event_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantiles of broker time minus event time over accepted tag events.

    Sizes the delay of the vehicle arg-max watermark: a delay at the q-th
    quantile loses roughly a 1-q share of records as late.
    """
    from eventide.operators.quantiles import delay_quantiles

    events = I.accepted_tag_events(read_table(spark, source_dir, "tag_feed"))
    return delay_quantiles(events, arrival="kafka_ts", event_ms="event_time_ms")


def tag_reject_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode outcomes per hour of broker time."""
    return FD.reject_summary(I.decode_tag_events(read_table(spark, source_dir, "tag_feed")))


def tag_event_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """``seq, value``: the original body of every accepted record."""
    return I.accepted_tag_events(read_table(spark, source_dir, "tag_feed")).select("seq", F.col("content").alias("value"))


def run_tag_event_export(spark: SparkSession, source_dir: str, output_dir: str) -> str:
    """Write the original bodies as UTF-8 text, one record per line."""
    tag_event_export(spark, source_dir).select("value").write.mode("errorifexists").text(output_dir)
    return output_dir


def tag_feed_redelivery_dedup(spark: SparkSession, source_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge first deliveries into the deduplicated table and read it back."""
    from eventide.session import scratch_dir
    from eventide.sources.merge import merge_first_deliveries, read_first_deliveries

    table = table_dir or scratch_dir(spark, "tag_feed_dedup")
    feed = read_table(spark, source_dir, "tag_feed")
    merge_first_deliveries(spark, feed, table).unpersist()
    return read_first_deliveries(spark, table, feed.schema)


def run_tag_feed_redelivery_dedup(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Merge the feed in ``source_dir`` into the deduplicated table at ``output_dir``."""
    return tag_feed_redelivery_dedup(spark, source_dir, table_dir=output_dir)


# ---------------------------------------------------------------------------
# Group chat


def chat_message_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.decode_chat_messages(read_table(spark, source_dir, "chat_feed")).select(
        "seq", "kafka_ts", "chatroom_id", "handle_result", "msg_type", "create_time", "reject_reason"
    )


def run_chat_message_ingest(spark: SparkSession, source_dir: str, output_dir: str) -> str:
    return write_table(chat_message_ingest(spark, source_dir), output_dir)


def chat_speech_filter(
    spark: SparkSession, source_dir: str, as_of: str = "2026-03-04T12:00:00Z", tz: str = "UTC"
) -> DataFrame:
    """Today's successful speech messages, created after local midnight of ``as_of``."""
    cutoff = local_midnight_ms(as_of, tz)
    msgs = I.decode_chat_messages(read_table(spark, source_dir, "chat_feed"))
    return I.speech_message_filter(msgs, cutoff).select("seq", "chatroom_id", "handle_result", "msg_type", "create_time")


def chat_room_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return FD.room_daily_activity(I.decode_chat_messages(read_table(spark, source_dir, "chat_feed")))


def chat_room_redelivery_report(spark: SparkSession, source_dir: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """How many callbacks of each room came more than once, and how far apart."""
    feed = read_table(spark, source_dir, "chat_feed")
    blocks = plan_blocks(feed.select("seq"), F.col("seq"), rows_per_block)
    return FD.room_redeliveries(I.decode_chat_messages(feed), blocks)


# ---------------------------------------------------------------------------
# All landed feeds


def feed_landing_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lost and redelivered offsets per topic and partition of the three landed feeds."""
    feeds = [read_table(spark, source_dir, t).select(*FD.KAFKA_IDENTITY) for t in ("tag_feed", "chat_feed", "code_feed")]
    return FD.landing_audit(I.union_all(feeds))


# ---------------------------------------------------------------------------
# Sensor readings


def threshold_alerts(
    spark: SparkSession, source_dir: str, threshold: int = 100, count: int = 3, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK
) -> DataFrame:
    raw = read_table(spark, source_dir, "readings")
    blocks = plan_blocks(raw.select("seq"), F.col("seq"), rows_per_block)
    return A.threshold_alerts(raw, blocks, threshold, count)


def run_threshold_alerts(spark: SparkSession, source_dir: str, output_dir: str, **params) -> str:
    return write_table(threshold_alerts(spark, source_dir, **params), output_dir)


def threshold_pending_buffers(
    spark: SparkSession, source_dir: str, threshold: int = 100, count: int = 3, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK
) -> DataFrame:
    raw = read_table(spark, source_dir, "readings")
    blocks = plan_blocks(raw.select("seq"), F.col("seq"), rows_per_block)
    return A.pending_buffers(raw, blocks, threshold, count)


def sensor_alert_rate(
    spark: SparkSession, source_dir: str, threshold: int = 100, count: int = 3, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK
) -> DataFrame:
    """Alerts and readings at or above the threshold per sensor and UTC day."""
    raw = read_table(spark, source_dir, "readings")
    blocks = plan_blocks(raw.select("seq"), F.col("seq"), rows_per_block)
    return A.alert_rate(raw, blocks, threshold, count)


# ---------------------------------------------------------------------------
# Vehicles over time, rooms over time, and the shape of the messages


def vehicle_current_state(spark: SparkSession, source_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the feed into the table of each vehicle's newest record and read the table back."""
    from eventide.session import scratch_dir
    from eventide.sources.current import merge_current, read_current

    table = table_dir or scratch_dir(spark, "vehicle_current_state")
    merge_current(spark, I.accepted_tag_events(read_table(spark, source_dir, "tag_feed")), table)
    return read_current(spark, table).select(
        "vehicle_id", "seq", "event_time_ms", "city_id", "biz_type", "op_status", "all_tag_ids", "tag_id", "tag_name", "tag_type", "event_type", "content"
    )


def run_vehicle_current_state(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Merge the feed in ``source_dir`` into the table at ``output_dir``."""
    return vehicle_current_state(spark, source_dir, table_dir=output_dir)


def vehicle_city_flows(spark: SparkSession, source_dir: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """How many moves there were from one city to another per day, and by how many vehicles."""
    accepted = I.accepted_tag_events(read_table(spark, source_dir, "tag_feed"))
    events = stored(accepted.select("vehicle_id", "city_id", *EVENT_ORDER), "vehicle_city_flows")
    return city_flows(events, plan_blocks(events, F.col("event_time_ms"), rows_per_block))


def vehicle_tag_backlog(spark: SparkSession, source_dir: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """How many vehicles carried each tag at every full hour at which this number changed."""
    return tag_backlog(vehicle_tag_history(spark, source_dir, rows_per_block))


def chat_room_sessions(
    spark: SparkSession, source_dir: str, gap_ms: int = 1_800_000, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK
) -> DataFrame:
    """Conversations of each chat room, separated by more than ``gap_ms`` of silence."""
    messages = stored(I.decode_chat_messages(read_table(spark, source_dir, "chat_feed")), "chat_room_sessions")
    return FD.room_sessions(messages, plan_blocks(messages, F.col("create_time"), rows_per_block), gap_ms)


def feed_field_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which fields the JSON messages of each topic carried on each day, and with which types."""
    feeds = [
        read_table(spark, source_dir, table).select(*FD.KAFKA_IDENTITY, "seq", F.col(time).alias("ts"), F.col("value").cast("binary").alias("value"))
        for table, time in (("tag_feed", "kafka_ts"), ("chat_feed", "kafka_ts"), ("code_feed", "arrival_ts"))
    ]
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / 86_400_000_000).cast("int"))
    each = [FD.first_delivery(feed).select("topic", day.alias("day"), "value") for feed in (*feeds[:2], feeds[2].where("topic = 'code-keys'"))]
    return FD.field_drift(I.union_all(each))
