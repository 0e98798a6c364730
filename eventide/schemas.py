"""Declared schemas of the raw landing tables.

Inputs are always read with these schemas; nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


TAG_FEED = _s(
    ("seq", LongType()),
    ("topic", StringType()),
    ("kafka_partition", IntegerType()),
    ("kafka_offset", LongType()),
    ("msg_key", StringType()),
    ("value", BinaryType()),
    ("kafka_ts", TimestampType()),
)

CHAT_FEED = _s(
    ("seq", LongType()),
    ("topic", StringType()),
    ("kafka_partition", IntegerType()),
    ("kafka_offset", LongType()),
    ("kafka_ts", TimestampType()),
    ("value", StringType()),
)

CODE_FEED = _s(
    ("seq", LongType()),
    ("topic", StringType()),
    ("kafka_partition", IntegerType()),
    ("kafka_offset", LongType()),
    ("arrival_ts", TimestampType()),
    ("value", StringType()),
)

DICT_SNAPSHOTS = _s(
    ("line_id", LongType()),
    ("snapshot_no", IntegerType()),
    ("loaded_at", TimestampType()),
    ("line_no", IntegerType()),
    ("line", StringType()),
)

TEXT_LINES = _s(
    ("seq", LongType()),
    ("received_at", TimestampType()),
    ("line", StringType()),
)

READINGS = _s(
    ("seq", LongType()),
    ("sensor", StringType()),
    ("value", LongType()),
    ("read_at", TimestampType()),
)

TABLES: dict[str, StructType] = {
    "tag_feed": TAG_FEED,
    "chat_feed": CHAT_FEED,
    "code_feed": CODE_FEED,
    "dict_snapshots": DICT_SNAPSHOTS,
    "word_lines": TEXT_LINES,
    "timed_words": TEXT_LINES,
    "tick_lines": TEXT_LINES,
    "readings": READINGS,
}

# Body fields of a vehicle tag event, as (JSON name, output column, SQL type).
TAG_BODY_FIELDS = [
    ("bizType", "biz_type", "int"),
    ("cityId", "city_id", "int"),
    ("vehicleId", "vehicle_id", "bigint"),
    ("eventTime", "event_time_ms", "bigint"),
    ("opStatus", "op_status", "int"),
    ("tagId", "tag_id", "int"),
    ("tagType", "tag_type", "int"),
    ("eventType", "event_type", "int"),
]
