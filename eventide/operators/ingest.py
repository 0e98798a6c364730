"""Decoders that turn raw landing columns into typed columns.

Each decoder keeps one output row per input row.  A row that cannot be decoded
is not dropped and does not fail the job: its typed columns are null and
``reject_reason`` says why, so callers can route it to a quarantine table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import json as J
from eventide.functions.text import has_text, is_blank, split_keep_leading, strict_int, strict_long
from eventide.schemas import TAG_BODY_FIELDS

# Body fields read as text so that each value's JSON spelling is kept.
TAG_BODY_TEXT_SCHEMA = (
    "bizType string, cityId string, vehicleId string, eventTime string, opStatus string, "
    "allTagIds string, tagId string, tagName string, tagType string, eventType string"
)
CHAT_FIELDS = ["chatroomId", "handleResult", "msgType", "createTime"]


def settle(df: DataFrame) -> DataFrame:
    """Fix decoded columns so later filters cannot re-run the decoding.

    Catalyst pushes a filter below the projection that computes its columns
    and substitutes their expressions, so a filter on three decoded fields
    would parse each JSON body three more times.  Emitting the row through a
    one-element ``inline`` makes the columns generator output, which filters
    are not pushed through; each body is parsed once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


_V = "_body_v"


def _first_reason(pairs: list[tuple[Column, str]]) -> Column:
    """The label of the first true condition, else null."""
    expr = None
    for cond, label in reversed(pairs):
        expr = F.when(cond, F.lit(label)).otherwise(expr if expr is not None else F.lit(None).cast("string"))
    return expr


# ---------------------------------------------------------------------------
# Vehicle tag events


def decode_tag_events(feed: DataFrame) -> DataFrame:
    """Decode tag_feed rows into typed tag events.

    Output: ``topic`` where the feed has it, ``seq, kafka_partition, kafka_offset, kafka_ts``, the ten body
    fields, ``content`` (the body text as received) and ``reject_reason``,
    plus ``outcome`` in ``accepted | null_record | rejected``.

    An empty or whitespace-only body, the literal ``null`` or a null value is
    a *null record*: everything null and not rejected.  A body is rejected when
    it is not valid UTF-8, is not one JSON object, lacks ``eventTime``, has an
    integer field that is neither a JSON integer nor a digit string in range,
    or has a non-integer ``allTagIds`` element.  Quoted integers are accepted
    and an empty ``allTagIds`` reads as null.

    The body is validated once with the strict variant parser and its fields
    are read in one ``from_json`` pass as text, which keeps each number's
    original spelling (``5.0`` stays ``5.0`` and is not an integer).
    """
    text_raw = F.col("value").cast("string")
    utf8_ok = F.is_valid_utf8(text_raw)
    df = feed.withColumn("_text", F.when(utf8_ok, text_raw)).withColumn("_utf8_ok", utf8_ok)
    text = F.col("_text")
    null_record = F.col("value").isNull() | (
        F.col("_utf8_ok") & (is_blank(text) | text.rlike(r"^\p{javaWhitespace}*null\p{javaWhitespace}*\z"))
    )
    df = df.withColumn("_null_rec", null_record)
    df = J.with_object(df, F.when(~F.col("_null_rec"), text), _V)
    df = df.withColumn("_obj", F.col(_V).isNotNull()).withColumn("_tags_kind", J.kind(F.col(_V), "allTagIds"))
    df = df.withColumn("_j", F.when(F.col("_obj"), F.from_json(text, TAG_BODY_TEXT_SCHEMA, J.STRICT_JSON)))

    typed: dict[str, Column] = {}
    bad_fields: list[tuple[Column, str]] = []
    for json_name, out_name, sql_type in TAG_BODY_FIELDS:
        raw = F.col(f"_j.{json_name}")
        value = strict_long(raw) if sql_type == "bigint" else strict_int(raw)
        typed[out_name] = value
        bad_fields.append((raw.isNotNull() & value.isNull(), f"bad integer field {json_name}"))
    tags, tags_bad = J.integer_list(F.col("_j.allTagIds"))
    tags_bad = tags_bad | (F.col("_j.allTagIds").isNotNull() & ~F.col("_tags_kind").startswith("ARRAY"))
    typed["all_tag_ids"] = tags
    typed["tag_name"] = F.col("_j.tagName")

    reason = _first_reason(
        [
            (F.col("_null_rec"), "__null__"),
            (~F.col("_utf8_ok"), "body is not valid UTF-8"),
            (~F.col("_obj"), "body is not one JSON object"),
            (F.col("_j.eventTime").isNull(), "eventTime is missing or null"),
            *bad_fields,
            (tags_bad, "allTagIds holds a non-integer element"),
        ]
    )
    df = df.withColumn("_reason", reason)
    ok = F.col("_reason").isNull()
    cols = [F.when(ok, expr).alias(name) for name, expr in typed.items()]
    topic = [c for c in feed.columns if c == "topic"]
    df = df.select(
        *topic,
        "seq",
        "kafka_partition",
        "kafka_offset",
        "kafka_ts",
        *cols,
        F.when(~F.col("_reason").eqNullSafe("__null__"), F.col("_text")).alias("content"),
        F.when(~F.col("_reason").eqNullSafe("__null__"), F.col("_reason")).alias("reject_reason"),
        F.when(F.col("_reason") == "__null__", "null_record")
        .when(ok, "accepted")
        .otherwise("rejected")
        .alias("outcome"),
    )
    return settle(df.select(*topic, *TAG_EVENT_COLUMNS, "outcome"))


TAG_EVENT_COLUMNS = [
    "seq",
    "kafka_partition",
    "kafka_offset",
    "kafka_ts",
    "biz_type",
    "city_id",
    "vehicle_id",
    "event_time_ms",
    "op_status",
    "all_tag_ids",
    "tag_id",
    "tag_name",
    "tag_type",
    "event_type",
    "content",
    "reject_reason",
]


def accepted_tag_events(feed: DataFrame) -> DataFrame:
    """Decoded, non-null, accepted tag events (redeliveries stay separate rows)."""
    return decode_tag_events(feed).where(F.col("outcome") == "accepted")


# ---------------------------------------------------------------------------
# Group chat callbacks


def decode_chat_messages(feed: DataFrame) -> DataFrame:
    """Bind chat_feed JSON to ``chatroom_id, handle_result, msg_type, create_time``.

    A null, empty or whitespace-only value gives an all-null row that is kept
    and not rejected.  Text that is not one standard JSON object is rejected.
    String fields keep their text exactly; a bare number gives its text.
    ``create_time`` accepts a JSON integer or a string of decimal digits.
    """
    value = F.col("value")
    blank = value.isNull() | is_blank(value)
    df = J.with_object(feed.withColumn("_blank", blank), F.when(~F.col("_blank"), value), _V)
    df = df.withColumn("_obj", F.col(_V).isNotNull()).withColumn("_j", J.text_fields(value, F.col(_V), CHAT_FIELDS))
    ct_raw = F.col("_j.createTime")
    quoted = J.kind(F.col(_V), "createTime") == "STRING"
    ct = F.when(quoted, strict_long(ct_raw, signed=False)).otherwise(strict_long(ct_raw))
    reason = _first_reason(
        [
            (F.col("_blank"), "__blank__"),
            (~F.col("_obj"), "value is not one JSON object"),
            (ct_raw.isNotNull() & ct.isNull(), "createTime is not an integer"),
        ]
    )
    df = df.withColumn("_reason", reason)
    ok = F.col("_reason").isNull()
    return settle(
        df.select(
            "seq",
            "topic",
            "kafka_partition",
            "kafka_offset",
            "kafka_ts",
            F.when(ok, F.col("_j.chatroomId")).alias("chatroom_id"),
            F.when(ok, F.col("_j.handleResult")).alias("handle_result"),
            F.when(ok, F.col("_j.msgType")).alias("msg_type"),
            F.when(ok, ct).alias("create_time"),
            F.when(~F.col("_reason").eqNullSafe("__blank__"), F.col("_reason")).alias("reject_reason"),
        )
    )


def speech_message_filter(
    messages: DataFrame,
    cutoff_ms: int | None,
    result: str = "success",
    msg_type: str = "5003",
) -> DataFrame:
    """Successful real-time speech messages from a non-blank room after ``cutoff_ms``.

    Comparisons are exact: ``Success`` or `` success`` do not match.  Tab and
    U+3000 count as blank in the room id.  There is no upper time bound; with
    ``cutoff_ms`` None any non-null ``create_time`` passes.
    """
    after = F.col("create_time").isNotNull()
    if cutoff_ms is not None:
        after = after & (F.col("create_time") > F.lit(cutoff_ms))
    return messages.where(
        F.col("reject_reason").isNull()
        & (F.col("handle_result") == result)
        & (F.col("msg_type") == msg_type)
        & has_text(F.col("chatroom_id"))
        & after
    )


# ---------------------------------------------------------------------------
# Code probes and dictionary lines


def parse_record_keys(probes: DataFrame) -> DataFrame:
    """Extract the ``record`` field of JSON probe messages as text.

    A string is kept exactly, numbers and booleans give their JSON text and a
    JSON null gives a null record that is not rejected.  Text that is not one
    JSON object, or lacks ``record``, is rejected.
    """
    df = J.with_object(probes, F.col("value"), _V)
    v = F.col(_V)
    absent = J.field(v, "record").isNull()
    reason = F.when(v.isNull(), F.lit("value is not one JSON object")).when(absent, F.lit("record field is missing"))
    return settle(
        df.select(
            "*",
            F.when(reason.isNull(), J.text_fields(F.col("value"), v, ["record"])["record"]).alias("record"),
            reason.alias("reject_reason"),
        ).drop(_V)
    )


def parse_dict_lines(lines: DataFrame) -> DataFrame:
    """Split dictionary lines into ``code`` and ``name`` on single spaces.

    Empty tokens are kept except trailing ones; tabs do not split.  Lines with
    fewer than two tokens get a ``reject_reason`` and null code and name.
    """
    tokens = split_keep_leading(F.col("line"), " ")
    df = lines.withColumn("_tok", tokens)
    ok = F.coalesce(F.size("_tok") >= 2, F.lit(False))
    return df.select(
        *[c for c in lines.columns],
        F.when(ok, F.get(F.col("_tok"), 0)).alias("code"),
        F.when(ok, F.get(F.col("_tok"), 1)).alias("name"),
        F.when(~ok, F.lit("fewer than two tokens")).alias("reject_reason"),
    )


def valid_dict_lines(snapshots: DataFrame) -> DataFrame:
    """Dictionary lines that parse: ``snapshot_no, loaded_at, line_no, line_id, code, name``."""
    return (
        parse_dict_lines(snapshots.select("line_id", "snapshot_no", "loaded_at", "line_no", "line"))
        .where(F.col("reject_reason").isNull())
        .drop("reject_reason")
    )


# ---------------------------------------------------------------------------
# Socket text lines


def parse_timed_words(lines: DataFrame) -> DataFrame:
    """Validate ``<epoch ms>,<word>`` lines.

    ``status`` is ``filtered`` for null or empty lines and lines without
    exactly two comma fields (trailing empty fields dropped), ``rejected`` when
    the time is not plain decimal digits within bigint, else ``kept``.
    """
    fields = split_keep_leading(F.col("line"), ",")
    df = lines.withColumn("_f", fields)
    two = F.coalesce((F.col("line") != "") & (F.size("_f") == 2), F.lit(False))
    ts = strict_long(F.get(F.col("_f"), 0))
    status = F.when(~two, "filtered").when(ts.isNull(), "rejected").otherwise("kept")
    df = df.withColumn("status", status)
    kept = F.col("status") == "kept"
    return settle(
        df.select(
            *[c for c in lines.columns],
            "status",
            F.when(kept, ts).alias("ts_ms"),
            F.when(kept, F.get(F.col("_f"), 1)).alias("word"),
        )
    )


def parse_tick_lines(lines: DataFrame) -> DataFrame:
    """Parse ``<ts ms>\\t<payload>[\\t<watermark ms>]`` lines.

    Accepted when there are at least two tab fields (trailing empty ones
    dropped), the first is signed decimal digits in bigint range and the third,
    when present, is too.  Further fields are ignored.
    """
    fields = split_keep_leading(F.col("line"), "\t")
    df = lines.withColumn("_f", fields)
    n = F.coalesce(F.size("_f"), F.lit(0))
    ts = strict_long(F.get(F.col("_f"), 0))
    wm = strict_long(F.get(F.col("_f"), 2))
    reason = (
        F.when(n < 2, F.lit("fewer than two tab fields"))
        .when(ts.isNull(), F.lit("event time is not an integer"))
        .when((n >= 3) & wm.isNull(), F.lit("watermark is not an integer"))
    )
    df = df.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return settle(
        df.select(
            *[c for c in lines.columns],
            F.when(ok, ts).alias("ts_ms"),
            F.when(ok, F.get(F.col("_f"), 1)).alias("payload"),
            F.when(ok & (n >= 3), wm).alias("source_wm_ms"),
            "reject_reason",
        )
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
