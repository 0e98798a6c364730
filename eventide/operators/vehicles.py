"""Per-vehicle results over decoded tag events: arg-max, hourly rollup and tag history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import window_start
from eventide.operators.feeds import first_delivery
from eventide.operators.scan import BLOCK, Blocks, Scan, prefix_scan

ARGMAX_COLUMNS = [
    "window_start_ms",
    "window_end_ms",
    "vehicle_id",
    "seq",
    "city_id",
    "event_time_ms",
    "biz_type",
    "op_status",
    "all_tag_ids",
    "tag_id",
    "tag_name",
    "tag_type",
    "event_type",
    "content",
]

_RECORD = ["seq", "city_id", "event_time_ms", "biz_type", "op_status", "all_tag_ids", "tag_id", "tag_name", "tag_type", "event_type", "content"]


def with_window(events: DataFrame, size_ms: int) -> DataFrame:
    start = window_start(F.col("event_time_ms"), size_ms)
    return events.withColumn("window_start_ms", start).withColumn("window_end_ms", start + F.lit(size_ms))


def window_argmax(events: DataFrame, size_ms: int = 5000) -> DataFrame:
    """Per ``vehicle_id`` and tumbling window, the whole record with the largest ``city_id``.

    A null ``city_id`` ranks below every value and ties go to the later
    arrival (larger ``seq``); a null ``vehicle_id`` is one group.  ``max_by``
    aggregates partially on the map side, so a vehicle with a third of all
    rows costs one small row per task before the shuffle.  ``events`` may lack
    columns of the record that do not decide; the result then lacks them too.
    """
    w = with_window(events, size_ms)
    rank = F.struct(F.col("city_id").isNotNull(), F.coalesce(F.col("city_id"), F.lit(0)), F.col("seq"))
    record = [c for c in _RECORD if c in events.columns]
    best = F.max_by(F.struct(*record), rank)
    out = w.groupBy("vehicle_id", "window_start_ms", "window_end_ms").agg(best.alias("r"))
    return out.select("window_start_ms", "window_end_ms", "vehicle_id", *[F.col(f"r.{c}").alias(c) for c in record])


def hourly_rollup(events: DataFrame) -> DataFrame:
    """``vehicle_id, hour_start_ms, type_counts, tag_ids`` per vehicle and UTC hour of event time.

    Each Kafka record counts once, with its first delivery.  Events are counted
    per type and tag before a group is gathered, so what one task collects is
    bounded by the distinct tags of a vehicle's hour.
    """
    slim = events.select(
        "topic", "kafka_partition", "kafka_offset", "seq", "vehicle_id", "event_time_ms", "tag_type", "tag_id"
    )
    hour = window_start(F.col("event_time_ms"), 3_600_000).alias("hour_start_ms")
    tags = first_delivery(slim).groupBy("vehicle_id", hour, "tag_type", "tag_id").agg(F.count(F.lit(1)).alias("n"))
    types = tags.groupBy("vehicle_id", "hour_start_ms", "tag_type").agg(
        F.sum("n").alias("n"), F.collect_list("tag_id").alias("ids")
    )
    return types.groupBy("vehicle_id", "hour_start_ms").agg(
        F.sort_array(F.collect_list(F.struct("tag_type", "n"))).alias("type_counts"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("tag_ids"),
    )


EVENT_ORDER = ["event_time_ms", "kafka_ts", "kafka_partition", "kafka_offset", "seq"]


def tag_history(events: DataFrame, blocks: Blocks) -> DataFrame:
    """``vehicle_id, tag_id, from_seq, from_ms, to_ms``: from when to when each tag was on a vehicle.

    Comparing a record with the vehicle's records before and after it gives the
    tags that came with it and those that end with it.  Most of what is held is a
    row for each of these, so a tag that does both is one row, and rows carry
    their record's number instead of all that orders it.  For other tags, the end
    after a start is its own.  Both scans split busy vehicles by ``blocks`` of
    event time.  The second finds its rows where the first left them, so only the
    records are shuffled.
    """
    none = F.array().cast("array<int>")
    records = events.where("vehicle_id is not null").select(
        "vehicle_id", *EVENT_ORDER, F.coalesce("all_tag_ids", none).alias("tags")
    )
    time = F.col("event_time_ms")
    around = [
        Scan("before", "last", F.col("tags"), inclusive=False),
        Scan("after", "next", F.struct(time.alias("ms"), "tags")),
        Scan("nth", "sum", F.lit(1)),
    ]
    busy = blocks.busy(records, "vehicle_id")
    seen = prefix_scan(records, around, EVENT_ORDER, blocks, time, keys=["vehicle_id"], split=busy)
    came = F.array_except("tags", F.coalesce("before", none)).alias("came")
    ends = F.array_except("tags", F.coalesce("after.tags", none)).alias("ends")
    seen = seen.select("vehicle_id", BLOCK, "nth", "seq", time, came, ends, F.col("after.ms").alias("next_ms"))
    row = lambda start, end_ms: lambda t: F.struct(t.alias("tag_id"), F.lit(start).alias("start"), end_ms.alias("end_ms"))
    both = F.transform(F.array_intersect("came", "ends"), row(True, F.col("next_ms")))
    starts = F.transform(F.array_except("came", "ends"), row(True, F.lit(None).cast("bigint")))
    others = F.transform(F.array_except("ends", "came"), row(False, F.col("next_ms")))
    changes = seen.select("vehicle_id", BLOCK, "nth", "seq", time, F.inline(F.concat(both, starts, others)))
    later = Scan("later_ms", "last", F.col("end_ms"), inclusive=False)
    ended = prefix_scan(changes, [later], ["nth"], blocks, time, keys=["vehicle_id", "tag_id"], backwards=True, split=busy)
    to = F.coalesce("end_ms", "later_ms").alias("to_ms")
    return ended.where("start").select("vehicle_id", "tag_id", F.col("seq").alias("from_seq"), time.alias("from_ms"), to)


def tag_backlog(history: DataFrame) -> DataFrame:
    """``tag_id, hour_ms, vehicles``: vehicles that carry a tag at a full hour, where their number changes.

    ``history`` are the rows of :func:`tag_history`.  Each is a step up at its
    first full hour and a step down at the first one after its end, so no row is
    made for the hours between.
    """
    hour_from = lambda ms: ms + F.pmod(-ms, F.lit(3_600_000))
    up, down = hour_from(F.col("from_ms")), hour_from(F.col("to_ms"))
    step = lambda at, by: F.struct(at.alias("hour_ms"), F.lit(by).alias("by"))
    steps = history.select("tag_id", F.inline(F.array(step(up, 1), step(down, -1)))).where("hour_ms is not null")
    changes = steps.groupBy("tag_id", "hour_ms").agg(F.sum("by").alias("by")).where("by <> 0")
    so_far = Window.partitionBy("tag_id").orderBy("hour_ms")  # a tag has at most one row per hour here
    return changes.select("tag_id", "hour_ms", F.sum("by").over(so_far).alias("vehicles"))


def city_flows(events: DataFrame, blocks: Blocks) -> DataFrame:
    """``day_start_ms, from_city_id, to_city_id, moves, vehicles`` per UTC day of event time.

    A move is a record in another city than the vehicle's record before it.  The
    city before comes from a scan over ``blocks`` of event time, which split a
    busy vehicle.
    """
    records = events.where("vehicle_id is not null and city_id is not null").select("vehicle_id", "city_id", *EVENT_ORDER)
    before = Scan("from_city_id", "last", F.col("city_id"), inclusive=False)
    seen = prefix_scan(records, [before], EVENT_ORDER, blocks, F.col("event_time_ms"), keys=["vehicle_id"])
    day = window_start(F.col("event_time_ms"), 86_400_000).alias("day_start_ms")
    flow = ["day_start_ms", "from_city_id", "to_city_id"]
    moves = seen.where("from_city_id <> city_id").select(day, "from_city_id", F.col("city_id").alias("to_city_id"), "vehicle_id")
    of_vehicle = moves.groupBy(*flow, "vehicle_id").agg(F.count(F.lit(1)).alias("n"))
    return of_vehicle.groupBy(*flow).agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("vehicles"))


def newest_records(events: DataFrame) -> DataFrame:
    """The whole record with the largest ``event_time_ms`` of each vehicle.

    Ties go to the larger broker time, partition and offset, then to the smaller
    ``seq``, so the order in which records are compared does not matter.
    """
    newest = F.struct("event_time_ms", "kafka_ts", "kafka_partition", "kafka_offset", -F.col("seq"))
    others = [c for c in events.columns if c != "vehicle_id"]
    best = events.where("vehicle_id is not null").groupBy("vehicle_id").agg(F.max_by(F.struct(*others), newest).alias("r"))
    return best.select("vehicle_id", *[F.col(f"r.{c}").alias(c) for c in others])
