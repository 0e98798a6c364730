"""Continuous forms of the batch jobs, restartable without loss or repeats.

Every job reads its landing table as a file stream in arrival order and runs
the batch operators on each micro-batch, seeded with state from the batch
before (see :mod:`eventide.streaming.state`).  ``run_*`` processes what is
available and stops; calling it again with the same locations resumes.
``read_*`` returns the job's result so far: the rows it has written plus,
where a job holds open windows or pending probes, what those would emit at
end of input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from eventide.operators import eventtime as E
from eventide.operators import words as W
from eventide.operators.dictionary import change_feed, version_starts
from eventide.operators.ingest import TAG_EVENT_COLUMNS, decode_chat_messages, decode_tag_events, parse_tick_lines, parse_timed_words
from eventide.operators.lookup import asof_lookup
from eventide.operators.scan import Scan, plan_blocks, prefix_scan
from eventide.operators.vehicles import ARGMAX_COLUMNS, window_argmax, with_window
from eventide.schemas import DICT_SNAPSHOTS
from eventide.sources.tables import stream_table
from eventide.streaming.state import VersionedState, run_available


def _s(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


def _meta_value(state: VersionedState, version: int | None, col: str):
    rows = state.load("meta", version).collect()
    return rows[0][col] if rows else None


# ---------------------------------------------------------------------------
# Stateless decoding: tag and chat feeds


def run_vehicle_tag_stream_ingest(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Decode the tag feed continuously into ``events`` and ``quarantine`` tables."""
    state = VersionedState(spark, output_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        att = state.begin(batch_id)
        decoded = decode_tag_events(batch).select(*TAG_EVENT_COLUMNS).persist()
        state.write(decoded.where(F.col("reject_reason").isNull()), "events", att)
        state.write(decoded.where(F.col("reject_reason").isNotNull()), "quarantine", att)
        state.save({}, att)
        decoded.unpersist()

    run_available(state, stream_table(spark, source_dir, "tag_feed", max_files_per_trigger), process, checkpoint_dir)


def read_vehicle_tag_stream_ingest(spark: SparkSession, output_dir: str) -> DataFrame:
    schema = decode_tag_events(spark.createDataFrame([], stream_schema("tag_feed"))).select(*TAG_EVENT_COLUMNS).schema
    return VersionedState(spark, output_dir).read("events", schema).unionByName(
        VersionedState(spark, output_dir).read("quarantine", schema)
    ).select(*TAG_EVENT_COLUMNS)


CHAT_COLUMNS = ["seq", "kafka_ts", "chatroom_id", "handle_result", "msg_type", "create_time", "reject_reason"]


def run_chat_message_stream_ingest(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Bind chat callbacks continuously into one table, rejects included with their reason."""
    state = VersionedState(spark, output_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        att = state.begin(batch_id)
        state.write(decode_chat_messages(batch).select(*CHAT_COLUMNS), "messages", att)
        state.save({}, att)

    run_available(state, stream_table(spark, source_dir, "chat_feed", max_files_per_trigger), process, checkpoint_dir)


def read_chat_message_stream_ingest(spark: SparkSession, output_dir: str) -> DataFrame:
    schema = decode_chat_messages(spark.createDataFrame([], stream_schema("chat_feed"))).select(*CHAT_COLUMNS).schema
    return VersionedState(spark, output_dir).read("messages", schema)


def stream_schema(name: str) -> StructType:
    from eventide.schemas import TABLES

    return TABLES[name]


# ---------------------------------------------------------------------------
# Windowed word count (exact replay of the bounded watermark)


WWC_OUT = _s(("window_start_ms", LongType()), ("word", StringType()), ("first_ts_ms", LongType()), ("n", LongType()))
WWC_STATE = {
    "meta": _s(("max_ts", LongType())),
    "open": _s(
        ("window_start_ms", LongType()),
        ("word", StringType()),
        ("first_ts_ms", LongType()),
        ("first_seq", LongType()),
        ("n", LongType()),
    ),
}


def run_windowed_word_count_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    size_ms: int = 30_000,
    delay_ms: int = 5_000,
    max_files_per_trigger: int | None = None,
    rows_per_block: int = 2_000_000,
) -> None:
    """Window counts emitted once, when the watermark closes the window.

    State: the largest event time so far and the partial counts of windows not
    yet closed.
    """
    state = VersionedState(spark, output_dir, WWC_STATE)

    def process(batch: DataFrame, batch_id: int) -> None:
        att = state.begin(batch_id)
        prev = state.version_before(batch_id)
        meta = state.load("meta", prev).collect()
        carried = meta[0]["max_ts"] if meta else None
        kept = parse_timed_words(batch).where(F.col("status") == "kept").select("seq", "ts_ms", "word")
        kept = kept.persist()
        blocks = plan_blocks(kept.select("seq"), F.col("seq"), rows_per_block)
        rows = prefix_scan(kept, [Scan("max_before", "max", F.col("ts_ms"), inclusive=False)], ["seq"], blocks, F.col("seq"))
        before = F.greatest(F.col("max_before"), F.lit(carried).cast("bigint"))
        start = E.window_start(F.col("ts_ms"), size_ms)
        rows = rows.withColumn("window_start_ms", start)
        late = before.isNotNull() & (F.greatest(before, F.lit(0)) - F.lit(delay_ms) >= start + F.lit(size_ms - 1))
        partial = rows.where(~late).groupBy("window_start_ms", "word").agg(
            F.min_by("ts_ms", "seq").alias("first_ts_ms"), F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("n")
        )
        merged = (
            state.load("open", prev)
            .unionByName(partial)
            .groupBy("window_start_ms", "word")
            .agg(
                F.min_by("first_ts_ms", "first_seq").alias("first_ts_ms"),
                F.min("first_seq").alias("first_seq"),
                F.sum("n").alias("n"),
            )
            .persist()
        )
        stats = kept.agg(F.max("ts_ms").alias("m")).first()
        new_max = max([v for v in (carried, stats["m"]) if v is not None], default=None)
        if new_max is None:
            closed = F.lit(False)
        else:
            closed = F.col("window_start_ms") + F.lit(size_ms - 1) <= F.lit(max(new_max, 0) - delay_ms)
        state.write(merged.where(closed).select("window_start_ms", "word", "first_ts_ms", "n"), "windows", att)
        state.save(
            {
                "meta": spark.createDataFrame([(new_max,)], WWC_STATE["meta"]),
                "open": merged.where(~closed),
            },
            att,
        )
        merged.unpersist()
        kept.unpersist()

    run_available(state, stream_table(spark, source_dir, "timed_words", max_files_per_trigger), process, checkpoint_dir)


def read_windowed_word_count_stream(spark: SparkSession, output_dir: str) -> DataFrame:
    """Closed windows written so far plus the windows still open."""
    state = VersionedState(spark, output_dir, WWC_STATE)
    still_open = state.load("open", state.latest()).select("window_start_ms", "word", "first_ts_ms", "n")
    return VersionedState(spark, output_dir).read("windows", WWC_OUT).select("window_start_ms", "word", "first_ts_ms", "n").unionByName(still_open)


# ---------------------------------------------------------------------------
# Vehicle arg-max with an event-time watermark


def _argmax_state_schema(spark: SparkSession) -> StructType:
    empty = decode_tag_events(spark.createDataFrame([], stream_schema("tag_feed")))
    return window_argmax(empty.where(F.col("outcome") == "accepted")).schema


def run_vehicle_city_argmax_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    size_ms: int = 5000,
    delay_ms: int = 5000,
    max_files_per_trigger: int | None = None,
    rows_per_block: int = 2_000_000,
) -> None:
    """Per-vehicle windowed arg-max, each window written once when it closes.

    Over accepted records in ``seq`` order the watermark after a row is the
    largest event time so far minus ``delay_ms``; a row is late, and dropped,
    when the watermark before it is at least its window end - 1.  State: the
    largest event time and the winner of each open window.
    """
    out_schema = _argmax_state_schema(spark)
    schemas = {"meta": _s(("max_ts", LongType())), "open": out_schema}
    state = VersionedState(spark, output_dir, schemas)

    def process(batch: DataFrame, batch_id: int) -> None:
        att = state.begin(batch_id)
        prev = state.version_before(batch_id)
        meta = state.load("meta", prev).collect()
        carried = meta[0]["max_ts"] if meta else None
        events = decode_tag_events(batch).where(F.col("outcome") == "accepted")
        events = events.persist()
        blocks = plan_blocks(events.select("seq"), F.col("seq"), rows_per_block)
        # A block's rows are sorted in one task, so they carry what decides a window and not the bodies.
        deciding = ["seq", "vehicle_id", "city_id", "event_time_ms"]
        rows = prefix_scan(
            events.select(*deciding),
            [Scan("max_before", "max", F.col("event_time_ms"), inclusive=False)],
            ["seq"],
            blocks,
            F.col("seq"),
        )
        before = F.greatest(F.col("max_before"), F.lit(carried).cast("bigint")) - F.lit(delay_ms)
        rows = with_window(rows, size_ms)
        on_time = rows.where(~(before.isNotNull() & (before >= F.col("window_end_ms") - 1)))
        winners = window_argmax(on_time.select(*deciding), size_ms)
        same = [F.col(f"event.{c}").eqNullSafe(F.col(f"winner.{c}")) for c in deciding]
        candidates = events.alias("event").join(winners.alias("winner"), same, "left_semi")
        still_open = state.load("open", prev).drop("window_start_ms", "window_end_ms")
        merged = window_argmax(still_open.unionByName(candidates.select(*still_open.columns)), size_ms).persist()
        stats = events.agg(F.max("event_time_ms").alias("m")).first()
        new_max = max([v for v in (carried, stats["m"]) if v is not None], default=None)
        closed = F.lit(False) if new_max is None else (F.col("window_end_ms") - 1 <= F.lit(new_max - delay_ms))
        state.write(merged.where(closed), "windows", att)
        state.save(
            {"meta": spark.createDataFrame([(new_max,)], schemas["meta"]), "open": merged.where(~closed)}, att
        )
        merged.unpersist()
        events.unpersist()

    # Spark keeps no state store here, so shuffles follow the session's count, which grows with the input, not the cores.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    feed = stream_table(spark, source_dir, "tag_feed", max_files_per_trigger)
    run_available(state, feed, process, checkpoint_dir, shuffle_partitions=partitions)


def read_vehicle_city_argmax_stream(spark: SparkSession, output_dir: str) -> DataFrame:
    out_schema = _argmax_state_schema(spark)
    state = VersionedState(spark, output_dir, {"open": out_schema})
    return VersionedState(spark, output_dir).read("windows", out_schema).select(*ARGMAX_COLUMNS).unionByName(
        state.load("open", state.latest()).select(*ARGMAX_COLUMNS)
    )


# ---------------------------------------------------------------------------
# Dictionary polls


CHANGE_OUT = _s(("snapshot_no", IntegerType()), ("loaded_at", TimestampType()), ("line_no", IntegerType()), ("line", StringType()))


def run_dictionary_change_stream(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Emit each changed poll once; the last poll read is kept as state.

    Polls arrive whole, in ``snapshot_no`` order.  The remembered poll is put
    in front of the batch's polls so the first of them is compared with it,
    then left out of the output.
    """
    state = VersionedState(spark, output_dir, {"last": DICT_SNAPSHOTS})

    def process(batch: DataFrame, batch_id: int) -> None:
        att = state.begin(batch_id)
        prev = state.version_before(batch_id)
        last = state.load("last", prev)
        last_no = last.agg(F.max("snapshot_no")).first()[0]
        polls = batch.where(F.col("snapshot_no") > F.lit(last_no)) if last_no is not None else batch
        polls = polls.persist()
        emitted = change_feed(last.unionByName(polls))
        if last_no is not None:
            emitted = emitted.where(F.col("snapshot_no") > F.lit(last_no))
        state.write(emitted, "changes", att)
        newest = polls.agg(F.max("snapshot_no")).first()[0]
        keep = polls.where(F.col("snapshot_no") == F.lit(newest)) if newest is not None else last
        state.save({"last": keep}, att)
        polls.unpersist()

    run_available(state, stream_table(spark, source_dir, "dict_snapshots", max_files_per_trigger), process, checkpoint_dir)


def read_dictionary_change_stream(spark: SparkSession, output_dir: str) -> DataFrame:
    return VersionedState(spark, output_dir).read("changes", CHANGE_OUT).select("snapshot_no", "loaded_at", "line_no", "line")


# ---------------------------------------------------------------------------
# Keyed lookup with both inputs as streams


LOOKUP_ITEM = _s(
    ("kind", StringType()),
    ("seq", LongType()),
    ("arrival_ts", TimestampType()),
    ("value", StringType()),
    ("line_id", LongType()),
    ("snapshot_no", IntegerType()),
    ("loaded_at", TimestampType()),
    ("line_no", IntegerType()),
    ("line", StringType()),
)
LOOKUP_OUT = _s(("seq", LongType()), ("code", StringType()), ("result", StringType()))
LOOKUP_STATE = {
    "meta": _s(("seen_until", TimestampType())),
    "dictionary": DICT_SNAPSHOTS,
    "pending": _s(("seq", LongType()), ("code", StringType()), ("arrival_ts", TimestampType())),
}


def _lookup_items(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    d = stream_table(spark, source_dir, "dict_snapshots", max_files_per_trigger).select(
        F.lit("dict").alias("kind"),
        F.lit(None).cast("bigint").alias("seq"),
        F.lit(None).cast("timestamp").alias("arrival_ts"),
        F.lit(None).cast("string").alias("value"),
        "line_id",
        "snapshot_no",
        "loaded_at",
        "line_no",
        "line",
    )
    p = (
        stream_table(spark, source_dir, "code_feed", max_files_per_trigger)
        .where(F.col("topic") == "codes")
        .select(
            F.lit("probe").alias("kind"),
            "seq",
            "arrival_ts",
            "value",
            F.lit(None).cast("bigint").alias("line_id"),
            F.lit(None).cast("int").alias("snapshot_no"),
            F.lit(None).cast("timestamp").alias("loaded_at"),
            F.lit(None).cast("int").alias("line_no"),
            F.lit(None).cast("string").alias("line"),
        )
    )
    return d.unionByName(p)


def run_code_lookup_stream(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Keyed as-of lookup with dictionary polls and probes both streaming.

    The two inputs advance independently, so a probe is answered only once
    the dictionary stream has passed its arrival time; until then it waits in
    state.  State: the dictionary lines that start a new name for their code
    (all that as-of lookups need, so it grows with renames, not with polls),
    the time the dictionary has been read up to, and the waiting probes.
    """
    state = VersionedState(spark, output_dir, LOOKUP_STATE)

    def process(batch: DataFrame, batch_id: int) -> None:
        att = state.begin(batch_id)
        prev = state.version_before(batch_id)
        batch = batch.persist()
        polled = batch.where(F.col("kind") == "dict").select(*[f.name for f in DICT_SNAPSHOTS.fields])
        dictionary = version_starts(state.load("dictionary", prev).unionByName(polled)).persist()
        probes = state.load("pending", prev).unionByName(
            batch.where(F.col("kind") == "probe").select("seq", F.col("value").alias("code"), "arrival_ts")
        )
        seen = [_meta_value(state, prev, "seen_until"), polled.agg(F.max("loaded_at")).first()[0]]
        seen_until = max([t for t in seen if t is not None], default=None)
        ready = F.lit(False) if seen_until is None else (F.col("arrival_ts") < F.lit(seen_until))
        answered = asof_lookup(probes.where(ready), dictionary, "code", "arrival_ts").select("seq", "code", "result")
        state.write(answered, "results", att)
        meta = spark.createDataFrame([(seen_until,)], LOOKUP_STATE["meta"])
        state.save({"meta": meta, "dictionary": dictionary, "pending": probes.where(~ready)}, att)
        dictionary.unpersist()
        batch.unpersist()

    run_available(state, _lookup_items(spark, source_dir, max_files_per_trigger), process, checkpoint_dir)


def read_code_lookup_stream(spark: SparkSession, output_dir: str) -> DataFrame:
    """Answered probes plus the waiting ones resolved against the dictionary read so far."""
    state = VersionedState(spark, output_dir, LOOKUP_STATE)
    v = state.latest()
    waiting = asof_lookup(state.load("pending", v), state.load("dictionary", v), "code", "arrival_ts").select(
        "seq", "code", "result"
    )
    return VersionedState(spark, output_dir).read("results", LOOKUP_OUT).select("seq", "code", "result").unionByName(waiting)


# ---------------------------------------------------------------------------
# Tick late data: panes and late side output


TICK_OUT = _s(
    ("kind", StringType()),
    ("seq", LongType()),
    ("pane_no", IntegerType()),
    ("payload", StringType()),
    ("window_start_ms", LongType()),
    ("text", StringType()),
)
TICK_MEMBER = _s(
    ("seq", LongType()),
    ("line", StringType()),
    ("ts_ms", LongType()),
    ("payload", StringType()),
    ("wm_before", LongType()),
    ("window_start_ms", LongType()),
    ("window_end_ms", LongType()),
    ("status", StringType()),
)
TICK_STATE = {"meta": _s(("wm", LongType())), "members": TICK_MEMBER}


def run_tick_late_data_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    size_ms: int = 2000,
    lateness_ms: int = 2000,
    max_files_per_trigger: int | None = None,
    rows_per_block: int = 2_000_000,
) -> None:
    """The late-data job on a stream: pane rows to ``main``, late rows to ``late``, written apart.

    A window's first pane (its on-time rows) fires in the batch where the
    source watermark passes its end - 1; each allowed row fires a pane in its
    own batch.  State: the watermark and the rows of windows that can still
    fire.
    """
    state = VersionedState(spark, output_dir, TICK_STATE)

    def process(batch: DataFrame, batch_id: int) -> None:
        att = state.begin(batch_id)
        prev = state.version_before(batch_id)
        meta = state.load("meta", prev).collect()
        wm_prev = meta[0]["wm"] if meta else None
        ticks = parse_tick_lines(batch).where(F.col("reject_reason").isNull())
        ticks = ticks.persist()
        blocks = plan_blocks(ticks.select("seq"), F.col("seq"), rows_per_block)
        rows = prefix_scan(
            ticks.select("seq", "line", "ts_ms", "payload", "source_wm_ms"),
            [Scan("wm_in", "max", F.col("source_wm_ms"), inclusive=False)],
            ["seq"],
            blocks,
            F.col("seq"),
        )
        rows = rows.withColumn("wm_before", F.greatest(F.col("wm_in"), F.lit(wm_prev).cast("bigint")))
        start = E.window_start(F.col("ts_ms"), size_ms)
        rows = rows.withColumn("window_start_ms", start).withColumn("window_end_ms", start + F.lit(size_ms))
        rows = rows.withColumn("status", E.window_status(F.col("wm_before"), F.col("window_end_ms"), lateness_ms))
        fresh = rows.select(*[f.name for f in TICK_MEMBER.fields]).persist()
        stats = ticks.agg(F.max("source_wm_ms").alias("w")).first()
        wm_new = max([v for v in (wm_prev, stats["w"]) if v is not None], default=None)

        late = fresh.where(F.col("status") == "late").select(
            F.lit("late").alias("kind"), "seq", F.lit(None).cast("int").alias("pane_no"), "payload", "window_start_ms",
            F.concat(F.lit("late:"), F.col("line")).alias("text"),
        )
        members = state.load("members", prev).unionByName(fresh.where(F.col("status") != "late")).persist()
        panes = _fired_panes(members, fresh, wm_prev, wm_new, size_ms)
        state.write(panes, "main", att)
        state.write(late, "late", att)
        done = F.lit(False) if wm_new is None else (F.col("window_end_ms") - 1 + F.lit(lateness_ms) <= F.lit(wm_new))
        state.save(
            {"meta": spark.createDataFrame([(wm_new,)], TICK_STATE["meta"]), "members": members.where(~done)}, att
        )
        members.unpersist()
        fresh.unpersist()
        ticks.unpersist()

    run_available(state, stream_table(spark, source_dir, "tick_lines", max_files_per_trigger), process, checkpoint_dir)


def _pane_rows(members: DataFrame) -> DataFrame:
    """Pane member rows of the windows in ``members``, with the seq that fired each pane.

    Pane 1 of a window with on-time rows fires when the watermark passes the
    window (``pane_seq`` null); every other pane is fired by its allowed row.
    """
    rows = E.pane_members(members)
    allowed = members.where(F.col("status") == "allowed")
    ranks = allowed.select(
        "payload",
        "window_start_ms",
        "seq",
        F.row_number().over(Window.partitionBy("payload", "window_start_ms").orderBy("seq")).alias("_rank"),
    )
    on_time_pane = (F.col("off") == 1) & (F.col("pane_no") == 1)
    rows = rows.withColumn("_rank", F.when(~on_time_pane, F.col("pane_no") - F.col("off")))
    fired_by = ranks.select("payload", "window_start_ms", "_rank", F.col("seq").alias("pane_seq"))
    joined = rows.join(fired_by, ["payload", "window_start_ms", "_rank"], "left")
    return joined.withColumn("pane_status", F.when(on_time_pane, "on_time").otherwise("allowed"))


def _fired_panes(members: DataFrame, fresh: DataFrame, wm_prev, wm_new, size_ms: int) -> DataFrame:
    """Pane rows firing in this batch.

    The on-time pane of a window fires when the watermark passes its end - 1
    during this batch; an allowed row's pane fires in the batch that brought
    the row.
    """
    fresh_allowed = fresh.where(F.col("status") == "allowed").select(F.col("seq").alias("pane_seq"), F.lit(True).alias("_fresh"))
    rows = _pane_rows(members).join(fresh_allowed, "pane_seq", "left")
    end_m1 = F.col("window_start_ms") + F.lit(size_ms - 1)
    if wm_new is None:
        crossed = F.lit(False)
    else:
        crossed = end_m1 <= F.lit(wm_new)
        if wm_prev is not None:
            crossed = crossed & (end_m1 > F.lit(wm_prev))
    fired = ((F.col("pane_status") == "on_time") & crossed) | (
        (F.col("pane_status") == "allowed") & F.coalesce(F.col("_fresh"), F.lit(False))
    )
    return rows.where(fired).select(
        F.lit("on_time").alias("kind"),
        "seq",
        "pane_no",
        "payload",
        "window_start_ms",
        F.concat(F.lit("on time:"), F.col("line")).alias("text"),
    )


def read_tick_late_data_stream(spark: SparkSession, output_dir: str, size_ms: int = 2000) -> DataFrame:
    """Rows written so far plus the first pane of windows the watermark never passed."""
    state = VersionedState(spark, output_dir, TICK_STATE)
    v = state.latest()
    meta = state.load("meta", v).collect()
    wm = meta[0]["wm"] if meta else None
    members = state.load("members", v)
    if wm is not None:
        members = members.where(F.col("window_start_ms") + F.lit(size_ms - 1) > F.lit(wm))
    unfired = E.pane_members(members).select(
        F.lit("on_time").alias("kind"),
        "seq",
        "pane_no",
        "payload",
        "window_start_ms",
        F.concat(F.lit("on time:"), F.col("line")).alias("text"),
    )
    cols = [f.name for f in TICK_OUT.fields]
    written = VersionedState(spark, output_dir).read("main", TICK_OUT).unionByName(VersionedState(spark, output_dir).read("late", TICK_OUT))
    return written.select(*cols).unionByName(unfired)


# ---------------------------------------------------------------------------
# Word count fan-out: one read, three branches


FANOUT_STATE = {
    "counts": _s(("branch", StringType()), ("word", StringType()), ("n", LongType())),
}
FANOUT_OUT = _s(("seq", LongType()), ("pos", IntegerType()), ("word", StringType()), ("n", LongType()))
FANOUT_BRANCHES = ("running", "prefixed", "total")


def run_word_count_fanout_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    prefix: str = "xx_",
    max_files_per_trigger: int | None = None,
    rows_per_block: int = 2_000_000,
) -> None:
    """The three word count branches as one continuous job.

    Each micro-batch is read and tokenized once (persisted) and feeds the
    running count, the prefixed running count and the shared total, each
    written to its own output.  Copies of a line already counted are left out.
    State: per-branch counts (the total keeps one counter under the empty word).
    """
    state = VersionedState(spark, output_dir, FANOUT_STATE)

    def process(batch: DataFrame, batch_id: int) -> None:
        att = state.begin(batch_id)
        prev = state.version_before(batch_id)
        lines = batch.select("seq", "line")
        # Copies of a line share its seq.  Arrival order lets the range skip most of what is written.
        first, last = lines.agg(F.min("seq"), F.max("seq")).first()
        written = state.read("running", FANOUT_OUT, before=batch_id).where(F.col("seq").between(first, last))
        lines = lines.join(written.select("seq").distinct(), "seq", "left_anti")
        lines = lines.persist()
        blocks = W.line_blocks(lines, rows_per_block)
        tokens = W.tokenize(lines).persist()
        counts = state.load("counts", prev)
        branches = {
            "running": (W.running_word_count(tokens, blocks), F.col("word")),
            "prefixed": (W.prefixed_word_count(tokens, blocks, prefix), F.col("word")),
            "total": (W.bucket_running_total(tokens, blocks).withColumnRenamed("total", "n"), F.lit("")),
        }
        totals = []
        for name, (rows, key) in branches.items():
            before = counts.where(F.col("branch") == name).select(F.col("word").alias("_k"), F.col("n").alias("_before"))
            keyed = rows.withColumn("_k", key)
            out = keyed.join(before, "_k", "left").select(
                "seq", F.col("pos").cast("int").alias("pos"), "word", (F.col("n") + F.coalesce("_before", F.lit(0))).alias("n")
            )
            state.write(out, name, att)
            totals.append(keyed.groupBy(F.lit(name).alias("branch"), F.col("_k").alias("word")).agg(F.count(F.lit(1)).alias("n")))
        new_counts = counts
        for t in totals:
            new_counts = new_counts.unionByName(t)
        new_counts = new_counts.groupBy("branch", "word").agg(F.sum("n").alias("n"))
        state.save({"counts": new_counts}, att)
        tokens.unpersist()
        lines.unpersist()

    run_available(state, stream_table(spark, source_dir, "word_lines", max_files_per_trigger), process, checkpoint_dir)


def read_word_count_fanout_stream(spark: SparkSession, output_dir: str) -> DataFrame:
    """The three branches' rows with a ``branch`` column."""
    out = None
    for name in FANOUT_BRANCHES:
        df = VersionedState(spark, output_dir).read(name, FANOUT_OUT).select(
            F.lit(name).alias("branch"), "seq", "pos", "word", "n"
        )
        out = df if out is None else out.unionByName(df)
    return out
