"""Event time, watermarks and late data, replayed exactly in batch.

A *policy* gives some rows a candidate watermark.  In arrival order (``seq``),
across all keys, the watermark after a row is the largest candidate so far
(``wm_after``); ``wm_before`` excludes the row itself.  Both are null until the
first candidate, so the watermark never falls.  The running maximum is a
blocked prefix scan, so it is computed by many tasks, not one.

For a tumbling window ``[start, end)`` a row is ``on_time`` while ``wm_before``
is null or below ``end - 1``, ``allowed`` while it is below
``end - 1 + lateness``, and ``late`` after that.  Lateness is judged by the
row's window, so a row behind the watermark still counts while its window is
open.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import window_start
from eventide.operators.scan import Blocks, Scan, prefix_scan

# ---------------------------------------------------------------------------
# Watermark policies: candidate expressions over a parsed tick row.


def bounded_candidate(delay_ms: int = 10_000) -> Column:
    """Largest event time seen minus a fixed delay."""
    return F.col("ts_ms") - F.lit(delay_ms)


def source_candidate() -> Column:
    """The watermark the source carried in the record, used as is."""
    return F.col("source_wm_ms")


def punctuated_candidate(marker: str = "hetu", offset_ms: int = 1000) -> Column:
    """Advance only on marker rows (exact, case-sensitive payload match)."""
    return F.when(F.col("payload") == F.lit(marker), F.col("ts_ms") - F.lit(offset_ms))


def ascending_candidate() -> Column:
    """Ascending timestamps: largest event time minus one millisecond."""
    return F.col("ts_ms") - F.lit(1)


def last_seen_candidate(rows: DataFrame, period_ms: int = 200, offset_ms: int = 1000) -> DataFrame:
    """Periodic watermark from the most recent (not largest) event time.

    Arrival periods are epoch-aligned ``period_ms`` slices of ``received_at``;
    only the last row (largest ``seq``) of each period is sampled.  Adds column
    ``candidate``.  The sample of each period is found by a grouped max and
    joined back on ``seq``, a unique key, so a busy period does not skew it.
    """
    period = F.floor(F.unix_millis("received_at") / F.lit(period_ms))
    samples = rows.groupBy(period.alias("_period")).agg(F.max("seq").alias("_sample_seq"))
    marked = rows.join(samples.select(F.col("_sample_seq").alias("seq"), F.lit(True).alias("_sampled")), "seq", "left")
    return marked.withColumn(
        "candidate", F.when(F.col("_sampled"), F.col("ts_ms") - F.lit(offset_ms))
    ).drop("_sampled")


def with_watermarks(rows: DataFrame, candidates: Mapping[str, Column], blocks: Blocks, after: bool = True) -> DataFrame:
    """Add ``<name>_before`` (and ``<name>_after`` unless ``after`` is false) per candidate."""
    scans = []
    for name, cand in candidates.items():
        if after:
            scans.append(Scan(f"{name}_after", "max", cand, inclusive=True))
        scans.append(Scan(f"{name}_before", "max", cand, inclusive=False))
    return prefix_scan(rows, scans, order=["seq"], blocks=blocks, block_order=F.col("seq"))


def watermark_audit(rows: DataFrame, candidate: Column, blocks: Blocks) -> DataFrame:
    """``seq, ts_ms, payload, wm_before, wm_after, behind`` for one policy."""
    out = with_watermarks(rows, {"wm": candidate}, blocks)
    return out.select(
        "seq",
        "ts_ms",
        "payload",
        F.col("wm_before"),
        F.col("wm_after"),
        F.coalesce(F.col("ts_ms") <= F.col("wm_before"), F.lit(False)).alias("behind"),
    )


# ---------------------------------------------------------------------------
# Window status under a watermark


def window_status(wm_before: Column, end_ms: Column, lateness_ms: int) -> Column:
    """``on_time``, ``allowed`` or ``late`` for a row of window ending at ``end_ms``."""
    return (
        F.when(wm_before.isNull() | (wm_before < end_ms - 1), F.lit("on_time"))
        .when(wm_before < end_ms - 1 + F.lit(lateness_ms), F.lit("allowed"))
        .otherwise(F.lit("late"))
    )


def classify_ticks(ticks: DataFrame, blocks: Blocks, size_ms: int = 2000, lateness_ms: int = 2000) -> DataFrame:
    """Accepted tick rows with the source watermark and their window status.

    Output: ``seq, line, ts_ms, payload, wm_before, window_start_ms,
    window_end_ms, status``.
    """
    rows = ticks.select("seq", "line", "ts_ms", "payload", "source_wm_ms")
    rows = prefix_scan(
        rows, [Scan("wm_before", "max", F.col("source_wm_ms"), inclusive=False)], ["seq"], blocks, F.col("seq")
    )
    start = window_start(F.col("ts_ms"), size_ms)
    rows = rows.withColumn("window_start_ms", start).withColumn("window_end_ms", start + F.lit(size_ms))
    return rows.withColumn("status", window_status(F.col("wm_before"), F.col("window_end_ms"), lateness_ms))


def window_contents(classified: DataFrame) -> DataFrame:
    """Rows reaching their window (on time or within lateness), tagged ``on time:``."""
    return classified.where(F.col("status") != "late").select(
        "seq",
        "payload",
        "window_start_ms",
        "window_end_ms",
        "status",
        F.concat(F.lit("on time:"), F.col("line")).alias("text"),
    )


def late_row_split(classified: DataFrame) -> DataFrame:
    """Every row with its output text: ``on time:`` for the main output, ``late:`` for the side output."""
    text = F.when(F.col("status") == "late", F.concat(F.lit("late:"), F.col("line"))).otherwise(
        F.concat(F.lit("on time:"), F.col("line"))
    )
    return classified.select("seq", "payload", "window_start_ms", "status", text.alias("text"))


def pane_ranges(classified: DataFrame) -> DataFrame:
    """Add ``first_pane`` and ``last_pane``: the panes of its window that hold each row.

    Within a (payload, window) the non-late rows form the panes: first, when
    there are on-time rows, a pane of them; then one pane per allowed row
    holding the rows up to it.  On-time rows always precede allowed ones, so a
    member's panes are a range: an on-time row is in panes ``1 .. last``; the
    ``k``-th allowed row is in panes ``off + k .. last``, where ``off`` is 1
    when the window has on-time rows and ``last = off + allowed rows``.  Late
    rows are in no pane and get nulls.  ``off`` is returned too.
    """
    w = Window.partitionBy("payload", "window_start_ms")
    w_run = w.orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_on = F.when(F.col("status") == "on_time", 1).otherwise(0)
    is_allowed = F.when(F.col("status") == "allowed", 1).otherwise(0)
    m = (
        classified.withColumn("_n_on", F.sum(is_on).over(w))
        .withColumn("_n_allowed", F.sum(is_allowed).over(w))
        .withColumn("_k", F.sum(is_allowed).over(w_run))
    )
    off = F.when(F.col("_n_on") > 0, 1).otherwise(0)
    first = F.when(F.col("status") == "on_time", F.lit(1)).when(F.col("status") == "allowed", off + F.col("_k"))
    last = F.when(F.col("status") != "late", off + F.col("_n_allowed"))
    return m.select(
        *classified.columns, first.cast("int").alias("first_pane"), last.cast("int").alias("last_pane"), off.alias("off")
    )


def pane_members(classified: DataFrame) -> DataFrame:
    """One row per (pane, member): every firing of every window, as rows.

    ``explode(sequence(...))`` lists each row's pane range, so no window's rows
    are gathered into one array.

    Output: ``payload, window_start_ms, pane_no, seq, line, status, off``.
    """
    return pane_ranges(classified.where(F.col("status") != "late")).select(
        "payload",
        "window_start_ms",
        F.explode(F.sequence("first_pane", "last_pane")).alias("pane_no"),
        "seq",
        "line",
        "status",
        "off",
    )


def allowed_lateness_panes(classified: DataFrame) -> DataFrame:
    """``payload, window_start_ms, pane_no, seqs, n``: every firing of every window.

    The first pane holds the on-time rows; each allowed row re-fires the
    window with all its rows so far.  The seq list of each pane is the
    output itself, gathered per pane.
    """
    rows = pane_members(classified)
    return rows.groupBy("payload", "window_start_ms", "pane_no").agg(
        F.array_sort(F.collect_list("seq")).alias("seqs"), F.count(F.lit(1)).alias("n")
    )


def late_data_rows(classified: DataFrame) -> DataFrame:
    """Main output (one row per pane member) plus the late side output.

    Columns ``kind, seq, pane_no, payload, window_start_ms, text``.
    """
    main = pane_members(classified).select(
        F.lit("on_time").alias("kind"),
        "seq",
        "pane_no",
        "payload",
        "window_start_ms",
        F.concat(F.lit("on time:"), F.col("line")).alias("text"),
    )
    late = classified.where(F.col("status") == "late").select(
        F.lit("late").alias("kind"),
        "seq",
        F.lit(None).cast("int").alias("pane_no"),
        "payload",
        "window_start_ms",
        F.concat(F.lit("late:"), F.col("line")).alias("text"),
    )
    return main.unionByName(late)


# ---------------------------------------------------------------------------
# Windowed word count, exact replay of a bounded-disorder watermark


def windowed_count(
    kept: DataFrame,
    blocks: Blocks,
    size_ms: int = 30_000,
    delay_ms: int = 5_000,
) -> DataFrame:
    """Count each word per tumbling event-time window, dropping late rows.

    In ``seq`` order the watermark after a row is ``max(0, largest ts_ms so
    far) - delay_ms``; a row is late, and not counted, when the watermark
    before it is at least its window end - 1.  Late rows still advance the
    watermark.  ``first_ts_ms`` is the time of the earliest-arriving counted
    row.  Output ``window_start_ms, word, first_ts_ms, n``.
    """
    rows = prefix_scan(
        kept.select("seq", "ts_ms", "word"),
        [Scan("max_before", "max", F.col("ts_ms"), inclusive=False)],
        ["seq"],
        blocks,
        F.col("seq"),
    )
    wm_before = F.greatest(F.col("max_before"), F.lit(0)) - F.lit(delay_ms)
    start = window_start(F.col("ts_ms"), size_ms)
    rows = rows.withColumn("window_start_ms", start)
    late = F.col("max_before").isNotNull() & (wm_before >= start + F.lit(size_ms) - 1)
    return (
        rows.where(~late)
        .groupBy("window_start_ms", "word")
        .agg(F.min_by("ts_ms", "seq").alias("first_ts_ms"), F.count(F.lit(1)).alias("n"))
    )
