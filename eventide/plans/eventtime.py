"""Event-time jobs: timed words, tick watermarks, windows and late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import eventtime as E
from eventide.operators.ingest import parse_tick_lines, parse_timed_words
from eventide.operators.quantiles import delay_quantiles
from eventide.operators.scan import DEFAULT_ROWS_PER_BLOCK, Blocks, plan_blocks
from eventide.plans import write_table
from eventide.sources.tables import read_table

# ---------------------------------------------------------------------------
# Timed words


def timed_word_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every timed word line with ``status`` (kept, filtered, rejected)."""
    return parse_timed_words(read_table(spark, source_dir, "timed_words")).select("seq", "status", "ts_ms", "word")


def run_timed_word_parse(spark: SparkSession, source_dir: str, output_dir: str) -> dict[str, str]:
    """Write kept lines to ``kept`` and filtered or rejected lines apart, to ``invalid``."""
    parsed = timed_word_parse(spark, source_dir)
    return {
        "kept": write_table(parsed.where(F.col("status") == "kept"), f"{output_dir}/kept"),
        "invalid": write_table(parsed.where(F.col("status") != "kept"), f"{output_dir}/invalid"),
    }


def _kept_words(spark: SparkSession, source_dir: str, rows_per_block: int) -> tuple[DataFrame, Blocks]:
    raw = read_table(spark, source_dir, "timed_words")
    blocks = plan_blocks(raw.select("seq"), F.col("seq"), rows_per_block)
    kept = parse_timed_words(raw).where(F.col("status") == "kept")
    return kept, blocks


def windowed_word_count(
    spark: SparkSession,
    source_dir: str,
    size_ms: int = 30_000,
    delay_ms: int = 5_000,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Per-word counts in 30 s event-time windows, late rows dropped (exact replay)."""
    kept, blocks = _kept_words(spark, source_dir, rows_per_block)
    return E.windowed_count(kept, blocks, size_ms, delay_ms).select("window_start_ms", "word", "first_ts_ms", "n")


def run_windowed_word_count(spark: SparkSession, source_dir: str, output_dir: str, **params) -> dict[str, str]:
    """Write the window counts, plus the filtered and rejected lines kept apart."""
    parsed = parse_timed_words(read_table(spark, source_dir, "timed_words"))
    return {
        "counts": write_table(windowed_word_count(spark, source_dir, **params), f"{output_dir}/counts"),
        "invalid": write_table(parsed.where(F.col("status") != "kept"), f"{output_dir}/invalid"),
    }


def watermark_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantiles of arrival delay over kept timed word lines."""
    kept = parse_timed_words(read_table(spark, source_dir, "timed_words")).where(F.col("status") == "kept")
    return delay_quantiles(kept)


# ---------------------------------------------------------------------------
# Tick lines


def tick_line_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every tick line parsed into ``ts_ms, payload, source_wm_ms`` or rejected."""
    return parse_tick_lines(read_table(spark, source_dir, "tick_lines")).select(
        "seq", "ts_ms", "payload", "source_wm_ms", "reject_reason"
    )


def _ticks(spark: SparkSession, source_dir: str, rows_per_block: int) -> tuple[DataFrame, Blocks]:
    raw = read_table(spark, source_dir, "tick_lines")
    blocks = plan_blocks(raw.select("seq"), F.col("seq"), rows_per_block)
    return parse_tick_lines(raw).where(F.col("reject_reason").isNull()), blocks


def tick_watermark_bounded(
    spark: SparkSession, source_dir: str, delay_ms: int = 10_000, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK
) -> DataFrame:
    ticks, blocks = _ticks(spark, source_dir, rows_per_block)
    return E.watermark_audit(ticks, E.bounded_candidate(delay_ms), blocks)


def tick_watermark_source(spark: SparkSession, source_dir: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    ticks, blocks = _ticks(spark, source_dir, rows_per_block)
    return E.watermark_audit(ticks, E.source_candidate(), blocks)


def run_tick_watermark_source(spark: SparkSession, source_dir: str, output_dir: str, **params) -> str:
    return write_table(tick_watermark_source(spark, source_dir, **params), output_dir)


def tick_watermark_last_seen(
    spark: SparkSession,
    source_dir: str,
    period_ms: int = 200,
    offset_ms: int = 1000,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    ticks, blocks = _ticks(spark, source_dir, rows_per_block)
    marked = E.last_seen_candidate(ticks, period_ms, offset_ms)
    return E.watermark_audit(marked, F.col("candidate"), blocks)


def tick_watermark_punctuated(
    spark: SparkSession, source_dir: str, marker: str = "hetu", rows_per_block: int = DEFAULT_ROWS_PER_BLOCK
) -> DataFrame:
    ticks, blocks = _ticks(spark, source_dir, rows_per_block)
    return E.watermark_audit(ticks, E.punctuated_candidate(marker), blocks)


def tick_watermark_ascending(spark: SparkSession, source_dir: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    ticks, blocks = _ticks(spark, source_dir, rows_per_block)
    return E.watermark_audit(ticks, E.ascending_candidate(), blocks)


def _classified(spark: SparkSession, source_dir: str, size_ms: int, lateness_ms: int, rows_per_block: int) -> DataFrame:
    ticks, blocks = _ticks(spark, source_dir, rows_per_block)
    return E.classify_ticks(ticks, blocks, size_ms, lateness_ms)


def tick_window_contents(
    spark: SparkSession, source_dir: str, size_ms: int = 2000, lateness_ms: int = 2000, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK
) -> DataFrame:
    return E.window_contents(_classified(spark, source_dir, size_ms, lateness_ms, rows_per_block))


def tick_allowed_lateness_panes(
    spark: SparkSession, source_dir: str, size_ms: int = 2000, lateness_ms: int = 2000, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK
) -> DataFrame:
    return E.allowed_lateness_panes(_classified(spark, source_dir, size_ms, lateness_ms, rows_per_block))


def tick_late_row_split(
    spark: SparkSession, source_dir: str, size_ms: int = 2000, lateness_ms: int = 2000, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK
) -> DataFrame:
    return E.late_row_split(_classified(spark, source_dir, size_ms, lateness_ms, rows_per_block))


def run_tick_late_row_split(spark: SparkSession, source_dir: str, output_dir: str, **params) -> dict[str, str]:
    """Write on-time and allowed rows to ``main`` and late rows to ``late``."""
    rows = tick_late_row_split(spark, source_dir, **params)
    return {
        "main": write_table(rows.where(F.col("status") != "late"), f"{output_dir}/main"),
        "late": write_table(rows.where(F.col("status") == "late"), f"{output_dir}/late"),
    }


def tick_late_data_windows(
    spark: SparkSession, source_dir: str, size_ms: int = 2000, lateness_ms: int = 2000, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK
) -> DataFrame:
    return E.late_data_rows(_classified(spark, source_dir, size_ms, lateness_ms, rows_per_block))


def run_tick_late_data_windows(spark: SparkSession, source_dir: str, output_dir: str, **params) -> dict[str, str]:
    """Write pane rows to ``main`` and late rows to the ``late`` side output."""
    rows = tick_late_data_windows(spark, source_dir, **params)
    return {
        "main": write_table(rows.where(F.col("kind") == "on_time"), f"{output_dir}/main"),
        "late": write_table(rows.where(F.col("kind") == "late"), f"{output_dir}/late"),
    }


POLICIES = ["bounded", "source", "last_seen", "punctuated", "ascending"]
STATUSES = ["on_time", "allowed", "late"]


def lateness_policy_audit(
    spark: SparkSession,
    source_dir: str,
    size_ms: int = 2000,
    lateness_ms: int = 2000,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """How many rows each watermark policy keeps on time, accepts late or loses.

    All five running watermarks come from one prefix scan; the fifteen counts
    (zero included) come from one aggregate.
    """
    ticks, blocks = _ticks(spark, source_dir, rows_per_block)
    marked = E.last_seen_candidate(ticks)
    cands = {
        "bounded": E.bounded_candidate(),
        "source": E.source_candidate(),
        "last_seen": F.col("candidate"),
        "punctuated": E.punctuated_candidate(),
        "ascending": E.ascending_candidate(),
    }
    wm = E.with_watermarks(marked, cands, blocks, after=False)
    end = E.window_start(F.col("ts_ms"), size_ms) + F.lit(size_ms)
    sums = [
        F.coalesce(F.sum(F.when(E.window_status(F.col(f"{p}_before"), end, lateness_ms) == s, 1).otherwise(0)), F.lit(0))
        .cast("bigint")
        .alias(f"{p}__{s}")
        for p in POLICIES
        for s in STATUSES
    ]
    # One row of 15 counts (a global aggregate, partial on the map side), then unpivoted.
    totals = wm.agg(*sums)
    pairs = ", ".join(f"'{p}', '{s}', `{p}__{s}`" for p in POLICIES for s in STATUSES)
    return totals.selectExpr(f"stack({len(POLICIES) * len(STATUSES)}, {pairs}) as (policy, status, n)")


def tick_pane_ranges(spark: SparkSession, source_dir: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """The first and last pane holding each tick row: all panes in one row per tick."""
    ticks, blocks = _ticks(spark, source_dir, rows_per_block)
    return E.pane_ranges(E.classify_ticks(ticks, blocks)).select(
        "seq", "payload", "window_start_ms", "status", "first_pane", "last_pane"
    )
