"""Word count jobs over the socket text feed (``word_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import words as W
from eventide.operators.scan import DEFAULT_ROWS_PER_BLOCK
from eventide.plans import write_table
from eventide.session import checkpoint_root, scratch_dir
from eventide.sources.tables import read_table


def _tokens(spark: SparkSession, source_dir: str, rows_per_block: int):
    lines = read_table(spark, source_dir, "word_lines")
    return W.tokenize(lines), W.line_blocks(lines, rows_per_block)


def line_tokenize(spark: SparkSession, source_dir: str) -> DataFrame:
    """``seq, pos, token`` for every token of every distinct line."""
    tokens = W.tokenize(read_table(spark, source_dir, "word_lines"))
    return tokens.select("seq", F.col("pos").cast("int").alias("pos"), "token")


def running_word_count(spark: SparkSession, source_dir: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Running count of each word at every token."""
    tokens, blocks = _tokens(spark, source_dir, rows_per_block)
    return W.running_word_count(tokens, blocks).withColumn("pos", F.col("pos").cast("int"))


def prefixed_word_count(
    spark: SparkSession, source_dir: str, prefix: str = "xx_", rows_per_block: int = DEFAULT_ROWS_PER_BLOCK
) -> DataFrame:
    """Running count of each prefixed word at every token."""
    tokens, blocks = _tokens(spark, source_dir, rows_per_block)
    return W.prefixed_word_count(tokens, blocks, prefix).withColumn("pos", F.col("pos").cast("int"))


def bucket_running_total(spark: SparkSession, source_dir: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Token count shared by all words of the single bucket, at every token."""
    tokens, blocks = _tokens(spark, source_dir, rows_per_block)
    return W.bucket_running_total(tokens, blocks).withColumn("pos", F.col("pos").cast("int"))


def word_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total count of each word."""
    return W.word_totals(W.tokenize(read_table(spark, source_dir, "word_lines")))


def approx_word_heavy_hitters(
    spark: SparkSession, source_dir: str, support: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Words of at least ``support`` share, with counts within ``error * N``."""
    checkpoint_root(spark)
    return W.heavy_hitters(W.tokenize(read_table(spark, source_dir, "word_lines")), support, error)


def _fanout_branches(tokens: DataFrame, blocks, prefix: str) -> dict[str, DataFrame]:
    return {
        "running": W.running_word_count(tokens, blocks),
        "prefixed": W.prefixed_word_count(tokens, blocks, prefix),
        "total": W.bucket_running_total(tokens, blocks).withColumnRenamed("total", "n"),
    }


def word_count_fanout(
    spark: SparkSession, source_dir: str, prefix: str = "xx_", rows_per_block: int = DEFAULT_ROWS_PER_BLOCK
) -> DataFrame:
    """The three word count branches over one tokenized input, with a branch column."""
    tokens, blocks = _tokens(spark, source_dir, rows_per_block)
    out = None
    for name, df in _fanout_branches(tokens, blocks, prefix).items():
        df = df.select(F.lit(name).alias("branch"), "seq", F.col("pos").cast("int").alias("pos"), "word", "n")
        out = df if out is None else out.unionByName(df)
    return out


def run_word_count_fanout(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    prefix: str = "xx_",
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> dict[str, str]:
    """Read the text feed once and write the three branches to separate tables.

    The tokenized input is checkpointed under the shared checkpoint folder, so
    the three branches read one materialized copy instead of re-reading and
    re-deduplicating the feed.
    """
    checkpoint_root(spark)
    lines = read_table(spark, source_dir, "word_lines")
    blocks = W.line_blocks(lines, rows_per_block)
    tokens = W.tokenize(lines).checkpoint(eager=True)
    written = {}
    for name, df in _fanout_branches(tokens, blocks, prefix).items():
        written[name] = write_table(df, f"{output_dir}/{name}")
    return written


def top_words_by_period(spark: SparkSession, source_dir: str, k: int = 10, summary_dir: str | None = None) -> DataFrame:
    """The ``k`` most frequent words of every hour and day, from stored hourly summaries.

    The summaries are written to ``summary_dir``; later hours can be added there,
    and no line is read again for a day.
    """
    path = summary_dir or scratch_dir(spark, "word-summaries")
    lines = read_table(spark, source_dir, "word_lines")
    W.word_summaries(lines, W.tokenize(lines)).write.mode("append").parquet(path)
    return W.top_words(spark.read.parquet(path), k)
