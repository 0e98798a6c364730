"""Read landing tables, in batch or as a file stream, with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.schemas import TABLES
from eventide.session import scratch_dir
from eventide.sources.fs import is_dir


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (a file or a folder of parts)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of a landing table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def stream_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a landing table.

    ``base_dir`` holds either ``<name>.parquet`` as one file (read as one
    micro-batch) or a folder ``<name>.parquet/`` of part files landed in
    arrival order; ``max_files_per_trigger`` then bounds each micro-batch.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files (one line per row) with their arrival order.

    Text files carry no line numbers, so each file is read whole and split on
    newlines: ``file_path, file_time, line_no`` (1-based) and ``line``.  Order
    lines by ``(file_time, file_path, line_no)`` to obtain arrival order.  Each
    file is one task, so land socket text in files of bounded size.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("value"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_time"),
    )
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    return files.select(
        "file_path", "file_time", F.posexplode(F.split(body, "\n", -1)).alias("line_no", "line")
    ).select("file_path", "file_time", (F.col("line_no") + 1).alias("line_no"), "line")


def land_text_folder(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Land a folder of text files of any size as one table of numbered lines, and read it back.

    ``line_seq`` numbers all lines by file name and place, ``line_no`` those of
    each file, both from 1.  Only a newline ends a line; one at a file's end
    starts no further line.  Large files are read in splits by many tasks: lines
    are numbered within their split, and the counts of the splits before it,
    a row for each split, are added.
    """
    staged = scratch_dir(spark, "text-lines")
    # Written once, so that numbers and counts come from the same division into splits.
    spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
    ).write.parquet(staged)
    lines = spark.read.schema("file string, split long, at long, line string").parquet(staged)
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    splits = lines.groupBy("file", "split").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "file",
        "split",
        (before(Window.partitionBy("file").orderBy("split")) + 1 - F.col("first")).alias("in_file"),
        (before(Window.orderBy("file", "split")) + 1 - F.col("first")).alias("in_all"),
    )
    lines.join(splits, ["file", "split"]).select(
        (F.col("at") + F.col("in_all")).alias("line_seq"), "file", (F.col("at") + F.col("in_file")).alias("line_no"), "line"
    ).write.mode("errorifexists").parquet(output_dir)
    return spark.read.schema("line_seq long, file string, line_no long, line string").parquet(output_dir)
