"""Hourly text archive: every line, UTF-8 and newline-terminated, in hourly folders.

Folders are named by the hour of a clock column, ``yyyyMMddHH``.  Appending adds
new files and never rewrites an earlier hour.  Files appear when a write, or a
micro-batch, has succeeded as a whole; a failed attempt leaves no line behind.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceStreamArrowWriter, WriterCommitMessage

from eventide.functions.time import utc_hour_label
from eventide.sources.fs import list_names
from eventide.sources.publish import Drafts, discard, publish

# The writers run in Python workers, which need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Written(WriterCommitMessage):
    """The drafts that one task wrote."""

    moves: list[tuple[str, str]]


class _HourlyFiles:
    """Writes ``hour, line`` rows, one file per task and hour."""

    def __init__(self, folder: str, publication: str):
        self._folder, self._publication = folder, publication

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        drafts, files = Drafts(self._folder), {}
        for batch in iterator:
            hours, lines = batch.column("hour"), batch.column("line")
            for hour in pc.unique(hours).to_pylist():
                if hour not in files:
                    files[hour] = drafts.create(f"{hour}/{uuid.uuid4().hex}.txt")
                files[hour].write("".join(f"{line}\n" for line in lines.filter(pc.equal(hours, hour)).to_pylist()).encode())
        for file in files.values():
            file.close()
        return Written(drafts.moves)

    def _moves(self, messages: list[Written | None]) -> list[tuple[str, str]]:
        return [move for m in messages if m for move in m.moves]


class BatchWriter(_HourlyFiles, DataSourceArrowWriter):
    def commit(self, messages: list[Written | None]) -> None:
        publish(self._folder, self._moves(messages), self._publication)

    def abort(self, messages: list[Written | None]) -> None:
        discard(self._folder, self._moves(messages))


class StreamWriter(_HourlyFiles, DataSourceStreamArrowWriter):
    def commit(self, messages: list[Written | None], batchId: int) -> None:
        publish(self._folder, self._moves(messages), f"{self._publication}-{batchId}")

    def abort(self, messages: list[Written | None], batchId: int) -> None:
        discard(self._folder, self._moves(messages))


class HourlyText(DataSource):
    """Format ``hourly_text`` for rows of ``hour, line``.

    Options: ``path``, and for a stream ``publication``, a name that stays the
    same when the stream starts again, so that no micro-batch is published twice.
    """

    @classmethod
    def name(cls) -> str:
        return "hourly_text"

    def writer(self, schema, overwrite: bool) -> BatchWriter:
        if overwrite:
            raise ValueError("an archive is only added to, never replaced")
        return BatchWriter(self.options["path"], uuid.uuid4().hex)

    def streamWriter(self, schema, overwrite: bool) -> StreamWriter:
        return StreamWriter(self.options["path"], self.options["publication"])


def archive_rows(lines: DataFrame, clock: Column | None = None) -> DataFrame:
    """``hour, line`` for each distinct line (rows with the same ``seq`` are one line).

    Lines are range-partitioned on ``seq``, which also clusters copies for the
    ``distinct``, so the archive costs one shuffle; as the clock rises with
    ``seq``, each task then holds one or two hours and writes one file per
    hour it holds, while a busy hour spreads over many tasks.
    """
    clock = F.col("received_at") if clock is None else clock
    rows = lines.select("seq", clock.alias("_clock"), "line").repartitionByRange("seq").distinct()
    return rows.select(utc_hour_label(F.col("_clock")).alias("hour"), F.col("line"))


def append_hourly(rows: DataFrame, base_dir: str) -> str:
    """Append ``hour, line`` rows to the archive as text files under ``<yyyyMMddHH>``."""
    rows.sparkSession.dataSource.register(HourlyText)
    rows.where(F.col("line").isNotNull()).select("line", "hour").write.format("hourly_text").mode("append").save(base_dir)
    return base_dir


def read_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """The archive read back as ``hour, line``; lines split on newline only."""
    hours = [n for n in list_names(spark, base_dir) if n.isdigit()]
    if not hours:
        return spark.createDataFrame([], "hour string, line string")
    lines = spark.read.option("lineSep", "\n").text([f"{base_dir}/{h}" for h in hours])
    return lines.select(F.element_at(F.split("_metadata.file_path", "/"), -2).alias("hour"), F.col("value").alias("line"))
