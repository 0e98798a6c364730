"""Files appear once, whole, and not after a failed attempt."""

import os

import pytest
from pyspark.sql import functions as F

from eventide.sources.archive import append_hourly, read_archive
from eventide.sources.publish import Drafts, publish


def drafted(folder, name, text):
    drafts = Drafts(folder)
    with drafts.create(name) as out:
        out.write(text)
    return drafts.moves


def visible(folder):
    return sorted(os.path.relpath(os.path.join(d, f), folder) for d, _, files in os.walk(folder) for f in files if "_drafts" not in d)


def test_a_publication_happens_once(scratch):
    first, second = drafted(scratch, "a/x", b"1"), drafted(scratch, "a/y", b"2")
    assert visible(scratch) == []
    publish(scratch, first, "batch-0")
    publish(scratch, second, "batch-0")  # the same batch, written again after a restart
    assert visible(scratch) == ["a/x"]
    publish(scratch, second, "batch-1")
    assert visible(scratch) == ["a/x", "a/y"]


def test_an_interrupted_publication_is_completed(scratch, monkeypatch):
    moves = drafted(scratch, "x", b"1") + drafted(scratch, "y", b"2")
    with monkeypatch.context() as m:
        m.setattr("eventide.sources.publish.json.loads", lambda _: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            publish(scratch, moves, "b")
    publish(scratch, drafted(scratch, "z", b"3"), "b")
    assert visible(scratch) == ["x", "y"]


def test_a_failed_write_leaves_no_line(spark, scratch):
    rows = spark.range(100).select(F.lit("2026030200").alias("hour"), F.col("id").cast("string").alias("line"))
    with pytest.raises(Exception, match="made up"):
        append_hourly(rows.withColumn("line", F.when(F.col("line") == "99", F.raise_error(F.lit("made up"))).otherwise(F.col("line"))), scratch)
    assert visible(scratch) == [] and read_archive(spark, scratch).collect() == []
    append_hourly(rows, scratch)
    assert os.listdir(f"{scratch}/2026030200") and read_archive(spark, scratch).count() == 100
