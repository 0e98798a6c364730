"""A table with one current row per vehicle, in hash buckets.

A merge writes a new folder with the buckets that its records fall in, each
whole; the files of all other buckets stay as they are.  Readers take each
bucket from the newest merge that has it.  A merge counts once Spark has marked
its folder as complete, so one that failed changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.vehicles import newest_records
from eventide.sources.fs import exists, list_names


def _buckets(spark: SparkSession, table_dir: str) -> tuple[dict[int, str], int]:
    """Where each bucket's rows are, and the number of the next merge."""
    merges = sorted(int(n.removeprefix("merge-")) for n in list_names(spark, table_dir) if n.startswith("merge-"))
    found = {}
    for merge in merges:
        folder = f"{table_dir}/merge-{merge}"
        if exists(spark, f"{folder}/_SUCCESS"):
            found |= {int(n.removeprefix("bucket=")): f"{folder}/{n}" for n in list_names(spark, folder) if n.startswith("bucket=")}
    return found, merges[-1] + 1 if merges else 0


def merge_current(spark: SparkSession, events: DataFrame, table_dir: str, buckets: int = 64) -> None:
    """Merge decoded tag records into the table of the newest record per vehicle.

    Records may come in any order and more than once.  ``buckets`` must stay the
    same for a table; more of them make small merges cheaper.  One merge runs at a time.
    """
    bucket = F.pmod(F.xxhash64("vehicle_id"), F.lit(buckets)).cast("int")
    held, number = _buckets(spark, table_dir)
    folder = f"{table_dir}/merge-{number}"
    fresh = newest_records(events).withColumn("bucket", bucket).checkpoint()
    touched = [r.bucket for r in fresh.select("bucket").distinct().collect()]
    before = [held[b] for b in touched if b in held]
    if before:
        stored = spark.read.schema(events.schema).parquet(*before).withColumn("bucket", bucket)
        fresh = newest_records(stored.unionByName(fresh))
    if touched:
        fresh.repartition("bucket").write.partitionBy("bucket").parquet(folder)
    elif not held:
        newest_records(events.limit(0)).withColumn("bucket", bucket).write.parquet(folder)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current row of every vehicle."""
    held, number = _buckets(spark, table_dir)
    return spark.read.parquet(*held.values()) if held else spark.read.parquet(f"{table_dir}/merge-{number - 1}").drop("bucket")
