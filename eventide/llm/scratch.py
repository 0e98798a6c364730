"""Intermediate tables of one operator run, in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.session import scratch_dir


class Scratch:
    """Tables written below one fresh folder under ``spark.checkpoint.dir``.

    A written table cuts the lineage: if an executor is lost, later stages read
    the table again instead of repeating what made it.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._dir = scratch_dir(spark, purpose)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it as read back."""
        df.write.parquet(f"{self._dir}/{name}")
        return self._spark.read.schema(df.schema).parquet(f"{self._dir}/{name}")

    def drop(self, name: str) -> None:
        """Delete a table that this object wrote and nothing reads any more."""
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self._dir}/{name}")
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
