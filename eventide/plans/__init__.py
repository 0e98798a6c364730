"""Whole jobs over the landing tables.

Each public function takes ``(spark, source_dir, **params)``, reads the tables
it needs from ``source_dir`` with their declared schemas and returns the
result as a DataFrame.  Batch queries return it unexecuted; the continuous
jobs in :mod:`eventide.plans.streams` first run to the end of the input and
return what they wrote.  ``run_*`` entry points take input and output
locations plus parameters and write the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventide.session import scratch_dir


def write_table(df: DataFrame, output_dir: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to ``output_dir`` and return the location.

    By default an existing location is an error: jobs never replace data
    they did not write in the same run.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(output_dir)
    return output_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and return it as read back.

    For rows that are costly to make and read several times.  Parquet takes a
    fraction of a checkpoint's space, and each reader takes only the columns it
    needs.
    """
    path = write_table(df, scratch_dir(df.sparkSession, purpose))
    return df.sparkSession.read.schema(df.schema).parquet(path)
