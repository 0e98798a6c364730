"""Session settings and the shared scratch location.

Jobs that write intermediate tables or streaming checkpoints put them under the
cluster's shared checkpoint folder, ``spark.checkpoint.dir``.  It is read from
the session and never replaced by a machine-local folder.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # A body with a repeated key is still one JSON object; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators expect (AQE on, UTC session)."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (a metadata call, no data read)."""
    from eventide.sources.fs import total_bytes

    return total_bytes(spark, path)


def size_shuffles(spark: SparkSession, data_bytes: int, partition_bytes: int = 256 * 1024 * 1024) -> int:
    """Set the shuffle partition count so each partition holds about ``partition_bytes``.

    Never fewer partitions than cores.  Adaptive execution still coalesces
    small partitions and splits skewed ones at run time; this sets the upper
    bound it starts from, so a large input is not squeezed into a default of
    a few hundred partitions that would spill.
    """
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(data_bytes / partition_bytes))
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(partition_bytes // 2))
    return parts


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints "
            "and intermediate tables, or pass explicit output locations"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/eventide/{purpose}-{uuid.uuid4().hex}"
