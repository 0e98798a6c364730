"""Arrival-delay quantiles for choosing a watermark delay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delay_quantiles(
    kept: DataFrame,
    qs: Sequence[float] = (0.5, 0.9, 0.99, 0.999),
    accuracy: int = 10_000,
    arrival: str = "received_at",
    event_ms: str = "ts_ms",
) -> DataFrame:
    """``q, delay_ms, max_delay_ms, n`` over arrival time minus event time.

    ``percentile_approx`` keeps a bounded sketch per task and merges them; with
    ``accuracy`` A each returned value is a data value whose rank is within
    N/A of q*N.  The maximum and count are exact.
    """
    delay = F.unix_millis(arrival) - F.col(event_ms)
    stats = kept.select(delay.alias("d")).agg(
        F.percentile_approx("d", list(qs), accuracy).alias("p"),
        F.max("d").alias("max_delay_ms"),
        F.count(F.lit(1)).alias("n"),
    )
    return stats.select(
        F.posexplode("p").alias("i", "delay_ms"), "max_delay_ms", "n"
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("delay_ms").cast("bigint"),
        "max_delay_ms",
        "n",
    )
