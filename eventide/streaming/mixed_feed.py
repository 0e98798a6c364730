"""The mixed-feed code lookup as a continuous job, on Spark's own state store.

Dictionary polls and Kafka messages are two streams, and either may be read far
ahead of the other.  Rows therefore wait in state until the watermark, which
follows the slower stream, has passed their time; then they take effect in order.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventide.functions.text import split_keep_leading
from eventide.operators.lookup import NO_MATCH
from eventide.sources.fs import exists
from eventide.sources.tables import stream_table
from eventide.streaming.sinks import ROCKSDB_PROVIDER
from eventide.streaming.state import start_with_state_partitions

# The processors run in Python workers, which need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_END = dt.datetime(9000, 1, 1)
_LINE = "snapshot_no long, line_no long, at_us long, line string"
_ITEM = "at_us long, origin int, o1 long, o2 long, item string, upsert_name string"
RESULT_SCHEMA = "seq long, kind string, result string"


class _Waiting(StatefulProcessor):
    """Keeps the rows of a key until the watermark has passed their ``at_us``."""

    columns: str
    order: list[str]
    #: Whether rows leave at their own time; else those of a batch wait for its last one, which takes fewer timers.
    each_time = False

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._rows = handle.getListState("waiting", self.columns)
        self._names = [c.split()[0] for c in self.columns.split(", ")]

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        times = set()
        for chunk in rows:
            chunk = chunk[chunk["at_us"].notna()]
            if len(chunk):
                times.update(-(-chunk["at_us"].astype("int64") // 1000))
                self._rows.appendList([tuple(None if pd.isna(v) else v for v in r) for r in chunk[self._names].astype(object).itertuples(index=False)])
        for time in sorted(times) if self.each_time else sorted(times)[-1:]:
            self._handle.registerTimer(int(time))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentWatermarkInMs() * 1000
        rows = pd.DataFrame(list(self._rows.get()), columns=self._names).astype(object)
        due = rows[rows["at_us"] <= now]
        if len(due):
            self._rows.clear()
            if len(due) < len(rows):
                self._rows.put([tuple(r) for r in rows[rows["at_us"] > now].itertuples(index=False)])
            yield from self.pass_on(due.sort_values(self.order, kind="stable"))

    def close(self) -> None:
        pass


class ChangedPolls(_Waiting):
    """Passes on the lines of each poll whose content differs from the poll before."""

    columns = _LINE
    each_time = True  # a later operator takes no row older than the watermark
    order = ["snapshot_no", "line_no"]

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self._last = handle.getValueState("last", "lines array<string>")

    def pass_on(self, rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        last = list(self._last.get()[0]) if self._last.exists() else None
        for _, poll in rows.groupby("snapshot_no", sort=True):
            lines = poll["line"].tolist()
            if lines != last:
                yield pd.DataFrame({"at": pd.to_datetime(poll["at_us"].astype("int64"), unit="us"), "o1": poll["snapshot_no"].astype("int64"), "o2": poll["line_no"].astype("int64"), "item": poll["line"]})
                last = lines
        self._last.update((last,))


class NamesInOrder(_Waiting):
    """Gives each probe of one text the latest name that came before it."""

    columns = _ITEM
    order = ["at_us", "origin", "o1", "o2"]

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self._name = handle.getValueState("name", "name string")

    def pass_on(self, rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        name = self._name.get()[0] if self._name.exists() else None
        out = []
        for row in rows.itertuples(index=False):
            upsert = row.upsert_name is not None
            if row.origin == 1:
                out.append((int(row.o1), "upsert" if upsert else "probe", row.item if upsert else NO_MATCH if name is None else name))
            name = row.upsert_name if upsert else name
        if name is not None:
            self._name.update((name,))
        if out:
            yield pd.DataFrame(out, columns=["seq", "kind", "result"])


def _items(rows: DataFrame) -> DataFrame:
    """Rows of ``at, origin, o1, o2, item`` with the key ``k`` and, for upserts, the name."""
    rows = rows.withColumn("tokens", split_keep_leading(F.col("item"), " "))
    upsert = F.coalesce(F.size("tokens") > 1, F.lit(False))
    return rows.select(
        F.coalesce(F.when(upsert, F.get("tokens", F.lit(0))).otherwise(F.col("item")), F.lit("")).alias("k"),
        "at", F.unix_micros("at").alias("at_us"), "origin", "o1", "o2", "item",
        F.when(upsert, F.get("tokens", F.lit(1))).alias("upsert_name"),
    )


def run_code_lookup_mixed_feed_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    disorder: str = "10 minutes",
    finish: bool = False,
    state_partitions: int | None = None,
) -> None:
    """Look up ``code-mixed`` messages in a dictionary fed by polls and by the messages themselves.

    The result of a message is written, once, when both inputs have been read up
    to its time plus ``disorder``, by which rows of one input may come out of
    order; later ones are dropped.  A stop keeps what waits, the names and the
    last poll's content.  ``finish`` says that both inputs have ended: everything
    that waits is written, and the job takes no rows after that.
    """
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    ends = f"{checkpoint_dir}-ends"
    if not exists(spark, ends):
        spark.createDataFrame([], "at timestamp").write.parquet(ends)

    def timed(rows: DataFrame) -> DataFrame:
        """``rows`` with a watermark that also moves when the end is declared."""
        end = spark.readStream.schema("at timestamp").parquet(ends)
        # The filter names the time, as it would otherwise run before the watermark sees the end.
        return rows.unionByName(end, allowMissingColumns=True).withWatermark("at", disorder).where(F.col("at") < F.lit(_END))

    polls = timed(stream_table(spark, source_dir, "dict_snapshots", max_files_per_trigger).withColumnRenamed("loaded_at", "at"))
    lines = polls.select(F.lit(0).alias("dictionary"), "at", F.unix_micros("at").alias("at_us"), F.col("snapshot_no").cast("long"), F.col("line_no").cast("long"), "line")
    changed = lines.groupBy("dictionary").transformWithStateInPandas(
        ChangedPolls(), outputStructType="at timestamp, o1 long, o2 long, item string", outputMode="Append", timeMode="EventTime", eventTimeColumnName="at"
    )
    messages = timed(stream_table(spark, source_dir, "code_feed", max_files_per_trigger).where("topic = 'code-mixed'").withColumnRenamed("arrival_ts", "at"))
    feed = changed.select("at", F.lit(0).alias("origin"), "o1", "o2", "item").unionAll(
        messages.select("at", F.lit(1), "seq", F.lit(0).cast("long"), "value")
    )
    results = _items(feed).groupBy("k").transformWithStateInPandas(NamesInOrder(), outputStructType=RESULT_SCHEMA, outputMode="Append", timeMode="EventTime")

    def run() -> None:
        writer = results.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
        start_with_state_partitions(spark, writer, state_partitions, output_dir).awaitTermination()

    run()
    if finish:
        spark.createDataFrame([(_END,)], "at timestamp").write.mode("append").parquet(ends)
        run()
