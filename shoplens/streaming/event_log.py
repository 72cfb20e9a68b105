"""Event logs read as streams, with bounded lateness and exact order per key.

Two Spark queries follow each other. The first judges lateness: an event more than the allowed time behind the largest time
before it, in the order of arrival, is set aside. This follows rows and not micro-batches, which Spark's own watermark cannot
do. The second holds events in Spark's keyed state until the watermark has passed them, and then applies them in order.
Offsets, state, timers and output are kept by Spark's checkpoints. If the first query repeats a batch after a failure, its
events arrive twice under their ids and count once.
"""

from __future__ import annotations

import datetime as dt
import pickle
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

CHUNK_ROWS = 1 << 20  # rows per chunk of a file when taking the running maximum in two levels
LAST_BATCH = 1 << 40  # where the end of the input is marked
END = dt.datetime(2200, 1, 1)


@dataclass
class EventLog:
    """A log of events: where its Parquet files lie, and how its rows are told apart and ordered."""

    source: str
    schema: StructType
    time_col: str
    id_col: str
    lateness: dt.timedelta
    files_per_batch: int = 1
    file_glob: str | None = None  # only files of the folder whose name matches


@dataclass
class KeyedRule:
    """What happens to each key's events in order.

    prepare: joins to the events what the rule needs to know; apply: takes one key's next events and what it remembers (None at
    first), and returns rows of ``schema`` and what to remember.
    """

    keys: list[str]
    schema: StructType
    prepare: Callable[[DataFrame], DataFrame]
    apply: Callable[[pd.DataFrame, object], tuple[pd.DataFrame, object]]


def mark_late(batch: DataFrame, time_col: str, seen_before: dt.datetime | None, lateness: dt.timedelta) -> DataFrame:
    """Add ``_late``: the row's time is more than ``lateness`` behind the largest time before it.

    The running maximum is taken in two levels so no task holds a whole file: within chunks of
    CHUNK_ROWS rows, then across chunk maxima (one row per chunk, a bounded table).
    """
    b = batch.withColumn("_chunk", F.floor(F.col("_pos") / F.lit(CHUNK_ROWS)))
    w = Window.partitionBy("_file", "_chunk").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_in_chunk", F.max(time_col).over(w))
    chunks = b.groupBy("_file", "_chunk").agg(F.max(time_col).alias("_cmax"))
    wc = Window.orderBy("_file", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_before_chunk", F.max("_cmax").over(wc)).drop("_cmax")
    b = b.join(F.broadcast(chunks), ["_file", "_chunk"])
    seen = F.greatest(F.col("_in_chunk"), F.col("_before_chunk"), F.lit(seen_before).cast("timestamp_ntz"))
    limit = seen - F.expr(f"INTERVAL {int(lateness.total_seconds())} SECONDS")
    return b.withColumn("_late", F.coalesce(F.col(time_col) < limit, F.lit(False))).drop(
        "_chunk", "_in_chunk", "_before_chunk")


def in_time_order(apply: Callable, id_col: str) -> Callable:
    """One key's step in the keyed state: hold new events, and apply those that the watermark has passed."""
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        waiting, memory = pickle.loads(state.get[0]) if state.exists else (None, None)
        new = list(batches)
        if new:
            waiting = pd.concat([waiting, *new] if waiting is not None else new, ignore_index=True).drop_duplicates(id_col)
        passed = waiting["event_ms"] < state.getCurrentWatermarkMs()
        ready, waiting = waiting[passed].sort_values(["event_ms", id_col]).reset_index(drop=True), waiting[~passed]
        out = None
        if len(ready):
            out, memory = apply(ready, memory)
        state.update((pickle.dumps((waiting, memory)),))
        if len(waiting):
            state.setTimeoutTimestamp(int(waiting["event_ms"].min()) + 1)
        if out is not None:
            yield out
    return step


class LogStream:
    """Runs an event log through a rule, below ``root`` (a shared folder)."""

    def __init__(self, spark: SparkSession, log: EventLog, root: str):
        self.spark, self.log, self.root = spark, log, root.rstrip("/")
        self.arrived = f"{self.root}/arrived"

    def _judge(self, batch: DataFrame, batch_id: int) -> None:
        log = self.log
        seen = None
        if batch_id:
            before = self.arrivals().where((F.col("batch") < batch_id) & ~F.col("late"))
            seen = before.agg(F.max(log.time_col)).first()[0]
        marked = mark_late(batch, log.time_col, seen, log.lateness).withColumnRenamed("_late", "late")
        (marked.select(*log.schema.fieldNames(), "late").write.partitionBy("late")
         .parquet(f"{self.arrived}/batch={batch_id}/attempt={uuid.uuid4().hex}"))

    def _layout(self) -> StructType:
        return StructType([*self.log.schema.fields]).add("batch", "long").add("attempt", "string").add("late", "boolean")

    def arrivals(self) -> DataFrame:
        """Every event judged so far, with ``late``."""
        return self.spark.read.schema(self._layout()).parquet(self.arrived)

    def set_aside(self) -> DataFrame:
        """The events that came too late, once each."""
        return self.arrivals().where("late").select(*self.log.schema.fieldNames()).distinct()

    def judge_available(self) -> None:
        """Judge everything that the source holds now."""
        reader = self.spark.readStream.schema(self.log.schema).option("maxFilesPerTrigger", self.log.files_per_batch)
        if self.log.file_glob:
            reader = reader.option("pathGlobFilter", self.log.file_glob)
        rows = reader.parquet(self.log.source).select("*", F.col("_metadata.file_path").alias("_file"),
                                                      F.col("_metadata.row_index").alias("_pos"))
        self._run(rows.writeStream.foreachBatch(self._judge), "judged")

    def _run(self, writer, name: str) -> None:
        writer.option("checkpointLocation", f"{self.root}/checkpoints/{name}").trigger(availableNow=True).start().awaitTermination()

    def on_time(self) -> DataFrame:
        """The judged events that take part, as a stream with Spark's watermark on ``event_time``.

        The watermark stays a moment behind the allowed lateness, so Spark itself never drops an event.
        """
        at = F.concat(F.col(self.log.time_col).cast("string"), F.lit("Z")).cast("timestamp")
        rows = self.spark.readStream.schema(self._layout()).parquet(self.arrived).where("not late")
        return rows.withColumn("event_time", at).withWatermark(
            "event_time", f"{int(self.log.lateness.total_seconds()) + 1} seconds")

    def apply(self, rule: KeyedRule, name: str) -> DataFrame:
        """Apply a rule to the events that the watermark has passed; returns all of its rows so far."""
        events = rule.prepare(self.on_time()).withColumn("event_ms", F.unix_millis("event_time"))
        found = events.drop("batch", "attempt", "late").groupBy(*rule.keys).applyInPandasWithState(
            in_time_order(rule.apply, self.log.id_col), rule.schema, "held binary", "append", GroupStateTimeout.EventTimeTimeout)
        self._run(found.writeStream.format("parquet").option("path", f"{self.root}/{name}"), name)
        return self.spark.read.schema(rule.schema).parquet(f"{self.root}/{name}")

    def end(self, condition: str = "true") -> None:
        """Mark the end of the input: an event of the far future (a copy of one that meets ``condition``) lets all others pass."""
        rows = self.arrivals().where("not late").where(condition).limit(1)
        (rows.withColumn(self.log.time_col, F.lit(END).cast("timestamp_ntz")).withColumn(self.log.id_col, F.lit(-1).cast("long"))
         .select(*self.log.schema.fieldNames(), "late").write.partitionBy("late")
         .parquet(f"{self.arrived}/batch={LAST_BATCH}/attempt={uuid.uuid4().hex}"))
