"""The stream forms of the log replays: low-stock alerts and refused movements, account lock-outs,
cart-line changes and first fulfilment times, each over its log read as a stream."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.replay import key_col
from shoplens.plans import cart_changes, logins, order_status, stock_log
from shoplens.plans.runs import run_folder
from shoplens.sources.schemas import SCHEMAS
from shoplens.sources.tables import Tables
from shoplens.streaming.event_log import EventLog, KeyedRule, LogStream

LOGS = {  # time, id, allowed lateness
    "stock_movements": ("moved_at", "movement_id", dt.timedelta(days=2)),
    "login_attempts": ("attempted_at", "attempt_id", dt.timedelta(hours=6)),
    "cart_changes": ("requested_at", "change_id", dt.timedelta(hours=1)),
    "order_status_history": ("created_at", "history_id", dt.timedelta(days=3)),
}


def stock_rule(t: Tables) -> KeyedRule:
    """Product stock: the level before and after each movement, refused ones included."""
    def prepare(events: DataFrame) -> DataFrame:
        opening = t.products.select("product_id", F.col("stock_level").cast("bigint").alias("opening"))
        return events.where("variant_id is null").drop("variant_id", "reason", "order_id").join(opening, "product_id")

    def apply(events: pd.DataFrame, level: int | None) -> tuple[pd.DataFrame, int]:
        start = int(events["opening"].iloc[0]) if level is None else level
        out = next(stock_log._replay_from({0: start})(iter([events.assign(_pid=0)])))
        return out, int(out["level_after"].iloc[-1])

    return KeyedRule(["product_id"], stock_log.REPLAY_SCHEMA, prepare, apply)


def login_rule(t: Tables) -> KeyedRule:
    """Accounts: the decision on each attempt, with the failure count and lock after it."""
    def prepare(events: DataFrame) -> DataFrame:
        return logins.with_accounts(t, events, "event_time").where("customer_id is not null")

    def apply(events: pd.DataFrame, memory: tuple | None) -> tuple[pd.DataFrame, tuple]:
        if memory is not None:
            events = events.assign(start_failures=memory[0], start_locked_until=pd.Series([memory[1]] * len(events), dtype="datetime64[us]"))
        out = next(logins._scan(iter([events])))
        last = out.iloc[-1]
        return out, (int(last["failures_after"]), last["locked_until"])

    return KeyedRule(["customer_id"], logins.DECISION_SCHEMA, prepare, apply)


def cart_rule(t: Tables) -> KeyedRule:
    """Cart lines: the status of each change and the line's quantity after it."""
    def prepare(events: DataFrame) -> DataFrame:
        return cart_changes.changes_with_context(t, events)

    def apply(events: pd.DataFrame, quantity: int | None) -> tuple[pd.DataFrame, int]:
        start = int(events["start_qty"].fillna(0).iloc[0]) if quantity is None else quantity
        out = next(cart_changes._replay_lines_from({0: start})(iter([events.assign(_pid=0)])))
        return out, int(out["quantity_after"].iloc[-1])

    return KeyedRule(["cart_id", "product_id", "vkey"], cart_changes.APPLIED_SCHEMA, prepare, apply)


def is_folder(spark: SparkSession, path: str) -> bool:
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(at).isDirectory()


def log_stream(spark: SparkSession, data_dir: str, table: str, source: str | None = None, root: str | None = None) -> LogStream:
    """The stream of one log: its file or folder of part files in ``data_dir``, or the folder ``source``."""
    glob = None
    if source is None:
        source = Tables(spark, data_dir).path(table)
        if not is_folder(spark, source):  # one file, found by name in its folder
            source, glob = data_dir, f"{table}.parquet"
    time_col, id_col, lateness = LOGS[table]
    return LogStream(spark, EventLog(source, SCHEMAS[table], time_col, id_col, lateness, file_glob=glob),
                     root or run_folder(spark, f"stream-{table}"))


def to_the_end(stream: LogStream, rule: KeyedRule, condition: str = "true") -> DataFrame:
    """All that a rule returns once the log has been read completely."""
    stream.judge_available()
    stream.end(condition)
    return stream.apply(rule, "applied")


def low_stock_crossings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stock_log.alerts_of(t, to_the_end(log_stream(spark, data_dir, "stock_movements"), stock_rule(t), "variant_id is null"))


def negative_stock_rejects_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = log_stream(spark, data_dir, "stock_movements")
    return stock_log.rejects_of(to_the_end(stream, stock_rule(Tables(spark, data_dir)), "variant_id is null"))


def account_lockouts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return logins.locks_of(to_the_end(log_stream(spark, data_dir, "login_attempts"), login_rule(Tables(spark, data_dir))))


def upsert_cart_items_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    applied = to_the_end(log_stream(spark, data_dir, "cart_changes"), cart_rule(Tables(spark, data_dir)))
    return applied.select("change_id", "cart_id", "status", "quantity_after")


def status_times_so_far(stream: LogStream, t: Tables) -> DataFrame:
    """First times per order, kept up to date by Spark's own aggregation: each micro-batch adds the rows that it changed."""
    times = order_status.order_status_times(t, stream.on_time())

    def add(updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("append").parquet(f"{stream.root}/times")

    stream._run(times.writeStream.outputMode("update").foreachBatch(add), "times")
    first = [F.min(c).alias(c) for c in ("shipped_at", "delivered_at", "cancelled_at")]
    return stream.spark.read.schema(times.schema).parquet(f"{stream.root}/times").groupBy("order_id").agg(*first)


def order_status_times_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-order first times after the whole log was read."""
    stream = log_stream(spark, data_dir, "order_status_history")
    stream.judge_available()
    return status_times_so_far(stream, Tables(spark, data_dir))
