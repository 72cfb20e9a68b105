"""Appending extracts of orders, lines and payments to the order store, each key once.

The store is keyed by each table's first column and partitioned by order month. A run appends
only rows whose key is neither stored nor already appended in the run (exact repeats count once;
of two rows sharing a new key, the one earlier in the extract wins), writes all three tables,
then publishes them with one manifest. Stored keys are looked up in an index of their own, so an
append neither reads nor shuffles the stored rows. Re-running the same extract appends nothing; a run that
stopped before publishing is simply redone.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplens.sources.key_index import KeyIndex
from shoplens.sources.schemas import SCHEMAS
from shoplens.sources.store import TableStore
from shoplens.sources.tables import Tables

KEYS = {"shop_orders": "order_id", "order_lines": "order_item_id", "payments": "payment_id"}


def _stored_schema(name: str) -> StructType:
    return StructType(SCHEMAS[name].fields + [StructField("order_month", StringType())])


def _month(ts) -> F.Column:
    return F.coalesce(F.date_format(ts, "yyyy-MM"), F.lit("unknown"))


def append_order_batch(spark: SparkSession, source_dir: str, store_root: str) -> DataFrame:
    """Append an extract to the store; one row per table: rows_in, rows_appended, rows_skipped.

    Lines and payments go to the month of their order, whether it came with this extract or an earlier one.
    """
    t = Tables(spark, source_dir)
    store = TableStore(spark, store_root)
    latest, published = store.latest()
    version, runs = latest + 1, [_run_of(p) for p in published.get("shop_orders", [])]

    def append_one(name: str, orders: KeyIndex | None = None) -> tuple[tuple, str]:
        key = KEYS[name]
        raw = t.table(name).withColumn("_pos", F.col("_metadata.row_index"))
        rows_in = raw.count()
        # first row of each key in extract order (exact repeats share the key and collapse too);
        # an aggregate, so a key repeated many times is reduced map-side
        fresh = raw.groupBy(key).agg(F.min_by(F.struct(*t.table(name).columns), "_pos").alias("_r")).select("_r.*")
        with index(name) as keys:
            fresh = keys.unknown(fresh, runs)
            if orders is None:
                fresh = fresh.withColumn("order_month", _month(F.col("created_at")))
            else:
                fresh = orders.with_value(fresh, [*runs, store.run_id]).fillna("unknown", ["order_month"])
            # few files a month, and more than one for a month with many rows
            path = store.stage(name, fresh.hint("rebalance", "order_month"), version, ["order_month"])
            appended = spark.read.schema(_stored_schema(name)).parquet(path)
            keys.add(appended, store.run_id)
            n = appended.count()
        return (name, rows_in, n, rows_in - n), path

    def index(name: str) -> KeyIndex:
        return KeyIndex(spark, f"{store.root}/_keys/{name}", KEYS[name], "order_month")

    done = [append_one("shop_orders")]
    with index("shop_orders") as orders, ThreadPoolExecutor(max_workers=2) as pool:
        done += pool.map(lambda name: append_one(name, orders), ["order_lines", "payments"])
    store.publish(version, {row[0]: [*published.get(row[0], []), path] for row, path in done})
    return spark.createDataFrame([row for row, _ in done],
                                 "table_name string, rows_in bigint, rows_appended bigint, rows_skipped bigint")


def _run_of(path: str) -> str:
    """The run that wrote a folder of the store."""
    return path.rstrip("/").rsplit("-", 1)[1]
