"""Product stock closed month by month, with one alert log that grows from run to run.

The books are a folder of published tables: ``closings`` (each product's month), ``alerts``, ``rejects`` and ``months`` (what is
closed). A month is replayed from the levels that the month before left, and all that it adds is published at once. Closing it
again finds it in ``months`` and changes nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplens.plans.stock_log import alerts_of, rejects_of, stock_replay
from shoplens.sources.store import TableStore
from shoplens.sources.tables import Tables

MONTHS = StructType([StructField("month", StringType())])

def months_of_log(t: Tables) -> list[str]:
    """Every calendar month (yyyy-MM) from the first to the last stock movement."""
    span = t.stock_movements.agg(F.min("moved_at").alias("first"), F.max("moved_at").alias("last")).where("first is not null")
    months = span.select(F.explode(F.expr("sequence(trunc(first, 'MM'), trunc(last, 'MM'), interval 1 month)")).alias("m"))
    return [r[0] for r in months.select(F.date_format("m", "yyyy-MM")).collect()]


def month_after(month: str) -> str:
    year, number = int(month[:4]), int(month[5:])
    return f"{year + number // 12:04d}-{number % 12 + 1:02d}"


def movements_of(t: Tables, month: str) -> DataFrame:
    """The log's distinct movements within one month; the range reaches the scan."""
    start, end = (F.lit(f"{m}-01 00:00:00").cast("timestamp_ntz") for m in (month, month_after(month)))
    return t.stock_movements.filter((F.col("moved_at") >= start) & (F.col("moved_at") < end)).dropDuplicates(["movement_id"])


def product_months(t: Tables, month: str, before: DataFrame | None, replayed: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row per catalog product: what the month did to its stock, from the level it started with."""
    delta = F.col("delta").cast("bigint")
    moved = replayed.groupBy("product_id").agg(
        F.sum(F.when(F.col("accepted") & (delta > 0), delta)).alias("units_in"),
        F.sum(F.when(F.col("accepted") & (delta < 0), -delta)).alias("units_out"),
        F.count_if(~F.col("accepted")).alias("refused_movements"))
    raised = alerts.groupBy("product_id").agg(F.count(F.lit(1)).alias("alerts"))
    opening = t.products.select("product_id", F.col("stock_level").cast("bigint").alias("opening_level"))
    if before is not None:
        opening = opening.join(before.withColumnRenamed("level", "_level"), "product_id", "left").select(
            "product_id", F.coalesce("_level", "opening_level").alias("opening_level"))
    counts = ["units_in", "units_out", "refused_movements", "alerts"]
    return opening.join(moved, "product_id", "left").join(raised, "product_id", "left").fillna(0, counts).select(
        "product_id", F.lit(month).alias("month"), "opening_level", *counts,
        (F.col("opening_level") + F.col("units_in") - F.col("units_out")).alias("closing_level"))


def close_month(t: Tables, books: str, month: str) -> bool:
    """Close one month in the books; False, and nothing changes, if it is closed already. Months follow one another."""
    store = TableStore(t.spark, books)
    version, folders = store.latest()
    months = store.read_folders(folders.get("months"), MONTHS)
    last = None if months is None else months.agg(F.max("month")).first()[0]
    if last is not None and month <= last:
        return False
    if last is not None and month != month_after(last):
        raise ValueError(f"{month} cannot be closed: the last closed month is {last}")
    before = None if last is None else store.read_folders(folders["closings"]).where(F.col("month") == last).select(
        "product_id", F.col("closing_level").alias("level"))
    replayed = stock_replay(t, movements_of(t, month), before).checkpoint()
    alerts = alerts_of(t, replayed)
    new = {"closings": product_months(t, month, before, replayed, alerts), "alerts": alerts, "rejects": rejects_of(replayed),
           "months": t.spark.range(1).select(F.lit(month).alias("month"))}
    _append(store, version, folders, new)
    return True


def _append(store: TableStore, version: int, old: dict[str, list[str]], new: dict[str, DataFrame]) -> None:
    """Add rows to several tables of the store and publish them together."""
    with ThreadPoolExecutor(len(new)) as pool:
        added = dict(zip(new, pool.map(lambda name: [store.stage(name, new[name], version + 1)], new)))
    store.publish(version + 1, {name: old.get(name, []) + added.get(name, []) for name in {**old, **new}})


def close_months(t: Tables, books: str) -> DataFrame:
    """Close every month of the stock log that is still open, oldest first; returns all closed months of all products."""
    for month in months_of_log(t):
        close_month(t, books, month)
    closings = TableStore(t.spark, books).read("closings")
    return closings if closings is not None else t.spark.createDataFrame([], CLOSINGS)


CLOSINGS = ("product_id bigint, month string, opening_level bigint, units_in bigint, units_out bigint, refused_movements bigint, "
            "alerts bigint, closing_level bigint")


def log_alerts(t: Tables, books: str, alerts: DataFrame) -> DataFrame:
    """Add the alerts that the books' alert log doesn't hold yet; returns the whole log."""
    store = TableStore(t.spark, books)
    version, folders = store.latest()
    log = store.read_folders(folders.get("alerts"))
    _append(store, version, folders, {"alerts": alerts if log is None else alerts.join(log.select("movement_id"), "movement_id", "left_anti")})
    return store.read("alerts")
