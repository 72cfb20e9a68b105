"""Small helpers that the corpus operators share: reading a table, saving a step, naming columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.session import checkpoint_root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` of a data folder, stored as one file or a folder of parts."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to the shared checkpoint folder and read them back.

    Later steps then start from files that every executor reaches, so a lost executor costs only its own tasks,
    and the rows are computed once however many steps use them.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """`base`, lengthened until no column of df has that name (names match in any case)."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def running_total(df: DataFrame, order: list[Column], amount: str, name: str) -> DataFrame:
    """Save df with `name`, the sum of `amount` over all rows before each row in `order` (a total order).

    Rows are range-partitioned; sums within each part run in parallel and start from the parts before it, of which
    there is one row each.
    """
    part, at = free_name(df, "part"), free_name(df, "at")
    laid = saved(df.repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn(at, F.monotonically_increasing_id())
                 .withColumn(part, F.shiftright(F.col(at), 33)), "ordered")
    parts = laid.groupBy(part).agg(F.sum(amount).alias("sum_"))
    starts = parts.select(part, F.coalesce(F.sum("sum_").over(
        Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start_"))
    inner = F.coalesce(F.sum(amount).over(
        Window.partitionBy(part).orderBy(at).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (laid.withColumn(name, inner).join(F.broadcast(starts), part)  # one row a part
            .withColumn(name, (F.col(name) + F.col("start_")).cast("long")).drop(part, at, "start_"))
