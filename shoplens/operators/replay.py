"""Per-key replay of ordered events, for rules whose outcome depends on everything before.

Stock refusals, login lock-outs and cart-line updates are state machines: whether an event is
accepted depends on the state left by the accepted events before it, so no closed form over
prefix sums exists. The events are hash-partitioned by key and sorted within partitions by
(key, order); ``mapInPandas`` then walks each partition's Arrow batches once, carrying only the
current key's state across batches. Memory per task is one batch plus one key's state, never a
whole group, and Python does only the per-row state update.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NULL_KEY = -(2 ** 63)  # stands for a null id inside a key (a BIGINT no real id takes)


def sorted_by_key(df: DataFrame, keys: list[str], order: list[str], partitions: int | None = None) -> DataFrame:
    """Rows of one key together in one partition, in (key, order) sequence."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartition(n, *keys).sortWithinPartitions(*keys, *order)


def replay(df: DataFrame, keys: list[str], order: list[str], scan: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
           schema: StructType, partitions: int | None = None) -> DataFrame:
    """Run ``scan`` over each partition of ``df`` laid out by :func:`sorted_by_key`."""
    return sorted_by_key(df, keys, order, partitions).mapInPandas(scan, schema)


BUCKET_WIDTH = 1 << 16  # sequence numbers per bucket of the two-level running sum


def running_sum_before(df: DataFrame, keys: list[str], order: str, value: str | list[str], name: str | list[str],
                       bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Sum of ``value`` over rows of the same key with a smaller ``order`` (an integer); 0 if none.

    Two levels, so that no task holds all rows of a hot key: rows are cut into buckets of
    ``bucket_width`` consecutive order values; a window per (key, bucket) gives the sum within the
    bucket, and a window over the per-(key, bucket) totals (at most N / bucket_width rows per key)
    gives the sum of all earlier buckets. Equal ``order`` values never count each other.
    """
    values = [value] if isinstance(value, str) else list(value)
    names = [name] if isinstance(name, str) else list(name)
    b = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_width)))
    # within a bucket: rows with a smaller order value (a range frame keeps ties out)
    w_in = Window.partitionBy(*keys, "_bucket").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    for v, n in zip(values, names):
        b = b.withColumn(f"_in_{n}", F.coalesce(F.sum(v).over(w_in), F.lit(0)))
    totals = b.groupBy(*keys, "_bucket").agg(*[F.sum(v).alias(f"_tot_{n}") for v, n in zip(values, names)])
    w_before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, "_bucket", *[F.coalesce(F.sum(f"_tot_{n}").over(w_before), F.lit(0)).alias(f"_pre_{n}")
                                               for n in names])
    b = b.join(totals, [*keys, "_bucket"], "left")
    for n in names:
        b = b.withColumn(n, F.col(f"_in_{n}") + F.coalesce(F.col(f"_pre_{n}"), F.lit(0)))
    return b.drop("_bucket", *[f"_in_{n}" for n in names], *[f"_pre_{n}" for n in names])


def key_col(col: str) -> Column:
    """A nullable id usable as a join/partition key where null must match null."""
    return F.coalesce(F.col(col), F.lit(NULL_KEY))
