"""Replay of the stock log against the catalog: refused movements and low-stock alerts.

Movements of catalog products (variant movements play no part) are applied per product in
(moved_at, movement_id) order from the catalog stock level. A movement that would take the level
below zero is refused and leaves it unchanged; an accepted movement that takes the level from
above the product's threshold to at or below it raises an alert.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, IntegerType, LongType, StructField, StructType, TimestampNTZType,
)

from shoplens.session import checkpoint_root
from shoplens.sources.tables import Tables

REPLAY_SCHEMA = StructType([
    StructField("movement_id", LongType()), StructField("product_id", LongType()),
    StructField("delta", IntegerType()), StructField("moved_at", TimestampNTZType()),
    StructField("level_before", LongType()), StructField("level_after", LongType()),
    StructField("accepted", BooleanType()),
])


def product_movements(t: Tables, movements: DataFrame | None = None, levels: DataFrame | None = None) -> DataFrame:
    """Distinct product-level movements of catalog products, with the level they start from.

    The start is the catalog stock level, or the level in ``levels`` (product_id, level) when given
    for that product (a stream resuming from its saved state).
    """
    m = movements if movements is not None else t.log("stock_movements")
    m = m.filter(F.col("variant_id").isNull()).select("movement_id", "product_id", "delta", "moved_at")
    p = t.products.select("product_id", F.col("stock_level").cast("bigint").alias("opening"))
    if levels is not None:
        p = (p.join(levels.select("product_id", F.col("level").alias("_saved")), "product_id", "left")
             .select("product_id", F.coalesce(F.col("_saved"), F.col("opening")).alias("opening")))
    return m.join(p, "product_id")


def compose_refusals(deltas: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The refusal rule over a run of deltas as a function of the start level.

    Returned as pieces (a, b, c) sorted by a: a start level L with a <= L < b (b = -1: no upper
    end) ends at L + c. A positive delta shifts every piece; a negative delta of size m splits the
    piece where the current level L + c reaches m (below it the movement is refused, from it on
    accepted). Adjacent pieces with equal shift merge, which keeps the function small in practice.
    """
    a = np.array([0], dtype=np.int64)
    b = np.array([-1], dtype=np.int64)
    c = np.array([0], dtype=np.int64)
    shift = 0  # pending shift from positive deltas, applied lazily
    for d in deltas:
        d = int(d)
        if d >= 0:
            shift += d
            continue
        c = c + shift
        shift = 0
        cut = -d - c  # start levels >= cut are accepted
        bounded = b >= 0
        refused_all = bounded & (b <= cut)
        accepted_all = cut <= a
        split = ~refused_all & ~accepted_all
        low = refused_all | split
        high = accepted_all | split
        a = np.concatenate([a[low], np.where(split, cut, a)[high]])
        b = np.concatenate([np.where(split, cut, b)[low], b[high]])
        c = np.concatenate([c[low], c[high] + d])
        order = np.argsort(a, kind="stable")
        a, b, c = a[order], b[order], c[order]
        if len(a) > 1:
            joins = (c[1:] == c[:-1]) & (b[:-1] == a[1:])
            if joins.any():
                heads = np.concatenate([[True], ~joins])
                tails = np.concatenate([~joins, [True]])
                a, b, c = a[heads], b[tails], c[heads]
    return a, b, c + shift


def apply_pieces(a, b, c, level: int) -> int:
    """End level of a run summarised by :func:`compose_refusals`, from start ``level``."""
    i = int(np.searchsorted(np.asarray(a), level, side="right")) - 1
    return level + int(c[i])


SUMMARY_SCHEMA = StructType([
    StructField("pid", IntegerType()), StructField("first_product", LongType()),
    StructField("first_opening", LongType()), StructField("a", ArrayType(LongType())),
    StructField("b", ArrayType(LongType())), StructField("c", ArrayType(LongType())),
    StructField("last_product", LongType()), StructField("last_end", LongType()),
])


def _summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per partition: the leading product run as a function of its start level, and the level the
    last product's run ends at (known when that run starts inside the partition)."""
    pid, first, first_opening, first_deltas = None, None, None, []
    cur, level, in_first = None, 0, True
    for b in batches:
        if b.empty:
            continue
        prod = b["product_id"].to_numpy()
        delta = b["delta"].to_numpy(dtype=np.int64)
        opening = b["opening"].to_numpy(dtype=np.int64)
        if first is None:
            pid, first, first_opening = int(b["_pid"].iloc[0]), int(prod[0]), int(opening[0])
        if in_first:
            other = prod != first
            run = int(np.argmax(other)) if other.any() else len(prod)
            first_deltas.append(delta[:run])
            if run == len(prod):
                continue
            in_first = False
            prod, delta, opening = prod[run:], delta[run:], opening[run:]
        # only the partition's last run matters here: earlier runs start and end inside it
        changes = np.nonzero(prod[1:] != prod[:-1])[0]
        start = int(changes[-1]) + 1 if len(changes) else 0
        if prod[start] != cur:
            cur, level = prod[start], int(opening[start])
        for i in range(start, len(prod)):
            nxt = level + int(delta[i])
            if nxt >= 0:
                level = nxt
    if first is None:
        return
    a, bb, c = compose_refusals(np.concatenate(first_deltas))
    yield pd.DataFrame({"pid": [pid], "first_product": [first], "first_opening": [first_opening],
                        "a": [a.tolist()], "b": [bb.tolist()], "c": [c.tolist()],
                        "last_product": [first if in_first else int(cur)],
                        "last_end": [None if in_first else level]})


def chain_starts(summaries: list[dict]) -> dict[int, int]:
    """Start level of each partition's leading run, folding the partitions in order.

    There is one summary per non-empty partition: a table bounded by the partition count.
    """
    starts: dict[int, int] = {}
    prev_last, prev_end = None, None
    for s in sorted(summaries, key=lambda r: r["pid"]):
        start = prev_end if s["first_product"] == prev_last else s["first_opening"]
        starts[s["pid"]] = start
        first_end = apply_pieces(s["a"], s["b"], s["c"], start)
        end = first_end if s["last_product"] == s["first_product"] else s["last_end"]
        prev_last, prev_end = s["last_product"], end
    return starts


def _replay_from(starts: dict[int, int]):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur, level, leading = None, 0, True
        for b in batches:
            if b.empty:
                continue
            pid = int(b["_pid"].iloc[0])
            prod = b["product_id"].to_numpy()
            delta = b["delta"].to_numpy(dtype=np.int64)
            opening = b["opening"].to_numpy(dtype=np.int64)
            n = len(b)
            before = np.empty(n, dtype=np.int64)
            after = np.empty(n, dtype=np.int64)
            ok = np.empty(n, dtype=bool)
            for i in range(n):
                if prod[i] != cur:
                    level = starts[pid] if leading else int(opening[i])
                    cur, leading = prod[i], False
                before[i] = level
                nxt = level + int(delta[i])
                if nxt < 0:
                    ok[i] = False
                else:
                    ok[i] = True
                    level = nxt
                after[i] = level
            yield pd.DataFrame({"movement_id": b["movement_id"], "product_id": b["product_id"], "delta": b["delta"],
                                "moved_at": b["moved_at"], "level_before": before, "level_after": after,
                                "accepted": ok})
    return scan


def stock_replay(t: Tables, movements: DataFrame | None = None, levels: DataFrame | None = None,
                 partitions: int | None = None) -> DataFrame:
    """Every product movement with the level before and after it and whether it was accepted.

    Movements are range-partitioned by (product, time, id), so a product holding a large share of
    the log spreads over many tasks. Each partition's leading run (which may continue a product
    from the previous partition) is summarised as a function of its start level; folding the
    one-row-per-partition summaries gives every partition its exact start, and all partitions are
    then replayed in parallel. The layout is checkpointed so both passes see the same partitions.
    """
    checkpoint_root(t.spark)
    order = ["product_id", "moved_at", "movement_id"]
    pm = product_movements(t, movements, levels)
    # without an explicit count, AQE sizes the range partitions from the data
    spread = pm.repartitionByRange(partitions, *order) if partitions else pm.repartitionByRange(*order)
    laid = spread.sortWithinPartitions(*order).checkpoint().withColumn("_pid", F.spark_partition_id())
    starts = chain_starts([r.asDict() for r in laid.mapInPandas(_summarise, SUMMARY_SCHEMA).collect()])
    return laid.mapInPandas(_replay_from(starts), REPLAY_SCHEMA)


def alerts_of(t: Tables, replayed: DataFrame) -> DataFrame:
    """Low-stock alerts among replayed movements."""
    p = t.products.select("product_id", "sku", F.col("name").alias("product_name"),
                          F.col("low_stock_threshold").alias("threshold"))
    hit = replayed.filter(F.col("accepted")).join(p, "product_id").filter(
        (F.col("level_before") > F.col("threshold")) & (F.col("level_after") <= F.col("threshold")))
    return hit.select("movement_id", "product_id", "sku", "product_name",
                      F.col("level_after").cast("int").alias("stock_level"), "threshold",
                      F.col("moved_at").alias("alerted_at"))


def rejects_of(replayed: DataFrame) -> DataFrame:
    """Refused movements among replayed movements."""
    return replayed.filter(~F.col("accepted")).select("movement_id", "product_id", "level_before", "delta", "moved_at")


def negative_stock_rejects(t: Tables, movements: DataFrame | None = None) -> DataFrame:
    """Movements refused because they would take a product's stock below zero."""
    return rejects_of(stock_replay(t, movements))


def low_stock_crossings(t: Tables, movements: DataFrame | None = None) -> DataFrame:
    """Alerts where an accepted movement takes stock from above the threshold to at or below it."""
    return alerts_of(t, stock_replay(t, movements))
