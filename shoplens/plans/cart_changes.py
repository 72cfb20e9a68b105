"""Cart change requests applied to cart lines in request order.

A line is keyed by (cart_id, product_id, variant_id), a null variant matching only null. Per key,
changes run in (requested_at, change_id) order starting from the cart's stored lines (repeated
lines of one key summed; unknown carts start empty). Unknown or inactive product -> NOT_FOUND;
otherwise with total = line quantity + change: over the stock of the named variant (else the
product) -> INSUFFICIENT_STOCK, line unchanged; change <= 0 -> REMOVED, line deleted; else OK, line
quantity = total at the product's current price. Stock is not consumed by cart lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DecimalType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from shoplens.operators.carts import cart_items, variants
from shoplens.operators.replay import key_col
from shoplens.session import checkpoint_root
from shoplens.sources.tables import Tables

CART_DAYS = 30  # how long a new cart is kept
APPLIED_SCHEMA = StructType([
    StructField("change_id", LongType()), StructField("cart_id", StringType()),
    StructField("product_id", LongType()), StructField("variant_id", LongType()),
    StructField("requested_at", TimestampNTZType()), StructField("status", StringType()),
    StructField("quantity_after", LongType()), StructField("price", DecimalType(10, 2)),
])


def start_lines(t: Tables) -> DataFrame:
    """Stored cart lines summed per line key."""
    return (cart_items(t).groupBy("cart_id", "product_id", "variant_id")
            .agg(F.sum("quantity").cast("bigint").alias("start_qty"),
                 F.max_by("unit_price", "cart_item_id").alias("start_price")))


def changes_with_context(t: Tables, changes: DataFrame | None = None) -> DataFrame:
    """Changes with product, price, stock and the line quantity each key starts from."""
    ch = changes if changes is not None else t.log("cart_changes")
    p = t.products.select("product_id", F.col("is_active").alias("product_active"), F.col("price"),
                          F.col("stock_level").alias("product_stock"))
    v = variants(t).select("variant_id", "variant_stock")
    j = (ch.join(p, "product_id", "left").join(v, "variant_id", "left")
         .withColumn("stock", F.coalesce(F.col("variant_stock"), F.col("product_stock")).cast("bigint"))
         .withColumn("vkey", key_col("variant_id")))
    s = start_lines(t).withColumn("vkey", key_col("variant_id")).drop("variant_id")
    return j.join(s, ["cart_id", "product_id", "vkey"], "left")


def applied_changes(t: Tables, changes: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """Every distinct change with its status and the line quantity after it.

    Line keys are range-partitioned, so a key with very many changes is spread over tasks: each partition's leading run is
    summarised as a function of its start quantity, the summaries are chained, and every partition then replays in parallel.
    """
    checkpoint_root(t.spark)
    order = ["cart_id", "product_id", "vkey", "requested_at", "change_id"]
    ctx = changes_with_context(t, changes)
    # without an explicit count, AQE sizes the range partitions from the data
    spread = ctx.repartitionByRange(partitions, *order) if partitions else ctx.repartitionByRange(*order)
    laid = spread.sortWithinPartitions(*order).checkpoint().withColumn("_pid", F.spark_partition_id())
    starts = chain_line_starts([r.asDict() for r in laid.mapInPandas(_summarise_lines, LINE_SUMMARY).collect()])
    return laid.mapInPandas(_replay_lines_from(starts), APPLIED_SCHEMA)


def upsert_cart_items(t: Tables, changes: DataFrame | None = None) -> DataFrame:
    return applied_changes(t, changes).select("change_id", "cart_id", "status", "quantity_after")


def carts_with_changes(t: Tables, applied: DataFrame) -> DataFrame:
    """The carts table, in its own layout, after the applied changes.

    The last change of a line key that took effect (OK or REMOVED) decides it: one line with the new quantity at the
    product's price, or none. Entries of all other keys stay as stored, repeated ones included. A cart that is not stored yet
    is created by its first OK change, with the declared defaults, and expires `CART_DAYS` days later.
    """
    keys = ["cart_id", "product_id", "vkey"]
    fields = t.carts.schema["items"].dataType.elementType
    taken = applied.filter(F.col("status").isin("OK", "REMOVED")).withColumn("vkey", key_col("variant_id"))
    final = taken.groupBy(*keys).agg(F.max_by(
        F.struct("status", "variant_id", F.col("quantity_after").alias("quantity"), F.col("price").alias("unit_price"),
                 F.col("requested_at").alias("added_at")), F.struct("requested_at", "change_id")).alias("c"))
    touched = taken.groupBy("cart_id").agg(F.max("requested_at").alias("changed_at"), F.min(F.when(F.col("status") == "OK", F.col("requested_at"))).alias("first_at"),
                                           F.max(F.col("status") == "OK").alias("creates"))
    stored = (cart_items(t, t.carts.join(touched.select("cart_id"), "cart_id", "left_semi"))
              .withColumn("vkey", key_col("variant_id")))
    ids = stored.groupBy(*keys).agg(F.min("cart_item_id").alias("cart_item_id"))
    changed = (final.filter("c.status = 'OK'").join(ids, keys, "left")
               .select("cart_id", "cart_item_id", "product_id", "c.variant_id", "c.quantity", "c.unit_price", "c.added_at"))
    lines = stored.join(final, keys, "left_anti").select(*changed.columns).unionByName(changed)
    items = lines.groupBy("cart_id").agg(F.sort_array(F.collect_list(
        F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields]))).alias("new_items"))
    none = F.array().cast(t.carts.schema["items"].dataType)
    kept = (t.carts.join(touched, "cart_id", "left").join(items, "cart_id", "left")
            .withColumn("items", F.when(F.col("changed_at").isNull(), F.col("items")).otherwise(F.coalesce("new_items", none)))
            .withColumn("updated_at", F.coalesce("changed_at", "updated_at")).select(*t.carts.columns))
    created = (touched.filter("creates").join(t.carts.select("cart_id"), "cart_id", "left_anti").join(items, "cart_id", "left")
               .select("cart_id", F.lit("USD").alias("currency"), F.lit(0).cast("decimal(10,2)").alias("discount_amount"),
                       (F.col("first_at") + F.make_dt_interval(F.lit(CART_DAYS))).alias("expires_at"),
                       F.col("first_at").alias("created_at"), F.col("changed_at").alias("updated_at"),
                       F.coalesce("new_items", none).alias("items")))
    return kept.unionByName(created, allowMissingColumns=True).select(*t.carts.columns)


def cart_lines(carts: DataFrame) -> DataFrame:
    """One row per line of the given carts."""
    return carts.select("cart_id", F.explode("items").alias("i")).select(
        "cart_id", "i.product_id", "i.variant_id", F.col("i.quantity").cast("bigint").alias("quantity"), "i.unit_price")


def cart_values(carts: DataFrame) -> DataFrame:
    """Each cart with its number of lines and their value."""
    worth = F.aggregate("items", F.lit(0).cast("decimal(20,2)"), lambda total, i: (
        total + F.coalesce(i["quantity"] * i["unit_price"], F.lit(0))).cast("decimal(20,2)"))
    return carts.select("cart_id", "customer_id", "currency", "expires_at", "updated_at",
                        F.coalesce(F.array_size("items"), F.lit(0)).cast("bigint").alias("line_count"),
                        F.coalesce(worth, F.lit(0)).cast("decimal(20,2)").alias("cart_value"))


# --- splitting a large line key over tasks --------------------------------------------------------

LOW = -(2 ** 62)  # lower end of the start quantities a summary covers


def compose_line_changes(deltas: np.ndarray, stock: int | None) -> tuple[np.ndarray, ...]:
    """The line rule over a run of changes as a function of the start quantity q.

    Pieces (a, b, const, v), sorted by a: a start q with a <= q < b (b = -1: no upper end) ends at
    v when ``const``, else at q + v. A change d over stock s: q + d > s leaves q (refused); else
    d <= 0 removes the line (0) and d > 0 adds d.
    """
    a = np.array([LOW], dtype=np.int64)
    b = np.array([-1], dtype=np.int64)
    const = np.array([False])
    v = np.array([0], dtype=np.int64)
    for d in deltas:
        d = int(d)
        if stock is None:
            cut = np.full(len(a), np.iinfo(np.int64).max // 2, dtype=np.int64)  # never refused
        else:
            cut = stock - d - v + 1  # shift pieces: start q >= cut is refused
        new_a, new_b, new_c, new_v = [], [], [], []
        for i in range(len(a)):
            if const[i]:
                k = int(v[i])
                if stock is not None and k + d > stock:
                    nk = k
                elif d <= 0:
                    nk = 0
                else:
                    nk = k + d
                new_a.append(a[i]); new_b.append(b[i]); new_c.append(True); new_v.append(nk)
                continue
            lo, hi, c, ct = int(a[i]), int(b[i]), int(v[i]), int(cut[i])
            below_hi = ct if hi < 0 else min(ct, hi)
            if lo < below_hi:  # accepted part
                new_a.append(lo); new_b.append(below_hi if (hi < 0 or below_hi < hi) else hi)
                if d <= 0:
                    new_c.append(True); new_v.append(0)
                else:
                    new_c.append(False); new_v.append(c + d)
            if hi < 0 or ct < hi:  # refused part
                start = max(lo, ct)
                new_a.append(start); new_b.append(hi); new_c.append(False); new_v.append(c)
        a = np.array(new_a, dtype=np.int64)
        b = np.array(new_b, dtype=np.int64)
        const = np.array(new_c)
        v = np.array(new_v, dtype=np.int64)
        if len(a) > 1:
            joins = (const[1:] == const[:-1]) & (v[1:] == v[:-1]) & (b[:-1] == a[1:])
            if joins.any():
                heads = np.concatenate([[True], ~joins])
                tails = np.concatenate([~joins, [True]])
                a, b, const, v = a[heads], b[tails], const[heads], v[heads]
    return a, b, const, v


def apply_line_pieces(a, b, const, v, q: int) -> int:
    i = int(np.searchsorted(np.asarray(a), q, side="right")) - 1
    return int(v[i]) if const[i] else q + int(v[i])


LINE_SUMMARY = StructType([
    StructField("pid", IntegerType()), StructField("first_key", StringType()), StructField("first_start", LongType()),
    StructField("a", ArrayType(LongType())), StructField("b", ArrayType(LongType())),
    StructField("const", ArrayType(BooleanType())), StructField("v", ArrayType(LongType())),
    StructField("last_key", StringType()), StructField("last_end", LongType()),
])


def _line_key(b: pd.DataFrame) -> np.ndarray:
    return (b["cart_id"].astype(str) + "|" + b["product_id"].astype(str) + "|" + b["vkey"].astype(str)).to_numpy()


def _active(b: pd.DataFrame) -> np.ndarray:
    return b["product_active"].eq(True).to_numpy()


def _start_qty(b: pd.DataFrame) -> np.ndarray:
    return b["start_qty"].fillna(0).astype("int64").to_numpy()


def _line_step(q: int, d: int, active: bool, stock) -> tuple[str, int]:
    if not active:
        return "NOT_FOUND", q
    if stock is not None and not pd.isna(stock) and q + d > int(stock):
        return "INSUFFICIENT_STOCK", q
    if d <= 0:
        return "REMOVED", 0
    return "OK", q + d


def _summarise_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    pid, first, first_start, first_rows = None, None, None, []
    cur, q, in_first, stock_first, active_first = None, 0, True, None, True
    for b in batches:
        if b.empty:
            continue
        keys, delta, active, starts = _line_key(b), b["quantity"].to_numpy(dtype=np.int64), _active(b), _start_qty(b)
        stock = b["stock"].to_numpy()
        if first is None:
            pid, first, first_start = int(b["_pid"].iloc[0]), keys[0], int(starts[0])
            stock_first = None if pd.isna(stock[0]) else int(stock[0])
            active_first = bool(active[0])
        if in_first:
            other = keys != first
            run = int(np.argmax(other)) if other.any() else len(keys)
            first_rows.append(delta[:run])
            if run == len(keys):
                continue
            in_first = False
            keys, delta, active, starts, stock = keys[run:], delta[run:], active[run:], starts[run:], stock[run:]
        changes = np.nonzero(keys[1:] != keys[:-1])[0]
        begin = int(changes[-1]) + 1 if len(changes) else 0
        if keys[begin] != cur:
            cur, q = keys[begin], int(starts[begin])
        for i in range(begin, len(keys)):
            q = _line_step(q, int(delta[i]), bool(active[i]), stock[i])[1]
    if first is None:
        return
    deltas = np.concatenate(first_rows)
    if active_first:
        a, bb, const, v = compose_line_changes(deltas, stock_first)
    else:  # changes of an unknown or inactive product leave the line as it is
        a, bb, const, v = np.array([LOW]), np.array([-1]), np.array([False]), np.array([0])
    yield pd.DataFrame({"pid": [pid], "first_key": [first], "first_start": [first_start], "a": [a.tolist()],
                        "b": [bb.tolist()], "const": [const.tolist()], "v": [v.tolist()],
                        "last_key": [first if in_first else cur], "last_end": [None if in_first else q]})


def chain_line_starts(summaries: list[dict]) -> dict[int, int]:
    """Start quantity of each partition's leading run (one summary per partition: a bounded table)."""
    starts: dict[int, int] = {}
    prev_last, prev_end = None, None
    for s in sorted(summaries, key=lambda r: r["pid"]):
        start = prev_end if s["first_key"] == prev_last else s["first_start"]
        starts[s["pid"]] = start
        first_end = apply_line_pieces(s["a"], s["b"], s["const"], s["v"], start)
        prev_last, prev_end = s["last_key"], first_end if s["last_key"] == s["first_key"] else s["last_end"]
    return starts


def _replay_lines_from(starts: dict[int, int]):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur, q, leading = None, 0, True
        for b in batches:
            if b.empty:
                continue
            pid = int(b["_pid"].iloc[0])
            keys, delta, active, st = _line_key(b), b["quantity"].to_numpy(dtype=np.int64), _active(b), _start_qty(b)
            stock = b["stock"].to_numpy()
            status, after = [None] * len(b), np.zeros(len(b), dtype=np.int64)
            for i in range(len(b)):
                if keys[i] != cur:
                    q = starts[pid] if leading else int(st[i])
                    cur, leading = keys[i], False
                status[i], q = _line_step(q, int(delta[i]), bool(active[i]), stock[i])
                after[i] = q
            yield pd.DataFrame({
                "change_id": b["change_id"], "cart_id": b["cart_id"], "product_id": b["product_id"],
                "variant_id": b["variant_id"], "requested_at": b["requested_at"], "status": status,
                "quantity_after": after, "price": b["price"]})
    return scan
