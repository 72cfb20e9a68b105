"""The shop brought up to date in one run: status changes, then cart changes, then checkouts.

Each job reads the tables that the one before left, so units of cancelled orders can be sold again at once, and a checkout
covers the cart lines as they were last changed. All tables are published together at the end, or none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.time import DEFAULT_AS_OF
from shoplens.operators.ordering import global_row_number
from shoplens.operators.replay import key_col
from shoplens.operators.stock import stock_keys
from shoplens.plans import cart_changes, checkout, order_status
from shoplens.plans.runs import published
from shoplens.sources.tables import Tables


def with_next_ids(rows: DataFrame, order: list[Column], stored: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``key`` continuing the stored table's largest one, in ``order``."""
    highest = stored.agg(F.max(key)).first()[0] or 0
    return global_row_number(rows, order, key).withColumn(key, F.col(key) + F.lit(highest))


def in_layout(rows: DataFrame, like: DataFrame) -> DataFrame:
    """``rows`` in the columns and types of a stored table; columns that they lack are null."""
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in like.schema.fields])


def stock_moves(t: Tables, restored: DataFrame, sold: DataFrame) -> DataFrame:
    """Opening stock of every product and variant, units given back, units sold and closing stock."""
    def units(moved: DataFrame, name: str) -> DataFrame:
        return moved.select("product_id", key_col("variant_id").alias("vkey"), F.col(name))

    keys = ["product_id", "vkey"]
    j = (stock_keys(t).withColumn("vkey", key_col("variant_id")).join(units(restored, "restored_units"), keys, "left")
         .join(units(sold, "units_out"), keys, "left").fillna(0, ["restored_units", "units_out"]))
    return j.select("product_id", "variant_id", F.col("opening_stock").cast("int").alias("opening_stock"), "restored_units",
                    F.col("units_out").alias("sold_units"),
                    (F.col("opening_stock").cast("bigint") + F.col("restored_units") - F.col("units_out")).alias("closing_stock"))


def build_update(t: Tables, as_of: str = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The shop's tables after all three jobs, the rows that they add, and ``stock_moves``."""
    # 1. order status changes; units of cancelled orders return to stock
    per_order = order_status.per_order_changes(t).checkpoint()
    changed = order_status.update_order_status(t, per=per_order)
    restored = order_status.stock_after_cancellations(t, order_status.stock_given_back(t, per=per_order)).checkpoint()
    now = t.with_tables(shop_orders=order_status.updated_orders(t, as_of, changed).checkpoint(),
                        products=order_status.products_with_stock(t, restored).checkpoint())

    # 2. cart changes, against the returned stock
    applied = cart_changes.applied_changes(now).checkpoint()
    now = now.with_tables(carts=cart_changes.carts_with_changes(now, applied).checkpoint())

    # 3. checkouts of the changed carts
    requests = checkout.numbered_decisions(now, checkout.decide(now, as_of)).checkpoint()
    accepted = requests.filter(F.col("status") == "OK")
    out = checkout.outputs(now, requests)
    orders = with_next_ids(out["order_rows"].join(accepted.select("order_number", "seq"), "order_number"), [F.col("seq").asc()],
                           now.shop_orders, "order_id").withColumn("updated_at", F.col("created_at")).checkpoint()
    ids = orders.select("order_number", "order_id")
    lines = with_next_ids(out["order_lines"].join(ids, "order_number"), [F.col(c).asc() for c in (
        "order_id", "product_id", "variant_id", "cart_item_id")], now.order_lines, "order_item_id")
    lines = lines.withColumn("discount_amount", F.lit(0)).withColumn("tax_amount", F.lit(0))
    history = with_next_ids(out["history_rows"].join(ids, "order_number"), [F.col("order_id").asc()],
                            now.order_status_history, "history_id")
    uses = out["coupon_usage"].select("code", F.col("usage_count_after").cast("int").alias("new_count"))
    coupons = now.coupons.join(uses, "code").withColumn("usage_count", F.col("new_count"))
    return {"stock_moves": stock_moves(t, restored, out["stock_after"]), "requests": out["decisions"],
            "shop_orders": now.shop_orders.unionByName(in_layout(orders, now.shop_orders)),
            "new_order_lines": in_layout(lines, now.order_lines),
            "new_status_history": in_layout(history, now.order_status_history),
            "carts": out["remaining_carts"], "products": order_status.products_with_stock(now, out["stock_after"]),
            "coupons": coupons.select(*now.coupons.columns)}


def update_shop(t: Tables, as_of: str = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Run all three jobs and publish their tables together."""
    return published(t.spark, "shop-update", lambda: build_update(t, as_of))
