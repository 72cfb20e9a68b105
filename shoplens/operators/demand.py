"""What sells together, and how much to buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.time import as_of_lit
from shoplens.operators.stock import stock_keys
from shoplens.sources.tables import Tables

FORECAST_MONTHS = 6


def kept_orders(t: Tables) -> DataFrame:
    """Orders that are neither cancelled nor refunded."""
    return t.shop_orders.filter(~F.col("status").isin("cancelled", "refunded"))


def products_bought_together(t: Tables) -> DataFrame:
    """Every pair of products that one kept order holds, with its lift: how often against chance.

    Pairs arise within an order only, from its distinct products, and are counted before they are shuffled.
    """
    held = (t.order_lines.select("order_id", "product_id")
            .join(kept_orders(t).select("order_id"), "order_id", "left_semi").distinct())
    each = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = held.agg(F.countDistinct("order_id").alias("n_orders"))
    pairs = (held.withColumnRenamed("product_id", "product_a").join(held.withColumnRenamed("product_id", "product_b"), "order_id")
             .filter(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    return (pairs.join(each.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
            .join(each.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
            .crossJoin(F.broadcast(total))  # one row
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * F.col("n_orders") / (F.col("orders_a").cast("double") * F.col("orders_b")))
                    .alias("lift")))


def reorder_plan(t: Tables, as_of: str = "2025-12-01 00:00:00", months: int = FORECAST_MONTHS) -> DataFrame:
    """Units to buy per active product so that next month's expected sales leave its low-stock threshold.

    The forecast is the product's mean monthly sales over the last months before ``as_of``; later orders are not read.
    """
    now = as_of_lit(as_of)
    recent = kept_orders(t).filter((F.col("created_at") < now) & (F.col("created_at") >= F.add_months(now, -months)))
    sold = (t.order_lines.join(recent.select("order_id"), "order_id", "left_semi")
            .groupBy("product_id").agg((F.sum("quantity") / months).alias("sold")))
    moved = (t.log("stock_movements").filter(F.col("moved_at") < now)
             .groupBy("product_id").agg(F.sum("delta").alias("moved")))
    opening = stock_keys(t).groupBy("product_id").agg(F.sum("opening_stock").alias("opening"))
    on_hand = (F.coalesce("opening", F.lit(0)) + F.coalesce("moved", F.lit(0))).cast("bigint")
    forecast = F.greatest(F.coalesce("sold", F.lit(0.0)), F.lit(0.0)).cast("double")
    return (t.products.filter("is_active").select("product_id", "low_stock_threshold")
            .join(opening, "product_id", "left").join(moved, "product_id", "left").join(sold, "product_id", "left")
            .select("product_id", on_hand.alias("stock_on_hand"), forecast.alias("forecast_units"),
                    F.greatest(F.ceil(forecast + F.col("low_stock_threshold") - on_hand), F.lit(0)).cast("bigint")
                    .alias("reorder_units")))
