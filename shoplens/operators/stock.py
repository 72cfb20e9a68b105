"""Stock positions: units on hand from the catalog snapshot and the stock log, and units given
back by cancelled orders. Movements and lines are summed per stock key before any join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.carts import variants
from shoplens.sources.tables import Tables


def stock_keys(t: Tables) -> DataFrame:
    """Every stock key of the catalog: products (variant_id null) and their variants, with opening stock."""
    prods = t.products.select("product_id", F.lit(None).cast("bigint").alias("variant_id"),
                              F.col("stock_level").alias("opening_stock"))
    vars_ = variants(t).select("product_id", "variant_id", F.col("variant_stock").alias("opening_stock"))
    return prods.unionByName(vars_)


def stock_on_hand(t: Tables) -> DataFrame:
    """Opening stock plus the sum of all (de-duplicated) movements of each product and variant."""
    moves = t.log("stock_movements")
    product_moves = (moves.filter(F.col("variant_id").isNull()).groupBy("product_id")
                     .agg(F.sum("delta").alias("units")))
    variant_moves = (moves.filter(F.col("variant_id").isNotNull()).groupBy("variant_id")
                     .agg(F.sum("delta").alias("units")))
    prods = t.products.select("product_id", F.col("stock_level").alias("opening_stock"))
    p_rows = (prods.join(product_moves, "product_id", "left")
              .select("product_id", F.lit(None).cast("bigint").alias("variant_id"), "opening_stock", "units"))
    v_rows = (variants(t).select("product_id", "variant_id", F.col("variant_stock").alias("opening_stock"))
              .join(variant_moves, "variant_id", "left")
              .select("product_id", "variant_id", "opening_stock", "units"))
    units = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    return p_rows.unionByName(v_rows).select(
        "product_id", "variant_id", F.col("opening_stock").cast("int"), units.alias("movement_units"),
        (F.col("opening_stock").cast("bigint") + units).alias("stock_on_hand"))


def stock_restore_on_cancel(t: Tables) -> DataFrame:
    """Units given back to each product or variant stock by cancelled orders, once per order."""
    cancelled = t.shop_orders.filter(F.col("status") == "cancelled").select("order_id")
    lines = t.order_lines.join(cancelled, "order_id", "left_semi")
    return (lines.groupBy("product_id", "variant_id")
            .agg(F.sum("quantity").cast("bigint").alias("restored_units")))
