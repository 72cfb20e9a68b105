"""Catalog, stock and sales reports.

Order lines are aggregated per product (or per order and product) before they meet the catalog,
so a best-selling product never drags its lines through a join; categories are a fixed, tiny
table and are always broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

from shoplens.functions.money import half_up, mean_half_up, percent_half_up
from shoplens.operators.ordering import global_rank_desc
from shoplens.sources.tables import Tables

D20 = DecimalType(20, 2)


def _categories(t: Tables) -> DataFrame:
    # categories is a fixed, small table (it does not grow with the data): broadcast is safe.
    return F.broadcast(t.categories.select("category_id", F.col("name").alias("category")))


def _listed_products(t: Tables) -> DataFrame:
    """Active products whose category exists, with the category name."""
    return t.products.filter(F.col("is_active")).join(_categories(t), "category_id")


def active_categories(t: Tables) -> DataFrame:
    return t.categories.filter(F.col("is_active")).select("category_id", "name").orderBy("name")


def _kept_lines(t: Tables) -> DataFrame:
    """Lines whose order exists and is neither cancelled nor refunded."""
    kept_orders = t.shop_orders.filter(~F.col("status").isin("cancelled", "refunded")).select("order_id")
    return t.order_lines.join(kept_orders, "order_id", "left_semi")


def category_revenue(t: Tables) -> DataFrame:
    """Line revenue per category name over orders that are not cancelled (refunded ones count)."""
    kept_orders = t.shop_orders.filter(F.col("status") != "cancelled").select("order_id")
    per_product = (t.order_lines.join(kept_orders, "order_id", "left_semi")
                   .groupBy("product_id").agg(F.sum("line_total").alias("revenue")))
    return (per_product.join(t.products.select("product_id", "category_id"), "product_id")
            .join(_categories(t), "category_id")
            .groupBy("category").agg(F.sum("revenue").cast(D20).alias("revenue")))


def _stock_status(upper: bool):
    out, low, ok = ("OUT_OF_STOCK", "LOW_STOCK", "IN_STOCK") if upper else ("out_of_stock", "low_stock", "in_stock")
    return (F.when(F.col("stock_level") == 0, out)
            .when(F.col("stock_level") <= F.col("low_stock_threshold"), low)
            .otherwise(ok))


def product_list(t: Tables, category: str | None = None) -> DataFrame:
    """Active products with stock status and revenue/units from all of their order lines.

    All lines count here, including those of cancelled or missing orders.
    """
    sold = (t.order_lines.groupBy("product_id")
            .agg(F.sum("line_total").alias("revenue"), F.sum("quantity").alias("units")))
    p = _listed_products(t)
    if category is not None:
        p = p.filter(F.col("category") == category)
    return p.join(sold, "product_id", "left").select(
        "product_id", "name", "sku", "category", "price", F.col("stock_level").alias("stock"),
        "low_stock_threshold",
        F.coalesce(F.col("revenue"), F.lit(0)).cast(D20).alias("revenue"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units_sold"),
        _stock_status(False).alias("stock_status"))


def stock_gauge(t: Tables) -> DataFrame:
    """Stock left as a percentage of stock plus units sold, banded red/amber/green."""
    pl = product_list(t)
    stock = F.col("stock").cast(DoubleType())
    whole = F.col("stock") + F.col("units_sold")
    pct = F.when(whole <= 0, F.lit(0.0)).otherwise(F.least(stock / whole.cast(DoubleType()) * 100.0, F.lit(100.0)))
    return (pl.select("product_id", pct.alias("stock_pct"))
            .withColumn("band", F.when(F.col("stock_pct") < 20, "red").when(F.col("stock_pct") < 50, "amber")
                        .otherwise("green")))


def stock_levels(t: Tables) -> DataFrame:
    """Stock status and list-price margin of every active product, lowest stock first."""
    margin = half_up(F.try_divide((F.col("price") - F.coalesce(F.col("cost_price"), F.lit(0))) * F.lit(100),
                                  F.when(F.col("price") != 0, F.col("price"))), 1, 10)
    return (_listed_products(t)
            .orderBy("stock_level", "product_id")
            .select("product_id", "sku", "name", "category", "stock_level", "low_stock_threshold",
                    _stock_status(True).alias("stock_status"), "price", "cost_price", margin.alias("margin_pct")))


def restock_top(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` active products most in need of restocking (top-k by lowest stock)."""
    return (stock_levels(t).filter(F.col("stock_status").isin("OUT_OF_STOCK", "LOW_STOCK"))
            .orderBy(F.col("stock_level").asc(), F.col("product_id").asc()).limit(n)
            .select("product_id", "sku", "name", "stock_level", "low_stock_threshold",
                    (F.col("low_stock_threshold") - F.col("stock_level")).cast("int").alias("units_needed"),
                    "stock_status"))


def stock_alert_list(t: Tables) -> DataFrame:
    """Active products at or below their low-stock threshold (catalog snapshot only)."""
    return (_listed_products(t).filter(F.col("stock_level") <= F.col("low_stock_threshold"))
            .select("product_id", "sku", "name", "category", "stock_level", "low_stock_threshold", "price",
                    F.when(F.col("stock_level") == 0, "out_of_stock").otherwise("low_stock").alias("alert_type"),
                    (F.col("low_stock_threshold") - F.col("stock_level")).cast("int").alias("units_needed")))


def alert_counts(t: Tables) -> DataFrame:
    return stock_alert_list(t).groupBy("alert_type").agg(F.count(F.lit(1)).alias("count"))


def sales_by_product(t: Tables) -> DataFrame:
    """Per product sold in kept orders: orders, units, revenue, cost, profit, margin and revenue rank."""
    per_product = (_kept_lines(t).groupBy("product_id")
                   .agg(F.count_distinct("order_id").alias("orders_containing"),
                        F.sum("quantity").cast("bigint").alias("units_sold"),
                        F.sum("line_total").cast(D20).alias("gross_revenue")))
    p = t.products.select("product_id", "sku", F.col("name").alias("product_name"), "category_id",
                          F.col("price").alias("current_price"), "cost_price",
                          F.col("stock_level").alias("current_stock"))
    cogs_exact = F.col("units_sold") * F.coalesce(F.col("cost_price"), F.lit(0))
    rows = (per_product.join(p, "product_id").join(_categories(t), "category_id")
            .withColumn("total_cogs", half_up(cogs_exact, 2))
            .withColumn("gross_profit", half_up(F.col("gross_revenue") - F.col("total_cogs"), 2))
            .withColumn("avg_sell_price", half_up(F.try_divide(F.col("gross_revenue"),
                                                                F.col("units_sold").cast(DecimalType(20, 0))), 2))
            .withColumn("margin_pct", percent_half_up(F.col("gross_profit"),
                                                      F.when(F.col("gross_revenue") != 0, F.col("gross_revenue")),
                                                      1, 10)))
    ranked = global_rank_desc(rows, "gross_revenue", "product_id", "revenue_rank")
    return ranked.select("product_id", "sku", "product_name", "category", "current_price", "orders_containing",
                         "units_sold", "gross_revenue", "avg_sell_price", "total_cogs", "gross_profit", "margin_pct",
                         "current_stock", "revenue_rank")


def sales_by_category(t: Tables) -> DataFrame:
    """Per category over kept orders, with its share of all kept line revenue."""
    kept = _kept_lines(t).select("order_id", "product_id", "quantity", "unit_price", "line_total")
    # Lines are first reduced to one row per (order, product); the hot product's lines shrink
    # map-side before the shuffle.
    per_pair = (kept.groupBy("order_id", "product_id")
                .agg(F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue"),
                     F.sum("unit_price").alias("price_sum"), F.count("unit_price").alias("price_n")))
    total = per_pair.agg(F.sum("revenue").alias("all_revenue"))
    cat_of = t.products.select("product_id", "category_id").join(_categories(t), "category_id")
    g = (per_pair.join(cat_of, "product_id")
         .groupBy("category_id", "category")
         .agg(F.count_distinct("product_id").alias("product_count"),
              F.count_distinct("order_id").alias("order_count"),
              F.sum("units").cast("bigint").alias("units_sold"),
              F.sum("revenue").cast(D20).alias("gross_revenue"),
              F.sum("price_sum").alias("price_sum"), F.sum("price_n").alias("price_n")))
    # total is one row: broadcasting it is bounded.
    return (g.crossJoin(F.broadcast(total))
            .select("category_id", "category", "product_count", "order_count", "units_sold", "gross_revenue",
                    percent_half_up(F.col("gross_revenue"), F.when(F.col("all_revenue") != 0, F.col("all_revenue")),
                                    1, 10).alias("revenue_share_pct"),
                    mean_half_up(F.col("price_sum"), F.col("price_n")).alias("avg_unit_price")))
