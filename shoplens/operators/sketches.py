"""Approximate answers for very large order histories.

Distinct customers per month use HyperLogLog++ (``approx_count_distinct``), whose sketch is the
same whatever the row order or repeats. Top products by units are computed exactly: per-product
partial sums are merged in one shuffle of at most (products x partitions) rows and a top-k keeps
20 rows per task, which is already cheaper than a sketch and has no error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.tables import Tables

RELATIVE_ERROR = 0.01  # HLL++ relative standard deviation for the monthly estimate


def approx_monthly_customers(t: Tables, rsd: float = RELATIVE_ERROR) -> DataFrame:
    o = t.shop_orders
    return (o.groupBy(F.year("created_at").cast("int").alias("yr"), F.month("created_at").cast("int").alias("mo"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_approx")))


def approx_top_products(t: Tables, n: int = 20) -> DataFrame:
    kept = t.shop_orders.filter(~F.col("status").isin("cancelled", "refunded")).select("order_id")
    units = (t.order_lines.join(kept, "order_id", "left_semi").groupBy("product_id")
             .agg(F.sum("quantity").cast("double").alias("units_approx")))
    return units.orderBy(F.col("units_approx").desc(), F.col("product_id").asc()).limit(n)
