"""Further shop reports: coupon performance, fulfilment times and customer cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shoplens.functions.money import mean_half_up
from shoplens.sources.tables import Tables

D20 = DecimalType(20, 2)


def coupon_performance(t: Tables) -> DataFrame:
    """Per coupon code typed on non-cancelled orders: orders, customers, subtotal, discount given,
    revenue and average discount; the code's discount type when it names a coupon."""
    o = t.shop_orders.filter((F.col("status") != "cancelled") & F.col("coupon_code").isNotNull()
                             & (F.col("coupon_code") != ""))
    g = (o.groupBy("coupon_code")
         .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("customers"),
              F.sum("subtotal").cast(D20).alias("subtotal"), F.sum("discount_amount").cast(D20).alias("discount"),
              F.sum("order_total").cast(D20).alias("revenue"),
              mean_half_up(F.sum("discount_amount"), F.count("discount_amount")).alias("avg_discount")))
    # coupons is a fixed, small table: broadcast is safe
    types = F.broadcast(t.coupons.select(F.col("code").alias("coupon_code"), "discount_type"))
    return g.join(types, "coupon_code", "left").select(
        "coupon_code", "discount_type", "orders", "customers", "subtotal", "discount", "revenue", "avg_discount")


def fulfilment_times(t: Tables) -> DataFrame:
    """Per order month and carrier: shipped and delivered orders, mean calendar days to ship and to
    deliver (half up to cents of a day), and deliveries later than their estimated date."""
    o = t.shop_orders.filter(F.col("shipped_at").isNotNull()).select(
        F.year("created_at").cast("int").alias("yr"), F.month("created_at").cast("int").alias("mo"), "carrier",
        F.datediff(F.to_date("shipped_at"), F.to_date("created_at")).alias("ship_days"),
        F.datediff(F.to_date("delivered_at"), F.to_date("shipped_at")).alias("deliver_days"),
        (F.to_date("delivered_at") > F.col("estimated_delivery")).alias("late"))
    days = DecimalType(10, 2)
    return o.groupBy("yr", "mo", "carrier").agg(
        F.count(F.lit(1)).alias("shipped_orders"),
        mean_half_up(F.sum("ship_days"), F.count("ship_days"), 2, 10).cast(days).alias("avg_days_to_ship"),
        F.count("deliver_days").alias("delivered_orders"),
        mean_half_up(F.sum("deliver_days"), F.count("deliver_days"), 2, 10).cast(days).alias("avg_days_to_deliver"),
        F.count(F.when(F.col("late"), 1)).alias("late_deliveries"))


def customer_cohorts(t: Tables) -> DataFrame:
    """Customers grouped by the month of their first non-cancelled order; per cohort and month
    offset, how many of them ordered in that month (offset 0 is the cohort month itself)."""
    o = t.shop_orders.filter(F.col("status") != "cancelled").select(
        "customer_id", F.date_trunc("month", "created_at").alias("m"))
    active = o.distinct()  # one row per customer and month: the pairs that matter, reduced map-side
    first = active.groupBy("customer_id").agg(F.min("m").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    offs = (active.join(first, "customer_id")
            .withColumn("month_offset", (F.months_between("m", "cohort")).cast("int"))
            .groupBy("cohort", "month_offset").agg(F.count(F.lit(1)).alias("customers")))
    return (offs.join(F.broadcast(sizes), "cohort")
            .select(F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "month_offset", "customers",
                    "cohort_size"))
