"""The dashboard overview as one result: headline figures, this year's months, revenue by
category, orders per status and payments per method.

All sections come from one snapshot of the tables. The order-based sections (figures, months,
statuses) are one pass over shop_orders with grouping sets, rather than three scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shoplens.functions.money import mean_half_up, percent_half_up
from shoplens.operators.payments import payments_by_method
from shoplens.operators.products import category_revenue
from shoplens.sources.tables import Tables

D20 = DecimalType(20, 2)


def dashboard_overview(t: Tables, year: int = 2025) -> DataFrame:
    """Long layout: section, label, value (money or rate), count."""
    start, end = dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    o = t.shop_orders.select(
        "status", "order_total", "customer_id",
        F.when((F.col("created_at") >= F.lit(start).cast("timestamp_ntz")) & (F.col("created_at") < F.lit(end).cast("timestamp_ntz")),
               F.month("created_at")).alias("month_num"))
    kept = F.col("status") != "cancelled"
    g = o.groupingSets([[], ["status"], ["month_num"]], "status", "month_num").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(kept, 1)).alias("n_kept"),
        F.sum(F.when(kept, F.col("order_total"))).alias("kept_total"),
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.when(F.col("status") == "cancelled", 1)).alias("n_cancelled"),
        F.grouping_id().alias("gid"))
    totals = g.filter(F.col("gid") == 3)
    def kpi(label: str, value, count):
        return F.struct(F.lit(label).alias("label"), value.cast(D20).alias("value"), count.cast("bigint").alias("count"))

    none = F.lit(None)
    kpis = totals.select(F.explode(F.array(
        kpi("total_orders", none, F.col("n")),
        kpi("total_revenue", F.col("kept_total"), none),
        kpi("total_customers", none, F.col("customers")),
        kpi("avg_order_value", mean_half_up(F.col("kept_total"), F.col("n_kept")), none),
        kpi("cancel_rate", percent_half_up(F.col("n_cancelled"), F.col("n")), none),
    )).alias("k")).select(F.lit("kpi").alias("section"), "k.*")
    statuses = g.filter(F.col("gid") == 1).select(F.lit("status").alias("section"), F.col("status").alias("label"),
                                                  F.lit(None).cast(D20).alias("value"), F.col("n").alias("count"))
    months = (g.filter((F.col("gid") == 2) & F.col("month_num").isNotNull() & (F.col("n_kept") > 0))
              .select(F.lit("month").alias("section"),
                      F.date_format(F.make_date(F.lit(year), F.col("month_num"), F.lit(1)), "MMM").alias("label"),
                      F.col("kept_total").cast(D20).alias("value"), F.col("n_kept").alias("count")))
    cats = category_revenue(t).select(F.lit("category").alias("section"), F.col("category").alias("label"),
                                      F.col("revenue").alias("value"), F.lit(None).cast("bigint").alias("count"))
    methods = payments_by_method(t).select(F.lit("payment_method").alias("section"), F.col("method").alias("label"),
                                           F.lit(None).cast(D20).alias("value"), "count")
    return kpis.unionByName(months).unionByName(cats).unionByName(statuses).unionByName(methods)
