"""Order reports: headline figures, monthly trends, order lists and exports, fulfilment queues,
order history and detail, and the money audit of stored orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shoplens.functions.money import half_up, mean_half_up, percent_half_up, tax_on
from shoplens.functions.time import DEFAULT_AS_OF, as_of_lit, calendar_days, whole_hours
from shoplens.sources.tables import Tables

D20 = DecimalType(20, 2)
OPEN_STATUSES = ("confirmed", "processing")


def _kpi_columns():
    kept = F.col("status") != "cancelled"
    kept_total = F.when(kept, F.col("order_total"))
    return [
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(kept_total).cast(D20).alias("total_revenue"),
        F.count_distinct("customer_id").alias("total_customers"),
        mean_half_up(F.sum(kept_total), F.count(kept_total)).alias("avg_order_value"),
        percent_half_up(F.count(F.when(F.col("status") == "cancelled", 1)), F.count(F.lit(1))).alias("cancel_rate"),
    ]


def overview_kpis(t: Tables) -> DataFrame:
    """One row of headline figures over all orders; revenue and average leave cancelled orders out."""
    return t.shop_orders.select("customer_id", "status", "order_total").agg(*_kpi_columns())


def monthly_revenue_current_year(t: Tables, year: int = 2025) -> DataFrame:
    """Revenue and order count per month of ``year``, cancelled orders left out.

    The year is a range on created_at so the scan can skip row groups outside it.
    """
    start = dt.datetime(year, 1, 1)
    end = dt.datetime(year + 1, 1, 1)
    o = t.shop_orders.filter(
        (F.col("created_at") >= as_of_lit(start)) & (F.col("created_at") < as_of_lit(end))
        & (F.col("status") != "cancelled"))
    return (o.groupBy(F.month("created_at").alias("month_num"))
            .agg(F.sum("order_total").cast(D20).alias("revenue"), F.count(F.lit(1)).alias("order_count"))
            .select(F.col("month_num").cast("int"),
                    F.date_format(F.make_date(F.lit(year), F.col("month_num"), F.lit(1)), "MMM").alias("month_label"),
                    "revenue", "order_count"))


def monthly_revenue(t: Tables) -> DataFrame:
    """Monthly trend over all orders, whatever their status."""
    cancelled = F.col("status") == "cancelled"
    o = t.shop_orders
    g = (o.groupBy(F.year("created_at").alias("yr"), F.month("created_at").alias("mo"))
         .agg(F.count(F.lit(1)).alias("orders"),
              F.count_distinct("customer_id").alias("unique_customers"),
              F.sum("subtotal").cast(D20).alias("gross_revenue"),
              F.sum("discount_amount").cast(D20).alias("total_discounts"),
              F.sum("order_total").cast(D20).alias("net_revenue"),
              mean_half_up(F.sum("order_total"), F.count("order_total")).alias("avg_order_value"),
              F.count(F.when(cancelled, 1)).alias("cancellations"),
              F.coalesce(F.sum(F.when(cancelled, F.col("order_total"))), F.lit(0)).cast(D20).alias("cancelled_revenue")))
    label = F.date_format(F.make_date(F.col("yr"), F.col("mo"), F.lit(1)), "MMM yyyy")
    return g.select(F.col("yr").cast("int"), F.col("mo").cast("int"), label.alias("month_label"), "orders",
                    "unique_customers", "gross_revenue", "total_discounts", "net_revenue", "avg_order_value",
                    "cancellations", "cancelled_revenue")


def orders_by_status(t: Tables) -> DataFrame:
    return t.shop_orders.groupBy("status").agg(F.count(F.lit(1)).alias("count"))


def _line_counts(t: Tables) -> DataFrame:
    """Lines and units per order, aggregated before any join (map-side partial aggregation)."""
    return (t.order_lines.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("units")))


def _payment_summary(t: Tables, payment: str | None) -> DataFrame:
    """Payments per order: how many pair with each line, and the greatest method among them."""
    p = t.payments.select("order_id", "method")
    if payment is not None:
        p = p.filter(F.col("method") == payment)
    return p.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_payments"), F.max("method").alias("payment_method"))


def _listed_orders(t: Tables, status: str | None, payment: str | None) -> DataFrame:
    """Orders with a customer and at least one line; item count = lines x payments (at least one).

    The line-payment pairing of the shop's order list is counted, never materialised.
    """
    o = t.shop_orders
    if status is not None:
        o = o.filter(F.col("status") == status)
    cust = t.customers.select("customer_id", "first_name", "last_name", "email")
    joined = (o.join(_line_counts(t), "order_id")
              .join(cust, "customer_id")
              .join(_payment_summary(t, payment), "order_id", "inner" if payment is not None else "left"))
    return joined.withColumn(
        "item_count", F.col("n_lines") * F.coalesce(F.col("n_payments"), F.lit(1)))


def order_list(t: Tables, status: str | None = None, payment: str | None = None, limit: int = 100) -> DataFrame:
    """The newest ``limit`` orders (created_at, then order_id, descending) for the order screen."""
    rows = _listed_orders(t, status, payment)
    top = rows.orderBy(F.col("created_at").desc(), F.col("order_id").desc()).limit(limit)
    return top.select(
        "order_id", "order_number",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        F.date_format("created_at", "yyyy-MM-dd").alias("order_date"),
        F.col("item_count").cast("bigint"), "order_total", "payment_method", "status")


def order_export_rows(t: Tables, status: str | None = None, payment: str | None = None) -> DataFrame:
    """Every listed order with money columns, for export; newest first, no row limit."""
    rows = _listed_orders(t, status, payment)
    return rows.orderBy(F.col("created_at").desc(), F.col("order_id").desc()).select(
        "order_number",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer"),
        "email",
        F.date_format("created_at", "yyyy-MM-dd").alias("order_date"),
        F.col("item_count").cast("bigint").alias("items"),
        F.col("subtotal"), F.col("discount_amount").alias("discount"), F.col("shipping_cost").alias("shipping"),
        F.col("tax_amount").alias("tax"), F.col("order_total").alias("total"),
        F.coalesce(F.col("payment_method"), F.lit("")).alias("payment_method"),
        "status",
        F.coalesce(F.col("tracking_number"), F.lit("")).alias("tracking"))


def processing_queue(t: Tables) -> DataFrame:
    """Open orders (confirmed or processing) waiting for fulfilment, oldest first."""
    o = t.shop_orders.filter(F.col("status").isin(*OPEN_STATUSES))
    cust = t.customers.select("customer_id", "first_name", "last_name", "email")
    ship_to = F.concat(F.col("shipping_line1"), F.lit(", "), F.col("shipping_city"), F.lit(", "),
                       F.col("shipping_country"))
    return (o.join(cust, "customer_id").join(_line_counts(t), "order_id")
            .orderBy("created_at", "order_id")
            .select("order_id", "order_number", "created_at", "status", "first_name", "last_name", "email",
                    "order_total", "shipping_method", "shipping_name", ship_to.alias("ship_to"),
                    F.col("n_lines").alias("item_count"), F.col("units").cast("bigint").alias("total_units")))


def awaiting_shipment(t: Tables, as_of: str = DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """Open orders placed more than ``hours`` before ``as_of``, with whole hours waited."""
    now = as_of_lit(as_of)
    o = t.shop_orders.filter(F.col("status").isin(*OPEN_STATUSES)
                             & (F.col("created_at") < now - F.expr(f"INTERVAL {int(hours)} HOURS")))
    cust = t.customers.select("customer_id", "first_name", "last_name")
    return o.join(cust, "customer_id").select(
        "order_id", "order_number", "created_at", "first_name", "last_name", "order_total", "status",
        whole_hours(F.col("created_at"), now).cast("bigint").alias("hours_waiting"))


def customer_order_history(t: Tables) -> DataFrame:
    """Every order of a known customer, once per payment (or once without payment)."""
    cust = t.customers.select("customer_id", "first_name", "last_name", "email")
    pay = t.payments.select("order_id", "payment_id", F.col("status").alias("payment_status"),
                            F.col("method").alias("payment_method"), "card_brand", "card_last4")
    o = t.shop_orders.join(cust, "customer_id").join(pay, "order_id", "left")
    return o.select(
        "order_id", "payment_id", "order_number", F.col("created_at").alias("order_date"), "status",
        "customer_id", "first_name", "last_name", "email", "subtotal", "discount_amount", "shipping_cost",
        "tax_amount", "order_total", "coupon_code", "shipping_method", "tracking_number", "carrier",
        "shipped_at", "delivered_at",
        calendar_days(F.col("created_at"), F.col("shipped_at")).alias("days_to_ship"),
        calendar_days(F.col("shipped_at"), F.col("delivered_at")).alias("days_to_deliver"),
        "payment_status", "payment_method", "card_brand", "card_last4")


def order_detail(t: Tables) -> DataFrame:
    """Every order line with its order, customer, sold snapshot and the product's current state."""
    cats = F.broadcast(t.categories.select("category_id", F.col("name").alias("category")))
    prods = t.products.select("product_id", "category_id", F.col("slug").alias("product_slug"),
                              F.col("stock_level").alias("current_stock")).join(cats, "category_id")
    orders = t.shop_orders.select("order_id", "order_number", "status", "created_at", "customer_id")
    cust = t.customers.select("customer_id", "first_name", "last_name", "email")
    lines = t.order_lines.select("order_item_id", "order_id", "product_id", "product_name", "sku", "quantity",
                                 "unit_price", "line_total")
    return (lines.join(prods, "product_id").join(orders, "order_id").join(cust, "customer_id")
            .select("order_id", "order_number", "status", "created_at", "first_name", "last_name", "email",
                    "order_item_id", "product_name", "sku", "quantity", "unit_price", "line_total",
                    "product_slug", "current_stock", "category"))


def order_money_audit(t: Tables) -> DataFrame:
    """One row per (order, broken pricing rule): lines, subtotal, tax, total, sign and payment."""
    lines = (t.order_lines.groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("n_lines"),
                  F.sum("line_total").alias("lines_sum"),
                  F.max(F.when(F.col("line_total") != F.col("quantity") * F.col("unit_price"), 1)).alias("bad_line")))
    paid = (t.payments.filter(F.col("status") == "captured").select("order_id", "amount"))
    o = t.shop_orders.select("order_id", "status", "subtotal", "discount_amount", "shipping_cost", "tax_amount",
                             "order_total")
    paid_ok = (o.select("order_id", "order_total").join(paid, "order_id")
               .filter(F.col("amount") == F.col("order_total"))
               .select("order_id").distinct().withColumn("paid", F.lit(True)))
    j = o.join(lines, "order_id", "left").join(paid_ok, "order_id", "left")
    rules = [
        ("NO_LINES", F.col("n_lines").isNull()),
        ("SUBTOTAL_MISMATCH", F.col("n_lines").isNotNull() & (F.col("subtotal") != F.col("lines_sum"))),
        ("LINE_MISMATCH", F.col("bad_line") == 1),
        ("TAX_MISMATCH", F.col("tax_amount") != tax_on(F.col("subtotal") - F.col("discount_amount"))),
        ("TOTAL_MISMATCH", F.col("order_total") != (F.col("subtotal") - F.col("discount_amount")
                                                    + F.col("shipping_cost") + F.col("tax_amount"))),
        ("NEGATIVE_TOTAL", F.col("order_total") < 0),
        ("UNPAID", F.col("status").isin("shipped", "delivered") & F.col("paid").isNull()),
    ]
    broken = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]))
    return j.select("order_id", F.explode(broken).alias("rule"))
