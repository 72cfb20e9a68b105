"""Staff-entered orders without cart or coupon, placed in request order against product stock.

Requests come from carts that have a customer and at least one item, in (updated_at, cart_id)
order; items of one product are summed. First match decides: CUSTOMER_NOT_FOUND, BAD_QUANTITY
(an item quantity below 1), PRODUCT_NOT_FOUND (unknown or inactive), INSUFFICIENT_STOCK (a summed
quantity above product stock minus what earlier OK requests took; variants ignored), else OK.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shoplens.functions.money import FREE_SHIPPING_FROM, SHIP_EXPRESS, SHIP_STANDARD, dec, tax_on
from shoplens.operators.carts import cart_items
from shoplens.operators.competition import ACCEPTED, decide_in_order
from shoplens.operators.numbering import assign_numbers
from shoplens.operators.ordering import global_row_number
from shoplens.session import checkpoint_root
from shoplens.sources.tables import Tables

D20 = DecimalType(20, 2)
ORDER_YEAR = 2026


def direct_requests(t: Tables) -> DataFrame:
    c = t.carts.filter(F.col("customer_id").isNotNull() & (F.size("items") > 0))
    return global_row_number(c.select("cart_id", "customer_id", "shipping_method", "updated_at", "items"),
                             [F.col("updated_at").asc(), F.col("cart_id").asc()], "seq")


def decide(t: Tables) -> DataFrame:
    checkpoint_root(t.spark)
    req = direct_requests(t)
    items = cart_items(t, req.select("cart_id", "items"))
    merged = items.groupBy("cart_id", "product_id").agg(F.sum("quantity").alias("qty"),
                                                        F.min("quantity").alias("min_item_qty"))
    p = t.products.select("product_id", F.col("is_active"), F.col("price"), F.col("stock_level").cast("bigint").alias("stock"))
    lines = merged.join(p, "product_id", "left").checkpoint()
    per_req = lines.groupBy("cart_id").agg(
        F.min("min_item_qty").alias("min_qty"),
        F.max(F.when(F.col("is_active").isNull() | ~F.col("is_active"), 1).otherwise(0)).alias("missing_product"),
        F.sum(F.col("price") * F.col("qty")).cast(D20).alias("subtotal"))
    known = t.customers.select("customer_id", F.lit(True).alias("known_customer"))
    st = (req.drop("items").join(known, "customer_id", "left").join(per_req, "cart_id", "left")
          .withColumn("static_status",
                      F.when(F.col("known_customer").isNull(), "CUSTOMER_NOT_FOUND")
                      .when(F.col("min_qty") < 1, "BAD_QUANTITY")
                      .when(F.col("missing_product") == 1, "PRODUCT_NOT_FOUND")))
    state = st.checkpoint()
    competing = state.where("static_status is null")
    outcomes = decide_in_order(
        competing.select(F.col("cart_id").alias("request"), "seq", F.lit(ACCEPTED).alias("known")),
        lines.select(F.col("cart_id").alias("request"), F.col("product_id").alias("stock_key"), F.col("stock").alias("room"),
                     F.col("qty").alias("needs"), F.col("qty").alias("takes"), F.lit(1).alias("refusal")))
    return state.join(outcomes.withColumnRenamed("request", "cart_id"), "cart_id", "left").withColumn(
        "status", F.coalesce("static_status", F.when(F.col("outcome") == ACCEPTED, "OK").otherwise("INSUFFICIENT_STOCK")))


def place_direct_orders(t: Tables) -> DataFrame:
    state = decide(t)
    ok = F.col("status") == "OK"
    oks = state.filter(ok).select("cart_id", "seq")
    numbered = assign_numbers(oks, F.lit(ORDER_YEAR), [F.col("seq").asc()], t.shop_orders)
    method = F.lower(F.col("shipping_method"))
    shipping = (F.when(F.col("subtotal") >= F.lit(FREE_SHIPPING_FROM), dec("0.00"))
                .when(method == "express", dec(SHIP_EXPRESS)).otherwise(dec(SHIP_STANDARD)))
    priced = (state.join(numbered.select("cart_id", "order_number"), "cart_id", "left")
              .withColumn("shipping_cost", shipping.cast(DecimalType(10, 2)))
              .withColumn("tax_amount", tax_on(F.col("subtotal")))
              .withColumn("order_total", (F.col("subtotal") + F.col("shipping_cost") + F.col("tax_amount")).cast(D20)))
    return priced.select("cart_id", "status", "order_number",
                         *[F.when(ok, F.col(c)).alias(c) for c in ("subtotal", "shipping_cost", "tax_amount", "order_total")])


def direct_order_outputs(t: Tables, decisions: DataFrame) -> dict[str, DataFrame]:
    """Orders, lines, confirmed history rows and product stock after the OK staff orders."""
    ok = decisions.filter(F.col("status") == "OK")
    req = t.carts.select("cart_id", "customer_id", "shipping_method", "updated_at", "items")
    orders = ok.join(req, "cart_id").select(
        "order_number", "customer_id", F.lit("confirmed").alias("status"), "subtotal",
        F.lit(0).cast(DecimalType(10, 2)).alias("discount_amount"), "shipping_cost", "tax_amount", "order_total",
        F.lit("USD").alias("currency"), F.coalesce(F.col("shipping_method"), F.lit("standard")).alias("shipping_method"),
        F.col("updated_at").alias("created_at"))
    merged = (cart_items(t, req.join(ok.select("cart_id"), "cart_id", "left_semi").select("cart_id", "items"))
              .groupBy("cart_id", "product_id").agg(F.sum("quantity").alias("quantity")))
    p = t.products.select("product_id", F.col("name").alias("product_name"), "sku", F.col("price").alias("unit_price"),
                          F.col("stock_level"))
    lines = (merged.join(ok.select("cart_id", "order_number"), "cart_id").join(p, "product_id")
             .select("order_number", "product_id", "product_name", "sku", F.col("quantity").cast("int").alias("quantity"),
                     "unit_price", (F.col("quantity") * F.col("unit_price")).cast(D20).alias("line_total")))
    history = orders.select("order_number", F.lit(None).cast("string").alias("from_status"),
                            F.lit("confirmed").alias("to_status"), F.lit("Order placed by staff").alias("note"),
                            F.lit("system").alias("changed_by"), "created_at")
    stock = (lines.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units_out"))
             .join(p.select("product_id", "stock_level"), "product_id")
             .select("product_id", F.col("stock_level").alias("stock_before"), "units_out",
                     (F.col("stock_level") - F.col("units_out")).alias("stock_after")))
    return {"orders": orders, "lines": lines, "history_rows": history, "stock_after": stock}
