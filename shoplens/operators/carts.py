"""Cart reports and the per-cart pricing chain used by checkout.

Items live in an array column of ``carts``; they are exploded only where they must meet the
catalog, and aggregated back to one row per cart before meeting other per-cart tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType

from shoplens.functions.money import (
    FREE_SHIPPING_FROM, SHIP_EXPRESS, SHIP_OVERNIGHT, SHIP_STANDARD, dec, half_up, tax_on,
)
from shoplens.functions.time import DEFAULT_AS_OF, as_of_lit, whole_hours
from shoplens.sources.tables import Tables

D20 = DecimalType(20, 2)
D24_4 = DecimalType(24, 4)


def cart_items(t: Tables, carts: DataFrame | None = None) -> DataFrame:
    """One row per cart item entry: cart_id and the item's fields."""
    c = carts if carts is not None else t.carts
    return c.select("cart_id", F.explode("items").alias("it")).select("cart_id", "it.*")


def variants(t: Tables) -> DataFrame:
    """One row per catalog variant with its product."""
    return (t.products.select("product_id", F.explode("variants").alias("v"))
            .select("product_id", "v.variant_id", F.col("v.sku").alias("variant_sku"),
                    F.col("v.stock_level").alias("variant_stock"), F.col("v.is_active").alias("variant_active"),
                    F.lit(True).alias("is_variant")))


def item_stock(t: Tables, items: DataFrame) -> DataFrame:
    """Items of catalog products with the stock they draw on: the named variant's, else the product's.

    Adds ``stock`` and ``stock_key_variant`` (the variant id when the item names a catalog variant).
    """
    p = t.products.select("product_id", F.col("stock_level").alias("product_stock"), F.col("is_active"),
                          F.col("price").alias("product_price"), F.col("name").alias("product_name"),
                          F.col("sku").alias("product_sku"))
    v = variants(t).select("variant_id", "variant_stock", "variant_sku", "is_variant")
    j = items.join(p, "product_id").join(v, "variant_id", "left")
    return (j.withColumn("stock", F.coalesce(F.col("variant_stock"), F.col("product_stock")))
            .withColumn("stock_key_variant", F.when(F.col("is_variant"), F.col("variant_id"))))


def checkout_requests(t: Tables) -> DataFrame:
    return t.carts.filter(F.col("checkout_requested_at").isNotNull())


def cart_subtotals(t: Tables) -> DataFrame:
    """Subtotal per cart over items of active catalog products, at the stored unit price."""
    active = t.products.filter(F.col("is_active")).select("product_id")
    sums = (cart_items(t).join(active, "product_id", "left_semi")
            .groupBy("cart_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).cast(D20).alias("subtotal")))
    return t.carts.select("cart_id").join(sums, "cart_id", "left")


def cart_validity(t: Tables) -> DataFrame:
    """Each checkout cart judged alone: EMPTY_CART, STOCK_ERROR (an item over its stock) or VALID."""
    req = checkout_requests(t)
    over = (item_stock(t, cart_items(t, req)).filter(F.col("quantity") > F.col("stock"))
            .select("cart_id").distinct().withColumn("over_stock", F.lit(True)))
    return req.join(over, "cart_id", "left").select(
        "cart_id",
        F.when(F.size("items") == 0, "EMPTY_CART").when(F.col("over_stock"), "STOCK_ERROR").otherwise("VALID")
        .alias("status"))


def coupon_terms(t: Tables) -> DataFrame:
    # coupons is a fixed, small table (it does not grow with the data): broadcast is safe.
    return F.broadcast(t.coupons.select(
        F.col("code").alias("coupon_code"), "discount_type", "discount_value", "min_order_amount",
        "max_discount_cap", "usage_limit", "usage_count", "is_active", "valid_from", "valid_until"))


def coupon_valid_now(as_of: str) -> Column:
    """Coupon usable at ``as_of`` apart from its usage limit (null columns mean no coupon matched)."""
    now = as_of_lit(as_of)
    return (F.coalesce(F.col("is_active"), F.lit(False))
            & ~(F.coalesce(F.col("valid_from") > now, F.lit(False)))
            & ~(F.coalesce(F.col("valid_until") < now, F.lit(False))))


def coupon_discount_amount(subtotal: Column) -> Column:
    """Unrounded discount of a matched coupon, capped at max_discount_cap when set."""
    raw = (F.when(F.col("discount_type") == "percentage", subtotal * F.col("discount_value") / F.lit(100))
           .when(F.col("discount_type") == "fixed", F.col("discount_value"))
           .otherwise(F.lit(0)))
    capped = F.when(F.col("max_discount_cap").isNotNull(), F.least(raw, F.col("max_discount_cap"))).otherwise(raw)
    return capped.cast(D24_4)


def has_coupon() -> Column:
    return F.col("coupon_code").isNotNull() & (F.col("coupon_code") != "")


def priced_requests(t: Tables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every checkout cart with coupon status, discount, shipping, tax and total (each cart alone)."""
    req = checkout_requests(t).select("cart_id", "customer_id", "coupon_code", "shipping_method", "items",
                                      "checkout_requested_at", "shipping_address_id", "billing_address_id")
    subs = cart_subtotals(t)
    j = req.join(subs, "cart_id", "left").join(coupon_terms(t), "coupon_code", "left")
    sub0 = F.coalesce(F.col("subtotal"), F.lit(0).cast(D20))
    used_up = F.col("usage_limit").isNotNull() & (F.col("usage_count") >= F.col("usage_limit"))
    coupon_status = (F.when(~has_coupon(), F.lit(None))
                     .when(~coupon_valid_now(as_of) | F.coalesce(used_up, F.lit(False)), "INVALID_COUPON")
                     .when(F.col("min_order_amount").isNotNull() & (sub0 < F.col("min_order_amount")),
                           "COUPON_MIN_NOT_MET")
                     .otherwise("VALID"))
    return price_columns(j.withColumn("coupon_status", coupon_status).withColumn("subtotal0", sub0))


def price_columns(df: DataFrame) -> DataFrame:
    """Discount, free shipping, net, shipping, tax and total from subtotal0, coupon_status and coupon terms."""
    valid = F.coalesce(F.col("coupon_status") == "VALID", F.lit(False))
    discount = F.when(valid, coupon_discount_amount(F.col("subtotal0"))).otherwise(F.lit(0).cast(D24_4))
    free_ship = valid & (F.col("discount_type") == "free_shipping")
    df = (df.withColumn("discount", discount.cast(D24_4))
          .withColumn("free_shipping", free_ship)
          .withColumn("net", (F.col("subtotal0") - F.col("discount")).cast(D24_4)))
    method = F.lower(F.col("shipping_method"))
    shipping = (F.when(F.col("free_shipping"), dec("0.00"))
                .when(F.col("net") >= F.lit(FREE_SHIPPING_FROM), dec("0.00"))
                .when(method == "express", dec(SHIP_EXPRESS))
                .when(method == "overnight", dec(SHIP_OVERNIGHT))
                .otherwise(dec(SHIP_STANDARD)))
    df = (df.withColumn("shipping_cost", shipping.cast(DecimalType(10, 2)))
          .withColumn("discount_amount", half_up(F.col("discount"), 2))
          .withColumn("tax_amount", tax_on(F.col("subtotal0") - F.col("discount_amount")))
          .withColumn("order_total", (F.col("subtotal0") - F.col("discount_amount") + F.col("shipping_cost")
                                      + F.col("tax_amount")).cast(D20)))
    return df


def coupon_discounts(t: Tables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Coupon check of each checkout cart that typed a code; discount and free shipping when VALID."""
    p = priced_requests(t, as_of).filter(has_coupon())
    valid = F.col("coupon_status") == "VALID"
    return p.select("cart_id", F.col("coupon_status").alias("status"),
                    F.when(valid, F.col("discount")).cast(D24_4).alias("discount"),
                    F.when(valid, F.col("free_shipping")).cast(BooleanType()).alias("free_shipping"))


def shipping_costs(t: Tables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return priced_requests(t, as_of).select("cart_id", "net", "shipping_cost")


def cart_totals(t: Tables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return priced_requests(t, as_of).select(
        "cart_id", F.col("subtotal0").alias("subtotal"), "discount_amount", "shipping_cost", "tax_amount",
        "order_total")


def merge_request_lines(t: Tables) -> DataFrame:
    """Quantities of one product in one cart summed (whatever the variant) and checked against stock."""
    merged = cart_items(t).groupBy("cart_id", "product_id").agg(F.sum("quantity").cast("bigint").alias("quantity"))
    stock = t.products.select("product_id", F.col("stock_level").alias("stock"))
    return merged.join(stock, "product_id", "left").select(
        "cart_id", "product_id", "quantity", "stock",
        F.coalesce(F.col("quantity") <= F.col("stock"), F.lit(False)).alias("within_stock"))


def address_book(t: Tables) -> DataFrame:
    """One row per address entry of any customer."""
    return (t.customers.select(F.explode("addresses").alias("a"))
            .select("a.address_id", "a.full_name", "a.line1", "a.line2", "a.city", "a.state", "a.postal_code",
                    "a.country_code"))


def address_snapshots(t: Tables) -> DataFrame:
    """Shipping and billing address fields copied from the address book for each checkout cart."""
    book = address_book(t)
    ship = book.select(F.col("address_id").alias("shipping_address_id"),
                       F.col("full_name").alias("shipping_name"), F.col("line1").alias("shipping_line1"),
                       F.col("line2").alias("shipping_line2"), F.col("city").alias("shipping_city"),
                       F.col("state").alias("shipping_state"), F.col("postal_code").alias("shipping_postal"),
                       F.col("country_code").alias("shipping_country"))
    bill = book.select(F.col("address_id").alias("billing_address_id"),
                       F.col("full_name").alias("billing_name"), F.col("line1").alias("billing_line1"),
                       F.col("city").alias("billing_city"), F.col("state").alias("billing_state"),
                       F.col("postal_code").alias("billing_postal"), F.col("country_code").alias("billing_country"))
    req = checkout_requests(t).select("cart_id", "shipping_address_id", "billing_address_id")
    return (req.join(ship, "shipping_address_id", "left").join(bill, "billing_address_id", "left")
            .select("cart_id", "shipping_name", "shipping_line1", "shipping_line2", "shipping_city",
                    "shipping_state", "shipping_postal", "shipping_country", "billing_name", "billing_line1",
                    "billing_city", "billing_state", "billing_postal", "billing_country"))


def abandoned_carts(t: Tables, as_of: str = DEFAULT_AS_OF, hours: int = 1) -> DataFrame:
    """Carts with items untouched for more than ``hours`` before ``as_of``; guests included."""
    now = as_of_lit(as_of)
    c = t.carts.filter((F.size("items") > 0) & (F.col("updated_at") < now - F.expr(f"INTERVAL {int(hours)} HOURS")))
    value = F.aggregate("items", F.lit(None).cast(D20),
                        lambda acc, it: F.when(
                            (it["quantity"] * it["unit_price"]).isNull(), acc).otherwise(
                            F.coalesce(acc, F.lit(0).cast(D20)) + (it["quantity"] * it["unit_price"])).cast(D20))
    cust = t.customers.select("customer_id", "email", "first_name")
    return c.join(cust, "customer_id", "left").select(
        "cart_id", "customer_id", "email", "first_name", F.size("items").cast("bigint").alias("items"),
        value.cast(D20).alias("cart_value"), "created_at", "updated_at",
        whole_hours(F.col("updated_at"), now).cast("bigint").alias("hours_idle"))
