"""The order status-change log applied to the order snapshot.

The log may hold copies of a row, which change no least or last value and so are not removed first.
to_status is trimmed and lower-cased, so ' Shipped' counts as shipped. Everything here is an aggregation per order: the last
change (by created_at, then history_id; rows without a time sort first, as SQL sorts NULLs first
ascending) sets the status, the first change into shipped / delivered / cancelled sets those
times, and a change into cancelled from another status gives the order's units back to stock
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import strip_blanks
from shoplens.functions.time import as_of_lit
from shoplens.operators.stock import stock_keys
from shoplens.sources.tables import Tables


def normalised_changes(t: Tables, history: DataFrame | None = None) -> DataFrame:
    h = history if history is not None else t.table("order_status_history")
    return (h.withColumn("to_status", F.lower(strip_blanks(F.col("to_status"))))
            .withColumn("from_norm", F.lower(strip_blanks(F.col("from_status")))))


def _first_time(status: str):
    return F.min(F.when(F.col("to_status") == status, F.col("created_at")))


def order_status_times(t: Tables, history: DataFrame | None = None) -> DataFrame:
    """First shipped, delivered and cancelled time of every order present in the log."""
    h = normalised_changes(t, history)
    return h.groupBy("order_id").agg(_first_time("shipped").alias("shipped_at"),
                                     _first_time("delivered").alias("delivered_at"),
                                     _first_time("cancelled").alias("cancelled_at"))


def _per_order(h: DataFrame) -> DataFrame:
    order_key = F.struct("created_at", "history_id")
    into_cancel = (F.col("to_status") == "cancelled") & (
        F.col("from_norm").isNull() | (F.col("from_norm") != "cancelled"))
    return h.groupBy("order_id").agg(
        F.max_by("to_status", order_key).alias("last_status"),
        _first_time("shipped").alias("first_shipped"),
        _first_time("delivered").alias("first_delivered"),
        _first_time("cancelled").alias("first_cancelled"),
        F.max_by(F.when(F.col("to_status") == "cancelled", F.struct(F.col("note").alias("note"))),
                 F.when(F.col("to_status") == "cancelled", order_key)).alias("last_cancel"),
        F.max(F.when(into_cancel, F.lit(1))).alias("enters_cancel"))


def per_order_changes(t: Tables, history: DataFrame | None = None) -> DataFrame:
    """The log reduced to one row per order (last status, first times, last cancel note, cancel entry)."""
    return _per_order(normalised_changes(t, history))


def update_order_status(t: Tables, history: DataFrame | None = None, per: DataFrame | None = None) -> DataFrame:
    """Order snapshot after the log: status, first fulfilment times, cancel reason, restored units."""
    per = per if per is not None else per_order_changes(t, history)
    units = t.order_lines.groupBy("order_id").agg(F.sum("quantity").alias("units"))
    o = t.shop_orders.select("order_id", "status", "shipped_at", "delivered_at", "cancelled_at", "cancel_reason")
    j = o.join(per, "order_id", "left").join(units, "order_id", "left")
    return j.select(
        "order_id",
        F.coalesce(F.col("last_status"), F.col("status")).alias("status"),
        F.coalesce(F.col("shipped_at"), F.col("first_shipped")).alias("shipped_at"),
        F.coalesce(F.col("delivered_at"), F.col("first_delivered")).alias("delivered_at"),
        F.coalesce(F.col("cancelled_at"), F.col("first_cancelled")).alias("cancelled_at"),
        F.when(F.col("last_cancel").isNotNull(), F.col("last_cancel.note")).otherwise(F.col("cancel_reason"))
        .alias("cancel_reason"),
        F.when(F.col("enters_cancel") == 1, F.coalesce(F.col("units"), F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("restored_units"))


def stock_given_back(t: Tables, history: DataFrame | None = None, per: DataFrame | None = None) -> DataFrame:
    """Units returned per stock key by orders that enter cancelled in the log, once per order."""
    per = per if per is not None else per_order_changes(t, history)
    per = per.filter(F.col("enters_cancel") == 1).select("order_id")
    orders = t.shop_orders.select("order_id").join(per, "order_id", "left_semi")
    return (t.order_lines.join(orders, "order_id", "left_semi")
            .groupBy("product_id", "variant_id").agg(F.sum("quantity").cast("bigint").alias("restored_units")))


def stock_after_cancellations(t: Tables, given_back: DataFrame) -> DataFrame:
    """Stock of each product or variant before and after the units of ``stock_given_back`` return to it.

    A line that names a variant returns to that variant, whichever product owns it; unknown products and variants take nothing.
    """
    units = F.sum("restored_units").cast("bigint").alias("restored_units")
    own = given_back.filter(F.col("variant_id").isNull()).groupBy("product_id").agg(units)
    of_variant = given_back.filter(F.col("variant_id").isNotNull()).groupBy("variant_id").agg(units)
    keys = stock_keys(t)
    found = (keys.filter(F.col("variant_id").isNull()).join(own, "product_id")
             .unionByName(keys.filter(F.col("variant_id").isNotNull()).join(of_variant, "variant_id")))
    return found.select("product_id", "variant_id", F.col("opening_stock").cast("int").alias("stock_before"), "restored_units",
                        (F.col("opening_stock").cast("bigint") + F.col("restored_units")).alias("stock_after"))


def products_with_stock(t: Tables, stock: DataFrame) -> DataFrame:
    """The products table with the new stock of ``stock_after_cancellations`` in its products and their variants."""
    new = stock.groupBy("product_id").agg(
        F.max(F.when(F.col("variant_id").isNull(), F.col("stock_after"))).alias("own"),
        F.map_from_entries(F.collect_set(F.when(F.col("variant_id").isNotNull(), F.struct("variant_id", "stock_after"))))
        .alias("of_variant"))
    j = t.products.join(new, "product_id", "left")
    changed = F.transform("variants", lambda v: v.withField("stock_level", F.coalesce(
        F.try_element_at("of_variant", v["variant_id"]).cast("int"), v["stock_level"])))
    return (j.withColumn("stock_level", F.coalesce(F.col("own").cast("int"), F.col("stock_level")))
            .withColumn("variants", changed).select(*t.products.columns))


def updated_orders(t: Tables, as_of: str, upd: DataFrame) -> DataFrame:
    """The order snapshot with the log applied (``upd`` from update_order_status); updated_at moves
    to ``as_of`` on changed orders."""
    cols = ["status", "shipped_at", "delivered_at", "cancelled_at", "cancel_reason"]
    new = upd.select("order_id", F.struct(*cols).alias("_new"))
    changed = ~F.struct(*cols).eqNullSafe(F.col("_new"))
    return t.shop_orders.join(new, "order_id", "left").withColumns({
        **{c: F.col(f"_new.{c}") for c in cols},
        "updated_at": F.when(changed, as_of_lit(as_of)).otherwise(F.col("updated_at"))}).select(*t.shop_orders.columns)
