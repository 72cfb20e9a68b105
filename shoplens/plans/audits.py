"""Integrity audits over the stored tables: dangling references, repeated unique keys, values
missing or outside declared sets or lengths. Rules over single values are compiled to one expression a table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.sources.schemas import ENUMS, LENGTHS, NOT_NULL
from shoplens.sources.tables import Tables


def _s(col: Column) -> Column:
    return col.cast("string")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _children(t: Tables) -> dict[str, tuple[DataFrame, Column, Column]]:
    """Each link's child rows: (frame, row id, referenced value)."""
    items = t.carts.select(F.explode("items").alias("it")).select("it.*")
    return {
        "categories.parent_id": (t.categories, F.col("category_id"), F.col("parent_id")),
        "products.category_id": (t.products, F.col("product_id"), F.col("category_id")),
        "shop_orders.customer_id": (t.shop_orders, F.col("order_id"), F.col("customer_id")),
        "carts.customer_id": (t.carts, F.col("cart_id"), F.col("customer_id")),
        "order_lines.order_id": (t.order_lines, F.col("order_item_id"), F.col("order_id")),
        "payments.order_id": (t.payments, F.col("payment_id"), F.col("order_id")),
        "order_status_history.order_id": (t.order_status_history, F.col("history_id"), F.col("order_id")),
        "stock_movements.order_id": (t.stock_movements, F.col("movement_id"), F.col("order_id")),
        "order_lines.product_id": (t.order_lines, F.col("order_item_id"), F.col("product_id")),
        "stock_movements.product_id": (t.stock_movements, F.col("movement_id"), F.col("product_id")),
        "cart_changes.product_id": (t.cart_changes, F.col("change_id"), F.col("product_id")),
        "carts.items.product_id": (items, F.col("cart_item_id"), F.col("product_id")),
        "order_lines.variant_id": (t.order_lines, F.col("order_item_id"), F.col("variant_id")),
        "stock_movements.variant_id": (t.stock_movements, F.col("movement_id"), F.col("variant_id")),
        "cart_changes.variant_id": (t.cart_changes, F.col("change_id"), F.col("variant_id")),
        "carts.items.variant_id": (items, F.col("cart_item_id"), F.col("variant_id")),
        "carts.shipping_address_id": (t.carts, F.col("cart_id"), F.col("shipping_address_id")),
        "carts.billing_address_id": (t.carts, F.col("cart_id"), F.col("billing_address_id")),
        "cart_changes.cart_id": (t.cart_changes, F.col("change_id"), F.col("cart_id")),
    }


def _parents(t: Tables) -> dict[str, DataFrame]:
    """Parent key sets, one column 'key' each, keyed by the child link they serve."""
    cats = t.categories.select(F.col("category_id").alias("key"))
    custs = t.customers.select(F.col("customer_id").alias("key"))
    orders = t.shop_orders.select(F.col("order_id").alias("key"))
    prods = t.products.select(F.col("product_id").alias("key"))
    vars_ = t.products.select(F.explode("variants.variant_id").alias("key"))
    addrs = t.customers.select(F.explode("addresses.address_id").alias("key"))
    carts = t.carts.select(F.col("cart_id").alias("key"))
    target = {"categories": cats, "customers": custs, "shop_orders": orders, "products": prods,
              "variants": vars_, "addresses": addrs, "carts": carts}
    by_link = {
        "categories.parent_id": "categories", "products.category_id": "categories",
        "shop_orders.customer_id": "customers", "carts.customer_id": "customers",
        "order_lines.order_id": "shop_orders", "payments.order_id": "shop_orders",
        "order_status_history.order_id": "shop_orders", "stock_movements.order_id": "shop_orders",
        "order_lines.product_id": "products", "stock_movements.product_id": "products",
        "cart_changes.product_id": "products", "carts.items.product_id": "products",
        "order_lines.variant_id": "variants", "stock_movements.variant_id": "variants",
        "cart_changes.variant_id": "variants", "carts.items.variant_id": "variants",
        "carts.shipping_address_id": "addresses", "carts.billing_address_id": "addresses",
        "cart_changes.cart_id": "carts",
    }
    return {link: target[name] for link, name in by_link.items()}


def audit_foreign_keys(t: Tables) -> DataFrame:
    """Every stored reference (child path, child row id, value) that names no parent row."""
    parents = _parents(t)
    found = []
    for link, (frame, row_id, value) in _children(t).items():
        child = frame.select(row_id.alias("row_id_raw"), value.alias("value_raw")).filter(F.col("value_raw").isNotNull())
        keys = parents[link].distinct()
        missing = child.join(keys, child["value_raw"] == keys["key"], "left_anti")
        found.append(missing.select(F.lit(link).alias("link"), _s(F.col("row_id_raw")).alias("row_id"),
                                    _s(F.col("value_raw")).alias("value")))
    return _union(found).distinct()


FIRST_COLUMNS = {
    "categories": "category_id", "products": "product_id", "coupons": "coupon_id", "customers": "customer_id",
    "shop_orders": "order_id", "order_lines": "order_item_id", "payments": "payment_id",
    "order_status_history": "history_id", "stock_movements": "movement_id", "login_attempts": "attempt_id",
    "carts": "cart_id", "cart_changes": "change_id",
}


@dataclass(frozen=True)
class Rule:
    """What the values of one column must be. ``path`` may lead into a struct, or into the entries of a list."""

    table: str
    path: str
    name: str
    broken: Callable[[Column], Column]


DOMAINS = [*[Rule(table, path, "ENUM", lambda v, allowed=allowed: ~v.isin(*allowed)) for (table, path), allowed in ENUMS.items()],
           *[Rule(table, path, "LENGTH", lambda v, limit=limit: F.length(v) > limit) for (table, path), limit in LENGTHS.items()]]
REQUIRED = [Rule(table, path, "NOT_NULL", lambda v: v.isNull()) for table, paths in NOT_NULL.items() for path in paths]
LIST_KEYS = {"items": "cart_item_id", "addresses": "address_id", "variants": "variant_id"}
UNIQUE = {table: [key] for table, key in FIRST_COLUMNS.items()}
for _table, _paths in {"categories": ["slug"], "products": ["sku", "slug", "variants.variant_id", "variants.sku"], "coupons": ["code"],
                       "customers": ["account_id", "account.email", "addresses.address_id"], "shop_orders": ["order_number"],
                       "carts": ["items.cart_item_id"]}.items():
    UNIQUE[_table] += _paths


def _values(table: str, path: str, entry: Callable[[Column, Column], Column]) -> Column:
    """``entry(row id, value)`` of every value that a row holds at a path: one, or one for each entry of a list."""
    head, _, leaf = path.partition(".")
    if head in LIST_KEYS and leaf:
        return F.transform(head, lambda e: entry(_s(e[LIST_KEYS[head]]), e[leaf]))
    value = F.array(entry(_s(F.col(FIRST_COLUMNS[table])), F.col(path)))
    return F.when(F.col(head).isNotNull(), value) if leaf else value


def broken_rules(t: Tables, rules: list[Rule]) -> DataFrame:
    """Every value that breaks a rule, once: all rules of a table are one expression over one scan of it."""
    found = []
    for table in dict.fromkeys(rule.table for rule in rules):
        def finding(rule: Rule) -> Callable[[Column, Column], Column]:
            return lambda row_id, value: F.when(rule.broken(value), F.struct(
                row_id.alias("row_id"), F.lit(f"{table}.{rule.path}").alias("column_name"), F.lit(rule.name).alias("rule"),
                _s(value).alias("value")))
        of_row = F.concat(*[F.coalesce(_values(table, rule.path, finding(rule)), F.array()) for rule in rules if rule.table == table])
        found.append(t.table(table).select(F.explode(F.filter(of_row, lambda x: x.isNotNull())).alias("x"))
                     .select(F.lit(table).alias("table_name"), "x.*"))
    return _union(found).distinct()


def audit_domains(t: Tables) -> DataFrame:
    """Stored values outside their declared value sets (ENUM) or longer than declared (LENGTH)."""
    return broken_rules(t, DOMAINS)


def audit_required_values(t: Tables) -> DataFrame:
    """Nulls in columns that are declared NOT NULL."""
    return broken_rules(t, REQUIRED).drop("value")


def audit_unique_keys(t: Tables) -> DataFrame:
    """Values of declared unique keys that occur more than once, with their count; every table is scanned once."""
    found = []
    for table, paths in UNIQUE.items():
        keys = [_values(table, path, lambda _, value, path=path: F.struct(F.lit(f"{table}.{path}").alias("key_name"),
                                                                         _s(value).alias("key_value"))) for path in paths]
        if table == "carts":  # a null in any part makes the whole null, which is never a repeat
            keys.append(F.transform("items", lambda e: F.struct(
                F.lit("carts.items(cart_id,product_id,variant_id)").alias("key_name"),
                F.concat("cart_id", F.lit("|"), _s(e["product_id"]), F.lit("|"), _s(e["variant_id"])).alias("key_value"))))
        found.append(t.table(table).select(F.explode(F.concat(*[F.coalesce(k, F.array()) for k in keys])).alias("k")).select("k.*"))
    return (_union(found).where("key_value is not null").groupBy("key_name", "key_value")
            .agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1"))
