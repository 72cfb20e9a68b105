"""Record maintenance: removing repeat customer records with their links, filling declared column
defaults, and insert-if-absent loading of catalog rows."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import normal_email
from shoplens.functions.time import DEFAULT_AS_OF, as_of_lit
from shoplens.operators.rounds import until_decided
from shoplens.plans.deletes import delete_rows, linked_tables
from shoplens.plans.order_status import update_order_status, updated_orders
from shoplens.session import checkpoint_root
from shoplens.sources.tables import Tables


# --- cascade delete ----------------------------------------------------------------------------

def repeat_customers(t: Tables) -> DataFrame:
    """Customers whose normalised e-mail is held by a customer with a smaller id."""
    c = t.customers.select("customer_id", normal_email(F.col("email")).alias("norm_email"))
    first = c.groupBy("norm_email").agg(F.min("customer_id").alias("first_id"))
    return c.join(first, "norm_email").filter(F.col("customer_id") > F.col("first_id")).select("customer_id")


def delete_repeat_customers(t: Tables) -> dict[str, DataFrame]:
    """Repeat records deleted as links allow: ``outcomes``, and the customers and carts afterwards."""
    rows, done = delete_rows(linked_tables(t), "customers", repeat_customers(t))
    outcomes = done.select(F.col("row_id").cast("bigint").alias("customer_id"), "outcome",
                           F.col("removed_rows").cast("int").alias("addresses_removed"), F.col("detached_rows").alias("carts_detached"))
    return {"outcomes": outcomes, "customers": rows["customers"], "carts": rows["carts"]}


# --- column defaults ---------------------------------------------------------------------------

# Declared column defaults of the shop's schema (table -> column path -> default value).
DEFAULTS: dict[str, dict[str, object]] = {
    "customers": {"loyalty_points": 0, "preferred_currency": "USD", "marketing_opt_in": False,
                  "account.account_status": "unverified", "account.email_verified": False,
                  "account.failed_login_count": 0, "addresses.address_type": "both",
                  "addresses.country_code": "US", "addresses.is_default": False},
    "products": {"stock_level": 0, "low_stock_threshold": 5, "is_active": True, "is_featured": False,
                 "requires_shipping": True, "tax_class": "standard", "variants.price_modifier": Decimal("0.00"),
                 "variants.stock_level": 0, "variants.is_active": True},
    "carts": {"currency": "USD", "discount_amount": Decimal("0.00"), "items.quantity": 1},
    "shop_orders": {"status": "pending", "shipping_cost": Decimal("0.00"), "tax_amount": Decimal("0.00"),
                    "discount_amount": Decimal("0.00"), "currency": "USD"},
}
TIMESTAMP_DEFAULTS = ("created_at", "updated_at")  # both default to the current time


def _typed_lit(value, dtype) -> Column:
    return F.lit(value).cast(dtype)


def _fill_leaf(leaf: str, value, dtype):
    return lambda e: e.withField(leaf, F.coalesce(e[leaf], _typed_lit(value, dtype)))


def _leaf_is_null(leaf: str):
    return lambda e: e[leaf].isNull()


def with_defaults(df: DataFrame, table: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Inserted rows with every declared default filled where the value is null."""
    schema = {f.name: f.dataType for f in df.schema.fields}
    for path, value in DEFAULTS[table].items():
        head, _, leaf = path.partition(".")
        if not leaf:
            df = df.withColumn(head, F.coalesce(F.col(head), _typed_lit(value, schema[head])))
        elif head in ("account",):
            leaf_type = schema[head][leaf].dataType
            df = df.withColumn(head, F.when(F.col(head).isNotNull(), F.col(head).withField(
                leaf, F.coalesce(F.col(f"{head}.{leaf}"), _typed_lit(value, leaf_type)))))
        else:
            leaf_type = schema[head].elementType[leaf].dataType
            df = df.withColumn(head, F.transform(head, _fill_leaf(leaf, value, leaf_type)))
    for col in TIMESTAMP_DEFAULTS:
        if col in schema:
            df = df.withColumn(col, F.coalesce(F.col(col), as_of_lit(as_of)))
    return df


def filled_columns(df: DataFrame, table: str) -> Column:
    """The columns of a row that ``with_defaults`` fills, as an array of their paths."""
    found = []
    for path in [*DEFAULTS[table], *(c for c in TIMESTAMP_DEFAULTS if c in df.columns)]:
        head, _, leaf = path.partition(".")
        if not leaf:
            missing = F.col(head).isNull()
        elif head == "account":
            missing = F.col(head).isNotNull() & F.col(path).isNull()
        else:
            missing = F.exists(head, _leaf_is_null(leaf))
        found.append(F.when(missing, F.lit(path)))
    return F.filter(F.array(*found), lambda x: x.isNotNull())


def apply_column_defaults(t: Tables, as_of: str = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The stored rows inserted anew with every default filled, and orders that the status log changes with a new updated_at.

    ``changes``: one row per row that differs from what is stored: table_name, row_id, filled (columns), refreshed, updated_at.
    """
    changed = updated_orders(t, as_of, update_order_status(t)).checkpoint()
    out, changes = {}, []
    for name in DEFAULTS:
        key = t.table(name).columns[0]
        before = changed if name == "shop_orders" else t.table(name)
        out[name] = with_defaults(before, name, as_of)
        row = before.select(F.col(key), filled_columns(before, name).alias("filled"),
                            F.coalesce("updated_at", as_of_lit(as_of)).alias("updated_at"))
        refreshed = F.lit(False)
        if name == "shop_orders":
            row = row.join(t.shop_orders.select(key, F.col("updated_at").alias("stored_at")), key)
            refreshed = F.col("stored_at").isNotNull() & (F.col("updated_at") != F.col("stored_at"))
        changes.append(row.withColumn("refreshed", refreshed).where(F.col("refreshed") | (F.size("filled") > 0)).select(
            F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_id"), "filled", "refreshed", "updated_at"))
    return {"changes": reduce(DataFrame.union, changes), **out}


# --- insert-if-absent --------------------------------------------------------------------------

def insert_ignore(rows: DataFrame, keys: list[str], order: str, target: DataFrame | None = None) -> DataFrame:
    """Rows with ``inserted``: true when, taken in ``order``, none of its unique ``keys`` is held by
    the target or by an earlier inserted row.

    Decided in rounds: a row is surely inserted when no earlier row that is inserted or still
    undecided shares a key, and surely ignored when an earlier inserted row (or the target) does.
    The earliest undecided row is always decided.
    """
    checkpoint_root(rows.sparkSession)
    state = rows.withColumn("inserted", F.lit(None).cast("boolean"))
    if target is not None:
        for k in keys:
            held = target.select(k).filter(F.col(k).isNotNull()).distinct().withColumn("_held", F.lit(True))
            state = (state.join(held, k, "left")
                     .withColumn("inserted", F.when(F.col("_held"), F.lit(False)).otherwise(F.col("inserted")))
                     .drop("_held"))
    state = state.checkpoint()

    def step(state: DataFrame) -> DataFrame:
        fail, safe = F.lit(False), F.lit(True)
        cur = state
        for k in keys:
            firsts = (state.filter(F.col(k).isNotNull())
                      .groupBy(k).agg(F.min(F.when(F.col("inserted"), F.col(order))).alias(f"_ins_{k}"),
                                      F.min(F.when(F.col("inserted") | F.col("inserted").isNull(), F.col(order)))
                                      .alias(f"_pos_{k}")))
            cur = cur.join(firsts, k, "left")
            fail = fail | F.coalesce(F.col(f"_ins_{k}") < F.col(order), F.lit(False))
            safe = safe & F.coalesce(F.col(f"_pos_{k}") >= F.col(order), F.lit(True))
        decided = F.when(F.col("inserted").isNotNull(), F.col("inserted")).when(fail, F.lit(False)).when(safe, F.lit(True))
        return cur.withColumn("inserted", decided).select(*state.columns)

    return until_decided(state, F.col("inserted").isNull(), step)


def insert_ignore_catalog(t: Tables) -> dict[str, DataFrame]:
    """Catalog rows loaded into an empty catalog in id order, each only when none of its unique keys is held already.

    Keys are id, SKU and slug of products, id and slug of categories. ``rows``: table_name, row_id and whether it was inserted;
    ``categories`` and ``products``: the catalog that results.
    """
    loaded = {"categories": insert_ignore(t.categories, ["category_id", "slug"], "category_id"),
              "products": insert_ignore(t.products, ["product_id", "sku", "slug"], "product_id")}
    rows = [df.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).cast("string").alias("row_id"), "inserted")
            for name, df in loaded.items()]
    return {"rows": reduce(DataFrame.union, rows), **{name: df.where("inserted").drop("inserted") for name, df in loaded.items()}}
