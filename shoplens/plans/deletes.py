"""Deleting rows together with everything that the declared links between tables ask for.

A link says what happens to the rows that name a deleted one: they forbid it, go with it, or lose the reference. Lists inside a
row (a cart's items, a customer's addresses, a product's variants) count as tables of their own while rows are deleted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.time import DEFAULT_AS_OF, as_of_lit
from shoplens.plans.runs import published
from shoplens.session import checkpoint_root
from shoplens.sources.tables import Tables

RESTRICT, CASCADE, DETACH = "restrict", "cascade", "detach"


@dataclass(frozen=True)
class Link:
    child: str
    column: str
    parent: str
    on_delete: str


LINKS = (
    Link("payments", "order_id", "shop_orders", RESTRICT),
    Link("order_lines", "order_id", "shop_orders", CASCADE),
    Link("order_status_history", "order_id", "shop_orders", CASCADE),
    Link("shop_orders", "customer_id", "customers", RESTRICT),
    Link("customers.addresses", "customer_id", "customers", CASCADE),
    Link("carts", "customer_id", "customers", DETACH),
    Link("carts.items", "cart_id", "carts", CASCADE),
    Link("order_lines", "product_id", "products", RESTRICT),
    Link("carts.items", "product_id", "products", RESTRICT),
    Link("products.variants", "product_id", "products", CASCADE),
    Link("carts.items", "variant_id", "products.variants", DETACH),
    Link("products", "category_id", "categories", RESTRICT),
    Link("categories", "parent_id", "categories", DETACH),
)
KEYS = {"shop_orders": "order_id", "order_lines": "order_item_id", "order_status_history": "history_id", "payments": "payment_id",
        "customers": "customer_id", "carts": "cart_id", "products": "product_id", "categories": "category_id",
        "products.variants": "variant_id", "carts.items": "entry", "customers.addresses": "entry"}  # entry: owner and place
LISTS = {"products.variants": "product_id", "carts.items": "cart_id", "customers.addresses": "customer_id"}


def linked_tables(t: Tables) -> dict[str, DataFrame]:
    """Every table that a link names; lists as one row an entry."""
    rows = {name: t.table(name) for name in KEYS if name not in LISTS}
    for name, owner in LISTS.items():
        table, column = name.split(".")
        entry = F.concat_ws(":", owner, "pos").alias("entry")
        rows[name] = rows[table].select(owner, F.posexplode(column).alias("pos", "e")).select(owner, "pos", entry, "e.*")
    return rows


def delete_rows(rows: dict[str, DataFrame], table: str, requested: DataFrame, links: tuple[Link, ...] = LINKS,
                keys: dict[str, str] = KEYS) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete the ``requested`` keys of a table as far as links allow it; returns all tables afterwards, and what was done.

    One row per requested key: row_id, outcome (DELETED, or RESTRICTED if a row that forbids it names the key or anything that
    would go with it), removed_rows (gone with it), detached_rows (rows that lost a reference).
    """
    roots = requested.select(F.col(keys[table]).alias("root")).where("root is not null").distinct().checkpoint()
    reached = {table: roots.select("root", F.col("root").alias("id"))}
    ahead = [(table, reached[table])]
    while ahead:
        name, found = ahead.pop()
        for link in _to(links, name, CASCADE):
            kids = rows[link.child].select(F.col(link.column).alias("id"), F.col(keys[link.child]).alias("kid")).join(found, "id")
            kids = kids.select("root", F.col("kid").alias("id")).distinct().checkpoint()
            if link.child in reached:  # the links lead back to a table: follow them until they find nothing new
                kids = kids.join(reached[link.child], ["root", "id"], "left_anti").checkpoint()
                if kids.isEmpty():
                    continue
                reached[link.child] = reached[link.child].union(kids).checkpoint()
            else:
                reached[link.child] = kids
            ahead.append((link.child, kids))

    none = roots.limit(0)
    forbidden = [found.join(rows[link.child].select(F.col(link.column).alias("id")), "id", "left_semi").select("root")
                 for name, found in reached.items() for link in _to(links, name, RESTRICT)]
    restricted = reduce(DataFrame.union, forbidden, none).distinct().checkpoint()
    gone = {name: found.join(restricted, "root", "left_anti").checkpoint() for name, found in reached.items()}

    left = dict(rows)
    for name, found in gone.items():
        left[name] = left[name].join(found.select(F.col("id").alias(keys[name])), keys[name], "left_anti")
    removed = [found.where("id <> root") if name == table else found for name, found in gone.items()]
    detached = []
    for name, found in gone.items():
        for link in _to(links, name, DETACH):
            child = left[link.child]
            detached.append(child.select(F.col(link.column).alias("id")).join(found, "id").select("root"))
            hit = found.select(F.col("id").alias(link.column), F.lit(True).alias("_gone")).distinct()
            left[link.child] = (child.join(hit, link.column, "left").withColumn(
                link.column, F.when(F.col("_gone").isNull(), F.col(link.column))).select(*child.columns))

    def counted(found: list[DataFrame], name: str) -> DataFrame:
        return reduce(DataFrame.union, [x.select("root") for x in found], none).groupBy("root").agg(F.count(F.lit(1)).alias(name))

    done = (roots.join(restricted.withColumn("_held", F.lit(True)), "root", "left").join(counted(removed, "removed_rows"), "root", "left")
            .join(counted(detached, "detached_rows"), "root", "left").fillna(0, ["removed_rows", "detached_rows"]))
    return left, done.select(F.col("root").cast("string").alias("row_id"), F.when(F.col("_held"), "RESTRICTED").otherwise(
        "DELETED").alias("outcome"), "removed_rows", "detached_rows")


def _to(links: tuple[Link, ...], table: str, kind: str) -> list[Link]:
    return [link for link in links if link.parent == table and link.on_delete == kind]


def with_lists(rows: dict[str, DataFrame], t: Tables) -> dict[str, DataFrame]:
    """The tables in their stored layout again, their lists made from the entries that are left."""
    out = {name: df for name, df in rows.items() if name not in LISTS}
    for name, owner in LISTS.items():
        table, column = name.split(".")
        kind = t.table(table).schema[column].dataType
        entry = F.struct("pos", F.struct(*kind.elementType.fieldNames()).alias("e"))
        lists = rows[name].groupBy(owner).agg(F.transform(F.array_sort(F.collect_list(entry)), lambda x: x["e"]).alias("_left"))
        out[table] = (out[table].join(lists, owner, "left").withColumn(column, F.when(
            F.col(column).isNotNull(), F.coalesce("_left", F.array()).cast(kind))).select(*t.table(table).columns))
    return out


def purge(t: Tables, as_of: str = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The yearly clean-up: ``outcomes`` of every requested row, and all tables afterwards.

    Cancelled orders go first, then expired carts, guest customers, and retired variants, products and categories; each step
    sees what the last one left.
    """
    checkpoint_root(t.spark)
    retired = ~F.col("is_active")
    steps = {"shop_orders": F.col("status") == "cancelled", "carts": F.col("expires_at") < as_of_lit(as_of),
             "customers": F.col("account_id").isNull(), "products.variants": retired, "products": retired, "categories": retired}
    rows, outcomes = linked_tables(t), []
    for name, condition in steps.items():
        rows, done = delete_rows(rows, name, rows[name].where(condition))
        outcomes.append(done.select(F.lit(name).alias("table_name"), *done.columns))
    return {"outcomes": reduce(DataFrame.union, outcomes), **with_lists(rows, t)}


def purge_old_records(t: Tables, as_of: str = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Run the clean-up and publish its tables together."""
    return published(t.spark, "purge", lambda: purge(t, as_of))
