"""Deleting along declared links: each kind of link, a tree, and the yearly clean-up against a plain version."""

import datetime as dt
from collections import defaultdict

import pytest

from shoplens.plans.deletes import CASCADE, DETACH, RESTRICT, Link, delete_rows, purge_old_records
from shoplens.sources.tables import Tables


def test_each_kind_of_link(spark):
    rows = {
        "area": spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, None), (5, None), (6, 5)], "area_id long, within long"),
        "shop": spark.createDataFrame([("a", 3), ("b", 4), ("c", 3)], "shop_id string, area_id long"),
        "lease": spark.createDataFrame([(10, "b")], "lease_id long, shop_id string"),
        "visit": spark.createDataFrame([(7, "a"), (8, "c"), (9, "b"), (11, None)], "visit_id long, shop_id string"),
    }
    links = (Link("area", "within", "area", CASCADE), Link("shop", "area_id", "area", CASCADE),
             Link("lease", "shop_id", "shop", RESTRICT), Link("visit", "shop_id", "shop", DETACH))
    keys = {name: f"{name}_id" for name in rows}
    left, done = delete_rows(rows, "area", spark.createDataFrame([(1,), (4,), (6,), (6,), (None,)], "area_id long"), links, keys)
    assert {tuple(r) for r in done.collect()} == {("1", "DELETED", 4, 2), ("4", "RESTRICTED", 0, 0), ("6", "DELETED", 0, 0)}
    assert {r.area_id for r in left["area"].collect()} == {4, 5} and {r.shop_id for r in left["shop"].collect()} == {"b"}
    assert {tuple(r) for r in left["visit"].collect()} == {(7, None), (8, None), (9, "b"), (11, None)}


def plain_purge(t: Tables, as_of: dt.datetime) -> set[tuple]:
    table = lambda name: {r[0]: r for r in t.table(name).collect()}
    orders, carts, customers, products, categories = map(table, ("shop_orders", "carts", "customers", "products", "categories"))
    parts = defaultdict(set)
    lines = t.order_lines.collect()
    for r in lines:
        parts[r.order_id].add(("line", r.order_item_id))
    for r in t.order_status_history.collect():
        parts[r.order_id].add(("history", r.history_id))
    paid = {r.order_id for r in t.payments.collect()}
    items = {c: [[i.product_id, i.variant_id] for i in r["items"]] for c, r in carts.items()}
    owner = {c: r.customer_id for c, r in carts.items()}
    variants = {p: {v.variant_id: v.is_active for v in r.variants} for p, r in products.items()}
    parent = {c: r.parent_id for c, r in categories.items()}
    out = set()

    def step(name, ids, held, removed, detach, drop):
        gone = [i for i in ids if i not in held]
        out.update((name, str(i), "RESTRICTED", 0, 0) for i in ids if i in held)
        counts = {i: removed(i) for i in gone}
        for i in gone:
            drop(i)
        out.update((name, str(i), "DELETED", counts[i], detach(i)) for i in gone)

    step("shop_orders", [i for i, r in orders.items() if r.status == "cancelled"], paid, lambda i: len(parts[i]), lambda i: 0, orders.pop)
    step("carts", [i for i, r in carts.items() if r.expires_at < as_of], (), lambda i: len(items.pop(i)), lambda i: 0, owner.pop)
    step("customers", [i for i, r in customers.items() if r.account_id is None], {r.customer_id for r in orders.values()},
         lambda i: len(customers[i].addresses), lambda i: sum(c == i for c in owner.values()), lambda i: None)

    def cut(v):
        hits = [i for entries in items.values() for i in entries if i[1] is not None and i[1] == v]
        for i in hits:
            i[1] = None
        return len(hits)

    retired = [(p, v) for p, vs in variants.items() for v, active in vs.items() if active is False]
    for p, v in retired:
        del variants[p][v]
        out.add(("products.variants", str(v), "DELETED", 0, cut(v)))
    named = {r.product_id for r in lines if r.order_id in orders or r.order_id not in table("shop_orders")}
    named |= {i[0] for entries in items.values() for i in entries}
    step("products", [i for i, r in products.items() if not r.is_active], named, lambda i: len(variants[i]),
         lambda i: sum(map(cut, variants[i])), products.pop)
    step("categories", [i for i, r in categories.items() if not r.is_active], {r.category_id for r in products.values()},
         lambda i: 0, lambda i: sum(c == i for c in parent.values()), parent.pop)
    return out


@pytest.fixture(scope="module")
def cleaned(spark, odd_dir):
    t = Tables(spark, odd_dir)
    return t, purge_old_records(t)


def test_clean_up_equals_a_plain_one(cleaned):
    t, out = cleaned
    got = [tuple(r) for r in out["outcomes"].collect()]
    want = plain_purge(t, dt.datetime(2026, 1, 1))
    assert len(got) == len(want) and set(got) == want


def test_second_clean_up_deletes_nothing(cleaned):
    t, out = cleaned
    for name in ("products", "carts", "customers"):
        assert out[name].schema.simpleString() == t.table(name).schema.simpleString()
    again = purge_old_records(t.with_tables(**{name: df for name, df in out.items() if name != "outcomes"}))["outcomes"]
    assert again.count() and again.where("outcome = 'DELETED'").count() == 0
