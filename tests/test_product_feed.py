"""Merging a product feed into the catalog: what is taken, set aside and kept."""

import datetime as dt
from decimal import Decimal

from shoplens.plans.product_feed import merge_feed
from shoplens.sources.tables import Tables

FEED = "product_id long, sku string, name string, price double"


def merge(t, spark, rows):
    out = merge_feed(t, spark.createDataFrame(rows, FEED))
    catalog = {r.product_id: r for r in out["catalog"].collect()}
    aside = {(r.product_id, r.sku): r.reason for r in out["set_aside"].collect()}
    assert len(catalog) == out["catalog"].count()
    return out, catalog, aside


def test_merge(spark, odd_dir):
    t = Tables(spark, odd_dir)
    stored = {r.product_id: r for r in t.products.collect()}
    first, second, third, *_ = sorted(stored)
    new = max(stored) + 1
    rows = [  # made up for the test
        (first, "ignored", "New name", float(stored[first].price)), (second, "x", stored[second].name, float(stored[second].price)),
        (third, "y", stored[third].name, float("nan")), (new, "N-1", "Blue  Mug!", 2.345), (new, "N-1", "Blue  Mug!", 2.345),
        (new, "N-9", "Other row of the same product", 1.0), (new + 1, stored[first].sku, "Taken", 1.0), (new + 2, "N-1", "Same SKU", 1.0),
        (new + 3, "N-3", "", 1.0), (new + 4, "N-4", None, 1.0), (new + 5, "N-5", "Free", 0.004), (new + 6, "N-6", "Dear", 1e300),
        (new + 7, "N-7", "No price", None), (new + 8, "N-8", "Endless", float("inf")), (None, "N-0", "No id", 1.0),
        (new + 9, "N-10", "A cent", 0.005)]
    out, catalog, aside = merge(t, spark, rows)
    assert aside == {(third, "y"): "BAD_PRICE", (new, "N-9"): "REPEATED", (new + 1, stored[first].sku): "SKU_TAKEN",
                     (new + 2, "N-1"): "REPEATED", (new + 3, "N-3"): "NO_NAME", (new + 4, "N-4"): "NO_NAME", (None, "N-0"): "NO_ID",
                     **{(new + k, f"N-{k}"): "BAD_PRICE" for k in (5, 6, 7, 8)}}
    assert catalog.keys() == stored.keys() | {new, new + 9}
    now = dt.datetime(2026, 1, 1)
    mug = catalog[new]
    assert (mug.change, mug.sku, mug.slug, mug.price, mug.stock_level, mug.tax_class, mug.variants, mug.created_at) == (
        "INSERTED", "N-1", f"blue-mug-{new}", Decimal("2.35"), 0, "standard", [], now)
    assert catalog[new + 9].price == Decimal("0.01")
    assert (catalog[first].change, catalog[first].name, catalog[first].sku, catalog[first].updated_at) == (
        "UPDATED", "New name", stored[first].sku, now)
    for k in stored.keys() - {first}:
        assert catalog[k].change == "KEPT" and tuple(catalog[k][c] for c in t.products.columns) == tuple(stored[k])

    again = t.with_tables(products=out["catalog"].drop("change"))
    _, catalog, _ = merge(again, spark, rows)
    assert {r.change for r in catalog.values()} == {"KEPT"}


def test_empty_feed_and_catalog(spark, odd_dir):
    t = Tables(spark, odd_dir)
    _, catalog, aside = merge(t, spark, [])
    assert len(catalog) == t.products.count() and not aside
    nothing = t.with_tables(products=t.products.limit(0))
    _, catalog, _ = merge(nothing, spark, [(1, "A", "First", 1.0)])
    assert [r.change for r in catalog.values()] == ["INSERTED"]
