"""The combined shop update against its three jobs carried out one request at a time."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.plans.shop_update import update_shop
from shoplens.sources.schemas import SCHEMAS
from shoplens.sources.tables import Tables
from tests import sequential


@pytest.fixture(scope="module")
def run(spark, odd_dir):
    t = Tables(spark, odd_dir)
    return t, update_shop(t)


def test_equals_the_jobs_one_after_another(run, spark, odd_dir, tmp_path):
    """Each plain job reads the tables that the one before left."""
    t, out = run
    from shoplens.plans import cart_changes, order_status

    restored = {(r.product_id, r.variant_id): r for r in order_status.stock_after_cancellations(
        t, order_status.stock_given_back(t)).collect()}
    moves = {(r.product_id, r.variant_id): r for r in out["stock_moves"].collect()}
    assert {k: r.restored_units for k, r in moves.items() if r.restored_units} == {
        k: r.restored_units for k, r in restored.items() if r.restored_units}

    step = tmp_path / "between"
    step.mkdir()
    products = order_status.products_with_stock(t, order_status.stock_after_cancellations(t, order_status.stock_given_back(t)))
    _one_file(products, step / "products.parquet")
    for name in ("carts", "cart_changes", "coupons"):
        _one_file(t.table(name), step / f"{name}.parquet")
    now = Tables(spark, str(step))
    statuses = {r.change_id: (r.cart_id, r.status, r.quantity_after) for r in cart_changes.applied_changes(now).collect()}
    assert statuses == sequential.cart_replay(str(step))
    _one_file(cart_changes.carts_with_changes(now, cart_changes.applied_changes(now)), step / "changed.parquet")
    (step / "carts.parquet").write_bytes((step / "changed.parquet").read_bytes())
    want = sequential.checkout_replay(str(step))
    assert {r.cart_id: r.status for r in out["requests"].collect()} == want

    sold, known = Counter(), {p.product_id for p in products.collect()}
    owner = {v.variant_id: p.product_id for p in products.collect() for v in p.variants}
    for c in Tables(spark, str(step)).carts.collect():
        if want.get(c.cart_id) == "OK":
            for i in c["items"]:
                if i.product_id in known and (i.variant_id is None or i.variant_id in owner):
                    sold[owner.get(i.variant_id, i.product_id), i.variant_id] += i.quantity
    assert {k: r.sold_units for k, r in moves.items() if r.sold_units} == dict(sold)
    assert all(r.closing_stock == r.opening_stock + r.restored_units - r.sold_units for r in moves.values())


def _one_file(df, path):
    """One Parquet file, as the plain versions read it."""
    import pyarrow.parquet as pq

    pq.write_table(df.toArrow(), path)


def test_returned_units_can_be_sold(spark):
    """Rows made up for the test: the last unit of a product comes back from a cancelled order and is bought at once."""
    when = "timestamp_ntz'2025-06-01 10:00:00'"
    rows = {
        "products": f"1L product_id, 'P' name, 'S' sku, 5.00 price, 0 stock_level, 1 category_id, true is_active, {when} created_at",
        "shop_orders": "7L order_id, 'ORD-2025-00007' order_number, 3L customer_id, 'confirmed' status",
        "order_lines": "1L order_item_id, 7L order_id, 1L product_id, 1 quantity",
        "order_status_history": f"1L history_id, 7L order_id, 'confirmed' from_status, 'Cancelled ' to_status, {when} created_at",
        "carts": f"'c' cart_id, 'USD' currency, {when} checkout_requested_at, {when} updated_at, {when} expires_at, array() items",
        "cart_changes": f"1L change_id, 'c' cart_id, 1L product_id, 1 quantity, {when} requested_at",
    }
    frames = {}
    for name, schema in SCHEMAS.items():
        given = spark.sql(f"select {rows[name]}") if name in rows else spark.createDataFrame([], schema)
        frames[name] = given.select(*[(F.col(f.name) if f.name in given.columns else (
            F.array() if f.name in ("variants", "addresses") else F.lit(None))).cast(f.dataType).alias(f.name) for f in schema.fields])
    out = update_shop(Tables(spark, "none", frames))
    assert [tuple(r) for r in out["stock_moves"].collect()] == [(1, None, 0, 1, 1, 0)]
    assert {(r.order_id, r.status) for r in out["shop_orders"].collect()} == {(7, "cancelled"), (8, "confirmed")}
    line = out["new_order_lines"].first()
    assert (line.order_item_id, line.order_id, line.quantity, float(line.line_total)) == (2, 8, 1, 5.0)
    assert out["carts"].count() == 0 and out["products"].first().stock_level == 0


def test_tables_keep_their_layout(run):
    t, out = run
    for name, like in (("shop_orders", "shop_orders"), ("new_order_lines", "order_lines"), ("carts", "carts"),
                       ("new_status_history", "order_status_history"), ("products", "products"), ("coupons", "coupons")):
        assert [(f.name, f.dataType) for f in out[name].schema.fields] == [(f.name, f.dataType) for f in SCHEMAS[like].fields]
    ok = out["requests"].where("status = 'OK'").count()
    assert out["shop_orders"].count() == t.shop_orders.count() + ok == out["shop_orders"].select("order_id").distinct().count()
    assert out["new_status_history"].count() == ok
    assert out["coupons"].count() == t.coupons.count() and out["products"].count() == t.products.count()
