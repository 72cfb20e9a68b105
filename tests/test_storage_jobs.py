"""Loading, appending and insert-if-absent: counts against DuckDB, re-runs and restarts."""

import duckdb
from pyspark.sql import functions as F

from shoplens.plans import maintenance, order_store
from shoplens.sources import loading
from shoplens.sources.schemas import TABLE_NAMES
from shoplens.sources.store import TableStore
from shoplens.sources.tables import Tables


def test_load_raw_tables_counts(spark, odd_dir, tmp_path):
    summary = {r.table_name: r for r in loading.load_raw_tables(spark, odd_dir, str(tmp_path / "typed")).collect()}
    con = duckdb.connect()
    assert set(summary) == set(TABLE_NAMES)
    for name in TABLE_NAMES:
        path = f"{odd_dir}/{name}.parquet"
        n, d = con.execute(f"SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM '{path}')) FROM '{path}'").fetchone()
        r = summary[name]
        assert (r.rows_read, r.distinct_rows) == (n, d)
        assert r.rows_written + r.rows_quarantined == r.distinct_rows
    store = TableStore(spark, str(tmp_path / "typed"))
    hist = store.read("order_status_history")
    assert hist.count() == summary["order_status_history"].rows_written
    bad = hist.filter(~F.col("to_status").isin("pending", "confirmed", "processing", "shipped", "delivered",
                                                 "cancelled", "refunded", "on_hold"))
    assert bad.count() == 0
    quarantined = store.read("quarantine")
    assert quarantined.count() == sum(r.rows_quarantined for r in summary.values())


def test_append_order_batch_is_idempotent(spark, odd_dir, tmp_path):
    root = str(tmp_path / "store")
    first = {r.table_name: r for r in order_store.append_order_batch(spark, odd_dir, root).collect()}
    con = duckdb.connect()
    for name, key in order_store.KEYS.items():
        keys = con.execute(f"SELECT count(DISTINCT {key}) FROM '{odd_dir}/{name}.parquet'").fetchone()[0]
        assert first[name].rows_appended == keys
    again = {r.table_name: r for r in order_store.append_order_batch(spark, odd_dir, root).collect()}
    assert all(r.rows_appended == 0 and r.rows_skipped == r.rows_in for r in again.values())
    store = TableStore(spark, root)
    for name, key in order_store.KEYS.items():
        df = store.read(name)
        assert df.count() == df.select(key).distinct().count() == first[name].rows_appended


def test_unpublished_run_leaves_store_unchanged(spark, odd_dir, tmp_path):
    root = str(tmp_path / "store")
    order_store.append_order_batch(spark, odd_dir, root)
    store = TableStore(spark, root)
    before = store.published_paths()
    # a run that stopped after staging a table but before its manifest
    store.stage("shop_orders", spark.read.parquet(f"{odd_dir}/shop_orders.parquet").limit(5), store.current_version() + 1)
    assert store.published_paths() == before


def test_insert_ignore_first_holder_wins(spark):
    # made-up catalog rows: b repeats a's sku, c repeats b's slug (b is ignored, so c goes in), d repeats c's id
    rows = spark.createDataFrame(
        [(1, "S1", "x"), (2, "S1", "y"), (3, "S2", "y"), (3, "S3", "z"), (4, None, "w"), (5, None, "v")],
        "product_id bigint, sku string, slug string").withColumn("ord", F.monotonically_increasing_id())
    got = {(r.product_id, r.sku, r.slug): r.inserted
           for r in maintenance.insert_ignore(rows, ["product_id", "sku", "slug"], "ord").collect()}
    assert got == {(1, "S1", "x"): True, (2, "S1", "y"): False, (3, "S2", "y"): True, (3, "S3", "z"): False,
                   (4, None, "w"): True, (5, None, "v"): True}


def test_insert_ignore_against_target(spark):
    target = spark.createDataFrame([(1, "S1")], "product_id bigint, sku string")
    rows = spark.createDataFrame([(2, "S1", 1), (3, "S9", 2)], "product_id bigint, sku string, ord int")
    got = {r.product_id: r.inserted for r in maintenance.insert_ignore(rows, ["product_id", "sku"], "ord", target).collect()}
    assert got == {2: False, 3: True}


def test_column_defaults_fill_nulls(spark):
    df = spark.createDataFrame([(1, None, None, None)], "order_id bigint, status string, currency string, created_at timestamp_ntz")
    full = maintenance.with_defaults(
        df.withColumn("shipping_cost", F.lit(None).cast("decimal(10,2)"))
          .withColumn("tax_amount", F.lit(None).cast("decimal(10,2)"))
          .withColumn("discount_amount", F.lit(None).cast("decimal(10,2)")), "shop_orders").first()
    assert full.status == "pending" and full.currency == "USD" and str(full.shipping_cost) == "0.00"
    assert full.created_at is not None


def test_published_tables_keep_their_columns(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    df = spark.createDataFrame([(1, "a")], "id bigint, name string")
    store.publish(1, {"t": [store.stage("t", df, 1)]})
    assert store.read("t").columns == ["id", "name"]


def test_defaults_and_refreshed_orders(spark, odd_dir):
    t = Tables(spark, odd_dir)
    # made-up gaps: a product without stock and tax class, and one variant without a price modifier
    gap = t.products.where("size(variants) > 0").orderBy("product_id").limit(1).withColumns({
        "stock_level": F.lit(None).cast("int"), "tax_class": F.lit(None).cast("string"),
        "variants": F.transform("variants", lambda v: v.withField("price_modifier", F.lit(None).cast("decimal(8,2)")))})
    out = maintenance.apply_column_defaults(t.with_tables(products=gap), "2026-01-01 00:00:00")
    rows = {(r.table_name, r.row_id): r for r in out["changes"].collect()}
    product = out["products"].first()
    filled = rows["products", str(product.product_id)].filled
    assert {"stock_level", "tax_class", "variants.price_modifier"} <= set(filled)
    assert (product.stock_level, product.tax_class, {v.price_modifier for v in product.variants}) == (0, "standard", {0})
    stored = {r.order_id: r for r in t.shop_orders.collect()}
    refreshed = {r.row_id for r in rows.values() if r.refreshed}
    watched = ["status", "shipped_at", "delivered_at", "cancelled_at", "cancel_reason"]
    changed = {str(r.order_id) for r in out["shop_orders"].collect() if stored[r.order_id].updated_at
               and any(r[c] != stored[r.order_id][c] for c in watched)}
    assert refreshed == changed and changed


def test_seed_catalog_inserts_each_key_once(spark, odd_dir):
    t = Tables(spark, odd_dir)
    twice = t.products.union(t.products.limit(3).withColumn("product_id", F.col("product_id") + 1_000_000))
    out = maintenance.insert_ignore_catalog(t.with_tables(products=twice))
    rows = out["rows"].where("table_name = 'products'")
    assert rows.where("not inserted").count() == 3 and rows.where("inserted").count() == t.products.count() == out["products"].count()
