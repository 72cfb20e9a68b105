"""Looking up stored keys: what counts as known, and that stored keys are never shuffled."""

import re

from shoplens.plans import order_store
from shoplens.sources.key_index import KeyIndex
from shoplens.sources.store import TableStore


def test_only_named_runs_count(spark, tmp_path):
    rows = spark.createDataFrame([(k, f"m{k}") for k in range(10)], "id long, month string")
    path = str(tmp_path / "it's keys")
    with KeyIndex(spark, path, "id", "month", 4) as index:
        assert index.unknown(rows.select("id"), []).count() == 10
        index.add(rows.where("id < 3"), "a")
        index.add(rows.where("id >= 8"), "b")
    with KeyIndex(spark, path, "id", "month", 4) as index:  # declared anew over the same files
        assert {r.id for r in index.unknown(rows.select("id"), ["a"]).collect()} == set(range(3, 10))
        assert {r.id for r in index.unknown(rows.select("id"), ["a", "b"]).collect()} == set(range(3, 8))
        assert {r.id: r.month for r in index.with_value(rows.select("id"), ["b"]).collect()} == {
            k: f"m{k}" if k >= 8 else None for k in range(10)}
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("key_index_")]


def test_stored_keys_stay_where_they_are(spark, tmp_path):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with KeyIndex(spark, str(tmp_path / "keys"), "id", "month", 4) as index:
            index.add(spark.range(1000).selectExpr("id", "'m' month"), "a")
            plan = index.unknown(spark.range(900, 1100), ["a"])._jdf.queryExecution().executedPlan().toString()
            assert len(re.findall(r"Exchange ", plan)) == 1 and "Bucketed: true" in plan  # the new rows' own
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def test_lines_follow_orders_of_an_earlier_extract(spark, odd_dir, tmp_path):
    """The first extract has no lines; those of the second find the month of their stored order."""
    names = list(order_store.KEYS)
    tables = {name: spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in names}
    for part in ("first", "second"):
        for name, df in tables.items():
            keep = name == "shop_orders" if part == "first" else name != "shop_orders"
            (df if keep else df.limit(0)).coalesce(1).write.parquet(str(tmp_path / part / f"{name}.parquet"))
        order_store.append_order_batch(spark, str(tmp_path / part), str(tmp_path / "store"))
    store = TableStore(spark, str(tmp_path / "store"))
    read = {n: store.read(n, order_store._stored_schema(n), partitioned=True) for n in names}
    both = read["order_lines"].alias("l").join(read["shop_orders"].alias("o"), "order_id")
    assert both.count() and not both.where("l.order_month <> o.order_month").count()
