"""Closing stock month by month against one replay of the whole log."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.plans import stock_close
from shoplens.session import scratch_dir
from shoplens.sources.store import TableStore
from shoplens.sources.tables import Tables
from tests import sequential


@pytest.fixture(scope="module")
def closed(spark, sf_dir):
    t, books = Tables(spark, sf_dir), scratch_dir(spark, "books")
    return t, books, [r.asDict() for r in stock_close.close_months(t, books).collect()]


def test_months_follow_from_each_other(closed):
    t, _, rows = closed
    months = stock_close.months_of_log(t)
    stock = {r.product_id: r.stock_level for r in t.products.collect()}
    assert {(r["product_id"], r["month"]) for r in rows} == {(p, m) for p in stock for m in months} and len(rows) == len(
        stock) * len(months)
    level = dict(stock)
    for r in sorted(rows, key=lambda r: r["month"]):
        assert r["opening_level"] == level[r["product_id"]]
        level[r["product_id"]] = r["closing_level"]
        assert r["closing_level"] == r["opening_level"] + r["units_in"] - r["units_out"] >= 0


def test_equals_one_replay_of_the_whole_log(closed, spark, sf_dir):
    t, books, rows = closed
    rejects, alerts = sequential.stock_replay(sf_dir)
    moves = {r.movement_id: r for r in t.log("stock_movements").collect()}
    key = lambda m: (moves[m].product_id, f"{moves[m].moved_at:%Y-%m}")
    assert {(r["product_id"], r["month"]): r["alerts"] for r in rows if r["alerts"]} == Counter(map(key, alerts))
    assert {(r["product_id"], r["month"]): r["refused_movements"] for r in rows if r["refused_movements"]} == Counter(
        map(key, rejects))
    store = TableStore(spark, books)
    assert {r.movement_id: r.stock_level for r in store.read("alerts").collect()} == alerts
    assert {r.movement_id: r.level_before for r in store.read("rejects").collect()} == rejects


def test_closing_again_changes_nothing(closed, spark, sf_dir):
    t, books, rows = closed
    store = TableStore(spark, books)
    before = store.published_paths()
    assert not stock_close.close_month(t, books, rows[0]["month"])
    stock_close.close_months(t, books)
    assert store.published_paths() == before
    log = store.read("alerts").count()
    jobs.low_stock_crossings(spark, sf_dir, books)
    assert store.read("alerts").count() == log > 0


def test_months_are_closed_in_order(spark, odd_dir):
    t = Tables(spark, odd_dir)
    first = stock_close.months_of_log(t)[0]
    books = scratch_dir(spark, "books")
    assert stock_close.close_month(t, books, first)
    with pytest.raises(ValueError):
        stock_close.close_month(t, books, stock_close.month_after(stock_close.month_after(first)))
    assert stock_close.month_after("2025-12") == "2026-01" and stock_close.month_after("2025-09") == "2025-10"


def test_no_movements(spark, odd_dir):
    t = Tables(spark, odd_dir)
    t = t.with_tables(stock_movements=t.stock_movements.where(F.lit(False)))
    assert stock_close.close_months(t, scratch_dir(spark, "books")).collect() == []
