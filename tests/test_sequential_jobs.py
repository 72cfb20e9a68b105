"""Order-dependent jobs equal a plain one-at-a-time replay, on the sample and on the odd tables."""


import pytest

from shoplens.plans import cart_changes, direct_orders, logins, stock_log
from shoplens.sources.tables import Tables
from tests import sequential


@pytest.fixture(params=["sample", "odd"], scope="module")
def data(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sample" else odd_dir


def test_stock_log_replay(spark, data):
    t = Tables(spark, data)
    rejects, alerts = sequential.stock_replay(data)
    got_rej = {r.movement_id: r.level_before for r in stock_log.negative_stock_rejects(t).collect()}
    got_al = {r.movement_id: r.stock_level for r in stock_log.low_stock_crossings(t).collect()}
    assert got_rej == rejects
    assert got_al == alerts
    assert all(r.level_before + r.delta < 0 for r in stock_log.negative_stock_rejects(t).collect())


def test_login_replay(spark, data):
    t = Tables(spark, data)
    expected, locks = sequential.login_replay(data)
    got = {r.attempt_id: (r.account_id, r.status, r.session_expires_at) for r in logins.login_decisions(t).collect()}
    assert got == expected
    got_locks = {r.attempt_id: (r.account_id, r.locked_until) for r in logins.account_lockouts(t).collect()}
    assert got_locks == locks


def test_cart_change_replay(spark, data):
    t = Tables(spark, data)
    got = {r.change_id: (r.cart_id, r.status, r.quantity_after) for r in cart_changes.upsert_cart_items(t).collect()}
    assert got == sequential.cart_replay(data)


def test_direct_orders(spark, data):
    t = Tables(spark, data)
    got = {r.cart_id: r.status for r in direct_orders.place_direct_orders(t).collect()}
    assert got == sequential.direct_order_replay(data)


@pytest.mark.parametrize("partitions", [1, 3, 17, 64])
def test_stock_replay_split_across_partitions(spark, odd_dir, partitions):
    """A product's movements spread over many partitions replay exactly as one sequence."""
    t = Tables(spark, odd_dir)
    rejects, alerts = sequential.stock_replay(odd_dir)
    r = stock_log.stock_replay(t, partitions=partitions)
    assert {x.movement_id: x.level_before for x in stock_log.rejects_of(r).collect()} == rejects
    assert {x.movement_id: x.stock_level for x in stock_log.alerts_of(t, r).collect()} == alerts


def test_refusal_function_matches_direct_replay():
    import random

    import numpy as np

    rnd = random.Random(3)
    for _ in range(300):
        deltas = [rnd.choice([-1, -2, -3, -5, -8, -13, -1, -2, 4, 7, 20]) for _ in range(rnd.randint(0, 60))]
        a, b, c = stock_log.compose_refusals(np.array(deltas, dtype=np.int64))
        for start in range(80):
            level = start
            for d in deltas:
                if level + d >= 0:
                    level += d
            assert stock_log.apply_pieces(a, b, c, start) == level


@pytest.mark.parametrize("partitions", [1, 5])
def test_replays_with_small_arrow_batches(spark, odd_dir, partitions):
    """Runs that cross Arrow batch boundaries inside a task keep their state."""
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        t = Tables(spark, odd_dir)
        rejects, alerts = sequential.stock_replay(odd_dir)
        r = stock_log.stock_replay(t, partitions=partitions)
        assert {x.movement_id: x.level_before for x in stock_log.rejects_of(r).collect()} == rejects
        assert {x.movement_id: x.stock_level for x in stock_log.alerts_of(t, r).collect()} == alerts
        expected, _ = sequential.login_replay(odd_dir)
        got = {x.attempt_id: (x.account_id, x.status, x.session_expires_at) for x in logins.login_decisions(t).collect()}
        assert got == expected
        got = {x.change_id: (x.cart_id, x.status, x.quantity_after) for x in cart_changes.upsert_cart_items(t).collect()}
        assert got == sequential.cart_replay(odd_dir)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)


@pytest.mark.parametrize("partitions,batch", [(1, 10000), (7, 10000), (64, 10000), (5, 29)])
def test_cart_lines_split_across_partitions(spark, odd_dir, partitions, batch):
    """Line keys cut over partitions (and Arrow batches) replay exactly as one sequence each."""
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        t = Tables(spark, odd_dir)
        applied = cart_changes.applied_changes(t, partitions=partitions)
        got = {r.change_id: (r.cart_id, r.status, r.quantity_after) for r in applied.collect()}
        assert got == sequential.cart_replay(odd_dir)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)


def test_line_function_matches_direct_replay():
    import random

    import numpy as np

    rnd = random.Random(5)
    for _ in range(400):
        stock = rnd.choice([None, 0, 3, 10, 25])
        deltas = [rnd.choice([-3, -1, 0, 1, 2, 5, 9, 30]) for _ in range(rnd.randint(0, 40))]
        pieces = cart_changes.compose_line_changes(np.array(deltas, dtype=np.int64), stock)
        for q in range(-3, 60):
            x = q
            for d in deltas:
                x = cart_changes._line_step(x, d, True, stock)[1]
            assert cart_changes.apply_line_pieces(*pieces, q) == x
