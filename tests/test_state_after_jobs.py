"""Tables that the jobs leave behind, against plain one-at-a-time versions."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

from shoplens import jobs
from shoplens.sources.tables import Tables
from tests import sequential


def test_carts_and_lines_after_changes(spark, odd_dir):
    t = Tables(spark, odd_dir)
    changes = {r.change_id: r for r in t.log("cart_changes").collect()}
    prices = {r.product_id: r.price for r in t.products.collect()}
    final, changed_at = {}, {}
    status = sequential.cart_replay(odd_dir)
    for c in sorted(changes.values(), key=lambda r: (r.requested_at, r.change_id)):
        if status[c.change_id][1] in ("OK", "REMOVED"):
            final[c.cart_id, c.product_id, c.variant_id] = status[c.change_id][1:]
            changed_at[c.cart_id] = c.requested_at
    stored = t.carts.collect()
    lines = Counter((*k, after, prices[k[1]]) for k, (s, after) in final.items() if s == "OK")
    lines.update((c.cart_id, i.product_id, i.variant_id, i.quantity, i.unit_price) for c in stored for i in c["items"] or []
                 if (c.cart_id, i.product_id, i.variant_id) not in final)
    assert Counter(map(tuple, jobs.cart_lines_after_changes(spark, odd_dir).collect())) == lines

    created = {changes[k].cart_id for k, v in status.items() if v[1] == "OK"} - {c.cart_id for c in stored}
    times = {c.cart_id: changed_at.get(c.cart_id, c.updated_at) for c in stored} | {c: changed_at[c] for c in created}
    got = jobs.carts_after_changes(spark, odd_dir).collect()
    assert len(got) == len(times) and {r.cart_id: r.updated_at for r in got} == times
    first_ok = {}
    for k, v in status.items():
        if v[1] == "OK":
            at = changes[k].requested_at
            first_ok[changes[k].cart_id] = min(at, first_ok.get(changes[k].cart_id, at))
    expiry = {c.cart_id: c.expires_at for c in stored} | {c: first_ok[c] + dt.timedelta(days=30) for c in created}
    assert {r.cart_id: r.expires_at for r in got} == expiry
    count, value = Counter(), defaultdict(int)
    for (cart_id, _, _, quantity, price), n in lines.items():
        count[cart_id] += n
        value[cart_id] += n * quantity * price
    assert all((r.line_count, r.cart_value) == (count[r.cart_id], value[r.cart_id]) for r in got)


def test_stock_after_cancellations(spark, odd_dir):
    t = Tables(spark, odd_dir)
    norm = lambda s: None if s is None else s.strip().lower()
    cancelled = {r.order_id for r in t.order_status_history.collect()
                 if norm(r.to_status) == "cancelled" and norm(r.from_status) != "cancelled"}
    cancelled &= {r.order_id for r in t.shop_orders.select("order_id").collect()}
    stock = {}
    for p in t.products.collect():
        stock[p.product_id, None] = (p.product_id, p.stock_level)
        stock.update({(None, v.variant_id): (p.product_id, v.stock_level) for v in p.variants})
    units = Counter()
    for r in t.order_lines.collect():
        key = (r.product_id, None) if r.variant_id is None else (None, r.variant_id)
        if r.order_id in cancelled and key in stock:
            units[key] += r.quantity
    expected = {(stock[k][0], k[1], stock[k][1], n, stock[k][1] + n) for k, n in units.items()}
    assert expected and set(map(tuple, jobs.stock_after_cancellations(spark, odd_dir).collect())) == expected


def test_accounts_after_logins(spark, odd_dir):
    t = Tables(spark, odd_dir)
    stored = {r.customer_id: r for r in t.customers.filter("account is not null").collect()}
    by_email = {r.account.email: r.customer_id for r in stored.values()}
    attempts = {r.attempt_id: (by_email.get(r.email.strip().lower()), r.attempted_at) for r in t.log("login_attempts").collect()}
    decided = jobs.login_decisions(spark, odd_dir).collect()
    assert {r.attempt_id for r in decided} == set(attempts)
    last_ok = {}
    for r in decided:
        if r.status == "OK":
            customer, at = attempts[r.attempt_id]
            last_ok[customer] = max(at, last_ok.get(customer, at))
    tried = {customer for customer, _ in attempts.values()}
    assert any(stored[c].account_id is None for c in tried if c)  # such accounts are decided like others
    got = jobs.account_state_after_logins(spark, odd_dir).collect()
    assert sorted(r.customer_id for r in got) == sorted(stored)
    for r in got:
        account = stored[r.customer_id].account
        assert (r.account_id, r.last_login_at) == (stored[r.customer_id].account_id, last_ok.get(r.customer_id, account.last_login_at))
        if r.customer_id not in tried:
            assert (r.failed_login_count, r.locked_until) == (account.failed_login_count or 0, account.locked_until)


def test_products_bought_together(spark, odd_dir):
    t = Tables(spark, odd_dir)
    kept = {r.order_id for r in t.shop_orders.collect() if r.status not in ("cancelled", "refunded")}
    held = defaultdict(set)
    for r in t.order_lines.collect():
        if r.order_id in kept:
            held[r.order_id].add(r.product_id)
    each = Counter(p for s in held.values() for p in s)
    both = Counter(pair for s in held.values() for pair in combinations(sorted(s), 2))
    got = {(r.product_a, r.product_b): r for r in jobs.products_bought_together(spark, odd_dir).collect()}
    assert {k: r.orders_together for k, r in got.items()} == both
    for (a, b), r in got.items():
        assert (r.orders_a, r.orders_b) == (each[a], each[b])
        assert abs(r.lift - both[a, b] * len(held) / (each[a] * each[b])) < 1e-9


def test_reorder_plan_beats_last_month(spark, sf_dir):
    t = Tables(spark, sf_dir)
    months = {r.order_id: r.created_at.month for r in t.shop_orders.collect() if r.created_at
              and r.created_at >= dt.datetime(2025, 11, 1) and r.created_at < dt.datetime(2026, 1, 1)
              and r.status not in ("cancelled", "refunded")}
    sold = Counter()
    for r in t.order_lines.select("order_id", "product_id", "quantity").collect():
        if r.order_id in months:
            sold[r.product_id, months[r.order_id]] += r.quantity
    plan = jobs.reorder_plan(spark, sf_dir).collect()
    real = sum(sold[r.product_id, 12] for r in plan)
    assert sum(abs(r.forecast_units - sold[r.product_id, 12]) for r in plan) <= sum(
        abs(sold[r.product_id, 11] - sold[r.product_id, 12]) for r in plan)
    assert real / 2 <= sum(r.forecast_units for r in plan) <= 2 * real
