"""Plain one-at-a-time Python versions of the order-dependent jobs, to test the Spark jobs against."""

from __future__ import annotations

import datetime as dt

import duckdb


def _q(con, sql):
    return con.execute(sql).fetchall()


def stock_replay(d: str):
    con = duckdb.connect()
    mv = _q(con, f"select distinct movement_id, product_id, delta, moved_at from '{d}/stock_movements.parquet' "
                 "where variant_id is null order by product_id, moved_at, movement_id")
    pr = {r[0]: r[1:] for r in _q(con, f"select product_id, stock_level, low_stock_threshold from '{d}/products.parquet'")}
    cur, level, rejects, alerts = None, 0, {}, {}
    for mid, pid, delta, _ in mv:
        if pid not in pr:
            continue
        if pid != cur:
            cur, level = pid, pr[pid][0]
        if level + delta < 0:
            rejects[mid] = level
            continue
        before, level = level, level + delta
        if before > pr[pid][1] >= level:
            alerts[mid] = level
    return rejects, alerts


def login_replay(d: str):
    con = duckdb.connect()
    acc = {r[0]: r[1:] for r in _q(con, f"select account.email, account_id, account.account_status, "
                                        f"account.failed_login_count, account.locked_until from '{d}/customers.parquet' "
                                        "where account is not null")}
    att = _q(con, f"select distinct attempt_id, lower(trim(email)), password_ok, attempted_at from '{d}/login_attempts.parquet'")
    out, locks, by = {}, {}, {}
    for aid, em, ok, at in att:
        if em not in acc:
            out[aid] = (None, "INVALID_CREDENTIALS", None)
        else:
            by.setdefault(em, []).append((at, aid, ok))
    for em, rows in by.items():
        account_id, status, f, lk = acc[em]
        f = f or 0
        for at, aid, ok in sorted(rows):
            if lk is not None and lk > at:
                s = "ACCOUNT_LOCKED"
            elif status == "suspended":
                s = "SUSPENDED"
            elif status == "unverified":
                s = "UNVERIFIED"
            elif not ok:
                s, f = "INVALID_CREDENTIALS", f + 1
                if f >= 5 and lk is None:
                    lk = at + dt.timedelta(minutes=30)
                    locks[aid] = (account_id, lk)
            else:
                s, f, lk = "OK", 0, None
            out[aid] = (account_id, s, at + dt.timedelta(days=30) if s == "OK" else None)
    return out, locks


def cart_replay(d: str):
    con = duckdb.connect()
    prod = {r[0]: r[1:] for r in _q(con, f"select product_id, is_active, stock_level from '{d}/products.parquet'")}
    var = dict(_q(con, f"select v.variant_id, v.stock_level from (select unnest(variants) v from '{d}/products.parquet')"))
    start = {}
    for cid, pid, vid, q in _q(con, f"select cart_id, it.product_id, it.variant_id, it.quantity from "
                                    f"(select cart_id, unnest(items) it from '{d}/carts.parquet')"):
        start[(cid, pid, vid)] = start.get((cid, pid, vid), 0) + q
    by = {}
    for c in _q(con, f"select distinct change_id, cart_id, product_id, variant_id, quantity, requested_at "
                     f"from '{d}/cart_changes.parquet'"):
        by.setdefault((c[1], c[2], c[3]), []).append(c)
    out = {}
    for k, rows in by.items():
        q = start.get(k, 0)
        for change_id, cart, pid, vid, dq, _ in sorted(rows, key=lambda r: (r[5], r[0])):
            p = prod.get(pid)
            if p is None or not p[0]:
                s = "NOT_FOUND"
            else:
                stock = var[vid] if vid in var else p[1]
                if q + dq > stock:
                    s = "INSUFFICIENT_STOCK"
                elif dq <= 0:
                    s, q = "REMOVED", 0
                else:
                    s, q = "OK", q + dq
            out[change_id] = (cart, s, q)
    return out


def checkout_replay(d: str, as_of=dt.datetime(2026, 1, 1)):
    con = duckdb.connect()
    prod = {r[0]: r[1] for r in _q(con, f"select product_id, stock_level from '{d}/products.parquet'")}
    var = dict(_q(con, f"select v.variant_id, v.stock_level from (select unnest(variants) v from '{d}/products.parquet')"))
    cou = {r[0]: r[1:] for r in _q(con, f"select code, is_active, valid_from, valid_until, usage_limit, usage_count, "
                                        f"min_order_amount from '{d}/coupons.parquet'")}
    sub = dict(_q(con, f"select cart_id, sum(it.quantity*it.unit_price) from (select cart_id, unnest(items) it "
                       f"from '{d}/carts.parquet') join '{d}/products.parquet' p on p.product_id = it.product_id "
                       "and p.is_active group by 1"))
    carts = _q(con, f"select cart_id, coupon_code, items from '{d}/carts.parquet' "
                    "where checkout_requested_at is not null order by checkout_requested_at, cart_id")
    uses, out = {}, {}
    for cid, code, items in carts:
        if not items:
            out[cid] = "EMPTY_CART"
            continue
        if any(it["product_id"] in prod and it["quantity"] > (var[it["variant_id"]] if it["variant_id"] in var
                                                              else prod[it["product_id"]]) for it in items):
            out[cid] = "STOCK_ERROR"
            continue
        if code:
            c = cou.get(code)
            if c is None or not c[0] or (c[1] is not None and c[1] > as_of) or (c[2] is not None and c[2] < as_of) \
                    or (c[3] is not None and c[4] + uses.get(code, 0) >= c[3]):
                out[cid] = "INVALID_COUPON"
                continue
            if c[5] is not None and (sub.get(cid) or 0) < c[5]:
                out[cid] = "COUPON_MIN_NOT_MET"
                continue
        out[cid] = "OK"
        if code:
            uses[code] = uses.get(code, 0) + 1
        for it in items:
            if it["product_id"] in prod:
                if it["variant_id"] is None:
                    prod[it["product_id"]] -= it["quantity"]
                elif it["variant_id"] in var:
                    var[it["variant_id"]] -= it["quantity"]
    return out


def direct_order_replay(d: str):
    con = duckdb.connect()
    prod = {r[0]: list(r[1:]) for r in _q(con, f"select product_id, is_active, stock_level from '{d}/products.parquet'")}
    known = {r[0] for r in _q(con, f"select customer_id from '{d}/customers.parquet'")}
    reqs = _q(con, f"select cart_id, customer_id, items from '{d}/carts.parquet' where customer_id is not null "
                   "and len(items) > 0 order by updated_at, cart_id")
    out = {}
    for cid, cust, items in reqs:
        summed = {}
        for it in items:
            summed[it["product_id"]] = summed.get(it["product_id"], 0) + it["quantity"]
        if cust not in known:
            out[cid] = "CUSTOMER_NOT_FOUND"
        elif any(it["quantity"] < 1 for it in items):
            out[cid] = "BAD_QUANTITY"
        elif any(p not in prod or not prod[p][0] for p in summed):
            out[cid] = "PRODUCT_NOT_FOUND"
        elif any(q > prod[p][1] for p, q in summed.items()):
            out[cid] = "INSUFFICIENT_STOCK"
        else:
            out[cid] = "OK"
            for p, q in summed.items():
                prod[p][1] -= q
    return out
