"""Login decisions from lock epochs equal a one-at-a-time replay on random made-up accounts with
many lock episodes, stored locks, high stored failure counts and equal timestamps."""

import datetime as dt
import random

from shoplens.plans import logins
from shoplens.sources.schemas import SCHEMAS
from shoplens.sources.tables import Tables

T0 = dt.datetime(2025, 3, 1, 8, 0, 0)


def _reference(accounts, attempts):
    out = {}
    by = {}
    for a in attempts:
        by.setdefault(a["email"], []).append(a)
    for email, rows in by.items():
        acc = accounts[email]
        f, lk = acc["failed_login_count"] or 0, acc["locked_until"]
        for a in sorted(rows, key=lambda r: (r["attempted_at"], r["attempt_id"])):
            at, lock_set = a["attempted_at"], 0
            if lk is not None and lk > at:
                s = "ACCOUNT_LOCKED"
            elif acc["account_status"] == "suspended":
                s = "SUSPENDED"
            elif acc["account_status"] == "unverified":
                s = "UNVERIFIED"
            elif not a["password_ok"]:
                s, f = "INVALID_CREDENTIALS", f + 1
                if f >= 5 and lk is None:
                    lk, lock_set = at + dt.timedelta(minutes=30), 1
            else:
                s, f, lk = "OK", 0, None
            out[a["attempt_id"]] = (s, f, lk, lock_set)
    return out


def test_epochs_match_replay_on_random_accounts(spark, sf_dir):
    rnd = random.Random(7)
    customers, accounts, attempts = [], {}, []
    aid = 1
    for i in range(40):
        status = rnd.choice(["active"] * 6 + ["locked", "suspended", "unverified", None])
        stored = rnd.choice([None, None, T0 - dt.timedelta(hours=1), T0 + dt.timedelta(minutes=rnd.randint(1, 300))])
        fails = rnd.choice([0, 0, 1, 3, 4, 5, 7])
        email = f"user{i}@example.test"  # made-up accounts for the test
        account = {"email": email, "account_status": status, "email_verified": True, "failed_login_count": fails,
                   "locked_until": stored, "last_login_at": None, "created_at": T0}
        accounts[email] = account
        customers.append({"customer_id": 1000 + i, "account_id": 5000 + i, "first_name": "A", "last_name": "B",
                          "email": email, "loyalty_points": 0, "preferred_currency": "USD", "marketing_opt_in": False,
                          "account": account, "addresses": []})
        t = T0 - dt.timedelta(minutes=30)
        hot = i < 3  # a few accounts carry most attempts, like a bot
        for _ in range(rnd.randint(300, 600) if hot else rnd.randint(0, 40)):
            t += dt.timedelta(minutes=rnd.choice([0, 0, 1, 2, 5, 11, 31, 45]))
            ok = rnd.random() < (0.08 if hot else 0.4)
            attempts.append({"attempt_id": aid, "email": f"  {email.upper()} " if rnd.random() < 0.1 else email,
                             "password_ok": ok, "attempted_at": t})
            aid += 1
    cust_df = spark.createDataFrame([tuple(c.get(n) for n in SCHEMAS["customers"].fieldNames()) for c in customers],
                                    SCHEMAS["customers"])
    att_df = spark.createDataFrame([tuple(a.get(n) for n in SCHEMAS["login_attempts"].fieldNames()) for a in attempts],
                                   SCHEMAS["login_attempts"])
    t = Tables(spark, sf_dir, {"customers": cust_df, "login_attempts": att_df})
    norm = [{**a, "email": a["email"].strip().lower()} for a in attempts]
    want = _reference(accounts, norm)
    for max_walk in (0, 10_000):  # by lock epochs, then walked per account
        got = {r.attempt_id: (r.status, r.failures_after, r.locked_until, r.lock_set)
               for r in logins.replayed_attempts(t, max_walk=max_walk).collect()}
        assert got == want
    assert sum(v[3] for v in want.values()) > 10  # the data really has many lock episodes


def test_epochs_match_replay_on_odd_tables(spark, odd_dir):
    from tests import sequential

    t = Tables(spark, odd_dir)
    expected, locks = sequential.login_replay(odd_dir)
    rows = logins.replayed_attempts(t, max_walk=0).collect()
    assert {r.attempt_id: (r.account_id, r.status, r.session_expires_at) for r in rows} == expected
    assert {r.attempt_id: (r.account_id, r.locked_until) for r in rows if r.lock_set == 1} == locks
