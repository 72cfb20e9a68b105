"""Login decisions and account lock-outs, replayed per account in time order.

An attempt's typed e-mail (trimmed, lower-cased) names the account whose stored account e-mail
equals it. Per account, attempts run in (attempted_at, attempt_id) order starting from the stored
failure count and lock time. First match decides: no account -> INVALID_CREDENTIALS; locked
(locked_until later than the attempt) -> ACCOUNT_LOCKED; suspended / unverified account ->
SUSPENDED / UNVERIFIED; wrong password -> INVALID_CREDENTIALS, one more failure, and at five or
more failures with no lock time set, a 30-minute lock; otherwise OK, which clears failures and
lock and opens a 30-day session.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from shoplens.functions.text import normal_email
from shoplens.operators.replay import replay
from shoplens.plans import login_epochs
from shoplens.sources.tables import Tables

LOCK_AFTER_FAILURES = 5
LOCK_MINUTES = 30
SESSION_DAYS = 30

DECISION_SCHEMA = StructType([
    StructField("attempt_id", LongType()), StructField("customer_id", LongType()), StructField("account_id", LongType()),
    StructField("status", StringType()), StructField("attempted_at", TimestampNTZType()),
    StructField("session_expires_at", TimestampNTZType()), StructField("locked_until", TimestampNTZType()),
    StructField("lock_set", LongType()), StructField("failures_after", LongType()),
])


def accounts(t: Tables) -> DataFrame:
    """Accounts keyed by their stored e-mail, with the state the replay starts from (account_id may be null)."""
    c = t.customers.filter(F.col("account").isNotNull())
    return c.select(F.col("account.email").alias("account_email"), "customer_id", "account_id",
                    F.col("account.account_status").alias("account_status"),
                    F.coalesce(F.col("account.failed_login_count").cast("bigint"), F.lit(0)).alias("start_failures"),
                    F.col("account.locked_until").alias("start_locked_until"))


def with_accounts(t: Tables, attempts: DataFrame, *keep: str) -> DataFrame:
    """Attempts with the account that they name, if any, and the state its replay starts from."""
    a = attempts.select("attempt_id", "password_ok", "attempted_at", normal_email(F.col("email")).alias("account_email"), *keep)
    return a.join(accounts(t), "account_email", "left")


def _ts(v):
    return None if v is None or pd.isna(v) else pd.Timestamp(v)


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    lock_span = pd.Timedelta(minutes=LOCK_MINUTES)
    session_span = pd.Timedelta(days=SESSION_DAYS)
    cur, failures, locked = None, 0, None
    for b in batches:
        if b.empty:
            continue
        customer = b["customer_id"].tolist()
        at = b["attempted_at"].tolist()
        ok_pw = b["password_ok"].tolist()
        status_col = b["account_status"].tolist()
        f0 = b["start_failures"].tolist()
        l0 = b["start_locked_until"].tolist()
        n = len(b)
        status, expires, lock_out, lock_set, fails_out = [None] * n, [None] * n, [None] * n, [0] * n, [0] * n
        for i in range(n):
            if customer[i] != cur:
                cur, failures, locked = customer[i], int(f0[i]), _ts(l0[i])
            when = pd.Timestamp(at[i])
            if locked is not None and locked > when:
                status[i] = "ACCOUNT_LOCKED"
            elif status_col[i] == "suspended":
                status[i] = "SUSPENDED"
            elif status_col[i] == "unverified":
                status[i] = "UNVERIFIED"
            elif not ok_pw[i]:
                status[i] = "INVALID_CREDENTIALS"
                failures += 1
                if failures >= LOCK_AFTER_FAILURES and locked is None:
                    locked = when + lock_span
                    lock_set[i] = 1
            else:
                status[i] = "OK"
                failures, locked = 0, None
                expires[i] = when + session_span
            lock_out[i] = locked
            fails_out[i] = failures
        yield pd.DataFrame({
            "attempt_id": b["attempt_id"], "customer_id": b["customer_id"], "account_id": b["account_id"], "status": status,
            "attempted_at": b["attempted_at"],
            "session_expires_at": pd.Series(expires, dtype="datetime64[us]"),
            "locked_until": pd.Series(lock_out, dtype="datetime64[us]"),
            "lock_set": np.asarray(lock_set, dtype=np.int64), "failures_after": np.asarray(fails_out, dtype=np.int64)})


MAX_WALK = 1_000_000  # attempts of one account that one task may walk in order


def replayed_attempts(t: Tables, attempts: DataFrame | None = None, max_walk: int = MAX_WALK) -> DataFrame:
    """Every distinct attempt with its decision and the account state after it.

    Attempts of suspended or unverified accounts never change the state, so they are decided row
    by row. The others are walked in order per account when the largest account (counted first)
    has at most ``max_walk`` attempts; otherwise they are decided by lock epochs
    (``login_epochs``), which never gathers an account in one task. Both give the same result.
    """
    m = with_accounts(t, attempts if attempts is not None else t.log("login_attempts"))
    unmatched = _unmatched(m)
    matched = m.filter(F.col("customer_id").isNotNull())
    static = F.col("account_status").isin("suspended", "unverified")
    fixed = matched.filter(static)
    locked = F.coalesce(F.col("start_locked_until") > F.col("attempted_at"), F.lit(False))
    fixed_rows = fixed.select(
        "attempt_id", "customer_id", "account_id",
        F.when(locked, "ACCOUNT_LOCKED").when(F.col("account_status") == "suspended", "SUSPENDED")
        .otherwise("UNVERIFIED").alias("status"),
        "attempted_at", F.lit(None).cast("timestamp_ntz").alias("session_expires_at"),
        F.col("start_locked_until").alias("locked_until"), F.lit(0).cast("bigint").alias("lock_set"),
        F.col("start_failures").cast("bigint").alias("failures_after"))
    normal = matched.filter(~static | F.col("account_status").isNull())
    largest = normal.groupBy("customer_id").count().agg(F.max("count")).first()[0] or 0
    if largest <= max_walk:
        # every account is small enough for one task: walk each account's attempts in order
        decided = replay(normal, ["customer_id"], ["attempted_at", "attempt_id"], _scan, DECISION_SCHEMA)
    else:
        decided = login_epochs.decide_normal_accounts(normal.select(
            "attempt_id", "password_ok", "attempted_at", "customer_id", "account_id", "start_failures", "start_locked_until"))
    return decided.unionByName(fixed_rows).unionByName(unmatched)


def _unmatched(m: DataFrame) -> DataFrame:
    return m.filter(F.col("customer_id").isNull()).select(
        "attempt_id", "customer_id", "account_id", F.lit("INVALID_CREDENTIALS").alias("status"),
        "attempted_at", F.lit(None).cast("timestamp_ntz").alias("session_expires_at"),
        F.lit(None).cast("timestamp_ntz").alias("locked_until"), F.lit(0).cast("bigint").alias("lock_set"),
        F.lit(None).cast("bigint").alias("failures_after"))


def login_decisions(t: Tables, attempts: DataFrame | None = None) -> DataFrame:
    return replayed_attempts(t, attempts).select("attempt_id", "account_id", "status", "session_expires_at")


def locks_of(replayed: DataFrame) -> DataFrame:
    r = replayed.filter(F.col("lock_set") == 1)
    return r.select("account_id", "attempt_id", F.col("attempted_at").alias("locked_at"), "locked_until")


def account_lockouts(t: Tables, attempts: DataFrame | None = None) -> DataFrame:
    """Every lock set by the five-failure rule during the replay."""
    return locks_of(replayed_attempts(t, attempts))


def account_state_after(t: Tables, replayed: DataFrame) -> DataFrame:
    """Every account's failure count, lock time and last successful login after the replay.

    Accounts without attempts keep what is stored, and so does the last login of accounts without a successful attempt.
    """
    last = (replayed.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.max_by(F.struct("failures_after", "locked_until"), F.struct("attempted_at", "attempt_id")).alias("s"),
                 F.max(F.when(F.col("status") == "OK", F.col("attempted_at"))).alias("ok_at")))
    stored = t.customers.filter(F.col("account").isNotNull()).select("customer_id", "account_id", "account")
    return stored.join(last, "customer_id", "left").select(
        "customer_id", "account_id",
        F.coalesce("s.failures_after", "account.failed_login_count", F.lit(0)).cast("int").alias("failed_login_count"),
        F.when(F.col("s").isNotNull(), F.col("s.locked_until")).otherwise(F.col("account.locked_until")).alias("locked_until"),
        F.coalesce("ok_at", "account.last_login_at").alias("last_login_at"))


def sessions(replayed: DataFrame) -> DataFrame:
    """One session row per OK attempt."""
    return (replayed.filter(F.col("status") == "OK")
            .select("attempt_id", "account_id", F.col("attempted_at").alias("created_at"),
                    F.col("session_expires_at").alias("expires_at")))
