"""Login decisions without holding an account's attempts in one task.

Between two effective successful logins (resets) the rule is closed-form: failures count up, the
failure that brings the count to five (with no lock time set) sets a 30-minute lock, attempts
inside the lock are ACCOUNT_LOCKED, and after it failures still count but cannot lock again until
the next successful login, which is then the first success at or after the lock's end. So the only
sequential part is which successes are effective resets. For every success (and each account's
start) the next reset is computed from per-account counts; resets reachable from the start are
found by doubling the links (each round doubles the chain covered); statuses, locks and failure
counts then follow per attempt. All steps are joins and bucketed running sums keyed by
(account, position), so an account holding a large share of the attempts is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ordering import global_row_number
from shoplens.operators.replay import running_sum_before

LOCK_AFTER_FAILURES = 5
LOCK_MINUTES = 30
SESSION_DAYS = 30
DAY = 86_400 * 1_000_000 * 2  # in half microseconds, the unit in which successes and lock ends are put in order


def _lock_span():
    return F.expr(f"INTERVAL {LOCK_MINUTES} MINUTES")


def _session_span():
    return F.expr(f"INTERVAL {SESSION_DAYS} DAYS")


def _micros(col: str):
    """Microseconds since 1970-01-01 of a zone-less timestamp, without going through a time zone."""
    c = F.col(col)
    clock = (F.hour(c) * 3600 + F.minute(c) * 60).cast("decimal(20,6)") + F.date_part(F.lit("SECOND"), c)
    return (F.unix_date(F.to_date(c)).cast("decimal(24,6)") * 86400 + clock) * 1_000_000


def decide_normal_accounts(m: DataFrame) -> DataFrame:
    """Decisions for attempts of accounts whose status lets the password decide (active, locked or
    unset). ``m``: attempt_id, password_ok, attempted_at, customer_id, account_id, start_failures,
    start_locked_until. Returns the replay layout of ``shoplens.plans.logins``."""
    a = global_row_number(m, [F.col("customer_id"), F.col("attempted_at"), F.col("attempt_id")], "seq")
    a = a.withColumn("is_ok", F.col("password_ok").cast("int")).withColumn("is_fail", 1 - F.col("is_ok"))
    a = running_sum_before(a, ["customer_id"], "seq", ["is_ok", "is_fail"], ["ok_before", "fail_before"]).checkpoint()

    oks = a.filter(F.col("is_ok") == 1).select(
        "customer_id", F.col("ok_before").alias("node"), F.col("seq").alias("node_seq"),
        F.col("fail_before").alias("fails_at_node"))
    fails = a.filter(F.col("is_fail") == 1).select(
        "customer_id", F.col("fail_before").alias("fail_idx"), F.col("seq").alias("fail_seq"),
        F.col("attempted_at").alias("fail_at"))
    totals = a.groupBy("customer_id").agg(
        F.sum("is_fail").alias("n_fail"), F.sum("is_ok").alias("n_ok"),
        F.first("start_failures").alias("f0"), F.first("start_locked_until").alias("l0"))

    # every candidate reset: the account start (node -1) and each success (node = its success index)
    start = totals.select(
        "customer_id", F.lit(-1).cast("bigint").alias("node"), F.lit(0).cast("bigint").alias("fails_at_node"),
        # failures needed for a lock: five counting the stored ones; none while a lock time is stored
        F.when(F.col("l0").isNull(), F.greatest(F.lit(LOCK_AFTER_FAILURES) - F.col("f0"), F.lit(1)))
        .alias("needed"), "l0")
    nodes = (oks.select("customer_id", "node", "fails_at_node", F.lit(LOCK_AFTER_FAILURES).cast("bigint").alias("needed"),
                        F.lit(None).cast("timestamp_ntz").alias("l0"))
             .unionByName(start.select("customer_id", "node", "fails_at_node", F.col("needed").cast("bigint"), "l0")))
    nodes = (nodes.join(totals.select("customer_id", "n_fail", "n_ok"), "customer_id")
             .join(oks.select("customer_id", (F.col("node") - 1).alias("node"),
                              F.col("fails_at_node").alias("fails_at_next_ok")), ["customer_id", "node"], "left"))
    # failures in the run after the node, up to the next success
    run_fails = F.coalesce(F.col("fails_at_next_ok"), F.col("n_fail")) - F.col("fails_at_node")
    nodes = nodes.withColumn(
        "lock_idx", F.when(F.col("needed").isNotNull() & (run_fails >= F.col("needed")),
                           F.col("fails_at_node") + F.col("needed") - 1))
    nodes = (nodes.join(fails.withColumnRenamed("fail_idx", "lock_idx"), ["customer_id", "lock_idx"], "left")
             .withColumn("lock_until", F.when(F.col("fail_at").isNotNull(), F.col("fail_at") + _lock_span())
                         .otherwise(F.col("l0"))))
    # next reset: the first success at or after lock_until when locked, else the next success
    probes = nodes.filter(F.col("lock_until").isNotNull()).select(
        "customer_id", "node", (_micros("lock_until") * 2).cast("long").alias("ord"), F.lit(0).alias("c"))
    ok_marks = a.filter(F.col("is_ok") == 1).select("customer_id", F.lit(None).cast("bigint").alias("node"),
                                                   (_micros("attempted_at") * 2 + 1).cast("long").alias("ord"), F.lit(1).alias("c"))
    counted = running_sum_before(probes.unionByName(ok_marks), ["customer_id"], "ord", "c", "oks_before", DAY)
    after_lock = counted.filter(F.col("c") == 0).select("customer_id", "node", F.col("oks_before").alias("after_lock"))
    nodes = (nodes.join(after_lock, ["customer_id", "node"], "left")
             .withColumn("next", F.when(F.col("lock_until").isNotNull(), F.col("after_lock"))
                         .otherwise(F.col("node") + 1))
             .withColumn("next", F.when(F.col("next") < F.col("n_ok"), F.col("next")))
             .select("customer_id", "node", "next", "lock_idx", "fail_seq", "lock_until")
             .checkpoint())

    # resets reachable from each start, by doubling the covered part of the chain each round
    reach = nodes.filter(F.col("node") == -1).select("customer_id", "node")
    jump = nodes.select("customer_id", "node", F.col("next").alias("to"))
    while True:
        step = (reach.join(jump, ["customer_id", "node"]).filter(F.col("to").isNotNull())
                .select("customer_id", F.col("to").alias("node")))
        grown = reach.unionByName(step).distinct().checkpoint()
        if grown.count() == reach.count():
            break
        reach = grown
        # two steps of the current jump: a link to the end stays at the end (null)
        nxt = jump.select(F.col("customer_id").alias("acc2"), F.col("node").alias("mid"), F.col("to").alias("to2"))
        jump = (jump.join(nxt, (jump["customer_id"] == nxt["acc2"]) & (jump["to"] == nxt["mid"]), "left")
                .select("customer_id", "node", F.col("to2").alias("to")).checkpoint())
    resets = reach.join(nodes, ["customer_id", "node"]).select(
        "customer_id", "node", F.col("fail_seq").alias("lock_seq"), "lock_until")

    # each attempt's epoch: the last reset at or before it (the start counts as before everything)
    reset_oks = resets.filter(F.col("node") >= 0).select("customer_id", "node", F.lit(1).alias("is_reset"))
    a = (a.join(reset_oks.withColumnRenamed("node", "ok_before"), ["customer_id", "ok_before"], "left")
         .withColumn("is_reset", F.when((F.col("is_ok") == 1) & (F.col("is_reset") == 1), 1).otherwise(0)))
    a = running_sum_before(a, ["customer_id"], "seq", "is_reset", "resets_before")
    a = a.withColumn("epoch_no", F.col("resets_before") + F.col("is_reset"))
    numbered_resets = (a.filter(F.col("is_reset") == 1)
                       .select("customer_id", F.col("ok_before").alias("node"), "epoch_no"))
    epochs = (resets.join(numbered_resets, ["customer_id", "node"], "left")
              .withColumn("epoch_no", F.when(F.col("node") < 0, F.lit(0)).otherwise(F.col("epoch_no"))))
    a = a.join(epochs.select("customer_id", "epoch_no", "lock_seq", "lock_until", F.col("node").alias("epoch_node")),
               ["customer_id", "epoch_no"], "left")

    locked = (F.col("lock_until").isNotNull() & (F.col("attempted_at") < F.col("lock_until"))
              & (F.coalesce(F.col("seq") > F.col("lock_seq"), F.lit(True))) & (F.col("is_reset") == 0))
    status = (F.when(F.col("is_reset") == 1, "OK").when(locked, "ACCOUNT_LOCKED").otherwise("INVALID_CREDENTIALS"))
    a = a.withColumn("status", status).withColumn("counted", F.when(
        (F.col("status") == "INVALID_CREDENTIALS"), 1).otherwise(0))
    a = running_sum_before(a, ["customer_id"], "seq", "counted", "counted_before")
    # counted failures since the epoch's reset, plus the stored count in the start epoch
    at_reset = (a.filter(F.col("is_reset") == 1)
                .select("customer_id", "epoch_no", F.col("counted_before").alias("counted_at_reset")))
    a = a.join(at_reset, ["customer_id", "epoch_no"], "left")
    failures = (F.when(F.col("epoch_no") == 0, F.col("start_failures") + F.col("counted_before") + F.col("counted"))
                .otherwise(F.col("counted_before") + F.col("counted") - F.coalesce(F.col("counted_at_reset"), F.lit(0))))
    lock_after = (F.when(F.col("status") == "OK", F.lit(None).cast("timestamp_ntz"))
                  .when(F.col("lock_seq").isNull(), F.col("lock_until"))
                  .when(F.col("seq") >= F.col("lock_seq"), F.col("lock_until")))
    return a.select(
        "attempt_id", "customer_id", "account_id", "status", "attempted_at",
        F.when(F.col("status") == "OK", F.col("attempted_at") + _session_span()).alias("session_expires_at"),
        lock_after.alias("locked_until"),
        F.when(F.col("seq") == F.col("lock_seq"), 1).otherwise(0).cast("bigint").alias("lock_set"),
        failures.cast("bigint").alias("failures_after"))
