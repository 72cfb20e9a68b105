"""A transparent fraud-risk score per payment, between 0 and 1, in the layout of payments.fraud_score.

Signals, each computed with joins and aggregations over the stored tables:
  failed_before   failed payment tries on the same order before this payment
  amount_mismatch payment amount differs from the order total
  avs_mismatch    address verification answered 'N' (no match)
  cvv_mismatch    card security code answered 'N'
  new_customer    customer record created less than 7 days before the payment
  large_order     order total above 3x the customer's mean order total (customers with 3+ orders)
  ship_bill_apart shipping and billing countries differ
  shared_ip       the order's IP address is used by 5 or more distinct customers
The score is a logistic function of the weighted signals, so it rises with every signal present and
stays strictly inside (0, 1); it is rounded half up to three decimals.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shoplens.sources.tables import Tables

# Weights of the risk signals and the base log-odds of a payment without any signal.
WEIGHTS = {
    "failed_before": 0.8,      # per earlier failed try, counted up to 5
    "amount_mismatch": 1.2,
    "avs_mismatch": 1.0,
    "cvv_mismatch": 1.5,
    "new_customer": 0.7,
    "large_order": 0.9,
    "ship_bill_apart": 0.6,
    "shared_ip": 1.1,
}
BASE_LOG_ODDS = -3.0
NEW_CUSTOMER_DAYS = 7
LARGE_ORDER_FACTOR = Decimal(3)
SHARED_IP_CUSTOMERS = 5


def flag(cond) -> F.Column:
    """1 when the condition holds, 0 when it does not or cannot be judged (nulls)."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def payment_signals(t: Tables) -> DataFrame:
    pay = t.payments.select("payment_id", "order_id", "status", "amount", "avs_result", "cvv_result",
                            F.coalesce("created_at", "processed_at").alias("paid_at"))
    orders = t.shop_orders.select("order_id", "customer_id", "order_total", "ip_address", "shipping_country",
                                  "billing_country")
    cust = t.customers.select("customer_id", F.col("created_at").alias("customer_since"))
    per_customer = (t.shop_orders.groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("n_orders"), F.avg("order_total").alias("mean_total")))
    per_ip = (t.shop_orders.filter(F.col("ip_address").isNotNull()).groupBy("ip_address")
              .agg(F.count_distinct("customer_id").alias("ip_customers")))
    failed = pay.filter(F.col("status") == "failed").select("order_id", F.col("paid_at").alias("failed_at"),
                                                            F.col("payment_id").alias("failed_id"))
    tries = (pay.select("payment_id", "order_id", "paid_at").join(failed, "order_id")
             .filter((F.col("failed_at") < F.col("paid_at"))
                     | ((F.col("failed_at") == F.col("paid_at")) & (F.col("failed_id") < F.col("payment_id"))))
             .groupBy("payment_id").agg(F.count(F.lit(1)).alias("failed_before")))
    j = (pay.join(orders, "order_id", "left").join(cust, "customer_id", "left")
         .join(per_customer, "customer_id", "left").join(per_ip, "ip_address", "left")
         .join(tries, "payment_id", "left"))
    return j.select(
        "payment_id", "order_id",
        F.least(F.coalesce(F.col("failed_before"), F.lit(0)), F.lit(5)).alias("failed_before"),
        flag(F.col("order_total").isNotNull() & (F.col("amount") != F.col("order_total"))).alias("amount_mismatch"),
        flag(F.col("avs_result") == "N").alias("avs_mismatch"),
        flag(F.col("cvv_result") == "N").alias("cvv_mismatch"),
        flag(F.datediff(F.col("paid_at"), F.col("customer_since")) < NEW_CUSTOMER_DAYS).alias("new_customer"),
        flag((F.col("n_orders") >= 3) & (F.col("order_total") > F.col("mean_total") * F.lit(LARGE_ORDER_FACTOR)))
        .alias("large_order"),
        flag(F.col("shipping_country") != F.col("billing_country")).alias("ship_bill_apart"),
        flag(F.col("ip_customers") >= SHARED_IP_CUSTOMERS).alias("shared_ip"))


def payment_fraud_scores(t: Tables) -> DataFrame:
    s = payment_signals(t)
    logit = F.lit(BASE_LOG_ODDS)
    for name, w in WEIGHTS.items():
        logit = logit + F.col(name) * F.lit(w)
    score = F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))
    reasons = F.array_compact(F.array(*[F.when(F.col(n) > 0, F.lit(n)) for n in WEIGHTS]))
    return s.select("payment_id", "order_id",
                    F.round(score.cast(DecimalType(20, 10)), 3).cast(DecimalType(5, 3)).alias("fraud_score"),
                    reasons.alias("risk_signals"))


def score_of(signals: dict[str, int]) -> float:
    """The same score for one payment's signals (used to explain a score)."""
    z = BASE_LOG_ODDS + sum(WEIGHTS[k] * v for k, v in signals.items())
    return 1.0 / (1.0 + math.exp(-z))
