"""Customer reports: lifetime value, tiers, leaderboards, search and repeated e-mail addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shoplens.functions.money import half_up, mean_half_up
from shoplens.functions.text import fold, fold_text, normal_email
from shoplens.functions.time import DEFAULT_AS_OF, as_of_lit, calendar_days
from shoplens.sources.tables import Tables

D20 = DecimalType(20, 2)


def _kept_order_stats(t: Tables) -> DataFrame:
    """Per customer, over orders that are not cancelled (aggregated before joining customers)."""
    o = t.shop_orders.filter(F.col("status") != "cancelled")
    return (o.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.sum("order_total").alias("ltv"),
                 F.max("order_total").alias("largest"),
                 F.max("created_at").alias("last_order")))


def customer_ltv(t: Tables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Lifetime value per customer with the 2000/500 tier rule; customers without orders are 'New'."""
    c = t.customers.select("customer_id", "first_name", "last_name", "email", F.col("created_at").alias("member_since"))
    j = c.join(_kept_order_stats(t), "customer_id", "left")
    n_rows = F.coalesce(F.col("n_orders"), F.lit(1))  # a customer without orders still makes one joined row
    total_orders = F.coalesce(F.col("n_orders"), F.lit(0))
    ltv = F.col("ltv").cast(D20)
    tier = (F.when((ltv > 2000) & (n_rows >= 5), "VIP")
            .when((ltv > 500) & (n_rows >= 2), "Regular")
            .when(n_rows == 1, "New")
            .otherwise("Occasional"))
    return j.select(
        "customer_id", "first_name", "last_name", "email", "member_since",
        total_orders.cast("bigint").alias("total_orders"),
        ltv.alias("lifetime_value"),
        mean_half_up(F.col("ltv"), F.col("n_orders")).alias("avg_order_value"),
        F.col("largest").cast(DecimalType(10, 2)).alias("largest_order"),
        F.col("last_order").alias("last_order_date"),
        calendar_days(F.col("last_order"), as_of_lit(as_of)).alias("days_since_last_order"),
        F.lit(0).cast("bigint").alias("cancelled_orders"),
        mean_half_up(F.col("ltv"), F.col("n_orders")).alias("avg_basket"),
        tier.alias("customer_tier"))


def top_customers(t: Tables, as_of: str = DEFAULT_AS_OF, n: int = 20) -> DataFrame:
    """The ``n`` customers with the highest lifetime value (a top-k, not a full sort)."""
    return (customer_ltv(t, as_of)
            .orderBy(F.col("lifetime_value").desc_nulls_last(), F.col("customer_id").asc())
            .limit(n)
            .select("customer_id", "first_name", "last_name", "email", "total_orders", "lifetime_value",
                    "avg_order_value", "days_since_last_order", "customer_tier"))


def _customer_values(t: Tables) -> DataFrame:
    """Every customer with count, value, average and last order of their non-cancelled orders (5000/1000 tiers)."""
    c = t.customers.select("customer_id", "first_name", "last_name", "email")
    j = c.join(_kept_order_stats(t), "customer_id", "left")
    total_orders = F.coalesce(F.col("n_orders"), F.lit(0)).cast("bigint")
    ltv = F.coalesce(F.col("ltv"), F.lit(0)).cast(D20)
    tier = (F.when((ltv > 5000) & (total_orders >= 5), "VIP")
            .when((ltv > 1000) & (total_orders >= 2), "Regular")
            .when(total_orders == 1, "New")
            .otherwise("Occasional"))
    return j.select(
        "customer_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name"),
        "email",
        total_orders.alias("total_orders"),
        ltv.alias("lifetime_value"),
        F.coalesce(mean_half_up(F.col("ltv"), F.col("n_orders")), F.lit(0).cast(DecimalType(14, 2))).alias("avg_order_value"),
        F.col("last_order").alias("last_order_date"),
        tier.alias("tier"))


def customer_list(t: Tables, limit: int = 50) -> DataFrame:
    """Top ``limit`` customers by lifetime value, ties by smaller customer_id."""
    return (_customer_values(t)
            .orderBy(F.col("lifetime_value").desc(), F.col("customer_id").asc())
            .limit(limit))


def customer_leaderboard(t: Tables, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the customer list with their position (bounded: n rows)."""
    top = customer_list(t, limit=n)
    pos = F.row_number().over(Window.orderBy(F.col("lifetime_value").desc(), F.col("customer_id").asc()))
    return top.select(pos.cast("int").alias("position"), "customer_id", "name", "lifetime_value", "tier")


def customer_search(t: Tables, q: str = "nee", limit: int = 10) -> DataFrame:
    """Up to ``limit`` customers whose first name, last name or email contains ``q``.

    Case and accents do not matter; '%' and '_' typed in ``q`` act as LIKE wildcards. Fewer than
    two characters find nothing. The smallest customer ids are returned.
    """
    c = t.customers.select("customer_id", "first_name", "last_name", "email")
    if q is None or len(q) < 2:
        return c.limit(0).select("customer_id", F.lit(None).cast("string").alias("name"), "email")
    # '%' and '_' stay wildcards; a typed backslash matches itself rather than escaping
    pattern = "%" + fold_text(q).replace("\\", "\\\\") + "%"
    hit = fold(F.col("first_name")).like(pattern) | fold(F.col("last_name")).like(pattern) | \
        fold(F.col("email")).like(pattern)
    return (c.filter(hit).orderBy("customer_id").limit(limit)
            .select("customer_id", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name"),
                    "email"))


def duplicate_customer_emails(t: Tables) -> DataFrame:
    """Customers sharing one e-mail once case and surrounding blanks are ignored."""
    c = t.customers.select("customer_id", normal_email(F.col("email")).alias("email"))
    return (c.groupBy("email")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.min("customer_id").alias("first_customer_id"),
                 F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
            .filter(F.col("customer_count") >= 2))
