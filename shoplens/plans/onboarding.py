"""Validation of new products and customer sign-ups against a catalog / customer base that starts
empty, in id order. Because a submission is refused as a repeat only when an earlier *accepted*
one holds the same key, and acceptance depends only on the static checks plus being first, the
accepted submission of each key is simply the smallest id among those passing the static checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import normal_email, slugify, strip_blanks
from shoplens.sources.tables import Tables


def _blank(col: str):
    return F.col(col).isNull() | (F.col(col) == "")


def onboard_products(t: Tables, submissions: DataFrame | None = None) -> DataFrame:
    s = submissions if submissions is not None else t.products.select(
        "product_id", "name", "sku", "category_id", "price", "stock_level")
    missing = _blank("name") | _blank("sku") | F.col("category_id").isNull() | F.col("price").isNull() | (
        F.col("price") == 0)
    s = s.withColumn("missing", missing).withColumn("sku_upper", F.upper("sku"))
    firsts = (s.filter(~F.col("missing")).groupBy("sku_upper").agg(F.min("product_id").alias("first_id")))
    j = s.join(firsts, "sku_upper", "left")
    status = (F.when(F.col("missing"), "MISSING_FIELDS")
              .when(F.col("product_id") != F.col("first_id"), "DUPLICATE_SKU").otherwise("OK"))
    ok = status == "OK"
    return j.select("product_id", status.alias("status"),
                    F.when(ok, F.col("sku_upper")).alias("sku"),
                    F.when(ok, slugify(F.col("name"), F.col("product_id"))).alias("slug"))


def onboard_customers(t: Tables, signups: DataFrame | None = None) -> DataFrame:
    s = signups if signups is not None else t.customers.select("customer_id", "first_name", "last_name", "email",
                                                              "phone")
    missing = _blank("first_name") | _blank("last_name") | _blank("email")
    s = (s.withColumn("missing", missing).withColumn("norm_email", normal_email(F.col("email")))
         .withColumn("invalid", ~F.col("missing") & ~F.col("norm_email").contains("@")))
    valid = s.filter(~F.col("missing") & ~F.col("invalid"))
    firsts = valid.groupBy("norm_email").agg(F.min("customer_id").alias("first_id"))
    j = s.join(firsts, "norm_email", "left")
    status = (F.when(F.col("missing"), "MISSING_FIELDS").when(F.col("invalid"), "INVALID_EMAIL")
              .when(F.col("customer_id") != F.col("first_id"), "DUPLICATE_EMAIL").otherwise("OK"))
    ok = status == "OK"
    return j.select("customer_id", status.alias("status"), F.when(ok, F.col("norm_email")).alias("email"),
                    F.when(ok, strip_blanks(F.col("first_name"))).alias("first_name"),
                    F.when(ok, strip_blanks(F.col("last_name"))).alias("last_name"))


def products_to_append(t: Tables, results: DataFrame) -> DataFrame:
    """Accepted submissions as catalog rows: active, stock defaulting to 0."""
    ok = results.filter(F.col("status") == "OK").select("product_id", F.col("sku").alias("new_sku"), "slug")
    sub = t.products.select("product_id", "category_id", "name", "price", "stock_level")
    return (ok.join(sub, "product_id")
            .select("product_id", "category_id", F.col("new_sku").alias("sku"), "name", "slug", "price",
                    F.coalesce(F.col("stock_level"), F.lit(0)).alias("stock_level"), F.lit(True).alias("is_active")))


def customers_to_append(t: Tables, results: DataFrame) -> DataFrame:
    """Accepted sign-ups as customer rows with normalised names and e-mail."""
    ok = results.filter(F.col("status") == "OK")
    return ok.join(t.customers.select("customer_id", "phone"), "customer_id").select(
        "customer_id", "first_name", "last_name", "email", "phone")
