"""A supplier's product feed merged into the catalog.

The feed is compared with the stored table row by row: unknown products are inserted with the declared column defaults, known
ones take the feed's changed values, all others stay as they are. Rows that would break a rule of the catalog are set aside
with their reason and change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import slugify
from shoplens.functions.time import DEFAULT_AS_OF, as_of_lit
from shoplens.plans.maintenance import with_defaults
from shoplens.plans.runs import published
from shoplens.sources.schemas import MONEY
from shoplens.sources.tables import Tables

LOWEST_PRICE, HIGHEST_PRICE = "0.01", "99999999.99"


def first_reason(**rules: Column) -> Column:
    """The name of the first rule that a row breaks, else null."""
    return F.coalesce(*[F.when(F.coalesce(broken, F.lit(False)), name) for name, broken in rules.items()])


def judged_feed(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """The feed (product_id, sku, name, price), prices rounded half up to cents, with ``new`` and ``reason``.

    new: the product isn't stored yet; reason: why the row is set aside, null if it is good. Of several good rows for one
    product, or for one new SKU, the first by product_id, SKU, name and price is taken.
    """
    price = F.round(F.expr("try_cast(price as decimal(38, 12))"), 2)
    rows = (feed.select("product_id", "sku", "name", price.alias("price"))
            .join(stored.select("product_id", F.lit(True).alias("known")), "product_id", "left")
            .join(stored.select("sku", F.lit(True).alias("held")).distinct(), "sku", "left")
            .withColumn("new", F.col("known").isNull()))
    rows = rows.withColumn("reason", first_reason(
        NO_ID=F.col("product_id").isNull(), NO_NAME=F.col("name").isNull() | (F.col("name") == ""),
        BAD_PRICE=F.col("price").isNull() | ~F.col("price").between(LOWEST_PRICE, HIGHEST_PRICE),
        SKU_TAKEN=F.col("new") & F.col("held")))
    row = F.struct("product_id", F.coalesce("sku", F.lit("")), "name", "price")
    good = rows.where("reason is null")
    of_product = good.groupBy("product_id").agg(F.min(row).alias("first_row"))
    of_sku = good.where("new").groupBy("sku").agg(F.min("product_id").alias("first_id"))
    repeated = (row != F.col("first_row")) | (F.col("new") & (F.col("product_id") != F.col("first_id")))
    return (rows.join(of_product, "product_id", "left").join(of_sku, "sku", "left")
            .withColumn("reason", F.coalesce("reason", first_reason(REPEATED=repeated)))
            .select("product_id", "sku", "name", F.when(F.col("price").between(LOWEST_PRICE, HIGHEST_PRICE), F.col("price"))
                    .cast(MONEY).alias("price"), "new", "reason"))


def merged_catalog(stored: DataFrame, judged: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The catalog after the merge, with ``change``: INSERTED, UPDATED or KEPT."""
    good = judged.where("reason is null").dropDuplicates(["product_id"])
    types = {f.name: f.dataType for f in stored.schema.fields}
    given = {"product_id": F.col("product_id"), "sku": F.col("sku"), "name": F.col("name"), "price": F.col("price"),
             "slug": slugify(F.col("name"), F.col("product_id")), "variants": F.array()}
    new = good.where("new").select(*[given.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in types.items()])
    inserted = with_defaults(new, "products", as_of).withColumn("change", F.lit("INSERTED"))
    fresh = good.where("not new").select("product_id", F.struct("name", "price").alias("feed"))
    differs = F.col("feed").isNotNull() & ~(F.col("name").eqNullSafe(F.col("feed.name"))
                                            & F.col("price").eqNullSafe(F.col("feed.price")))
    known = (stored.join(fresh, "product_id", "left").withColumn("change", F.when(differs, "UPDATED").otherwise("KEPT"))
             .withColumns({c: F.when(F.col("change") == "UPDATED", v).otherwise(F.col(c)) for c, v in (
                 ("name", F.col("feed.name")), ("price", F.col("feed.price")), ("updated_at", as_of_lit(as_of)))}))
    return known.drop("feed").unionByName(inserted)


def merge_feed(t: Tables, feed: DataFrame, as_of: str = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Merge a feed into the catalog; publishes the ``catalog`` with its changes and the rows set aside, together."""
    def build() -> dict[str, DataFrame]:
        judged = judged_feed(feed, t.products).checkpoint()
        return {"catalog": merged_catalog(t.products, judged, as_of),
                "set_aside": judged.where("reason is not null").drop("new")}
    return published(t.spark, "product-feed", build)
