"""CSV exports for spreadsheets: every field quoted, quotes doubled, a header, NULL as empty text.

Rows are written in the report's order by a distributed, range-partitioned sort; the export is a
folder of part files unless one file is asked for (``single_file``), which funnels the rows
through one task and suits only small exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.orders import order_export_rows
from shoplens.operators.products import stock_alert_list
from shoplens.sources.tables import Tables

# Column headings of the stock-alert export, in order.
ALERT_HEADINGS = {
    "sku": "SKU", "name": "Product", "category": "Category", "stock_level": "Stock Level",
    "low_stock_threshold": "Threshold", "units_needed": "Units Needed", "alert_type": "Alert Type", "price": "Price",
}
# Column headings of the order export, in order.
ORDER_HEADINGS = {
    "order_number": "Order #", "customer": "Customer", "email": "Email", "order_date": "Date", "items": "Items",
    "subtotal": "Subtotal", "discount": "Discount", "shipping": "Shipping", "tax": "Tax", "total": "Total",
    "payment_method": "Payment Method", "status": "Status", "tracking": "Tracking",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    out = df.coalesce(1) if single_file else df
    # a new folder only: an existing path (perhaps someone else's files) is never replaced
    (out.write.mode("errorifexists").option("header", True).option("quoteAll", True).option("escape", '"')
     .option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.option("header", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def export_orders_csv(t: Tables, path: str, status: str | None = None, payment: str | None = None,
                      single_file: bool = False) -> None:
    rows = order_export_rows(t, status, payment)
    write_csv(rows.select(*[F.col(c).cast("string").alias(h) for c, h in ORDER_HEADINGS.items()]), path, single_file)


def export_alerts_csv(t: Tables, path: str, single_file: bool = False) -> None:
    rows = stock_alert_list(t).orderBy("stock_level", "product_id")
    write_csv(rows.select(*[F.col(c).cast("string").alias(h) for c, h in ALERT_HEADINGS.items()]), path, single_file)
