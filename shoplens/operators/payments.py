"""Payment reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shoplens.functions.money import mean_half_up, percent_half_up
from shoplens.sources.tables import Tables


def payments_by_method(t: Tables) -> DataFrame:
    """Payment rows per method, whatever their status."""
    return t.payments.groupBy("method").agg(F.count(F.lit(1)).alias("count"))


def payment_performance(t: Tables) -> DataFrame:
    """Per method: transactions, amount, average, captured and failed counts, success rate."""
    captured = F.count(F.when(F.col("status") == "captured", 1))
    return (t.payments.groupBy("method")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum("amount").cast(DecimalType(20, 2)).alias("total_processed"),
                 mean_half_up(F.sum("amount"), F.count("amount")).alias("avg_amount"),
                 captured.alias("successful"),
                 F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
                 percent_half_up(captured, F.count(F.lit(1))).alias("success_rate_pct")))
