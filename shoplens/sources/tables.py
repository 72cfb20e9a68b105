"""Typed access to the shop's tables in one folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.schemas import LOG_KEYS, SCHEMAS


class Tables:
    """Lazily read, schema-declared DataFrames of one snapshot folder (``<dir>/<table>.parquet``).

    Attribute access (``t.shop_orders``) returns the table as stored. ``t.log(name)`` returns an
    append-only log with repeated copies of one event removed (copies share their id).
    """

    def __init__(self, spark: SparkSession, data_dir: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def log(self, name: str) -> DataFrame:
        """The log without repeated copies; dropping by id keeps one copy per event."""
        return self.table(name).dropDuplicates([LOG_KEYS[name]])

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A view of the same snapshot with some tables replaced (e.g. by a job's output)."""
        merged = dict(self._cache)
        merged.update(frames)
        return Tables(self.spark, self.data_dir, merged)


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)
