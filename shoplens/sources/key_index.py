"""Keys of a growing table, kept in buckets, so that new rows are held against them without moving or reading the table.

The index is a bucketed Parquet table: every run adds its keys to the same folder. New rows are dealt into the same
buckets, and each task compares one bucket of them with one bucket of the index. Rows carry the run that added them, and
readers name the runs that count, so keys of a run that was never published are ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64


class KeyIndex:
    """Index over the column `key` of type long, with one more text column `value`. Use as a context manager.

    The table is declared in the session's catalog under a name of its own for as long as it is in use; its files stay.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, value: str, buckets: int = BUCKETS):
        self.spark, self.path, self.key, self.value, self.buckets = spark, path, key, value, buckets
        self.table = f"key_index_{uuid.uuid4().hex}"

    def __enter__(self) -> KeyIndex:
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE {self.table} (`{self.key}` BIGINT, `{self.value}` STRING, run STRING) USING parquet "
                       f"CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {self.buckets} BUCKETS LOCATION '{location}'")
        return self

    def __exit__(self, *_) -> None:
        self.spark.sql(f"DROP TABLE {self.table}")  # declared with a location, so the files are kept

    def known(self, runs: list[str]) -> DataFrame:
        """Keys and values that these runs added."""
        return self.spark.table(self.table).where(F.col("run").isin(runs)).drop("run")

    def add(self, rows: DataFrame, run: str) -> None:
        """Add the keys and values of new rows."""
        (rows.select(self.key, self.value, F.lit(run).alias("run")).repartition(self.buckets, self.key)
         .write.mode("append").format("parquet").bucketBy(self.buckets, self.key).sortBy(self.key).saveAsTable(self.table))
        self.spark.catalog.refreshTable(self.table)

    def unknown(self, rows: DataFrame, runs: list[str]) -> DataFrame:
        """Rows whose key none of these runs added. Only the new rows are shuffled."""
        return rows.repartition(self.buckets, self.key).join(self.known(runs), self.key, "left_anti")

    def with_value(self, rows: DataFrame, runs: list[str]) -> DataFrame:
        """Rows with the value of their key, null if none of these runs added it. Only the new rows are shuffled."""
        return rows.repartition(self.buckets, self.key).join(self.known(runs), self.key, "left")
