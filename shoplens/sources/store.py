"""Publishing several Parquet tables together, and reading what was last published.

Plain Parquet has no multi-table transaction. Each run writes its tables into fresh folders
(``<root>/<table>/v=<version>-<run id>``, never reusing or replacing an existing folder), then
writes one small manifest (``<root>/_manifests/v=<version>-<run id>``) listing every folder that
makes up each table. Readers use the highest complete manifest, so a run that stops before its
manifest leaves the published state untouched; its folders are simply never read.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

MANIFEST_SCHEMA = StructType([StructField("table_name", StringType()), StructField("path", StringType()),
                              StructField("v", StringType())])


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = uuid.uuid4().hex[:12]

    def _manifests(self) -> DataFrame | None:
        try:
            m = self.spark.read.schema(MANIFEST_SCHEMA).json(f"{self.root}/_manifests")
        except Exception as err:  # no manifest written yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise
        return m.withColumn("version", F.split("v", "-").getItem(0).cast("long"))

    def latest(self) -> tuple[int, dict[str, list[str]]]:
        """The newest published version (0: none) and each table's folders in it."""
        m = self._manifests()
        if m is None:
            return 0, {}
        row = (m.groupBy("version", "v").agg(F.collect_list(F.struct("table_name", "path")).alias("folders"))
               .orderBy(F.col("version").desc(), F.col("v").desc()).limit(1).collect())
        tables: dict[str, list[str]] = {}
        for folder in row[0]["folders"] if row else []:
            tables.setdefault(folder["table_name"], []).append(folder["path"])
        return (int(row[0]["version"]) if row else 0), tables

    def current_version(self) -> int:
        return self.latest()[0]

    def published_paths(self) -> dict[str, list[str]]:
        """Folders of each table in the latest manifest."""
        return self.latest()[1]

    def read(self, table: str, schema: StructType | None = None, partitioned: bool = False) -> DataFrame | None:
        return self.read_folders(self.published_paths().get(table), schema, partitioned)

    def read_folders(self, paths: list[str] | None, schema: StructType | None = None,
                     partitioned: bool = False) -> DataFrame | None:
        """One table from its folders; None without any. ``partitioned``: folders hold partitions, whose values are columns."""
        if not paths:
            return None
        schema = schema or self._schema_of(paths)
        if not partitioned:
            return self.spark.read.schema(schema).parquet(*paths)
        # each folder is its own base, so only partitions inside it become columns, never the version folder
        frames = [self.spark.read.option("basePath", p).schema(schema).parquet(p) for p in paths]
        return reduce(DataFrame.unionByName, frames)

    def _schema_of(self, paths: list[str]) -> StructType:
        """Schema of the first folder holding data files (a run may publish an empty folder)."""
        for path in paths:
            try:
                return self.spark.read.option("basePath", path).parquet(path).schema
            except Exception as err:
                if "UNABLE_TO_INFER_SCHEMA" not in str(err):
                    raise
        raise ValueError(f"no data files under {paths}")

    def stage(self, table: str, df: DataFrame, version: int, partition_by: list[str] | None = None) -> str:
        """Write ``df`` into a new folder of this run; an existing folder is never replaced."""
        path = f"{self.root}/{table}/v={version}-{self.run_id}"
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        return path

    def publish(self, version: int, tables: dict[str, list[str]]) -> None:
        rows = [(name, p) for name, paths in tables.items() for p in paths]
        (self.spark.createDataFrame(rows, "table_name string, path string").coalesce(1)
         .write.mode("errorifexists").json(f"{self.root}/_manifests/v={version}-{self.run_id}"))
