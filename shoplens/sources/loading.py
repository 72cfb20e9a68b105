"""Loading raw extracts into typed tables: declared schemas, exact repeats dropped, rows with
undeclared enumerated values quarantined, enumerated values normalised, all tables published
together."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.text import strip_blanks
from shoplens.sources.schemas import LOAD_ENUMS, TABLE_NAMES
from shoplens.sources.store import TableStore
from shoplens.sources.tables import Tables


def _norm(c: Column) -> Column:
    return F.lower(strip_blanks(c))


def _bad(value: Column, allowed: tuple[str, ...]) -> Column:
    return value.isNotNull() & ~value.isin(*allowed)


def _checks(table: str) -> list[tuple[str, Column]]:
    """(column path, is-bad condition on the raw row) for each enumerated column of ``table``."""
    out = []
    for (tbl, path), allowed in LOAD_ENUMS.items():
        if tbl != table:
            continue
        if path == "addresses.address_type":
            cond = F.exists("addresses", lambda a: _bad(_norm(a["address_type"]), allowed))
        else:
            cond = _bad(_norm(F.col(path)), allowed)
        out.append((path, F.coalesce(cond, F.lit(False))))
    return out


def _normalised(table: str, df: DataFrame) -> DataFrame:
    for (tbl, path), _ in LOAD_ENUMS.items():
        if tbl != table:
            continue
        if path == "addresses.address_type":
            df = df.withColumn("addresses", F.transform(
                "addresses", lambda a: a.withField("address_type", _norm(a["address_type"]))))
        elif path == "account.account_status":
            df = df.withColumn("account", F.when(F.col("account").isNotNull(), F.col("account").withField(
                "account_status", _norm(F.col("account.account_status")))))
        else:
            df = df.withColumn(path, _norm(F.col(path)))
    return df


def _load_one(t: Tables, store: TableStore, name: str, version: int) -> tuple[tuple, str, DataFrame]:
    raw = t.table(name)
    checks = _checks(name)
    failing = F.coalesce(*[F.when(cond, F.lit(path)) for path, cond in checks]) if checks else F.lit(None)
    tagged = raw.distinct().withColumn("_failing", failing.cast("string")).checkpoint()
    good = _normalised(name, tagged.filter(F.col("_failing").isNull()).drop("_failing"))
    path = store.stage(name, good, version)
    bad = tagged.filter(F.col("_failing").isNotNull()).select(
        F.lit(name).alias("table_name"), F.col("_failing").alias("failing_column"),
        F.to_json(F.struct(*[F.col(c) for c in raw.columns])).alias("row_json"))
    counts = tagged.agg(F.count(F.lit(1)).alias("d"), F.count("_failing").alias("q")).first()
    return (name, raw.count(), counts["d"], counts["q"], counts["d"] - counts["q"]), path, bad


def load_raw_tables(spark: SparkSession, source_dir: str, target_root: str, parallel: int = 4) -> DataFrame:
    """Load all twelve extracts from ``source_dir`` into a published typed store at ``target_root``.

    Tables are loaded as concurrent Spark jobs (``parallel`` at a time); all of them, and the
    quarantine of bad rows, are published with one manifest. Returns one row per table:
    rows_read, distinct_rows, rows_quarantined, rows_written.
    """
    t = Tables(spark, source_dir)
    store = TableStore(spark, target_root)
    version = store.current_version() + 1
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        done = list(pool.map(lambda n: _load_one(t, store, n, version), TABLE_NAMES))
    published = {name: [path] for (name, *_), path, _ in done}
    published["quarantine"] = [store.stage("quarantine", reduce(DataFrame.unionByName, [b for *_, b in done]), version)]
    store.publish(version, published)
    return spark.createDataFrame(
        [row for row, _, _ in done],
        "table_name string, rows_read bigint, distinct_rows bigint, rows_quarantined bigint, rows_written bigint")
