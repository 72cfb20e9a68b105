"""One run of a multi-output job, its tables published together.

Jobs such as checkout produce several tables (orders, lines, history rows, stock, coupon uses, remaining carts). A run computes
them from the tables it is given, writes them once to a folder of its own below the checkpoint root, and publishes them with
one manifest.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import checkpoint_root
from shoplens.sources.store import TableStore


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder name for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/runs/{job}-{uuid.uuid4().hex}"


def published(spark: SparkSession, job: str, build: Callable[[], dict[str, DataFrame]]) -> dict[str, DataFrame]:
    """Build a job's tables, publish them together and read them back."""
    store = TableStore(spark, run_folder(spark, job))
    store.publish(1, {name: [store.stage(name, df, 1)] for name, df in build().items()})
    return {name: store.read_folders(paths) for name, paths in store.published_paths().items()}
