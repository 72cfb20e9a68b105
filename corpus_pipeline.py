"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last return the columns of documents. What a
stage returns is written as Parquet, and the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.line_dedup import without_repeated_lines
from shoplens.llm.near_documents import one_of_each
from shoplens.llm.packing import pack
from shoplens.llm.privacy import without_personal_data
from shoplens.llm.quality import keep_good
from shoplens.llm.tables import read_table, saved
from shoplens.llm.token_cache import default_file


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that break a quality rule go."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that an earlier document or line already holds go."""
    return without_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies one document stays."""
    return one_of_each(docs)


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Personal data, and words that reveal it, are masked."""
    return without_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents become token sequences of equal length, like beside like."""
    return pack(docs, default_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_duplicates),
    ("PII", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, over the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-").lower())
    return docs
