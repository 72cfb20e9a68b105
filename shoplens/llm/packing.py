"""Packing documents into training sequences, neighbours in content beside each other.

Token counts of a document, hashed into a vector and projected to a few dimensions, give a point; points are put in
order along a Hilbert curve. The documents' tokens, one after another in that order, are cut every `length` tokens, so
only the very last sequence needs padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shoplens.llm.tables import read_table, running_total, saved
from shoplens.llm.token_cache import default_file, share_file, worker_encoder

HASHED = 256
DIMENSIONS = 4
BITS = 12  # of each dimension in the curve's key


def projection() -> np.ndarray:
    """The fixed random directions on which hashed vectors are projected."""
    return np.random.default_rng(7).standard_normal((HASHED, DIMENSIONS)) / sqrt(HASHED)


def document_point(ids: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """A document's place: square roots of its hashed token counts, at length 1, projected."""
    slots = (ids.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(24)
    counts = np.sqrt(np.bincount(slots, minlength=HASHED))
    return counts @ directions / max(np.linalg.norm(counts), 1e-9)


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of each row of whole-number coordinates along the Hilbert curve through their grid.

    Bits are taken from the highest down; in each quadrant the lower bits of the coordinates are mirrored or swapped
    as the curve turns there, and the quadrants are numbered by Gray code.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for k in range(len(x)):
            turned = (x[k] >> level & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ x[k]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[k] ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> level & 1)
    return key


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 0, length: int = 1024, text: str = "text") -> DataFrame:
    """One row per piece: the document's other columns, start, length, ids, doc_tokens, sequence_id and offset.

    A document's tokens are its ids and end_id (null or empty text: end_id alone), packed as little-endian unsigned
    16-bit numbers. start counts the document's tokens before the piece, offset those of the sequence. Every token lies
    in exactly one piece. Equal documents stay apart, and columns of the new names are replaced.
    """
    file = share_file(docs.sparkSession, tokenizer_path)
    directions = projection()
    end = np.array([end_id], "<u2").tobytes()
    new = {"start", "length", "ids", "doc_tokens", "sequence_id", "offset", text.lower()}
    kept = [c for c in docs.columns if c.lower() not in new]

    @F.pandas_udf("ids binary, point array<double>")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encode = worker_encoder(file)
        for batch in batches:
            ids = [encode(x or "") + end for x in batch]
            points = [document_point(np.frombuffer(x, "<u2"), directions) for x in ids]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "point": pd.Series(points, dtype=object)})

    coded = saved(docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), code(F.col(f"`{text}`")).alias("x"))
                  .select("row", F.monotonically_increasing_id().alias("key"), "x.*"), "coded")
    places = coded.select("key", "point", (F.octet_length("ids") / 2).cast("long").alias("doc_tokens"))
    spread = places.agg(*[f(F.get("point", F.lit(k))) for k in range(DIMENSIONS) for f in (F.avg, F.stddev_pop)]).first()
    middle, width = (np.array([x or 0.0 for x in spread[k::2]]) for k in (0, 1))

    @F.pandas_udf("long")
    def curve(points: pd.Series) -> pd.Series:
        scaled = (np.array(points.tolist()).reshape(-1, DIMENSIONS) - middle) / np.maximum(width, 1e-12)
        cells = np.clip((scaled + 3) / 6 * (1 << BITS), 0, (1 << BITS) - 1)
        return pd.Series(hilbert_key(cells))

    order = running_total(places.select("key", "doc_tokens", curve("point").alias("curve")),
                          [F.col("curve"), F.col("key")], "doc_tokens", "first")
    pieces = coded.drop("point").join(order.drop("curve"), "key").withColumn(
        "sequence_id", F.explode(F.expr(f"sequence(first div {length}, (first + doc_tokens - 1) div {length})")))
    start = F.greatest(F.lit(0), F.col("sequence_id") * length - F.col("first"))
    pieces = pieces.withColumn("start", start).withColumn("length", F.least(
        F.col("doc_tokens"), (F.col("sequence_id") + 1) * length - F.col("first")) - F.col("start"))
    return pieces.select(*[F.col("row").getField(c).alias(c) for c in kept], "start", "length",
                         F.expr("substring(ids, cast(2 * start + 1 as int), cast(2 * length as int))").alias("ids"),
                         "doc_tokens", "sequence_id",
                         (F.col("first") + F.col("start") - F.col("sequence_id") * length).alias("offset"))


@F.pandas_udf(LongType())
def wide_crc32(ids: pd.Series) -> pd.Series:
    """CRC-32 of packed 16-bit ids, written as little-endian unsigned 32-bit numbers."""
    return pd.Series([zlib.crc32(np.frombuffer(x, "<u2").astype("<u4").tobytes()) for x in ids], dtype="int64")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = pack(docs, tokenizer_path or default_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", wide_crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
