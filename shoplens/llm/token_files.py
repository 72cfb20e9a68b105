"""Token ids in files that can be searched without unpacking: one wavelet matrix per shard.

A shard is one row of a Parquet file: sixteen bit planes with counts of ones, and where its documents end. Spark writes
and commits the files, so a retried task leaves no half of one, and compresses them. Any token can be read, counted up to
a position, or found by its occurrence, straight from the planes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import read_table
from shoplens.llm.token_cache import default_file, share_file, worker_encoder
from shoplens.session import checkpoint_root

BITS = 16
BLOCK = 512  # bits between two stored counts of ones
SHARD_TOKENS = 1_000_000
SHARD = pa.schema([("part", pa.int64()), ("shard", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                   ("ends", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())), ("counts", pa.list_(pa.binary()))])
SHARD_COLUMNS = ("part long, shard long, n_tokens long, doc_ids array<long>, ends array<long>, planes array<binary>, "
                 "counts array<binary>")


class WaveletMatrix:
    """A sequence of 16-bit ids as bit planes, highest bit first.

    Below each plane the ids are in the plane's order: those with a 0 first, then those with a 1, each as they were.
    """

    def __init__(self, size: int, planes: list[bytes], counts: list[bytes]):
        self.size, self.planes, self.counts = size, planes, counts

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, counts = [], []
        for level in range(BITS - 1, -1, -1):
            bits = (ids >> level & 1).astype(bool)
            planes.append(np.packbits(bits).tobytes())
            sums = np.add.reduceat(bits, np.arange(0, len(bits), BLOCK), dtype=np.int64) if len(bits) else [0]
            counts.append(np.concatenate([[0], np.cumsum(sums)]).astype("<u4").tobytes())
            ids = np.concatenate([ids[~bits], ids[bits]])
        return cls(len(ids), planes, counts)

    def _ones(self, level: int, end: int) -> int:
        """Ones among the first `end` bits of a plane."""
        block = end // BLOCK
        bits = np.frombuffer(self.planes[level], np.uint8)[block * BLOCK // 8:end // 8 + 1]
        rest = np.unpackbits(bits)[:end - block * BLOCK].sum()
        return int(np.frombuffer(self.counts[level], "<u4")[block]) + int(rest)

    def _zeros(self, level: int) -> int:
        return self.size - int(np.frombuffer(self.counts[level], "<u4")[-1])

    def access(self, position: int) -> int:
        """The id at a position."""
        out = 0
        for level in range(BITS):
            ones = self._ones(level, position)
            bit = self._ones(level, position + 1) - ones
            position = self._zeros(level) + ones if bit else position - ones
            out = out << 1 | bit
        return out

    def rank(self, token: int, end: int) -> int:
        """How often a token occurs among the first `end` ids."""
        start = 0
        for level in range(BITS):
            low, high = self._ones(level, start), self._ones(level, end)
            if token >> (BITS - 1 - level) & 1:
                start, end = self._zeros(level) + low, self._zeros(level) + high
            else:
                start, end = start - low, end - high
        return end - start

    def select(self, token: int, k: int) -> int:
        """Position of the k-th occurrence (from 0) of a token; -1 if there are not so many."""
        if k < 0 or self.rank(token, self.size) <= k:
            return -1
        low, high = 0, self.size
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(token, middle) > k else (middle, high)
        return low

    def ids(self) -> np.ndarray:
        """All ids, rebuilt from the lowest plane up."""
        out = np.zeros(self.size, np.uint16)
        for level in range(BITS - 1, -1, -1):
            bits = np.unpackbits(np.frombuffer(self.planes[level], np.uint8), count=self.size).astype(bool)
            above = np.empty_like(out)
            zeros = self.size - int(bits.sum())
            above[~bits], above[bits] = out[:zeros], out[zeros:]
            out = above | bits.astype(np.uint16) << np.uint16(BITS - 1 - level)
        return out


def _shard(part: int, shard: int, doc_ids: list[int], ids: list[bytes]) -> pa.RecordBatch:
    matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids), "<u2"))
    ends = np.cumsum([len(x) // 2 for x in ids])
    values = ([part], [shard], [matrix.size], [doc_ids], [ends], [matrix.planes], [matrix.counts])
    return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, SHARD)], schema=SHARD)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1, key: str = "doc_id",
                      text: str = "text") -> None:
    """Write each document's ids and end_id to a new folder of shards, in ascending order of `key` over all files.

    A null or empty text has end_id alone. Rows with equal or null keys are all kept, nulls first.
    """
    file = share_file(docs.sparkSession, tokenizer_path)
    end = np.array([end_id], "<u2").tobytes()

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_encoder(file)
        part, shard, held, doc_ids, ids = TaskContext.get().partitionId(), 0, 0, [], []
        for batch in batches:
            for doc_id, doc in zip(batch[0].to_pylist(), batch[1]):
                packed = encode(doc.as_py() or "")
                doc_ids.append(doc_id)
                ids.append(packed + end)
                held += len(packed) // 2 + 1
                if held >= SHARD_TOKENS:
                    yield _shard(part, shard, doc_ids, ids)
                    shard, held, doc_ids, ids = shard + 1, 0, [], []
        if ids:
            yield _shard(part, shard, doc_ids, ids)

    rows = docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text"))
    (rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(shards, SHARD_COLUMNS)
     .write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it) and ids, packed as 16-bit numbers."""
    shards = spark.read.schema(SHARD_COLUMNS).parquet(path)

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                ids = WaveletMatrix(row["n_tokens"], row["planes"], row["counts"]).ids().astype("<u2").tobytes()
                ends = row["ends"]
                starts = [0, *ends[:-1]]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([row["part"]] * len(ends), pa.int64()),
                    "shard": pa.array([row["shard"]] * len(ends), pa.int64()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(starts, pa.int64()),
                    "ids": pa.array([ids[2 * a:2 * b] for a, b in zip(starts, ends)], pa.binary())})

    sizes = shards.select("part", "shard", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n_part"))  # one row for each writing task
    parts = parts.withColumn("first", F.sum("n_part").over(Window.orderBy("part")) - F.col("n_part"))
    firsts = sizes.join(parts, "part").withColumn(
        "first", F.col("first") - F.col("n_tokens") + F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")))
    return (shards.mapInArrow(documents, "part long, shard long, doc_id long, start long, ids binary")
            .join(firsts.select("part", "shard", "first"), ["part", "shard"])
            .select("doc_id", (F.col("start") + F.col("first")).alias("start"), "ids"))


def token_file_digests(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write every document's ids to token files, then read each document's place, length and checksum from them."""
    from shoplens.llm.packing import wide_crc32

    path = f"{checkpoint_root(spark).rstrip('/')}/corpus/token-files-{uuid.uuid4().hex}"
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_path or default_file("word_bpe_49k.json"))
    return read_token_files(spark, path).select("doc_id", "start", (F.octet_length("ids") / 2).cast("long").alias("n_tokens"),
                                                wide_crc32("ids").alias("ids_crc32"))
