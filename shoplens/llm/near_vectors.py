"""Near-duplicate embeddings by hashing to the E8 lattice.

Each table projects a unit vector to eight random dimensions and takes the nearest point of the E8 lattice as its cell;
the next-nearest neighbouring cells are probed as well. Vectors that meet in a cell are compared exactly. Equal vectors are
counted, not paired, and cells with many vectors are compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components, local_components
from shoplens.llm.families import whole_groups
from shoplens.llm.tables import read_table, saved

TABLES = 12
PROBES = 3  # cells beside a vector's own
SCALE = 0.9  # lattice units per unit of a projected difference
BLOCK = 1024


def shortest_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8: from one cell's centre to its neighbours'."""
    whole = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1, -1), repeat=2):
            v = np.zeros(8)
            v[i], v[j] = a, b
            whole.append(v)
    halves = [np.array(s) / 2 for s in product((1, -1), repeat=8) if s.count(-1) % 2 == 0]
    return np.array(whole + halves)


def nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest whole-number points with an even sum: where rounding gives an odd sum, the worst coordinate goes over."""
    out = np.rint(x)
    odd = np.flatnonzero(out.sum(axis=1) % 2)
    rest = x[odd] - out[odd]
    worst = np.abs(rest).argmax(axis=1)
    at = np.arange(len(odd))
    out[odd, worst] += np.where(rest[at, worst] >= 0, 1, -1)
    return out


def nearest_point(x: np.ndarray) -> np.ndarray:
    """Nearest point of E8 to each row: of the even points and of those moved by a half in every coordinate."""
    whole, half = nearest_even(x), nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def cell_keys(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """For each unit vector the hashed keys of its cell and the probed ones, over all tables."""
    random = np.random.default_rng(11)
    around = shortest_vectors()
    weights = random.integers(1 << 62, size=8, dtype=np.int64) * 2 + 1
    keys = []
    for table in range(TABLES):
        x = vectors @ random.standard_normal((vectors.shape[1], 8)) * SCALE
        own = nearest_point(x)
        order = np.argpartition(-(x - own) @ around.T, PROBES, axis=1)[:, :PROBES]
        cells = np.concatenate([own[:, None], own[:, None] + around[order]], axis=1)
        with np.errstate(over="ignore"):
            key = ((cells * 2).astype(np.int64) * weights).sum(axis=2) + (labels[:, None] * 64 + table) * weights[::-1][0]
            keys.append((key ^ (key >> 31)) * weights[1])
    return np.concatenate(keys, axis=1)


def _compare(key: int, blocks: np.ndarray, vectors: np.ndarray, keys: np.ndarray, threshold: float,
             ) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs at or above the threshold that meet in no cell of smaller key; between blocks if there are two."""
    first = np.flatnonzero(blocks == blocks.min())
    second = np.flatnonzero(blocks == blocks.max())
    left, right = np.nonzero(vectors[first] @ vectors[second].T >= threshold)
    left, right = first[left], second[right]
    if blocks.min() == blocks.max():
        left, right = left[left < right], right[left < right]
    new = np.ones(len(left), bool)
    for start in range(0, len(left), 8192):
        a, b = keys[left[start:start + 8192]], keys[right[start:start + 8192]]
        for k in range(keys.shape[1]):
            new[start:start + 8192] &= ~((a[:, k, None] == b) & (b < key)).any(axis=1)
    return left[new], right[new]


def near_vectors(vectors: DataFrame, threshold: float = 0.98, key: str = "vec_id", vector: str = "embedding",
                 label: str = "label") -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Only vectors of equal label and length are compared, by cosine in double precision. A vector or label that is null,
    and a vector that is zero, empty or holds a null, NaN or infinity, links with nothing. Rows with equal ids count as
    different vectors.
    """
    rows = vectors.select(F.col(f"`{key}`").cast("long").alias("vec_id"), F.col(f"`{label}`").cast("long").alias("label"),
                          F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    usable = F.expr("label is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and "
                    "abs(x) < double('Infinity')) and exists(vector, x -> x <> 0)")
    rows = saved(rows.select("vec_id", F.when(usable, F.col("label")).alias("label"), "vector",
                             F.xxhash64("label", "vector").alias("h1"), F.xxhash64(F.lit(1), "label", "vector").alias("h2")),
                 "vectors")
    classes = saved(rows.where("label is not null").groupBy("h1", "h2").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"),
        F.first("vector").alias("vector")), "classes")

    def to_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies, labels, held = (batch[k].to_pylist() for k in range(4))
            lengths = np.array([len(v) for v in held])
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                x = np.array([held[k] for k in at])
                x /= np.abs(x).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                keys = cell_keys(x, np.array([labels[k] for k in at]) * 8192 + length)
                yield pa.RecordBatch.from_pydict({
                    "id": pa.array([ids[k] for k in at], pa.int64()), "copies": pa.array([copies[k] for k in at], pa.int64()),
                    "unit": pa.array([v.tobytes() for v in x], pa.binary()),
                    "keys": pa.array(list(keys), pa.list_(pa.int64()))})

    placed = saved(classes.select("id", "copies", "label", "vector")
                   .mapInArrow(to_cells, "id long, copies long, unit binary, keys array<long>"), "cells")
    cells = placed.select("id", F.explode(F.array_distinct("keys")).alias("cell"))
    shared = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    meeting = (cells.join(shared, "cell")
               .withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
               .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("id", "cell", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 3):
            cell, block = table["cell"][0].as_py(), table["block"].to_numpy()
            if table["low"][0].as_py() != table["high"][0].as_py() and block.min() == block.max():
                continue  # the other block is empty
            units = np.frombuffer(b"".join(table["unit"].to_pylist()), np.float64).reshape(len(block), -1)
            keys = np.array(table["keys"].to_pylist())
            left, right = _compare(cell, block, units, keys, threshold)
            if len(left):
                ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
                links = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
                to = local_components(len(ids), left, right)
                on = np.flatnonzero(links)
                yield pa.RecordBatch.from_pydict({"id": pa.array(ids[on]), "links": pa.array(links[on].astype(np.int64)),
                                                  "to": pa.array(ids[to[on]])})

    links = saved(meeting.join(placed, "id").select("cell", "low", "high", "block", "id", "copies", "unit", "keys")
                  .repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high")
                  .mapInArrow(compared, "id long, links long, to long"), "links")
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("to").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = (classes.select("h1", "h2", "id", "copies").join(counts, "id", "left")
             .join(groups.withColumnRenamed("node", "id"), "id", "left"))
    out = rows.join(found, (rows.h1 == found.h1) & (rows.h2 == found.h2) & rows.label.isNotNull(), "left")
    component = F.coalesce("component", "id", "vec_id")
    return out.select("vec_id", F.coalesce(F.col("links") + F.col("copies") - 1, F.col("copies") - 1, F.lit(0))
                      .cast("long").alias("n_links"), component.alias("component_id"),
                      (F.col("vec_id") == component).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups among all vectors of the embeddings table."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
