"""Exact comparison of sets of shingles within families of candidates.

A family is a group of texts among which every similar pair lies. Its texts meet in one task, or, if they are many, in one
task for each pair of blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_TEXTS = 4096
BLOCK_SHINGLES = 4_000_000
CELLS = 1 << 20


def in_blocks(members: DataFrame, family: str, size: str, spread: Column) -> DataFrame:
    """Add block, low and high: each member goes to every pair (low, high) of blocks that its own block is part of."""
    sums = members.groupBy(family).agg(F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS),
                                                  F.ceil(F.sum(size) / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    out = (members.join(sums, family).withColumn("block", F.pmod(spread, F.col("blocks")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return (out.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("blocks", "other"))


def whole_groups(batches: Iterable[pa.RecordBatch], columns: int) -> Iterator[pa.Table]:
    """Rows that arrive sorted by their first columns (of whole numbers, never null), one table for each group."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch[k].to_numpy(zero_copy_only=False) for k in range(columns)])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            key = tuple(keys[:, start])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def runs_of_groups(batches: Iterable[pa.RecordBatch], columns: int, least: int = 2048) -> Iterator[pa.Table]:
    """The same rows in tables of at least `least` rows (but the last), each of whole groups: many small groups at a time."""
    held: list[pa.RecordBatch] = []
    n, last = 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch[k].to_numpy(zero_copy_only=False) for k in range(columns)])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        if held and tuple(keys[:, 0]) != last:
            cuts = np.append(0, cuts)
        start = 0
        for cut in cuts.tolist():
            if n + cut - start >= least:
                yield pa.Table.from_batches([*held, batch.slice(start, cut - start)])
                held, n, start = [], 0, cut
        held.append(batch.slice(start))
        n += batch.num_rows - start
        last = tuple(keys[:, -1])
    if held:
        yield pa.Table.from_batches(held)


def similar_in_groups(values: np.ndarray, sizes: np.ndarray, groups: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(left, right), left < right: the sets of one group with 100 * common >= percent * union, in order of left.

    The sets, of `sizes` values each, follow each other in values; groups has the number of each set's group. Common values
    are counted for many sets at once, in tables of about CELLS counts.
    """
    n = len(sizes)
    owners = np.repeat(np.arange(n), sizes)
    order = np.lexsort((values, groups[owners]))
    new = np.ones(len(values), bool)
    new[1:] = (np.diff(values[order]) != 0) | (np.diff(groups[owners[order]]) != 0)
    holders = owners[order]  # in order of group, value, then of set
    after = np.empty(len(values), np.int64)
    after[order] = np.arange(1, len(values) + 1)
    counts = np.empty(len(values), np.int64)  # later sets that hold each value
    counts[order] = np.append(np.flatnonzero(new)[1:], len(values))[np.cumsum(new) - 1]
    counts -= after
    ends = np.cumsum(sizes)
    work = np.cumsum(np.add.reduceat(counts, ends - sizes) + n) if n else ends
    left, right = [], []
    start = 0
    while start < n:
        end = max(start + 1, int(np.searchsorted(work, (work[start - 1] if start else 0) + CELLS, "right")))
        own = slice(ends[start] - sizes[start], ends[end - 1])
        c = counts[own]
        steps = np.arange(c.sum()) - np.repeat(np.cumsum(c) - c, c)
        cells = np.repeat((owners[own] - start) * n, c) + holders[np.repeat(after[own], c) + steps]
        common = np.bincount(cells, minlength=1)
        met = np.flatnonzero(common)
        a, b = met // n + start, met % n
        near = 100 * common[met] >= percent * (sizes[a] + sizes[b] - common[met])
        left.append(a[near])
        right.append(b[near])
        start = end
    return np.concatenate([*left, np.zeros(0, np.int64)]), np.concatenate([*right, np.zeros(0, np.int64)])


def similar_pairs(sets: list[np.ndarray], blocks: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each set its later partners with 100 * common >= percent * union; between blocks only, if there are two."""
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    names = np.cumsum(np.diff(values[order], prepend=values[order[0]]) != 0)
    holders = owners[order]  # in order of shingle, then of set
    starts = np.flatnonzero(np.diff(names, prepend=-1))
    ends = np.append(starts[1:], len(names))
    of_value = np.empty(len(values), np.int64)
    of_value[order] = names
    place = np.empty(len(values), np.int64)
    place[order] = np.arange(len(values))
    two = blocks.min() != blocks.max()
    at = 0
    for k, size in enumerate(sizes):
        own = slice(at, at + size)
        at += size
        after = place[own] + 1
        counts = ends[of_value[own]] - after  # later sets that hold each shingle
        total = int(counts.sum())
        if not total:
            continue
        steps = np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts)
        common = np.bincount(holders[np.repeat(after, counts) + steps], minlength=len(sets))
        near = (common > 0) & (100 * common >= percent * (size + sizes - common))
        if two:
            near &= blocks != blocks[k]
        if near.any():
            yield k, np.flatnonzero(near)
