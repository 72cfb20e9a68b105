"""Near-duplicate documents: an exact join on the Jaccard similarity of shingle sets, with adaptive prefixes.

All shingles are put in one order, rare ones first. Two similar sets share at least one shingle among the first few of
each; if both prefixes are longer by m - 1 they share at least m. Each document chooses m by the estimated number of others
that its prefix would meet, so a text full of common passages must share more before it is compared. Equal sets take part once.

Sets that meet are first held against each other by short bit sketches, which rule out most pairs and never a similar one. What
they leave ties sets into families, within which the texts' sets are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components, local_components
from shoplens.llm.families import in_blocks, similar_pairs, whole_groups
from shoplens.llm.shingles import set_key, shingle_sets, text_blocks
from shoplens.llm.tables import free_name, read_table, saved

SLOTS = 1 << 22
CHUNK = 1 << 12  # slots whose counts travel together
MOST_MATCHES = 8  # the longest prefixes tried; any length gives the same result


def slot_of(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(42)).astype(np.int64)


def token_frequencies(texts: DataFrame, sets_of) -> np.ndarray:
    """How many sets hold the tokens of each of SLOTS hash slots, over the whole table (a fixed number of counts).

    The count most slots have comes from rare tokens that share them, and is taken off with three times the deviation that
    chance gives it. What is left tells the tokens of shared passages from rare ones.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for _, part in text_blocks(batch[0].to_pylist()):
                np.add.at(counts, slot_of(np.concatenate(sets_of(part))), 1)
        chunks = counts.reshape(-1, CHUNK)
        used = np.flatnonzero(chunks.any(axis=1))
        yield pa.RecordBatch.from_pydict({
            "chunk": pa.array(used, pa.int32()),  # counts as narrow as they fit
            "counts": pa.array([chunks[k].astype(np.min_scalar_type(chunks[k].max())).tobytes() for k in used], pa.binary())})

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, held in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                counts = np.frombuffer(held, f"u{len(held) // CHUNK}")
                sums[chunk] = sums[chunk] + counts if chunk in sums else counts.astype(np.int64)
        yield pa.RecordBatch.from_pydict({"chunk": pa.array(sums, pa.int32()),
                                          "counts": pa.array([x.tobytes() for x in sums.values()], pa.binary())})

    kind = "chunk int, counts binary"
    out = np.zeros((SLOTS // CHUNK, CHUNK), np.int64)
    for chunk, held in texts.mapInArrow(count, kind).repartition("chunk").mapInArrow(add, kind).collect():
        out[chunk] = np.frombuffer(held, np.int64)
    out = out.reshape(-1)
    usual = float(np.median(out))
    return np.maximum(out - usual - 3 * np.sqrt(usual), 0).astype(np.float32)


def chosen_prefix(values: np.ndarray, excess: np.ndarray, percent: int) -> tuple[int, np.ndarray]:
    """(m, prefix): the matches that a partner must share with this prefix, and the prefix. Values are distinct, in order.

    Longer prefixes cost their own length; each further match divides the chance meetings.
    """
    met = excess[slot_of(values)]
    order = np.argsort(np.frexp(met)[1].astype(np.int8), kind="stable")  # rarity in powers of two, then by hash
    least = -(-percent * len(values) // 100)  # a partner shares at least so many
    first = len(values) - least + 1
    matches = min(MOST_MATCHES, least)
    lengths = first + np.arange(matches)
    meetings = np.cumsum(met[order[:lengths[-1]]], dtype=float)[lengths - 1]
    m = int(np.argmin(lengths + meetings / np.arange(1, matches + 1) ** 2))
    return m + 1, values[order[:lengths[m]]]


def odd_bits(values: np.ndarray) -> bytes:
    """One bit for each slot that an odd number of the set's hashes falls into, with at least two slots a hash.

    The bits in which two sets differ are no more than the hashes that only one of them has.
    """
    slots = 2 << max(6, (len(values) - 1).bit_length())
    return np.packbits(np.bincount((values & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1).tobytes()


def not_ruled_out(sketches: list[bytes], sizes: np.ndarray, blocks: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each set some partners such that every pair with 100 * common >= percent * union is among them once.

    Between blocks only, if there are two. Longer sketches are folded to the length of shorter ones.
    """
    widths = np.array([len(x) for x in sketches])
    two = blocks.min() != blocks.max()
    for width in np.unique(widths):
        own, longer = np.flatnonzero(widths == width), np.flatnonzero(widths == 2 * width)
        bits = np.frombuffer(b"".join(sketches[k] for k in own), np.uint64).reshape(len(own), width // 8)
        folded = np.frombuffer(b"".join(sketches[k] for k in longer), np.uint64).reshape(len(longer), 2, width // 8)
        bits, at = np.concatenate([bits, folded[:, 0] ^ folded[:, 1]]), np.concatenate([own, longer])
        for k in range(len(own)):
            others = at[k + 1:]
            both = sizes[at[k]] + sizes[others]
            near = (100 + percent) * np.bitwise_count(bits[k] ^ bits[k + 1:]).sum(axis=1, dtype=np.int64) <= (100 - percent) * both
            near &= (100 + percent) * np.abs(sizes[at[k]] - sizes[others]) <= (100 - percent) * both
            if two:
                near &= blocks[others] != blocks[at[k]]
            if near.any():
                yield int(at[k]), others[near]


def near_documents(docs: DataFrame, percent: int = 80, width: int = 5, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id reachable over similar pairs.

    Two documents link when 100 * common >= percent * union. Texts that are null or without words link with nothing. Rows
    with a null id are returned unlinked. Rows with equal ids are one document for links.
    """
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    excess = docs.sparkSession.sparkContext.broadcast(token_frequencies(rows.select("text"), _sets(width)))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task need no prefix of their own
        for batch in batches:
            sizes, names, needs, prefixes, sketches = [], [], [], [], []
            for _, part in text_blocks(batch[1].to_pylist()):
                for values in shingle_sets(part, width):
                    name = set_key(values)
                    m, prefix = (0, values[:0]) if name in seen or not len(values) else chosen_prefix(
                        values, excess.value, percent)
                    sketches.append(None if name in seen or not len(values) else odd_bits(values))
                    seen.add(name)
                    sizes.append(len(values))
                    names.append(name)
                    needs.append(m)
                    prefixes.append(prefix.view(np.int64))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch[0], "n_shingles": pa.array(sizes, pa.int64()), "name": pa.array(names, pa.int64()),
                "need": pa.array(needs, pa.int32()), "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "sketch": pa.array(sketches, pa.binary())})

    described = saved(rows.mapInArrow(
        describe, "doc_id long, n_shingles long, name long, need int, prefix array<long>, sketch binary"), "prefixes")
    families = _families(described, percent)
    members = (described.where("doc_id is not null and n_shingles > 0").groupBy("name")
               .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
               .join(families, "name"))
    placed = in_blocks(members, "family", "n_shingles", F.col("name"))

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 3):
            names, blocks = table["name"].to_numpy(), table["block"].to_numpy()
            sets = [s for _, part in text_blocks(table["text"].to_pylist()) for s in shingle_sets(part, width)]
            right = [k for k, s in enumerate(sets) if set_key(s) == names[k]]  # else another row with the same doc_id
            if len(right) < 2 or table["low"][0].as_py() != table["high"][0].as_py() and len(set(blocks[right])) < 2:
                continue
            pairs = list(similar_pairs([sets[k] for k in right], blocks[right], percent))
            if pairs:
                a = np.concatenate([np.full(len(near), k) for k, near in pairs])
                to = local_components(len(right), a, np.concatenate([near for _, near in pairs]))
                names = names[right]
                on = np.flatnonzero(to != np.arange(len(to)))
                yield pa.RecordBatch.from_pydict({"a": pa.array(names[on]), "b": pa.array(names[to[on]])})

    links = (rows.join(placed, "doc_id").select("family", "low", "high", "block", "name", "text")
             .repartition("family", "low", "high").sortWithinPartitions("family", "low", "high")
             .mapInArrow(compared, "a long, b long"))
    groups = connected_components(links)
    found = (described.where("n_shingles > 0").groupBy("name").agg(F.min("doc_id").alias("least"))
             .join(groups.withColumnRenamed("node", "name"), "name", "left")
             .withColumn("component", F.coalesce("component", "name")))
    least = found.groupBy("component").agg(F.min("least").alias("component_id"))
    named = found.join(least, "component").select("name", "component_id")
    return (described.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("name")).alias("name"))
            .join(named, "name", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id")))


def _sets(width: int):
    return lambda part: shingle_sets(part, width)


def _families(described: DataFrame, percent: int) -> DataFrame:
    """(name, family): sets that may be similar lie in one family."""
    tokens = described.select("name", "need", F.explode("prefix").alias("token"))
    whole = Window.partitionBy("token")
    shared = saved(tokens.select("*", F.min("name").over(whole).alias("least"), F.max("name").over(whole).alias("most"))
                   .where("least < most").select("token", "name", "need").distinct(), "shared")
    # a set takes part if it shares as many tokens as it needs; tokens held by the same sets count as one meeting
    enough = shared.groupBy("name").agg(F.count(F.lit(1)).alias("met"), F.first("need").alias("need")).where("met >= need")
    holders = shared.join(enough.select("name"), "name", "left_semi")
    same = holders.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("name")).alias("who")).where("n > 1")
    meetings = holders.join(same.groupBy("n", "who").agg(F.min("token").alias("token")).select("token"), "token", "left_semi")
    sketches = described.where("sketch is not null").dropDuplicates(["name"]).select("name", "n_shingles", "sketch")
    placed = in_blocks(meetings.select("token", "name").join(sketches, "name"), "token", "n_shingles", F.col("name"))

    def alike(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 3):
            blocks = table["block"].to_numpy()
            if len(blocks) < 2 or table["low"][0].as_py() != table["high"][0].as_py() and blocks.min() == blocks.max():
                continue
            pairs = list(not_ruled_out(table["sketch"].to_pylist(), table["n_shingles"].to_numpy(), blocks, percent))
            if pairs:
                left = np.concatenate([np.full(len(near), k) for k, near in pairs])
                to = local_components(len(blocks), left, np.concatenate([near for _, near in pairs]))
                on, names = np.flatnonzero(to != np.arange(len(to))), table["name"].to_numpy()
                yield pa.RecordBatch.from_pydict({"a": pa.array(names[on]), "b": pa.array(names[to[on]])})

    ties = (placed.select("token", "low", "high", "block", "name", "n_shingles", "sketch")
            .repartition("token", "low", "high").sortWithinPartitions("token", "low", "high").mapInArrow(alike, "a long, b long"))
    return connected_components(ties.distinct()).select(F.col("node").alias("name"), F.col("component").alias("family"))


def one_of_each(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """The documents without near copies, and of each group of near copies the one with the smallest doc_id.

    Of rows with equal ids one may be another's copy; rows with a null id stay.
    """
    mark = free_name(docs, "near_copy_of")
    groups = near_documents(docs, percent, width).where("doc_id <> component_id").select(
        F.col("doc_id").alias(mark)).distinct()
    return docs.join(groups, docs["doc_id"] == groups[mark], "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_documents(read_table(spark, data_dir, "documents"))
