"""The prefix trie of many conversations: which openings they share, and how many tokens shared openings save.

A node is one sequence of first turns; conversations that begin with it are its members. Most sequences belong to a single
conversation. A count-min table over hashed prefixes, of fixed size, never counts too low: where it says one, the prefix is
no one else's, and its node is written at once. Only the other prefixes are shuffled and grouped exactly.

Sums over subtrees need no walk: what belongs to a node is credited to its smallest member, and each node adds up what its
members carry from there on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoplens.llm.tables import saved

SLOTS = 1 << 23  # of each of the two rows of the count-min table, one byte each however many prefixes there are
CHUNK = 1 << 12  # slots that travel together
IDS_JOINED = 1 << 12  # members whose ids form one row on the way to their hash
NO_ENDS = hashlib.sha256().hexdigest()


def within() -> WindowSpec:
    """A conversation's turns in one part, in order."""
    return Window.partitionBy("conv_id", "part").orderBy("at")


def in_order(turns: DataFrame) -> DataFrame:
    """(conv_id, part, at, one, two, words): turns ordered by conversation, turn, role and text, which become two hashes.

    Turns lie in parts by range, so a very long conversation spreads over several.
    """
    order = ["conv_id", "turn", "role", "text"]
    return saved(turns.repartitionByRange("conv_id", "turn").sortWithinPartitions(*order).select(
        "conv_id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"),
        F.xxhash64("role", "text").alias("one"), F.xxhash64("text", F.length("role"), "role").alias("two"),
        F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+")).cast("long").alias("words")), "turns")


def spread_conversations(laid: DataFrame) -> DataFrame:
    """(conv_id, last_part) of conversations that lie in several parts: fewer than there are parts."""
    return saved(laid.groupBy("conv_id").agg(F.min("part").alias("first_part"), F.max("part").alias("last_part"))
                 .where("first_part < last_part").select("conv_id", "last_part"), "spread")


def running(laid: DataFrame, spread: DataFrame, name: str, total: Callable[[str], Column], value: str,
            join: Callable[[Column, Column], Column]) -> DataFrame:
    """`name`: `total` (a sum or another fold) of `value` over a conversation's turns up to each.

    Within parts by a window; what earlier parts of a conversation add is a row for each of them.
    """
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (laid.join(F.broadcast(spread.select("conv_id")), "conv_id").groupBy("conv_id", "part")
               .agg(total(value).alias("own_")).select("conv_id", "part", total("own_").over(earlier).alias("carried_")))
    return (laid.withColumn(name, total(value).over(within())).join(F.broadcast(carried), ["conv_id", "part"], "left")
            .withColumn(name, join(F.col(name), F.coalesce("carried_", F.lit(0)))).drop("carried_"))


def prefixes(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every prefix of every conversation, and the conversations that lie in several parts.

    conv_id, part, at, depth; its two hashes and those of the prefix before it; words of its last text; whether the
    conversation ends there. Hashes join those of the turns with their places, so they can be built up from any part.
    """
    laid = in_order(turns)
    spread = spread_conversations(laid)
    rows = running(laid.withColumn("each", F.lit(1).cast("long")), spread, "depth", F.sum, "each", lambda a, b: a + b)
    rows = (rows.withColumn("own_one", F.xxhash64("one", "two", "depth")).withColumn("own_two", F.xxhash64("depth", "two", "one"))
            .withColumn("ends", F.lead("at").over(within()).isNull()).drop("one", "two", "each"))
    for k in ("one", "two"):
        rows = running(rows, spread, k, F.bit_xor, f"own_{k}", lambda a, b: a.bitwiseXOR(b))
        rows = rows.withColumn(f"parent_{k}", F.col(k).bitwiseXOR(F.col(f"own_{k}"))).drop(f"own_{k}")
    rows = rows.join(F.broadcast(spread), "conv_id", "left").withColumn(
        "ends", F.col("ends") & (F.col("part") == F.coalesce("last_part", "part"))).drop("last_part")
    return saved(rows, "prefixes"), spread


def _slots(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = values.view(np.uint64)
    return (values >> np.uint64(41)).astype(np.int64), SLOTS + (values & np.uint64(SLOTS - 1)).astype(np.int64)


def count_min(rows: DataFrame) -> Broadcast:
    """A count-min table of the hashes `one`, with counts up to 2: 16 MB, sent to all executors."""
    def emitted(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"chunk": pa.array(counts, pa.int32()),
                                           "counts": pa.array([x.tobytes() for x in counts.values()], pa.binary())})

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * SLOTS, np.uint8)
        for batch in batches:
            for slots in _slots(batch[0].to_numpy()):
                slots, n = np.unique(slots, return_counts=True)
                counts[slots] = np.minimum(counts[slots] + n, 2)
        chunks = counts.reshape(-1, CHUNK)
        yield emitted({int(k): chunks[k] for k in np.flatnonzero(chunks.any(axis=1))})

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, held in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                counts = np.frombuffer(held, np.uint8)
                sums[chunk] = np.minimum(sums[chunk] + counts, 2) if chunk in sums else counts
        yield emitted(sums)

    kind = "chunk int, counts binary"
    table = np.zeros((2 * SLOTS // CHUNK, CHUNK), np.uint8)
    for chunk, held in rows.select("one").mapInArrow(count, kind).repartition("chunk").mapInArrow(add, kind).collect():
        table[chunk] = np.frombuffer(held, np.uint8)
    return rows.sparkSession.sparkContext.broadcast(table.reshape(-1))


def shared(table: Broadcast, column: str) -> Column:
    """Whether several conversations may have the prefix of this hash; if not, one has it."""
    @F.arrow_udf("boolean")
    def judge(values: pa.Array) -> pa.Array:
        first, second = _slots(values.to_numpy())
        return pa.array(np.minimum(table.value[first], table.value[second]) > 1)

    return judge(column)


def ends_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's comma-joined conv_ids in rising order, for rows (one, two, conv_id).

    Ids are joined to long strings in parallel, so that a node where very many conversations end takes few rows to hash.
    """
    def joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two, ids = (c.to_numpy() for c in batch.columns)
            new = np.flatnonzero((np.diff(one, prepend=~one[:1]) != 0) | (np.diff(two, prepend=~two[:1]) != 0))
            starts = np.unique(np.concatenate([new, np.arange(0, len(one), IDS_JOINED)])).astype(np.int64)
            yield pa.RecordBatch.from_pydict({
                "one": pa.array(one[starts]), "two": pa.array(two[starts]), "least": pa.array(ids[starts]),
                "ids": pa.array([",".join(map(str, x.tolist())) for x in np.split(ids, starts[1:])] if len(ids) else [], pa.string())})

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done: list[tuple] = []
            for one, two, ids in zip(*(batch[c].to_pylist() for c in ("one", "two", "ids"))):
                if (one, two) == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (one, two), hashlib.sha256()
                state.update(ids.encode())
            yield _hash_rows(done)
        yield _hash_rows([(*node, state.hexdigest())] if node else [])

    order = ["one", "two", "conv_id"]
    parts = (ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(joined, "one long, two long, least long, ids string"))
    return (parts.repartition("one", "two").sortWithinPartitions("one", "two", "least")
            .mapInArrow(hashed, "one long, two long, ends_sha256 string"))


def _hash_rows(rows: list[tuple]) -> pa.RecordBatch:
    one, two, digest = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(digest, pa.string())],
                                      ["one", "two", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: conv_id (smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens,
    ends_sha256.

    turns: conv_id, turn (any orderable type, null first), role, text; conversations: conv_id of all, if some have no turn.
    Null roles and texts count as empty; turns of equal number follow by role and text, repeated rows one after another;
    rows with a null conv_id are left out. The root, at depth 0, has every conversation as a member; without any, no row.

    n_leaves: childless nodes in the subtree; saved_tokens: over the subtree, a node's members but one times the words of
    its last text; ends_sha256: hash of the ids of the conversations that end there.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
                         ).where("conv_id is not null")
    rows, spread = prefixes(turns)
    table = count_min(rows)
    rows = saved(rows.withColumn("shared", shared(table, "one"))
                 .withColumn("parent_shared", (F.col("depth") == 1) | shared(table, "parent_one")), "screened")
    everyone = rows.where("depth = 1").select("conv_id")
    if conversations is not None:
        everyone = saved(everyone.union(conversations.select("conv_id").where("conv_id is not null")).distinct(), "everyone")
    first = everyone.agg(F.min("conv_id")).first()[0]
    node = ["one", "two"]
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]

    # prefixes of one conversation: their nodes are known at once, but for a parent that others may share
    single = rows.where("not shared").select(
        "conv_id", "depth", F.when(F.col("depth") == 1, F.lit(first)).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        F.lit(1).alias("n_convs"), F.when(F.col("ends"), 0).otherwise(1).alias("n_children"), F.lit(1).alias("n_leaves"),
        F.lit(0).alias("saved_tokens"),
        F.when(F.col("ends"), F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(NO_ENDS).alias("ends_sha256"),
        "parent_one", "parent_two", "parent_shared")

    # prefixes that several conversations may have
    grouped = saved(rows.where("shared").groupBy(*node).agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
        F.count_if("ends").alias("n_ends"), F.first("words").alias("words"), F.first("parent_one").alias("parent_one"),
        F.first("parent_two").alias("parent_two")), "grouped")
    above = ["parent_one", "parent_two"]
    children = (grouped.select(*above).union(single.where("parent_shared").select(*above))
                .groupBy(*[F.col(a).alias(b) for a, b in zip(above, node)]).agg(F.count(F.lit(1)).alias("n_children")))
    leaves = rows.where("ends and not shared").select("conv_id").union(grouped.where("n_ends = n_convs").select("conv_id"))
    through = (rows.where("shared").join(leaves.withColumn("leaf", F.lit(1)), "conv_id")
               .groupBy(*node).agg(F.sum("leaf").alias("n_leaves")))
    savings = grouped.where("n_convs > 1 and words > 0").select(
        "conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saving"))
    carriers = savings.groupBy("conv_id").agg(F.sum("saving").alias("all_"))
    carried = (rows.where("shared").select("conv_id", "part", "at", "depth", *node).join(carriers, "conv_id")
               .join(savings, ["conv_id", "depth"], "left").fillna(0, ["saving"]))
    below = (running(carried, spread, "upto", F.sum, "saving", lambda a, b: a + b)
             .groupBy(*node).agg(F.sum(F.col("all_") - F.col("upto") + F.col("saving")).alias("saved_tokens")))
    hashes = ends_hashes(rows.where("shared and ends"))
    parents = grouped.select(*[F.col(b).alias(a) for a, b in zip(above, node)], F.col("conv_id").alias("parent"))
    several = (grouped.join(children, node, "left").join(through, node, "left").join(below, node, "left")
               .join(hashes, node, "left").fillna(0, ["n_children", "n_leaves", "saved_tokens"]).fillna(NO_ENDS, ["ends_sha256"])
               .join(parents, above, "left")
               .withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(first))
                           .otherwise(F.coalesce("parent", "conv_id"))))  # no such parent: one conversation has both prefixes
    own = ~F.col("parent_shared") | (F.col("depth") == 1)
    alone = single.where(own).select(*columns).union(
        single.where(~own).join(parents, above).withColumn("parent_conv_id", F.col("parent")).select(*columns))

    # the root: its columns come from several one-row sums
    zero = F.lit(0).cast("long")
    turnless = everyone.join(rows.where("depth = 1").select("conv_id"), "conv_id", "left_anti")
    sums = [everyone.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")),
            children.where("one = 0 and two = 0").select("n_children"), leaves.agg(F.count(F.lit(1)).alias("n_leaves")),
            savings.agg(F.sum("saving").alias("saved_tokens")),
            ends_hashes(turnless.select(zero.alias("one"), zero.alias("two"), "conv_id")).select("ends_sha256")]
    root = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sums).agg(
        *[F.max(c).alias(c) for c in columns if c not in ("depth", "parent_conv_id")]).where("n_convs > 0").select(
        "conv_id", zero.alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", zero), F.greatest("n_leaves", F.lit(1)), F.coalesce("saved_tokens", zero),
        F.coalesce("ends_sha256", F.lit(NO_ENDS)))
    out = several.select(*columns).union(alone).union(root)
    return out.select(*[F.col(c).cast("string" if c == "ends_sha256" else "long").alias(c) for c in columns])
