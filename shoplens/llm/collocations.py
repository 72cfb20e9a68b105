"""Collocations: phrases of two to four words that occur together far more often than their parts do apart.

A phrase cut in two scores by how often it occurs against how often its parts do; the worst cut counts. Frequent words and
pairs are counted first. A phrase occurs no more often than the pair that begins it, nor than the pair that ends it, and
these bound its score. So phrases grow only from the pairs with the best bounds; if too few of what they give survive, the
next pairs follow, until every language's last place is settled or it has no pairs left.

Within tasks words are numbers: 64-bit hashes of the word and its language.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.shingles import mixed, powers
from shoplens.llm.tables import read_table, saved

SLOTS = 1 << 25  # of the tables that tell which words and pairs matter: 32 MB however large the corpus is
FREQUENT, BEGINS, ENDS = 1, 2, 4  # marks of a pair: frequent; phrases may begin with it; phrases may end with it
_BREAK = re.compile(rb"[.,;:!?\n-\r]")
_KIND = np.zeros(256, np.uint8)  # 0: part of a word
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?\n\x0b\x0c\r"]] = 2
_LOWER = bytes(k + 32 if 65 <= k <= 90 else k for k in range(256))
_OF_BYTE = np.random.default_rng(12).integers(0, 1 << 64, 256, np.uint64)
_OF_PLACE = np.random.default_rng(13).integers(0, 1 << 63, 4, np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Words:
    """The words of some texts of one language in text order: their numbers, pieces, and places in the lower-cased bytes."""

    ids: np.ndarray
    pieces: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: bytes


def text_parts(texts: Iterable[str | None], size: int = 1 << 21) -> Iterator[bytes]:
    """Texts as UTF-8, joined to parts of about `size` bytes; a longer text is cut between two of its pieces."""
    held: list[bytes] = []
    room = size
    for text in texts:
        data = (text or "").encode()
        while len(data) > room:
            cut = next((m.end() for m in _BREAK.finditer(data, room)), len(data))
            yield b"\n".join([*held, data[:cut]]) + b"\n"
            held, room, data = [], size, data[cut:]
        held.append(data)
        room -= len(data) + 1
    yield b"\n".join(held) + b"\n"


def words_of(part: bytes, lang: str) -> Words:
    """Cut a part of `text_parts` into pieces and words."""
    data = part.translate(_LOWER)
    values = np.frombuffer(data, np.uint8)
    kinds = _KIND[values]
    edges = np.flatnonzero(np.diff(kinds == 0, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(1 << max(22, len(data).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_OF_BYTE[values] * up[:len(data)])])
    salt = np.uint64(int.from_bytes(blake2b(lang.encode(), digest_size=8).digest()))
    ids = mixed(mixed((sums[ends] - sums[starts]) * down[starts]) + salt)
    return Words(ids, np.cumsum(kinds == 2, dtype=np.int32)[starts], starts, ends, data)


def each_part(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """The words of rows (text, lang), one language at a time."""
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            texts = batch["text"].filter(pa.array(langs.indices.to_numpy() == code))
            for part in text_parts(x.as_py() for x in texts):
                yield lang, words_of(part, lang)


class Tally:
    """Counts rows of word numbers, and hands the counts on whenever it holds `size` rows, to bound memory."""

    def __init__(self, columns: list[str], size: int = 1 << 21):
        self.columns, self.size, self.rows, self.held = columns, size, [], 0

    def add(self, *phrases: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.rows.append(phrases)
        self.held += len(phrases[0])
        if self.held >= self.size:
            yield from self.counted()

    def counted(self) -> Iterator[pa.RecordBatch]:
        if self.held:
            columns = [np.concatenate(x) for x in zip(*self.rows)]
            self.rows, self.held = [], 0
            keys = mixed(sum(x * p for x, p in zip(columns, _OF_PLACE)))
            order = np.argsort(keys)
            heads = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
            n = np.diff(heads, append=len(order))
            yield pa.RecordBatch.from_arrays([*(pa.array(x[order[heads]].view(np.int64)) for x in columns), pa.array(n)],
                                             [*self.columns, "n"])


def counts(docs: DataFrame, columns: list[str], phrases: Callable[[Words], Iterable[tuple[np.ndarray, ...]]],
           least: int) -> DataFrame:
    """How often each phrase that `phrases` finds occurs, if `least` times or more."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally(columns)
        for _, words in each_part(batches):
            for found in phrases(words):
                yield from tally.add(*found)
        yield from tally.counted()

    return (docs.mapInArrow(count, ", ".join(f"{c} long" for c in [*columns, "n"]))
            .groupBy(*columns).agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def word_counts(docs: DataFrame) -> DataFrame:
    """Every word of every language: id, lang, word, n."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in each_part(batches):
            ids, first, n = np.unique(words.ids, return_index=True, return_counts=True)
            spans = zip(words.starts[first].tolist(), words.ends[first].tolist())
            yield pa.RecordBatch.from_pydict({
                "id": pa.array(ids.view(np.int64)), "lang": pa.repeat(lang, len(ids)),
                "word": pa.array([words.data[a:b] for a, b in spans], pa.binary()).cast(pa.string()), "n": pa.array(n)})

    return docs.mapInArrow(count, "id long, lang string, word string, n long").groupBy("id", "lang", "word").agg(
        F.sum("n").alias("n"))


def slots_of(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return ((first >> np.uint64(39)) ^ (second >> np.uint64(14))) & np.uint64(SLOTS - 1)


def marked(rows: DataFrame) -> Broadcast:
    """A table of SLOTS bytes that holds each row's marks at the slot of its two numbers (a, b), sent to all executors.

    Rows that share a slot share their marks: a few more phrases are then counted, none is missed.
    """
    slot = (F.shiftrightunsigned("a", 39).bitwiseXOR(F.shiftrightunsigned("b", 14))).bitwiseAND(SLOTS - 1)
    packed = (rows.select(slot.alias("slot"), "marks").groupBy(F.shiftright("slot", 3).alias("at"))
              .agg(F.expr("bit_or(shiftleft(cast(marks as bigint), cast(8 * (slot & 7) as int)))").alias("marks")).toArrow())
    table = np.zeros(SLOTS // 8, np.int64)
    table[packed["at"].to_numpy()] = packed["marks"].to_numpy()
    return rows.sparkSession.sparkContext.broadcast(table.view(np.uint8))


def best(rows: DataFrame, places: int, *order: str) -> DataFrame:
    """Each language's first `places` rows by falling `order`, and all that tie with the last; equal values are counted first."""
    before = Window.partitionBy("lang").orderBy(*[F.desc(c) for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    values = rows.groupBy("lang", *order).agg(F.count(F.lit(1)).alias("rows_"))
    return rows.join(values.withColumn("before_", F.coalesce(F.sum("rows_").over(before), F.lit(0)))
                     .where(F.col("before_") < places).select("lang", *order), ["lang", *order], "left_semi").select(*rows.columns)


def score(a: str, left: str, right: str) -> F.Column:
    return F.expr(f"cast({a} as decimal(20, 0)) * 2000000 div ({left} + {right})")


def worst_cut(*cuts: tuple[str, str]) -> F.Column:
    """(score, cut, l, r) of the cut with the lowest score, the first of equals."""
    found = [F.struct(score("n", left, right).alias("score"), F.lit(k).alias("cut"), F.col(left).alias("l"), F.col(right).alias("r"))
             for k, (left, right) in enumerate(cuts, 1)]
    return F.least(*found) if len(found) > 1 else found[0]


def frequent_pairs(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """(a, b, n, lang, n_a, n_b, score): pairs of neighbouring words that occur `least` times or more."""
    known = marked(words.select(F.col("id").alias("a"), F.lit(0).alias("b"), F.lit(1).alias("marks")))

    def pairs(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        known_ = known.value[slots_of(words.ids, np.uint64(0))] > 0
        at = np.flatnonzero((words.pieces[1:] == words.pieces[:-1]) & known_[1:] & known_[:-1])
        yield words.ids[at], words.ids[at + 1]

    return (counts(docs, ["a", "b"], pairs, least)
            .join(words.select(F.col("id").alias("a"), "lang", F.col("n").alias("n_a")), "a")
            .join(words.select(F.col("id").alias("b"), F.col("n").alias("n_b")), "b")
            .withColumn("score", score("n", "n_a", "n_b")))


def grown(docs: DataFrame, pairs: DataFrame, levels: DataFrame, least: int) -> DataFrame:
    """(a, b, c, d, n): the frequent phrases of three (d null) and four words that matter at scores from `levels` up.

    These are the phrases that can score so high, their parts, and what would hold them as a part.
    """
    marks = pairs.join(levels, "lang").select(
        "a", "b", (F.lit(FREQUENT) + F.when(score("n", "n_a", "n") >= F.col("level"), BEGINS).otherwise(0)
                   + F.when(score("n", "n", "n_b") >= F.col("level"), ENDS).otherwise(0)).alias("marks"))
    known = marked(marks)

    def longer(words: Words) -> Iterator[tuple[np.ndarray, ...]]:
        if len(words.ids) < 3:
            return
        pair = np.zeros(len(words.ids) + 2, np.uint8)
        pair[:-3] = np.where(words.pieces[1:] == words.pieces[:-1], known.value[slots_of(words.ids[:-1], words.ids[1:])], 0)
        first, second, third = pair[:-2], pair[1:-1], pair[2:]
        begins, ends = first & BEGINS > 0, second & ENDS > 0
        three = np.flatnonzero((first & second & FREQUENT > 0) & (begins | ends))
        yield words.ids[three], words.ids[three + 1], words.ids[three + 2], np.zeros(len(three), np.uint64)
        last = third & ENDS > 0
        four = np.flatnonzero((first & second & third & FREQUENT > 0) & (begins & (ends | last) | (second & BEGINS > 0) & last))
        yield words.ids[four], words.ids[four + 1], words.ids[four + 2], words.ids[four + 3]

    return counts(docs, ["a", "b", "c", "d"], longer, least).withColumn("d", F.expr("nullif(d, 0)"))


def candidates(pairs: DataFrame, longer: DataFrame) -> DataFrame:
    """(lang, a, b, c, d, n, score, l, r): scored phrases without those that mostly occur within one longer by a word.

    A phrase within one longer by two words lies within one longer by one that occurs as often.
    """
    none = F.lit(None).cast("long")
    three = longer.where("d is null").drop("d")
    four = longer.where("d is not null")
    begins = pairs.select("lang", "a", "b", "n_a", F.col("n").alias("n_ab"))
    scored_three = (three.join(begins, ["a", "b"])
                    .join(pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("n_bc"),
                                       F.col("n_b").alias("n_c")), ["b", "c"])
                    .withColumn("cut", worst_cut(("n_a", "n_bc"), ("n_ab", "n_c"))))
    scored_four = (four.join(begins, ["a", "b"])
                   .join(pairs.select(F.col("a").alias("c"), F.col("b").alias("d"), F.col("n").alias("n_cd"),
                                      F.col("n_b").alias("n_d")), ["c", "d"])
                   .join(three.withColumnRenamed("n", "n_abc"), ["a", "b", "c"])
                   .join(three.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("c").alias("d"),
                                      F.col("n").alias("n_bcd")), ["b", "c", "d"])
                   .withColumn("cut", worst_cut(("n_a", "n_bcd"), ("n_ab", "n_cd"), ("n_abc", "n_d"))))
    kept = [
        _not_within(pairs.withColumn("cut", worst_cut(("n_a", "n_b"))), three, ["a", "b"], ["a", "b", "c"]).withColumn("c", none)
        .withColumn("d", none),
        _not_within(scored_three, four, ["a", "b", "c"], ["a", "b", "c", "d"]).withColumn("d", none),
        scored_four]
    first, *rest = [x.select("lang", "a", "b", "c", "d", "n", "cut.score", "cut.l", "cut.r") for x in kept]
    return first.union(rest[0]).union(rest[1])


def _not_within(phrases: DataFrame, longer: DataFrame, short: list[str], long: list[str]) -> DataFrame:
    ends = longer.select(*[F.col(x).alias(y) for x, y in zip(long[1:], short)], "n")
    most = longer.select(*short, "n").union(ends).groupBy(*short).agg(F.max("n").alias("n_longer"))
    return phrases.join(most, short, "left").where("n_longer is null or 5 * n_longer < 4 * n")


def collocations(docs: DataFrame, top: int = 2000, least: int = 30, text: str = "text", lang: str = "lang") -> DataFrame:
    """Each language's `top` phrases that occur at least `least` times: lang, rank, phrase, a, l, r, n, score.

    a: how often the phrase occurs; l, r: the same of its parts at the worst cut; n: words of the language; score:
    floor(2,000,000 a / (l + r)). Rows without language count as `und`, null texts as empty; repeated rows count each time.
    """
    rows = docs.select(F.col(f"`{text}`").alias("text"), F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"))
    every = saved(word_counts(rows), "words")
    words = every.where(F.col("n") >= least)
    left = pairs = saved(frequent_pairs(rows, words, least), "pairs")
    found = []
    grow = 2 * top
    while not left.isEmpty():
        level = (best(left, grow, "score").groupBy("lang").agg(F.count(F.lit(1)).alias("rows_"), F.min("score").alias("level"))
                 .select("lang", F.when(F.col("rows_") >= grow, F.col("level")).otherwise(0).alias("level")))
        levels = saved(level, "levels")
        longer = saved(grown(rows, left, levels, least), "longer")
        good = candidates(left, longer).join(levels, "lang").where("score >= level")
        round_ = saved(best(saved(good.drop("level"), "candidates"), top, "score", "n"), "best")
        unsettled = saved(levels.where("level > 0").join(
            round_.groupBy("lang").count().where(F.col("count") >= top), "lang", "left_anti"), "unsettled")
        found.append(round_.join(unsettled, "lang", "left_anti"))
        left = left.join(unsettled, "lang", "left_semi")
        grow *= 8
    chosen = pairs.limit(0).select("lang", "a", "b", F.col("a").alias("c"), F.col("a").alias("d"), "n", "score",
                                   F.col("n").alias("l"), F.col("n").alias("r"))
    for part in found:
        chosen = chosen.unionByName(part)
    for place in "abcd":
        names = words.select(F.col("id").alias(place), F.col("word").alias(f"word_{place}"))
        chosen = chosen.join(names, place, "left")
    totals = every.groupBy("lang").agg(F.sum("n").alias("words_"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    return (chosen.withColumn("phrase", F.concat_ws(" ", *[f"word_{place}" for place in "abcd"]))
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("words_").alias("n"), "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best collocations of each language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
