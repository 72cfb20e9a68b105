"""Telling a text's language by prediction by partial matching.

Each language has a tree of byte contexts, up to `ORDER` bytes deep, counted on labelled texts and then frozen. A byte is
coded after the longest context that the language knows; if it never followed that context, an escape is coded and the
context loses its first byte, down to all bytes alike. After a context met n times before d different bytes, a byte met c
times has the probability c / (n + d), the escape d / (n + d). A text's language is the one that codes it in the fewest bits.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import free_name, read_table

ORDER = 4
UNIT = 1 << 16  # code lengths are whole numbers of 1/UNIT bit, so sums don't depend on how texts are cut
UNKNOWN = "und"
_LETTER = re.compile(rb"[A-Za-z]")


def grams(texts: pa.Array, size: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each byte with the ORDER bytes before it as one number, in pieces of `size` bytes (null: empty text).

    Gives the numbers, the texts that begin or go on in the piece, and where. Before a text's start stand zero bytes.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or ends[-1] == ends[0]:
        return
    data = np.frombuffer(texts.buffers()[2], np.uint8)[:ends[-1]]
    full = np.flatnonzero(np.diff(ends))
    starts = ends[full]
    for low in range(int(ends[0]), int(ends[-1]), size):
        high = min(low + size, int(ends[-1]))
        first, last = np.searchsorted(starts, [low, high - 1], side="right") - [1, 0]  # texts that hold low to high
        values = np.zeros(high - low, np.uint64)
        for back in range(ORDER, -1, -1):
            part = data[max(low - back, 0):max(high - back, 0)]
            values[len(values) - len(part):] |= part.astype(np.uint64) << np.uint64(8 * back)
        for ahead in range(ORDER):  # bytes before the text's start don't count
            at = starts[first:last] + ahead
            at = at[(at >= low) & (at < np.minimum(high, ends[full[first:last] + 1]))]
            values[at - low] &= np.uint64((1 << 8 * (ahead + 1)) - 1)
        yield values, full[first:last], np.maximum(starts[first:last] - low, 0)


class Lookup:
    """Rows of numbers by `grams` key; keys are spread by a multiplication and found through their highest bits."""

    SPREAD = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, keys: np.ndarray, rows: np.ndarray):
        spread = keys * self.SPREAD
        order = np.argsort(spread)
        self.bits = max(8, int(4 * len(keys)).bit_length())
        self.spread = np.append(spread[order], ~np.uint64(0))  # no gram's number spreads to the end mark
        self.rows = np.concatenate([rows[order], np.zeros_like(rows, shape=(1, rows.shape[1]))])
        self.first = np.searchsorted(self.spread[:-1], np.arange(1 << self.bits, dtype=np.uint64)
                                     << np.uint64(64 - self.bits)).astype(np.int32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is known, and the place of its row."""
        spread = keys * self.SPREAD
        at = self.first[spread >> np.uint64(64 - self.bits)]
        known = self.spread[at] == spread
        left = np.flatnonzero(~known)
        while len(left):
            left = left[self.spread[at[left]] < spread[left]]
            at[left] += 1
            met = self.spread[at[left]] == spread[left]
            known[left[met]] = True
            left = left[~met]
        return known, at


class LanguageModel:
    """The frozen trees of all languages, side by side.

    counts: per language, the numbers of `grams` that occur in its texts and how often.
    """

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(counts)
        self.bytes_known: list[Lookup] = []  # by context length: code lengths of the bytes that some language met there
        self.escapes: list[Lookup] = []
        width = len(self.languages)
        for length in range(ORDER + 1):
            mask = np.uint64((1 << 8 * (length + 1)) - 1)
            met = [_totals(counts[x][0] & mask, counts[x][1]) for x in self.languages]
            keys = np.unique(np.concatenate([k for k, _ in met])) if met else np.zeros(0, np.uint64)
            contexts = np.unique(keys >> np.uint64(8))
            bits, escapes = np.zeros((len(keys), width)), np.zeros((len(contexts), width))
            shorter = self.code_lengths(keys & (mask >> np.uint64(8)), length) / UNIT
            for k, (own, n) in enumerate(met):
                context = np.searchsorted(contexts, own >> np.uint64(8))
                total = np.bincount(context, n, len(contexts))
                different = np.bincount(context, minlength=len(contexts))
                seen = different > 0
                escapes[seen, k] = np.log2((total[seen] + different[seen]) / different[seen])
                bits[:, k] = escapes[np.searchsorted(contexts, keys >> np.uint64(8)), k] + shorter[:, k]
                bits[np.searchsorted(keys, own), k] = np.log2((total + different)[context] / n)
            self.bytes_known.append(Lookup(keys, np.rint(bits * UNIT).astype(np.int32)))
            self.escapes.append(Lookup(contexts, np.rint(escapes * UNIT).astype(np.int32)))

    def code_lengths(self, keys: np.ndarray, lengths: int = ORDER + 1) -> np.ndarray:
        """What each language takes to code the last byte of each key after contexts of fewer than `lengths` bytes."""
        if not lengths:
            return np.full((len(keys), len(self.languages)), 8 * UNIT, np.int32)
        own = keys & np.uint64((1 << 8 * lengths) - 1)
        known, at = self.bytes_known[lengths - 1].find(own)
        out = self.bytes_known[lengths - 1].rows.take(at, axis=0)
        new = np.flatnonzero(~known)
        if len(new):  # no language met this byte here: all escape, each from the contexts that it knows
            seen, at = self.escapes[lengths - 1].find(own[new] >> np.uint64(8))
            out[new] = self.code_lengths(own[new], lengths - 1)
            out[new[seen]] += self.escapes[lengths - 1].rows[at[seen]]
        return out

    def text_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits that each language takes for each whole text."""
        out = np.zeros((len(texts), len(self.languages)), np.int64)
        for values, owners, starts in grams(texts):
            out[owners] += np.add.reduceat(self.code_lengths(values), starts, axis=0, dtype=np.int64)
        return out / UNIT

    def judged(self, texts: pa.Array) -> pa.StructArray:
        """Each text's language and score."""
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        lettered = np.array([has_letter(x) for x in texts.cast(pa.binary())], bool)
        if self.languages and lettered.any():
            bits = self.text_lengths(texts)[lettered]
            names[lettered] = np.array(self.languages, object)[bits.argmin(axis=1)]
            scores[lettered] = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])


def has_letter(text: pa.Scalar) -> bool:
    if not text.is_valid:
        return False
    data = text.as_buffer()
    return bool(_LETTER.search(data)) or any(map(str.isalpha, data.to_pybytes().decode("utf-8", "replace")))


def _totals(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(keys, return_inverse=True)
    return keys, np.bincount(place, n, len(keys)).astype(np.int64)


def learned(docs: DataFrame, texts: int = 1000, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """A model of the languages that `docs` names, from at most `texts` whole texts of each, chosen by their hashed key.

    Rows without text or language teach nothing. Rows that share a chosen key are all taken. No row: a model that knows no
    language.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text")
                       ).where("lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key")
    chosen = rows.select("lang", "key").withColumn("place", F.row_number().over(order)).where(F.col("place") <= texts)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            for code, name in enumerate(langs.dictionary):
                for values, _, _ in grams(batch["text"].filter(pa.array(langs.indices.to_numpy() == code))):
                    values, n = np.unique(values, return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": pa.repeat(name, len(n)), "gram": pa.array(values.view(np.int64)),
                                                      "n": pa.array(n, pa.int64())})

    counted = (rows.join(F.broadcast(chosen.select("lang", "key")), ["lang", "key"], "left_semi")  # `texts` keys a language
               .select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    names = counted["lang"].combine_chunks()
    grams_, n = counted["gram"].to_numpy().view(np.uint64), counted["n"].to_numpy()
    codes = names.dictionary_encode() if len(names) else None
    return LanguageModel({} if codes is None else {
        name: (grams_[codes.indices.to_numpy() == k], n[codes.indices.to_numpy() == k])
        for k, name in enumerate(codes.dictionary.to_pylist())})


def language_of(spark: SparkSession, model: LanguageModel, text: str = "text") -> Column:
    """The column (lang_pred, score) of a text column.

    The score is the probability of that language if all are as likely beforehand. A text that is null or has no letter, and
    any text under a model that knows no language, gets `und` and 0.
    """
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in texts:
            yield sent.value.judged(part)

    return judge(F.col(f"`{text}`"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the others are marked as held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = learned(docs.where(~held_out))
    found = free_name(docs, "found")
    return docs.withColumn(found, language_of(spark, model)).select(
        "doc_id", held_out.alias("held_out"), f"{found}.lang_pred", f"{found}.score")
