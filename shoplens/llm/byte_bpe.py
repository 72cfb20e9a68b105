"""Byte-level BPE with plain numpy: pieces of like length are merged together as padded matrices.

Each row of a matrix is one piece, a column one byte at first. In every round each row merges its leftmost pair of
lowest rank; ranks are found in a sorted table of hashed pairs, and rows are compacted after the merge. Rows without a
pair to merge leave the matrix. Pieces of thousands of bytes, where each round would copy too much, are merged in the
same order with a heap instead.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.llm.tables import read_table
from shoplens.llm.token_cache import (LATIN_LETTERS, LATIN_NUMBERS, PieceCache, blocks, default_file, is_latin, share_file,
                                      words_with_space)

# The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for Latin text, in Python's faster matcher.
LATIN_SPLIT = re.compile(SPLIT.replace(r"[^\s\p{L}\p{N}]", f"[^\\s{LATIN_LETTERS}{LATIN_NUMBERS}]")
                         .replace(r"\p{L}", f"[{LATIN_LETTERS}]").replace(r"\p{N}", f"[{LATIN_NUMBERS}]"))
LATIN_WORD = re.compile(f" ?[{LATIN_LETTERS}]+")
DECIMAL = [str(k) for k in range(1 << 16)]
NONE = np.int64(1 << 40)
LONG = 2000  # bytes of a piece from which on it is merged with a heap
CELLS = 500_000  # of a matrix


class ByteBpe:
    """Encoder and decoder for a rank table of byte strings (ids equal ranks)."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex

        self.split = regex.compile(SPLIT)
        self.whole = ranks
        self.vocabulary = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.vocabulary[rank] = token
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        # Every way to join two tokens into a token, so a lookup by the two ids finds the rank of the joined bytes.
        pairs = [((ranks[t[:k]] << 20) | ranks[t[k:]], rank) for t, rank in ranks.items() for k in range(1, len(t))
                 if t[:k] in ranks and t[k:] in ranks]
        keys, values = (np.array(x, np.int64) for x in zip(*pairs))
        bits = int(len(keys) * 8).bit_length()
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.table_key = np.full((1 << bits) + 64, -1, np.int64)
        self.table_rank = np.full((1 << bits) + 64, NONE, np.int64)
        slots = self._slot(keys)
        self.probes = 0
        waiting = np.arange(len(keys))
        while len(waiting):  # linear probing, one step further each time for those whose slot is taken
            at = slots[waiting] + self.probes
            free = self.table_key[at] == -1
            first = np.unique(at[free], return_index=True)[1]
            placed = waiting[free][first]
            self.table_key[slots[placed] + self.probes] = keys[placed]
            self.table_rank[slots[placed] + self.probes] = values[placed]
            waiting = np.setdiff1d(waiting, placed, assume_unique=True)
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair, NONE where the join is no token. Padding is -1."""
        keys = np.where(right >= 0, (left << 20) | right, -2).ravel()
        slots = self._slot(keys)
        found = self.table_key[slots]
        out = np.where(found == keys, self.table_rank[slots], NONE)
        open_ = np.flatnonzero((found != keys) & (found != -1) & (keys >= 0))
        for step in range(1, self.probes):
            if not len(open_):
                break
            at = slots[open_] + step
            found, wanted = self.table_key[at], keys[open_]
            hit = found == wanted
            out[open_[hit]] = self.table_rank[at[hit]]
            open_ = open_[~hit & (found != -1)]
        return out.reshape(left.shape)

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Ids of each piece. A piece that is a token itself keeps its own id."""
        none = np.empty(0, np.int64)
        out: list[np.ndarray] = [np.array([self.whole[p]]) if p in self.whole else none for p in pieces]
        todo = sorted((k for k, p in enumerate(pieces) if p and p not in self.whole), key=lambda k: len(pieces[k]))
        while todo:
            width = max(16, 2 * len(pieces[todo[0]]))  # bucket: lengths within a factor of two
            if len(pieces[todo[0]]) > LONG:
                long = todo.pop()
                out[long] = self._merge_long(pieces[long])
                continue
            width = min(width, LONG)
            count = max(1, CELLS // width)
            rows = [k for k in todo[:count] if len(pieces[k]) <= width]
            todo = todo[len(rows):]
            width = len(pieces[rows[-1]])
            flat = np.frombuffer(b"".join(pieces[k].ljust(width, b"\0") for k in rows), np.uint8).reshape(-1, width)
            lengths = np.array([len(pieces[k]) for k in rows])
            ids = np.where(np.arange(width) < lengths[:, None], self.of_byte[flat], -1)
            for k, row in zip(rows, self._merge_rows(ids)):
                out[k] = row
        return out

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one piece: pairs wait in a heap by rank, then place, and tokens know their neighbours."""
        rank_of, size = self.whole.get, len(piece)
        ends = list(range(1, size + 1))  # of the token that starts at each place; 0 once it is part of an earlier one
        before = list(range(-1, size - 1))  # start of the token before
        waiting = [(rank, k, k + 2) for k in range(size - 1) if (rank := rank_of(piece[k:k + 2])) is not None]
        heapify(waiting)
        while waiting:
            _, at, end = heappop(waiting)
            middle = ends[at]
            if not middle or middle >= end or ends[middle] != end:
                continue  # one of the two has been merged since
            ends[at], ends[middle] = end, 0
            if end < size:
                before[end] = at
                if (rank := rank_of(piece[at:ends[end]])) is not None:
                    heappush(waiting, (rank, at, ends[end]))
            if at and (rank := rank_of(piece[before[at]:end])) is not None:
                heappush(waiting, (rank, before[at], end))
        return np.array([self.whole[piece[k:end]] for k, end in enumerate(ends) if end], np.int64)

    def _merge_rows(self, ids: np.ndarray) -> list[np.ndarray]:
        done: list[np.ndarray] = [np.empty(0, np.int64)] * len(ids)
        row_of = np.arange(len(ids))
        ranks = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        while len(ids):
            best = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(ids), np.int64)
            rank = ranks[np.arange(len(ids)), best] if ranks.shape[1] else np.full(len(ids), NONE)
            over = rank == NONE
            if over.any():
                real = ids[over] >= 0
                flat, ends = ids[over][real], np.cumsum(real.sum(axis=1)).tolist()
                for k, start, end in zip(row_of[over].tolist(), [0, *ends], ends):
                    done[k] = flat[start:end]
            go = ~over
            ids, ranks, best, rank, row_of = ids[go], ranks[go], best[go], rank[go], row_of[go]
            if not len(ids):
                break
            at = np.arange(len(ids))
            columns = np.arange(ids.shape[1] - 1)
            ids[at, best] = rank
            # Close the gap right of the merged token; only the two pairs that touch it get new ranks.
            ids = np.where(columns <= best[:, None], ids[:, :-1], ids[:, 1:])
            ranks = np.where(columns[:-1] < best[:, None], ranks[:, :-1], ranks[:, 1:])
            if ranks.shape[1]:
                right = np.minimum(best, ranks.shape[1] - 1)
                left = np.maximum(best - 1, 0)
                for side in (right, left):
                    ranks[at, side] = self.pair_ranks(ids[at, side], ids[at, side + 1])
            used = int((ids >= 0).sum(axis=1).max())
            ids, ranks = ids[:, :used], ranks[:, :max(used - 1, 0)]
        return done

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Packed ids of pieces cut at white space; each match of the split pattern within them is merged separately."""
        parts = [[p] if LATIN_WORD.fullmatch(p) else (LATIN_SPLIT if is_latin(p) else self.split).findall(p) for p in pieces]
        distinct = list({x for p in parts for x in p})
        rows = self.merge([x.encode() for x in distinct])
        packed = np.concatenate([*rows, np.empty(0, np.int64)]).astype("<u2").tobytes()
        ends = (2 * np.cumsum([len(row) for row in rows], dtype=np.int64)).tolist()
        ids = {x: packed[start:end] for x, start, end in zip(distinct, [0, *ends], ends)}
        return [ids[p[0]] if len(p) == 1 else b"".join([ids[x] for x in p]) for p in parts]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.vocabulary.__getitem__, np.frombuffer(ids, "<u2").tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _coder(file: str) -> tuple[ByteBpe, PieceCache]:
    """This worker's coder for a rank file, built once for all its tasks."""
    if file not in _CODERS:
        coder = ByteBpe(read_ranks(SparkFiles.get(file)))
        _CODERS[file] = coder, PieceCache(coder.encode_pieces)
    return _CODERS[file]


_CODERS: dict[str, tuple[ByteBpe, PieceCache]] = {}


def encoded(texts: Iterable[str | None], cache: PieceCache) -> Iterator[bytes]:
    """The packed ids of each whole text (null: empty), in order; new words of many texts are merged together."""
    for part in blocks([x or "" for x in texts]):
        pieces = [words_with_space(x) for x in part]
        cache.learn({p for text in pieces for p in text})
        yield from map(cache.pack, pieces)


def encode(texts: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids", fields: str | None = None,
           describe: Callable[[ByteBpe, bytes], tuple] | None = None) -> DataFrame:
    """Add the token ids of each whole text as packed little-endian unsigned 16-bit numbers (null text: empty).

    With `fields` (a DDL list) and `describe`, the column `ids` is instead a struct of what describe(coder, ids) gives, so
    that ids needed only for a summary never leave the task. A column that already has the name `ids` is replaced;
    repeated rows and all other columns are kept as they are.
    """
    file = share_file(texts.sparkSession, ranks_path)

    if describe is None:
        @F.pandas_udf("binary")
        def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            _, cache = _coder(file)
            for batch in batches:
                yield pd.Series(list(encoded(batch, cache)), dtype=object)
    else:
        names = [f.name for f in StructType.fromDDL(fields)]

        @F.pandas_udf(fields)
        def packed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            coder, cache = _coder(file)
            for batch in batches:
                yield pd.DataFrame([describe(coder, x) for x in encoded(batch, cache)], columns=names)

    return texts.withColumn(ids, packed(F.col(f"`{text}`")))


def decode(tokens: DataFrame, ranks_path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the bytes that packed ids stand for (null ids: empty). A column that already has the name `text` is replaced."""
    file = share_file(tokens.sparkSession, ranks_path)

    @F.pandas_udf("binary")
    def unpacked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder, _ = _coder(file)
        for batch in batches:
            yield pd.Series([coder.decode(x or b"") for x in batch], dtype=object)

    return tokens.withColumn(text, unpacked(F.col(f"`{ids}`")))


def round_trip_digests(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of its ids (decimal, one space between) and of the decoded bytes."""
    def digests(coder: ByteBpe, ids: bytes) -> tuple[int, str, str]:
        decimal = " ".join(map(DECIMAL.__getitem__, np.frombuffer(ids, "<u2").tolist()))
        return len(ids) // 2, hashlib.sha256(decimal.encode()).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest()

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = encode(docs, ranks_path or default_file("byte_bpe_50k.tiktoken"), ids="coded",
                   fields="n_tokens long, ids_sha256 string, decoded_sha256 string", describe=digests)
    return coded.select("doc_id", "coded.*")
