"""Ids of whole texts against the tokenizer libraries, odd and very long texts included."""

import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from shoplens.llm import byte_bpe, packing, token_cache, token_files
from shoplens.llm.token_cache import PieceCache, default_file, text_encoder


def odd_texts() -> list[str]:
    rng = random.Random(1)
    signs = "aAbéÉñ ß'sST1²½.,$\n\t́Σµǅͅİ\xa0漢<|"
    return ["", "  a  b\n\n c\t\td ", "<|endoftext|> x", "ΑΣ ΟΔΟΣ Σ", "don't I'LL 'S it's", "\x00a\x01 b\x1cc\x85d", "🙂🙂 ok!?",
            *("".join(rng.choices(signs, k=30)) for _ in range(3000))]


def library(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(default_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_text_encoder_equals_the_library(name):
    encode, tokenizer = text_encoder(default_file(name)), library(name)
    for text in odd_texts():
        assert np.frombuffer(encode(text), "<u2").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("text", ["a" * 300_000, "a" + " " * 1_000_000 + "x", "\n \n" * 100_000 + "x", "?!" * 100_000])
def test_very_long_words_and_gaps(text):
    ranks = byte_bpe.read_ranks(default_file("byte_bpe_50k.tiktoken"))
    coder = byte_bpe.ByteBpe(ranks)
    ids = next(byte_bpe.encoded([text], PieceCache(coder.encode_pieces)))
    assert coder.decode(ids) == text.encode()
    assert ids == text_encoder(default_file("byte_bpe_50k.json"))(text)


def test_long_and_short_pieces_merge_alike():
    ranks = byte_bpe.read_ranks(default_file("byte_bpe_50k.tiktoken"))
    coder = byte_bpe.ByteBpe(ranks)
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    words = ["".join(rng.choices("etaoinshr", k=k)) for k in (1, 7, 40, byte_bpe.LONG, byte_bpe.LONG + 1, 5000)]
    assert [row.tolist() for row in coder.merge([w.encode() for w in words])] == [plain.encode_ordinary(w) for w in words]


def test_a_small_cache_gives_the_same_ids():
    asked = []
    cache = PieceCache(lambda pieces: [asked.append(p) or p.encode() for p in pieces], size=1000)
    for k in range(200):
        cache.learn({"often", str(k)})
        assert cache.pack(["often", str(k)]) == b"often" + str(k).encode()
        assert len(cache) + len(cache.older) < 16
    assert asked.count("often") == 1


def test_packed_and_stored_ids_are_the_library_s(spark, tmp_path):
    texts = [None, *odd_texts()[:200]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole: dict[int, list] = {}
    for r in packing.pack(docs, default_file("byte_bpe_50k.json"), length=64).orderBy("doc_id", "start").collect():
        whole.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u2").tolist())
    tokenizer = library("byte_bpe_50k.json")
    assert whole == {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for k, t in enumerate(texts)}
    path = os.path.join(str(tmp_path), "tokens")
    token_files.write_token_files(docs, path, default_file("word_bpe_49k.json"))
    tokenizer = library("word_bpe_49k.json")
    stored = {r.doc_id: np.frombuffer(r.ids, "<u2").tolist() for r in token_files.read_token_files(spark, path).collect()}
    assert stored == {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for k, t in enumerate(texts)}


def test_tokenizing_an_empty_table(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    path = default_file("byte_bpe_50k.tiktoken")
    assert byte_bpe.decode(byte_bpe.encode(none, path), path).count() == 0
    token_files.write_token_files(none, str(tmp_path / "none"), default_file("word_bpe_49k.json"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_words_are_cut_alike_one_by_one_and_all_at_once():
    import regex

    rng = random.Random(3)
    marked = token_cache._end_marker()
    parts = [*"abé12²³.,-_'  \n\t", "'s", "'ll", "'ve", "it's", "''re", "'d'd"]
    for _ in range(300):
        text = "".join(rng.choices(parts, k=rng.randint(0, 60)))
        assert marked(text) == "".join(w + "\n" for w in regex.findall(token_cache.WORD_SPLIT, text))
        assert byte_bpe.LATIN_SPLIT.findall(text) == regex.findall(byte_bpe.SPLIT, text)
