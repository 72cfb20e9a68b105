"""Language identification against plain context trees, and its accuracy on texts that it did not learn from."""

import random
from collections import Counter
from math import log2

import pyarrow as pa
import pytest

from shoplens.llm.language import ORDER, LanguageModel, document_languages, grams, language_of, learned

SOUNDS = {"north": ["sk", "ur", "ek", "ja", "ø"], "south": ["ala", "mi", "or", "ja", "é"]}  # made-up languages


def invented(lang: str, seed: int, words: int) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 4))) for _ in range(words))


def plain_length(taught: list[str], text: str) -> float:
    """Bits to code `text` after counting each context's bytes one by one."""
    follow: dict = {}
    for t in taught:
        data = bytes(ORDER) + t.encode()
        for k in range(ORDER, len(data)):
            for length in range(ORDER + 1):
                follow.setdefault(data[k - length:k], Counter())[data[k]] += 1
    bits, data = 0.0, bytes(ORDER) + text.encode()
    for k in range(ORDER, len(data)):
        for length in range(ORDER, -1, -1):
            met = follow.get(data[k - length:k])
            if met:
                bits += log2((met.total() + len(met)) / (met[data[k]] or len(met)))
                if met[data[k]]:
                    break
        else:
            bits += 8
    return bits


def test_code_lengths_equal_those_of_plain_trees(spark):
    taught = {lang: [invented(lang, k, 40) for k in range(5)] for lang in SOUNDS}
    rows = [(k, t, lang) for lang, texts in taught.items() for k, t in enumerate(texts)]
    model = learned(spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3))
    texts = ["", None, "x", "ja", invented("north", 9, 30), invented("south", 9, 300), "日本 jaja\n", "skur" * 90_000]
    got = model.text_lengths(pa.array(["ignored", *texts]).slice(1))
    for text, lengths in zip(texts, got):
        want = [plain_length(taught[lang], (text or "")[:3000]) for lang in model.languages]
        if len(text or "") <= 3000:
            assert lengths == pytest.approx(want, abs=0.01)
        else:
            assert (lengths > want).all()


def test_pieces_of_a_long_text_join():
    texts = pa.array(["abcdefgh", "", None, "xy", "é"])
    whole = [list(v) for v, _, _ in grams(texts)]
    for size in (1, 3, 5):
        assert [x for v, _, _ in grams(texts, size) for x in v] == whole[0]


def test_odd_rows_get_und(spark):
    rows = [(1, "skur", "north"), (1, "skur", "north"), (2, "alami", "south"), (3, None, "south"), (4, "?", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(None,), ("",), ("12 ½ ²!",), ("ala",), ("é",), ("日本",)], "text string")
    got = [r[0] for r in odd.select(language_of(spark, learned(docs))).collect()]
    assert [r.lang_pred for r in got[:5]] == ["und", "und", "und", "south", got[4].lang_pred]
    assert [r.score for r in got[:3]] == [0, 0, 0] and all(0.5 <= r.score <= 1 for r in got[3:])
    assert got[5].lang_pred in SOUNDS
    nothing = learned(docs.limit(0))
    assert {r[0].lang_pred for r in odd.select(language_of(spark, nothing)).collect()} == {"und"}
    assert LanguageModel({}).languages == []


def test_no_more_texts_than_asked(spark):
    rows = [(k, "a" if k < 90 else "b", "north") for k in range(100)]
    model = learned(spark.createDataFrame(rows, "doc_id long, text string, lang string"), texts=7)
    total = model.text_lengths(pa.array(["a"]))
    assert total[0, 0] < 3  # one byte after seven one-letter texts


def test_held_out_documents(spark, sf_dir):
    found = document_languages(spark, sf_dir)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    right = found.join(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang"), "doc_id")
    total, good = right.where("held_out and lang is not null").selectExpr("count(*)", "count_if(lang = lang_pred)").first()
    assert total > 200 and good > 0.98 * total
