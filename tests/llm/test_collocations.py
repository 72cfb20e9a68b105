"""Collocation mining against a plain count of every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest

from shoplens.llm.collocations import collocations, text_parts

LOWER = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})


def plain(rows: list[tuple], top: int, least: int) -> set[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            w = [x for x in re.split("[ \t]+", piece) if x]
            words[lang or "und"] += len(w)
            for size in range(1, 5):
                for k in range(len(w) - size + 1):
                    counts[lang or "und"][tuple(w[k:k + size])] += 1
    out = set()
    for lang, n in counts.items():
        phrases = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        held = {p[k:k + size] for p, a in phrases.items() for size in range(2, len(p)) for k in range(len(p) - size + 1)
                if 100 * a >= 80 * n[p[k:k + size]]}
        found = []
        for p in phrases.keys() - held:
            score, cut = min((2_000_000 * n[p] // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -n[p], " ".join(p).encode(), n[p[:cut]], n[p[cut:]]))
        out |= {(lang, k, p.decode(), -a, left, right, words[lang], -score)
                for k, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)}
    return out


def made_up_rows() -> list[tuple]:
    rng = random.Random(3)
    common = ["the", "of", "a", "red", "sky", "é", "日本", "x"]
    rows = []
    for k in range(300):
        words = [rng.choice(common[:1 + int(rng.expovariate(0.4)) % 8]) for _ in range(rng.randint(0, 30))]
        words += ["Ad", "hoc", "group"] * (k % 7 == 0) + ["New\tYork", "City", "Hall"] * (k % 5 == 0)
        text = " ".join(words).replace(" sky ", rng.choice([" sky. ", " sky\n", " SKY "]))
        rows.append((text, [None, "en", "fr", "fr"][k % 4]))
    return [*rows, (None, "en"), ("", "en"), (" \t\n.", "none"), ("once only", "de"), *[("same row again", "en")] * 9,
            ("a a a a a a a", "en"), ("the red sky " * 3000, "fr")]


@pytest.mark.parametrize("top", [2, 25, 2000])
def test_equals_a_plain_count(spark, top):
    rows = made_up_rows()
    docs = spark.createDataFrame([(t, x, 1, "b") for t, x in rows], "text string, lang string, a int, word string").repartition(3)
    got = collocations(docs, top, 3)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in got.collect()} == plain(rows, top, 3)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert collocations(docs).collect() == []
    assert collocations(spark.createDataFrame([(None, None)], "text string, lang string")).collect() == []


def test_long_texts_are_cut_between_pieces():
    texts = ["one two. three four, five six", None, "seven", "eight nine " * 9 + "\nten"]
    for size in (4, 30, 1000):
        pieces = [p.split() for part in text_parts(texts, size) for p in re.split(r"[.,\n]", part.decode()) if p.strip()]
        assert pieces == [["one", "two"], ["three", "four"], ["five", "six"], ["seven"], ["eight", "nine"] * 9, ["ten"]]
