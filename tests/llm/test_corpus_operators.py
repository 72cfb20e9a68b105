"""Each corpus operator against a plain one-machine version, over small made-up rows with odd ones among them."""

import base64
import random
import re

import numpy as np
import pytest

from shoplens.llm import byte_bpe, near_vectors, packing, privacy, quality, token_files, url_rules
from shoplens.llm.near_documents import near_documents, one_of_each
from shoplens.llm.token_cache import default_file

WORD = re.compile("[^\x20\x09-\x0D]+")


def invented(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


def made_up_texts() -> list:
    base, passage = invented(1, 120), invented(2, 60)
    words = base.split()
    near = " ".join([*words[:50], "changed", *words[51:]])
    return [base, near, base.upper(), None, "", " \n\t", "one two", "one two", "x " * 40, invented(3, 80) + "\n" + passage,
            invented(4, 30) + "\n" + passage + "\nshort line", invented(5, 90) + "\n" + invented(5, 20),
            "é日本 👩‍👩‍👧 a\xa0b\x1cc  d \n\n e's", "mail a.b@example.com_x@example.org, 1.2.3.4 300.1.1.1 +1 (988) 555-2485 and "
            "4111 1111 1111 1111", invented(6, 3000)]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with extra columns whose names the operators use themselves."""
    rows = [(k, t, "x", k, len(t or "")) for k, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, n_words int, n_chars long").repartition(3)


def shingle_set(text, width=5):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def similar(a, b):
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


def test_quality_counts(docs):
    for r in quality.judged(docs).select("row.doc_id", "row.text", "n_words", "word_chars", "n_repeat_words", "n_dup_lines",
                                         "kept").collect():
        words = WORD.findall(r.text or "")
        at: dict = {}
        for k in range(len(words) - 4):
            at.setdefault(tuple(words[k:k + 5]), []).append(k)
        covered = {p for places in at.values() if len(places) > 1 for k in places for p in range(k, k + 5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert not (r.kept and len(words) < 10)
    assert quality.keep_good(docs).columns == docs.columns


def test_near_documents(docs):
    sets = {k: shingle_set(t) for k, t in enumerate(made_up_texts())}
    got = {r.doc_id: r for r in near_documents(docs).collect()}
    for k, own in sets.items():
        group = {k}
        while more := {j for j in sets for i in group if similar(sets[i], sets[j])} - group:
            group |= more
        assert (got[k].n_shingles, got[k].component_id) == (len(own), min(group))
    assert {r.doc_id for r in one_of_each(docs).collect()} == {r.component_id for r in got.values()}


def test_near_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((40, 16))
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(base)]
    rows += [(100 + k, (v + 0.03 * rng.standard_normal(16)).tolist(), k % 2) for k, v in enumerate(base)]
    rows += [(200, base[0].tolist(), 0), (201, None, 0), (202, [0.0] * 16, 0), (203, [float("nan")] * 16, 0),
             (204, base[0].tolist(), None), (205, [], 0), (206, [None] * 16, 0)]
    got = {r.vec_id: r for r in near_vectors.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    usable = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i < 201]
    for i, v, label in usable:
        assert got[i].n_links == sum(j != i and m == label and v @ w >= 0.98 for j, w, m in usable)
    assert all(got[i].n_links == 0 and got[i].kept for i in range(201, 207)) and got[200].component_id == 0


def test_byte_bpe_equals_the_library(docs):
    tiktoken = pytest.importorskip("tiktoken")
    path = default_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.decode(byte_bpe.encode(docs, path), path).collect():
        assert np.frombuffer(r.ids, "<u2").tolist() == library.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_packing_places_every_token_once(docs):
    pieces = packing.pack(docs, default_file("byte_bpe_50k.json"), length=64).collect()
    sequences: dict = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0) and len(p.ids) == 2 * p.length
        sequences[p.sequence_id] = p.offset + p.length
    assert set(list(sequences.values())[:-1]) == {64}
    for k in range(len(made_up_texts())):
        own = sorted((p.start, p.length, p.doc_tokens) for p in pieces if p.doc_id == k)
        assert sum(n for _, n, _ in own) == own[0][2] and own[0][0] == 0


def test_token_files(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = default_file("word_bpe_49k.json")
    token_files.write_token_files(docs, str(tmp_path / "tokens"), path)
    library, start = Tokenizer.from_file(path), 0
    for r in sorted(token_files.read_token_files(spark, str(tmp_path / "tokens")).collect()):
        ids = [*library.encode(made_up_texts()[r.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (r.start, np.frombuffer(r.ids, "<u2").tolist()) == (start, ids)
        start += len(ids)


def test_wavelet_matrix():
    ids = np.random.default_rng(4).integers(0, 50, 3000).astype("<u2")
    matrix = token_files.WaveletMatrix.build(ids)
    assert (matrix.ids() == ids).all() and [matrix.access(k) for k in range(0, 3000, 97)] == ids[::97].tolist()
    assert matrix.rank(7, 2000) == (ids[:2000] == 7).sum() and matrix.select(7, 5) == np.flatnonzero(ids == 7)[5]
    assert matrix.select(7, 3000) == -1


def test_personal_data(docs):
    found = {r.doc_id: r for r in privacy.with_words(docs).select("row.doc_id", "values").collect()}
    assert [v.value for v in found[13]["values"]] == ["a.b@example.com", "_x@example.org", "1.2.3.4", "+1 (988) 555-2485",
                                                      "4111 1111 1111 1111"]
    clean = {r.doc_id: r.text for r in privacy.without_personal_data(docs).collect()}
    assert clean[13] == "mail [EMAIL][EMAIL], [IP] 300.1.1.1 [PHONE] and [CARD]" and clean[3] is None
    assert all(clean[k] == t for k, t in enumerate(made_up_texts()) if k != 13)


def test_names_beside_rare_addresses(spark):
    # Names and addresses are made up for this test.
    texts = ["please write to Quillfeather at q.f@example.com today", "please write to Ostrander at o@example.org today",
             "Ostrander again: please write to o@example.org today"] + ["please write to us today at noon again"] * 1500
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in privacy.without_personal_data(docs).where("doc_id < 4").collect()}
    assert clean == {0: "please write to [REDACTED] at [EMAIL] today", 1: "please write to [REDACTED] at [EMAIL] today",
                     2: "[REDACTED] again: please write to [EMAIL] today", 3: texts[3]}


def test_url_rules(spark):
    urls = ["http://a.Example.com/en/1?q", "https://www.example.com/en/", "x", None, "http://net/fr/x#y", "http://b.com",
            "http://notexample.com/en/", "ftp://c.net?/es/"]
    got = url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), default="block").collect()
    assert [(r.rule, r.verdict) for r in sorted(got, key=lambda r: urls.index(r.url))] == [
        ("example.com/en/", "block"), ("www.example.com/en/", "allow"), (None, "block"), (None, "block"), ("net/fr/", "block"),
        (None, "block"), ("com/", "allow"), (None, "block")]
