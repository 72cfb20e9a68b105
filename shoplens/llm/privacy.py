"""Finding and removing personal data, and the words beside it that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern. A word that stands near one such value
and hardly anywhere else in the corpus reveals the value even when it is masked. How much it reveals is estimated from
co-occurrence: the pointwise mutual information of word and value, as a share of the value's own information content. Counts
are smoothed, so a single meeting says less than several, but rare values are protected as well. Words above a threshold are
generalised with the value. Everything is built-in Spark expressions, joins and counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.line_dedup import new_column
from shoplens.llm.tables import read_table, saved

# Kind, pattern, and a condition on a match m. Possessive repeats and the look-behinds change no match; they keep long runs
# of like characters from being read again from each of their places.
KINDS = (
    ("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true"),
    ("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "forall(split(m, '[.]'), p -> double(p) <= 255)"),
    ("card", r"[0-9](?:[\x20-]?[0-9])++",
     "length(regexp_replace(m, '[^0-9]', '')) between 12 and 19 and luhn_check(regexp_replace(m, '[^0-9]', ''))"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "length(regexp_replace(m, '[^0-9]', '')) between 9 and 15"),
)
NEEDS = {"email": "@", "ip": ".", "phone": "+"}  # a text without this character has no such match
TERM = r"\p{L}{3,}+"
REACH = 80  # characters on either side of a value in which words count as near
NEAREST = 5  # of these, the nearest words on either side
PRIOR = 1  # occurrences of each word that are taken to be spread over the corpus like the value, besides those counted
DISCLOSURE = 0.9  # share of a value's information that a word may reveal


def _places(text: str, pattern: str) -> str:
    """SQL for the matches of a pattern, as structs of first, last (exclusive) and m, in code points."""
    quoted = "r'" + pattern + "'"
    ends = (f"aggregate(zip_with(split({text}, {quoted}, -1), regexp_extract_all({text}, {quoted}, 0), (gap, m) -> "
            "struct(length(gap) as gap, m as m)), "
            "cast(array() as array<struct<first:int,last:int,m:string>>), (done, x) -> if(x.m is null, done, "
            "concat(done, array(struct(coalesce(try_element_at(done, -1).last, 0) + x.gap as first, "
            "coalesce(try_element_at(done, -1).last, 0) + x.gap + length(x.m) as last, x.m as m)))))")
    return ends


def found_values(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: row (its columns), text (null: empty) and values, the personal data in order of place.

    Matches of one kind do not overlap; a match that fails its kind's condition is dropped.
    """
    out = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                      F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    each = []
    for number, (kind, pattern, condition) in enumerate(KINDS):
        check = condition.replace("(m,", "(x.m,")
        matches = (f"transform(filter({_places('text', pattern)}, x -> {check}), "
                   f"x -> struct(x.first as first, {number} as kind, x.last as last, x.m as value))")
        present = f"instr(text, '{NEEDS[kind]}') > 0" if kind in NEEDS else "text rlike '[0-9]'"
        each.append(f"if({present}, {matches}, cast(array() as array<struct<first:int,kind:int,last:int,value:string>>))")
    return out.select("row", "text", F.expr(f"array_sort(concat({', '.join(each)}))").alias("values"))


def revealing_words(found: DataFrame, corpus: DataFrame, key: Column) -> DataFrame:
    """(id, text_hash, words): for documents of `found`, the places of words that reveal a value near them.

    corpus holds the column text of all documents, from which words are counted.
    """
    near = found.where(F.size("values") > 0).select(
        key.alias("id"), F.xxhash64("text").alias("text_hash"), "text", "values", F.explode("values").alias("v"))
    near = near.select("id", "text_hash", "values", F.concat_ws(":", "v.kind", F.lower("v.value")).alias("value"), "v.first",
                       "v.last", F.expr(f"greatest(v.first - {REACH}, 0)").alias("from"),
                       F.expr(f"substring(text, greatest(v.first - {REACH}, 0) + 1, least(v.first, {REACH}))").alias("before"),
                       F.expr(f"substring(text, v.last + 1, {REACH})").alias("after"))
    # A word cut off by the window's edge does not count.
    left = (f"slice(reverse(filter({_places('before', TERM)}, x -> x.first > 0 or from = 0)), 1, {NEAREST})")
    right = f"slice(filter({_places('after', TERM)}, x -> x.last < {REACH}), 1, {NEAREST})"
    near = near.select(
        "id", "text_hash", "values", "value",
        F.explode(F.expr(f"concat(transform({left}, x -> struct(x.first + from as first, x.last + from as last, lower(x.m) as "
                         f"m)), transform({right}, x -> struct(x.first + last as first, x.last + last as last, lower(x.m) as "
                         "m)))")).alias("w"))
    near = saved(near.where("not exists(values, v -> v.first < w.last and v.last > w.first)")
                 .select("id", "text_hash", "value", "w.*"), "near-words")
    together = near.groupBy("m", "value").agg(F.count(F.lit(1)).alias("n_both"))
    terms = corpus.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0))).alias("m"))
    counts = terms.groupBy("m").agg(F.count(F.lit(1)).alias("n_word"))
    total = corpus.agg(F.count(F.lit(1)).alias("n_docs"))
    values = near.groupBy("value").agg(F.countDistinct("id", "text_hash").alias("n_value"))
    informed = (together.join(counts, "m").join(values, "value").crossJoin(F.broadcast(total))  # one row
                .withColumn("share", F.col("n_value") / (F.col("n_docs") + 1)).withColumn("content", -F.log2("share"))
                .withColumn("revealed", F.col("content") + F.log2(
                    (F.least("n_both", "n_word") + PRIOR * F.col("share")) / (F.col("n_word") + PRIOR))))
    telling = informed.where(F.col("revealed") >= DISCLOSURE * F.col("content")).select("m", "value")
    return (near.join(telling, ["m", "value"]).groupBy("id", "text_hash")
            .agg(F.collect_set(F.struct("first", F.lit(len(KINDS)).alias("kind"), "last")).alias("words")))


def with_words(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`found_values` with spans: the values' places and those of the words that reveal them, in order.

    Spans are structs of first, kind (number in KINDS; the next number for words) and last, in code points, last exclusive.
    """
    found = found_values(docs, text)
    at = F.col("row").getField(key)
    words = revealing_words(found, docs.select(F.col(f"`{text}`").alias("text")), at)
    joined = found.withColumn("hash", F.xxhash64("text")).join(
        words, at.eqNullSafe(F.col("id")) & (F.col("hash") == F.col("text_hash")), "left")
    return joined.select("row", "text", "values", F.expr(
        "array_sort(concat(transform(values, v -> struct(v.first, v.kind, v.last)), "
        "coalesce(words, cast(array() as array<struct<first:int,kind:int,last:int>>))))").alias("spans"))


def without_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with each span replaced by its kind in brackets; n_chars, if there, is counted anew.

    Overlapping spans are replaced as one. Null texts stay null, and texts without personal data stay as they are.
    """
    names = ", ".join(f"'[{k.upper()}]'" for k in (*(k for k, *_ in KINDS), "redacted"))
    masked = F.expr(f"""
        aggregate(spans, struct(0 as at, '' as done), (acc, s) -> if(s.first >= acc.at,
            struct(s.last as at, concat(acc.done, substring(text, acc.at + 1, s.first - acc.at),
                                        element_at(array({names}), s.kind + 1)) as done),
            struct(greatest(acc.at, s.last) as at, acc.done as done)),
            acc -> concat(acc.done, substring(text, acc.at + 1)))""")
    out = with_words(docs).select("row", F.when(F.size("spans") > 0, masked).otherwise(F.col("row.text")).alias("text"))
    return out.select(*[new_column(docs, c) for c in docs.columns])


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    names = ", ".join(f"'{k}'" for k in (*(k for k, *_ in KINDS), "term"))
    listed = f"array_join(transform({{}}, s -> concat_ws(':', element_at(array({names}), s.kind + 1), s.first, s.last)), ',')"
    counts = [F.expr(f"size(filter(values, v -> v.kind = {n}))").cast("long").alias(f"n_{kind}")
              for n, (kind, *_) in enumerate(KINDS)]
    return with_words(docs).select("row.doc_id", *counts, F.sha2(F.expr(listed.format("values")), 256).alias("base_sha256"),
                                   F.expr(listed.format("spans")).alias("spans"))
