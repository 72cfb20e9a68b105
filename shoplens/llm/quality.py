"""Quality rules for documents: a table of thresholds compiled into one Spark projection.

Every measure is a built-in Spark expression over the whole text, so the work is one pass without a shuffle and
without user functions. Words are runs of characters other than the space and the control characters 9 to 13.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 5
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for with on was are be this by from or an it as at not have has "
    "der die das und von zu den mit ist im dem des nicht auf für sich als auch ein eine "
    "le la les et est en un une du que qui dans pour pas sur par au avec "
    "el los las y de se por con para es una su lo como más al"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes when `measure`, an SQL expression over the counts, lies between low and high."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None

    def passed(self) -> Column:
        value = F.expr(self.measure)
        checks = ([value >= self.low] if self.low is not None else []) + (
            [value <= self.high] if self.high is not None else [])
        out = F.lit(True)
        for check in checks:
            out = out & check
        return F.coalesce(out, F.lit(False))


# Applied on top of the base conditions (ten words; at most a fifth of the words in repeated five-word windows).
RULES = (
    Rule("word length", "word_chars / n_words", 2, 15),
    Rule("symbols per word", "n_symbols / n_words", high=0.1),
    Rule("stop words", "if(n_words < 50, 1, n_stop_words / n_words)", low=0.02),  # few words say little
    Rule("repeated lines", "n_dup_lines / n_lines", high=0.6),
    Rule("shouting", "n_upper_words / n_words", high=0.5),
)


def _repeated_words(windows: str) -> str:
    """SQL for the number of words that lie in a window found twice or more, `windows` being sorted (hash, position)."""
    same = "coalesce(w.h = get({0}, k {1} 1).h, false)"
    return (f"array_sort(transform(filter({windows}, (w, k) -> {same.format(windows, '-')} or "
            f"{same.format(windows, '+')}), w -> w.i))")


def counted(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: `row`, its columns as a struct, and the counts that rules use.

    Null and empty texts have no words, and all counts are 0.
    """
    hashes = ", ".join(f"get(hashes, i + {k})" for k in range(WINDOW))
    out = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                      F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    out = out.select("row", "text", F.array_remove(F.split("text", SPACE), "").alias("words"),
                     F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    out = out.select(
        "row", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size(F.filter("words", lambda w: w.rlike(r"^\p{Lu}{2}"))).cast("long").alias("n_upper_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    counts = [c for c in out.columns if c != "hashes"]
    out = out.select(*counts, F.expr(
        f"if(n_words > {WINDOW}, transform(sequence(0, size(hashes) - {WINDOW}), i -> xxhash64({hashes})), "
        "array())").cast("array<long>").alias("windows"))
    # Most texts repeat no window; only the others pay for sorting windows with their positions.
    out = out.select(*counts, F.expr(
        "if(size(array_distinct(windows)) = size(windows), array(), "
        "array_sort(transform(windows, (h, i) -> struct(h as h, i as i))))")
        .cast("array<struct<h:long,i:int>>").alias("sorted"))
    out = out.select(*counts, F.expr(_repeated_words("sorted")).alias("at"))
    return out.select(*counts, F.expr(
        f"aggregate(transform(at, (x, k) -> least({WINDOW}, x - coalesce(get(at, k - 1), -{WINDOW}))), 0L, "
        "(total, x) -> total + x)").alias("n_repeat_words"))


def judged(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """`counted` with base_failed, kept and failed_rules (names of the rules that the document breaks)."""
    base = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    out = counted(docs, text).withColumn("base_failed", base)
    named = [F.when(~rule.passed(), F.lit(rule.name)) for rule in rules]
    out = out.withColumn("failed_rules", F.when(F.col("n_words") > 0, F.array_compact(F.array(*named)))
                         .otherwise(F.array().cast("array<string>")))
    return out.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass all rules, with their own columns. Null and empty texts go."""
    # A filter would be pushed below the counts and compute them again for each condition; inline is not.
    return judged(docs, rules).select(F.expr("inline(if(kept, array(row), null))"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document of the documents table."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judged(docs).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                               "base_failed", "kept", "failed_rules")
