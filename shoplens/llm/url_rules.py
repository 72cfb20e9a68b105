"""Allow and block rules for web addresses, held in a trie of reversed host labels and path segments.

The trie holds the rules only (a few bytes each), so it travels to the tasks with the function; addresses are matched
in Arrow batches. The deepest match wins, so a narrow entry overrides a wide one of either kind.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import read_table

# (verdict, host, path prefix)
DEFAULT_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
MAX_RULE_CHARS = 64_000_000


@dataclass
class Node:
    """A trie node. `tails` are rules whose path ends here in part of a segment ('' fits any)."""

    hosts: dict[str, Node] = field(default_factory=dict)
    paths: dict[str, Node] = field(default_factory=dict)
    tails: list[tuple[str, str, str]] = field(default_factory=list)


def build_trie(rules: Iterable[tuple[str, str, str]]) -> Node:
    """Insert each (verdict, host, path) under its host labels from the right, then its path segments.

    Of two rules for the same host and path, block wins.
    """
    root = Node()
    for verdict, host, path in sorted(rules, key=lambda r: r[0] == "block"):
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.hosts.setdefault(label, Node())
        *whole, last = path.split("/")
        for segment in whole:
            node = node.paths.setdefault(segment, Node())
        node.tails = [t for t in node.tails if t[0] != last] + [(last, verdict, host.lower() + path)]
        node.tails.sort(key=lambda t: -len(t[0]))
    return root


def longest_match(root: Node, host: str, path: str) -> tuple[str | None, str | None]:
    """(rule, verdict) of the longest rule that fits; more host labels come before a longer path. None: no rule fits."""
    best: tuple[str | None, str | None] = (None, None)
    segments = path.split("/")
    node: Node | None = root
    for label in reversed(host.split(".")):
        node = node.hosts.get(label)
        if node is None:
            break
        at: Node | None = node
        for segment in segments:
            hit = next((t for t in at.tails if segment.startswith(t[0])), None)
            longer = at.paths.get(segment)
            if hit:
                found = (hit[2], hit[1])
                best = found
            if longer is None:
                break
            at = longer
    return best


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]] = DEFAULT_RULES, default: str = "allow",
               url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to each row; columns of those names are replaced.

    The host is what follows the first '://' up to '/', '?', '#' or the end, A-Z in lower case; the path follows up to
    '?', '#' or the end. A null address, or one without '://', has an empty host and path. Where no rule fits, rule is
    null and the verdict is `default`.
    """
    rules = list(rules)
    if sum(len(h) + len(p) for _, h, p in rules) > MAX_RULE_CHARS:
        raise ValueError("the rules are too large to send to every task")
    trie = build_trie(rules)

    @F.pandas_udf("rule string, verdict string")
    def match(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in batches:
            found = [longest_match(trie, h, p) for h, p in zip(hosts, paths)]
            yield pd.DataFrame({"rule": [r for r, _ in found], "verdict": [v or default for _, v in found]}, dtype=object)

    address = F.col(f"`{url}`")
    rest = F.when(F.instr(address, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"(?s)^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in {"host", "path", "rule", "verdict"}]
    out = pages.select(*kept, host.alias("host"), path.alias("path"))
    return (out.select("*", match("host", "path").alias("verdict"))
            .select(*[F.col(f"`{c}`") for c in out.columns], "verdict.rule", "verdict.verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url")).drop("url")
