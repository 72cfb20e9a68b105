"""The conversation trie against one built node by node, over made-up chat turns."""

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from shoplens.llm import conversation_trie
from shoplens.llm.conversation_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain(rows: list[tuple], everyone: set[int]) -> set[tuple]:
    convs = {c: [] for c in everyone}
    for c, turn, role, text in rows:
        if c is not None:
            convs.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [x[2:] for x in sorted(turns)] for c, turns in convs.items()}
    members, children, sums = defaultdict(list), defaultdict(list), {}
    for c, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall("[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [sums[k] for k in children[node]]
        sums[node] = (sum(x for x, _ in below) or 1, (len(members[node]) - 1) * words + sum(x for _, x in below))
    out = set()
    for node, m in members.items():
        ends = ",".join(str(c) for c in sorted(m) if len(convs[c]) == len(node))
        out.add((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *sums[node],
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up_chats() -> list[tuple]:
    rng = random.Random(8)
    says = ["hello there", "", None, "how do I sort a list", "one two  three\n four"]
    rows = [(c, t, rng.choice(["user", "assistant", None]), rng.choice(says)) for c in range(40) for t in range(rng.randint(1, 5))]
    copies = [(c, t, "user", f"copy {t}") for c in range(100, 200) for t in range(3)]
    longer = [(c, t, "user", f"copy {t}") for c in range(200, 205) for t in range(3 + c % 3)]
    endless = [(c, t, "user", f"step {t if t < 700 else t * c}") for c in (300, 301) for t in range(900)]
    odd = [(7, None, "user", "no number"), (7, None, None, None), (8, 0, "user", "hello there"), (8, 0, "user", "hello there"),
           (None, 0, "user", "no conversation"), (-5, 3, "user", "hello there")]
    return rows + copies + longer + endless + odd


def same(spark, rows, everyone=None):
    turns = spark.createDataFrame([(*r, 1) for r in rows], TURNS + ", depth int").repartition(5)
    ids = None if everyone is None else spark.createDataFrame([(c,) for c in everyone], "conv_id long")
    got = [tuple(r) for r in prefix_trie(turns, ids).collect()]
    want = plain(rows, everyone or set())
    assert len(got) == len(want) and set(got) == want


def test_equals_a_plain_trie(spark):
    same(spark, made_up_chats())


def test_prefixes_wrongly_taken_for_shared(spark, monkeypatch):
    """Estimated counts may be too high, also for a prefix whose parent is known to have one conversation."""
    judged = conversation_trie.shared
    monkeypatch.setattr(conversation_trie, "shared", lambda table, column: judged(table, column) | (F.col(column) % 3 == 0))
    same(spark, made_up_chats())


def test_conversations_without_turns(spark):
    same(spark, [(3, 0, "user", "hi"), (9, 0, "user", "hi")], {1, 2, 3, 12})
    same(spark, [], {4, 5})


def test_no_conversation(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).collect() == []
