"""Conversation trie against a plain build from every prefix."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from gridstar.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, words string"


def brute_force(conversations):
    """Nodes of ``{conv_id: [(role, text), ...]}`` by listing the members of every prefix."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    below = defaultdict(list)
    for node in members:
        for depth in range(len(node) + 1):
            below[node[:depth]].append(node)
    has_child = {node[:-1] for node in members if node}
    out = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below[node] if n)
        out.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs),
                 sum(len(n) == len(node) + 1 for n in below[node]), sum(n not in has_child for n in below[node]), saved,
                 sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("block", [1, 40, 250_000])
def test_trie_equals_brute_force(spark, monkeypatch, block):
    # Made-up chats: few distinct turns, copies, a hot first turn, one long conversation, nulls.
    rng = random.Random(5)
    chats = {c: [("user", "hello there")] * (c % 3 > 0) + [(rng.choice(["user", None]), rng.choice(["a b", "c", "", None]))
                                                         for _ in range(rng.randint(0, 5))] for c in range(300)}
    chats |= {c: [("user", "hello there"), ("assistant", "hi")] for c in range(1000, 1100)}
    chats[5000] = [("user", f"turn {i}") for i in range(120)]
    rows = [(c, i, r, t, "x") for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    # ``_peel_blocks`` runs in another process, which sees the block size only through its closure.
    monkeypatch.setattr(prefix_trie, "_peel_blocks", sized(block))
    trie = prefix_trie.build_trie(spark.createDataFrame(rows, TURNS).repartition(7),
                                  spark.createDataFrame([(c,) for c in chats], "conv_id long"))
    want = brute_force({c: [(r or "", t or "") for r, t in turns] for c, turns in chats.items()})
    got = [tuple(r) for r in trie.collect()]
    assert len(got) == len(want)
    assert set(got) == want


def sized(block):
    peel_blocks = prefix_trie._peel_blocks

    def run(batches):
        prefix_trie.BLOCK_TURNS = block
        return peel_blocks(row for batch in batches for row in (batch.slice(i, 3) for i in range(0, batch.num_rows, 3)))

    return run


def test_odd_tables(spark):
    assert prefix_trie.build_trie(spark.createDataFrame([], TURNS)).count() == 0
    rows = [(1, None, "user", "x", ""), (1, 2, "user", "y", ""), (1, 2, "user", "y", ""), (None, 1, "user", "z", "")]
    got = prefix_trie.build_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert {tuple(r) for r in got} == brute_force({1: [("user", "x"), ("user", "y"), ("user", "y")]})
