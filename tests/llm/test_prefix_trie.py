"""The tree of conversation beginnings against a plain dictionary of prefixes."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from wardline.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def _made(seed, n):
    """Made-up chat turns from a small stock, so that many beginnings are shared."""
    pick, rows = random.Random(seed), []
    for conv in range(n):
        for turn in range(pick.choice([1, 2, 3, 3, 4, 9])):
            rows.append((conv * 7 % n, turn if turn else None, pick.choice(["user", "user", None]), pick.choice(["hi there", "hi  there you", "", None, "ok"]), "mine"))
    rows += [(n + k, 0, "user", "hi there", "mine") for k in range(40)]  # copies
    return rows


def _expected(rows, ids):
    convs = {i: [] for i in ids}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        convs.setdefault(conv, []).append((role or "", text or ""))
    members = defaultdict(list)
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    out = []
    for node, held in members.items():
        below = [x for x in members if x[: len(node)] == node]
        leaves = [x for x in below if not any(y[:-1] == x and y for y in members)]
        ends = ",".join(str(c) for c in sorted(held) if len(convs[c]) == len(node))
        saved = sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x)
        out.append((min(held), len(node), min(members[node[:-1]]) if node else None, len(held), sum(x[:-1] == node and x != () for x in below), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [1, 40, 200_000])
def test_matches_a_dictionary_of_prefixes(spark, block):
    rows, ids = _made(block, 150), [500, 501, 3]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
        found = trie.prefix_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long").union(turns.select("conv_id")), block)
        assert sorted((tuple(r) for r in found.collect()), key=str) == _expected(rows, ids)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)


def test_no_conversations_and_one_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert trie.prefix_trie(none).count() == 0
    only = trie.prefix_trie(none, spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == [(4, 0, None, 1, 0, 1, 0, sha256(b"4").hexdigest())]
