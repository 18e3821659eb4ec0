"""The prefix trie against a dictionary of prefixes."""

import hashlib
import random
from collections import defaultdict

import pytest

from crowdpulse.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, node int"


def conversations():
    """Made-up turns: few texts, so that openings repeat; one long conversation; copies; missing values."""
    rng = random.Random(2)
    rows = []
    for conv in [*range(-3, 60), 5000, 5001, 2**40]:
        rows += [(conv, i, rng.choice(["user", "user", "assistant"]), rng.choice(["a", "é😀", ""])) for i in range(rng.randint(1, 6))]
    for conv in range(100, 2400):
        rows += [(conv, 0, "user", "hello"), (conv, 1, "assistant", "hi")]
    rows += [(70, i, "user", "a") for i in range(133)]
    rows += [(71, None, None, None), (71, 0, "", ""), (71, 0, "", ""), (None, 0, "user", "lost"), (None, None, None, None)]
    return rows


def expected(rows, further):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    sequences = {conv: tuple(t[2:] for t in sorted(found)) for conv, found in turns.items()} | {c: () for c in further}
    members = defaultdict(list)
    for conv, found in sequences.items():
        for depth in range(len(found) + 1):
            members[found[:depth]].append(conv)
    below = defaultdict(list)
    for prefix in members:
        for depth in range(len(prefix) + 1):
            below[prefix[:depth]].append(prefix)
    children = {p: sum(len(q) == len(p) + 1 for q in below[p]) for p in members}
    out = {}
    for prefix, convs in members.items():
        saved = sum((len(members[q]) - 1) * len(q[-1][1]) for q in below[prefix] if q)
        ends = sorted(c for c in convs if len(sequences[c]) == len(prefix))
        out[min(convs), len(prefix)] = (
            min(members[prefix[:-1]]) if prefix else None, len(convs), children[prefix], sum(not children[q] for q in below[prefix]), saved,
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else None,
        )
    return out


def trie(spark, rows, further):
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    nodes, prefixes = prefix_trie.prefix_trie(prefix_trie.number_turns(turns), spark.createDataFrame([(c,) for c in further], "conv_id bigint"))
    ends = {(r["node"], r["depth"]): r["ends_sha256"] for r in prefix_trie.digest_ends(prefixes).collect()}
    found = nodes.collect()
    assert len({(r["conv_id"], r["depth"]) for r in found}) == len(found)
    return {(r["conv_id"], r["depth"]): (*tuple(r)[2:], ends.get((r["conv_id"], r["depth"]))) for r in found}


def test_nodes(spark):
    # Turns of one number are ordered by digest, so the made-up rows repeat such turns only as copies.
    rows, further = conversations(), [-9, 99, 100, None]
    assert trie(spark, rows, further) == expected(rows, [-9, 99])


@pytest.mark.parametrize("rows", [[], [(1, 0, "user", "a")], [(None, 0, "user", "a")]])
def test_small_tables(spark, rows):
    assert trie(spark, rows, []) == expected(rows, [])


def test_only_conversations_without_turns(spark):
    assert trie(spark, [], [4, 3]) == {(3, 0): (None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())}
