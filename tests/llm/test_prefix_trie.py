"""The conversation trie against a plain-Python one. All turns are made up for the tests."""

import random
import re
from hashlib import sha256

import pytest

from crashwx.llm import prefix_trie, running


def plain(turns, ids):
    talks = {i: [] for i in ids}
    for i, turn, role, text in turns:
        talks[i].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {i: [t[2:] for t in sorted(talk)] for i, talk in talks.items()}
    nodes = {}
    for i, talk in talks.items():
        for d in range(len(talk) + 1):
            nodes.setdefault(tuple(talk[:d]), []).append(i)
    saved, leaves, children = ({key: 0 for key in nodes} for _ in range(3))
    for key, members in nodes.items():
        own = (len(members) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", key[-1][1])) if key else 0
        leaf = not any((*key, talks[i][len(key)]) in nodes for i in members if len(talks[i]) > len(key))
        if key:
            children[key[:-1]] += 1
        for d in range(len(key) + 1):
            saved[key[:d]] += own
            leaves[key[:d]] += leaf
    return {(min(m), len(key), min(nodes[key[:-1]]) if key else None, len(m), children[key], leaves[key], saved[key],
             sha256(",".join(str(i) for i in sorted(m) if len(talks[i]) == len(key)).encode()).hexdigest())
            for key, m in nodes.items()}


def built(spark, turns, ids):
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)
    nodes, ends = prefix_trie.prefix_trie(table, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    return [tuple(row) for row in prefix_trie.with_end_digests(nodes, ends).collect()]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_plain_trie(spark, monkeypatch, seed):
    monkeypatch.setattr(running, "BLOCK", 3)
    rng = random.Random(seed)
    turns, ids = [], list(range(0, 160, 2))
    for i in ids[3:]:
        length = rng.choice([1, 2, 3, 5, 9])
        for turn in range(length):
            text = rng.choice(["yes", "no thanks", "go on then"]) if turn < 6 else f"only {i}"
            turns.append((i, turn, rng.choice(["user", "user", "user", None]), text))
    long = [(turn, "user", f"step {turn}") for turn in range(12)]
    for i in range(200, 212):  # each one is the beginning of the one before
        ids.append(i)
        turns += [(i, *turn) for turn in long[:212 - i]]
    turns += [(4, None, "user", None), (4, 7, None, "b"), (4, 7, None, "a"), (4, 7, None, "a")]
    found = built(spark, turns, ids)
    assert len(found) == len(set(found)) and set(found) == plain(turns, ids)


def test_frequent_keys_join_the_same(spark):
    rows = spark.range(100).selectExpr("id", "id % 3 AS k")
    facts = spark.createDataFrame([(0, 34, "a"), (1, 33, "b"), (2, 33, "c")], "k long, n long, name string")
    joined = running.join_weighted(rows, facts, ["k"], "n", frequent=34)
    assert sorted(joined.select("id", "name").collect()) == [(i, "abc"[i % 3]) for i in range(100)]


def test_only_empty_conversations(spark):
    empty = sha256(b"3,5").hexdigest()
    assert built(spark, [], [5, 3]) == [(3, 0, None, 2, 0, 1, 0, empty)]


def test_empty_table(spark):
    assert built(spark, [], []) == []
