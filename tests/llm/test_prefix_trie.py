"""The trie of shared first turns against a plain one built turn by turn; all turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from shopledger.llm import prefix_trie
from shopledger.llm.prefix_trie import numbered_turns

SCHEMA = "conv_id bigint, turn int, role string, text string, parent string, depth string"


def plain_trie(conversations):
    """What ``prefix_trie`` returns for {conversation: [(role, text), ...]}, without the tour's places."""
    members, children = defaultdict(list), defaultdict(int)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return {(min(of), len(node)): (
        min(members[node[:-1]]) if node else None, len(of), children[node], leaves[node], saved[node],
        hashlib.sha256(",".join(str(c) for c in sorted(of) if len(conversations[c]) == len(node)).encode()).hexdigest())
        for node, of in members.items()}


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(8)
    found = {}
    for conv_id in range(60):
        start = list(found[rng.choice(list(found))]) if found and rng.random() < 0.8 else []
        own = [(rng.choice(["user", "assistant", ""]), rng.choice(["ja", "né", "", "ok then"])) for _ in range(rng.randrange(4))]
        found[conv_id] = start[:rng.randrange(6)] + own
    found[60] = [("user", "again")] * 300  # far deeper than the others
    found[61] = [("user", "again")] * 150 + [("user", "x" * 200_000)]
    return found


@pytest.mark.parametrize("last_arcs", [2, 40, 4096])
def test_trie_matches_a_plain_one(spark, monkeypatch, conversations, last_arcs):
    monkeypatch.setattr(prefix_trie, "LAST_ARCS", last_arcs)
    some = conversations if last_arcs == 4096 else {c: turns[:9] for c, turns in conversations.items()}
    rows = [(c, None if i == 0 else i, role or None, text or None, "x", "y")
            for c, turns in some.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x", "y")], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in some] + [(None,)], "conv_id bigint")
    found = prefix_trie.prefix_trie(turns, ids).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:8] for r in found} == plain_trie(some)
    assert len(found) == len({(r.conv_id, r.depth) for r in found})
    place = {(r.conv_id, r.depth): (r.first_step, r.last_step) for r in found}
    assert sorted(p for pair in place.values() for p in pair) == list(range(2 * len(found)))
    for r in found:
        if r.depth:
            first, last = place[r.parent_conv_id, r.depth - 1]
            assert first < r.first_step < r.last_step < last


def test_turns_alike_and_repeated_keep_their_places(spark):
    rows = [(1, 2, "b", "x"), (1, 2, "a", "y"), (1, None, "c", None), (1, 2, "a", "y")]
    found = numbered_turns(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, "c", ""), (1, 2, "a", "y"), (1, 3, "a", "y"), (1, 4, "b", "x")]


def test_no_conversations_give_no_rows(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
