"""The conversation trie against a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from campusflow.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, head string"


def plain_trie(conversations):
    """{prefix: (smallest member, parent's, members, children, leaves, saved, digest of ends)}"""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = []
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(prefix))))
        rows.append((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs),
                     sum(len(p) == len(prefix) + 1 for p in below),
                     sum(not any(q[:-1] == p for q in below if q) for p in below),
                     sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def nodes(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("limit", [3, 20, 50_000])
def test_equals_a_dictionary_of_prefixes(spark, limit):
    rng = np.random.default_rng(3)
    words = ["", "a", "hëllo", "one two", "x" * 50]  # turns made up for the test
    conversations = {c: [("user" if d % 2 else "", words[w]) for d, w in enumerate(rng.integers(0, 1 + c % 5, rng.integers(1, 7)))]
                     for c in range(90)}
    common = [("user", "the same start"), ("assistant", "and the same answer")]
    conversations |= {c: common + conversations[c % 90] for c in range(2000, 2040)}
    conversations |= {c: common for c in range(5000, 5100, 3)}
    rows = [(c, d or None, role or None, text or None, 1, "h") for c, turns in conversations.items() for d, (role, text) in enumerate(turns)]
    conversations |= {7000: [], 7001: []}
    members = spark.createDataFrame([(7000,), (7001,), (3,), (None,)], "conv_id long")
    turns = spark.createDataFrame([rows[i] for i in rng.permutation(len(rows))] + [(None, 1, "user", "no id", 1, "h")], SCHEMA)
    assert nodes(conversation_trie(turns, members=members, container_turns=limit)) == plain_trie(conversations)


def test_small_inputs(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(none).count() == 0
    alone = spark.createDataFrame([(4,), (9,)], "conv_id long")
    assert nodes(conversation_trie(none, members=alone)) == plain_trie({4: [], 9: []})
    repeated = spark.createDataFrame([(1, 1, "user", "a", 1, "h")] * 2 + [(2, 1, "user", "a", 1, "h")], SCHEMA)
    assert nodes(conversation_trie(repeated)) == plain_trie({1: [("user", "a")] * 2, 2: [("user", "a")]})


def test_a_very_long_conversation(spark):
    turns = [("user", str(i % 7)) for i in range(3000)]
    rows = [(c, i, *t, 1, "h") for c in (1, 2) for i, t in enumerate(turns[:3000 - c])]
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA), container_turns=100)
    assert got.count() == 3000 and got.filter("depth = 2999").first().n_convs == 1
    assert got.filter("depth = 0").first().saved_tokens == 2998
