"""The tree of common beginnings, against one built by dictionaries."""

import hashlib
import random

import pytest

from streetwise.llm.prefix_trie import prefix_trie

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def expected(conversations):
    """Every node from the list of turns of each conversation, by looking at all of its beginnings."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for node, convs in members.items():
        below = {k: v for k, v in members.items() if k[: len(node)] == node}
        parents = {k[:-1] for k in below if k}
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        rows.add(
            (
                min(convs),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(convs),
                sum(len(k) == len(node) + 1 for k in below),
                sum(k not in parents for k in below),
                sum((len(v) - 1) * len(k[-1][1].encode()) for k, v in below.items() if k),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return rows


@pytest.mark.parametrize("most_sequences", [1, 4, 10_000])
def test_tree_equals_one_of_dictionaries(spark, most_sequences):
    # Turns made up for this test.
    pick = random.Random(most_sequences)
    turns = [("user", "hi"), ("assistant", "hi"), ("user", "hé 😀"), ("", "")]
    conversations = {c: [pick.choice(turns) for _ in range(pick.randint(0, 5))] for c in range(60)}
    long = [turns[0]] * 40
    conversations |= {c: long for c in range(100, 130)} | {c: [*long, turns[c % 4]] for c in range(130, 150)} | {999: [("user", "x" * 1_000_000)]}
    rows = [(c, None if n == 0 else n, role or None, text or None, "x", 1) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x", 1)], "conv_id bigint, turn bigint, role string, text string, head string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    got = prefix_trie(table, ids, most_sequences).select(*COLUMNS).collect()
    assert len(got) == len(set(map(tuple, got))) and set(map(tuple, got)) == expected(conversations)


def test_no_conversation_has_no_node(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).count() == 0
