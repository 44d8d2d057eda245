"""The trie of conversations against a plain-Python version. All turns are made up."""

import hashlib
import random
from collections import defaultdict

from logbrook.llm.trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, words string"


def plain_trie(talks):
    """Nodes of {conv_id: [(role, text), ...]}, as prefix_trie returns them."""
    members = defaultdict(list)
    for conv, turns in sorted(talks.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    below = defaultdict(lambda: [0, 0, 0])  # children, leaves, saved words
    for node in sorted(members, key=len, reverse=True):
        children, leaves, saved = below[node]
        if node:
            saved += (len(members[node]) - 1) * len(node[-1][1].encode().split())
        below[node] = [children, leaves or 1, saved]
        if node:
            above = below[node[:-1]]
            above[0], above[1], above[2] = above[0] + 1, above[1] + (leaves or 1), above[2] + saved
    return {
        (
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), *below[node],
            hashlib.sha256(",".join(str(c) for c in convs if len(talks[c]) == len(node)).encode()).hexdigest(),
        )
        for node, convs in members.items()
    }


def check(spark, talks):
    rows = [(c, i, role, text, "x", None) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = [tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_trie(talks)


def test_random_conversations(spark):
    rng = random.Random(7)
    for size, kinds in ((1, 1), (9, 2), (300, 2), (300, 9)):
        talks = {
            c: [("user", "a b c d e f"[: 2 * rng.randrange(kinds)]) for _ in range(rng.choice((0, 1, 3, 9, 20)))]
            for c in rng.sample(range(-50, 5000), size)
        }
        check(spark, talks)


def test_one_conversation_held_by_half_of_all(spark):
    rng = random.Random(8)
    same = [("user", "good morning"), ("assistant", "hello there you"), ("user", "bye")]
    talks = {c: same if c % 2 else same[: rng.randrange(3)] + [("user", str(rng.randrange(40)))] for c in range(600)}
    talks[1000] = same * 60
    check(spark, talks)


def test_conversations_without_turns(spark):
    check(spark, {c: [] for c in range(40)})
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_odd_rows(spark):
    """Null and equal turn numbers, nulls, and repeated rows; role and text don't run into each other."""
    rows = [(1, 5, "ab", "c"), (1, None, None, "x\x0by z"), (2, None, "", "x\x0by z"), (2, 0, "a", "bc"), (2, 0, "a", "bc")]
    got = prefix_trie(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)).collect()
    assert sorted((r.depth, r.conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in got) == [
        (0, 1, 2, 1, 2, 2), (1, 1, 2, 2, 2, 2), (2, 1, 1, 0, 1, 0), (2, 2, 1, 1, 1, 0), (3, 2, 1, 0, 1, 0),
    ]
