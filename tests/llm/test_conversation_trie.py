"""The prefix trie on a few conversations made up for this test."""

from __future__ import annotations

from hashlib import sha256

from saleslake.llm.conversation_trie import prefix_trie


def test_small_trie(spark):
    hello, bye = ("user", "hello there"), ("bot", None)
    talks = {5: [hello, bye, hello], 2: [hello, bye, hello], 9: [hello, bye, ("user", "one two three")], 7: [hello], 8: [bye, bye]}
    rows = [(c, n, *turn, "x", 0) for c, turns in talks.items() for n, turn in enumerate(turns)]
    rows.append((None, 0, "user", "lost", "x", 0))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, digest string, block int")
    listed = spark.createDataFrame([(1,), (5,), (None,)], "conv_id long")
    ends = lambda *ids: sha256(",".join(map(str, ids)).encode()).hexdigest()
    want = {
        (1, 0, None, 6, 2, 3, 8, ends(1)),
        (2, 1, 1, 4, 1, 2, 8, ends(7)),
        (2, 2, 2, 3, 2, 2, 2, ends()),
        (2, 3, 2, 2, 0, 1, 2, ends(2, 5)),
        (9, 3, 2, 1, 0, 1, 0, ends(9)),
        (8, 1, 1, 1, 1, 1, 0, ends()),
        (8, 2, 8, 1, 0, 1, 0, ends(8)),
    }
    for size in (1, 2, 4):
        got = list(map(tuple, prefix_trie(turns, listed, size).collect()))
        assert len(got) == len(want) and set(got) == want
