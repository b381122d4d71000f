"""The trie of conversations against one built in plain Python."""

import random
from hashlib import sha256

import pytest

from ledgerflow.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(conversations):
    """From {conv_id: [(role, text), ...]}."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for top, held in members.items():
        subtree = [p for p in members if p[:len(top)] == top]
        children = [p for p in subtree if len(p) == len(top) + 1]
        leaves = [p for p in subtree if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in subtree if p)
        ends = ",".join(str(c) for c in sorted(held) if len(conversations[c]) == len(top))
        rows.add((min(held), len(top), min(members[top[:-1]]) if top else None, len(held), len(children), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("small", [prefix_trie.SMALL, 7])
def test_equals_plain_trie(spark, monkeypatch, small):
    """Turns made up for the test; small components make many rounds of splitting."""
    rng = random.Random(4)
    conversations = {c: [("user" if d % 2 == 0 else "assistant", rng.choice(["a b", "c", "", "d e f"])) for d in range(rng.randint(0, 5))] for c in range(60)}
    conversations |= {c: [("user", "hello there")] for c in range(100, 130)}  # many alike
    conversations[200] = conversations[201] = [("user", f"turn {k}") for k in range(80)]  # long
    conversations[-3] = conversations[200][:40] + [("user", "other")]
    rows = [(c, d, *turn) for c, turns in conversations.items() for d, turn in enumerate(turns)]
    rng.shuffle(rows)
    monkeypatch.setattr(prefix_trie, "SMALL", small)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie.build_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_trie(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, "first"), (1, 0, "user", None), (1, 0, "user", None), (None, 0, "user", "nobody's"), (2, 5, "", "first")]
    found = {(r.conv_id, r.depth): r for r in prefix_trie.build_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {(1, 0), (1, 1), (1, 2), (1, 3)}
    assert found[1, 1].n_convs == 2 and found[1, 1].saved_tokens == 1 and found[1, 1].ends_sha256 == sha256(b"2").hexdigest()
    assert prefix_trie.build_trie(spark.createDataFrame([], SCHEMA)).collect() == []
