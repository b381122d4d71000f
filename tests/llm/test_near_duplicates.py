"""Near-duplicates against a comparison of all pairs."""

import random

import numpy as np

from ledgerflow.llm import near_duplicates
from ledgerflow.llm.components import connected_components


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(rows):
    sets = {i: shingles(t) for i, t in rows}
    found = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and found[b] < found[a]:
                    found[a], changed = found[b], True
    return found


def test_equals_all_pairs(spark, monkeypatch):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    rows = []
    for _ in range(12):
        base = [word() for _ in range(rng.randint(3, 120))]
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            rows.append((len(rows), " ".join(copy)))
    rows += [(500, None), (501, ""), (502, "  \n"), (503, rows[0][1].upper()), (504, "x y " * 20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = smallest_reachable(rows)
    for block in (near_duplicates.BLOCK, 1000):  # small blocks: groups are compared in parts
        monkeypatch.setattr(near_duplicates, "BLOCK", block)
        found = near_duplicates.find_near_duplicates(docs).collect()
        assert {r.doc_id: r.component_id for r in found} == want
        assert all(r.n_shingles == len(shingles(dict(rows)[r.doc_id])) and r.kept == (r.doc_id == want[r.doc_id]) for r in found)


def test_known_components_are_joined_through_any_member():
    sets = [np.arange(k, k + 100, dtype=np.uint64) for k in (0, 60, 70, 500, 600)]
    values = near_duplicates.signatures(np.concatenate(sets), np.full(5, 100), near_duplicates.COMPARED, seed=2)
    found = near_duplicates.link(sets, values, np.array([7, 7, 8, 9, 3]))  # the second and third set are alike
    assert len(set(found[:3])) == 1 and len(set(found)) == 3


def test_odd_ids_and_no_rows(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "other words"), (2, text), (None, None)], "doc_id long, text string")
    found = near_duplicates.find_near_duplicates(docs).collect()
    assert len(found) == 6 and {r.component_id for r in found if r.n_shingles == 3} == {1}
    assert near_duplicates.find_near_duplicates(docs.limit(0)).count() == 0


def test_components(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, 101), (7, 7), (101, 100), (None, 3), (-5, 200), (200, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 1 for k in range(1, 41)}, 100: 100, 101: 100, -5: -5, 200: -5, 300: -5}
