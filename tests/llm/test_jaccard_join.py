"""The similarity join against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm import jaccard_join, near_duplicates


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()


def alike(a, b):
    return bool(a and b) and 100 * len(a & b) >= 90 * len(a | b)


def smallest_reachable(rows):
    sets = {i: shingles(t) for i, t in rows}
    found = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if found[b] < found[a] and alike(sets[a], sets[b]):
                    found[a], changed = found[b], True
    return found


def made_up_texts(seed, groups=14, copies=8):
    """Groups of texts that differ in a few words at their ends or inside."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    rows = []
    for _ in range(groups):
        base = [word() for _ in range(rng.choice([3, 8, 11, 12, 13, 20, 40, 90, 150, 400]))]
        for _ in range(copies):
            copy = list(base) + [word() for _ in range(rng.randint(0, 2))]
            for _ in range(rng.randint(0, len(base) // 60)):
                copy[rng.randrange(len(copy))] = word()
            rows.append((len(rows), " ".join(copy)))
    return rows


def test_equals_all_pairs(spark, monkeypatch):
    rows = made_up_texts(3)
    rows += [(500, None), (501, ""), (502, "  \n"), (503, rows[0][1].upper()), (504, "x y " * 20_000), (505, "one two"), (506, "One two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = smallest_reachable(rows)
    assert 30 < len(set(want.values())) < 90
    for block in (near_duplicates.BLOCK, 1000):  # small blocks: groups are compared in parts
        monkeypatch.setattr(near_duplicates, "BLOCK", block)
        found = jaccard_join.find_similar(docs).collect()
        assert {r.doc_id: r.component_id for r in found} == want
        assert all(r.n_shingles == len(shingles(dict(rows)[r.doc_id])) for r in found)


@pytest.mark.parametrize("held", [1, 10**4, 10**9])
def test_similar_sets_agree_in_more_segments_than_they_skip(held):
    rows = made_up_texts(held, groups=40, copies=5)
    sets = [shingles(t) for _, t in rows]
    edges = jaccard_join.band_edges(max(map(len, sets)))
    allocations = [jaccard_join.allocate(a, b - 1, held) for a, b in zip(edges, edges[1:])]
    cuts = jaccard_join.segment_keys(pa.array([t for _, t in rows]), np.array(edges[:-1]), allocations).to_pylist()
    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] != sets[b] and alike(sets[a], sets[b])]
    assert len(pairs) > 50
    for a, b in pairs:
        whole, near = (set.intersection(*({k for cut in cuts[x] for k in cut[kind]} for x in (a, b))) for kind in ("whole", "near"))
        assert near or len(whole) > min(cut["spare"] for x in (a, b) for cut in cuts[x])


def test_crowded_bands_get_larger_segments():
    few, many = jaccard_join.allocate(12, 15, 10), jaccard_join.allocate(12, 15, 10**9)
    assert few.near == 0 and many.near > 0 and sum(many[:2]) < sum(few[:2])


def test_odd_ids_and_no_rows(spark):
    text = "one two three four five"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "other words"), (2, text), (None, None)], "doc_id long, text string")
    found = jaccard_join.find_similar(docs).collect()
    assert len(found) == 6 and {r.component_id for r in found if r.n_shingles == 3} == {1}
    assert jaccard_join.find_similar(docs.limit(0)).count() == 0
