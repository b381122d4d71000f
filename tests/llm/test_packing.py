import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from ledgerflow.llm import packing


def test_sources_keep_their_shares():
    queues = {"a": [(k, 700) for k in range(300)], "b": [(1000 + k, 90) for k in range(800)]}
    share = {"a": 210 / 282, "b": 72 / 282}
    taken = defaultdict(lambda: defaultdict(int))
    for document, _, size, sequence, _ in packing.fill(queues, share):
        taken[sequence]["a" if document < 1000 else "b"] += size
    assert all(sum(t.values()) == packing.LENGTH for t in list(taken.values())[:-1])
    assert all(abs(t["a"] / packing.LENGTH - share["a"]) < 0.04 for t in list(taken.values())[:-2])
    for k in range(0, len(taken) - 10, 10):  # what one sequence lacks the next ones make up for
        some = [taken[s]["a"] for s in range(k, k + 10)]
        assert abs(sum(some) / 10 / packing.LENGTH - share["a"]) < 0.005


def test_round_trip(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        spec = file.read()
    rows = [(k, f"text number {k} " * (k % 50), ["x", "y", None][k % 3]) for k in range(200)] + [(900, None, "x"), (901, "", "z"), (902, "long one " * 9000, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    documents, sequences = defaultdict(dict), defaultdict(dict)
    for r in packing.pack(docs, spec).collect():
        documents[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id][r.offset] = r.length
    library = Tokenizer.from_str(spec)
    for doc_id, text, _ in rows:
        assert sum((documents[doc_id][k] for k in sorted(documents[doc_id])), []) == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    for pieces in sequences.values():
        at = 0
        for offset in sorted(pieces):
            assert offset == at
            at += pieces[offset]
    assert packing.pack(docs.limit(0), spec).count() == 0


def test_wide_ids(spark, monkeypatch):
    assert [packing.id_bytes('{"model": {"vocab": {"a": %d}}}' % n, 1) for n in (65535, 65536)] == [2, 4]
    monkeypatch.setattr(packing, "id_bytes", lambda *_: 4)
    test_round_trip(spark)


def test_targets_hold_across_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_TOKENS", 8 * packing.LENGTH)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        spec = file.read()
    # One source has a document longer than several groups, another many equal rows without an id.
    rows = [(1, "a long one " * 20000, "x")] + [(None, "the same text again " * 9, "y")] * 1500 + [(k, f"number {k} " * 30, None) for k in range(2, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    library = Tokenizer.from_str(spec)
    size = {s: sum(len(library.encode(t, add_special_tokens=False).ids) + 1 for _, t, own in rows if own == s) for s in ("x", "y", None)}
    for targets in (None, {"x": 0.5, "y": 0.2}, {"x": 3}):
        weight = {s: (targets or {}).get(s, n / sum(size.values())) for s, n in size.items()}
        taken = defaultdict(lambda: dict.fromkeys(size, 0))
        for r in packing.pack(docs, spec, targets=targets).collect():
            taken[r.sequence_id]["x" if r.doc_id == 1 else "y" if r.doc_id is None else None] += r.length
        assert {s: sum(t[s] for t in taken.values()) for s in size} == size
        given, groups = dict.fromkeys(size, 0), len({k >> 32 for k in taken})
        assert groups == -(-sum(size.values()) // packing.GROUP_TOKENS) > 3
        assert sum(sum(t.values()) < packing.LENGTH for t in taken.values()) <= groups
        for _, own in sorted(taken.items()):
            if all(given[s] + packing.LENGTH < size[s] for s in size) and sum(own.values()) == packing.LENGTH:
                assert all(abs(own[s] / packing.LENGTH - weight[s] / sum(weight.values())) < 0.07 for s in size)
            given = {s: given[s] + own[s] for s in size}
            if all(given[s] + packing.LENGTH < size[s] for s in size):  # no debt grows from group to group
                assert all(abs(given[s] - sum(given.values()) * weight[s] / sum(weight.values())) < 2 * packing.TURN for s in size)
