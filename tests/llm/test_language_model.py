import math
from collections import Counter

import numpy as np
import pyarrow as pa

from ledgerflow.llm import hash_tables
from ledgerflow.llm import language_model as lm

TEXTS = ["the cat sat on the mat", "The cat ran", "the dog sat on the cat", None, "", "a b a b a b a c", "the cat sat on the mat", "日本 the"]


def test_probabilities(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    model = lm.train(docs)
    words = [[*(t or "").lower().split(), None] for t in TEXTS]
    count = Counter(w for t in words for w in t)
    total = sum(count.values())
    assert (model.total, model.words.rows) == (total, len(count))
    for row, own in zip(lm.score(docs, model).orderBy("doc_id").collect(), words):
        assert row.n_tokens == row.n_known == len(own)
        assert math.isclose(row.base_score, sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in own))
    # After any two words, all words, the end and one unseen word together have probability 1.
    every, _ = lm.tokens(pa.array([" ".join(w for w in count if w) + " unseen"]))
    for first in every:
        for before in every:
            runs = np.column_stack([np.full(len(every), first), np.full(len(every), before), every]).ravel()
            assert math.isclose((10 ** model.log_probabilities(runs)[0][2::3]).sum(), 1, rel_tol=1e-5)
    likely, unlikely = (r.score for r in lm.score(spark.createDataFrame([("the cat sat on the mat",), ("mat the on sat cat the",)], "text string"), model).collect())
    assert likely > unlikely


def test_context_and_rare_words_count(spark):
    texts = ["red cars go fast"] * 5 + ["old cars go slowly"] * 5 + ["one rare word", "go go go"]
    model = lm.train(spark.createDataFrame([(t,) for t in texts], "text string"))

    def last(text):
        return model.log_probabilities(lm.tokens(pa.array([text]))[0])[0][-2]

    assert last("cars go fast") == last("cars go slowly")
    assert last("red cars") > last("one cars") and last("one rare word") > last("one rare one")  # each of them was seen once
    texts = ["a x b"] * 5 + ["c x d"] * 5
    model = lm.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert last("a x b") > last("c x b") + 0.5  # the pair is the same, the word before it is not


def test_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    rows = lm.score(docs, lm.train(docs.limit(0))).collect()
    assert [(r.n_tokens, r.n_known, r.base_score) for r in rows] == [(3, 0, 0.0), (1, 0, 0.0)]


def plain_probability(texts, before, word):
    """The model's definition, read from lists of all runs. ``None`` ends a text; nothing before a text's start counts."""
    runs = Counter()
    for text in texts:
        own = [None, None, *text.lower().split(), None]
        runs.update(zip(own, own[1:], own[2:]))
    pairs = Counter()
    for (first, second, last), n in runs.items():
        pairs[second, last] += n if second is None else 1
    words = Counter(last for _, last in pairs)

    def interpolated(found, own, lower):
        d = (0, *discounts[len(own) - 1])
        same = {key: n for key, n in found.items() if key[:-1] == own[:-1]}
        taken = sum(d[min(n, 3)] for n in same.values())
        return (found[own] - d[min(found[own], 3)] + taken * lower) / sum(same.values()) if same else lower

    words = Counter({(w,): n for w, n in words.items()})
    discounts = [lm.discounts([sum(n == k for n in found.values()) for k in range(1, 5)]) for found in (words, pairs, runs)]
    p = interpolated(words, (word,), 1 / (len(words) + 1))
    return interpolated(runs, (*before, word), interpolated(pairs, (before[1], word), p))


def test_equals_a_plain_model(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(list("abcdefgh"), rng.integers(0, 9), p=[.3, .2, .15, .1, .1, .05, .05, .05])) for _ in range(60)]
    model = lm.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    for text in [*texts[:12], "a b z a", "h h h", ""]:
        own = [None, None, *text.split(), None]
        logs, _ = model.log_probabilities(lm.tokens(pa.array([text]))[0])
        assert np.allclose(logs, [math.log10(plain_probability(texts, (a, b), c)) for a, b, c in zip(own, own[1:], own[2:])], atol=1e-5)


def test_runs_take_little_room():
    """Blocks keep their entries, in a fraction of the room that rows of numbers take."""
    rng = np.random.default_rng(3)
    keys, counts = np.sort(rng.integers(0, 2**42, 100_000, dtype=np.uint64) << np.uint64(22)), rng.integers(1, 4, 100_000)
    blocks = hash_tables.shard_blocks(3, keys, counts)
    found = [hash_tables.unpack(row["keys"], row["size"]).cumsum(dtype=np.uint64) for row in blocks.to_pylist()]
    assert (np.concatenate(found) == keys).all() and blocks.num_rows == 8
    assert blocks.nbytes < 5 * len(keys)
