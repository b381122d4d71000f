"""The recurrent network: gradients, accuracy on texts it has not seen, odd texts."""

import random

import numpy as np

from ledgerflow.llm import language


def sentences(letters: str, n: int, seed: int) -> list[str]:
    """Made-up languages that differ in their letters' frequencies."""
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(30)) for _ in range(n)]


def test_gradients_equal_differences():
    network = language.Network(["a", "b", "c"], seed=1)
    windows = np.frombuffer(b"hello world abc!" * 4, np.uint8).reshape(-1, 16)
    labels = np.array([0, 1, 2, 1])
    found = network.gradients(windows, labels, np.ones(4, np.float32))

    def loss() -> float:
        p, letters = network.position_probabilities(windows), language.LETTERS[windows].T
        return float(-(np.log(p[:, np.arange(4), labels]) * letters).sum() / letters.sum())

    for name, at in (("output", (1, 2, 1)), ("bias", (2,)), ("inputs", (0, 1, ord("l"), 3)), ("states", (1, 0, 2, 3))):
        weight = network.weights[name]
        kept, step = weight[at], 0.05
        weight[at] = kept + step
        above = loss()
        weight[at] = kept - step
        difference = (above - loss()) / (2 * step)
        weight[at] = kept
        assert abs(found[name][at] - difference) < 2e-4 + 0.05 * abs(difference)


def test_unseen_texts_and_odd_rows(spark):
    kinds = {"north": "aaeeiooukmn", "south": "eerrsttdlbé"}
    rows = [(t, k) for k, letters in kinds.items() for t in sentences(letters, 150, 1)]
    labelled = spark.createDataFrame([*rows, (None, "north"), ("", "south"), ("text", None)], "text string, lang string")
    network = language.train(labelled)
    tests = [(i, t, k) for k, letters in kinds.items() for i, t in enumerate(sentences(letters, 40, 2))]
    docs = spark.createDataFrame([*tests, (-1, None, "und"), (-2, "12 + 3!", "und"), (-3, "", "und"), (None, "kimono " * 9000, "north")],
                                 "doc_id long, text string, score string")
    found = language.identify(docs.withColumnRenamed("score", "truth"), network).collect()
    assert sum(r.lang_pred == r.truth for r in found) >= 0.95 * len(found)
    assert all(r.lang_pred == "und" and r.score == 0 for r in found if r.truth == "und")
    assert all(0 <= r.score <= 1 for r in found)


def test_without_labels_all_is_unknown(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language.train(docs) is None
    assert language.identify(docs, None).first().lang_pred == "und"
