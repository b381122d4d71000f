"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in windows, forwards and backwards, and gives every
position a probability for each language; a document's probabilities are the means over its
letters. It is trained in numpy by backpropagation through time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrow import add_columns, text_buffers

WINDOW = 64
UNITS = 8
UNKNOWN = "und"
#: Bytes that belong to letters; all bytes of characters beyond ASCII count.
LETTERS = np.array([c >= 128 or chr(c).isalpha() for c in range(256)])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(np.clip(x, -60, 60))
    return x / x.sum(-1, keepdims=True)


class Network:
    """Two gated recurrent layers, one for each direction, and a linear layer on their states.

    Arrays have the direction first: ``inputs`` (2, 3, 256, units) and ``states`` (2, 3, units,
    units) hold the weights of the update gate, the reset gate and the candidate.
    """

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.weights = {
            "inputs": rng.normal(0, 0.3, (2, 3, 256, UNITS)).astype(np.float32),
            "states": rng.normal(0, 0.3, (2, 3, UNITS, UNITS)).astype(np.float32),
            "output": rng.normal(0, 0.3, (2, UNITS, len(languages))).astype(np.float32),
            "bias": np.zeros(len(languages), np.float32),
        }

    def read(self, windows: np.ndarray) -> np.ndarray:
        """States (2, length, windows, units), each direction in its own order of reading."""
        order = np.ascontiguousarray(windows.T).astype(np.intp)
        out = np.empty((2, *order.shape, UNITS), np.float32)
        x, update, reset, new = np.empty((4, len(windows), UNITS), np.float32)
        for way, symbols in enumerate((order, order[::-1])):
            h = np.zeros((len(windows), UNITS), np.float32)
            inputs, states = self.weights["inputs"][way], self.weights["states"][way]
            for t, now in enumerate(symbols):
                for gate, kind in ((update, 0), (reset, 1)):
                    np.matmul(h, states[kind], out=gate)
                    gate += inputs[kind].take(now, 0, out=x, mode="clip")
                    gate *= 0.5  # the logistic function, by way of tanh
                    np.tanh(gate, out=gate)
                    gate *= 0.5
                    gate += 0.5
                np.matmul(h, states[2], out=new)
                new *= reset
                new += inputs[2].take(now, 0, out=x, mode="clip")
                np.tanh(new, out=new)
                h -= new
                h *= update
                h += new
                out[way, t] = h
        return out

    def read_and_keep(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        """As ``read``, with the symbols in both orders and what the way back through time needs."""
        inputs, states = self.weights["inputs"], self.weights["states"]
        both = np.stack([windows.T, windows.T[::-1]])
        h, out, steps = np.zeros((2, len(windows), UNITS), np.float32), [], []
        for t in range(windows.shape[1]):
            x = [np.stack([inputs[way, gate].take(both[way, t], 0) for way in range(2)]) for gate in range(3)]
            z, r, c = sigmoid(x[0] + h @ states[:, 0]), sigmoid(x[1] + h @ states[:, 1]), h @ states[:, 2]
            n = np.tanh(x[2] + r * c)
            steps.append((h, z, r, c, n))
            h = n + z * (h - n)
            out.append(h)
        return np.stack(out, 1), both, steps

    def position_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """(length, windows, languages)"""
        out, weight = self.read(windows), self.weights["output"]
        return softmax(out[0] @ weight[0] + out[1, ::-1] @ weight[1] + self.weights["bias"])

    def gradients(self, windows: np.ndarray, labels: np.ndarray, share: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over letters; ``share`` weighs the windows."""
        out, both, steps = self.read_and_keep(windows)
        w = self.weights
        aligned = np.stack([out[0], out[1, ::-1]])
        error = softmax(aligned[0] @ w["output"][0] + aligned[1] @ w["output"][1] + w["bias"])
        error[:, np.arange(len(windows)), labels] -= 1
        error *= (LETTERS[windows] * share[:, None]).T[..., None] / max(1, LETTERS[windows].sum())
        error = error.astype(np.float32)
        found = {k: np.zeros_like(v) for k, v in w.items()}
        found["bias"] = error.sum((0, 1))
        found["output"] = np.einsum("dtbu,tbl->dul", aligned, error, optimize=True)
        from_output = np.stack([error @ w["output"][0].T, (error @ w["output"][1].T)[::-1]])
        later = np.zeros_like(steps[0][0])
        flipped = w["states"].transpose(0, 1, 3, 2)
        sums = []
        for t in range(len(steps) - 1, -1, -1):
            h, z, r, c, n = steps[t]
            d = from_output[:, t] + later
            dn = d * (1 - z) * (1 - n * n)
            dz = d * (h - n) * z * (1 - z)
            dr = dn * c * r * (1 - r)
            dc = dn * r
            later = d * z + dz @ flipped[:, 0] + dr @ flipped[:, 1] + dc @ flipped[:, 2]
            back = h.transpose(0, 2, 1)
            found["states"] += np.stack([back @ dz, back @ dr, back @ dc], 1)
            sums.append((dz, dr, dn))
        sums = sums[::-1]
        for side in range(2):
            symbols = both[side].ravel()
            order = np.argsort(symbols, kind="stable")
            seen, first = np.unique(symbols[order], return_index=True)
            for gate in range(3):
                rows = np.stack([s[gate][side] for s in sums]).reshape(-1, UNITS)[order]
                found["inputs"][side, gate, seen] = np.add.reduceat(rows, first)
        return found

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = 120, batch: int = 384, rate: float = 0.04,
            seed: int = 0) -> Network:
        """Adam with a falling learning rate. Languages weigh the same, however many windows they have."""
        rng = np.random.default_rng(seed)
        counts = np.bincount(labels, minlength=len(self.languages))
        share = (len(labels) / len(self.languages) / np.maximum(1, counts)).astype(np.float32)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        spread = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            some = rng.integers(0, len(windows), min(batch, 4 * len(windows)))
            for k, g in self.gradients(windows[some], labels[some], share[labels[some]]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                spread[k] = 0.99 * spread[k] + 0.01 * g * g
                move = mean[k] / (1 - 0.9**step) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)
                self.weights[k] -= rate * (1 - step / (steps + 1)) * move
        return self

    def predict(self, data: np.ndarray, offsets: np.ndarray, at_once: int = 4096) -> np.ndarray:
        """Mean probabilities of each text over its letters (texts, languages); 0 without letters.

        A text takes as many windows as it fills; the rest of its last one is zero bytes.
        """
        sizes = np.diff(offsets)
        count = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(len(sizes)), count)
        begin = offsets[owner] + WINDOW * (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count))
        end = np.minimum(begin + WINDOW, offsets[owner + 1])
        total, letters = np.zeros((len(sizes), len(self.languages))), np.zeros(len(sizes))
        padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
        for k in range(0, len(owner), at_once):
            part = slice(k, k + at_once)
            at = begin[part, None] + np.arange(WINDOW)
            windows = np.where(at < end[part, None], padded[at], 0)
            letter = LETTERS[windows]
            found = self.position_probabilities(windows)
            found *= letter.T[..., None]
            np.add.at(total, owner[part], found.sum(0))
            np.add.at(letters, owner[part], letter.sum(1))
        return total / np.maximum(1, letters)[:, None]


def train(labelled: DataFrame, text: str = "text", label: str = "lang", per_language: int = 1500,
          seed: int = 0) -> Network | None:
    """A network fitted to a sample of about ``per_language`` texts of each label.

    Of each sampled text one stretch of two windows' length is read, from a place chosen by the
    text's hash. Copies of a text count once, so that many of them don't swell the sample. Rows without
    text or label are left out; None if nothing is left.
    """
    rows = labelled.where(F.col(label).isNotNull() & (F.length(text) > 0))
    counts = rows.groupBy(label).agg(F.approx_count_distinct(F.xxhash64(text)).alias("texts"))
    chance = F.xxhash64(F.col(text), F.lit(seed))
    start = (F.pmod(F.xxhash64(F.lit(seed), F.col(text)), F.greatest(F.lit(1), F.length(text) - 2 * WINDOW)) + 1)
    sample = (rows.join(F.broadcast(counts), label)  # as many rows as there are languages
              .where(F.pmod(chance, F.lit(1_000_000)) < F.lit(1e6 * per_language) / F.col("texts"))
              .select(label, F.substring(F.col(text), start.cast("int"), F.lit(2 * WINDOW)).alias("part"))
              .distinct().orderBy(label, "part").collect())
    if not sample:
        return None
    languages = sorted({r[0] for r in sample})
    windows, labels = [], []
    for language, part in sample:
        part = part.encode()
        for k in range(0, min(len(part), 2 * WINDOW), WINDOW):
            windows.append(part[k:k + WINDOW].ljust(WINDOW, b"\0"))
            labels.append(languages.index(language))
    return Network(languages, seed).fit(np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WINDOW), np.array(labels))


def identify(docs: DataFrame, network: Network | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the mean probability of that language.

    Texts that are null or have no letter are ``und`` with score 0, as is every text without a network.
    """
    def start():
        def compute(texts: pa.Array) -> list:
            data, offsets = text_buffers(texts)
            found = network.predict(data, offsets) if network else np.zeros((len(texts), 1))
            names = np.array(network.languages if network else [UNKNOWN], object)
            return [pa.array(names[found.argmax(1)], pa.string()), pa.array(np.minimum(1, found.max(1)), pa.float64())]
        return compute

    known = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) & (F.col("score") > 0)
    return (add_columns(docs, text, "lang_pred string, score double", start)  # the text stays for its letters
            .withColumn("lang_pred", F.when(known, F.col("lang_pred")).otherwise(UNKNOWN))
            .withColumn("score", F.when(known, F.col("score")).otherwise(0.0)))
