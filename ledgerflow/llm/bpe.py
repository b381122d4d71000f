"""Byte-level byte-pair encoding of many texts at once.

Texts are cut into pre-tokens by their characters' classes; the distinct pre-tokens of a block
lie end to end in one array of symbols, and every round merges, in each of them at the same
time, the pair of the lowest rank it still has. What survives are the token ids. The vocabulary
is read from a tokenizer file with byte-level pre-tokens, no normaliser and one merge list.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrow import add_columns
from ledgerflow.llm.words import mix, span_hashes

OTHER, LETTER, DIGIT, SPACE = range(4)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
NO_RANK = np.int32(2**31 - 1)


def character_classes() -> np.ndarray:
    """The class of every code point: letter, digit, white space or other."""
    classes = np.zeros(0x110000, np.uint8)
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, points):
            classes[ord(run[0][0]):ord(run[0][-1]) + 1] = kind
    return classes


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Token ids of texts. Remembers up to ``remember`` distinct pre-tokens between blocks."""

    def __init__(self, spec: str, remember: int = 500_000):
        spec = json.loads(spec)
        model, vocab = spec["model"], spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.find_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        self.bytes = np.zeros(256, np.int32)
        for character, byte in byte_characters().items():
            self.bytes[byte] = vocab[character]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        made = np.array([vocab[a + b] for a, b in merges], np.int32)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks, self.made = pairs[order], order.astype(np.int32), made
        self.byte_ranks = self.pair_ranks(np.repeat(self.bytes, 256), np.tile(self.bytes, 256)).reshape(256, 256)
        self.classes = character_classes()
        self.remember = remember
        self.forget()

    def forget(self) -> None:
        self.seen, self.seen_first, self.seen_size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.seen_ids = np.zeros(0, np.int32)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols; pairs that never merge get the highest number."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], NO_RANK)

    def merge(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols that survive all merges of the byte sequences, and how many each has."""
        done, done_at, at = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], np.arange(len(sizes))
        symbols, total = self.bytes[data], len(sizes)
        ranks = np.full(len(data), NO_RANK, np.int32)  # of each symbol with its right neighbour
        ranks[:-1] = self.byte_ranks[data[:-1], data[1:]]
        ranks[np.cumsum(sizes) - 1] = NO_RANK
        while len(sizes):
            lowest = np.minimum.reduceat(ranks, np.cumsum(sizes) - sizes)
            open_ = lowest < NO_RANK
            if not open_.all():  # put finished sequences aside
                stay = np.repeat(open_, sizes)
                done.append(symbols[~stay])
                done_at.append(np.repeat(at[~open_], sizes[~open_]))
                symbols, ranks, sizes, at, lowest = symbols[stay], ranks[stay], sizes[open_], at[open_], lowest[open_]
                if not len(sizes):
                    break
            here = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            # Of overlapping pairs, as in "aaa", the 1st, 3rd, ... merge.
            touching = np.diff(here, prepend=-2) == 1
            if touching.any():
                count = np.arange(len(here))
                here = here[(count - np.maximum.accumulate(np.where(touching, 0, count))) % 2 == 0]
            symbols[here] = self.made[ranks[here]]
            keep = np.ones(len(symbols), bool)
            keep[here + 1] = False
            first = np.cumsum(sizes) - sizes
            sizes = np.add.reduceat(keep, first, dtype=np.int64)
            here -= np.arange(len(here))  # each merge before removed one symbol
            symbols, ranks = symbols[keep], ranks[keep]
            last = np.zeros(len(symbols) + 1, bool)
            last[np.cumsum(sizes) - 1] = last[-1] = True
            changed = np.concatenate([here[~last[here]], here[~last[here - 1]] - 1])
            ranks[here[last[here]]] = NO_RANK
            ranks[changed] = self.pair_ranks(symbols[changed], symbols[changed + 1])
        owner = np.concatenate(done_at)
        return np.concatenate(done)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=total)

    def pretoken_starts(self, points: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Where pre-tokens start. ``texts``: where each text starts; none is empty."""
        kind = self.classes[points]
        before = np.empty(len(points) + 1, np.uint8)
        before[0], before[1:] = 255, kind
        before[texts] = 255  # no class: a text starts here
        after = before[1:].copy()  # 255 where the next character belongs to another text
        before, after[:-1], after[-1] = before[:-1], np.where(before[1:-1] == 255, 255, kind[1:]), 255
        blank = np.zeros(len(points), bool)  # a plain space just before, in the same text
        blank[1:] = points[:-1] == 32
        blank &= before != 255
        space = kind == SPACE
        starts = np.where(space, (before != SPACE) | ((after != SPACE) & (after != 255)), (kind != before) & ~blank)
        for at in np.flatnonzero((points == 39) & starts & (after == LETTER)):
            for ending in CONTRACTIONS:
                end = at + len(ending)
                if (end <= len(points) and not (before[at + 1:end] == 255).any()
                        and all(points[at + k] == ord(c) for k, c in enumerate(ending))):
                    starts[at + 1] = False
                    if end < len(points):
                        starts[end] = True
                    break
        return np.flatnonzero(starts)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and how many each text has."""
        parts, owner, special = [], [], []
        for i, text in enumerate(texts):
            at = 0
            for found in self.find_special.finditer(text or ""):
                special.append((len(parts), i, self.special[found[0]]))
                if found.start() > at:
                    parts.append(text[at:found.start()])
                    owner.append(i)
                    special[-1] = (len(parts), i, self.special[found[0]])
                at = found.end()
            if text and at < len(text):
                parts.append(text[at:])
                owner.append(i)
        ids, sizes = self._encode(parts)
        if special:
            ends = np.concatenate([[0], np.cumsum(sizes)])
            ids = np.insert(ids, [ends[k] for k, _, _ in special], [s for _, _, s in special])
        counts = np.bincount(np.array(owner, np.int64), weights=sizes, minlength=len(texts)).astype(np.int64)
        for _, i, _ in special:
            counts[i] += 1
        return ids, counts

    def _encode(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not parts:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        joined = "".join(parts)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        texts = np.cumsum(lengths) - lengths
        starts = self.pretoken_starts(points, texts)
        ends = np.append(starts[1:], len(points))
        hashes = span_hashes(mix(points.astype(np.uint64) + np.uint64(1)), starts, ends)
        distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.seen, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.seen)
        new[inside] = self.seen[at[inside]] != distinct[inside]
        if new.any():
            if len(self.seen) + new.sum() > self.remember:
                self.forget()
                new[:] = True
            self.learn(joined, distinct[new], starts[example[new]], ends[example[new]])
            at = np.searchsorted(self.seen, distinct)
        at = at[which]
        sizes, first = self.seen_size[at], self.seen_first[at]
        ends_ = np.cumsum(sizes)
        ids = self.seen_ids[np.arange(ends_[-1]) + np.repeat(first - (ends_ - sizes), sizes)]
        return ids, np.add.reduceat(sizes, np.searchsorted(starts, texts))

    def learn(self, text: str, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        pieces = [text[a:b].encode() for a, b in zip(starts.tolist(), ends.tolist())]
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids, counts = self.merge(np.frombuffer(b"".join(pieces), np.uint8), sizes)
        at = np.searchsorted(self.seen, hashes)
        self.seen = np.insert(self.seen, at, hashes)
        self.seen_first = np.insert(self.seen_first, at, len(self.seen_ids) + np.cumsum(counts) - counts)
        self.seen_size = np.insert(self.seen_size, at, counts)
        self.seen_ids = np.concatenate([self.seen_ids, ids])


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", limit: int = 512,
                 keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer`` is the content of a tokenizer file. Special strings inside a text count as
    their one token. Null and empty texts have no bytes and no tokens.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def start():
        encoder = Encoder(spec.value)
        return lambda texts: [pa.array(encoder.encode(texts.to_pylist())[1], pa.int64())]

    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
    return add_columns(sized, text, "n_tokens long", start, keep_text).withColumn("over_limit", F.col("n_tokens") > limit)
