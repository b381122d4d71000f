"""Passages of benchmark items in documents, found with a generalised suffix automaton.

The automaton holds the word sequences of all items. Documents stream through it, and at each
word it knows the longest run ending there that some item contains. Runs of ``window`` words,
and whole items shorter than that, count as leaks.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrow import add_columns, text_buffers
from ledgerflow.llm.words import ALPHANUMERIC, split_words

WINDOW = 10
#: Text of items that one automaton holds. More items take further automata, all of which every worker holds.
ITEM_BYTES = 8 << 20


class SuffixAutomaton:
    """States of all runs of words in the items, with the items that each window occurs in."""

    def __init__(self, items: Iterable[tuple[str, list[int]]], window: int = WINDOW):
        self.window = window
        self.next, self.link, self.length = [{}], [-1], [0]
        self.shortest = window
        prefixes, whole = [], []
        for name, words in items:
            if not words:
                continue
            state, states = 0, []
            for word in words:
                state = self.extend(state, word)
                states.append(state)
            prefixes.append((name, states))
            if len(words) < window:
                whole.append((name, len(words), words))
                self.shortest = min(self.shortest, len(words))
        self.whole: dict[int, list[tuple[str, int]]] = {}
        for name, size, words in whole:
            state = 0
            for word in words:
                state = self.next[state][word]
            self.whole.setdefault(state, []).append((name, size))
        # Links lead from a run to its ever shorter endings. Of each state: the one on its way that holds the last
        # ``window`` words (0: none), and the nearest one that holds those or a whole item.
        self.last_window, self.nearest = [0] * len(self.next), [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            link = self.link[state]
            ends_window = self.length[link] < window <= self.length[state]
            self.last_window[state] = state if ends_window else self.last_window[link]
            self.nearest[state] = state if ends_window or state in self.whole else self.nearest[link]
        self.items: dict[int, set[str]] = {}
        for name, states in prefixes:
            for state in {self.last_window[s] for s in states} - {0}:
                self.items.setdefault(state, set()).add(name)

    def extend(self, last: int, word: int) -> int:
        """Add ``word`` after the run that ends in state ``last``."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self.split(last, word, known)
        new = self.state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            old = self.next[last][word]
            self.link[new] = old if self.length[old] == self.length[last] + 1 else self.split(last, word, old)
        return new

    def state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def split(self, last: int, word: int, old: int) -> int:
        """Give the shorter runs of state ``old`` a state of their own."""
        copy = self.state(dict(self.next[old]), self.link[old], self.length[last] + 1)
        self.link[old] = copy
        while last >= 0 and self.next[last].get(word) == old:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def stream(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """The leaked stretches (first word, end) of a text, merged, and the items they come from."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        state = size = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            state = self.next[state].get(word, 0)
            size = size + 1 if state else 0
            found = size if size >= self.window else 0
            at = self.nearest[state]
            while at:  # at most ``window`` times
                if size >= self.window and at == self.last_window[at]:
                    items |= self.items[at]
                for name, whole in self.whole.get(at, ()):
                    if whole <= size:
                        items.add(name)
                        found = max(found, whole)
                at = self.nearest[self.link[at]]
            if found:
                first = end - found
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, end))
        return spans, items


class Finder:
    """Leaks in blocks of texts. Only stretches whose neighbouring words all occur side by side in
    some item are streamed; elsewhere the automaton could not hold a match that counts."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        words = split_words(pa.array([t for _, t in items], pa.string()), ALPHANUMERIC)
        self.known = np.unique(words.hashes)
        ids = np.searchsorted(self.known, words.hashes)
        self.automaton = SuffixAutomaton(
            [(name, ids[a:b].tolist()) for (name, _), a, b in zip(items, words.first, words.first[1:])], window)
        inside = np.ones(max(0, len(ids) - 1), bool)
        inside[(words.first[1:-1] - 1)[(words.first[1:-1] > 0) & (words.first[1:-1] < len(ids))]] = False
        self.pairs = np.unique(self.pair(ids[:-1], ids[1:])[inside])

    @staticmethod
    def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    @staticmethod
    def position(values: np.ndarray, among: np.ndarray) -> np.ndarray:
        """Where each value stands in a sorted array, or -1."""
        if not len(among):
            return np.full(len(values), -1)
        at = np.minimum(np.searchsorted(among, values), len(among) - 1)
        return np.where(among[at] == values, at, -1)

    def find(self, texts: pa.Array) -> list[tuple[int, list[tuple[int, int, int, int]], set[str]]]:
        """Of each text: its number of words, the leaked spans (first word, end, first byte, end) and the items."""
        words = split_words(texts, ALPHANUMERIC)
        offsets = text_buffers(texts)[1]
        ids = self.position(words.hashes, self.known)
        joined = np.zeros(len(ids) + 1, bool)  # with the word before
        joined[1:-1] = (ids[:-1] >= 0) & (ids[1:] >= 0)
        joined[words.first] = False
        some = np.flatnonzero(joined[:-1])
        joined[some] = self.position(self.pair(ids[some - 1], ids[some]), self.pairs) >= 0
        starts = np.flatnonzero((ids >= 0) & ~joined[:-1])
        ends = np.flatnonzero((ids >= 0) & ~joined[1:]) + 1
        long = ends - starts >= self.automaton.shortest
        found = [(int(n), [], set()) for n in np.diff(words.first)]
        owner = np.searchsorted(words.first, starts[long], side="right") - 1
        for row, a, b in zip(owner.tolist(), starts[long].tolist(), ends[long].tolist()):
            spans, items = self.automaton.stream(ids[a:b].tolist())
            for x, y in spans:
                found[row][1].append((a + x - int(words.first[row]), a + y - int(words.first[row]),
                                      int(words.starts[a + x] - offsets[row]), int(words.ends[a + y - 1] - offsets[row])))
            found[row][2].update(items)
        return found


def finders(items: DataFrame, item_id: str, text: str, window: int) -> list[Finder]:
    """Automata that together hold all items, each of bounded size."""
    items = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // ITEM_BYTES) or 1
    return [Finder([tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == k).orderBy("id", "text").collect()], window)
            for k in range(parts)]


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
               window: int = WINDOW, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside leaks), ``items`` (sorted ids) and ``clean_text``.

    ``clean_text`` is the text with every leak cut out, again and again until none is left; null
    unless something was cut. Null texts have no words; null item ids count as the empty string.
    """
    found = docs
    automata = [docs.sparkSession.sparkContext.broadcast(f) for f in finders(items, item_id, item_text, window)]

    def start():
        def cut(text: str, spans: list) -> str:
            data = text.encode()
            kept = [data[a:b] for a, b in zip([0, *(s[3] for s in spans)], [*(s[2] for s in spans), len(data)])]
            return b"\n".join(x.strip() for x in kept).decode().strip()

        def clean(text: str) -> str:
            while spans := merged([f.value.find(pa.array([text]))[0] for f in automata])[1]:
                text = cut(text, spans)
            return text

        def merged(results: list) -> tuple:
            spans: list[tuple] = []
            for span in sorted(s for r in results for s in r[1]):
                if spans and span[0] <= spans[-1][1]:
                    last = spans.pop()
                    span = (last[0], max(last[1], span[1]), last[2], max(last[3], span[3]))
                spans.append(span)
            return results[0][0], spans, sorted(set().union(*(r[2] for r in results)))

        def compute(texts: pa.Array) -> list:
            rows = [merged(list(r)) for r in zip(*(f.value.find(texts) for f in automata))]
            cleaned = [clean(texts[k].as_py()) if r[1] else None for k, r in enumerate(rows)]
            return [pa.array([r[0] for r in rows], pa.int64()), pa.array([sum(s[1] - s[0] for s in r[1]) for r in rows], pa.int64()),
                    pa.array([r[2] for r in rows], pa.list_(pa.string())), pa.array(cleaned, pa.string())]
        return compute

    return add_columns(found, text, "n_words long, n_hit long, items array<string>, clean_text string", start, keep_text)


def remove_leaks(docs: DataFrame, items: DataFrame, text: str = "text", window: int = WINDOW, max_share: float = 0.5) -> DataFrame:
    """``docs`` with leaks cut out of their texts; documents of which more than ``max_share`` of the words leaked go."""
    found = find_leaks(docs, items, text, window=window)
    return (found.where(F.col("n_hit") <= max_share * F.col("n_words"))
            .withColumn(text, F.coalesce("clean_text", text)).select(*[f"`{c}`" for c in docs.columns]))
