"""An interpolated Kneser-Ney model of runs of three words, with modified discounts for each order.

Runs are counted in Spark over the whole training corpus and stored as sorted hash arrays, which
workers memory-map to score documents. Shorter runs count by how many different words they follow.
Every word has its own probability; what is taken off all of them is shared out evenly, also to one
unseen word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrow import add_columns, row_blocks, small_batches
from ledgerflow.llm.hash_tables import BLOCKS, HashTable, shard_bits, shard_blocks, shuffles_removed, write_shards, write_table
from ledgerflow.llm.words import NOT_SPACE, mix, split_words
from ledgerflow.session import ship_package

#: The hash of the token that ends a text; the next text's first word follows it.
END = np.uint64(0x5851F42D4C957F2D)
#: The leading bits that a run's key has from its first two words, so that runs with the same ones lie together.
_LEADING = np.uint64(0xFFFFFFFF << 32)
_SPREAD = 0x9E3779B97F4A7C15
_GATHER = pow(_SPREAD, -1, 2**64)


def spread(numbers: np.ndarray) -> np.ndarray:
    """Evenly spread keys for small numbers."""
    return numbers.astype(np.uint64) * np.uint64(_SPREAD)


def run_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of words after the two words of ``context``."""
    return context & _LEADING | mix(context + spread(word + 1)) >> np.uint64(32)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with ``END`` after each text, and how many tokens each text has."""
    words = split_words(texts, NOT_SPACE)
    return np.insert(words.hashes, words.first[1:], END), np.diff(words.first) + 1


def discounts(counts_of_counts: list[int]) -> tuple[float, float, float]:
    """What is taken off counts of 1, 2 and 3 or more, from the number of entries counted 1 to 4 times."""
    n1, n2, n3, n4 = (max(1, n) for n in counts_of_counts)
    y = n1 / (n1 + 2 * n2)
    return tuple(min(k, max(0.1, k - (k + 1) * y * b / a)) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))


def off(counts: np.ndarray, d: tuple[float, float, float]) -> np.ndarray:
    """What is taken off each count."""
    return np.array([0.0, *d])[np.minimum(counts, 3).astype(int)]


class Model(NamedTuple):
    """Two words in a row are a pair. Most are followed by one and the same word, and follow one word only; what goes
    without saying then isn't stored."""

    words: HashTable  # count; a word's number is its place here plus 1, and 0 if it is unseen
    total: int  # training tokens
    end: int  # the number of ``END``
    single: HashTable = None  # count, word: of the pairs that one word alone follows
    contexts: HashTable = None  # total, ones, twos, more: of the other pairs' runs, their counts and how many have which
    runs: HashTable = None  # count: of the runs that start with those other pairs
    kinds: HashTable = None  # kinds: of the pairs that end a text or end several runs, the number of runs they end
    n_pairs: int = 0
    before: HashTable = None  # total, mass: of the pairs that start with a word, their kinds and what is discounted
    after: HashTable = None  # kinds: of the pairs that end with a word, their number
    run_discounts: tuple[float, float, float] = None
    pair_discounts: tuple[float, float, float] = None
    word_discounts: tuple[float, float, float] = None
    word_mass: float = 0.0  # what is discounted from all words

    def pair_keys(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Evenly spread keys of two numbers, with no more leading bits in use than both need."""
        width = self.words.rows.bit_length()
        return (first.astype(np.uint64) << np.uint64(width) | second.astype(np.uint64)) * np.uint64(_SPREAD) << np.uint64(64 - 2 * width)

    def pair_numbers(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The two numbers of each pair's key."""
        width, ones = self.words.rows.bit_length(), (1 << self.words.rows.bit_length()) - 1
        both = (keys >> np.uint64(64 - 2 * width)) * np.uint64(_GATHER)
        return (both >> np.uint64(width) & np.uint64(ones)).astype(np.int64), (both & np.uint64(ones)).astype(np.int64)

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Of each token its number and count, and which pair it ends and which it follows, as places among the keys given last.

        Nothing before a text's start counts: there, both words before are ``END``.
        """
        place, count = self.words.find(hashes)
        word = np.append(self.end, place + 1)
        pairs = self.pair_keys(np.append(self.end, word[:-1]), word)
        distinct, which = np.unique(pairs, return_inverse=True)
        starts = np.append(True, hashes[:-1] == END)[:len(hashes)]
        return word[1:], count, which[1:], np.where(starts, which[0], which[:-1]), distinct

    def log_probabilities(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probabilities of tokens, each after the two before it, and their counts in training."""
        word, count, own, context, pairs = self.places(hashes)
        kinds = self.after.find(spread(word))[1]
        p = ((kinds - off(kinds, self.word_discounts) + self.word_mass / (self.words.rows + 1)) / self.n_pairs
             if self.n_pairs else np.ones(len(word)))

        single, times, follower = self.single.find(pairs)
        several, total, *kinds = self.contexts.find(pairs)
        seen = np.maximum(self.kinds.find(pairs)[1][own], ((single >= 0) | (several >= 0))[own] & (word != self.end))
        _, most, mass = self.before.find(spread(self.pair_numbers(pairs)[0]))
        p = np.where(most[own] > 0, (seen - off(seen, self.pair_discounts) + mass[own] * p) / np.maximum(most[own], 1), p)

        seen = np.where(follower[context] == word, times[context], 0)
        among = np.flatnonzero(several[context] >= 0)
        seen[among] = self.runs.find(run_keys(pairs[context[among]], word[among]))[1]
        mass = off(times, self.run_discounts) + sum(n * d for n, d in zip(kinds, self.run_discounts))
        total = (total + times)[context]
        p = np.where(total > 0, (seen - off(seen, self.run_discounts) + mass[context] * p) / np.maximum(total, 1), p)
        return np.log10(p), count


def in_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the keys in ascending order, and where in it each distinct key comes first."""
    order = np.argsort(keys, kind="stable")
    return order, np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))


def sum_by_key(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Distinct keys, the sums of their counts, and further columns that depend on the key alone."""
    keys, counts, *others = (np.concatenate(x) for x in zip(*parts))
    order, first = in_order(keys)
    return keys[order][first], np.add.reduceat(counts[order], first), *(x[order[first]] for x in others)


def count_rows(keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for k in range(0, len(keys), 1 << 17):
        yield pa.RecordBatch.from_arrays([pa.array(x[k:k + (1 << 17)].view(np.int64)) for x in (keys, counts)], names=["key", "count"])


def count_in_tasks(docs: DataFrame, text: str, keys, passed: Callable[..., Iterator[pa.RecordBatch]] = count_rows,
                   schema: str = "key long, count long", most: int = 3 << 20) -> DataFrame:
    """Keys with their counts; ``keys`` makes them from a block of texts, with further columns that go with a key.

    A key comes once from each task, or again whenever the task holds ``most`` keys. ``passed`` makes rows of them.
    """
    ship_package(docs.sparkSession)
    small_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for block in row_blocks(batch, text):
                found, *more = keys(block.column(text))
                if len(found):
                    parts.append(sum_by_key([(found, np.ones(len(found), np.int64), *more)]))
                    size += len(parts[-1][0])
                if size > most:
                    yield from passed(*sum_by_key(parts))
                    parts, size = [], 0
        if size:
            yield from passed(*sum_by_key(parts))

    return docs.select(text).mapInArrow(count, schema)


def count_runs(docs: DataFrame, text: str, numbers: Model, bits: int) -> tuple[Model, list[int]]:
    """The model with its runs and pairs, and how many pairs end 1 to 4 runs."""
    def keys(texts: pa.Array) -> tuple[np.ndarray, ...]:
        word, _, _, context, pairs = numbers.places(tokens(texts)[0])
        return run_keys(pairs[context], word), pairs[context], word

    def store_runs(save: Callable, context: np.ndarray, n: np.ndarray, word: np.ndarray) -> Iterator[pa.RecordBatch]:
        key, n, context, word = sum_by_key([(run_keys(context, word), n, context, word.astype(np.int64))])
        order, first = in_order(context)
        size = np.diff(first, append=len(order))
        alone, several = order[first[size == 1]], first[size > 1]
        save("single", context[alone], count=n[alone], word=word[alone])
        of = lambda x: np.add.reduceat(x[order].astype(np.int64), first)[size > 1]
        save("contexts", context[order[several]], total=of(n), ones=of(n == 1), twos=of(n == 2), more=of(n > 2))
        rest = np.ones(len(key), bool)
        rest[alone] = False
        save("runs", key[rest], count=n[rest])
        # Nothing stands before a text's start, so pairs there have their count.
        previous = numbers.pair_numbers(context)[1]
        yield shard_blocks(bits, *sum_by_key([(numbers.pair_keys(previous, word), np.where(previous == numbers.end, n, 1))]))

    def store_kinds(save: Callable, pair: np.ndarray, kinds: np.ndarray, _) -> Iterator[pa.RecordBatch]:
        pair, kinds = sum_by_key([(pair, kinds)])
        told = (kinds > 1) | (numbers.pair_numbers(pair)[1] == numbers.end)
        save("kinds", pair[told], kinds=kinds[told])
        yield pa.RecordBatch.from_arrays([pa.array([len(pair)]), *(pa.array([int((kinds == k).sum())]) for k in range(1, 5))],
                                         names=["n", "n1", "n2", "n3", "n4"])

    runs = count_in_tasks(docs, text, keys, lambda _, n, context, word: iter([shard_blocks(bits, context, n, word)]), BLOCKS, 1 << 20)
    tables = {"single": ["count", "word"], "contexts": ["total", "ones", "twos", "more"], "runs": ["count"]}
    pairs, runs_opened = write_shards(runs, bits, tables, store_runs, BLOCKS)
    done, kinds_opened = write_shards(pairs, bits, {"kinds": ["kinds"]}, store_kinds, "n long, n1 long, n2 long, n3 long, n4 long")
    n_pairs, *found = (n or 0 for n in done.agg(*map(F.sum, done.columns)).first())
    return numbers._replace(**dict(zip(tables, runs_opened())), kinds=kinds_opened()[0], n_pairs=n_pairs), found


def train(docs: DataFrame, text: str = "text") -> Model:
    """Count all texts. Two passes: the words first, then the runs of their numbers."""
    with shuffles_removed(docs.sparkSession):
        return _train(docs, text)


def _train(docs: DataFrame, text: str) -> Model:
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    words = write_table(count_in_tasks(docs, text, lambda texts: tokens(texts)[:1]), "words", size // 20)

    def over(table: HashTable, schema: str, summary) -> DataFrame:
        """Rows made from each shard of a table."""
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in batch.column(0).to_pylist():
                    for first in range(0, int(table.sizes[k]), 1 << 20):
                        part = slice(first, first + (1 << 20))
                        yield summary(table.shard(k, "key")[part], *(table.shard(k, c)[part].astype(np.int64) for c in table.columns))
        return spark.range(0, 1 << table.bits, 1, 1 << table.bits).mapInArrow(read, schema)

    def batch(**columns: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(v) for v in columns.values()], names=list(columns))

    total = int(over(words, "total long", lambda key, n: batch(total=[int(n.sum())])).agg(F.sum("total")).first()[0] or 0)
    numbers = Model(words, total, int(words.find(np.array([END]))[0][0]) + 1)
    model, found = count_runs(docs, text, numbers, shard_bits(size // 5))
    d = discounts(found)

    def discounts_of(*tables: HashTable) -> tuple[float, float, float]:
        names = [f"n{k}" for k in range(1, 5)]
        counted = [over(table, ", ".join(f"{name} long" for name in names), lambda key, n, *_: batch(
            **{name: [int((n == k).sum())] for k, name in enumerate(names, 1)})).agg(*map(F.sum, names)).first() for table in tables]
        return discounts([sum(n or 0 for n in column) for column in zip(*counted)])

    def of_words(place: int, values: Callable[..., tuple[np.ndarray, ...]], **columns: str) -> DataFrame:
        """Sums over all pairs, by their first or last word. ``values`` gets how many runs each pair ends and is 0 for none."""
        def summary(key: np.ndarray, *found: np.ndarray, told: bool) -> pa.RecordBatch:
            pair = numbers.pair_numbers(key)
            known = pair[1] != numbers.end  # pairs that don't end a text are followed by a word, so they are counted once there
            new = values(found[0]) if told else values(known.astype(np.int64))
            if told:
                new = [x - once * known for x, once in zip(new, values(np.ones(len(key), np.int64)))]
            words = spread(pair[place])
            order, first = in_order(words)
            return batch(key=words[order][first].view(np.int64), **{name: np.add.reduceat(x[order], first) for name, x in zip(columns, new)})
        schema = ", ".join(["key long", *(f"{name} {kind}" for name, kind in columns.items())])
        return reduce(DataFrame.union, (over(table, schema, partial(summary, told=table is model.kinds))
                                        for table in (model.single, model.contexts, model.kinds)))

    # A word has rows from every shard of the pairs, so there are far more rows than words.
    before = write_table(of_words(0, lambda n: (n, off(n, d)), total="long", mass="double"), "before", model.n_pairs)
    after = write_table(of_words(1, lambda n: (np.minimum(n, 1),), kinds="long"), "after", model.n_pairs)
    word_discounts = discounts_of(after)
    mass = over(after, "mass double", lambda key, n: batch(mass=[float(off(n, word_discounts).sum())])).agg(F.sum("mass")).first()[0]
    return model._replace(before=before, after=after, run_discounts=discounts_of(model.single, model.runs), pair_discounts=d,
                          word_discounts=word_discounts, word_mass=mass or 0.0)


def score(docs: DataFrame, model: Model, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_tokens`` (the end of the text counts), ``n_known`` (seen in training), ``base_score``
    (log10 probability by word counts with one added) and ``score`` (by the model).

    Null texts are empty: only their end is scored. Perplexity is 10 to the power -score / n_tokens.
    """
    def start():
        base = np.log10(model.total + model.words.rows + 1)

        def compute(texts: pa.Array) -> list:
            hashes, sizes = tokens(texts)
            logs, count = model.log_probabilities(hashes)
            first = np.cumsum(sizes) - sizes
            return [pa.array(sizes, pa.int64()), pa.array(np.add.reduceat(count > 0, first, dtype=np.int64)),
                    pa.array(np.add.reduceat(np.log10(count + 1) - base, first)), pa.array(np.add.reduceat(logs, first))]
        return compute

    return add_columns(docs, text, "n_tokens long, n_known long, base_score double, score double", start, keep_text)
