"""Near-duplicate documents: MinHash bands, Bayesian pruning, exact verification.

Documents whose sets of word shingles are equal form one class. Classes that share a band of
MinHash values are candidates. Signatures of candidates are compared batch by batch, and a pair is
dropped as soon as the posterior probability that it is similar enough falls under the chosen miss
probability; the survivors are verified on their full sets.

Candidates first meet the leader of their bands and some of its other followers, which links large
groups of near copies without comparing all with all. Only bands that still hold members of
different components, not compared yet, are then compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, partial
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrow import add_columns, groups
from ledgerflow.llm.components import connected_components, stored
from ledgerflow.llm.words import NOT_SPACE, mix, split_words, window_hashes

SHINGLE = 5
SIMILARITY = 0.75
#: 40 bands of 6 values: a pair of similarity 0.75 shares none once in 2,500 times, one of 0.8 once in 200,000.
BANDS, ROWS = 40, 6
#: Values that pairs are compared on, in batches of so many.
COMPARED, BATCH = 128, 32
MISS = 1e-4
#: Candidates are compared in blocks of so many shingles; a member counts for MEMBER more than it has.
BLOCK, MEMBER = 1 << 18, 256


def shingle_sets(texts: pa.Array, n: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted 48-bit hashes, end to end, and how many each text has.

    A text of fewer than ``n`` words has all of them as its one shingle; a text without words has none.
    """
    words = split_words(texts, NOT_SPACE)
    counts = np.diff(words.first)
    owner = np.repeat(np.arange(len(counts)), np.maximum(0, counts - n + 1))
    size = np.maximum(0, counts - n + 1)
    at = words.first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
    owners, hashes = [owner], [window_hashes(words.hashes, n)[at] if len(at) else np.zeros(0, np.uint64)]
    for k in range(1, n):
        short = np.flatnonzero(counts == k)
        if len(short):
            owners.append(short)
            hashes.append(window_hashes(words.hashes, k)[words.first[short]])
    keys = np.sort(np.concatenate(owners).astype(np.uint64) << np.uint64(48) | np.concatenate(hashes) >> np.uint64(16))
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    return keys & np.uint64(2**48 - 1), np.bincount((keys >> np.uint64(48)).astype(np.int64), minlength=len(counts))


def signatures(values: np.ndarray, sizes: np.ndarray, n: int, seed: int) -> np.ndarray:
    """``n`` MinHash values of each set that has members: (sets with members, n)."""
    rng = np.random.default_rng(seed)
    factors, masks = rng.integers(0, 2**32, (2, n), dtype=np.uint32)
    first = (np.cumsum(sizes) - sizes)[sizes > 0]
    low = mix(values).astype(np.uint32)
    out, work = np.empty((len(first), n), np.uint32), np.empty_like(low)
    for k in range(n if len(first) else 0):
        np.bitwise_xor(low, masks[k], out=work)
        np.multiply(work, factors[k] | np.uint32(1), out=work)
        np.bitwise_xor(work, work >> np.uint32(15), out=work)
        np.multiply(work, np.uint32(0x2C1B3C6D), out=work)
        out[:, k] = np.minimum.reduceat(work, first)
    return out


def sketch(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` without texts, with ``n_shingles``, ``shingle_set`` (equal for equal sets) and ``bands``."""
    def start():
        def compute(texts: pa.Array) -> list:
            values, sizes = shingle_sets(texts)
            found = signatures(values, sizes, BANDS * ROWS, seed=1).astype(np.uint64).reshape(-1, BANDS, ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), found.shape[:2])
            for k in range(ROWS):
                keys = mix(keys * np.uint64(31) + found[:, :, k] + np.uint64(k))
            first, some = np.cumsum(sizes) - sizes, sizes > 0
            sets, offsets = np.zeros(len(sizes), np.uint64), np.zeros(len(sizes) + 1, np.int32)
            if some.any():
                sets[some] = mix(np.add.reduceat(mix(values), first[some]) + sizes[some].astype(np.uint64))
            np.cumsum(some * BANDS, out=offsets[1:])
            bands = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel().view(np.int64)))
            return [pa.array(sizes, pa.int64()), pa.array(sets.view(np.int64)), bands]
        return compute

    return add_columns(docs, text, "n_shingles long, shingle_set long, bands array<long>", start, keep_text=False)


@cache
def fewest_matches(similarity: float, miss: float) -> list[int]:
    """After each batch, the fewest equal values that leave a pair a chance over ``miss`` to be similar.

    With a uniform prior, the posterior probability of at least ``similarity`` after m of n equal
    values is that of at most m successes in n + 1 trials of that probability.
    """
    fewest = []
    for n in range(BATCH, COMPARED + 1, BATCH):
        total = 0.0
        for m in range(n + 1):
            total += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
            if total > miss:
                break
        fewest.append(m)
    return fewest


def link(sets: list[np.ndarray], values: np.ndarray, known: np.ndarray, similarity: float = SIMILARITY, miss: float = MISS) -> np.ndarray:
    """The component of each set among those given, as the index of one of its members.

    Sets with the same number in ``known`` are connected already. Members are visited breadth first, small
    components before large ones, and compared only with those that no component has yet, so a group of
    many alike costs about as many comparisons as it has members.
    """
    component = np.arange(len(sets))
    known, count = np.unique(known, return_inverse=True, return_counts=True)[1:]
    free = np.lexsort((known, count[known]))
    fewest = fewest_matches(similarity, miss)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    while len(free):
        root = free[0]
        joined = known[free] == known[root]
        queue: list[int] = []
        while True:
            component[free[joined]] = root
            queue.extend(free[joined])
            free = free[~joined]
            if not queue or not len(free):
                break
            x = queue.pop()
            near = free[(sizes[free] >= similarity * sizes[x]) & (sizes[x] >= similarity * sizes[free])]
            equal = np.zeros(len(near), np.int64)
            for batch, least in enumerate(fewest):
                part = slice(batch * BATCH, (batch + 1) * BATCH)
                equal += (values[near, part] == values[x, part]).sum(1)
                near, equal = near[equal >= least], equal[equal >= least]
            if len(near):
                others = np.concatenate([sets[k] for k in near])
                shared = sets[x][np.minimum(np.searchsorted(sets[x], others), sizes[x] - 1)] == others
                common = np.add.reduceat(shared, np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
                near = near[common >= similarity * (sizes[x] + sizes[near] - common)]
            joined = np.isin(known[free], known[near])
    return component


def link_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows (part, node, known, shingles, signature) sorted by part: each node and one of its component."""
    for table in groups(batches, "part"):
        nodes, at = np.unique(table["node"].to_numpy(), return_index=True)
        table = table.take(pa.array(at))
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        values = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(len(nodes), -1)
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[link(sets, values, table["known"].to_numpy())])], names=["a", "b"])


def blocks(size: Column) -> Column:
    return F.ceil(F.sum(size) / BLOCK)


def numbers(count: Column) -> Column:
    """0 up to ``count``, without it."""
    return F.filter(F.sequence(F.lit(0).cast("long"), count), lambda k: k < count)


def place_with_leaders(in_band: DataFrame) -> DataFrame:
    """Each node's ``leader``, the smallest node of its bands, the number of ``blocks`` of the leader's followers,
    and the ``part`` that it is in. The leader itself is in all of them."""
    leaders = in_band.groupBy("node").agg(F.min("first").alias("leader"), F.first("size").alias("size"))
    counts = leaders.groupBy("leader").agg(blocks(F.col("size")).alias("blocks"))
    return (leaders.join(counts, "leader")
            .withColumn("part", F.xxhash64("leader", F.pmod("node", "blocks"))))


def open_parts(in_band: DataFrame, placed: DataFrame, linked: DataFrame) -> DataFrame:
    """Parts (node, known, parts) for the bands whose members are not all connected or compared yet.

    The largest component of a band needs no comparison within itself: each of its blocks meets those of the
    other members, which also meet one another.
    """
    rows = (in_band.join(placed.select("node", "leader", "part"), "node").join(linked, "node", "left")
            .withColumn("known", F.coalesce("component", "node")).drop("component"))
    follows = F.col("node") != F.col("first")
    own = F.when(follows, F.col("part"))
    bands = rows.groupBy("band").agg(
        (F.min("known") < F.max("known")).alias("apart"), (F.min("part") == F.max("part")).alias("together"),
        ((F.min(own) == F.max(own)) & (F.min(F.when(follows, F.col("leader"))) == F.min("first"))
         & (F.max(F.when(follows, F.col("leader"))) == F.min("first"))).alias("led"),
        F.xxhash64(F.bit_xor(F.xxhash64("node")), F.count("*")).alias("members"))  # bands with the same members are one
    rows = rows.join(bands.where("apart and not together and not led").select("band", "members"), "band") \
        .select("members", "node", "known", "size").distinct()
    sizes = rows.groupBy("members", "known").agg(F.sum("size").alias("size"))
    largest = sizes.groupBy("members").agg(F.max_by("known", F.struct("size", "known")).alias("main"), F.max("size").alias("most"), F.sum("size").alias("all"))
    largest = largest.select("members", "main", F.ceil(F.col("most") / BLOCK).alias("mains"), F.ceil((F.col("all") - F.col("most")) / BLOCK).alias("others"))
    in_main = F.col("known") == F.col("main")
    block = F.pmod("node", F.when(in_main, F.col("mains")).otherwise(F.col("others")))
    with_others = F.transform(numbers(F.col("others")), lambda k: F.xxhash64("members", "block", k))
    with_mains = F.transform(numbers(F.col("mains")), lambda k: F.xxhash64("members", k, "block"))
    among_others = F.transform(F.filter(numbers(F.col("others")), lambda k: k != F.col("block")),
                               lambda k: F.xxhash64("members", F.lit(-1), F.least("block", k), F.greatest("block", k)))
    return (rows.join(largest, "members").withColumn("block", block)
            .select("node", "known", F.explode(F.when(in_main, with_others).otherwise(F.concat(with_mains, among_others))).alias("part"))
            .groupBy("node", "known").agg(F.collect_set("part").alias("parts")))


def compare(docs: DataFrame, classes: DataFrame, members: DataFrame) -> DataFrame:
    """Links (a, b) between nodes of ``members`` (node, known, parts) that are similar and meet in a part."""
    members = members.join(classes.select("node", "doc_id"), "node")
    chosen = docs.join(members, docs["doc_id"].eqNullSafe(members["doc_id"])).select("text", "node", "known", "parts")

    def start():
        def compute(texts: pa.Array) -> list:
            values, sizes = shingle_sets(texts)
            found = iter(signatures(values, sizes, COMPARED, seed=2))
            sets = np.split(values, np.cumsum(sizes)[:-1])
            keys = [int(mix(np.add.reduce(mix(s), keepdims=True) + np.uint64(len(s))).view(np.int64)[0]) if len(s) else 0 for s in sets]
            return [pa.array(keys, pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary()),
                    pa.array([next(found).tobytes() if len(s) else b"" for s in sets], pa.binary())]
        return compute

    parts = (add_columns(chosen, "text", "shingle_set long, shingles binary, signature binary", start, keep_text=False)
             .where("shingle_set = node")  # ids may repeat with other texts
             .select(F.explode("parts").alias("part"), "node", "known", "shingles", "signature")
             .repartition("part").sortWithinPartitions("part"))
    return parts.mapInArrow(link_parts, "a long, b long")


def link_members(in_band: DataFrame, compared: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The component (node, component) of every node that has a link, from rows (node, size, band, first).

    ``first`` is the leader of the band. ``compared`` returns the links among nodes (node, known, parts) that meet in a part.
    """
    placed = stored(place_with_leaders(in_band), "leaders")
    led = (placed.select("leader", "blocks").distinct()
           .select(F.col("leader").alias("node"), F.explode(numbers(F.col("blocks"))).alias("block"))
           .select("node", F.xxhash64("node", "block").alias("part")))
    followers = placed.select("node", "part").union(led).groupBy("node").agg(F.collect_set("part").alias("parts"))
    linked = connected_components(compared(followers.withColumn("known", F.col("node"))))
    rest = compared(open_parts(in_band, placed, linked))
    return connected_components(rest.union(linked.select("node", "component")))


def number_components(rows: DataFrame, classes: DataFrame, linked: DataFrame) -> DataFrame:
    """``rows`` (doc_id, n_shingles, shingle_set) with ``component_id``, the smallest id of the row's component.

    ``classes`` has the smallest id of each set, ``linked`` the component of each that has a link.
    """
    smallest = (classes.select("node", "doc_id").join(linked, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    # Stored, so that the join is a stage of its own, in which Spark can split a large component.
    ids = stored(smallest.groupBy("component").agg(F.min("doc_id").alias("component_id")), "component_ids")
    found = smallest.join(ids, "component").select(F.col("node").alias("shingle_set"), "component_id")
    return (rows.join(found, "shingle_set", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))))


def find_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id among the documents reachable over links of similarity
    0.75 or more, and ``kept`` tells whether it is the row's own. Texts that are null or have no
    words are linked with nothing. Repeated ids keep a row each; a null id is smaller than none.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = stored(sketch(docs, "text"), "sketches")
    classes = (rows.where("n_shingles > 0").groupBy(F.col("shingle_set").alias("node"))
               .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), (F.first("n_shingles") + MEMBER).alias("size")))
    in_band = classes.select("node", "size", F.explode("bands").alias("band"))
    shared = in_band.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last").drop("last")
    in_band = stored(in_band.join(shared, "band"), "bands")

    linked = link_members(in_band, partial(compare, docs, classes))
    return (number_components(rows.drop("bands"), classes, linked).select("doc_id", "n_shingles", "component_id")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
