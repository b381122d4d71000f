"""Exact similarity join of documents on their word shingles, by partitions of the hash space.

Similar sets differ in few members. Cut into more segments than that, both agree in at least one, so sets that
share no segment need not be compared. A segment counts once if its members are looked up as they are, and twice
if they are also looked up with any one of them left out, which finds segments that differ by one. How many
segments of either kind a set has depends on its size band and on how many sets that band holds: crowded bands
get fewer, larger segments, which agree by chance less often. Some segments are spare, so each set skips as many
of its most common ones. What is left is verified on the full sets; no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import exp
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.arrow import add_columns, groups
from ledgerflow.llm.components import stored
from ledgerflow.llm.near_duplicates import MEMBER, link_members, number_components, shingle_sets
from ledgerflow.llm.words import mix

SHINGLE = 3
#: Similarity in hundredths: sets link when 100 * common members >= PERCENT * all members.
PERCENT = 90
#: Each size band ends at so many times its start.
BAND = 4 / 3
#: What a comparison of two sets costs, in lookups of a segment.
COMPARISON = 4
#: Bins that members are counted in, to tell sets apart that differ too much without comparing them.
BINS = 64


class Allocation(NamedTuple):
    """How the sets of a size band, and those just above that may be similar to them, are cut."""
    whole: int  # segments that must be equal
    near: int  # segments that may differ by one member
    spare: int  # most common segments that each set can skip


def band_edges(largest: int) -> list[int]:
    """Where the size bands start, from the smallest set that can be similar to a different one."""
    edges = [-(-PERCENT // (100 - PERCENT))]
    while edges[-1] <= max(largest, edges[0]):
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND)))
    return edges


def allocate(first: int, last: int, sets: int) -> Allocation:
    """The cheapest allocation for ``sets`` sets of ``first`` to ``last`` members: lookups and comparisons by chance."""
    top = 100 * last // PERCENT
    different = (last + top) * (100 - PERCENT) // (100 + PERCENT)  # members that similar sets don't share, at most
    spare = (different + 5) // 8
    options = {}
    for near in range((different + spare) // 2 + 2):
        whole = max(0, different + 1 + spare - 2 * near)
        each = first / (whole + near)
        # Unrelated sets agree where both have no members, or next to none; with spare segments they skip those.
        by_chance = 0 if spare else sets * exp(-2 * each) * (whole + near * (1 + each) ** 2)
        options[whole + near * (1 + each) + COMPARISON * by_chance] = Allocation(whole, near, min(spare, whole))
    return options[min(options)]


def segment_keys(texts: pa.Array, edges: np.ndarray, allocations: list[Allocation]) -> pa.Array:
    """For each text its sets of keys (spare, whole, near): one for its size band, and one for the band below if near to it."""
    values, sizes = shingle_sets(texts, SHINGLE)
    first = np.cumsum(sizes) - sizes
    band = np.searchsorted(edges, sizes, side="right") - 1
    # Sets that may be similar to one of the band below are looked up there too.
    below = (band > 0) & (-(-PERCENT * sizes // 100) < edges[np.maximum(band, 0)])
    owner = np.concatenate([np.flatnonzero(band >= 0), np.flatnonzero(below)])
    band = np.concatenate([band[band >= 0], band[below] - 1])
    order = np.lexsort((band, owner))
    owner, band = owner[order], band[order]
    plan = np.array(allocations, np.int64).reshape(-1, 3)[band]
    segments = plan[:, 0] + plan[:, 1]

    # Members are sorted hashes, so that those of a segment, a range of hashes, lie side by side.
    size = sizes[owner]
    entry = np.repeat(np.arange(len(owner)), size)
    members = values[np.arange(len(entry)) + np.repeat(first[owner] - (np.cumsum(size) - size), size)]
    base = np.cumsum(segments) - segments
    place = (members >> np.uint64(16)) * segments[entry].astype(np.uint64) >> np.uint64(32)
    at = base[entry] + place.astype(np.int64)
    edge = np.searchsorted(at, np.arange(segments.sum() + 1))
    mixed = mix(members)
    sums = np.zeros(len(members) + 1, np.uint64)
    np.cumsum(mixed, out=sums[1:])
    total = sums[edge[1:]] - sums[edge[:-1]]

    which = np.repeat(np.arange(len(owner)), segments)
    number = np.arange(len(which)) - base[which]
    salt = mix((band[which].astype(np.uint64) << np.uint64(32)) + number.astype(np.uint64))
    keys = mix(total ^ salt).view(np.int64)
    near = number >= plan[which, 0]
    left_out = near[at]
    fewer = mix((total[at] - mixed)[left_out] ^ salt[at][left_out]).view(np.int64)

    def lists(keys: np.ndarray, entries: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(entries, np.arange(len(owner) + 1)).astype(np.int32)), pa.array(keys))

    both = np.concatenate([which[near], entry[left_out]])
    by_entry = np.argsort(both, kind="stable")
    found = pa.StructArray.from_arrays([pa.array(plan[:, 2]), lists(keys[~near], which[~near]),
                                        lists(np.concatenate([keys[near], fewer])[by_entry], both[by_entry])], names=["spare", "whole", "near"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(sizes) + 1)).astype(np.int32)), found)


def set_keys(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A key of each set, equal for equal sets; 0 for those without members."""
    keys, some = np.zeros(len(sizes), np.uint64), sizes > 0
    if some.any():
        keys[some] = mix(np.add.reduceat(mix(values), (np.cumsum(sizes) - sizes)[some]) + sizes[some].astype(np.uint64))
    return keys.view(np.int64)


def link(sets: list[np.ndarray], known: np.ndarray) -> np.ndarray:
    """The component of each set among those given, as the index of one of its members.

    Sets with the same number in ``known`` are connected already. Members are visited one after another and compared
    only with sets that no component has yet. Sets differ in at least as many members as their counts by bin do, so
    most comparisons end there.
    """
    component = np.arange(len(sets))
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    owner = np.repeat(np.arange(len(sets)), sizes)
    bins = (np.concatenate(sets) % np.uint64(BINS)).astype(np.int64)
    counts = np.bincount(owner * BINS + bins, minlength=len(sets) * BINS).reshape(-1, BINS).astype(np.int32)
    free = np.argsort(known, kind="stable")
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
            near = free[100 * np.minimum(sizes[free], sizes[x]) >= PERCENT * np.maximum(sizes[free], sizes[x])]
            near = near[(100 + PERCENT) * np.abs(counts[near] - counts[x]).sum(1) <= (100 - PERCENT) * (sizes[near] + sizes[x])]
            if len(near):
                others = np.concatenate([sets[k] for k in near])
                shared = sets[x][np.minimum(np.searchsorted(sets[x], others), sizes[x] - 1)] == others
                common = np.add.reduceat(shared, np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
                near = near[100 * common >= PERCENT * (sizes[x] + sizes[near] - common)]
            joined = np.isin(known[free], known[near])
    return component


def link_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows (part, node, known, shingles) sorted by part: each node and one of its component."""
    for table in groups(batches, "part"):
        nodes, at = np.unique(table["node"].to_numpy(), return_index=True)
        table = table.take(pa.array(at))
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[link(sets, table["known"].to_numpy())])], names=["a", "b"])


def compare(docs: DataFrame, classes: DataFrame, members: DataFrame) -> DataFrame:
    """Links (a, b) between nodes of ``members`` (node, known, parts) that are similar and meet in a part."""
    members = members.join(classes.select("node", "doc_id"), "node")
    chosen = docs.join(members, docs["doc_id"].eqNullSafe(members["doc_id"])).select("text", "node", "known", "parts")

    def start():
        def compute(texts: pa.Array) -> list:
            values, sizes = shingle_sets(texts, SHINGLE)
            sets = np.split(values, np.cumsum(sizes)[:-1])
            return [pa.array(set_keys(values, sizes)), pa.array([s.tobytes() for s in sets], pa.binary())]
        return compute

    parts = (add_columns(chosen, "text", "shingle_set long, shingles binary", start, keep_text=False)
             .where("shingle_set = node")  # ids may repeat with other texts
             .select(F.explode("parts").alias("part"), "node", "known", "shingles")
             .repartition("part").sortWithinPartitions("part"))
    return parts.mapInArrow(link_parts, "a long, b long")


def cut(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Each different set (node) with its keys, allocated by the number of sets in each size band."""
    edges = band_edges(rows.agg(F.max("n_shingles")).first()[0] or 0)
    band = F.size(F.filter(F.array(*map(F.lit, edges)), lambda e: e <= F.col("n_shingles"))) - 1
    held = dict(rows.groupBy(band).agg(F.approx_count_distinct("shingle_set")).collect())
    allocations = [allocate(a, b - 1, held.get(k, 0) + held.get(k + 1, 0)) for k, (a, b) in enumerate(zip(edges, edges[1:]))]

    def start():
        return lambda texts: [set_keys(*shingle_sets(texts, SHINGLE)), segment_keys(texts, np.array(edges[:-1]), allocations)]

    found = add_columns(docs.select("text"), "text", "node long, cuts array<struct<spare: long, whole: array<long>, near: array<long>>>", start, keep_text=False)
    return found.where(F.size("cuts") > 0).groupBy("node").agg(F.first("cuts").alias("cuts"))


def candidates(cuts: DataFrame) -> DataFrame:
    """Keys that several sets have (node, band), without the most common ones that a set can skip.

    Similar sets agree in one segment more than they skip. Both skip in the same order, so the least common one stays.
    """
    cuts = cuts.select("node", F.posexplode("cuts").alias("level", "cut"))
    rows = (cuts.select("node", "level", "cut.spare", F.explode("cut.whole").alias("band"))
            .union(cuts.select("node", "level", F.lit(None).cast("long"), F.explode("cut.near"))))
    shared = rows.groupBy("band").count().where("count > 1")  # no set has a key twice
    rows = rows.join(shared, "band")
    common = F.row_number().over(Window.partitionBy("node", "level", F.col("spare").isNull()).orderBy(F.desc("count"), "band"))
    return rows.withColumn("common", common).where("spare is null or common > spare").select("node", "band")


def find_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id among the documents reachable over links: pairs that share at least nine
    tenths of their distinct 3-word shingles. A text of one or two words has them as its one shingle. Texts that are
    null or have no words are linked with nothing. Repeated ids keep a row each; a null id is smaller than none.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def start():
        def compute(texts: pa.Array) -> list:
            values, sizes = shingle_sets(texts, SHINGLE)
            return [pa.array(sizes, pa.int64()), set_keys(values, sizes)]
        return compute

    rows = stored(add_columns(docs, "text", "n_shingles long, shingle_set long", start, keep_text=False), "sets")
    classes = (rows.where("n_shingles > 0").groupBy(F.col("shingle_set").alias("node"))
               .agg(F.min("doc_id").alias("doc_id"), (F.first("n_shingles") + MEMBER).alias("size")))
    in_band = stored(candidates(stored(cut(docs, rows), "segments")).join(classes.select("node", "size"), "node"), "candidates")
    in_band = in_band.join(in_band.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last").drop("last"), "band")
    linked = link_members(stored(in_band, "shared_segments"), partial(compare, docs, classes))
    return number_components(rows, classes, linked).select("doc_id", "n_shingles", "component_id")
