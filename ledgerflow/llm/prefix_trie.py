"""Conversations that begin alike, as a trie: what sharing each common beginning saves.

Every prefix of turns is a node. Totals over subtrees come from a centroid decomposition of the forest of parent
edges: a large component is split at the node under which half of its weight lies, the subtree's total is added to
the nodes on the path from there to the component's top, and the parts go on by themselves. Each round at least halves
the weight of what is left, however deep or wide the trie is; components that are small enough are summed in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.arrow import groups
from ledgerflow.llm.components import stored
from ledgerflow.operators.ordering import ordered_rank
from ledgerflow.session import ship_package

#: Components of up to so many nodes are summed in one task.
SMALL = 1 << 14
WORD = r"[^\x20\x09-\x0D]+"
KEY = "decimal(38,0)"


def prefixes(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """A row for each prefix of each conversation: (conv_id, depth, node, parent, words, turns).

    ``node`` is a hash of the prefix: the sum of 96-bit hashes of its turns with their places, so that a long
    conversation can be summed in parts. ``words`` counts those of the last turn, ``turns`` all turns of the conversation.
    """
    says = [F.xxhash64(F.lit(k), "role", "text").alias(f"says_{k}") for k in (1, 2)]
    turns = turns.select("conv_id", "turn", *says, F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"))
    placed = ordered_rank(turns, ["conv_id"], [F.asc_nulls_first("turn"), "says_1", "says_2"], "before")
    high, low = (F.xxhash64("before", says) for says in ("says_1", "says_2"))
    own = high.cast("decimal(19,0)") * F.lit(1 << 32).cast("decimal(10,0)") + F.shiftrightunsigned(low, 32).cast("decimal(10,0)")
    summed = ordered_rank(placed.select("conv_id", "before", "words", own.alias("own")), ["conv_id"], ["before"], "place", {"node": "own"})
    rows = summed.select("conv_id", (F.col("place") + 1).alias("depth"), F.col("node").cast(KEY), (F.col("node") - F.col("own")).cast(KEY).alias("parent"), "words")
    rows = rows.union(ids.select("conv_id", F.lit(0).cast("long"), F.lit(0).cast(KEY), F.lit(None).cast(KEY), F.lit(0).cast("long")))
    lengths = stored(rows.groupBy("conv_id").agg(F.max("depth").alias("turns")), "conversation_lengths")
    return rows.join(lengths, "conv_id")


def split(state: DataFrame, large: DataFrame, paths: DataFrame, values: list[str]) -> DataFrame:
    """One round: each of the ``large`` components (top, total) of ``state`` in parts, with what the split adds to its nodes.

    The nodes that more than half of the weight lies under are a path from the top; its last one is the centroid. It
    becomes a part by itself, and so does the subtree of each of its children.
    """
    rows = state.join(large, "top").withColumn("heavy", 2 * F.col("weight") > F.col("total"))
    centroids = stored(rows.where("heavy").groupBy("top").agg(F.max_by(F.struct("node", "depth", "weight"), "depth").alias("centroid")), "centroids")
    branches = paths.select(F.col("conv_id").alias("_conv"), F.col("depth").alias("_depth"), F.col("node").alias("branch"), F.col("parent").alias("stem"))
    below = F.when(F.col("depth") > F.col("centroid.depth"), F.col("centroid.depth") + 1)
    rows = rows.join(centroids, "top").join(branches, (F.col("conv_id") == F.col("_conv")) & (below == F.col("_depth")), "left")
    at_centroid = F.col("node") == F.col("centroid.node")
    part = F.when(at_centroid, F.col("node")).when(F.col("stem") == F.col("centroid.node"), F.col("branch"))
    rows = stored(rows.withColumn("part", part).drop("_conv", "_depth", "branch", "stem"), "parts")
    added = rows.where("part is not null").groupBy("top").agg(*(F.sum(v).alias(f"_{v}") for v in values))
    path = F.col("heavy") & F.col("part").isNull()

    def gained(value: str) -> Column:
        return F.col(f"{value}_apart") + F.when(path, F.col(f"_{value}")).when(at_centroid, F.col(f"_{value}") - F.col(value)).otherwise(0)

    return (rows.join(stored(added, "added"), "top")
            .withColumns({"top": F.coalesce("part", "top"), "weight": F.col("weight") - F.when(path, F.col("centroid.weight")).otherwise(0),
                          **{f"{v}_apart": gained(v) for v in values}})
            .select(state.columns))


def subtree_totals(nodes: DataFrame, paths: DataFrame, values: list[str]) -> DataFrame:
    """``nodes`` with each of the columns ``values`` (long) summed over the node's subtree.

    ``nodes`` has ``node``, ``parent``, ``depth``, ``weight`` (more than that of all children together) and ``conv_id``, by
    which ``paths`` (conv_id, depth, node, parent) has all nodes from the root down to it.
    """
    ship_package(nodes.sparkSession)
    columns = nodes.columns
    state = nodes.withColumns({"top": F.lit(0).cast(KEY), **{f"{v}_apart": F.lit(0).cast("long") for v in values}})
    count, small = nodes.count(), []
    while True:
        sizes = stored(state.groupBy("top").agg(F.count("*").alias("nodes"), F.max("weight").alias("total")), "component_sizes")
        large = sizes.where(F.col("nodes") > SMALL).drop("nodes")
        if large.isEmpty():
            break
        small.append(state.join(large, "top", "left_anti"))
        state = stored(split(state, large, paths, values), "split")
    rows = reduce(DataFrame.unionByName, small, state).select("*", F.pmod(F.xxhash64("top"), F.lit(count // SMALL + 1)).alias("task"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "task"):
            same = pc.index_in(table["parent"], value_set=table["node"])
            parent = pc.fill_null(same, -1).to_numpy()
            tops = table["top"].combine_chunks().dictionary_encode().indices.to_numpy()
            parent = np.where((parent >= 0) & (tops[parent] == tops), parent, -1)
            depth = table["depth"].to_numpy()
            order = np.argsort(-depth, kind="stable")
            levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
            for value in values:
                total = table[value].to_numpy().copy()
                for level in levels:
                    level = level[parent[level] >= 0]
                    np.add.at(total, parent[level], total[level])
                table = table.set_column(table.column_names.index(value), value, pa.array(total + table[f"{value}_apart"].to_numpy()))
            yield from table.select(columns).to_batches()

    return (rows.repartition("task").sortWithinPartitions("task")
            .mapInArrow(run, T.StructType([T.StructField(f.name, f.dataType) for f in nodes.schema])))


def digests(ends: DataFrame) -> DataFrame:
    """For each node of ``ends`` (node, conv_id) the SHA-256 of its numbers, ascending and joined by commas: (node, ends_sha256).

    Numbers are first joined in parts, so that no task reads every row of a node where many conversations end.
    """
    ship_package(ends.sparkSession)
    numbers = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = (ends.repartitionByRange("node", "conv_id").withColumn("task", F.spark_partition_id())
              .groupBy("node", "task").agg(F.min("conv_id").alias("first"), numbers.alias("numbers")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.decimal128(38, 0)),
                                               pa.array([d.hexdigest() for _, d in found], pa.string())], names=["node", "ends_sha256"])
        found: list = []
        for batch in batches:
            for node, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if found and found[-1][0] == node:
                    found[-1][1].update(b"," + text.encode())
                else:
                    found.append((node, hashlib.sha256(text.encode())))
            yield rows(found[:-1])
            found = found[-1:]
        yield rows(found)

    return (pieces.repartition("node").sortWithinPartitions("node", "first").select("node", "numbers")
            .mapInArrow(run, f"node {KEY}, ends_sha256 string"))


def build_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text), the empty one included.

    ``conv_id`` (the smallest of those that begin so) and ``depth`` (turns) name the node, ``parent_conv_id`` its parent.
    ``n_convs`` conversations begin so, ``n_children`` nodes follow directly, ``n_leaves`` beginnings in the subtree lead no
    further. ``saved_tokens`` is how many words needn't be read again if each turn of the subtree is read once for all that
    share it. ``ends_sha256`` covers the ids of the conversations that end here.

    ``ids`` (conv_id) may name conversations without turns. Turns are ordered by number, nulls first; those with the same
    number come in an order that depends only on what they say, and repeated ones stay. Null roles and texts are empty.
    Turns without a ``conv_id`` belong to no conversation and are left out. Without any conversation there are no rows.
    """
    turns = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    every = turns.select("conv_id") if ids is None else turns.select("conv_id").union(ids.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    paths = stored(prefixes(turns, every.distinct()), "prefixes")
    nodes = stored(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.count("*").alias("n_convs"),
        F.sum(F.col("turns") - F.col("depth") + 1).alias("weight"), F.first("words").alias("words")), "nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = (nodes.join(children, "node", "left").join(parents, "parent", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
             .withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}))
    totals = subtree_totals(stored(found, "trie"), paths, ["n_leaves", "saved_tokens"])
    ends = digests(paths.where("depth = turns").select("node", "conv_id"))
    return (totals.join(ends, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
