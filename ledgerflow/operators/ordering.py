"""Ranks and running sums within a key, safe for keys that hold a large share of all rows.

A window partitioned by the key would put one user's rows on one task. Instead
the rows are range-partitioned on (key, order), which splits a heavy key over
many tasks; each task numbers its rows locally, and a small table of per-task,
per-key counts and sums -- at most (#keys + #tasks) rows -- supplies the offsets.

The numbered rows are read twice (for the block table and for the rows), and
range bounds come from sampling, so the numbered rows are checkpointed to the
session's checkpoint folder: both reads then see the same task assignment, and
a lost executor cannot re-sample different bounds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.session import checkpoint_root, ship_package


def ordered_rank(df: DataFrame, keys: Sequence[str], order: Sequence, rank_col: str = "position",
                 running: dict[str, str] | None = None, partitions: int | None = None) -> DataFrame:
    """Add a 0-based rank of each row within ``keys`` ordered by ``order``, plus running sums.

    ``order`` holds column names or sort expressions (``F.desc(...)``) and must
    make rows unique within a key (end it with an id). ``running`` maps output
    column -> summed column; each running sum includes the row itself.
    """
    keys, running = list(keys), dict(running or {})
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    cols = [F.col(c) for c in keys] + order
    ranged = (df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols))
    ranged = (ranged.sortWithinPartitions(*cols)
              .withColumn("_rk_mid", F.monotonically_increasing_id())
              .withColumn("_rk_part", F.shiftright(F.col("_rk_mid"), 33)))
    checkpoint_root(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)

    sums = [F.sum(src).alias(f"_rk_sum_{out}") for out, src in running.items()]
    blocks = ranged.groupBy("_rk_part", *keys).agg(F.min("_rk_mid").alias("_rk_first"),
                                                    F.count(F.lit(1)).alias("_rk_n"), *sums)
    before = Window.partitionBy(*keys).orderBy("_rk_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_rk_off", F.coalesce(F.sum("_rk_n").over(before), F.lit(0)))
    for out in running:
        blocks = blocks.withColumn(f"_rk_pre_{out}", F.sum(f"_rk_sum_{out}").over(before))

    joined = ranged.join(blocks, ["_rk_part", *keys])
    local = F.col("_rk_mid") - F.col("_rk_first")
    joined = joined.withColumn(rank_col, (F.col("_rk_off") + local).cast("long"))
    if running:
        # Running sums inside a block need the rows in order; a window over (task, key) keeps
        # the heavy key split, because each block holds only one task's share of it.
        in_block = Window.partitionBy("_rk_part", *keys).orderBy(*order) \
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        for out, src in running.items():
            joined = joined.withColumn(out, F.coalesce(F.col(f"_rk_pre_{out}"), F.lit(0))
                                       + F.sum(src).over(in_block))
    return joined.drop(*[c for c in joined.columns if c.startswith("_rk_")])


def in_position(df: DataFrame, key: str, order: Sequence[str], rank_col: str = "position") -> DataFrame:
    """``df`` ranged and sorted by ``key`` and ``order``, with the 0-based rank of each row within its key.

    Unlike ``ordered_rank`` it keeps that order, so the rows can be stored as they come, and moves them only once. Only a
    task's first key can have rows in earlier tasks, so one number for each task is all that has to be known of the others.
    """
    ranged = df.repartitionByRange(key, *order).sortWithinPartitions(key, *order).withColumn("_task", F.spark_partition_id())
    checkpoint_root(df.sparkSession)
    ship_package(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    earlier = Window.partitionBy(key).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    begun = dict(map(tuple, ranged.groupBy("_task", key).count().select("_task", F.sum("count").over(earlier).alias("_before"))
                     .where("_before > 0").collect()))
    columns = df.columns

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, rows = None, 0  # the last key so far and how many rows it has
        for batch in batches:
            if not batch.num_rows:
                continue
            if last is None:
                last, rows = batch.column(key)[0], begun.get(batch.column("_task")[0].as_py(), 0)
            runs = pc.run_end_encode(batch.column(key))
            ends = runs.run_ends.to_numpy()
            sizes = np.diff(ends, prepend=0)
            place = np.arange(batch.num_rows) - np.repeat(ends - sizes, sizes)
            if runs.values[0].equals(last):
                place[:ends[0]] += rows
            last, rows = runs.values[-1], int(place[-1]) + 1
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(place, pa.int64())], names=[*columns, rank_col])

    return ranged.mapInArrow(number, T.StructType([*df.schema.fields, T.StructField(rank_col, T.LongType())]))
