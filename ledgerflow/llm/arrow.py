"""Adding columns computed by numpy code on Arrow batches, in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerflow.session import ship_package

BLOCK_BYTES = 1 << 20
#: Rows that Spark hands to Python at once. Texts can be long, and a batch is held several times over.
BATCH_ROWS = 1000


def small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batches to ``BATCH_ROWS`` rows, unless they are smaller already."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts (nulls are empty)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    values = np.frombuffer(data, np.uint8)[starts[0]:starts[-1]] if data else np.zeros(0, np.uint8)
    return values, starts - starts[0]


def row_blocks(batch: pa.RecordBatch, text: str, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows whose texts hold at most ``max_bytes`` together; a longer text comes alone."""
    if not batch.num_rows:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(first, last - first)
        first = last


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of an integer column that they are sorted by, one table at a time."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        if waiting and waiting[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        edges = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for first, last in zip(edges, edges[1:]):
            waiting.append(batch.slice(first, last - first))
            if last < len(keys):
                yield pa.Table.from_batches(waiting)
                waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting)


def add_columns(df: DataFrame, text: str, added: str, start: Callable[[], Callable[[pa.Array], list]],
                keep_text: bool = True) -> DataFrame:
    """``df`` with the columns of the DDL string ``added``, computed from the text column.

    ``start`` runs once per task and returns a function from a block of texts to the new
    columns. Columns of ``df`` that bear a new column's name are replaced; without
    ``keep_text`` the text column goes too.
    """
    ship_package(df.sparkSession)
    small_batches(df.sparkSession)
    new = T.StructType.fromDDL(added)
    taken = {f.name.lower() for f in new} - {text.lower()}
    kept = df.select(*[f"`{c}`" for c in df.columns if c.lower() not in taken])
    passed = [f for f in kept.schema.fields if keep_text or f.name != text]
    schema = T.StructType(passed + new.fields)

    names = [f.name for f in passed]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for block in row_blocks(batch, text):
                columns = [c if isinstance(c, pa.Array) else pa.array(c) for c in compute(block.column(text))]
                yield pa.RecordBatch.from_arrays([*map(block.column, names), *columns], names=schema.names)

    return kept.mapInArrow(run, schema)
