"""Tables of 64-bit hashes, kept as sorted arrays in a shared folder and memory-mapped by workers.

A table is cut into shards by the leading bits of its evenly spread keys; each shard is one
sorted array of keys and one array for each column. Only the pages that a lookup touches are read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.arrow import groups
from ledgerflow.session import ship_package, work_path

SHARD_ROWS = 1 << 21


def mounted_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder, as a path that Python can open.

    Memory-mapping needs a mounted folder (a local or network file system), not an object store.
    """
    path = work_path(spark, name)
    scheme, _, rest = path.partition(":") if ":" in path else ("file", "", path)
    if scheme != "file":
        raise ValueError(f"spark.checkpoint.dir must be a mounted shared folder for memory-mapped tables, not {path}")
    return "/" + rest.lstrip("/")


def save(folder: str, name: str, values: np.ndarray) -> None:
    """Write whole or not at all, so that a repeated task replaces its own file."""
    part = os.path.join(folder, f".{name}.{uuid.uuid4().hex}.npy")
    np.save(part, values)
    os.replace(part, os.path.join(folder, f"{name}.npy"))


class HashTable:
    """Written by ``write_table``; opened by each worker that looks something up."""

    def __init__(self, folder: str, bits: int, sizes: dict[int, int], columns: list[str]):
        self.folder, self.bits, self.columns = folder, bits, columns
        self.sizes = np.array([sizes.get(k, 0) for k in range(1 << bits)], np.int64)
        self.rows = int(self.sizes.sum())
        self.open: dict[str, np.ndarray] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"open": {}}

    def shard(self, k: int, name: str) -> np.ndarray:
        file = f"{k}-{name}"
        if file not in self.open:
            self.open[file] = np.load(os.path.join(self.folder, f"{file}.npy"), mmap_mode="r")
        return self.open[file]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, ...]:
        """Of each key its position in the whole table (-1 if it has none), then its columns (0 if it has none)."""
        distinct, which = np.unique(keys, return_inverse=True)
        found = [np.full(len(distinct), -1), *(np.zeros(len(distinct)) for _ in self.columns)]
        edges = np.searchsorted(distinct >> np.uint64(64 - self.bits), np.arange((1 << self.bits) + 1, dtype=np.uint64))
        before = np.cumsum(self.sizes) - self.sizes
        for k in np.flatnonzero((np.diff(edges) > 0) & (self.sizes > 0)).tolist():
            own, part = self.shard(k, "key"), distinct[edges[k]:edges[k + 1]]
            at = np.minimum(np.searchsorted(own, part), len(own) - 1)
            known = np.flatnonzero(own[at] == part)
            found[0][edges[k] + known] = before[k] + at[known]
            for out, name in zip(found[1:], self.columns):
                out[edges[k] + known] = self.shard(k, name)[at[known]]
        return tuple(x[which] for x in found)


def shard_bits(expected: int) -> int:
    """How many leading bits number the shards of a table of roughly ``expected`` rows."""
    return max(1, (expected // SHARD_ROWS).bit_length())


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within, a query's shuffle files go when it ends, and not only when Spark finds them unused."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_table(rows: DataFrame, name: str, expected: int) -> HashTable:
    """Store keys (column ``key``: long, read as unsigned) with the sums of their other, numeric columns.

    ``expected`` rows, roughly, decide the number of shards; a task holds one shard's rows at a time.
    """
    spark = rows.sparkSession
    ship_package(spark)
    folder = mounted_folder(spark, name)
    os.makedirs(folder, exist_ok=True)
    bits = shard_bits(expected)
    columns = [c for c in rows.columns if c != "key"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "shard"):
            shard = table["shard"][0].as_py()
            keys = table["key"].to_numpy().view(np.uint64)
            order = np.argsort(keys)
            keys = keys[order]
            first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
            save(folder, f"{shard}-key", keys[first])
            for column in columns:
                values = np.add.reduceat(table[column].to_numpy()[order], first)
                save(folder, f"{shard}-{column}", values.astype(np.float32) if values.dtype.kind == "f"
                     else values.astype(np.min_scalar_type(int(values.max()))))
            yield pa.RecordBatch.from_arrays([pa.array([shard]), pa.array([len(first)])], names=["shard", "rows"])

    sorted_rows = (rows.withColumn("shard", F.shiftrightunsigned("key", 64 - bits)).repartition(1 << bits, "shard")
                   .sortWithinPartitions("shard"))
    done = sorted_rows.mapInArrow(write, T.StructType.fromDDL("shard long, rows long")).collect()
    return HashTable(folder, bits, dict(map(tuple, done)), columns)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed. Bytes of the same place lie together, so small numbers take little."""
    return pa.compress(np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T), codec="zstd", asbytes=True)


def unpack(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, size * 8, codec="zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


BLOCKS = "shard long, size long, keys binary, counts binary, others binary"


def shard_blocks(bits: int, keys: np.ndarray, counts: np.ndarray, others: np.ndarray | None = None) -> pa.RecordBatch:
    """Entries as one row for each shard, which takes far less room in a shuffle than a row for each entry.

    Keys come in the order of their leading bits; their differences are stored.
    """
    edges = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    used = np.flatnonzero(np.diff(edges))
    parts = [slice(edges[k], edges[k + 1]) for k in used]
    return pa.RecordBatch.from_arrays([
        pa.array(used, pa.int64()), pa.array(np.diff(edges)[used], pa.int64()),
        pa.array([pack(np.diff(keys[x], prepend=np.uint64(0))) for x in parts], pa.binary()), pa.array([pack(counts[x]) for x in parts], pa.binary()),
        pa.array([None if others is None else pack(others[x]) for x in parts], pa.binary())], names=["shard", "size", "keys", "counts", "others"])


def write_shards(blocks: DataFrame, bits: int, tables: dict[str, list[str]], make: Callable[..., Iterator[pa.RecordBatch]],
                 schema: str) -> tuple[DataFrame, Callable[[], tuple[HashTable, ...]]]:
    """Several tables (names with their columns) made from the same ``shard_blocks``, one shard at a time.

    ``make`` gets a function that saves sorted keys and columns under a table's name, then the shard's keys, counts and
    other numbers; what it yields is passed on in the DataFrame. Once that has been read, the other function opens the tables.
    """
    spark = blocks.sparkSession
    ship_package(spark)
    folders = {name: mounted_folder(spark, name) for name in tables}
    for folder in folders.values():
        os.makedirs(folder, exist_ok=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "shard"):
            shard, sizes = table["shard"][0].as_py(), table["size"].to_pylist()

            def keep(name: str, keys: np.ndarray, **columns: np.ndarray) -> None:
                if len(keys):
                    for column, values in columns.items():
                        save(folders[name], f"{shard}-{column}", values.astype(np.min_scalar_type(int(values.max()))))
                    save(folders[name], f"{shard}-key", keys)

            keys, counts, others = ([unpack(x.as_py(), n) for x, n in zip(table[c], sizes) if x.is_valid] for c in ("keys", "counts", "others"))
            yield from make(keep, np.concatenate([np.cumsum(x) for x in keys]), np.concatenate(counts).astype(np.int64),
                            np.concatenate(others) if others else None)

    def opened() -> tuple[HashTable, ...]:
        def size(folder: str, shard: int) -> int:
            file = os.path.join(folder, f"{shard}-key.npy")
            return len(np.load(file, mmap_mode="r")) if os.path.exists(file) else 0
        return tuple(HashTable(folder, bits, {k: size(folder, k) for k in range(1 << bits)}, tables[name]) for name, folder in folders.items())

    return blocks.repartition(1 << bits, "shard").sortWithinPartitions("shard").mapInArrow(write, schema), opened
