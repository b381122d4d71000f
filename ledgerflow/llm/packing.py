"""Packing documents into sequences of equal length with a steady mixture of sources.

Deficit round-robin: with every sequence, each source is credited its share of the tokens, and
the source with the largest credit goes next. What a source got too little or too much is carried
into the next sequence. Sequences are filled in groups, one group in a task. Where a group takes up
each source follows from all that the groups before it are due, so no debt is lost between groups.
"""

from __future__ import annotations

import json
from collections import defaultdict, deque
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.arrow import groups, row_blocks, small_batches
from ledgerflow.llm.bpe import Encoder
from ledgerflow.llm.components import stored
from ledgerflow.session import ship_package

LENGTH = 2048
#: A source gives at least so many tokens at a time, unless a document or a sequence ends.
TURN = 64
#: Tokens that are packed together in one task.
GROUP_TOKENS = 1024 * LENGTH
#: Ids of a long document that are kept in one row.
CHUNK = 1 << 14


def fill(queues: dict, shares: dict, length: int = LENGTH, turn: int = TURN) -> Iterator[tuple]:
    """Pieces (document, start, size, sequence, offset) that empty the queues.

    ``queues`` has (document, size) for each source; ``shares`` are the sources' parts of a sequence.
    All sequences but the last are full.
    """
    queues = {k: deque((d, 0, n) for d, n in q) for k, q in queues.items() if q}
    credit = dict.fromkeys(queues, 0.0)
    sequence = offset = 0
    while queues:
        if not offset:
            whole = sum(shares[k] for k in queues)
            for k in queues:
                credit[k] += length * shares[k] / whole
        source = max(queues, key=credit.__getitem__)
        due = min(length - offset, max(turn, round(credit[source])))
        while due and queues[source]:
            document, start, left = queues[source].popleft()
            size = min(left, due)
            yield document, start, size, sequence, offset
            credit[source] -= size
            offset += size
            due -= size
            if size < left:
                queues[source].appendleft((document, start + size, left - size))
        if not queues[source]:
            del queues[source]
        if offset == length:
            sequence, offset = sequence + 1, 0


def id_bytes(tokenizer: str, end: int) -> int:
    """How many bytes hold any id of the tokenizer, and ``end``."""
    spec = json.loads(tokenizer)
    most = max(end, *spec["model"]["vocab"].values(), *(t["id"] for t in spec.get("added_tokens") or []))
    return 2 if most < 1 << 16 else 4


def encode(docs: DataFrame, tokenizer: str, end: int, width: int) -> DataFrame:
    """Token ids of every document, ``width`` bytes each, in rows of at most ``CHUNK``.

    ``start`` counts the document's ids before a row; ``at`` those of its source before it in the same ``task``.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, given = Encoder(spec.value), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            for block in row_blocks(batch, "text"):
                ids, sizes = encoder.encode(block.column("text").to_pylist())
                ids, sizes = np.insert(ids, np.cumsum(sizes), end).astype(f"<u{width}"), sizes + 1
                rows, first = [], 0
                for k, (source, size) in enumerate(zip(block.column("source").to_pylist(), sizes.tolist())):
                    for start in range(0, size, CHUNK):
                        n = min(CHUNK, size - start)
                        rows.append((k, start, n, size, given[source], ids[first + start:first + start + n].tobytes()))
                        given[source] += n
                    first += size
                document, *numbers, data = zip(*rows)
                document = pa.array(document)
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id").take(document), block.column("source").take(document), *map(pa.array, numbers),
                     pa.array(data, pa.binary()), pa.array(np.full(len(rows), task))],
                    names=["doc_id", "source", "start", "length", "doc_tokens", "at", "ids", "task"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, source string, start long, length long, doc_tokens long, at long, ids binary, task long")


def interpolate(x: Column, xs: list[float], ys: list[float]) -> Column:
    """The height at ``x`` of the line through the given points, and beyond them the last one's."""
    found = F.lit(ys[-1])
    for k in range(len(xs) - 1, 0, -1):
        slope = (ys[k] - ys[k - 1]) / (xs[k] - xs[k - 1])
        found = F.when(x < xs[k], ys[k - 1] + (x - xs[k - 1]) * slope).otherwise(found)
    return found


def pack(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", source: str = "source", end: int = 1,
         targets: Mapping[str, float] | None = None) -> DataFrame:
    """Pieces of documents in their places: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` and ``ids`` (the piece's token ids, 32 bits each, least byte first).

    ``tokenizer`` is the content of a tokenizer file; id ``end`` follows each document. Every sequence mixes the
    sources in proportion to their weights: those in ``targets`` (above 0), else their parts of all tokens. Once a
    source has nothing left, the others share its place. Each group of sequences leaves at most one short. Null texts
    are empty, and a null source is one of its own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    small_batches(spark)
    targets = targets or {}
    if not all(weight > 0 for weight in targets.values()):
        raise ValueError("target proportions must be above 0")
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(source).cast("string").alias("source"))
    width = id_bytes(tokenizer, end)
    encoded = stored(encode(docs, tokenizer, end, width), "token-ids")

    # The tokens of a source form one line, task after task.
    line = Window.partitionBy("source")
    earlier = line.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    lines = stored(encoded.groupBy("source", "task").agg(F.sum("length").alias("tokens")).select(
        F.col("source").alias("line"), F.col("task").alias("part"), "tokens",
        F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"), F.sum("tokens").over(line).alias("whole")), "source-lines")
    total = lines.agg(F.sum("tokens")).first()[0] or 1
    named = {r.line: r.tokens for r in lines.where(F.col("line").isin(list(targets))).groupBy("line").agg(F.sum("tokens").alias("tokens")).collect()}
    weight = F.col("whole") / F.lit(total)
    for name in named:
        weight = F.when(F.col("line").eqNullSafe(name), float(targets[name])).otherwise(weight)

    # After ``turns`` a source has given its weight times as many tokens, or all it has. The others run out together.
    sizes = [(n, targets[name]) for name, n in named.items()]
    if others := total - sum(named.values()):
        sizes.append((others, others / total))
    turns = [0.0, *sorted({n / w for n, w in sizes})]
    packed = [float(sum(min(n, w * t) for n, w in sizes)) for t in turns]
    last = (total - 1) // GROUP_TOKENS

    def group_at(place: Column) -> Column:
        return F.floor(interpolate(place / F.col("weight"), turns, packed) / GROUP_TOKENS)

    def border(group: Column) -> Column:
        """Where a group begins on the line of a source."""
        reached = F.ceil(interpolate(group * float(GROUP_TOKENS), packed, turns) * F.col("weight"))
        return F.when(group > last, F.col("whole")).otherwise(F.least("whole", reached))

    placed = (encoded.join(lines, F.col("source").eqNullSafe(F.col("line")) & (F.col("task") == F.col("part")))
              .withColumn("weight", weight).withColumn("at", F.col("at") + F.col("before")))
    # One group more on either side, in case of rounding; parts without tokens go.
    nearby = F.sequence(F.greatest(F.lit(0), group_at(F.col("at")) - 1), F.least(F.lit(last), group_at(F.col("at") + F.col("length")) + 1))
    cut = (placed.withColumn("group", F.explode(nearby))
           .withColumn("skip", F.greatest(F.lit(0), border(F.col("group")) - F.col("at")))
           .withColumn("size", F.least("length", border(F.col("group") + 1) - F.col("at")) - F.col("skip")).where("size > 0")
           .select("group", "source", "weight", "doc_id", "doc_tokens", (F.col("at") + F.col("skip")).alias("at"), (F.col("start") + F.col("skip")).alias("start"),
                   "size", F.expr(f"substring(ids, int({width} * skip + 1), int({width} * size))").alias("ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "group"):
            sources, sizes = table["source"].to_pylist(), table["size"].to_pylist()
            queues = defaultdict(list)
            for k, name in enumerate(sources):
                queues[name].append((k, sizes[k]))
            pieces = np.array(list(fill(queues, dict(zip(sources, table["weight"].to_pylist())))), np.int64)
            ids = [np.frombuffer(x, f"<u{width}").astype("<u4") for x in table["ids"].to_pylist()]
            for part in np.array_split(pieces, len(pieces) // 5000 + 1):
                row, skip, size, sequence, offset = part.T
                own = table.select(["doc_id", "start", "doc_tokens"]).take(pa.array(row)).combine_chunks()
                yield pa.RecordBatch.from_arrays([
                    own["doc_id"].combine_chunks(), pa.array(own["start"].to_numpy() + skip), pa.array(size), own["doc_tokens"].combine_chunks(),
                    pa.array((table["group"][0].as_py() << 32) + sequence), pa.array(offset),
                    pa.array([ids[k][a:a + n].tobytes() for k, a, n in zip(row.tolist(), skip.tolist(), size.tolist())], pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (cut.repartition("group").sortWithinPartitions("group", "source", "at")
            .mapInArrow(run, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"))
