"""Connected components of a graph of any size, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read again, which cuts its lineage."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """Of every node in ``edges`` (a, b: long), the smallest node it is connected to: (node, component).

    Alternates large-star and small-star steps: each node's larger, then its smaller neighbours
    move to the smallest one, until the edges are stars and stay as they are. Rounds grow with the
    logarithm of the graph. Loops, repeated edges and nulls do no harm.
    """
    def state(stars: DataFrame) -> tuple:
        return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before, now = None, state(edges)
    while now != before and now[0]:
        both = edges.union(edges.select("b", "a"))
        # Stored, so that the join is a stage of its own, in which Spark can split a node with many neighbours.
        smallest = stored(both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m")), "smallest")
        edges = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = (edges.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(smallest).distinct())
        edges = stored(edges, "stars")
        before, now = now, state(edges)
    return edges.toDF("node", "component").union(edges.select("b", "b").distinct())
