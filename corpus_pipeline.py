"""From raw documents to packed training sequences, in stages that can each be rerun alone.

Every stage takes (spark, docs, folder) and returns a DataFrame, which is written and read
again as the next one's ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import credentials, decontaminate, jobs, language, near_duplicates, packing
from ledgerflow.llm.components import stored
from ledgerflow.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any text in a language: null, empty or without a letter. ``lang`` becomes what the text is in."""
    network = language.train(docs.select("text", "lang"))
    found = apart(docs, lambda texts: language.identify(texts, network))
    known = found.where(F.col("lang_pred") != language.UNKNOWN)
    return together(known.withColumn("row", F.col("row").withField("lang", F.col("lang_pred"))), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Documents are told apart by id and text, so one with a null or repeated id doesn't go for another's text.
    Rows equal in both are one document, of which one row stays.
    """
    document = F.struct("doc_id", F.xxhash64("text").alias("text"))
    found = near_duplicates.find_near_duplicates(docs.select(document.alias("doc_id"), "text"))
    gone = found.where("not kept").select(F.col("doc_id").alias("_gone")).distinct()
    kept = docs.join(gone, document.eqNullSafe(F.col("_gone")), "left_anti")
    return kept.withColumn("_document", document).dropDuplicates(["_document"]).drop("_document")


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items out, and drop documents that consist mostly of them."""
    items = spark.read.parquet(table_path(folder, "benchmark"))
    return with_length(apart(docs, lambda texts: decontaminate.remove_leaks(texts, items)), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in the place of every secret."""
    found = apart(docs, credentials.scan)
    return with_length(found.withColumn("text", F.coalesce("redacted_text", "text")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, in pieces with their places in sequences."""
    return packing.pack(docs, jobs.tokenizer())


def apart(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``operator`` returns for the texts, with the other columns in ``row``, where none clashes with a new one."""
    return operator(docs.select("text", F.struct(*(f"`{c}`" for c in docs.columns if c != "text")).alias("row")))


def together(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return found.select(*(F.col("text" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns))


def with_length(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` brought up to date."""
    return together(changed, docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
