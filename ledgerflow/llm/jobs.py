"""The corpus jobs over a folder of stored tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, credentials, decontaminate, extraction, jaccard_join, language, language_model, near_duplicates, packing, whitening
from ledgerflow.sources.tables import table_path


def tokenizer(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder`` (by default the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text", *columns)


def held_out(parts: int) -> Column:
    """One part in so many of the documents, by id, that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == 2, F.lit(False))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, by a network that learns from three quarters of them."""
    docs = documents(spark, folder, "lang").withColumn("held_out", held_out(4))
    network = language.train(docs.where("not held_out").select("text", "lang"))
    return language.identify(docs.drop("lang"), network).select("doc_id", "held_out", "lang_pred", "score")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a word model that learns from six sevenths of them."""
    docs = documents(spark, folder).withColumn("held_out", held_out(7))
    model = language_model.train(docs.where("not held_out"))
    return (language_model.score(docs, model, keep_text=False).withColumn("train_tokens", F.lit(model.total).cast("long"))
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of benchmark items, and of which."""
    items = spark.read.parquet(table_path(folder, "benchmark"))
    return (decontaminate.find_leaks(documents(spark, folder), items, keep_text=False)
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's length in tokens, and whether it is over the limit."""
    return bpe.count_tokens(documents(spark, folder), tokenizer(), keep_text=False).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def scan_for_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets: counts, a digest of those that stand alone, and all spans."""
    found = credentials.scan(documents(spark, folder), keep_text=False)

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in credentials.STRONG),
                        F.sha2(listed(of(*credentials.STRONG)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(table_path(folder, "pages")).select("page_id", "url", "html")
    return extraction.extract(pages, keep_html=False).select("page_id", "url", F.col("main_text").alias("text"),
                                                             F.length("main_text").cast("long").alias("n_chars"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return packing.pack(documents(spark, folder, "source"), tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates, and which one of each is kept."""
    return near_duplicates.find_near_duplicates(documents(spark, folder))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's leading components, scaled to unit variance."""
    return whitening.whiten(spark.read.parquet(table_path(folder, "embeddings")).select("vec_id", "embedding"))


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of those that share nine tenths of their 3-word shingles."""
    return jaccard_join.find_similar(documents(spark, folder))
