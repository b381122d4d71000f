"""I-Match fingerprints: hashes of a document's characteristic terms.

A lexicon keeps the terms within a band of inverse document frequency: neither those that most
documents share nor those that hardly any other has. A fingerprint hashes the distinct terms of a
document that lie in each of several random parts of the lexicon, so documents that differ in a
few terms still agree in some parts. Several sizes of parts suit short and long documents.

A hash of a set of terms is the exclusive or of the terms' own hashes, which is the same in
every order and lets Spark aggregate it without gathering or sorting the terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms in a quarter of all documents down to one in 1,024: 2 to 10 bits.
LEAST_IDF, MOST_IDF = 2, 10
PARTS = 16
#: One term in PARTS * 2**k falls into a part of the k-th size.
THINNER = (0, 2, 4, 6)
NOT_TERM = r"[\x00-/:-@\[-`{-\x7f]+"


def terms(text: Column) -> Column:
    """The distinct terms of a text, in lower case; null texts have none."""
    return F.array_distinct(F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_TERM), lambda t: t != ""))


def build_lexicon(docs: DataFrame, text: str = "text") -> DataFrame:
    """``term``: the hashes of all terms within the band, counted over all documents.

    At most 2**MOST_IDF times the mean number of distinct terms in a document can be frequent enough,
    however many documents there are.
    """
    rows = docs.count()
    counts = docs.select(F.explode(terms(F.col(text))).alias("term")).groupBy(F.xxhash64("term").alias("term")).count()
    return counts.where(F.col("count").between(rows / 2**MOST_IDF, max(1, rows / 2**LEAST_IDF))).select("term")


def fingerprints(texts: DataFrame, lexicon: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` with the ``fingerprint`` of their text; keys must tell the rows apart.

    The first of its parts, joined by hyphens, covers all terms, the others those in a part of the lexicon; parts
    without a term are empty. Equal texts have equal fingerprints.
    """
    rows = texts.select(*keys, F.explode_outer(terms(F.col(text))).alias("word")).withColumn("term", F.xxhash64("word"))
    known = rows.join(F.broadcast(lexicon.select("term", F.lit(True).alias("known"))), "term", "left")  # bounded, see build_lexicon
    draw, value = F.xxhash64("term", F.lit(1)), F.shiftrightunsigned(F.xxhash64("term", F.lit(2)), 40)
    chosen = known.select(*keys, F.when(F.col("word").isNotNull(), value).alias("value"), F.when(F.col("known"), draw).alias("draw"))
    parts = [F.bit_xor("value").alias("all")]
    for size, thinner in enumerate(THINNER):
        low = F.col("draw").bitwiseAND((1 << thinner) - 1) == 0
        part = F.shiftright("draw", 8 * (size + 1)).bitwiseAND(PARTS - 1)
        parts += [F.bit_xor(F.when(low & (part == k), F.col("value"))).alias(f"p{size}_{k}") for k in range(PARTS)]
    names = ["all", *(f"p{size}_{k}" for size in range(len(THINNER)) for k in range(PARTS))]
    hashed = chosen.groupBy(*keys).agg(*parts)
    return hashed.select(*keys, F.concat_ws("-", *(F.coalesce(F.lower(F.hex(n)), F.lit("")) for n in names)).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1: the share of the parts with terms in either document that agree. 1 for equal sets of terms."""
    pairs = F.arrays_zip(F.split(a, "-").alias("a"), F.split(b, "-").alias("b"))
    filled = F.filter(F.slice(pairs, 2, PARTS * len(THINNER)), lambda p: (p["a"] != "") | (p["b"] != ""))
    equal = F.size(F.filter(filled, lambda p: p["a"] == p["b"]))
    return F.when(F.substring_index(a, "-", 1) == F.substring_index(b, "-", 1), 1.0).otherwise(equal / F.greatest(F.lit(1), F.size(filled)))


def compare_edited(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Fingerprints of texts, of edited versions and their likeness.

    ``rows``: ``row`` (distinct), ``doc_id``, ``text``, ``edited_text`` and ``next_text``, another document's.
    The lexicon comes from ``docs``.
    """
    texts = rows.select("row", "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited_text", 256).alias("edited_sha256"),
                        F.posexplode(F.array("text", "edited_text", "next_text")).alias("version", "text"))
    prints = fingerprints(texts, build_lexicon(docs), ["row", "doc_id", "n_chars", "edited_sha256", "version"])
    of = [F.max(F.when(F.col("version") == k, F.col("fingerprint"))).alias(n) for k, n in enumerate(("fingerprint", "edited_fingerprint", "next_fingerprint"))]
    wide = prints.groupBy("row", "doc_id", "n_chars", "edited_sha256").agg(*of)
    return wide.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                       likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                       likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
