"""Text cleaning expressions: white space, descriptions, categories, keyword categories."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions import rules

# Unicode white space, plus the ASCII separators Python also treats as space.
_WS = r"[\s\x1c-\x1f]"


def strip_ws(col: Column) -> Column:
    """Strip leading and trailing Unicode white space (``trim`` keeps tabs)."""
    return F.regexp_replace(col, rf"(?U)^{_WS}+|{_WS}+$", "")


def title_case(col: Column) -> Column:
    """Without white space around it, each word with a capital first letter and small ones after it."""
    return F.initcap(strip_ws(col))


def _alternation(words) -> str:
    return "|".join(re.escape(w) for w in words)


def clean_description(col: Column, brands=None) -> Column:
    """Stripped description; blanks and 'nan' become 'Unknown Expense'; brand names spelled uniformly.

    Rewrites are whole-word and case-insensitive; an existing "'s" after McDonald
    is absorbed, so cleaning is idempotent. Callers that reuse the stripped text
    should project it first (see :func:`with_clean_description`).
    """
    return description_from_stripped(strip_ws(col), col.isNull(), brands)


def description_from_stripped(stripped: Column, is_null: Column | None = None, brands=None) -> Column:
    brands = brands or rules.BRAND_REWRITES
    blank = stripped.isin("", "nan") if is_null is None else (is_null | stripped.isin("", "nan"))
    base = F.when(blank | stripped.isNull(), F.lit(rules.UNKNOWN_DESCRIPTION)).otherwise(stripped)
    out = base
    for pattern, replacement in brands:
        out = F.regexp_replace(out, rf"(?i)(?<![\p{{L}}\p{{N}}_]){pattern}(?![\p{{L}}\p{{N}}_])", replacement)
    # Only texts that mention a brand stem pay for the rewrites.
    stems = "|".join(re.sub(r"[^a-z]", "", p.split("s?")[0]) for p, _ in brands)
    return F.when(stripped.rlike(f"(?i){stems}"), out).otherwise(base)


def with_clean_description(df, src: str = "description", out: str = "description"):
    """Add the cleaned description, stripping the text once."""
    stripped = df.withColumn("_desc_stripped", strip_ws(F.col(src)))
    return stripped.withColumn(out, description_from_stripped(F.col("_desc_stripped"), brands=None)) \
        .drop("_desc_stripped")


def canonical_category(col: Column, synonyms=None, categories=None) -> Column:
    """One of the standard categories for a free-text label (first contained synonym wins).

    Callers should pass a projected column or use :func:`with_canonical_category`,
    so the label is normalised once rather than in every branch.
    """
    return category_from_lowered(F.lower(strip_ws(col)), synonyms, categories)


def category_from_lowered(lowered: Column, synonyms=None, categories=None) -> Column:
    out = None
    for category, words in (synonyms or rules.CATEGORY_SYNONYMS):
        cond = lowered.rlike(_alternation(words))
        out = F.when(cond, F.lit(category)) if out is None else out.when(cond, F.lit(category))
    names = {c.lower(): c for c in (categories or rules.CATEGORIES)}
    exact = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(out.otherwise(F.try_element_at(exact, lowered)), F.lit("Other"))


def with_canonical_category(df, src: str = "category", out: str = "category"):
    """Add the standard category of a label column, normalising the label once."""
    lowered = df.withColumn("_cat_lowered", F.lower(strip_ws(F.col(src))))
    return lowered.withColumn(out, category_from_lowered(F.col("_cat_lowered"))).drop("_cat_lowered")


def keyword_category(col: Column, keywords=None) -> Column:
    """Rule-based category of a description: the first category whose keyword occurs in the lower-cased text."""
    return category_from_keywords(F.lower(col), keywords)


def category_from_keywords(lowered: Column, keywords=None) -> Column:
    out = None
    for category, words in (keywords or rules.CATEGORY_KEYWORDS):
        cond = lowered.rlike(_alternation(words))
        out = F.when(cond, F.lit(category)) if out is None else out.when(cond, F.lit(category))
    return F.coalesce(out.otherwise(F.lit("Other")), F.lit("Other"))


def with_keyword_category(df, src: str = "description", out: str = "category", confidence: str | None = None,
                          keywords=None):
    """Add the keyword category (and optionally its confidence), lower-casing the text once."""
    lowered = df.withColumn("_kw_lowered", F.lower(F.col(src)))
    res = lowered.withColumn(out, category_from_keywords(F.col("_kw_lowered"), keywords))
    if confidence:
        res = res.withColumn(confidence, F.when(F.col(out) == "Other", F.lit(rules.KEYWORD_FALLBACK_CONFIDENCE))
                             .otherwise(F.lit(rules.KEYWORD_CONFIDENCE)))
    return res.drop("_kw_lowered")


def normalize_text(col: Column) -> Column:
    """Lower case, runs of anything but a-z and 0-9 become one space, trimmed; null becomes empty."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(col, F.lit(""))), "[^a-z0-9]+", " "))
