"""Text features and the expense-description classifier.

TF-IDF is computed with DataFrame operations: terms are exploded per text,
document frequencies are one grouped aggregate, and the vocabulary -- at most
``max_terms`` rows, a proven bound -- is broadcast back. The classifier is
MLlib's multinomial logistic regression on those weights.

Tables that grow with the texts are joined with a ``merge`` hint. Repetitive texts compress so well that Spark would take
such a table for a small one and send it through the driver, where it is far larger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer, StopWordsRemover
from pyspark.ml.linalg import SparseVector, Vectors, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import rules, text
from ledgerflow.operators.ordering import ordered_rank
from ledgerflow.session import ship_package

WORD = r"(?U)[^\s\x1c-\x1f]+"


def english_stop_words() -> list[str]:
    """Spark's English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def normalize_descriptions(phrases: DataFrame) -> DataFrame:
    return phrases.select("phrase_id", text.normalize_text(F.col("description")).alias("text"), "category") \
        .filter(F.col("text") != "")


def category_mappings(ledger: DataFrame) -> DataFrame:
    """Per normalised description, the category most of its rows carry (ties: alphabetically first) and their share.

    Rows of category Other or without a real description say nothing about a text and are left out.
    """
    said = ledger.filter((F.col("category") != "Other") & (F.col("description") != rules.UNKNOWN_DESCRIPTION))
    counts = said.groupBy(text.normalize_text(F.col("description")).alias("description_pattern"), "category") \
        .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("description_pattern") != "")
    return counts.groupBy("description_pattern").agg(
        F.min_by("category", F.struct(-F.col("_n"), F.col("category"))).alias("category"),
        (F.max("_n") / F.sum("_n")).alias("confidence"), F.sum("_n").alias("n"))


def recategorize(rows: DataFrame, mappings: DataFrame, predicted: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``rows`` (with a ``description``) with a ``category``, its ``confidence`` and their ``source``.

    That is the learnt ``mappings``' for their text, else what ``predicted`` adds; texts that say nothing stay Other, from ``none``.
    """
    pattern = text.normalize_text(F.col("description"))
    says_nothing = (pattern == "") | (pattern == text.normalize_text(F.lit(rules.UNKNOWN_DESCRIPTION)))
    rows = rows.withColumn("_pattern", pattern).withColumn("_nothing", says_nothing)
    learnt = mappings.select(F.col("description_pattern").alias("_pattern"), "category", "confidence", F.lit("mapping").alias("source"))
    known = rows.filter("not _nothing").join(learnt.hint("merge"), "_pattern")
    others = rows.filter("not _nothing").join(learnt.hint("merge"), "_pattern", "left_anti")
    nothing = rows.filter("_nothing").withColumns({"category": F.lit("Other"), "confidence": F.lit(0.0), "source": F.lit("none")})
    return known.unionByName(predicted(others).withColumn("source", F.lit("model"))).unionByName(nothing).drop("_pattern", "_nothing")


def augment_descriptions(phrases: DataFrame) -> DataFrame:
    """Each phrase (variant 0) plus, when it has more than two words, its first three words (variant 1)."""
    words = F.regexp_extract_all(F.coalesce(F.col("description"), F.lit("")), F.lit(WORD), 0)
    base = phrases.select("phrase_id", F.lit(0).alias("variant"), "description", "category")
    extra = phrases.filter(F.size(words) > 2).select(
        "phrase_id", F.lit(1).alias("variant"), F.array_join(F.slice(words, 1, 3), " ").alias("description"),
        "category")
    return base.unionByName(extra)


def stratified_split(rows: DataFrame, seed: int = 42, test_share: float = 0.25, label: str = "category",
                     id_col: str = "phrase_id") -> DataFrame:
    """Exactly ceil(n * test_share) rows of each label in 'test', chosen by a seeded hash of the id."""
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    hashed = rows.select(id_col, label, F.xxhash64(F.lit(seed), F.col(id_col)).alias("_h"))
    ranked = ordered_rank(hashed, [label], ["_h", id_col], rank_col="_r").join(counts, label)
    test = F.col("_r") < F.ceil(F.col("_n") * F.lit(test_share))
    return ranked.select(id_col, label, F.when(test, "test").otherwise("train").alias("split"))


def tokens(stop_words: list[str]) -> F.Column:
    """The words of ``text`` of at least two characters that are not stop words."""
    stop = F.array(*[F.lit(w) for w in stop_words]) if stop_words else F.array().cast("array<string>")
    return F.filter(F.split(F.col("text"), " "), lambda t: (F.length(t) >= 2) & ~F.array_contains(stop, t))


def grams(max_n: int = 3) -> F.Column:
    """1- to ``max_n``-grams of the ``_tok`` of a text."""
    def gram(n):
        return lambda i: F.array_join(F.slice(F.col("_tok"), i + 1, n), " ")

    found = [F.col("_tok")]
    for n in range(2, max_n + 1):
        idx = F.sequence(F.lit(0), F.size("_tok") - n)
        found.append(F.when(F.size("_tok") >= n, F.transform(idx, gram(n))).otherwise(F.array().cast("array<string>")))
    return F.concat(*found)


def terms(texts: DataFrame, id_col: str, stop_words: list[str], max_n: int = 3) -> DataFrame:
    """(id, term, tf): 1- to ``max_n``-grams of the tokens of at least two characters that are not stop words."""
    exploded = texts.select(id_col, tokens(stop_words).alias("_tok")).select(id_col, F.explode(grams(max_n)).alias("term"))
    return exploded.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))


def fit_vocabulary(tf: DataFrame, n_docs: int, id_col: str, min_df: int = 2, max_df: float = 0.8,
                   max_terms: int = 2000) -> DataFrame:
    """(term, index, idf): terms with min_df <= df <= max_df * n_docs, the ``max_terms`` most frequent
    (ties by term); idf = ln((1 + N) / (1 + df)) + 1."""
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("_total"))
    kept = df.filter((F.col("df") >= min_df) & (F.col("df") <= max_df * n_docs))
    top = kept.orderBy(F.desc("_total"), F.asc("term")).limit(max_terms)
    idf = F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + 1
    return top.select("term", (F.row_number().over(Window.orderBy(F.desc("_total"), F.asc("term"))) - 1)
                      .cast("int").alias("index"), idf.alias("idf"))


def tfidf_weights(tf: DataFrame, vocabulary: DataFrame, id_col: str) -> DataFrame:
    """(id, term, index, weight): tf * idf over the vocabulary, L2-normalised per text."""
    w = tf.join(F.broadcast(vocabulary), "term").withColumn("_w", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(id_col)))
    return w.select(id_col, "term", "index", (F.col("_w") / norm).alias("weight"))


def tfidf_features(normalized: DataFrame, stop_words: list[str] | None = None, id_col: str = "phrase_id"):
    """Weights of every (text, vocabulary term) pair; returns (weights, vocabulary)."""
    stop_words = english_stop_words() if stop_words is None else stop_words
    n_docs = normalized.count()
    tf = terms(normalized, id_col, stop_words)
    vocab = fit_vocabulary(tf, n_docs, id_col)
    return tfidf_weights(tf, vocab, id_col), vocab


def _to_vector(size: int):
    def build(entries):
        entries = sorted(entries or [], key=lambda e: e[0])
        return SparseVector(size, [e[0] for e in entries], [e[1] for e in entries])
    return F.udf(build, VectorUDT())


def vectors(weights: DataFrame, ids: DataFrame, id_col: str, size: int) -> DataFrame:
    """One sparse feature vector per id (empty for ids without vocabulary terms)."""
    ship_package(weights.sparkSession)
    grouped = weights.groupBy(id_col).agg(F.collect_list(F.struct("index", "weight")).alias("_e"))
    return ids.join(grouped.hint("merge"), id_col, "left").withColumn("features", _to_vector(size)(F.col("_e"))).drop("_e")


def with_features(texts: DataFrame, vocabulary: DataFrame, stop_words: list[str]) -> DataFrame:
    """``texts`` with ``features``: their TF-IDF weights as vectors, made row by row, so that nothing has to be brought together."""
    known = vocabulary.orderBy("index").collect() or [{"term": "", "idf": 0.0}]
    texts = texts.withColumn("_tok", tokens(stop_words)).withColumn("_terms", grams())
    counted = CountVectorizerModel.from_vocabulary([r["term"] for r in known], "_terms", "_counts").transform(texts)
    weighted = ElementwiseProduct(scalingVec=Vectors.dense([r["idf"] for r in known]), inputCol="_counts", outputCol="_weights").transform(counted)
    return Normalizer(inputCol="_weights", outputCol="features").transform(weighted).drop("_tok", "_terms", "_counts", "_weights")


class TextModel:
    """Vocabulary, labels and the fitted logistic regression."""

    def __init__(self, vocabulary: DataFrame, labels: list[str], lr: LogisticRegressionModel, stop_words: list[str]):
        self.vocabulary, self.labels, self.lr, self.stop_words = vocabulary, labels, lr, stop_words
        self.size = max(vocabulary.count(), 1)

    def predict(self, texts: DataFrame, id_col: str) -> DataFrame:
        """(id, predicted, probability) for texts given as (id, text).

        The weighted coefficients of a text's terms are added up per class, so no feature vectors are built.
        """
        by_term = list(enumerate(self.lr.coefficientMatrix.toArray().T.tolist()))
        coefficients = texts.sparkSession.createDataFrame(by_term, "index int, of_class array<double>")
        weights = tfidf_weights(terms(texts, id_col, self.stop_words), self.vocabulary, id_col)
        classes = range(len(self.labels))
        sums = weights.join(F.broadcast(coefficients), "index").groupBy(id_col).agg(
            *[F.sum(F.col("weight") * F.col("of_class")[k]).alias(f"_m{k}") for k in classes])
        margins = F.array(*[F.coalesce(f"_m{k}", F.lit(0.0)) + F.lit(float(self.lr.interceptVector[k])) for k in classes])
        scored = texts.select(id_col).join(sums.hint("merge"), id_col, "left").select(id_col, margins.alias("_m")) \
            .withColumn("_top", F.array_max("_m"))
        total = F.aggregate("_m", F.lit(0.0), lambda acc, m: acc + F.exp(m - F.col("_top")))
        labels = F.array(*[F.lit(x) for x in self.labels])
        return scored.select(id_col, F.element_at(labels, F.array_position("_m", F.col("_top")).cast("int")).alias("predicted"),
                             (F.lit(1.0) / total).alias("probability"))

    def save(self, spark, path: str) -> None:
        self.vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")
        spark.createDataFrame([(i, x) for i, x in enumerate(self.labels)], "index int, label string") \
            .write.mode("overwrite").parquet(f"{path}/labels")
        spark.createDataFrame([(w,) for w in self.stop_words], "word string").write.mode("overwrite") \
            .parquet(f"{path}/stop_words")
        self.lr.write().overwrite().save(f"{path}/lr")

    @classmethod
    def load(cls, spark, path: str) -> TextModel:
        labels = [r["label"] for r in spark.read.parquet(f"{path}/labels").orderBy("index").collect()]
        stop = [r["word"] for r in spark.read.parquet(f"{path}/stop_words").collect()]
        return cls(spark.read.parquet(f"{path}/vocabulary"), labels, LogisticRegressionModel.load(f"{path}/lr"), stop)


def train_text_model(train_rows: DataFrame, stop_words: list[str] | None = None, c: float = 1.0,
                     max_iter: int = 2000) -> TextModel:
    """Fit TF-IDF and a class-balanced multinomial logistic regression (L2, inverse strength ``c``).

    ``train_rows`` holds (row id ``_rid``, ``text``, ``category``). With weights
    n / (classes * class_n) the weights sum to n, so regParam = 1 / (c * n).

    Each round of the fit sends the driver sums from a share of the tasks. There are as many tasks as run at once, however
    many texts there are.
    """
    stop_words = english_stop_words() if stop_words is None else stop_words
    spark = train_rows.sparkSession
    counts = train_rows.groupBy("category").count().collect()
    n = sum(r["count"] for r in counts)
    vocab = fit_vocabulary(terms(train_rows, "_rid", stop_words), n, "_rid")
    vocab = spark.createDataFrame(vocab.collect(), vocab.schema)  # a few thousand rows at most, read again and again
    labels = sorted(r["category"] for r in counts)
    k = len(labels)
    weight = F.create_map(*[x for r in counts for x in (F.lit(r["category"]), F.lit(n / (k * r["count"])))])
    index = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(lab), F.lit(float(i)))])
    data = with_features(train_rows, vocab, stop_words).select(
        "_rid", "features", F.element_at(index, F.col("category")).alias("label"), F.element_at(weight, F.col("category")).alias("w")) \
        .repartition(spark.sparkContext.defaultParallelism, "_rid")
    lr = LogisticRegression(family="multinomial", regParam=1.0 / (c * n), elasticNetParam=0.0, tol=1e-4,
                            standardization=False, maxIter=max_iter, weightCol="w", fitIntercept=True)
    return TextModel(vocab, labels, lr.fit(data), stop_words)


def with_predicted_category(rows: DataFrame, model: TextModel) -> DataFrame:
    """``rows`` with the ``category`` of their ``description`` by the text classifier, and its ``confidence``.

    Equal normalised texts are predicted once; those without a letter or digit are Other with confidence 0.
    """
    rows = rows.withColumn("_text", text.normalize_text(F.col("description")))
    texts = rows.filter(F.col("_text") != "").select(F.md5("_text").alias("_tid"), F.col("_text").alias("text")).distinct()
    pred = model.predict(texts, "_tid")
    j = rows.join(pred.hint("merge"), F.md5(rows["_text"]) == pred["_tid"], "left")
    empty = F.col("_text") == ""
    return j.withColumns({"category": F.when(empty, "Other").otherwise(F.col("predicted")),
                          "confidence": F.when(empty, F.lit(0.0)).otherwise(F.col("probability"))}) \
        .drop("_text", "_tid", "predicted", "probability")


def classification_report(truth_and_prediction: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted averages.

    Input rows hold ``truth`` and ``prediction``.
    """
    tp = truth_and_prediction
    truth = tp.groupBy(F.col("truth").alias("class")).agg(F.count(F.lit(1)).alias("support"))
    pred = tp.groupBy(F.col("prediction").alias("class")).agg(F.count(F.lit(1)).alias("_pred"))
    hit = tp.filter(F.col("truth") == F.col("prediction")).groupBy(F.col("truth").alias("class")) \
        .agg(F.count(F.lit(1)).alias("_hit"))
    classes = truth.select("class").union(pred.select("class")).distinct()
    per = classes.join(truth, "class", "left").join(pred, "class", "left").join(hit, "class", "left") \
        .fillna(0, ["support", "_pred", "_hit"])
    precision = F.coalesce(F.try_divide(F.col("_hit"), F.col("_pred")), F.lit(0.0)).cast("double")
    recall = F.coalesce(F.try_divide(F.col("_hit"), F.col("support")), F.lit(0.0)).cast("double")
    per = per.withColumn("precision", precision).withColumn("recall", recall).withColumn(
        "f1", F.when(F.col("precision") + F.col("recall") > 0,
                     2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
        .otherwise(F.lit(0.0)))
    classes_out = per.select("class", "precision", "recall", "f1", F.col("support").cast("long").alias("support"))
    total = per.agg(F.sum("support").alias("_all"), F.sum("_hit").alias("_hits"), F.count(F.lit(1)).alias("_k"),
                    F.avg("precision").alias("_mp"), F.avg("recall").alias("_mr"), F.avg("f1").alias("_mf"),
                    (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("_wp"),
                    (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("_wr"),
                    (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("_wf"))
    acc = total.select(F.lit("accuracy").alias("class"), F.lit(None).cast("double").alias("precision"),
                       F.lit(None).cast("double").alias("recall"), (F.col("_hits") / F.col("_all")).alias("f1"),
                       F.col("_all").cast("long").alias("support"))
    macro = total.select(F.lit("macro avg").alias("class"), F.col("_mp").alias("precision"),
                         F.col("_mr").alias("recall"), F.col("_mf").alias("f1"),
                         F.col("_all").cast("long").alias("support"))
    weighted = total.select(F.lit("weighted avg").alias("class"), F.col("_wp").alias("precision"),
                            F.col("_wr").alias("recall"), F.col("_wf").alias("f1"),
                            F.col("_all").cast("long").alias("support"))
    return classes_out.unionByName(acc).unionByName(macro).unionByName(weighted)
