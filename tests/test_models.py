"""Models against closed forms, laws of the text and forest models, and the skew-safe rank."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow.operators import cleaning, models, regression, textmodel
from ledgerflow.operators.cleaning import iqr_bounds
from ledgerflow.operators.ordering import in_position, ordered_rank
from ledgerflow.plans import jobs
from ledgerflow.plans.defaults import AS_OF
from tests.helpers import folder


@pytest.fixture(scope="module")
def small():
    path = folder("sf0.01")
    if not os.path.isdir(path):
        pytest.skip("no tables")
    return path


def test_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(7)
    rows = []
    for key in range(3):
        x = rng.normal(size=(40, 3)) * [1, 10, 100]
        y = x @ [2.0, -0.5, 0.01] + 5 + rng.normal(size=40)
        rows += [(key, *map(float, xi), float(yi)) for xi, yi in zip(x, y)]
    df = spark.createDataFrame(rows, "k long, a double, b double, c double, y double")
    fit = regression.fit_linear(df, ["k"], ["a", "b", "c"], "y", alpha=1.0).toPandas().set_index("k")
    for key in range(3):
        part = np.array([r for r in rows if r[0] == key])
        b0, w = regression.pandas_ridge(part[:, 1:4], part[:, 4], 1.0)
        got = fit.loc[key]
        assert math.isclose(got["intercept"], b0, rel_tol=1e-6, abs_tol=1e-6)
        assert np.allclose([got["w_a"], got["w_b"], got["w_c"]], w, rtol=1e-6, atol=1e-8)
        resid = part[:, 4] - (b0 + part[:, 1:4] @ w)
        assert math.isclose(got["rmse"], float(np.sqrt(np.mean(resid ** 2))), rel_tol=1e-6)


def test_least_squares_minimum_norm_when_singular(spark):
    rows = [(1, float(d), 3.0, float(2 * d + 1)) for d in range(6)]  # weekday constant: singular design
    df = spark.createDataFrame(rows, "k long, day_num double, weekday double, y double")
    got = regression.fit_linear(df, ["k"], ["day_num", "weekday"], "y").first()
    assert math.isclose(got["w_day_num"], 2.0, abs_tol=1e-9)
    assert math.isclose(got["w_weekday"], 0.0, abs_tol=1e-9)
    assert math.isclose(got["intercept"], 1.0, abs_tol=1e-9)


def test_fits_without_null_keys_and_with_enough_rows(spark):
    """Rows made up for the test: a null key, a key with too few rows, one whose weights are too small, and one to fit."""
    sizes = {None: (9, 1), 1: (2, 5), 2: (6, 1), 3: (6, 2)}
    rows = [(key, float(d), 3.0 * d + 1, weight) for key, (days, weight) in sizes.items() for d in range(days)]
    df = spark.createDataFrame(rows, "k long, x double, y double, weight long")
    got = regression.fit_linear(df, ["k"], ["x"], "y", min_rows=3, enough=F.sum("weight") >= 10).collect()
    assert [(r.k, r.rows) for r in got] == [(3, 6)]
    assert math.isclose(got[0].w_x, 3.0) and got[0].rmse < 1e-9
    assert {r.k for r in regression.fit_linear(df, ["k"], ["x"], "y").collect()} == {1, 2, 3}


def test_predictions_fit_each_model_once(spark, small):
    """Predictions do not read the models' errors, which take a second pass over the rows."""
    for found in (jobs.model_category_spend(spark, small), jobs.backtest_category_spend(spark, small)):
        assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInPandas") == 1


def test_depletion_model_per_user(spark, small):
    feats = jobs.depletion_features(spark, small).toPandas()
    fit = jobs.train_depletion_model(spark, small).toPandas().set_index("user_id")
    cols = ["days_since_start", "weekday", "day_of_month", "month", "recent_avg"]
    for user, part in list(feats.groupby("user_id"))[:40]:
        if len(part) < 7:
            assert user not in fit.index
            continue
        b0, w = regression.pandas_ridge(part[cols].to_numpy(float), part["cumulative"].to_numpy(float), 1.0)
        got = fit.loc[user]
        assert math.isclose(got["intercept"], b0, rel_tol=1e-5, abs_tol=1e-4)
        assert np.allclose(got[["w_days", "w_weekday", "w_day_of_month", "w_month", "w_recent_avg"]].to_numpy(float),
                           w, rtol=1e-5, atol=1e-6)


def test_model_depletion_with_fixed_coefficients(spark):
    ledger = spark.createDataFrame(
        [(1, 1, "2024-01-01 10:00:00", 100.0), (1, 2, "2024-01-02 10:00:00", 100.0),
         (2, 3, "2024-01-01 10:00:00", 900.0)], "user_id long, row_id long, date string, amount double") \
        .withColumn("date", F.to_timestamp_ntz("date"))
    budgets = spark.createDataFrame([(1, 500.0), (2, 800.0)], "user_id long, budget double")
    coef = spark.createDataFrame([(1, 200.0, 50.0, 0.0, 0.0, 0.0, 0.0)],
                                 "user_id long, intercept double, w_days double, w_weekday double, "
                                 "w_day_of_month double, w_month double, w_recent_avg double")
    linear = spark.createDataFrame([(1, 3), (2, 0)], "user_id long, depletion_days long")
    out = {r["user_id"]: r for r in models.model_depletion(ledger, budgets, coef, linear).collect()}
    # c = 2 active-span days; t = 2 + i; prediction 200 + 50 t reaches 500 at t = 6, i = 4
    assert out[1]["method"] == "model" and out[1]["depletion_days"] == 4
    assert out[1]["curve"][:3] == [350.0, 400.0, 450.0] and len(out[1]["curve"]) == 14
    assert out[2]["method"] == "spent" and out[2]["depletion_days"] == 0 and out[2]["curve"] == []


def test_text_classifier_beats_majority_and_survives_reload(spark, small, tmp_path):
    out = jobs.train_category_model_tables(spark, small, str(tmp_path / "m")).toPandas()
    accuracy = (out["label"] == out["predicted"]).mean()
    assert accuracy > out["label"].value_counts(normalize=True).max()
    assert ((out["probability"] > 0) & (out["probability"] <= 1)).all()
    model = textmodel.TextModel.load(spark, str(tmp_path / "m" / "model"))
    texts = jobs.normalize_descriptions(spark, small).limit(50)
    again = model.predict(texts.select("phrase_id", "text"), "phrase_id").toPandas().set_index("phrase_id")
    first = out.set_index("phrase_id")
    common = first.index.intersection(again.index)
    assert (first.loc[common, "predicted"] == again.loc[common, "predicted"]).all()


def test_predictions_equal_the_fitted_regression(spark, small, tmp_path):
    jobs.train_category_model_tables(spark, small, str(tmp_path / "m"))
    model = textmodel.TextModel.load(spark, str(tmp_path / "m" / "model"))
    texts = jobs.normalize_descriptions(spark, small).select("phrase_id", "text") \
        .union(spark.createDataFrame([(-1, "zzz qqq"), (-2, "")], "phrase_id long, text string"))
    weights = textmodel.tfidf_weights(textmodel.terms(texts, "phrase_id", model.stop_words), model.vocabulary, "phrase_id")
    fitted = model.lr.transform(textmodel.vectors(weights, texts, "phrase_id", model.size)) \
        .select("phrase_id", "prediction", vector_to_array("probability").alias("all")).toPandas().set_index("phrase_id")
    found = model.predict(texts, "phrase_id").toPandas().set_index("phrase_id").loc[fitted.index]
    assert len(found) == texts.count()
    assert (found["predicted"] == fitted["prediction"].map(lambda k: model.labels[int(k)])).all()
    np.testing.assert_allclose(found["probability"], fitted["all"].map(max), rtol=1e-9)


def test_stratified_split_counts_and_stability(spark, small):
    split = jobs.stratified_split(spark, small).toPandas()
    for _, part in split.groupby("category"):
        assert (part["split"] == "test").sum() == math.ceil(len(part) / 4)
    phrases = jobs.normalize_descriptions(spark, small).repartition(3)
    again = textmodel.stratified_split(phrases).toPandas()
    merged = split.merge(again, on="phrase_id")
    assert (merged["split_x"] == merged["split_y"]).all()


def test_tfidf_matches_brute_force(spark, small):
    norm = jobs.normalize_descriptions(spark, small).toPandas()
    stop = set(textmodel.english_stop_words())
    docs = {}
    for pid, text in zip(norm["phrase_id"], norm["text"]):
        toks = [t for t in text.split(" ") if len(t) >= 2 and t not in stop]
        grams = toks + [" ".join(toks[i:i + n]) for n in (2, 3) for i in range(len(toks) - n + 1)]
        docs[pid] = pd.Series(grams, dtype=object).value_counts().to_dict() if grams else {}
    n = len(docs)
    df, total = {}, {}
    for counts in docs.values():
        for t, c in counts.items():
            df[t] = df.get(t, 0) + 1
            total[t] = total.get(t, 0) + c
    kept = sorted((t for t in df if 2 <= df[t] <= 0.8 * n), key=lambda t: (-total[t], t))[:2000]
    vocab = set(kept)
    expected = []
    for pid, counts in docs.items():
        w = {t: c * (math.log((1 + n) / (1 + df[t])) + 1) for t, c in counts.items() if t in vocab}
        norm2 = math.sqrt(sum(v * v for v in w.values()))
        expected += [(pid, t, v / norm2) for t, v in w.items()]
    got = jobs.tfidf_features(spark, small).toPandas()
    assert len(got) == len(expected)
    e = pd.DataFrame(expected, columns=["phrase_id", "term", "weight"]).merge(got, on=["phrase_id", "term"])
    assert len(e) == len(expected) and np.allclose(e["weight_x"], e["weight_y"])


@pytest.mark.parametrize("partitions", [1, 5, 16])
def test_ordered_rank_equals_row_number_with_a_hot_key(spark, partitions):
    # a third of the rows share key 0; enough rows that range bounds come from sampling
    n = 60000
    df = spark.range(n).select(F.col("id"), F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 997 + 1)
                               .alias("k"), (F.xxhash64("id") % 1000).alias("t"), (F.col("id") % 7).cast("double")
                               .alias("v")).repartition(partitions)
    got = ordered_rank(df, ["k"], ["t", "id"], running={"run": "v"}).toPandas().sort_values("id")
    w = Window.partitionBy("k").orderBy("t", "id")
    exp = df.select("id", (F.row_number().over(w) - 1).alias("position"),
                    F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run")).toPandas().sort_values("id")
    assert (got["position"].to_numpy() == exp["position"].to_numpy()).all()
    assert np.allclose(got["run"].to_numpy(), exp["run"].to_numpy())


def test_positions_come_with_rows_in_order_also_for_a_key_held_by_several_tasks(spark):
    rows = spark.range(60000).select("id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 997 + 1).alias("k"), (F.xxhash64("id") % 1000).alias("t"))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")  # so few rows would all come to one task
    try:
        got = in_position(rows, "k", ["t", "id"]).withColumn("task", F.spark_partition_id()).toPandas()
    finally:
        spark.conf.set(merging, before)
    assert got.query("k == 0")["task"].nunique() > 1
    assert got.equals(got.sort_values(["k", "t", "id"]).reset_index(drop=True))
    assert (got["position"] == got.groupby("k").cumcount()).all()


def test_no_task_of_the_ledger_holds_many_expenses_however_well_they_compress(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "TASK_ROWS", 100)
    # expenses made up for the test, all alike but for their user
    rows = spark.range(20000).selectExpr("id", "id % 500 as user_id", "timestamp_ntz'2025-01-01 10:00:00' as date", "double(id div 500 + 1) as amount",
                                         "'coffee' as description", "'Food' as category")
    whole = cleaning.build_ledger(rows, AS_OF, position=False)
    assert whole.count() == 20000 and whole.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 500


def test_approximate_quartiles_are_close_in_rank(spark, small):
    rows = jobs.read_table(spark, small, "expenses").filter("amount > 0 AND NOT isnan(amount)").select("id", "user_id", "amount")
    approx = iqr_bounds(rows, exact=False).toPandas().set_index("user_id")
    data = rows.toPandas()
    for user, part in data.groupby("user_id"):
        vals = np.sort(part["amount"].to_numpy())
        nrows = len(vals)
        for q, p in (("q1", 0.25), ("q3", 0.75)):
            lo, hi = np.searchsorted(vals, approx.loc[user, q], "left"), np.searchsorted(vals, approx.loc[user, q], "right") - 1
            # equal amounts share a range of ranks; the exact rank must lie within tolerance of it
            assert lo - 0.01 * nrows - 1 <= p * (nrows - 1) <= hi + 0.01 * nrows + 1


def test_category_labels_do_not_depend_on_case(spark, tmp_path):
    """Phrases made up for the test, a third of them labelled in small letters or padded."""
    words = {"Food": "pizza", "Travel": "taxi", "Bills": "rent"}
    rows = [(k, f"{words[c]} number {k}", (c, c.lower(), f" {c}")[k % 3 if k % 4 else 0]) for k, c in enumerate(list(words) * 40)]
    spark.createDataFrame(rows, "phrase_id long, description string, category string").write.parquet(str(tmp_path / "phrases.parquet"))
    found = jobs.train_category_model(spark, str(tmp_path)).toPandas()
    assert set(found["label"]) == set(found["predicted"]) == set(words)
    assert (found["label"] == found["predicted"]).all()


def test_the_classifier_is_fitted_in_as_many_tasks_as_run_at_once(spark, monkeypatch):
    fitted_on = []

    class Regression(textmodel.LogisticRegression):
        def fit(self, data):
            fitted_on.append(data)
            return super().fit(data)

    monkeypatch.setattr(textmodel, "LogisticRegression", Regression)
    words = ["coffee beans", "train ticket", "coffee cup", "bus ticket home"]
    rows = spark.createDataFrame([(i, words[i % 4], "Food" if i % 2 == 0 else "Transport") for i in range(80)], "_rid long, text string, category string")
    model = textmodel.train_text_model(rows.repartition(5 * spark.sparkContext.defaultParallelism))
    data = fitted_on[0]
    assert data.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    weights = textmodel.tfidf_weights(textmodel.terms(rows, "_rid", model.stop_words), model.vocabulary, "_rid")
    expected = textmodel.vectors(weights, rows.select("_rid"), "_rid", model.size).select("_rid", vector_to_array("features").alias("x"))
    found = data.select("_rid", vector_to_array("features").alias("x"))
    np.testing.assert_allclose(*(np.stack(d.orderBy("_rid").toPandas()["x"]) for d in (found, expected)), rtol=1e-12)


def test_no_task_of_the_category_regressors_holds_many_rows(spark, small, monkeypatch):
    ledger = jobs.ledger_table(spark, small)
    expected = models.train_category_regressors(ledger).orderBy("user_id", "category").toPandas()
    tasks = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(cleaning, "TASK_ROWS", ledger.count() // tasks)
    assert models.category_points(ledger).rdd.getNumPartitions() >= tasks
    found = models.train_category_regressors(ledger).orderBy("user_id", "category").toPandas()
    pd.testing.assert_frame_equal(found, expected, rtol=1e-6, atol=1e-6)
