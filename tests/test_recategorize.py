"""Expenses filed under Other get the category learnt for their text, else the classifier's."""

from ledgerflow.functions import text
from ledgerflow.operators import textmodel
from ledgerflow.plans import jobs
from ledgerflow.sources.tables import read_table
from tests.helpers import assert_same_rows, folder


def test_recategorized_expenses(spark, tmp_path):
    path, out = folder("sf0.001"), str(tmp_path)
    found = jobs.recategorize_expenses(spark, path, out_path=out)
    other = jobs.ledger_table(spark, path).where("category = 'Other'").withColumn("text", text.normalize_text("description"))
    assert found.count() == other.count() > 0
    assert found.where("not confidence between 0 and 1 or (source = 'none') <> (category = 'Other' and confidence = 0)").isEmpty()
    named = found.join(other.select("row_id", "text"), "row_id")
    assert named.groupBy("text").agg({"category": "count"}).count() == named.select("text", "category", "confidence", "source").distinct().count()
    learnt = {r.description_pattern: (r.category, r.confidence) for r in jobs.learn_category_mappings(spark, path).collect()}
    for r in named.collect():
        says_nothing = r.text in ("", "unknown expense")
        assert r.source == ("none" if says_nothing else "mapping" if r.text in learnt else "model")
        assert r.source != "mapping" or (r.category, r.confidence) == learnt[r.text]

    before, after = read_table(spark, path, "expenses"), spark.read.parquet(f"{out}/expenses")
    changed = found.where("source <> 'none'").withColumnRenamed("row_id", "id")
    assert_same_rows(after.join(changed, "id", "left_anti"), before.join(changed, "id", "left_anti").toPandas())
    assert after.join(changed.select("id", changed["category"].alias("new")), "id").where("category <> new or updated_at <> timestamp_ntz '2025-12-31 23:59:59'").isEmpty()
    assert after.count() == before.count()


def test_growing_tables_are_not_sent_through_the_driver(spark):
    """Repeated texts compress so well that their tables look small enough to be broadcast."""
    ids = spark.createDataFrame([(k,) for k in range(20)], "phrase_id long")
    weights = ids.where("phrase_id > 0").selectExpr("phrase_id", "0 index", "1.0D weight")
    found = textmodel.vectors(weights, ids, "phrase_id", 1)
    assert sorted((r.phrase_id, r.features.numNonzeros()) for r in found.collect()) == [(k, min(k, 1)) for k in range(20)]
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_learnt_texts_are_not_sent_through_the_driver(spark):
    ids = spark.createDataFrame([(k,) for k in range(20)], "phrase_id long")
    patterns = ids.selectExpr("concat('text ', phrase_id) description_pattern", "'Food' category", "1.0D confidence")
    rows = ids.selectExpr("phrase_id row_id", "concat('Text ', phrase_id) description")
    known = textmodel.recategorize(rows, patterns, lambda others: others.selectExpr("*", "'Other' category", "0.0D confidence"))
    assert {(r.category, r.source) for r in known.collect()} == {("Food", "mapping")}
    assert "BroadcastHashJoin" not in known._jdf.queryExecution().executedPlan().toString()
