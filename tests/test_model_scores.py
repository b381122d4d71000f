"""Entries scored on arrival by saved models: versions, restarts and agreement with scoring all at once."""

import shutil

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.scoring import threshold_flag
from ledgerflow.plans import jobs
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming import entries, model_scores
from tests.helpers import assert_same_rows, folder


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models"))
    jobs.publish_models(spark, folder("sf0.001"), path)
    return path


def test_new_models_serve_from_the_next_batch_on(spark, models, tmp_path):
    table, out = str(tmp_path / "new_entries.parquet"), str(tmp_path / "out")
    rows = read_table(spark, folder("sf0.001"), "new_entries")
    rows.where("entry_id % 2 = 0").write.parquet(table)
    first = jobs.streaming_model_scores(spark, str(tmp_path), models, out).toPandas()
    assert set(first["model_version"]) == {"v000001"}

    shutil.copytree(f"{models}/v000001", f"{models}/{model_scores.next_version(spark, models)}")
    model_scores.publish(spark, models, model_scores.next_version(spark, models))
    rows.write.mode("append").parquet(table)  # the even ones come again
    both = jobs.streaming_model_scores(spark, str(tmp_path), models, out)
    assert_same_rows(both.where("entry_id % 2 = 0"), first)
    assert {r.model_version for r in both.where("entry_id % 2 = 1").collect()} == {"v000002"}

    valid = entries.validate(rows.dropDuplicates(["entry_id"])).where("reason is null")
    version = f"{models}/v000001"  # the second one is a copy
    at_once = model_scores.judge(model_scores.categorize(valid, version), version)
    assert_same_rows(both.drop("model_version"), at_once.toPandas())
    judged = both.join(valid.select("entry_id", "amount"), "entry_id")
    assert judged.where(threshold_flag(F.col("amount"), F.col("category"))[0] & ~F.col("is_anomaly")).isEmpty()
    assert judged.where("not (confidence between 0 and 1 and category_confidence between 0 and 1)").isEmpty()

    # A batch repeated after a stop keeps its models, though newer ones serve.
    sink = model_scores.scorer(spark, models, out)
    sink(entries.validate(rows.where("entry_id % 2 = 0").dropDuplicates(["entry_id"])), 0)
    assert_same_rows(spark.read.parquet(f"{out}/scored").drop("batch_id").where("entry_id % 2 = 0"), first)
