"""Every stage of the corpus pipeline on odd rows: null and repeated ids, null texts, columns named like an operator's."""

from pyspark.sql import functions as F

import corpus_pipeline as pipeline

CLEAN = "The river rose overnight and the ferry stayed at its mooring until the water fell again"
OTHER = "Bakers on the square open before sunrise because their customers leave for work early"
LEAK = "one small step leads to another until the whole stair has been climbed"


def documents(spark, rows):
    columns = "doc_id long, text string, lang string, source string, n_chars long, score string, items long, secrets double, `row` int, `a.b` int"
    return spark.createDataFrame([(i, t, "en", None, len(t or ""), "s", 1, 0.5, k, k) for k, (i, t) in enumerate(rows)], columns)


def stage(name, spark, docs, folder):
    found = dict(pipeline.STAGES)[name](spark, docs, folder)
    assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in docs.schema]
    rows = found.orderBy("row").collect()
    assert all((r.score, r.items, r.secrets, r["a.b"]) == ("s", 1, 0.5, r["row"]) for r in rows)
    return rows


def test_language_stage_drops_what_has_no_language(spark, tmp_path):
    docs = documents(spark, [(1, CLEAN), (2, None), (3, ""), (4, "123 ..."), (None, OTHER)])
    assert [r["row"] for r in stage("language", spark, docs, str(tmp_path))] == [0, 4]


def test_language_stage_fills_in_the_language(spark, tmp_path):
    docs = documents(spark, [(1, CLEAN), (2, OTHER), (3, LEAK)]).withColumn("lang", F.when(F.col("row") < 2, F.col("lang")))
    assert [r.lang for r in stage("language", spark, docs, str(tmp_path))] == ["en"] * 3


def test_one_near_duplicate_stays_and_clean_documents_too(spark, tmp_path):
    docs = documents(spark, [(5, CLEAN), (7, CLEAN.upper()), (7, OTHER), (None, LEAK), (8, LEAK), (None, "Nothing like any other text here"), (9, None)])
    assert [r["row"] for r in stage("near_duplicates", spark, docs, str(tmp_path))] == [0, 2, 3, 5, 6]


def test_one_of_repeated_rows_stays(spark, tmp_path):
    docs = documents(spark, [(5, CLEAN), (5, CLEAN), (7, OTHER), (None, LEAK), (None, LEAK), (9, None), (9, None), (9, "")])
    found = stage("near_duplicates", spark, docs, str(tmp_path))
    assert sorted((str(r.doc_id), str(r.text)) for r in found) == sorted(
        [("5", CLEAN), ("7", OTHER), ("None", LEAK), ("9", "None"), ("9", "")])


def test_passages_and_secrets_are_cut_out(spark, tmp_path):
    spark.createDataFrame([("i", LEAK), (None, None)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents(spark, [(1, CLEAN), (2, f"{CLEAN}. {LEAK}. {OTHER}"), (3, LEAK), (None, None)])
    found = stage("decontamination", spark, docs, str(tmp_path))
    assert [r["row"] for r in found] == [0, 1, 3] and found[0].text == CLEAN
    assert "stair" not in found[1].text and CLEAN in found[1].text and OTHER in found[1].text and found[1].n_chars == len(found[1].text)
    secret = f"{CLEAN} password = hunter2hunter2"  # made up for the test
    found = stage("secrets", spark, documents(spark, [(1, CLEAN), (2, secret), (None, None)]), str(tmp_path))
    assert [r.text for r in found] == [CLEAN, f"{CLEAN} [secret]", None]
