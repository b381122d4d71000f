from pyspark.sql import functions as F

from ledgerflow.llm import fingerprints


def test_likeness_follows_shared_terms(spark):
    text = lambda a, b: " ".join(f"w{k}x" for k in range(a, b))
    rows = [(1, text(0, 200)), (2, text(0, 200).upper() + "."), (3, text(5, 200)), (4, text(100, 300)), (5, text(1000, 1200)),
            (6, None), (7, ""), (8, "日本 x " * 5000)]
    rows += [(k, "other") for k in range(9, 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    prints = fingerprints.fingerprints(docs, fingerprints.build_lexicon(docs), ["doc_id"])
    a, b = prints.toDF("a", "fa"), prints.toDF("b", "fb")
    near = {(r.a, r.b): r.near for r in a.join(b, F.lit(True)).withColumn("near", fingerprints.likeness(F.col("fa"), F.col("fb"))).collect()}
    assert len(near) == 29 ** 2 and near[1, 2] == near[6, 7] == near[8, 8] == 1.0
    assert 1 > near[1, 3] > near[1, 4] > near[1, 5] == 0.0
    assert all(0 <= x <= 1 for x in near.values())
    empty = docs.limit(0)
    assert fingerprints.fingerprints(empty, fingerprints.build_lexicon(empty), ["doc_id"]).count() == 0
