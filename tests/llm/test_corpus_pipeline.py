"""Which documents the stages of the corpus pipeline keep."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_language_stage(spark):
    rng = random.Random(3)
    words = "luma tiro besa nolu kari".split()  # an invented language
    rows = [(i, " ".join(rng.choices(words, k=40)), "aa" if i < 20 else None) for i in range(30)]
    odd = [(100, "12 !?", None), (101, None, None), (102, "luma", None)]
    foreign = [(200, "Обычный текст о погоде, о реке и о старом мосте. " * 3, None), (201, "".join(rng.choices("qwxzjvfgph", k=300)), None)]
    documents = spark.createDataFrame(rows + odd + foreign, "doc_id long, text string, lang string")

    def kept(docs):
        return {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}

    assert kept(documents) == {*range(30), 102}
    unlabelled = documents.selectExpr("doc_id", "text", "cast(null as string) as lang")
    assert kept(unlabelled) == {*range(30), 102, 200, 201}


def test_toxicity_stage_drops_what_counts_as_toxic(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(corpus_pipeline, "score_toxicity", lambda rows, id_col, text_col, known: rows.withColumn("score", F.col(text_col).cast("double")))
    documents = spark.createDataFrame([(1, "0.1"), (2, "0.29"), (3, "0.3"), (4, "0.45"), (5, "0.9")], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.not_toxic(spark, documents, str(tmp_path)).collect()} == {1, 2}
