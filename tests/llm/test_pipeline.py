"""The corpus pipeline on documents made up for the test."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir
from tests.llm.rows import documents


def test_each_stage_takes_effect_and_keeps_the_columns(spark):
    root = data_dir("sf0.001")
    passage = spark.read.parquet(f"{root}/benchmark.parquet").first()["text"]
    clean = [r["text"] for r in spark.read.parquet(f"{root}/documents.parquet")
             .where("length(text) > 500").orderBy("doc_id").limit(2).collect()]
    texts = [clean[0], clean[0].replace(" the ", " The "), None, "12 34", passage, f"{clean[1]} write to a.b@c.example"]
    docs = documents(spark, texts)
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, root)
        if name != "pieces":
            assert out.schema.simpleString() == docs.schema.simpleString()
            docs = spark.createDataFrame(out.collect(), docs.schema)
        kept.append(sorted(r["doc_id"] for r in out.collect()))
    assert kept == [[0, 1, 4, 5], [0, 4, 5], [0, 5], [0, 5], [0, 5]]
    last = docs.where("doc_id = 5").first()
    assert last["text"].endswith("write to [EMAIL]") and last["n_chars"] == len(last["text"])


def test_one_row_of_each_group_stays_with_repeated_rows_and_null_ids(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in ("red", "green", "blue"))
    docs = documents(spark, [one, one, two, two, two, three, None, None]).withColumn(
        "doc_id", F.when(F.col("doc_id") < 2, 7).when(F.col("doc_id") == 4, 5).cast("long"))
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.schema.simpleString() == docs.schema.simpleString()
    rows = {(r["doc_id"], r["text"]) for r in kept.collect()}
    assert kept.count() == 4 and rows == {(7, one), (5, two), (None, three), (None, None)}


def test_documents_without_language_labels_stay(spark):
    docs = documents(spark, ["some words", None, "12 34", "", "日本語"]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.schema.simpleString() == docs.schema.simpleString()
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 4]


def test_the_whole_run_encodes_what_is_left(spark):
    root = data_dir("sf0.001")
    out = corpus_pipeline.run(spark, root)
    n = spark.read.parquet(f"{root}/documents.parquet").count()
    assert 0.5 * n < out.count() <= n
    assert out.where(~F.col("round_trip")).isEmpty()
