"""The stages of the corpus pipeline, each on small rows with odd values and columns named like the stages' own."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, n_chars int, toxicity string, quality string, text_before string, node int"


def documents(spark, texts):
    rows = [(i, t, None if t is None else len(t), "mine", "mine", "mine", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_filters_return_rows_as_they_came(spark, root):
    known = spark.read.parquet(f"{root}/documents.parquet").join(spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("quality").alias("good")), "doc_id")
    docs = known.select("doc_id", "text", "n_chars", *(F.lit("mine").alias(c) for c in ("toxicity", "Quality", "text_before")), "good")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_low_quality):
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns and kept.exceptAll(docs).count() == 0
        assert kept.where("toxicity = 'mine' and Quality = 'mine'").count() == kept.count() > 0
        assert stage(spark, docs.limit(0), root).count() == 0
    right = corpus_pipeline.drop_low_quality(spark, docs, root).agg(F.avg("good")).first()[0]
    assert right > docs.agg(F.avg("good")).first()[0]


def test_one_document_of_each_group_stays(spark, root):
    words = [f"w{i}" for i in range(60)]
    near = " ".join([*words[:59], "other"])
    docs = documents(spark, [None, None, "", " ".join(words), "something else", near, " ".join(words), " ".join(words[:30])])
    kept = corpus_pipeline.drop_near_copies(spark, docs, root)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4, 7]
    assert kept.exceptAll(docs).count() == 0
    assert corpus_pipeline.drop_near_copies(spark, docs.limit(0), root).count() == 0


def test_secrets_are_masked_and_lengths_follow(spark, root):
    docs = documents(spark, [None, "", "nothing here", "password = hunter2hunter2 and more"])  # made up
    masked = {r.doc_id: r for r in corpus_pipeline.mask_secrets(spark, docs, root).collect()}
    assert [(masked[i].text, masked[i].n_chars) for i in range(4)] == [(None, None), ("", 0), ("nothing here", 12), ("[secret] and more", 17)]
    assert all(r.text_before == "mine" for r in masked.values())


def test_every_kept_document_is_packed(spark, root):
    docs = documents(spark, [None, "", "some words", "more words " * 3000])
    pieces = corpus_pipeline.pack_sequences(spark, docs, root).groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).collect()
    assert {r.doc_id for r in pieces} == {0, 1, 2, 3} and all(r.n == r["all"] for r in pieces)
    assert corpus_pipeline.pack_sequences(spark, docs.limit(0), root).count() == 0
