"""The corpus pipeline: from raw documents to packed training sequences.

Each stage reads what the stage before it kept.  All but the last return documents
with the columns they came with, whatever these are called.  Null and empty texts count as
documents without words: they stay unless the quality scorer rejects them, are no copies of
each other, and are packed as an end mark alone.  Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetwise.llm import packing, secret_scan, shingle_join, toxicity, weak_labels
from streetwise.llm.tables import read_table, staged
from streetwise.llm.word_tokens import default_tokenizer

TOXIC_FROM = 0.3
GOOD_FROM = 0.5


def unused(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models, fitted on the labelled ones, do not call toxic."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    score = unused(docs, "toxicity")
    return toxicity.with_toxicity(docs, model, score).where(F.col(score) < TOXIC_FROM).select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the scorer trained on weak labels calls good."""
    score = unused(docs, "quality")
    return weak_labels.score_quality(docs, weak_labels.fit_quality(docs), score).where(F.col(score) >= GOOD_FROM).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group linked by 80 percent of common five-word shingles."""
    groups = shingle_join.similar_groups(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret and ``n_chars`` counted anew where the text changed."""
    before = unused(docs, "text_before")
    masked = secret_scan.redact(docs.withColumn(before, F.col("text")))
    length = F.when(F.col("text") != F.col(before), F.length("text")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 2048 ids."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
