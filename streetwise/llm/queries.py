"""The corpus jobs as functions of a session and a folder of input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetwise.llm import byte_bpe, neighbours, packing, quality_rules, secret_scan, shingle_join, source_divergence, token_counts, token_files, toxicity, weak_labels
from streetwise.llm.tables import read_table
from streetwise.llm.word_tokens import default_tokenizer
from streetwise.session import new_run_dir


TOXIC_FROM = 0.3


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by models fitted on the labelled rows that are not held out."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = toxicity.is_held_out(F.col("doc_id"))
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return toxicity.with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts of secrets by kind for every document, with their places."""
    found = secret_scan.find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(secret_scan.span_list(of("assign", "access", "hex")).cast("binary"), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("secrets")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    rows = read_table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(rows, rows.where(F.col("vec_id") % 20 == 0), k=20)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.judge_documents(read_table(spark, root, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejected_by",
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 2048 ids."""
    return packing.pack_documents(read_table(spark, root, "documents"), default_tokenizer())


def byte_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with byte-level BPE, decode it again and summarise both."""
    ranks = byte_bpe.default_ranks()
    encoded = byte_bpe.encode_corpus(read_table(spark, root, "documents"), ranks)
    return byte_bpe.decode_corpus(encoded, ranks).select(
        "doc_id",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text_bytes", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by the scorer trained on weak labels; ``kept`` from a half up."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = weak_labels.score_quality(docs, weak_labels.fit_quality(docs))
    return scored.select("doc_id", F.col("quality").alias("score"), (F.col("quality") >= 0.5).alias("kept"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by 85 percent or more of common four-word shingles."""
    return shingle_join.similar_groups(read_table(spark, root, "documents"), words_each=4, percent=85)


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token-id files, read them back and summarise each document's ids."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), path, default_tokenizer(), end_id=2)
    return token_files.token_digests(token_files.read_token_files(spark, path))


def source_divergences(spark: SparkSession, root: str) -> DataFrame:
    """How far each source's words lie from those of every other source of its language, and which words make it so."""
    return source_divergence.source_divergence(read_table(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training sequence of 2048 tokens."""
    counted = token_counts.count_tokens(read_table(spark, root, "documents"), default_tokenizer())
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)
