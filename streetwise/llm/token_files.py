"""Token-id files in ORC: ids of whole documents, ordered by document id.

Each ORC file holds one range of document ids in ascending order.  ORC stores the
ids with its integer run-length encoding, its row index and the Bloom filter on
``doc_id`` let a reader skip stripes and row groups, and stripes are read in
parallel.

Columns: ``doc_id``; ``part``, the number of the range; ``part_start``, the ids
before the document within its range; ``n_tokens``; ``ids``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from streetwise.llm.word_tokens import word_encoder

FILE_SCHEMA = "doc_id bigint, part int, part_start bigint, n_tokens bigint, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, stripe_rows: int = 10_000) -> None:
    """Encode ``docs`` (doc_id, text; other columns are ignored) and write them as ORC below ``path``.

    Every document ends with ``end_id``, so a null or empty text has that id alone.
    Repeated document ids are kept, next to each other, ordered by text.  An empty
    table gives an empty folder of files.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                piece = batch.slice(at, 500)
                ids = [encoder.encode(t) + end for t in piece.column("text").to_pylist()]
                lengths = np.array([len(x) // 4 for x in ids], np.int64)
                offsets = np.concatenate([[0], np.cumsum(lengths)])
                yield pa.record_batch(
                    [
                        piece.column("doc_id"),
                        pa.array(np.full(len(ids), part, np.int32)),
                        pa.array(start + offsets[:-1]),
                        pa.array(lengths),
                        pa.ListArray.from_arrays(
                            pa.array(offsets.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), "<i4"))
                        ),
                    ],
                    names=["doc_id", "part", "part_start", "n_tokens", "ids"],
                )
                start += int(offsets[-1])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    pieces = texts.rdd.getNumPartitions()  # of the input, so that ranges do not grow with it
    many = pieces > int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        (texts.repartitionByRange(pieces, "doc_id") if many else texts.repartitionByRange("doc_id"))
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, FILE_SCHEMA)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.create.index", "true")
        .option("orc.row.index.stride", str(stripe_rows))
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files below ``path`` with ``start``, the ids of all documents before each one.

    Only one row per file range is summed up to find where each range starts.  These few rows
    go to every task, so the ids themselves are not shuffled.
    """
    files = spark.read.schema(FILE_SCHEMA).orc(path)
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    bases = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return files.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def token_digests(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of each document's ids as 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, ends = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return tokens.mapInArrow(digest, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
