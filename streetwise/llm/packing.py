"""Harmonic packing of documents into training sequences of a fixed capacity.

Documents are cut into pieces whose lengths fall into reciprocal-capacity classes:
class ``k`` holds lengths in (capacity / (k+1), capacity / k], and ``k`` pieces of it
fill one sequence.  Cutting at halves of the capacity makes most pieces exactly
capacity / k long, so their sequences have no padding; only the short last piece of a
document keeps its odd length, in a class where at most a small share of a sequence
is lost.  A class needs no knowledge of any other piece, so workers pack
independently.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetwise.llm.word_tokens import word_encoder

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
PACKED_SCHEMA = PIECE_SCHEMA + ", sequence_id bigint, offset bigint"


def cut_lengths(n: int, capacity: int, shortest_cut: int) -> list[int]:
    """Piece lengths of a document of ``n`` ids: whole sequences, then halves down to ``shortest_cut``, then the rest."""
    lengths, size = [capacity] * (n // capacity), capacity
    rest = n % capacity
    while size > shortest_cut:
        size //= 2
        if rest >= size:
            lengths.append(size)
            rest -= size
    return lengths + [rest] * (rest > 0)


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, shortest_cut: int = 128) -> DataFrame:
    """Encode ``docs`` (doc_id, text; other columns are ignored), append ``end_id`` and cut each document.

    A null or empty text is the end id alone.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):  # few texts at a time stay in the processor's cache
                part = batch.slice(at, 500)
                n_pieces, starts, lengths, sums, sizes = [], [], [], [], []
                for text in part.column("text").to_pylist():
                    ids, start = encoder.encode(text) + end, 0
                    cuts = cut_lengths(len(ids) // 4, capacity, shortest_cut)
                    for n in cuts:
                        starts.append(start)
                        sums.append(zlib.crc32(ids[4 * start : 4 * (start + n)]))
                        start += n
                    lengths += cuts
                    n_pieces.append(len(cuts))
                    sizes.append(start)
                rows = pa.array(np.repeat(np.arange(len(sizes)), n_pieces))
                columns = [part.column("doc_id").take(rows), *(pa.array(c, pa.int64()) for c in (starts, lengths, sums)), pa.array(sizes, pa.int64()).take(rows)]
                yield pa.record_batch(columns, names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(pieces, PIECE_SCHEMA)


def pack_worker(pieces: Iterator[tuple], capacity: int) -> Iterator[list[tuple]]:
    """Sequences, as lists of pieces, from a stream of (doc_id, start, length, ...) pieces.

    A class's sequence is complete with its ``k``-th piece.  What is left in unfinished
    sequences at the end, less than one sequence a class, is put together largest first.
    """
    open_bins: dict[int, list[tuple]] = defaultdict(list)
    for piece in pieces:
        k = capacity // piece[2]
        open_bins[k].append(piece)
        if len(open_bins[k]) == k:
            yield open_bins.pop(k)
    left = sorted((p for members in open_bins.values() for p in members), key=lambda p: -p[2])
    while left:
        room, taken, kept = capacity, [], []
        for piece in left:
            if piece[2] <= room:
                taken.append(piece)
                room -= piece[2]
            else:
                kept.append(piece)
        yield taken
        left = kept


def pack(pieces: DataFrame, capacity: int, workers: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and its ``offset`` there, in ``workers`` independent shares.

    Sequence ids are unique, not consecutive.  The shares depend on the pieces alone,
    so a task that is run again packs the same sequences.
    """

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence_id = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        stream = (piece for frame in frames for piece in frame.itertuples(index=False, name=None))
        for members in pack_worker(stream, capacity):
            offset = 0
            for piece in members:
                rows.append((*piece, sequence_id, offset))
                offset += piece[2]
            sequence_id += 1
            if len(rows) > 20_000:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    columns = [c.split()[0] for c in PACKED_SCHEMA.split(", ")]
    return (
        pieces.repartition(workers, "doc_id", "start")
        .sortWithinPartitions("doc_id", "start", "length", "ids_crc32")
        .mapInPandas(assign, PACKED_SCHEMA)
    )


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048, docs_per_worker: int = 50_000
) -> DataFrame:
    """Encode, cut and pack ``docs`` into sequences of at most ``capacity`` ids; an empty table gives no rows.

    Repeated rows are packed as often as they occur.
    """
    workers = max(1, -(-docs.count() // docs_per_worker))
    return pack(document_pieces(docs, tokenizer, end_id, capacity), capacity, workers)
