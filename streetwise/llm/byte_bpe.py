"""Byte-level BPE over a whole corpus: every distinct pre-token is encoded once.

Texts are split into pre-tokens, which BPE never merges across.  A block of documents lists
its distinct pre-tokens and keeps the texts as positions in that list.  The lists of all
blocks are shuffled by word, each word is encoded once, and its ids return to the blocks that
asked, where they are put together by position.  Decoding looks each id up in the table of token
bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

# How texts are split before merging, as the rank files expect it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_ranks() -> str:
    """The byte-level rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=1)
def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def _encoding(path: str):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


def pack(numbers: np.ndarray) -> bytes:
    """Compressed 32-bit numbers; their lowest bytes come first, then the higher ones, which are mostly alike."""
    return zstandard.compress(np.ascontiguousarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """The numbers that ``pack`` was given."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, len(planes) // 4).T).view("<u4").ravel()


def lay_out(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``flat`` that begin at ``starts``, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


def _blocks(batches: Iterator[pa.RecordBatch], most_tokens: int) -> Iterator[tuple[int, list, list, list, dict]]:
    """Blocks of whole documents: number, document ids, pre-tokens per document, their codes, and all words by code.

    The same partition always gives the same blocks.
    """
    import regex

    split = regex.compile(PATTERN).findall
    number = TaskContext.get().partitionId() << 32
    ids, counts, codes, words, size = [], [], [], {}, 0
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            piece = batch.slice(at, 200)
            for doc_id, text in zip(piece.column("doc_id").to_pylist(), piece.column("text").to_pylist()):
                parts = split(text or "")
                for word in set(parts).difference(words):
                    words[word] = len(words)
                ids.append(doc_id)
                counts.append(len(parts))
                codes.append(np.fromiter(map(words.__getitem__, parts), np.uint32, len(parts)))
                size += len(parts)
            if size >= most_tokens:
                yield number, ids, counts, codes, words
                number, ids, counts, codes, words, size = number + 1, [], [], [], {}, 0
    if ids:
        yield number, ids, counts, codes, words


def encode_corpus(docs: DataFrame, ranks: str, block_tokens: int = 3_000_000) -> DataFrame:
    """``doc_id`` and ``ids``, the little-endian unsigned 32-bit token ids of each text, without special tokens.

    ``docs`` needs doc_id and text; other columns are ignored, and a null text is empty.  It is read twice and has
    to give its rows in the same partitions and order both times, as a stored table does.  A difference is noticed
    and raised as an error.
    """
    docs = docs.select("doc_id", "text")

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, _, _, codes, words in _blocks(batches, block_tokens):
            codes.clear()
            listed = iter(words)
            for at in range(0, len(words), 50_000):
                some = [w.encode("utf-8", "replace") for w in islice(listed, 50_000)]
                yield pa.record_batch(
                    [pa.array(np.full(len(some), number)), pa.array(np.arange(at, at + len(some), dtype=np.int32)), pa.array(some, pa.binary())],
                    names=["block", "code", "word"],
                )
            words.clear()  # else they would be held while the next block is gathered

    def encode_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _encoding(ranks).encode_ordinary
        last, last_ids = None, b""
        for frame in frames:
            ids = []
            for word in frame["word"]:  # sorted, so equal words follow each other
                if word != last:
                    last, last_ids = word, np.array(encode(word.decode()), "<u4").tobytes()
                ids.append(last_ids)
            made = pd.DataFrame({"block": frame["block"], "code": frame["code"], "ids": ids})
            rows = [
                (block, pack(part["code"]), pack(part["ids"].str.len() // 4), pack(np.frombuffer(b"".join(part["ids"]), "<u4")))
                for block, part in made.groupby("block")
            ]
            yield pd.DataFrame(rows, columns=["block", "codes", "sizes", "ids"])

    def keep_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, ids, counts, codes, words in _blocks(batches, block_tokens):
            packed = pack(np.concatenate(codes))
            columns = [pa.array([number]), pa.array([len(words)]), pa.array([ids], pa.list_(pa.int64())), pa.array([counts], pa.list_(pa.int32())), pa.array([packed])]
            codes.clear()
            words.clear()
            yield pa.record_batch(columns, names=["block", "n_words", "doc_ids", "counts", "codes"])

    def put_together(texts: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        block = texts.iloc[0]
        code, length, flat = (np.concatenate([np.zeros(0, "<u4"), *map(unpack, words[c])]) for c in ("codes", "sizes", "ids"))
        if len(texts) != 1 or len(code) != block["n_words"]:
            raise RuntimeError("the documents came in other partitions when they were read again")
        starts, lengths = np.zeros(len(code), np.int64), np.zeros(len(code), np.int64)
        starts[code], lengths[code] = np.cumsum(length, dtype=np.int64) - length, length
        tokens, at, made = unpack(block["codes"]), 0, []
        for n in block["counts"]:
            own = tokens[at : at + n]
            made.append(lay_out(flat, starts[own], lengths[own]).tobytes())
            at += n
        return pd.DataFrame({"doc_id": pd.array(block["doc_ids"], "Int64"), "ids": made})

    encoded = (
        docs.mapInArrow(list_words, "block bigint, code int, word binary")
        .repartition("word")
        .sortWithinPartitions("word")
        .mapInPandas(encode_words, "block bigint, codes binary, sizes binary, ids binary")
    )
    texts = docs.mapInArrow(keep_positions, "block bigint, n_words bigint, doc_ids array<bigint>, counts array<int>, codes binary")
    return texts.groupBy("block").cogroup(encoded.groupBy("block")).applyInPandas(put_together, "doc_id bigint, ids binary")


def decode_corpus(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``text_bytes``, the bytes that the ids stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = sorted(read_ranks(ranks), key=read_ranks(ranks).__getitem__)
        flat = np.frombuffer(b"".join(tokens), np.uint8)
        lengths = np.array([len(t) for t in tokens])
        starts = np.cumsum(lengths) - lengths
        for batch in batches:
            for at in range(0, batch.num_rows, 200):  # few texts at a time are held decoded
                piece = batch.slice(at, 200)
                ids = (np.frombuffer(i.as_buffer(), "<u4") for i in piece.column("ids"))
                texts = pa.array([lay_out(flat, starts[i], lengths[i]).tobytes() for i in ids], pa.binary())
                yield pa.record_batch([*piece.columns, texts], names=[*piece.schema.names, "text_bytes"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField("text_bytes", BinaryType())]))
