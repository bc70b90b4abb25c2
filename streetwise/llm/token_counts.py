"""Counting BPE tokens without making token ids.

A word's symbols stand in a linked list, and a heap holds the adjacent pairs that the
vocabulary can merge.  The pair of lowest rank is merged first, the leftmost of equals.
Every merge leaves one symbol less, so the count is the number of symbols at first minus
the number of merges.  The work grows with n log n of a word's length, however long it is.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONGEST_REMEMBERED = 64
PLAIN_WORD = re.compile(r"([A-Za-z]+)([.,;:!?]?)")


def count_merged(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Number of tokens that ``symbols`` end up as; the list is used up."""
    n = len(symbols)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    rank_at = [ranks.get(pair, -1) for pair in zip(symbols, symbols[1:])]  # of each symbol with the next one
    rank_at.append(-1)
    heap = [rank * n + i for i, rank in enumerate(rank_at) if rank >= 0]
    heapify(heap)
    left = n
    while heap:
        rank, i = divmod(heappop(heap), n)
        if rank_at[i] != rank:
            continue  # one of the two has merged with another neighbour meanwhile
        left -= 1
        j = after[i]
        symbols[i] = merged = symbols[i] + symbols[j]
        after[i] = k = after[j]
        rank_at[i] = rank_at[j] = -1
        if k < n:
            before[k] = i
            if (rank := ranks.get((merged, symbols[k]), -1)) >= 0:
                rank_at[i] = rank
                heappush(heap, rank * n + i)
        if (h := before[i]) >= 0:
            rank_at[h] = rank = ranks.get((symbols[h], merged), -1)
            if rank >= 0:
                heappush(heap, rank * n + h)
    return left


class TokenCounter(dict):
    """Token counts of words, by a tokenizer file whose vocabulary never merges across white space.

    Special tokens that a text spells out count as one token each, as the tokenizer's
    defaults have it.  About ``memory`` words are remembered, and as many of their parts.
    """

    def __init__(self, path: str, memory: int = 1_000_000):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        tokenizer = Tokenizer.from_file(path)
        self.normalize = tokenizer.normalizer.normalize_str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(spec["model"]["merges"])}
        self.word_end = spec["model"]["end_of_word_suffix"] or ""
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.parts: dict[str, int] = {}
        self.memory = memory

    def __missing__(self, word: str) -> int:
        if plain := PLAIN_WORD.fullmatch(word):  # the usual case needs no normalizer to find its parts
            count = self.part(plain[1].lower()) + (self.part(plain[2]) if plain[2] else 0)
        else:
            texts = self.special.split(word)
            count = len(texts) - 1
            for text in filter(None, texts):
                count += sum(self.part(part) for part, _ in self.split(self.normalize(text)))
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= self.memory:
                self.clear()
            self[word] = count
        return count

    def part(self, part: str) -> int:
        """Tokens of one pre-token."""
        count = self.parts.get(part)
        if count is None:
            count = count_merged([*part[:-1], part[-1] + self.word_end], self.ranks)
            if len(part) <= LONGEST_REMEMBERED:
                if len(self.parts) >= self.memory:
                    self.parts.clear()
                self.parts[part] = count
        return count

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; none for null."""
        return sum(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """The counter for a tokenizer file, loaded once per Python worker."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs`` (doc_id, text; other columns are ignored).

    A null or empty text has neither bytes nor tokens.  Repeated rows are counted each,
    and an empty table gives no rows.
    """

    @F.pandas_udf("bigint")
    def tokens(texts: pd.Series) -> pd.Series:
        return texts.map(token_counter(tokenizer).count)

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return docs.select("doc_id", n_bytes.alias("n_bytes"), tokens("text").alias("n_tokens"))
