"""Encoding whole texts with a word-level BPE tokenizer file, one call per new word."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache


class WordEncoder(dict):
    """Encodes texts to token ids, remembering the ids of words already seen.

    The vocabulary drops white space and never merges across it, so the ids of a
    text are the ids of its space-separated words in order.  Natural text repeats
    its words, which makes a lookup per word far cheaper than encoding it again.  The
    vocabulary also lower-cases, and splits points and commas from letters and digits, so a
    new ASCII spelling of a known word is looked up too.
    About ``memory`` words are remembered.
    """

    def __init__(self, path: str, memory: int = 1_000_000):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.memory = memory

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.memory:
            self.clear()
        plain = word.rstrip(".,")
        if plain != word and plain[-1:].isascii() and plain[-1:].isalnum():
            ids = self[plain] + self[word[len(plain) :]]
        elif word.isascii() and word != word.lower():
            ids = self[word.lower()]
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` as unsigned 32-bit integers; none for null."""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder for a tokenizer file, loaded once per Python worker."""
    return WordEncoder(path)


def default_tokenizer() -> str:
    """The word-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
