"""A text quality classifier that needs no hand-made labels.

Simple heuristics each vote on a document: good, bad, or nothing.  They overlap and err in
different ways.  Expectation-maximisation over the counts of all vote patterns estimates how
often each heuristic votes which way on good and on bad documents, and so how likely a document
with given votes is good.  These probabilities are the labels for a linear scorer over hashed
features of the text, which also judges what the heuristics miss.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 10
SYMBOLS = frozenset("#*$%&|<>{}\\^~")
SYMBOL, CAPITALS, NO_LETTER, ENDS = 1, 2, 4, 8
NO_VOTE, BAD, GOOD = 0, 1, 2
HEURISTICS = 6


class WordMarks(dict):
    """For each word a hash of its shape, with flags for symbols, capitals, no letters and a sentence's end."""

    def __missing__(self, word: str) -> int:
        if len(self) > 400_000:
            self.clear()
        core = word.rstrip(".,;:!?\"')")
        letters = any(map(str.isalpha, word))
        shape = "".join("a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else c for c in word[:1] + word[-3:])
        flags = (
            SYMBOL * (not SYMBOLS.isdisjoint(word))
            | CAPITALS * (len(core) > 1 and core.isupper())
            | NO_LETTER * (not letters)
            | ENDS * (word[-1] in ".!?")
        )
        value = self[word] = (zlib.crc32(shape.encode("utf-8", "replace")) << 4) | flags
        return value


def describe(text: str | None, marks: WordMarks) -> tuple[np.ndarray, list[int]]:
    """Hashed features of ``text``, of length one, and the votes of the heuristics.

    The features count the shapes of words and of pairs of neighbours, and repeated words.
    """
    words = (text or "").split()
    features = np.zeros(BUCKETS, np.float32)
    n = len(words)
    if not n:
        features[0] = 1
        return features, [NO_VOTE] * HEURISTICS
    codes = np.fromiter(map(marks.__getitem__, words), np.int64, n)
    shapes = codes >> 4
    again = sum(map(str.__eq__, words, words[1:]))
    features += np.bincount(shapes % (BUCKETS - 2) + 2, minlength=BUCKETS)
    features += np.bincount((shapes[:-1] * 31 + shapes[1:]) % (BUCKETS - 2) + 2, minlength=BUCKETS)
    features[1] = 2 * again
    features = np.sqrt(features / n)
    features /= np.linalg.norm(features)

    def share(flag: int) -> float:
        return np.count_nonzero(codes & flag) / n

    def vote(value: float, good_below: float, bad_above: float) -> int:
        return GOOD if value < good_below else BAD if value > bad_above else NO_VOTE

    long = n >= 40
    return features, [
        vote(share(SYMBOL), 0.03, 0.1),
        vote(share(CAPITALS), 0.05, 0.3),
        vote(share(NO_LETTER), 0.05, 0.2),
        vote(again / n, 0.05, 0.2),
        vote(-len(set(words)) / n, -0.35, -0.25) if long else NO_VOTE,
        vote(share(ENDS), 0.4, 0.6) if long else NO_VOTE,
    ]


def estimate_labellers(
    votes: np.ndarray, counts: np.ndarray, steps: int = 200, false_alarms: float = 0.005
) -> tuple[np.ndarray, np.ndarray]:
    """Class shares (bad, good) and ``p[class, heuristic, vote]``, by expectation-maximisation over vote patterns.

    It starts from the heuristics' word: a document with any bad vote is probably bad.  Where a heuristic
    does not vote it tells nothing, which ``p`` holds as 1.  Heuristics are written to be precise: each is
    taken to call at most a share of ``false_alarms`` of good documents bad.  Without that bound, a kind of bad
    document that only one heuristic knows would pass as a habit of good ones.
    """
    cast = np.stack([votes == v for v in (BAD, GOOD)], axis=2).astype(float)
    good = np.where((votes == BAD).any(axis=1), 0.1, 0.95)
    for _ in range(steps):
        weight = np.stack([1 - good, good]) * counts
        share = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        p = np.einsum("cn,nhv->chv", weight, cast) + 0.1
        p /= p.sum(axis=2, keepdims=True)
        p[1, :, 0] = np.minimum(p[1, :, 0], false_alarms)
        p[1, :, 1] = 1 - p[1, :, 0]
        p = np.concatenate([np.ones((2, votes.shape[1], 1)), p], axis=2)
        good = probability_good(votes, share, p)
    return share, p


def probability_good(votes: np.ndarray, share: np.ndarray, p: np.ndarray) -> np.ndarray:
    """How likely documents with these votes are good, heuristics taken as independent within a class."""
    heuristics = np.arange(votes.shape[1])
    log = np.log(share)[:, None] + np.log(p[:, heuristics, votes]).sum(axis=2)
    return 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))


def fit_linear(x: np.ndarray, y: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """Weights and, last, the constant of a logistic regression on labels between 0 and 1, by accelerated descent."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = y.astype(np.float32)
    w, ahead = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        new = ahead - np.float32(2) * (x.T @ (p - y) / np.float32(len(y)) + np.float32(penalty) * ahead)
        ahead = new + np.float32(step / (step + 3)) * (new - w)
        w = new
    return w


@dataclass
class QualityModel:
    """The scorer's weights with the estimates they come from."""

    weights: np.ndarray
    class_shares: np.ndarray
    vote_shares: np.ndarray


def fit_quality(docs: DataFrame, sample_rows: int = 8_000) -> QualityModel:
    """Fit on ``docs`` (text; other columns are ignored).

    The votes of all documents are counted; the scorer is trained on about ``sample_rows`` of them.
    An empty table gives a model that scores every text 0.5.
    """

    def patterns(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks = WordMarks()
        for frame in frames:
            votes = pd.Series(["".join(map(str, describe(t, marks)[1])) for t in frame["text"]], dtype=object)
            found = votes.value_counts()
            yield pd.DataFrame({"votes": found.index, "n": found.to_numpy()})

    def examples(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks = WordMarks()
        for frame in frames:
            made = [describe(t, marks) for t in frame["text"]]
            yield pd.DataFrame({"x": [x.tobytes() for x, _ in made], "votes": ["".join(map(str, v)) for _, v in made]})

    texts = docs.select("text")
    counted = texts.mapInPandas(patterns, "votes string, n bigint").groupBy("votes").agg(F.sum("n").alias("n")).toPandas()
    if counted.empty:
        return QualityModel(np.zeros(BUCKETS + 1), np.ones(2) / 2, np.ones((2, HEURISTICS, 3)))

    def digits(votes: pd.Series) -> np.ndarray:
        return np.array([list(map(int, v)) for v in votes]).reshape(-1, HEURISTICS)

    counted = counted.sort_values("votes")
    share, p = estimate_labellers(digits(counted["votes"]), counted["n"].to_numpy(float))
    sample = texts.sample(min(1.0, sample_rows / counted["n"].sum()), seed=1).mapInPandas(examples, "x binary, votes string").toPandas()
    if sample.empty:
        return QualityModel(np.zeros(BUCKETS + 1), share, p)
    x = np.frombuffer(b"".join(sample["x"]), np.float32).reshape(-1, BUCKETS)
    return QualityModel(fit_linear(x, probability_good(digits(sample["votes"]), share, p)), share, p)


def score_quality(docs: DataFrame, model: QualityModel, name: str = "quality") -> DataFrame:
    """``docs`` with column ``name``, the probability that its text is good. A null or empty text has its own feature."""
    weights, constant = model.weights[:-1].astype(np.float32), float(model.weights[-1])

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        marks = WordMarks()
        for texts in batches:
            raw = np.array([describe(t, marks)[0] @ weights for t in texts], float) + constant
            yield pd.Series(1 / (1 + np.exp(-np.clip(raw, -30, 30))))

    return docs.withColumn(name, score("text"))
