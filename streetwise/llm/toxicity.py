"""Toxicity scores from class-conditional Kneser-Ney models of expressions and of how words are spelled.

Two models, one fitted on toxic and one on ordinary documents, share their backoff counts.  An
expression is a word or a pair of neighbouring words: its discounted share among the class's own
expressions is topped up by its share among those of both classes, so a rare one hardly speaks for
either.  Words without such evidence of their own are spelled out: each letter and the end of the
word are predicted from the four letters before, and what the class has not shown backs off to counts
of shorter sequences in the words of all documents, labelled or not.

All counts stay in tables.  What the texts are scored with are the log ratios of both models for those
expressions and letters whose counts differ between the classes by more than chance.  The others hardly
move a score and count as 0.

The mean ratio of a document's words and those of its strongest ones are turned into a
probability by a logistic curve fitted on labelled rows that were not counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from streetwise.llm.tables import staged

WORD = re.compile(r"[^\W\d_]+")
DISCOUNT = 0.75
STRONGEST = 3
CLASSES = ("toxic", "ordinary")
NO_EVIDENCE = -30.0  # log odds of every text while labelled rows do not show both classes
BROADCAST_ROWS = 1_000_000  # labels up to this number go to the texts, which saves moving the texts
BEYOND_CHANCE = 23.9  # likelihood-ratio statistic that chance exceeds once in a million
LETTERS = 5  # of a window
BITS = 12  # for a letter; the scripts beyond them share codes, which sequences of letters still tell apart
SPELLING, WORDS, PAIRS = range(3)  # kinds of evidence
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Places(dict):
    """Words by place, in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        place = self[word] = len(self)
        return place


def read_words(texts: pd.Series) -> tuple[list[str], list[np.ndarray]]:
    """The distinct words of ``texts`` in lower case, and for each text the places of its words among them."""
    places = Places()
    read = [np.array([*map(places.__getitem__, WORD.findall((text or "").lower()))], np.int32) for text in texts]
    return list(places), read


def word_keys(words: list[str]) -> np.ndarray:
    """64-bit hashes of ``words``."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def pair_keys(keys: np.ndarray) -> np.ndarray:
    """64-bit hashes of each word with the next one, from the words' own."""
    mixed = (keys[:-1] ^ (keys[:-1] >> np.uint64(29))) * _MIX + keys[1:]
    return (mixed ^ (mixed >> np.uint64(31))) * _MIX


def letter_windows(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each letter and the end of each word with the four letters before it, and where each word's begin.

    A window is one number.  Before a word stand zeros, after it a space.
    """
    start = "\0" * (LETTERS - 1)
    units = np.frombuffer("".join(f"{start}{w} " for w in words).encode("utf-16-le", "surrogatepass"), "<u2").astype(np.uint64)
    codes = np.where(units < 1 << BITS, units, 1 + units % np.uint64((1 << BITS) - 1))
    packed = codes[LETTERS - 1 :].copy()
    for back in range(1, LETTERS):
        packed |= codes[LETTERS - 1 - back : len(codes) - back] << np.uint64(BITS * back)
    last = units[LETTERS - 1 :]
    ends = np.flatnonzero(last[last > 0] == ord(" "))
    return packed[last > 0], np.append(0, ends[:-1] + 1)


class Ratios:
    """A map from distinct 64-bit keys to numbers that is looked up for whole arrays at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.uint64(2**64 - 1))
        self.values = np.append(values[order], 0).astype(np.float32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values of ``keys``, 0 for those missing, and which are there."""
        at = np.searchsorted(self.keys, keys)
        there = self.keys[at] == keys
        return np.where(there, self.values[at], 0), there


@dataclass
class ToxicityModel:
    """Log likelihood ratios of expressions and of letters after the four before, and the weights of the curve."""

    expressions: Ratios
    letters: Ratios
    weights: np.ndarray


def document_features(texts: pd.Series, model: ToxicityModel) -> np.ndarray:
    """For each text a constant, the mean log ratio per word, and the ratios of the strongest words in falling order."""
    features = np.zeros((len(texts), 2 + STRONGEST))
    features[:, 0] = 1
    words, read = read_words(texts)
    if not words:
        return features
    keys, (windows, starts) = word_keys(words), letter_windows(words)
    spelled = np.add.reduceat(model.letters.find(windows)[0], starts)
    ratio, there = model.expressions.find(keys)
    alone = np.where(there, ratio, spelled)
    for row, at in zip(features, read):
        if len(at):
            own = alone[at]
            ratio, there = model.expressions.find(pair_keys(keys[at]))
            own[1:] = np.where(there, ratio, own[1:])
            top = np.sort(own if len(own) <= STRONGEST else np.partition(own, -STRONGEST)[-STRONGEST:])[::-1]
            row[1] = own.mean()
            row[2 : 2 + len(top)] = top
    return features


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, steps: int = 30) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton steps; the first column, a constant, is hardly held back."""
    ridge = penalty * np.diag([0.01] + [1.0] * (x.shape[1] - 1))
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge
        w -= np.linalg.solve(curve, x.T @ (p - y) + ridge @ w)
    return w


def count_evidence(docs: DataFrame) -> DataFrame:
    """Toxic and ordinary counts of words, pairs and letter windows by ``kind``, for ``docs`` (text, toxic 0, 1 or null).

    An expression is a word or a pair of neighbours, and counts once a document; those of a single document
    are left out.  A window counts once for each word and document.  Windows of documents without a label
    are listed too.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            words, read = read_words(frame["text"])
            if not words:
                continue
            keys, by_word, found = word_keys(words), np.zeros((2, len(words)), np.int64), ([], [])
            for toxic, at in zip(frame["toxic"], read):
                if toxic in (0, 1):
                    by_word[int(toxic), np.unique(at)] += 1
                    found[int(toxic)].append(np.unique(pair_keys(keys[at])))
            windows, starts = letter_windows(words)
            distinct, place = np.unique(windows, return_inverse=True)
            times = np.diff(starts, append=len(windows))
            n = [np.bincount(place, np.repeat(of_class, times)).astype(np.int64) for of_class in by_word]
            yield pd.DataFrame({"key": distinct.view(np.int64), "kind": SPELLING, "toxic": n[1], "ordinary": n[0]})
            used = by_word.any(axis=0)
            yield pd.DataFrame({"key": keys[used].view(np.int64), "kind": WORDS, "toxic": by_word[1, used], "ordinary": by_word[0, used]})
            for toxic, pairs in enumerate(found):
                if pairs:
                    pair, n = np.unique(np.concatenate(pairs), return_counts=True)
                    yield pd.DataFrame({"key": pair.view(np.int64), "kind": PAIRS, "toxic": n * toxic, "ordinary": n * (1 - toxic)})

    return (
        docs.select("text", "toxic")
        .mapInPandas(count, "key bigint, kind int, toxic bigint, ordinary bigint")
        .groupBy("key", "kind")
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
        .where((F.col("kind") == SPELLING) | (F.col("toxic") + F.col("ordinary") > 1))
    )


def discounted(count: Column, total: Column, kinds: Column, shorter: Column) -> Column:
    """Kneser-Ney probability: what is taken off the counts of ``kinds`` events goes to all by their ``shorter`` one."""
    left = F.when(total > 0, DISCOUNT * kinds / F.greatest(total, F.lit(1))).otherwise(1.0)
    return F.greatest(count - DISCOUNT, F.lit(0.0)) / F.greatest(total, F.lit(1)) + left * shorter


def telling_ratios(counts: DataFrame) -> DataFrame:
    """``key`` and log ``ratio`` of both models, where the classes' counts differ beyond chance.

    ``counts`` has key, ``shared``, the probability that both models back off to, and for toxic and ordinary
    documents the count, and the total and number of kinds of all events that it competes with.
    """
    n, both = F.col("toxic") + F.col("ordinary"), F.col("toxic_total") + F.col("ordinary_total")

    def surprise(c: str) -> Column:
        return F.when(F.col(c) > 0, 2 * F.col(c) * F.log(F.col(c) * both / (n * F.col(f"{c}_total")))).otherwise(0.0)

    def likelihood(c: str) -> Column:
        return discounted(F.col(c), F.col(f"{c}_total"), F.col(f"{c}_kinds"), F.col("shared"))

    telling = surprise("toxic") + surprise("ordinary") > BEYOND_CHANCE
    return counts.where(telling).select("key", F.log(likelihood("toxic") / likelihood("ordinary")).alias("ratio"))


def expression_ratios(counts: DataFrame) -> DataFrame:
    """``telling_ratios`` of words and pairs; the models share how often each occurs in both classes."""
    expressions = counts.where(F.col("kind") != SPELLING)
    totals = expressions.groupBy("kind").agg(
        *(F.sum(c).alias(f"{c}_total") for c in CLASSES), *(F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in CLASSES)
    )
    share = (F.col("toxic") + F.col("ordinary")) / (F.col("toxic_total") + F.col("ordinary_total"))
    return telling_ratios(expressions.join(F.broadcast(totals), "kind").withColumn("shared", share))  # a row for each kind


def last_letters(size: int) -> Column:
    """The last ``size`` letters of a window."""
    return F.col("key").bitwiseAND(F.lit((1 << BITS * size) - 1))


def letter_ratios(counts: DataFrame) -> DataFrame:
    """``telling_ratios`` of letters after the four before; the models share the counts of shorter sequences."""
    windows = counts.where(F.col("kind") == SPELLING)
    after_same = W.partitionBy(F.shiftright("key", BITS))  # at most a row for each letter
    levels = [windows]
    for size in range(LETTERS - 1, 0, -1):
        levels.append(levels[-1].groupBy(last_letters(size).alias("key")).agg(F.count("*").alias("n")))
    kinds, total = F.count("*").over(after_same), F.sum("n").over(after_same)
    shorter = levels.pop().withColumn("shared", discounted(F.col("n"), total, kinds, 1 / kinds)).select("key", "shared")
    for size in range(1, LETTERS):
        longer = levels.pop().withColumn("end", last_letters(size))
        longer = longer.join(shorter.withColumnRenamed("key", "end"), "end")
        if levels:
            shorter = longer.select("key", discounted(F.col("n"), total, kinds, F.col("shared")).alias("shared"))
    return telling_ratios(
        longer.select(
            "key",
            "shared",
            *CLASSES,
            *(F.sum(c).over(after_same).alias(f"{c}_total") for c in CLASSES),
            *(F.count_if(F.col(c) > 0).over(after_same).alias(f"{c}_kinds") for c in CLASSES),
        )
    )


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 4_000) -> ToxicityModel:
    """Fit on labelled documents: ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    Two thirds of the labelled rows, chosen by a hash of their id, are counted, however many there are.  Of
    the rest at most ``sample_rows`` of each class fit the logistic curve.  Rows with a null label count as
    unlabelled; without rows of both classes nothing speaks against any document, and all score almost 0.
    """
    share = F.pmod(F.xxhash64("doc_id", F.lit("share")), F.lit(3))
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic", share.alias("share"))
    counted, rest = known.where("share > 0").drop("share"), known.where("share = 0").drop("share")
    none = Ratios(np.zeros(0, np.uint64), np.zeros(0))
    model = ToxicityModel(none, none, np.array([NO_EVIDENCE] + [0.0] * (1 + STRONGEST)))
    n = {r["toxic"]: r["count"] for r in docs.select("doc_id").join(counted, "doc_id").groupBy("toxic").count().collect()}
    if len(n) < 2:
        return model

    labelled = F.broadcast(counted) if sum(n.values()) <= BROADCAST_ROWS else counted
    counts = staged(count_evidence(docs.select("doc_id", "text").join(labelled, "doc_id", "left")), "toxicity-counts")
    found = [ratios(counts).toPandas() for ratios in (expression_ratios, letter_ratios)]
    model.expressions, model.letters = (Ratios(f["key"].to_numpy(np.int64).view(np.uint64), f["ratio"].to_numpy()) for f in found)

    def examples(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"toxic": frame["toxic"], "x": list(document_features(frame["text"], model))})

    chosen = [rest.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows) for c in (1, 0)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    curve = sample.select("toxic", "text").mapInPandas(examples, "toxic int, x array<double>").toPandas()
    if curve["toxic"].nunique() == 2:
        model.weights = fit_logistic(np.array(curve["x"].tolist()), curve["toxic"].to_numpy(float))
        # The sample may hold another share of toxic rows than the labels do.
        drawn, whole = curve["toxic"].value_counts(), {r["toxic"]: r["count"] for r in rest.groupBy("toxic").count().collect()}
        model.weights[0] += np.log(whole[1] / drawn[1]) - np.log(whole[0] / drawn[0])
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """``docs`` with column ``name``, the probability that the text is toxic; a null or empty text gets the constant's."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(1 / (1 + np.exp(-np.clip(document_features(texts, model) @ model.weights, -30, 30))))

    return docs.withColumn(name, score("text"))


def is_held_out(doc_id: Column) -> Column:
    """Rows kept apart for judging the model: a fixed quarter of all ids."""
    return F.crc32(doc_id.cast("string")) % 4 == 2
