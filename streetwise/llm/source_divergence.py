"""How far each source's vocabulary lies from that of the other sources of its language.

Every partition folds whole documents into hash stripes: for each language and term the
number of documents that hold it, and its occurrences by source.  A full table of stripes
is handed on, so memory stays bounded; stripes of one term are merged by key, and each
merged stripe gives the term's share of all divergences by itself.

Terms are runs of letters and of any characters beyond ASCII; only A to Z are lower-cased.
A null text, language or source counts as empty.  A term is kept in a language when at
least ``fewest_docs`` of its documents hold it.  With N occurrences of V kept terms, a
group gives a term that occurs c times p = 1 + floor(SCALE * (c + 1) / (N + V)), and p
diverges from q by floor((p - q)^2 / q).
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from streetwise.llm.tables import staged

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
SCALE = 1_000_000_000
STRIPES_SCHEMA = "lang string, term string, source string, n bigint"
VALUES_SCHEMA = "lang string, source string, part string, item string, value bigint"


def term_stripes(docs: DataFrame, most_terms: int = 200_000) -> DataFrame:
    """Stripes of each partition, one row for each entry: ``lang``, ``term``, ``source``, ``n`` occurrences.

    The entry without source counts the term's documents.  The empty term's entries tell
    which sources a language has, also those without any term.  A partition hands its
    stripes on whenever they hold more than ``most_terms`` terms.
    """

    def entries(stripes: dict[str, dict[str, dict[str | None, int]]]) -> Iterator[pa.RecordBatch]:
        for lang, terms in stripes.items():
            sizes = np.fromiter(map(len, terms.values()), np.int64, len(terms))
            names = pa.array(terms, pa.string()).take(pa.array(np.repeat(np.arange(len(terms)), sizes)))
            sources = pa.array([source for stripe in terms.values() for source in stripe], pa.string())
            counts = pa.array([n for stripe in terms.values() for n in stripe.values()], pa.int64())
            langs = pa.array([lang], pa.string()).take(pa.array(np.zeros(len(names), np.int64)))
            batch = pa.record_batch([langs, names, sources, counts], names=["lang", "term", "source", "n"])
            yield from (batch.slice(at, 50_000) for at in range(0, batch.num_rows, 50_000))

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes, held = defaultdict(dict), 0
        for batch in batches:
            for text, lang, source in zip(*(column.to_pylist() for column in batch.columns)):
                terms = stripes[lang]
                held += "" not in terms
                terms.setdefault("", {})[source] = 0
                for term, n in Counter(TERM.findall(text.translate(LOWER))).items():
                    stripe = terms.get(term)
                    if stripe is None:
                        terms[term] = {None: 1, source: n}
                        held += 1
                    else:
                        stripe[None] += 1
                        stripe[source] = stripe.get(source, 0) + n
                if held > most_terms:
                    yield from entries(stripes)
                    stripes.clear()
                    held = 0
        yield from entries(stripes)

    filled = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source"))
    return docs.select(*filled).mapInArrow(fold, STRIPES_SCHEMA)


def merge_stripes(stripes: DataFrame, fewest_docs: int) -> DataFrame:
    """One row for each language and kept term with ``counts``, its occurrences by source; and each language's empty term."""
    entries = stripes.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))
    has_source = F.col("source").isNotNull()
    merged = entries.groupBy("lang", "term").agg(
        F.collect_list(F.when(has_source, F.struct("source", "n"))).alias("counts"),
        F.max(F.when(~has_source, F.col("n"))).alias("n_docs"),
    )
    return merged.where((F.col("term") == "") | (F.col("n_docs") >= fewest_docs)).drop("n_docs")


def smoothed(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * (counts + 1) / totals), exact for totals up to 9e15: a long division in digits of a thousand."""
    quotient, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, totals)
        quotient = quotient * 1000 + digit
    return quotient + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)^2 / q) in whole numbers."""
    return (p - q) ** 2 // q


def term_values(merged: DataFrame, totals: dict[str, tuple[dict[str, int], np.ndarray]]) -> DataFrame:
    """What each merged stripe adds to the divergences, summed up for pairs of sources within a partition.

    ``totals`` gives for each language the places of its sources, and N + V by place, the
    language's own last.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = {lang: np.zeros((len(places), len(places)), np.int64) for lang, (places, _) in totals.items()}
        for batch in batches:
            langs, terms = np.array(batch.column("lang").to_pylist(), object), batch.column("term")
            stripes = batch.column("counts")
            for lang in dict.fromkeys(langs):
                places, total = totals[lang]
                names, width = list(places), len(places)
                rows = np.flatnonzero(langs == lang)
                for some in np.array_split(rows, -(-len(rows) * width // 100_000)):
                    own = stripes.take(pa.array(some))
                    row = np.repeat(np.arange(len(some)), own.value_lengths().to_numpy())
                    place = np.array([places[s] for s in own.flatten().field("source").to_pylist()], np.int64)
                    counts = np.zeros((len(some), width + 1), np.int64)
                    counts[row, place] = own.flatten().field("n").to_numpy()
                    counts[:, width] = counts.sum(axis=1)
                    p = smoothed(counts, total)
                    for at in range(width):
                        pairs[lang][at] += divergence(p[:, at : at + 1], p[:, :width]).sum(axis=0)
                    t, s = np.nonzero((counts[:, :width] > 0) & (p[:, :width] > p[:, width:]))
                    yield rows_of(lang, np.array(names, object)[s], "term", terms.take(pa.array(some[t])), divergence(p[t, s], p[t, width]))
        for lang, values in pairs.items():
            names = np.array(list(totals[lang][0]), object)
            s, other = np.nonzero(~np.eye(len(names), dtype=bool))
            yield rows_of(lang, names[s], "pair", pa.array(names[other], pa.string()), values[s, other])

    def rows_of(lang: str, sources: np.ndarray, part: str, items: pa.Array, values: np.ndarray) -> pa.RecordBatch:
        n = len(values)
        columns = [pa.array([lang] * n, pa.string()), pa.array(sources, pa.string()), pa.array([part] * n, pa.string()), items, pa.array(values)]
        return pa.record_batch(columns, names=["lang", "source", "part", "item", "value"])

    return merged.mapInArrow(emit, VALUES_SCHEMA)


def source_divergence(docs: DataFrame, fewest_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Ranked divergences of every source of ``docs`` (text, lang, source; other columns are ignored).

    ``part`` is ``pair`` for the divergence from each other source (``item``) of the language,
    summed over all kept terms, and ``term`` for the ``top_terms`` terms that the source
    uses most beyond the language as a whole.  Ranks start at 1 by value, ties by item.
    A source without terms diverges by what smoothing gives it, and by 0 where the
    language keeps no term.  Repeated rows count each; an empty table gives no rows.

    The sources of each language are listed on the driver.  The result holds a row for every
    two of them, so the list is small wherever the result can be written at all.
    """
    merged = staged(merge_stripes(term_stripes(docs), fewest_docs), "term-stripes")
    sums = merged.select("lang", "term", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("n"))
    sources = defaultdict(dict)
    for r in sums.orderBy("lang", "source").collect():
        sources[r.lang][r.source] = r.n
    kept = merged.where("term != ''")
    n_terms = {r.lang: r["count"] for r in kept.groupBy("lang").count().collect()}
    totals = {}
    for lang, by_source in sources.items():
        occurrences = np.array([*by_source.values(), sum(by_source.values())], np.int64)
        totals[lang] = ({source: at for at, source in enumerate(by_source)}, occurrences + n_terms.get(lang, 0))
    values = term_values(kept, totals)
    summed = values.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(W.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    top = values.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top_terms)
    return summed.withColumn("rank", rank).unionByName(top)
