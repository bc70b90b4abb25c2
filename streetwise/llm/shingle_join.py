"""Find all documents whose word shingles overlap almost entirely, and group the linked ones.

Documents are compared as sets of word shingles by their Jaccard similarity, exactly and
without comparing all pairs:

1. Equal sets are one node.
2. Each node cuts the space of shingles into more slices than two similar sets can differ
   in, so similar sets agree on at least one whole slice.  Nodes that share no slice with
   another one are done.
3. Of the others, similar ones share one of their rarest shingles.  Nodes with a rare shingle in
   common are linked to the most central of them where they are similar to it.  The groups of similar
   documents that arise are the columns of a token-group matrix: every part of a group keeps the
   union of its members' shingles.
4. A node that has a rare shingle in common with a foreign group is bounded against that union
   first.  Only when enough of its shingles occur there is the group opened and its members compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from streetwise.llm.tables import staged
from streetwise.operators.components import connected_components

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(31)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _SHIFT)) * _MIX
    return x ^ (x >> _SHIFT)


class WordHashes(dict):
    """64-bit hashes of words, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, words_each: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``text``; fewer words than a shingle make a single one."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(codes) - words_each + 1)
    mixed = np.full(n, min(len(codes), words_each), np.uint64)
    for k in range(min(len(codes), words_each)):
        mixed = _mix(mixed + codes[k : k + n])
    return np.unique(mixed)


def size_classes(n: int, percent: int) -> Iterator[tuple[int, int, int]]:
    """(upper end, slices, most differing shingles) of the size classes in which a set of ``n`` shingles meets similar ones.

    A set belongs to its own class, and to the next one if that holds sets similar to it.  The slices are
    more than any two similar sets of the class can differ in; the last number is how many shingles this
    set and a similar one can differ in at most.
    """
    low = 1
    while low <= n or 100 * n >= percent * low:
        high = low + max(low // 2, 6)
        if n < high:
            most = (100 - percent) * 2 * (high - 1) // (100 + percent)
            partner = min(high - 1, 100 * n // percent)
            differ = (100 - percent) * (n + partner) // (100 + percent)
            if differ:
                yield high, most + 2 + most // 6, differ
        low = high


def slice_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of slices of a set, so that two sets with a similarity of ``percent`` or more share one.

    With more non-empty slices than shingles can differ, one of them is equal in both sets.  That
    also holds for the largest ones alone, one more than can differ, which are the least likely
    to agree by chance.  Should a set have too few slices that are not empty, it is sliced anew in
    another way, until there are enough; the similar set that is content earlier finds it there.
    """
    if 100 * len(shingles) < percent * (len(shingles) + 1):
        return np.zeros(0, np.uint64)  # one shingle more or less is too much: only an equal set is similar
    keys = []
    for high, slices, differ in size_classes(len(shingles), percent):
        filled, way = 0, 0
        while filled <= differ and way < 64:
            salt = np.uint64(high * 64 + way)
            drawn = _mix(shingles ^ _mix(np.array([salt])))
            part = (drawn >> np.uint64(32)) % np.uint64(slices)
            order = np.argsort(part)
            starts = np.flatnonzero(np.diff(part[order], prepend=np.uint64(slices)))
            content = np.add.reduceat(_mix(drawn)[order], starts)
            found = _mix(content + (part[order][starts] << np.uint64(20)) + salt)
            sizes = np.diff(starts, append=len(part))
            keys.append(found[np.lexsort((found, -sizes))[: differ + 1]])
            filled, way = len(starts), way + 1
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _node(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes())


def document_nodes(docs: DataFrame, words_each: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``node``, a hash of the whole set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, nodes = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.uint64)
            for i, text in enumerate(batch.column("text")):
                shingles = shingle_set(text.as_py(), words_each, hashes)
                sizes[i], nodes[i] = len(shingles), _node(shingles)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(sizes), pa.array(nodes.view(np.int64))], names=["doc_id", "n_shingles", "node"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_shingles bigint, node bigint")


def node_slices(docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """``node`` and ``slice``, one row for each slice key of each document.

    They go straight into a shuffle: hashes do not compress, so reading the texts again is cheaper than storing them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                sets = [shingle_set(t, words_each, hashes) for t in batch.column("text").slice(at, 500).to_pylist()]
                keys = [slice_keys(s, percent) for s in sets]
                nodes = np.repeat(np.array([_node(s) for s in sets], np.uint64), [len(k) for k in keys])
                yield pa.record_batch(
                    [pa.array(nodes.view(np.int64)), pa.array(np.concatenate(keys).view(np.int64))], names=["node", "slice"]
                )

    return docs.select("text").mapInArrow(run, "node bigint, slice bigint")


def sets_of(docs: DataFrame, wanted: DataFrame, words_each: int, most_chunks: int = 4096) -> DataFrame:
    """``node`` and its ``shingles`` as binary, for the documents in ``wanted`` (doc_id, node), each once.

    Each task first leaves out documents by a Bloom filter of the wanted ids, so hardly any others are shuffled.
    The filter has ``most_chunks`` chunks of 4 KB at most; when that is too few, more documents pass and are shuffled.
    """
    chunk_bits = 1 << 15
    chunks = min(most_chunks, 1 + 16 * wanted.count() // chunk_bits)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(chunks * chunk_bits))
    filled = wanted.groupBy(F.floor(place / chunk_bits).alias("chunk")).agg(F.bitmap_construct_agg(place % chunk_bits).alias("bits"))
    table = np.zeros((chunks, chunk_bits // 8), np.uint8)
    for chunk, bits in filled.collect():
        table[chunk] = np.frombuffer(bits, np.uint8)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, filter_bytes = WordHashes(), table.ravel()
        for frame in frames:
            at = frame["place"].to_numpy()
            frame = frame[(filter_bytes[at >> 3] >> (at & 7)) & 1 == 1]
            sets = [shingle_set(t, words_each, hashes) for t in frame["text"]]
            nodes = np.array([_node(s) for s in sets], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": frame["doc_id"].to_numpy(), "node": nodes, "shingles": [s.tobytes() for s in sets]})

    likely = docs.where("doc_id is not null").select("doc_id", "text", place.alias("place"))
    sets = likely.mapInPandas(run, "doc_id bigint, node bigint, shingles binary")
    return sets.join(wanted, ["doc_id", "node"]).dropDuplicates(["doc_id", "node"]).select("node", "shingles")


def rare_shingles(sets: DataFrame, percent: int, most_frequent: int = 1 << 18) -> DataFrame:
    """So many of each set's rarest shingles that similar sets share one: node, shingle, ``at``, its rank, and the set's ``length``.

    Any order that is the same for all sets gives that guarantee.  This one puts the
    ``most_frequent`` shingles last, so passages that many documents quote do not bring them together.
    """

    def frequent(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values, n = np.unique(np.frombuffer(b"".join(frame["shingles"]), np.int64), return_counts=True)
            yield pd.DataFrame({"shingle": values[n > 1], "n": n[n > 1]})

    counted = sets.select("shingles").mapInPandas(frequent, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "shingle").limit(most_frequent).toPandas().sort_values("shingle")
    known, counts = np.append(top["shingle"].to_numpy(np.int64), np.iinfo(np.int64).max), np.append(top["n"].to_numpy(np.int64), 0)

    def rarest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            chosen, ranks, lengths = [], [], []
            for shingles in frame["shingles"]:
                own = np.frombuffer(shingles, np.int64)
                at = np.searchsorted(known, own)
                order = np.lexsort((own, np.where(known[at] == own, counts[at], 0)))
                chosen.append(own[order[: len(own) - -(-percent * len(own) // 100) + 1]])
                ranks.append(np.arange(len(chosen[-1])))
                lengths.append(len(own))
            if chosen:
                times = [len(c) for c in chosen]
                yield pd.DataFrame(
                    {
                        "node": np.repeat(frame["node"].to_numpy(), times),
                        "shingle": np.concatenate(chosen),
                        "at": np.concatenate(ranks),
                        "length": np.repeat(lengths, times),
                    }
                )

    return sets.mapInPandas(rarest, "node bigint, shingle bigint, at int, length int")


def may_be_similar(at: str, length: str, other_at: str, other_length: str, percent: int) -> Column:
    """Whether two sets can reach ``percent`` if the shingle they share at these ranks is their rarest common one."""
    most = F.least(F.col(length) - F.col(at), F.col(other_length) - F.col(other_at))
    return (100 + percent) * most >= percent * (F.col(length) + F.col(other_length))


def open_groups(probes: DataFrame, members: DataFrame, sets: DataFrame, percent: int, part_size: int = 256) -> DataFrame:
    """Links ``a``, ``b`` from each probing node to a similar member of the group it asks about.

    ``probes`` has (node, group), ``members`` (node, group).  Groups are handled in parts of about
    ``part_size`` members.  A part's members come first in the sorted stream of its rows, then any number
    of probes, so memory holds one part.  One link per part is enough to join a node to a group.
    """
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / part_size).cast("int").alias("parts"))
    asked = probes.select("group").distinct()
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    rows = (
        members.join(asked, "group", "left_semi").join(sizes, "group").select("group", part.alias("part"), F.lit(0).alias("asks"), "node")
    ).unionByName(
        probes.join(sizes, "group").select(
            "group", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(1).alias("asks"), "node"
        )
    )

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, nodes, owned, union, links = None, [], [], None, []
        for frame in frames:
            for group, number, asks, node, shingles in frame.itertuples(index=False, name=None):
                own = np.frombuffer(shingles, np.uint64)
                if (group, number) != current:
                    current, nodes, owned, union = (group, number), [], [], None
                if not asks:
                    nodes.append(node)
                    owned.append(own)
                    continue
                if not nodes:
                    continue
                if union is None:
                    union = np.unique(np.concatenate(owned))
                if 100 * _common(own, union) < percent * len(own):
                    continue
                for other, theirs in zip(nodes, owned):
                    small, large = sorted((len(own), len(theirs)))
                    if other == node or 100 * small < percent * large:
                        continue
                    both = _common(own, theirs)
                    if 100 * both >= percent * (small + large - both):
                        links.append((node, other))
                        break
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")
            links = []

    return (
        staged(rows, "asked-groups")  # of a known size, so the sets stay where they are if it is small
        .join(sets, "node")
        .select("group", "part", "asks", "node", "shingles")
        .repartition("group", "part")
        .sortWithinPartitions("group", "part", "asks", "node")
        .mapInPandas(compare, "a bigint, b bigint")
    )


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two sorted arrays of distinct values share."""
    if len(a) > len(b):
        a, b = b, a
    return int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum()) if len(a) else 0


def _roots(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` with the ``group`` that ``links`` put them in; the others are groups of their own."""
    return nodes.join(connected_components(links), "node", "left").withColumn("group", F.coalesce("root", "node")).drop("root")


def similar_groups(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least document id that links lead to.

    ``docs`` needs doc_id and text; other columns are ignored.  Documents are linked when their sets
    of ``words_each``-word shingles have a Jaccard similarity of ``percent`` or more.  Words are separated
    by ASCII white space, and A to Z count as lower case.  A document without words is linked with nothing.
    """
    known = staged(document_nodes(docs, words_each), "shingle-nodes")
    keyed = node_slices(docs, words_each, percent)
    together = W.partitionBy("slice")  # one shuffle, where a join with the shared slices would take two
    met = (
        keyed.select("node", F.min("node").over(together).alias("least"), F.max("node").over(together).alias("most"))
        .where("least < most")
        .select("node")
        .distinct()
    )
    first = staged(known.groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(met, "node"), "shingle-first")
    sets = staged(sets_of(docs, first, words_each), "shingle-sets")

    rare = staged(rare_shingles(sets, percent), "rare-shingles")
    # The set with the fewest rarer shingles of its own is the likeliest origin of the others.
    central = F.min(F.struct("at", "node", "length")).alias("central")
    common = rare.groupBy("shingle").agg(central, F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    buckets = staged(rare.join(common.select("shingle", "central"), "shingle"), "shared-shingles")
    wanted = buckets.select("node").distinct()

    near_central = may_be_similar("at", "length", "central.at", "central.length", percent)
    leaders = buckets.where(near_central).select("node", F.col("central.node").alias("group")).where("node != group").distinct()
    links = staged(open_groups(leaders, leaders.select(F.col("group").alias("node"), "group").distinct(), sets, percent), "links")
    grouped = staged(_roots(wanted, links), "groups")

    # What is left: rare shingles of nodes in different groups. The smaller group asks the larger one,
    # if the shingles from this one on could still be enough; rarer ones in common have rows of their own.
    sizes = grouped.groupBy("group").agg(F.count("*").alias("size"))
    placed = buckets.select("node", "shingle", "at", "length").join(grouped, "node").join(sizes, "group")
    rank = F.struct("size", "group")
    mixed = placed.groupBy("shingle").agg(F.min(rank).alias("low"), F.max(rank).alias("high")).where("low != high").select("shingle")
    undecided = staged(placed.join(mixed, "shingle"), "undecided")
    other = undecided.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("size", "group", "at", "length"))).distinct()
    probes = (
        undecided.join(other, "shingle")
        .where(F.struct("size", "group") < F.struct("other_size", "other_group"))
        .where(may_be_similar("at", "length", "other_at", "other_length", percent))
        .select("node", F.col("other_group").alias("group"))
        .distinct()
    )
    more = staged(open_groups(probes, grouped, sets, percent), "links")
    groups = _roots(wanted, links.unionByName(more))

    named = known.join(groups, "node", "left")
    named = named.withColumn("group", F.coalesce("group", "node"))
    least = named.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "group", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
