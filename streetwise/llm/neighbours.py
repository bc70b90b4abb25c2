"""Approximate nearest neighbours with a hierarchical navigable small-world graph per shard.

Vectors are dealt to shards of bounded size by a hash of their id.  Each shard is a stack of
graphs over ever fewer vectors, held as flat neighbour arrays.  A search descends from the
sparsest graph and widens in the last one; many queries take their steps together as array
operations.  Every query searches every shard, and the shards' results are merged.

Nearness is the inner product.  Inside a shard each vector gets one more component that brings
all to the same length, which makes the largest inner product the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from streetwise.llm.tables import staged

LINKS = 16  # neighbours of a vector in the sparse graphs; twice as many in the last one
BATCH = 512


def _best(similar: np.ndarray, n: int) -> np.ndarray:
    """Columns of the ``n`` largest values in each row, in falling order."""
    if similar.shape[1] > n:
        chosen = np.argpartition(-similar, n - 1, axis=1)[:, :n]
    else:
        chosen = np.broadcast_to(np.arange(similar.shape[1]), similar.shape)
    order = np.argsort(-np.take_along_axis(similar, chosen, 1), axis=1, kind="stable")
    return np.take_along_axis(chosen, order, 1)


def search_layer(
    vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int, at_once: int = 4
) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` most similar vectors found for each query, with their inner products, best first.

    ``entries`` holds start nodes per query.  In every step each query expands the ``at_once`` best nodes it
    has not looked behind yet, until its ``width`` best are all expanded.  Missing results are -1.
    """
    rows = np.arange(len(queries))[:, None]
    missing = len(links)
    known = np.zeros((len(queries), missing + 1), bool)
    known[:, missing] = True
    ids = np.full((len(queries), width), missing)
    near = np.full((len(queries), width), -np.inf, np.float32)
    done = np.zeros((len(queries), width), bool)
    fresh = np.sort(np.where(entries < 0, missing, entries), axis=1)
    while True:
        new = ~known[rows, fresh]
        new[:, 1:] &= fresh[:, 1:] != fresh[:, :-1]
        known[rows, fresh] = True
        similar = np.einsum("qnd,qd->qn", vectors[np.where(new, fresh, 0)], queries)
        similar[~new] = -np.inf
        ids, near = np.hstack([ids, fresh]), np.hstack([near, similar])
        done = np.hstack([done, np.zeros(fresh.shape, bool)])
        chosen = _best(near, width)
        ids, near, done = (np.take_along_axis(a, chosen, 1) for a in (ids, near, done))
        waiting = np.where(done | np.isinf(near), -np.inf, near)
        if np.isinf(waiting).all():
            return np.where(np.isinf(near), -1, ids), near
        nodes = _best(waiting, at_once)
        idle = np.isinf(np.take_along_axis(waiting, nodes, 1))
        done[rows, nodes] = True
        behind = links[np.where(idle, 0, np.minimum(np.take_along_axis(ids, nodes, 1), missing - 1))]
        behind = np.where(idle[:, :, None] | (behind < 0), missing, behind)
        fresh = np.sort(behind.reshape(len(queries), -1), axis=1)


def diverse(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of the ``candidates`` (-1: none) of each node that are closer to it than to one another.

    Such links lead in all directions, also out of a dense cluster.  Free places go to the nearest others.
    """
    similar = np.einsum("qnd,qd->qn", vectors[candidates], vectors[nodes])
    similar[(candidates < 0) | (candidates == nodes[:, None])] = -np.inf
    order = _best(similar, min(candidates.shape[1], 3 * n))
    candidates, similar = np.take_along_axis(candidates, order, 1), np.take_along_axis(similar, order, 1)
    among = np.matmul(vectors[candidates], vectors[candidates].transpose(0, 2, 1))
    taken = np.zeros(candidates.shape, bool)
    closest = np.full(candidates.shape, -np.inf, np.float32)
    for k in range(candidates.shape[1]):
        take = (similar[:, k] > closest[:, k]) & (taken.sum(axis=1) < n)
        taken[:, k] = take
        closest = np.where(take[:, None], np.maximum(closest, among[:, k]), closest)
    rank = np.where(np.isinf(similar), -np.inf, similar + np.where(taken, 4 * np.abs(similar).max(initial=1, where=~np.isinf(similar)), 0))
    order = _best(rank, n)
    chosen = np.where(np.isinf(np.take_along_axis(rank, order, 1)), -1, np.take_along_axis(candidates, order, 1))
    return np.pad(chosen, ((0, 0), (0, n - chosen.shape[1])), constant_values=-1)


def link_layer(vectors: np.ndarray, above: list[np.ndarray], size: int, n: int, width: int) -> np.ndarray:
    """Neighbour array of the graph over the first ``size`` vectors; ``above`` are the sparser graphs, sparsest first."""
    links = np.full((size, n), -1, np.int32)
    done = 0
    while done < size:
        batch = np.arange(done, min(size, done + max(64, min(BATCH, done))))
        own = np.broadcast_to(batch, (len(batch), len(batch)))
        own = np.take_along_axis(own, _best(vectors[batch] @ vectors[batch].T, min(len(batch), n)), 1)
        found = own
        if done:
            entries = descend(vectors, above, vectors[batch])
            entries = np.where(entries < done, entries, 0)
            found = np.hstack([search_layer(vectors, links[:done], vectors[batch], entries, width)[0], own])
        links[batch] = diverse(vectors, batch, found, n)
        # Link back, and let nodes with too many neighbours choose among them anew.
        source, target = np.repeat(batch, n), links[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        offered = np.full((len(nodes), min(int(counts.max(initial=1)), 4 * n)), -1)
        place = np.arange(len(target)) - np.repeat(first, counts)
        fits = place < offered.shape[1]
        offered[np.repeat(np.arange(len(nodes)), counts)[fits], place[fits]] = source[fits]
        offered[(offered[:, :, None] == links[nodes][:, None, :]).any(axis=2)] = -1
        links[nodes] = diverse(vectors, nodes, np.hstack([links[nodes], offered]), n)
        done = int(batch[-1]) + 1
    return links


def descend(vectors: np.ndarray, above: list[np.ndarray], queries: np.ndarray, width: int = 8) -> np.ndarray:
    """Start nodes for ``queries``: what the sparser graphs hold nearest to them."""
    entries = np.zeros((len(queries), 1), np.int64)
    for links in above:
        entries = search_layer(vectors, links, queries, entries, width, at_once=2)[0]
    return entries


def build_graphs(vectors: np.ndarray, width: int = 64) -> list[np.ndarray]:
    """Neighbour arrays from the sparsest graph to the one over all ``vectors``; each covers ``LINKS`` times as many."""
    sizes = [len(vectors)]
    while sizes[-1] > 4 * LINKS:
        sizes.append(sizes[-1] // LINKS)
    graphs: list[np.ndarray] = []
    for size in reversed(sizes):
        graphs.append(link_layer(vectors, graphs, size, 2 * LINKS if size == len(vectors) else LINKS, width))
    return graphs


def level_lengths(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` with one more component that gives all of them the length of the longest."""
    squares = np.einsum("nd,nd->n", vectors, vectors)
    rest = np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))
    return np.hstack([vectors, rest[:, None]]).astype(np.float32)


def usable(vector: Column) -> Column:
    """Vectors with only finite components that are not all zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    rows: DataFrame, queries: DataFrame, k: int, shard_size: int = 8_000, query_block: int = 32_000, width: int = 200
) -> DataFrame:
    """The ``k`` rows found nearest to each query: query_id, rank, vec_id, score.

    Both tables have vec_id and ``embedding``, an array of numbers of one length; other columns are ignored, and so
    are vectors that are null, zero or hold a null or non-finite component.  A query's own id is no candidate.
    Equal vectors are one node of the graph with all their ids.  Scores are inner products in double precision;
    ties go to the smaller id.

    A shard's graph goes once to each ``query_block`` queries, which weigh more than the graph, and they stream past
    it.  So what is shuffled grows with queries times shards, and a task holds one graph and ``BATCH`` queries.
    """
    rows = rows.where(usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    queries = queries.where(usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    shards = max(1, -(-rows.count() // shard_size))
    blocks = max(1, -(-queries.count() // query_block))

    def index(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("vec_id")
        vectors = np.stack(frame["embedding"].to_numpy())
        different, node = np.unique(vectors, axis=0, return_inverse=True)
        mixed = np.random.default_rng(0).permutation(len(different))  # the sparse graphs take the first ones
        place = np.empty(len(mixed), int)
        place[mixed] = np.arange(len(mixed))
        different, node = different[mixed], place[node.ravel()]
        graphs = build_graphs(level_lengths(different))
        order = np.argsort(node, kind="stable")
        return pd.DataFrame(
            {
                "shard": [frame["shard"].iloc[0]],
                "vectors": [different.tobytes()],
                "sizes": [[len(g) for g in graphs]],
                "links": [b"".join(g.tobytes() for g in graphs)],
                "ids": [frame["vec_id"].to_numpy(np.int64)[order].tobytes()],
                "starts": [np.searchsorted(node[order], np.arange(len(different) + 1)).astype(np.int64).tobytes()],
            }
        )

    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    graphs = staged(
        rows.withColumn("shard", shard)
        .groupBy("shard")
        .applyInPandas(index, "shard int, vectors binary, sizes array<int>, links binary, ids binary, starts binary"),
        "neighbour-graphs",
    )

    def opened(g: pd.Series) -> tuple:
        ids, starts = np.frombuffer(g["ids"], np.int64), np.frombuffer(g["starts"], np.int64)
        vectors = np.frombuffer(g["vectors"]).reshape(len(starts) - 1, -1)
        layers, at, flat = [], 0, np.frombuffer(g["links"], np.int32)
        for size in g["sizes"]:
            n = 2 * LINKS if size == len(vectors) else LINKS
            layers.append(flat[at : at + size * n].reshape(size, n))
            at += size * n
        return vectors, level_lengths(vectors), layers, ids, starts

    def search(asked: pd.DataFrame, vectors, level, layers, ids, starts) -> pd.DataFrame:
        wanted = np.stack(asked["embedding"].to_numpy())
        flat_queries = np.hstack([wanted, np.zeros((len(wanted), 1))]).astype(np.float32)
        entries = descend(level, layers[:-1], flat_queries)
        found, _ = search_layer(level, layers[-1], flat_queries, entries, max(width, 2 * k))
        parts = []
        for own, query, nodes in zip(asked["vec_id"], wanted, found):
            nodes = nodes[nodes >= 0]
            scores = (vectors[nodes] * query).sum(axis=1)
            best = np.argsort(-scores, kind="stable")[: k + 1] if len(nodes) > k + 1 else np.arange(len(nodes))
            least = scores[best].min(initial=np.inf)
            for node, score in zip(nodes[scores >= least], scores[scores >= least]):
                # No more than k + 1 equal vectors can be among a query's k nearest and itself.
                parts += [(own, i, score) for i in ids[starts[node] : min(starts[node + 1], starts[node] + k + 1)] if i != own]
        return pd.DataFrame(parts, columns=["query_id", "vec_id", "score"])

    def stream(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = graph = None
        for frame in frames:
            graphs_at = np.flatnonzero(frame["vectors"].notna())
            for first, end in zip([0, *graphs_at], [*graphs_at, len(frame)]):
                part = frame.iloc[first:end]
                if first in graphs_at and len(part):
                    shard, graph, part = part["shard"].iloc[0], opened(part.iloc[0]), part.iloc[1:]
                part = part[part["shard"] == shard]  # a shard may have no vectors
                for at in range(0, len(part), BATCH):
                    yield search(part.iloc[at : at + BATCH], *graph)

    block = F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)).cast("int")
    asked = queries.select("vec_id", "embedding", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    spread = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = (
        spread.unionByName(asked, allowMissingColumns=True)
        .repartition("shard", "block")
        .sortWithinPartitions("shard", "block", F.col("vectors").isNull())
        .mapInPandas(stream, "query_id bigint, vec_id bigint, score double")
    )
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
