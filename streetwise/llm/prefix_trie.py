"""The tree of common beginnings of conversations, built as a burst trie.

A conversation is the sequence of its turns' digests.  Sequences lie in containers below
the heads of a trie; at first there is only the root.  A container that holds too many
sequences bursts: its beginning becomes a head of its own, with a container for each turn
that follows.  What remains are containers of bounded size, however many conversations
share a beginning.  They are dealt out to workers, sorted, and swept once: neighbours in
order show where nodes begin and end.

Every head stands above more conversations than a container may hold, so there are at most
``MOST_HEADS`` of them at any size of input, and the driver keeps their table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import md5, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetwise.llm.tables import staged

WIDTH = 16  # bytes of a turn's digest
MOST_HEADS = 100_000
ROOT = md5().digest()
NODE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends_sha256", pa.string()), ("parent_conv_id", pa.int64()), ("head", pa.binary())]
)
NODE_COLUMNS = "conv_id bigint, depth bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string, parent_conv_id bigint, head binary"


@dataclass(slots=True)
class Node:
    """A beginning that conversations share; ``size`` counts the UTF-8 bytes of its last text."""

    depth: int
    size: int
    conv_id: int
    n_convs: int = 0
    n_leaves: int = 0
    saved: int = 0
    parent: bytes | None = None
    ends: str | None = None
    children: list[tuple] = field(default_factory=list)

    def row(self, n_children: int, ends: str) -> tuple:
        """The node's result but for its parent; everything below it must have been added."""
        self.n_leaves = self.n_leaves or 1
        self.saved += (self.n_convs - 1) * self.size
        return self.conv_id, self.depth, self.n_convs, n_children, self.n_leaves, self.saved, ends


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: ``conv_id``, ``turns`` (digests in order) and ``sizes`` of the texts in bytes."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.octet_length(text).alias("size")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    in_order = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return in_order.select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("turns"), F.col("t.size").alias("sizes"))


def descend(turns: bytes, heads: dict[bytes, Node]) -> tuple[bytes, int, bytes | None]:
    """The last head on the way of ``turns``, its depth, and the container below; none for a sequence that ends there."""
    way, head = md5(), ROOT
    for at in range(0, len(turns), WIDTH):
        way.update(turns[at : at + WIDTH])
        if (key := way.digest()) not in heads:
            return head, at // WIDTH, key
        head = key
    return head, len(turns) // WIDTH, None


def record_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    """``rows`` as Arrow batches of bounded length."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def burst(sequences: DataFrame, most_sequences: int) -> dict[bytes, Node]:
    """Heads of the trie: the beginnings shared by more than ``most_sequences`` conversations, and the root.

    Each round looks further below the heads found last, by twice as many turns as before,
    so long common beginnings take few rounds.
    """
    n, first, n_turns = sequences.agg(F.count("*"), F.min("conv_id"), F.sum(F.size("sizes"))).first()
    most_sequences = max(most_sequences, (n_turns or 0) // MOST_HEADS)
    heads = {ROOT: Node(0, 0, first, n)}
    schema = pa.schema([("key", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("size", pa.int64()), ("conv_id", pa.int64())])
    depth, reach = 0, 1
    while any(head.depth == depth for head in heads.values()):

        def next_beginnings(rows: Iterator[tuple]) -> Iterator[tuple]:
            for conv_id, turns, sizes in rows:
                head, at, key = descend(turns, heads)
                if at == depth and key:
                    way = md5(turns[: at * WIDTH])
                    for at in range(at, min(at + reach, len(sizes))):
                        way.update(turns[at * WIDTH : (at + 1) * WIDTH])
                        yield (key := way.digest()), head, at + 1, sizes[at], conv_id
                        head = key

        found = (
            sequences.mapInArrow(lambda b: record_batches(next_beginnings(rows_of(b)), schema), "key binary, parent binary, depth bigint, size bigint, conv_id bigint")
            .groupBy("key")
            .agg(F.count("*").alias("n"), F.min("conv_id").alias("first"), *(F.first(c).alias(c) for c in ("parent", "depth", "size")))
            .where(F.col("n") > most_sequences)
            .collect()
        )
        heads |= {bytes(r.key): Node(r.depth, r["size"], r.first, r.n, parent=bytes(r.parent)) for r in found}
        depth, reach = depth + reach, 2 * reach
    return heads


def sweep(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Nodes of whole containers, from their sequences in order.

    A row is (container, turns, conv_id, sizes, depth of the head, head, its smallest member).
    A node is complete when the order leaves it.  It then waits at its parent, whose
    smallest member may be still to come.
    """
    path: list[Node] = []
    ends: list = []
    container, last, above = None, b"", (None, None)

    def leave(depth: int) -> Iterator[tuple]:
        while len(path) > depth:
            node = path.pop()
            done = node.row(len(node.children), ends.pop().hexdigest())
            for child in node.children:
                yield *child, node.conv_id, None
            if path:
                parent = path[-1]
                parent.children.append(done)
                parent.conv_id = min(parent.conv_id, node.conv_id)
                parent.n_convs += node.n_convs
                parent.n_leaves += node.n_leaves
                parent.saved += node.saved
            else:
                yield *done, *above

    for key, turns, conv_id, sizes, head_depth, head, head_conv in rows:
        common = 0
        if key == container:
            while common < len(path) and turns[common * WIDTH : (common + 1) * WIDTH] == last[common * WIDTH : (common + 1) * WIDTH]:
                common += 1
        yield from leave(common)
        container, last, above = key, turns, (head_conv, head)
        for at in range(common, len(sizes)):
            path.append(Node(head_depth + at + 1, sizes[at], conv_id))
            ends.append(sha256())
        node = path[-1]  # has no children yet: sequences that end here come first, by id
        ends[-1].update(f",{conv_id}".encode() if node.n_convs else str(conv_id).encode())
        node.n_convs += 1
    yield from leave(0)


def container_nodes(sequences: DataFrame, heads: dict[bytes, Node]) -> DataFrame:
    """Nodes below the heads; those right below one carry its key in ``head``."""
    schema = pa.schema(
        [("container", pa.binary()), ("turns", pa.binary()), ("conv_id", pa.int64()), ("sizes", pa.list_(pa.int64())), ("head_depth", pa.int64()), ("head", pa.binary()), ("head_conv", pa.int64())]
    )

    def place(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, turns, sizes in rows:
            head, depth, container = descend(turns, heads)
            if container:
                yield container, turns[depth * WIDTH :], conv_id, sizes[depth:], depth, head, heads[head].conv_id

    return (
        sequences.mapInArrow(
            lambda b: record_batches(place(rows_of(b)), schema),
            "container binary, turns binary, conv_id bigint, sizes array<bigint>, head_depth bigint, head binary, head_conv bigint",
        )
        .repartition("container")
        .sortWithinPartitions("container", "turns", "conv_id")
        .mapInArrow(lambda b: record_batches(sweep(rows_of(b)), NODE_SCHEMA), NODE_COLUMNS)
    )


def head_ends(sequences: DataFrame, heads: dict[bytes, Node]) -> DataFrame:
    """SHA-256 of the ids of the conversations that end exactly at each head, for heads where any does.

    Ids are first joined to pieces of text in sorted ranges, so that a head where very many
    end costs one task no more than hashing that text.
    """
    id_schema = pa.schema([("head", pa.binary()), ("conv_id", pa.int64())])
    text_schema = pa.schema([("head", pa.binary()), ("first", pa.int64()), ("ids", pa.string())])
    hash_schema = pa.schema([("head", pa.binary()), ("ends", pa.string())])

    def ended(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, turns, _ in rows:
            head, _, container = descend(turns, heads)
            if not container:
                yield head, conv_id

    def joined(rows: Iterator[tuple]) -> Iterator[tuple]:
        last, ids = None, []
        for head, conv_id in rows:
            if ids and (head != last or len(ids) == 10_000):
                yield last, ids[0], ",".join(map(str, ids))
                ids = []
            last = head
            ids.append(conv_id)
        if ids:
            yield last, ids[0], ",".join(map(str, ids))

    def hashed(rows: Iterator[tuple]) -> Iterator[tuple]:
        last, state = None, sha256()
        for head, _, ids in rows:
            if head == last:
                state.update(b",")
            elif last is not None:
                yield last, state.hexdigest()
                state = sha256()
            state.update(ids.encode())
            last = head
        if last is not None:
            yield last, state.hexdigest()

    return (
        sequences.mapInArrow(lambda b: record_batches(ended(rows_of(b)), id_schema), "head binary, conv_id bigint")
        .repartitionByRange("head", "conv_id")
        .sortWithinPartitions("head", "conv_id")
        .mapInArrow(lambda b: record_batches(joined(rows_of(b)), text_schema, 100), "head binary, first bigint, ids string")
        .repartition("head")
        .sortWithinPartitions("head", "first")
        .mapInArrow(lambda b: record_batches(hashed(rows_of(b)), hash_schema), "head binary, ends string")
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most_sequences: int = 10_000) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conv_id`` is the smallest member, ``depth`` the number of turns, ``parent_conv_id`` the
    parent's smallest member (null for the root, which has no turn).  ``n_convs`` counts the
    members and ``n_children`` the longer beginnings right below; ``n_leaves`` counts nodes
    without children in the subtree, and ``saved_tokens`` the bytes of text there that are
    repeated in other members and so need not be stored or processed again.  ``ends_sha256``
    hashes the ids of the members that end here, ascending and joined by commas.

    Turns go by ``turn``, nulls first, equal ones in the order of their digests.  A null
    role or text counts as empty; rows without a ``conv_id`` take no part.  ``conversations``
    may name further ids, which have no turns.  Without any conversation there is no node.
    One conversation's digests must fit into a task's memory, as its texts need not.
    """
    spark = turns.sparkSession
    sequences = staged(turn_sequences(turns, conversations), "turn-sequences")
    heads = burst(sequences, most_sequences)
    nodes = staged(container_nodes(sequences, heads), "trie-nodes")
    for r in head_ends(sequences, heads).collect():
        heads[bytes(r.head)].ends = r.ends
    n_children = dict.fromkeys(heads, 0)
    for r in nodes.where("head is not null").groupBy("head").agg(F.count("*").alias("n"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")).collect():
        head = heads[bytes(r.head)]
        n_children[bytes(r.head)], head.n_leaves, head.saved = r.n, r.leaves, r.saved
    rows = []
    for key, head in sorted(heads.items(), key=lambda item: -item[1].depth):
        row = head.row(n_children[key], head.ends or sha256().hexdigest())
        above = heads[head.parent] if head.parent else None
        if above:
            n_children[head.parent] += 1
            above.n_leaves += head.n_leaves
            above.saved += head.saved
        rows.append((*row, above and above.conv_id, None))
    result = nodes.unionByName(spark.createDataFrame(rows if heads[ROOT].n_convs else [], NODE_COLUMNS))
    return result.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
