"""The tree of conversation beginnings: one node for every distinct sequence of first turns.

Conversations are put into the order of their turns, so that equal beginnings lie together,
and dealt into shards of neighbours. Each shard packs its beginnings into a double-array trie
and adds up its nodes. Only the nodes on the paths of a shard's first and last conversation
can go on in the next shard; their sums are merged over all shards afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemart.llm.tables import ship_package, stored

# Turns in one shard, about; a conversation is never split.
SHARD_TURNS = 100_000
# Places tried for a node's children before they go to the end of the arrays.
TRIES = 50
# Conversation ids in one piece of a list that goes on in other shards.
IDS_AT_ONCE = 50_000

SUMS = "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
NODES = f"conv_id bigint, depth bigint, {SUMS}, ends_sha256 string, parent_conv_id bigint"
# path names a node that several shards share, parent the shared node above a node. first_id and
# ids are a piece of the ids of conversations that end at a shared node.
SHARD_ROWS = f"{NODES}, path binary, parent binary, turn_bytes bigint, first_id bigint, ids string"
MERGED_ROWS = f"path binary, parent binary, conv_id bigint, depth bigint, turn_bytes bigint, {SUMS}, parent_conv_id bigint"
ENDED_ROWS = "ended binary, ends_sha256 string"
NO_IDS = hashlib.sha256().hexdigest()


class DoubleArrayTrie:
    """Sequences of small numbers; the child of node s by number c is base[s] + c if check[] is s.

    The root is node 0. Free places have a check of -1.
    """

    def __init__(self, sequences: list[list[int]]):
        """Pack sequences that are distinct and lie in an order that keeps equal beginnings together."""
        self.base, self.check = [0], [0]
        self.free = 1
        todo = [(0, 0, 0, len(sequences))]
        for node, depth, start, stop in todo:
            longer = (i for i in range(start, stop) if len(sequences[i]) > depth)
            children = [(number, list(rows)) for number, rows in groupby(longer, key=lambda i: sequences[i][depth])]
            if children:
                self.base[node] = self._place([number for number, _ in children], node)
                todo += [(self.base[node] + number, depth + 1, rows[0], rows[-1] + 1) for number, rows in children]

    def _place(self, numbers: list[int], node: int) -> int:
        """Find a base for which the places of all children are free, and take them."""
        check, least = self.check, min(numbers)
        while self.free < len(check) and check[self.free] >= 0:
            self.free += 1
        place = self.free
        for _ in range(TRIES):
            if all(place - least + n >= len(check) or check[place - least + n] < 0 for n in numbers):
                break
            place += 1
        else:
            place = len(check)
        missing = place - least + max(numbers) + 1 - len(check)
        check += [-1] * missing
        self.base += [0] * missing
        for number in numbers:
            check[place - least + number] = node
        return place - least

    def path(self, numbers: Iterable[int]) -> list[int]:
        """The nodes of a sequence from the root on, as far as the trie holds it."""
        nodes = [0]
        for number in numbers:
            child = self.base[nodes[-1]] + number
            if not 0 < child < len(self.check) or self.check[child] != nodes[-1]:
                break
            nodes.append(child)
        return nodes


@dataclass
class Ending:
    """The conversations of a shard with one and the same sequence of turns."""

    keys: list[bytes]
    sizes: list[int]
    ids: list[int] = field(default_factory=list)


def _paths(keys: list[bytes]) -> list[bytes]:
    """A name for every beginning of a sequence, the empty one included."""
    name, names = hashlib.sha256(), []
    for key in [b"", *keys]:
        name.update(key)
        names.append(name.digest()[:16])
    return names


def shard_rows(endings: list[Ending]) -> Iterator[dict]:
    """Rows of SHARD_ROWS for the nodes of one shard, with endings in the order of their turns."""
    numbers: dict[bytes, int] = {}
    trie = DoubleArrayTrie([[numbers.setdefault(key, len(numbers)) for key in ending.keys] for ending in endings])
    walk = lambda ending: trie.path(map(numbers.__getitem__, ending.keys))
    shared = {at: name for ending in (endings[0], endings[-1]) for at, name in zip(walk(ending), _paths(ending.keys), strict=True)}
    nodes: dict[int, dict] = {}
    for ending in endings:
        least = min(ending.ids)
        for depth, at in enumerate(walk(ending)):
            if at not in nodes:
                size = ending.sizes[depth - 1] if depth else 0
                nodes[at] = dict.fromkeys(("n_convs", "n_children", "n_leaves", "saved_tokens"), 0)
                nodes[at] |= {"conv_id": least, "depth": depth, "turn_bytes": size, "ends_sha256": NO_IDS}
            node = nodes[at]
            node["n_convs"] += len(ending.ids)
            node["conv_id"] = min(node["conv_id"], least)
        if at not in shared:
            node["ends_sha256"] = hashlib.sha256(",".join(map(str, ending.ids)).encode()).hexdigest()
            continue
        for some in batched(ending.ids, IDS_AT_ONCE):
            yield {"path": shared[at], "first_id": some[0], "ids": ",".join(map(str, some))}
    for at, node in sorted(nodes.items(), key=lambda item: -item[1]["depth"]):
        parent = nodes[trie.check[at]]
        if at in shared:
            yield node | {"path": shared[at], "parent": shared[trie.check[at]] if at else None}
            continue
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["turn_bytes"]
        parent["n_children"] += 1
        parent["n_leaves"] += node["n_leaves"]
        parent["saved_tokens"] += node["saved_tokens"]
        above = shared.get(trie.check[at])
        yield node | ({"parent": above} if above else {"parent_conv_id": parent["conv_id"]})


def _batches(rows: Iterable[dict], ddl: str) -> Iterator[pa.RecordBatch]:
    types = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, types[kind]) for name, kind in map(str.split, ddl.split(", "))])
    for some in batched(rows, 10_000):
        yield pa.RecordBatch.from_pylist(list(some), schema)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted conversations into shards; one sequence with very many ids may span several."""
    endings: list[Ending] = []
    turns = 0
    for batch in batches:
        for conv_id, keys, sizes in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if turns >= SHARD_TURNS:
                yield from _batches(shard_rows(endings), SHARD_ROWS)
                endings, turns = [], 0
            if not endings or endings[-1].keys != keys:
                endings.append(Ending(keys, sizes))
                turns += len(keys)
            endings[-1].ids.append(conv_id)
            turns += 1
    if endings:
        yield from _batches(shard_rows(endings), SHARD_ROWS)


def _merge_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add what lies below other shared nodes to the nodes above them, deepest first."""
    nodes = {row["path"]: row for batch in batches for row in batch.to_pylist()}
    for row in sorted(nodes.values(), key=lambda node: -node["depth"]):
        row["n_leaves"] = row["n_leaves"] or 1
        row["saved_tokens"] += (row["n_convs"] - 1) * row["turn_bytes"]
        if parent := nodes.get(row["parent"]):
            parent["n_children"] += 1
            parent["n_leaves"] += row["n_leaves"]
            parent["saved_tokens"] += row["saved_tokens"]
            row["parent_conv_id"] = parent["conv_id"]
    yield from _batches(nodes.values(), MERGED_ROWS)


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for every path, over the pieces of ids that lie in order."""
    pieces = ((row["path"], row["ids"]) for batch in batches for row in batch.to_pylist())

    def digests() -> Iterator[dict]:
        for path, group in groupby(pieces, key=lambda piece: piece[0]):
            digest = hashlib.sha256()
            for i, (_, ids) in enumerate(group):
                digest.update(f"{',' if i else ''}{ids}".encode())
            yield {"ended": path, "ends_sha256": digest.hexdigest()}

    yield from _batches(digests(), ENDED_ROWS)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, keys, sizes): a key and the UTF-8 bytes of the text of each turn, in order."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct(F.col("turn"), key.alias("key"), F.octet_length(text).alias("size"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turns.key").alias("keys"), F.col("turns.size").alias("sizes"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row of NODES for every distinct beginning of the conversations in turns.

    turns has (conv_id, turn, role, text). A conversation's turns are ordered by turn, null
    first, ties by a hash of role and text; repeated rows count as turns of their own. A null
    role or text is empty. Rows without conv_id are ignored, as are other columns. conversations
    may name further ones that have no turns. Without any conversation there are no rows.

    The members of a node are the conversations that start with its turns. conv_id is the
    smallest, parent_conv_id that of the node above (null for the root, which has depth 0).
    n_convs counts members, n_children the nodes right below, n_leaves the childless ones below
    or the node itself. saved_tokens adds up, over the node and all below, the bytes of a node's
    last text for every member but one. ends_sha256 covers the ids of the conversations that end
    at the node, ascending and joined by commas.
    """
    spark = turns.sparkSession
    ship_package(spark)
    order = "keys", "conv_id"
    in_order = conversation_paths(turns, conversations).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(in_order.select("conv_id", "keys", "sizes").mapInArrow(_pack, SHARD_ROWS), "trie_shards")

    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = rows.where("path is not null and ids is null").groupBy("path").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.first("turn_bytes").alias("turn_bytes"), *sums, F.lit(None).cast("long").alias("parent_conv_id"),
    )
    merged = stored(shared.coalesce(1).mapInArrow(_merge_shared, MERGED_ROWS), "trie_shared")

    pieces = rows.where("ids is not null").select("path", "first_id", "ids")
    ended = pieces.repartition("path").sortWithinPartitions("path", "first_id").mapInArrow(_digest_ids, ENDED_ROWS)
    names = [column.split()[0] for column in NODES.split(", ")]
    upper = merged.join(ended, F.col("path") == F.col("ended"), "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_IDS)))
    inner = rows.where("path is null")
    above = merged.select(F.col("path").alias("above"), F.col("conv_id").alias("above_conv_id"))
    below_shared = inner.where("parent is not null").join(above, F.col("parent") == F.col("above")).withColumn("parent_conv_id", F.col("above_conv_id"))
    return inner.where("parent is null").select(names).unionByName(below_shared.select(names)).unionByName(upper.select(names))
