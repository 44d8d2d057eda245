"""The trie of conversations that begin alike.

A node stands for a sequence of first turns; its members are the conversations
that start with it. The trie shows how much of a chat corpus is shared
beginnings, and how many words a trainer or a cache saves by handling each
beginning once.

Conversations are range-partitioned by their turns, so that a shard holds whole
branches. In a shard, turn ids form padded matrices a few turns wide, which are
sorted; where a row differs from the one above it, in this column or an earlier
one, a node starts, and segmented sums over these starts give every node of a
depth. Only the beginnings of a shard's first and last conversation can go on in
its neighbours. These edge nodes are combined across shards at the end. A hot
beginning, or one conversation that occurs very often, is spread over as many
shards as it fills.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbrook.llm.store import stored

#: Turns in a shard, about; a shard is held in memory.
SHARD_TURNS = 1_000_000
#: Turns that a padded matrix is wide.
WIDTH = 8
_PAD = np.iinfo(np.int64).min

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: Nodes of a shard: side is 0 or 1 for nodes at its first or last conversation, and parent_side is that of such a parent.
PART = NODE + ", shard int, side int, parent_side int, words long, prefix binary, parent_prefix binary, ends string"
EDGE = NODE + ", shard int, side int, whole boolean"


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, turns (two 63-bit hashes for each) and words of each turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(
            "turn",
            F.shiftright(F.xxhash64(role, text), 1).alias("a"),
            F.shiftright(F.xxhash64(F.lit(1), role, text), 1).alias("b"),
            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        ).alias("item"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    items = F.sort_array(F.collect_list("item"))
    return rows.groupBy("conv_id").agg(items.alias("items")).select(
        "conv_id",
        F.flatten(F.transform("items", lambda t: F.array(t["a"], t["b"]))).alias("turns"),
        F.transform("items", lambda t: t["words"]).alias("words"),
    )


class ShardTrie:
    """The nodes of a shard's conversations, numbered by depth, then in the order of their turns."""

    def __init__(self, convs: np.ndarray, sizes: np.ndarray, turns: np.ndarray, words: np.ndarray):
        self.convs, self.turns = convs, turns
        self.starts = np.cumsum(sizes) - sizes
        #: For each conversation, the node of all its turns.
        self.last = np.zeros(len(convs), np.int64)
        levels = [(np.array([-1]), np.array([convs.min()]), np.array([len(convs)]), np.array([0]))]
        count, depth = 1, 0
        rows = np.arange(len(convs))
        none = rows[sizes == 0]
        ends = [none[:1], none[:1] if len(none) == len(rows) else none[:0]]
        while len(rows := rows[sizes[rows] > depth]):
            place = self.starts[rows, None] + depth + np.arange(WIDTH)
            inside = np.arange(WIDTH) < (sizes[rows] - depth)[:, None]
            ids = np.where(inside[:, :, None], turns[np.where(inside, place, 0)], _PAD)
            order = np.lexsort((*ids.reshape(len(rows), -1).T[::-1], self.last[rows]))
            rows, ids, inside, place = rows[order], ids[order], inside[order], place[order]
            starts = np.ones(inside.shape, bool)
            starts[1:] = (ids[1:] != ids[:-1]).any(axis=2)
            starts[1:, 0] |= self.last[rows[1:]] != self.last[rows[:-1]]
            np.logical_or.accumulate(starts, axis=1, out=starts)
            for k in range(WIDTH):
                if not inside[:, k].any():
                    break
                first = np.flatnonzero(starts[:, k])
                real = inside[first, k]
                sizes_here = np.diff(first, append=len(rows))[real]
                least = np.minimum.reduceat(convs[rows], first)[real]
                first = first[real]
                levels.append((self.last[rows[first]], least, sizes_here, words[place[first, k]]))
                self.last[rows[inside[:, k]]] = np.repeat(np.arange(count, count + len(first)), sizes_here)
                count += len(first)
            depth += WIDTH
            for side, row in enumerate((rows[:1], rows[-1:])):
                if not len(ends[side]) and sizes[row[0]] <= depth:
                    ends[side] = row
        self.parent, self.least, self.n_convs, self.words = map(np.concatenate, zip(*levels))
        self.levels = np.cumsum([0] + [len(level[0]) for level in levels])
        self.depth = np.repeat(np.arange(len(levels)), np.diff(self.levels))
        #: 0 and 1 mark the beginnings of the first and the last conversation, -1 all other nodes.
        self.side = np.full(count, -1)
        self.ends = [int(e[0]) for e in ends]
        for side in (1, 0):
            self.side[self.path(side)] = side

    def path(self, side: int) -> list[int]:
        """Nodes from the root to the shard's first (0) or last (1) conversation."""
        node, found = int(self.last[self.ends[side]]), []
        while node >= 0:
            found.append(node)
            node = int(self.parent[node])
        return found[::-1]

    def totals(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Children, leaves and saved words of each node; those of edge nodes leave out what is itself on the edge."""
        inner = self.side < 0
        children = np.bincount(self.parent[inner], minlength=len(self.parent))
        leaves = (inner & (children == 0)).astype(np.int64)
        saved = np.where(inner, (self.n_convs - 1) * self.words, 0)
        for low, high in zip(self.levels[-2:0:-1], self.levels[:0:-1]):
            nodes = np.arange(low, high)[inner[low:high]]
            np.add.at(leaves, self.parent[nodes], leaves[nodes])
            np.add.at(saved, self.parent[nodes], saved[nodes])
        return children, leaves, saved

    def members_ending(self) -> dict[int, str]:
        """For each node where conversations end, their ids in ascending order, joined by commas."""
        order = np.lexsort((self.convs, self.last))
        nodes, first = np.unique(self.last[order], return_index=True)
        names = list(map(str, self.convs[order].tolist()))
        return {n: ",".join(names[a:b]) for n, a, b in zip(nodes.tolist(), first.tolist(), [*first[1:].tolist(), None])}

    def prefixes(self) -> dict[int, bytes]:
        """Digests of the turns that lead to each edge node, the same in every shard."""
        found = {}
        for side in (0, 1):
            digest = hashlib.blake2b(digest_size=16)
            at = self.starts[self.ends[side]]
            for depth, node in enumerate(self.path(side)):
                if depth:
                    digest.update(self.turns[at + depth - 1].tobytes())
                found[node] = digest.copy().digest()
        return found


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held).combine_chunks()
    flat = {name: table[name].combine_chunks() for name in ("turns", "words")}
    trie = ShardTrie(
        table["conv_id"].to_numpy(),
        flat["words"].value_lengths().to_numpy().astype(np.int64),
        flat["turns"].flatten().to_numpy().reshape(-1, 2),
        flat["words"].flatten().to_numpy(),
    )
    children, leaves, saved = trie.totals()
    ends, prefixes = trie.members_ending(), trie.prefixes()
    shard = table["shard"][0].as_py()
    types = [(f.split()[0], {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}[f.split()[1]]) for f in PART.split(", ")]
    nobody = hashlib.sha256(b"").hexdigest()
    for low in range(0, len(trie.parent), 50_000):
        part = slice(low, low + 50_000)
        nodes, parent, side = range(low, low + len(trie.parent[part])), trie.parent[part], trie.side[part]
        edge, on_edge = side >= 0, np.where(parent < 0, -1, trie.side[parent])
        columns = {
            "conv_id": trie.least[part],
            "depth": trie.depth[part],
            "parent_conv_id": pa.array(trie.least[parent], mask=edge | (on_edge >= 0)),
            "n_convs": trie.n_convs[part],
            "n_children": children[part],
            "n_leaves": leaves[part],
            "saved_tokens": saved[part],
            "ends_sha256": [
                None if e else hashlib.sha256(ends[n].encode()).hexdigest() if n in ends else nobody
                for n, e in zip(nodes, edge.tolist())
            ],
            "shard": np.full(len(nodes), shard),
            "side": pa.array(side, mask=~edge),
            "parent_side": pa.array(on_edge, mask=on_edge < 0),
            "words": trie.words[part],
            "prefix": [prefixes.get(n) for n in nodes],
            "parent_prefix": [prefixes.get(p) if e else None for p, e in zip(parent.tolist(), edge.tolist())],
            "ends": [ends.get(n) if e else None for n, e in zip(nodes, edge.tolist())],
        }
        yield pa.RecordBatch.from_arrays([pa.array(columns[n]).cast(t) for n, t in types], [n for n, _ in types])


def _join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine the edge nodes of all shards, which arrive in the order of the shards.

    Ids of members that end at a node are hashed as they arrive and not held.
    """
    nodes: dict[bytes, dict] = {}
    places = []
    for batch in batches:
        for row in batch.to_pylist():
            node = nodes.get(row["prefix"])
            places.append((row["shard"], row["side"], row["prefix"], node is None))
            if node is None:
                node = nodes[row["prefix"]] = row | {"digest": hashlib.sha256(), "begun": False}
            else:
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                for total in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[total] += row[total]
            if row["ends"]:
                node["digest"].update(("," * node["begun"] + row["ends"]).encode())
                node["begun"] = True
            node["ends"] = None
    for node in sorted(nodes.values(), key=lambda n: -n["depth"]):
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        node["n_leaves"] += node["n_children"] == 0
        if above := nodes.get(node["parent_prefix"]):
            node["parent_conv_id"] = above["conv_id"]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    names = [f.split()[0] for f in NODE.split(", ")]
    rows = [
        {n: nodes[prefix].get(n) for n in names}
        | {"ends_sha256": nodes[prefix]["digest"].hexdigest(), "shard": shard, "side": side, "whole": new}
        for shard, side, prefix, new in places
    ]
    kinds = {"ends_sha256": pa.string(), "shard": pa.int32(), "side": pa.int32(), "whole": pa.bool_()}
    schema = pa.schema([(n, kinds.get(n, pa.int64())) for n in (*names, "shard", "side", "whole")])
    yield pa.RecordBatch.from_pylist(rows, schema=schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of conversations, one row for each.

    ``turns`` has conv_id, turn, role and text, and may have more columns.
    Turns follow their number, null first; those with the same number follow a
    digest of role and text, so the order of the rows doesn't matter. Repeated
    rows are repeated turns. A null role or text is an empty one.
    ``conversations`` has further conv_ids, which may have no turns at all.

    Returns conv_id (the node's smallest member), depth (0 for the root, which
    has all conversations as members), parent_conv_id (the parent's conv_id, null
    for the root), n_convs (members), n_children, n_leaves (childless nodes at or
    below this one), saved_tokens (words not handled again if each node at or
    below this one is handled once instead of once a member) and ends_sha256 (of
    the ascending, comma-joined ids of members that end here). Without
    conversations there are no nodes.
    """
    spark = turns.sparkSession
    rows = stored(turn_sequences(turns, conversations), "conversation_turns")
    total = rows.agg(F.sum(F.size("words"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / SHARD_TURNS))
    dealt = rows.repartitionByRange(shards, "turns", "conv_id").select("*", F.spark_partition_id().alias("shard"))
    parts = stored(dealt.mapInArrow(_shard_nodes, PART), "trie_shards")

    edge_rows = parts.where("side IS NOT NULL").repartition(1).sortWithinPartitions("shard", "depth")
    edges = stored(edge_rows.mapInArrow(_join_edges, EDGE), "trie_edges")
    above = edges.select(
        "shard", F.col("side").alias("parent_side"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above")
    )
    names = [f.split()[0] for f in NODE.split(", ")]
    inner = parts.where("side IS NULL").join(above, ["shard", "parent_side", "depth"], "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return inner.select(names).unionByName(edges.where("whole").select(names))
