"""Prefix trie of conversations, built from vertical bitmaps.

A node of depth d stands for one sequence of d turns (role and text); conversations
that start with it are its members. Shards of conversations are searched on their own:
an index maps each (position, turn) to the bitset of the shard's conversations that have
this turn there. From the root, which holds all, every child is the intersection of its
parent's bitset with one posting, depth first. Popcounts give the members, and what no
posting takes up ends at the node. Nodes of all shards then meet by a hash of their turns.

Sums over subtrees need no walk over the whole trie. A node belongs to its smallest
conversation id, and that conversation owns all nodes further along its own path. So a
second pass over the shards, in which every conversation knows where its own part
begins and whether a leaf ends it, sums up each shard's share of a subtree, and the
shares add up.

A conversation may have no turns and then ends at the root. Rows without a conversation
id take no part. Null role or text counts as empty. Turns are put in order by their
number (null first), then role and text; repeated rows are turns of their own. An empty
table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.llm.storage import written

SHARD_CONVERSATIONS = 4096
SHARD_TURNS = 1 << 18
# Conversation ids that end at a node are listed by ranges of this width.
RANGE_IDS = 1 << 14


def conversation_turns(turns: DataFrame) -> DataFrame:
    """conv_id and ``turns`` (key, size), in order, from rows (conv_id, turn, role, text).

    The key is a hash of role and text; size is the number of the text's UTF-8 bytes.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    rows = turns.where("conv_id is not null").select("conv_id", F.struct("turn", text("role"), text("text")).alias("turn"))
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    def hashed(turn):
        both = F.concat(F.octet_length(turn["role"]).cast("string"), F.lit(":"), turn["role"], turn["text"])
        return F.struct(F.sha2(both.cast("binary"), 256).alias("key"), F.octet_length(turn["text"]).alias("size"))

    return grouped.select("conv_id", F.transform("turns", hashed).alias("turns"))


class Shard:
    """Bitsets of some conversations, numbered by ascending id."""

    def __init__(self, rows: list[dict]):
        self.rows = sorted(rows, key=lambda r: r["conv_id"])
        self.postings: dict[tuple[int, str], int] = {}
        self.longer: list[int] = []  # [position]: conversations that have a turn there
        for number, row in enumerate(self.rows):
            bit = 1 << number
            self.longer += [0] * (len(row["turns"]) - len(self.longer))
            for position, turn in enumerate(row["turns"]):
                at = position, turn["key"]
                self.postings[at] = self.postings.get(at, 0) | bit
                self.longer[position] |= bit

    def nodes(self) -> Iterator[tuple[int, int, int, bytes, bytes]]:
        """(depth, members, ending here, key, parent's key) of every node, parents before children."""
        open_ = [(0, (1 << len(self.rows)) - 1, b"", b"")]
        while open_:
            depth, members, key, parent = open_.pop()
            onward = members & self.longer[depth] if depth < len(self.longer) else 0
            yield depth, members, members ^ onward, key, parent
            while onward:
                turn = self.rows[first_of(onward)]["turns"][depth]["key"]
                child = members & self.postings[depth, turn]
                onward ^= child
                open_.append((depth + 1, child, hashlib.sha256(key + bytes.fromhex(turn)).digest(), key))


def first_of(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def ids_of(rows: list[dict], bits: int) -> dict[int, list[int]]:
    """Ascending ids of a bitset's conversations by range."""
    out: dict[int, list[int]] = {}
    while bits:
        number = first_of(bits)
        bits &= bits - 1
        out.setdefault(rows[number]["conv_id"] // RANGE_IDS, []).append(rows[number]["conv_id"])
    return out


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    rows, turns = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            rows.append(row)
            turns += len(row["turns"])
            if len(rows) == SHARD_CONVERSATIONS or turns >= SHARD_TURNS:
                yield Shard(rows)
                rows, turns = [], 0
    if rows:
        yield Shard(rows)


def _batches(rows: Iterator[dict], schema: pa.Schema, at_once: int = 4096) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == at_once:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shard's nodes, with their members and the conversations that end there."""
    ends = pa.list_(pa.struct([("range", pa.int64()), ("ids", pa.list_(pa.int64()))]))
    schema = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
                        ("n_convs", pa.int64()), ("ends", ends)])

    def nodes() -> Iterator[dict]:
        for shard in _shards(batches):
            for depth, members, ending, key, parent in shard.nodes():
                yield {"node": key, "parent": parent, "depth": depth, "conv_id": shard.rows[first_of(members)]["conv_id"],
                       "n_convs": members.bit_count(),
                       "ends": [{"range": r, "ids": ids} for r, ids in ids_of(shard.rows, ending).items()]}

    yield from _batches(nodes(), schema)


def _subtree_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shard's share of the leaves and saved bytes below every node."""
    schema = pa.schema([("node", pa.binary()), ("n_leaves", pa.int64()), ("saved", pa.int64())])

    def nodes() -> Iterator[dict]:
        for shard in _shards(batches):
            found, at = [], {}
            for depth, members, ending, key, parent in shard.nodes():
                first = shard.rows[first_of(members)]
                owned = first["own_from"] is not None and first["own_from"] <= depth
                size = first["turns"][depth - 1]["size"] if depth else 0
                leaf = owned and first["ends_in_leaf"] and bool(ending) and len(first["turns"]) == depth
                at[key] = len(found)
                found.append([key, at.get(parent) if depth else None, int(leaf), size * (members.bit_count() - owned)])
            for _, parent, leaves, saved in reversed(found):
                if parent is not None:
                    found[parent][2] += leaves
                    found[parent][3] += saved
            yield from ({"node": key, "n_leaves": leaves, "saved": saved} for key, _, leaves, saved in found)

    yield from _batches(nodes(), schema)


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids, from its sorted ranges, a range at a time."""
    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])

    def nodes() -> Iterator[dict]:
        node, digest = None, None
        for batch in batches:
            for key, ids in zip(batch.column("node"), batch.column("ids")):
                key, ids = key.as_py(), ids.as_py()
                if key != node:
                    if digest is not None:
                        yield {"node": node, "ends_sha256": digest.hexdigest()}
                    node, digest = key, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(ids.encode())
        if digest is not None:
            yield {"node": node, "ends_sha256": digest.hexdigest()}

    yield from _batches(nodes(), schema)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per node of the trie of ``conversations`` (see ``conversation_turns``).

    conv_id is the smallest member and, with depth, names the node. n_convs counts
    members, n_children the nodes one turn longer, n_leaves the childless nodes of the
    subtree. saved_tokens are the bytes that sharing the subtree's prefixes saves: each node's last
    text, once for every member but one. ends_sha256 is a digest of the ids of the members
    that end at the node, ascending and comma-joined.
    """
    kept = written(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turns"),
                   "conversations")
    parts = written(kept.mapInArrow(
        _members, "node binary, parent binary, depth long, conv_id long, n_convs long, ends array<struct<range:long,ids:array<long>>>"),
        "shard-nodes")
    merged = written(parts.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.sum("n_convs").alias("n_convs")), "trie-nodes")
    children = merged.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = written(merged.join(children, "node", "left").fillna(0, "n_children"), "trie-nodes")

    owners = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("own_from"), (F.max_by("n_children", "depth") == 0).alias("ends_in_leaf"))
    shares = kept.join(owners, "conv_id", "left").mapInArrow(_subtree_shares, "node binary, n_leaves long, saved long")
    below = shares.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    ranges = parts.select("node", F.explode("ends").alias("e")).groupBy("node", "e.range").agg(
        F.array_join(F.array_sort(F.flatten(F.collect_list("e.ids"))), ",").alias("ids"))
    ends = ranges.repartition("node").sortWithinPartitions("node", "range").select("node", "ids").mapInArrow(
        _digest_lists, "node binary, ends_sha256 string")

    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    above = nodes.where("depth > 0").select("node", "parent").join(above, "parent").select("node", "parent_conv_id")
    full = nodes.join(below, "node").join(ends, "node", "left").join(above, "node", "left")
    return full.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                       F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
