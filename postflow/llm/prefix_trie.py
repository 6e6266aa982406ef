"""The trie of conversations by their turns: which beginnings conversations share.

A node is a distinct sequence of first turns; the conversations that start with
it are its members. Comparing turn by turn would look at every turn of every
conversation. Here conversations are first grouped by digests of whole blocks of
``BLOCK_TURNS`` turns. Where all conversations that reach a block go on with the
same one, the nodes inside it follow from that block alone. Only where they
diverge are a block's single turns compared, once for each distinct block.

A sequence is known by the sum of its blocks' hashes, which contain their
places. Sums are made in order over ranges of rows, so a conversation of any
length is spread over tasks, and no step goes through the trie level by level: every
node belongs to its smallest member, whose nodes form one line down the trie,
and what lies below a node follows from sums over its members. Two sequences count as
equal when their 96-bit hashes are.

Turns are ordered by number, nulls first, and those with the same number by a
hash of their content. Repeated rows are turns like others. A null role or text
counts as empty. Turns without a conversation id belong to no conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.operators.ordering import number_rows, running_sum
from postflow.session import ship_package, stored

BLOCK_TURNS = 4
IDS_AT_A_TIME = 10_000  # consecutive ids that are joined to one text, at most
HOT = 1000  # a parent is looked up by broadcast where it has more than one in HOT of all nodes as children

_KEY = "decimal(38,0)"


class Trie(NamedTuple):
    """``nodes``, one row each, and ``ends``: the node (``key``) where each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def _hash(*values: Column) -> Column:
    """96 bits, as a number that can be summed."""
    high, low = F.xxhash64(F.lit(1), *values), F.xxhash64(F.lit(2), *values)
    return high.cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(10,0)") + F.shiftrightunsigned(low, 32).cast("decimal(10,0)")


def _blocks(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``block``, ``before`` and ``after`` (hashes of all turns up to the block, and with it) and its ``steps``.

    A step is one turn: the hash of the block's turns up to it, and the bytes of its text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # the role's length keeps role and text apart
    digest = F.unhex(F.md5(F.concat_ws(" ", F.octet_length(role), role, text)))
    short = turns.where("conv_id is not null").select("conv_id", "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("n_bytes"))
    placed = number_rows(short, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("digest")], "place")
    block = F.floor((F.col("place") - 1) / BLOCK_TURNS).alias("block")
    blocks = placed.groupBy("conv_id", block).agg(F.array_sort(F.collect_list(F.struct("place", "digest", "n_bytes"))).alias("turns"))
    steps = F.transform("turns", lambda t, i: F.struct(_hash(F.col("block"), F.slice("turns.digest", 1, i + 1)).alias("hash"), t["n_bytes"].alias("n_bytes")))
    blocks = blocks.select("conv_id", "block", steps.alias("steps"))
    whole = F.element_at("steps", -1)["hash"]
    after = running_sum(blocks, ["conv_id"], [F.col("block")], whole, "after")
    return after.select("conv_id", "block", (F.col("after") - whole).cast(_KEY).alias("before"), F.col("after").cast(_KEY).alias("after"), "steps")


def _paths(blocks: DataFrame) -> DataFrame:
    """Every distinct block's turns as nodes, with ``shared``: whether other blocks may lead to the same ones."""
    distinct = blocks.groupBy("after").agg(
        *[F.any_value(c).alias(c) for c in ("before", "block", "steps")], F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")
    )
    distinct = stored(distinct, "turn-blocks")
    alone = distinct.groupBy("before").agg(F.count(F.lit(1)).alias("n"), F.min("after").alias("after")).where("n = 1")
    distinct = distinct.join(alone.select("after", F.lit(False).alias("shared")), "after", "left")
    steps = distinct.select("*", F.posexplode("steps").alias("i", "step"))
    parent = F.when(F.col("i") == 0, F.col("before")).otherwise(F.col("before") + F.get("steps", F.col("i") - 1)["hash"])
    return steps.select(
        "after",
        (F.col("before") + F.col("step.hash")).cast(_KEY).alias("key"),
        parent.cast(_KEY).alias("parent"),
        (F.col("block") * BLOCK_TURNS + F.col("i") + 1).alias("depth"),
        F.col("step.n_bytes").alias("n_bytes"),
        "n_convs",
        "conv_id",
        F.coalesce("shared", F.lit(True)).alias("shared"),
    )


def _parents(nodes: DataFrame, n_nodes: int) -> DataFrame:
    """``key`` and the parent's smallest member; parents with very many children are broadcast, at most ``HOT`` of them."""
    owners = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    hot = F.broadcast(owners.where(F.col("n_children") * HOT > n_nodes).drop("n_children"))
    children = nodes.where("parent is not null").select("key", "parent")
    rest = children.join(hot.select("parent"), "parent", "left_anti").join(owners.drop("n_children"), "parent")
    return children.join(hot, "parent").union(rest).select("key", "parent_conv_id")


def build(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns`` (conv_id, turn, role, text).

    Nodes have ``key``, ``parent`` (the root: null), ``depth``, ``conv_id`` (smallest
    member), ``parent_conv_id`` (the parent's), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes from here down) and ``saved_bytes``: over the same
    nodes, the bytes of text that needn't be read again for members after the first.

    ``conversations`` (conv_id) names conversations that may have no turns; they end at
    the root. The root has a row even where there are no conversations.
    """
    blocks = stored(_blocks(turns), "conversation-blocks")
    ids = blocks.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select("conv_id"))
    last = blocks.groupBy("conv_id").agg(F.max_by("after", "block").alias("key"))
    root = F.lit(0).cast(_KEY)
    ends = stored(ids.distinct().join(last, "conv_id", "left").select("conv_id", F.coalesce("key", root).alias("key")), "conversation-ends")

    paths = stored(_paths(blocks), "block-turns")
    columns = ["key", "parent", "depth", "n_bytes", "n_convs", "conv_id"]
    joint = paths.where("shared").groupBy("key").agg(
        *[F.any_value(c).alias(c) for c in ("parent", "depth", "n_bytes")], F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")
    )
    top = ends.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"))
    top = top.select(root.alias("key"), F.lit(None).cast(_KEY).alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("n_bytes"), "n_convs", "conv_id")
    nodes = paths.where("not shared").select(columns).union(joint.select(columns)).union(top)
    kids = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(kids, "key", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))), "trie-nodes")

    # What each conversation's own line of nodes holds: one leaf at most, and the bytes saved on it.
    saved = (F.greatest(F.col("n_convs") - 1, F.lit(0)) * F.col("n_bytes")).cast("long")
    own = nodes.groupBy("conv_id").agg(F.sum((F.col("n_children") == 0).cast("long")).alias("n_leaves"), F.sum(saved).alias("saved"))
    # Lines that start below a node belong to members of the node; the sums go up by the same blocks as the members did.
    of_block = blocks.select("conv_id", "after").join(own, "conv_id").groupBy("after").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    below = paths.select("after", "key").join(of_block, "after").groupBy("key").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    whole = own.agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")).select(root.alias("key"), "n_leaves", "saved")
    # The smallest member's own line starts above the node; what lies above it there doesn't count.
    shared = nodes.where("n_convs > 1").select("key", "conv_id", "depth", saved.alias("here"))
    line = running_sum(shared, ["conv_id"], [F.col("depth")], F.col("here"), "so_far").select("key", (F.col("so_far") - F.col("here")).alias("above"))
    found = nodes.join(below.union(whole), "key", "left").join(line, "key", "left").join(_parents(nodes, nodes.count()), "key", "left")
    return Trie(
        found.select(
            *["key", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children"],
            F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
            F.coalesce(F.col("saved") - F.col("above"), F.lit(0)).cast("long").alias("saved_bytes"),  # nodes of one member save nothing
        ),
        ends,
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's parts, which come in order; only one hash is held at a time."""
    key, digest = None, hashlib.sha256()
    for batch in batches:
        keys, found = [], []
        for now, part in zip(batch["key"].to_pylist(), batch["part"].to_pylist()):
            if now != key:
                if key is not None:
                    keys.append(key)
                    found.append(digest.hexdigest())
                key, digest = now, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(part.encode())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(found, pa.string())], ["key", "ends_sha256"])
    if key is not None:
        yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [digest.hexdigest()]})


def end_digests(ends: DataFrame) -> DataFrame:
    """``key`` and ``ends_sha256``: SHA-256 of the ids that end there, ascending, comma-joined.

    Ids are joined in Spark over ranges of ``IDS_AT_A_TIME``; the hash of a node then
    reads few rows, one after the other, however many conversations end there.
    """
    ship_package(ends.sparkSession)
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    parts = ends.groupBy("key", F.floor(F.col("conv_id") / IDS_AT_A_TIME).alias("range")).agg(F.array_join(ids, ",").alias("part"))
    ordered = parts.select(F.col("key").cast("string").alias("key"), "range", "part").repartition("key").sortWithinPartitions("key", "range")
    return ordered.select("key", "part").mapInArrow(_digests, "key string, ends_sha256 string").withColumn("key", F.col("key").cast(_KEY))
