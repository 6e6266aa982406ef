"""Similarity join of documents on word shingles, with a token-group matrix.

A document is the set of its distinct five-word shingles. Two documents link
when the sets' Jaccard similarity is at least 0.8, and links make components.
Documents with equal sets are one node from the start. The join then takes
three steps, none of which emits the pairs of a group:

1. Similar documents are partitioned into groups by min-hash signatures, each of
   ``ROWS`` smallest hashes; documents with any of ``BANDS`` signatures in common
   share a group. Two documents that just link miss all of them with a
   probability of 5 in 10 million, more similar ones less still, while
   documents that only share passages have none in common.
2. For each group the matrix holds which shingles its members have in common.
   A member can overlap no other by more than its shingles in the union of the
   rest; where that falls short of the similarity asked for, it is left out.
3. Only what remains is opened: exact overlaps, links and components.

A group too large for one task is split into blocks. The best linked member
of all blocks is looked up in each of them, then every document that this left
outside the group's main component is too, so no link is missed.

Within groups all links are exact, up to 64-bit hashes of shingles. Documents
without words are linked with nothing. Rows without an id get their component's
smallest id like others, or null where none has one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.graph import components, forest
from postflow.llm.words import SPACE_SEPARATED, in_slices, mix, window_hashes, word_hashes
from postflow.session import ship_package, stored

SHINGLE = 5
PERCENT = 80  # similarity from which documents link
BANDS, ROWS = 48, 6  # signatures of a document, and smallest hashes in each
BLOCK_ROWS = 4096  # members of a group that one task compares, at most
BLOCK_SHINGLES = 4_000_000  # and shingles
PART_ROWS = 50_000  # documents per part of the signatures; bounds what one task sorts


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; all its words as one where they are fewer."""
    words, starts = word_hashes(texts, SPACE_SEPARATED)
    grams = window_hashes(words, SHINGLE)
    sets = []
    for lo, hi in zip(starts[:-1], starts[1:]):
        if hi - lo >= SHINGLE:
            sets.append(np.unique(grams[lo : hi - SHINGLE + 1]))
        else:
            sets.append(window_hashes(words[lo:hi], int(hi - lo)) if hi > lo else words[:0])
    return sets


def set_key(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


# Odd factors: multiplying by one permutes the 32-bit numbers.
_FACTORS = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_BAND = mix(np.arange(1, BANDS + 1, dtype=np.uint64))


def signatures(shingles: np.ndarray) -> np.ndarray:
    """One hash for each band, over the smallest of the shingles' hashes under the band's permutations."""
    short, lowest = (shingles >> np.uint64(32)).astype(np.uint32), np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for lo in range(0, len(short), 2048):
        np.minimum(lowest, (_FACTORS[:, None] * short[None, lo : lo + 2048]).min(axis=1), out=lowest)
    found = _BAND.copy()
    for row in lowest.reshape(BANDS, ROWS).T:
        found = mix(found ^ row)
    return found


def _postings(parts: int):
    """Signatures and their nodes, one row for each batch and target part; equal ones of a batch are joined at once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, signs = [], []

            def add(texts: pa.Array) -> pa.Array:
                for s in shingle_sets(texts):
                    if len(s) and (key := set_key(s)) not in seen:
                        seen.add(key)
                        keys.append(key)
                        signs.append(signatures(s))
                return pa.nulls(len(texts))

            seen: set[int] = set()
            in_slices(add)(batch.column(0))
            if not keys:
                continue
            nodes = np.array(keys, np.int64)
            sign, node = np.concatenate(signs), np.repeat(np.arange(len(keys), dtype=np.uint32), list(map(len, signs)))
            signs.clear()
            order = np.argsort(sign, kind="stable")
            sign, node = sign[order], node[order]
            new = np.r_[True, sign[1:] != sign[:-1]]
            leader = node[np.maximum.accumulate(np.where(new, np.arange(len(sign)), 0))]
            a, b = forest(nodes[node[~new]], nodes[leader[~new]])
            sign, node = sign[new], node[new]
            ends, named = np.searchsorted(((sign >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32), np.arange(parts + 1)), nodes[node]
            rows = [(sign[i:j].tobytes(), named[i:j].tobytes()) for i, j in zip(ends[:-1], ends[1:])]
            for i in range(0, parts, 64):
                some = rows[i : i + 64]
                links = [(a.tobytes(), b.tobytes())] + [(b"", b"")] * (len(some) - 1) if i == 0 else [(b"", b"")] * len(some)
                columns = [pa.array(range(i, i + len(some)), pa.int32()), *(pa.array(c, pa.binary()) for c in zip(*some)), *(pa.array(c, pa.binary()) for c in zip(*links))]
                yield pa.RecordBatch.from_arrays(columns, ["part", "sign", "node", "a", "b"])

    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the nodes of one task that have a signature in common, as a forest."""
    signs, nodes, a, b = [], [], [], []
    for batch in batches:
        for _, sign, node, x, y in zip(*(c.to_pylist() for c in batch.columns)):
            signs.append(np.frombuffer(sign, np.uint64))
            nodes.append(np.frombuffer(node, np.int64))
            a.append(np.frombuffer(x, np.int64))
            b.append(np.frombuffer(y, np.int64))
    if signs:
        sign, node = np.concatenate(signs), np.concatenate(nodes)
        order = np.argsort(sign, kind="stable")
        sign, node = sign[order], node[order]
        again = np.flatnonzero(sign[1:] == sign[:-1]) + 1
        a, b = forest(np.concatenate([*a, node[again]]), np.concatenate([*b, node[again - 1]]))
        yield pa.RecordBatch.from_pydict({"a": a, "b": b})


def overlaps(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The members that can link with another, and the overlaps among them.

    A member's overlap with any other is at most what it shares with the union
    of the rest. Members below the bound go, and the union shrinks, until all
    that remain reach it.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    open_ = np.ones(len(sets), bool)
    while True:
        shared = held[token] > 1
        reach = np.bincount(owner[shared], minlength=len(sets))
        going = open_ & (100 * reach < PERCENT * sizes)
        owner, token = owner[shared], token[shared]
        if not going.any():
            break
        open_ &= ~going
        left = open_[owner]
        owner, token = owner[left], token[left]
        held = np.bincount(token, minlength=len(held))
    members = np.flatnonzero(open_)
    place = np.cumsum(open_) - 1
    _, token = np.unique(token, return_inverse=True)
    order = np.argsort(token, kind="stable")
    owner, token = place[owner[order]], token[order]
    both = np.zeros((len(members), len(members)), np.float32)
    width = max(64, (1 << 22) // max(len(members), 1))
    for lo in range(0, int(token[-1]) + 1 if len(token) else 0, width):
        i, j = np.searchsorted(token, [lo, lo + width])
        matrix = np.zeros((len(members), width), np.float32)
        matrix[owner[i:j], token[i:j] - lo] = 1
        both += matrix @ matrix.T
    return members, both


def linked(both: np.ndarray, mine: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """Which overlaps reach the similarity, for sets of these sizes."""
    return 100 * both.astype(np.int64) >= PERCENT * (mine[:, None] + theirs[None, :] - both.astype(np.int64))


def _link_group(table: pa.Table) -> pa.Table:
    """Exact components of one block of a group: a label and the number of links for each node."""
    sets, seen = [], {}
    for batch in table.select(["text"]).to_batches():
        for s in shingle_sets(batch.column(0)):
            seen.setdefault(set_key(s), len(sets)) == len(sets) and sets.append(s)
    nodes, sizes = np.array(list(seen), np.int64), np.array([len(s) for s in sets])
    label, degree = nodes.copy(), np.zeros(len(nodes), np.int64)
    members, both = overlaps(sets)
    if len(members):
        size, links = sizes[members], np.empty(both.shape, bool)
        for lo in range(0, len(members), 256):  # 64-bit products of some rows at a time
            links[lo : lo + 256] = linked(both[lo : lo + 256], size[lo : lo + 256], size)
        del both
        degree[members] = links.sum(axis=1) - 1
        todo = np.ones(len(members), bool)
        while todo.any():
            reached = np.zeros(len(members), bool)
            edge = np.flatnonzero(todo)[:1]
            while len(edge):
                reached[edge] = True
                edge = np.flatnonzero(links[edge].any(axis=0) & ~reached)
            todo &= ~reached
            label[members[reached]] = nodes[members[reached]].min()
    one = np.ones(len(nodes), np.int64)
    group, block = table["group"][0].as_py(), table["block"][0].as_py()
    return pa.table({"group": one * group, "block": one * block, "node": nodes, "label": label, "degree": degree})


def _look_up(members: pa.Table, queries: pa.Table) -> pa.Table:
    """Links between the members of a block and documents from other blocks of the group."""
    sets = [s for batch in members.select(["text"]).to_batches() for s in shingle_sets(batch.column(0))]
    asked = [s for batch in queries.select(["text"]).to_batches() for s in shingle_sets(batch.column(0))]
    a: list[int] = []
    b: list[int] = []
    if sets and asked:
        sizes, keys = np.array([len(s) for s in sets]), np.array([set_key(s) for s in sets])
        union, token = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        for query in asked:
            held = np.isin(union, query, assume_unique=True)
            if 100 * held.sum() < PERCENT * len(query):
                continue  # the union of the block's shingles rules it out
            both = np.bincount(owner[held[token]], minlength=len(sets))
            hit = keys[linked(both[None, :], np.array([len(query)]), sizes)[0]]
            a += [set_key(query)] * len(hit)
            b += hit.tolist()
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _join_blocks(texts: DataFrame, local: DataFrame, block_rows: int) -> DataFrame:
    """Components of groups in several blocks, from the components within each block.

    Documents are looked up ``block_rows`` at a time, so no task holds more than
    two blocks, however many documents a group leaves outside its main component.
    """
    blocks = local.select("group", "block").distinct()
    within = local.select(F.col("node").alias("a"), F.col("label").alias("b"))

    def look_up(nodes: DataFrame) -> DataFrame:
        turns = nodes.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("turns"))
        queries = texts.select("group", "node", "text").join(nodes, ["group", "node"], "left_semi").join(turns, "group").join(blocks, "group")
        queries = queries.select(F.col("group").alias("asked_group"), F.col("block").alias("asked_block"), F.pmod(F.xxhash64("node"), "turns").alias("asked_turn"), "text")
        members = texts.join(turns, "group").select("group", "block", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn"), "text")
        pairs = members.groupBy("group", "block", "turn").cogroup(queries.groupBy("asked_group", "asked_block", "asked_turn"))
        return stored(pairs.applyInArrow(_look_up, "a long, b long"), "block-links")

    best = local.groupBy("group").agg(F.max_by("node", F.struct("degree", "node")).alias("node"))
    links = within.union(look_up(best))
    found = stored(local.select("group", "node").join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node")), "group-components")
    main = found.groupBy("group", "component").count().groupBy("group").agg(F.max_by("component", F.struct("count", "component")).alias("component"))
    apart = found.join(main, ["group", "component"], "left_anti").select("group", "node")
    return components(links.union(look_up(apart)))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_rows: int = BLOCK_ROWS, part_rows: int = PART_ROWS) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` (the smallest id reachable by links) for each row."""
    spark = docs.sparkSession
    ship_package(spark)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def describe(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts)
        keys = pa.array([set_key(s) if len(s) else None for s in sets], pa.int64())
        return pa.StructArray.from_arrays([keys, pa.array([len(s) for s in sets], pa.int64())], ["node", "n"])

    row_key = F.xxhash64("id", "text").alias("row_key")
    rows = source.select("id", row_key, F.arrow_udf(in_slices(describe), "struct<node: long, n: long>")("text").alias("x"))
    rows = stored(rows.select("id", "row_key", "x.*"), "shingle-counts")

    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // part_rows))
    postings = source.select("text").mapInArrow(_postings(parts), "part int, sign binary, node binary, a binary, b binary")
    # by number, not by its hash, which would send several parts to one task and none to others
    groups = stored(components(postings.repartitionById(parts, "part").mapInArrow(_shared, "a long, b long")), "candidate-groups")

    nodes = rows.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.min_by("row_key", F.struct("id", "row_key")).alias("row_key"), F.max("n").alias("n"))
    nodes = stored(nodes, "shingle-sets")
    members = nodes.join(groups.withColumnRenamed("component", "group"), "node")
    blocks = members.groupBy("group").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / block_rows), F.ceil(F.sum("n") / BLOCK_SHINGLES)).alias("blocks")
    )
    members = members.join(blocks, "group").select("group", "node", "row_key", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block"))
    members = stored(members, "group-members")
    # members grow with the corpus, so both sides are shuffled whatever their size today
    texts = source.withColumn("row_key", row_key).join(members.hint("merge"), "row_key").drop("row_key", "id")
    local = texts.groupBy("group", "block").applyInArrow(_link_group, "group long, block long, node long, label long, degree long")
    local = stored(local, "block-components")

    found = local.select("node", F.col("label").alias("component"))
    wide = members.where("blocks > 1").select("group").distinct()
    if wide.head(1):
        wide_local = local.join(wide, "group", "left_semi")
        wide_texts = stored(texts.where("blocks > 1").select("group", "block", "node", "text"), "wide-groups")
        joined = _join_blocks(wide_texts, wide_local, block_rows)
        found = local.join(wide, "group", "left_anti").select("node", F.col("label").alias("component")).union(joined)
    found = nodes.select("node", "id").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = found.groupBy("component").agg(F.min("id").alias("component_id"))
    of_node = found.join(smallest, "component").select("node", "component_id")
    joined = rows.join(of_node, "node", "left")
    return joined.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    )
