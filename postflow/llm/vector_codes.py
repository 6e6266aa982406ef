"""Short codes for vectors: product quantization fitted by dual-tree Lloyd rounds.

A vector is scaled to integers and cut into equal parts; each part becomes the
number of the nearest entry in the codebook of its position. Codebooks are
fitted by Lloyd's rounds: assign every part to its nearest entry, then move
each entry to the mean of its parts.

The parts of every few thousand vectors are sorted into a tree, once; the
entries of a codebook form a tree too. An assignment goes down both trees
together. The bounding boxes of two nodes bound the distances between what is
in them, which rules out most combinations; a node with one entry left is
assigned as a whole by its stored sum, and only the parts in leaves that stay
uncertain are compared one by one. All of it is integer arithmetic, so results are
exact and don't depend on how Spark splits the table.

Rows that have no code are left out: those whose vector is null, holds a null or
non-finite component or one of 2**28 or more after scaling, or has another
length than the first vector. Ids may repeat. With fewer vectors than entries,
the codebook has as many entries as there are vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.session import ship_package, stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
LIMIT = 1 << 28  # squared distances of such components still fit 64 bits
TREE_ROWS = 4096  # vectors whose parts share a tree
LEAF = 16  # parts in a leaf


class Tree:
    """Points in an order in which every node of a balanced tree is a range, with each node's box and sum."""

    def __init__(self, points: np.ndarray, leaf: int, ordered: bool = False):
        n = len(points)
        self.order, self.depth = np.arange(n), max(0, int(np.floor(np.log2(max(n, 1) / leaf))) if n > leaf else 0)
        for level in range(0 if ordered else self.depth):
            starts = self.starts(level, n)
            sizes = np.diff(starts)
            now = points[self.order]
            spread = np.maximum.reduceat(now, starts[:-1]) - np.minimum.reduceat(now, starts[:-1])
            widest = np.repeat(spread.argmax(axis=1), sizes)
            node = np.repeat(np.arange(len(sizes)), sizes)
            self.order = self.order[np.lexsort((now[np.arange(n), widest], node))]
        self.points = points[self.order]

    @staticmethod
    def starts(level: int, n: int) -> np.ndarray:
        return (np.arange((1 << level) + 1) * n) >> level

    def boxes(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        at = self.starts(level, len(self.points))[:-1]
        return np.minimum.reduceat(self.points, at), np.maximum.reduceat(self.points, at)


def _possible(alive: np.ndarray, parts: tuple[np.ndarray, np.ndarray], entries: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The node pairs among ``alive`` that can hold a part and its nearest entry."""
    p, e = np.nonzero(alive)
    (p_low, p_high), (e_low, e_high) = parts, entries
    gap = np.maximum(np.maximum(e_low[e] - p_high[p], p_low[p] - e_high[e]), 0)
    reach = np.maximum(p_high[p] - e_low[e], e_high[e] - p_low[p])
    near, far = (gap * gap).sum(axis=1), (reach * reach).sum(axis=1)
    best = np.full(len(alive), np.iinfo(np.int64).max)
    np.minimum.at(best, p, far)
    out = np.zeros_like(alive)
    out[p, e] = near <= best[p]  # ties stay, so that the lower number can win
    return out


def _places(lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """All places of the ranges lo to hi, one range after the other."""
    sizes = hi - lo
    return np.repeat(hi - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def assign(parts: Tree, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each part, in tree order, and each entry's sum and number of parts."""
    n, k = len(parts.points), len(codebook)
    codes, sums, counts = np.zeros(n, np.int64), np.zeros_like(codebook), np.zeros(k, np.int64)
    totals = np.concatenate([np.zeros((1, codebook.shape[1]), np.int64), np.cumsum(parts.points, axis=0)])
    entries = Tree(codebook, 1)
    # below the nodes of the entries' tree lie the entries themselves
    boxes = [entries.boxes(level) for level in range(entries.depth + 1)] + [(entries.points, entries.points)]
    below = [2] * entries.depth + [np.diff(Tree.starts(entries.depth, k))]
    nodes, alive = np.zeros(1, np.int64), np.ones((1, 1), bool)  # parts' nodes x entries' nodes
    for step in range(max(parts.depth, len(below)) + 1):
        if 0 < step <= parts.depth:
            nodes, alive = (nodes[:, None] * 2 + [0, 1]).ravel(), np.repeat(alive, 2, axis=0)
        if 0 < step <= len(below):
            alive = np.repeat(alive, below[step - 1], axis=1)
        level = min(step, parts.depth)
        low, high = parts.boxes(level)
        alive = _possible(alive, (low[nodes], high[nodes]), boxes[min(step, len(below))])
        starts = Tree.starts(level, n)
        if step >= len(below):
            single = alive.sum(axis=1) == 1
            entry = entries.order[alive[single].argmax(axis=1)]
            lo, hi = starts[nodes[single]], starts[nodes[single] + 1]
            np.add.at(sums, entry, totals[hi] - totals[lo])
            np.add.at(counts, entry, hi - lo)
            codes[_places(lo, hi)] = np.repeat(entry, hi - lo)
            nodes, alive = nodes[~single], alive[~single]
    unsure = _places(starts[nodes], starts[nodes + 1])
    points = parts.points[unsure]
    nearest = ((points[:, None, :] - codebook[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    codes[unsure] = nearest
    np.add.at(sums, nearest, points)
    counts += np.bincount(nearest, minlength=k)
    return codes, sums, counts


def _plant(parts: int):
    """Trees over the parts of every ``TREE_ROWS`` vectors: one row each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, whole.num_rows, TREE_ROWS):
                batch = whole.slice(lo, TREE_ROWS)
                vectors = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, parts, -1)
                trees = [Tree(vectors[:, i].astype(np.int64), LEAF) for i in range(parts)]
                order = np.concatenate([t.order for t in trees]).astype("<i4").tobytes()
                points = np.concatenate([t.points for t in trees]).astype("<i4").tobytes()
                rows = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch["row"])
                yield pa.RecordBatch.from_arrays([rows, pa.array([order]), pa.array([points])], ["rows", "order", "points"])

    return run


def _trees(batch: pa.RecordBatch, parts: int) -> Iterator[tuple[pa.Array, np.ndarray, list[Tree]]]:
    """The rows, their order in each tree, and the trees, for each stored row."""
    for i in range(batch.num_rows):
        rows = batch["rows"].slice(i, 1).flatten()
        order = np.frombuffer(batch["order"][i].as_py(), "<i4").reshape(parts, len(rows))
        points = np.frombuffer(batch["points"][i].as_py(), "<i4").reshape(parts, len(rows), -1)
        yield rows, order, [Tree(p.astype(np.int64), LEAF, ordered=True) for p in points]


def _sum_up(codebooks: np.ndarray):
    """For each entry, the number and the sum of the parts of one task that are nearest to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, k, width = codebooks.shape
        sums, counts = np.zeros_like(codebooks), np.zeros((parts, k), np.int64)
        for batch in batches:
            for _, _, trees in _trees(batch, parts):
                for i, tree in enumerate(trees):
                    _, s, c = assign(tree, codebooks[i])
                    sums[i] += s
                    counts[i] += c
        place = np.arange(codebooks.size)
        yield pa.RecordBatch.from_pydict({"place": place, "total": sums.ravel(), "n": np.repeat(counts.ravel(), width)})

    return run


def _encode(codebooks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = len(codebooks)
        for batch in batches:
            for rows, order, trees in _trees(batch, parts):
                codes, error = np.zeros((len(rows), parts), np.uint8), np.zeros(len(rows), np.int64)
                for i, tree in enumerate(trees):
                    found = assign(tree, codebooks[i])[0]
                    codes[order[i], i] = found
                    error[order[i]] += ((tree.points - codebooks[i][found]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([rows, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], ["row", "code", "error"])

    return run


def compress(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    keep: tuple[str, ...] = (),
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (parts x entries x components of a part).

    The codes have ``id_col``, the columns ``keep``, ``code`` (a byte for each part)
    and ``error`` (squared distance to the coded vector, in scaled units). Codebooks
    start from the vectors with the smallest ids. ``entries`` is at most 256.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    scaled = F.transform(vector_col, lambda x: x.cast("double") * scale)
    usable = F.forall("scaled", lambda x: (x >= -LIMIT) & (x < LIMIT))  # false for NaN, null for null
    row = F.struct(F.col(id_col).alias("id"), *[F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)])
    rows = vectors.select(row.alias("row"), scaled.alias("scaled")).where(usable & (F.size("scaled") > 0))
    rows = rows.select("row", F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("vector"))
    first = rows.select("row.id", "vector").orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    width = len(first[0]["vector"]) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    start = [x["vector"] for x in first if len(x["vector"]) == width]
    codebooks = np.array(start, np.int64).reshape(len(start), parts, width // parts).transpose(1, 0, 2).copy()

    row_type = rows.schema["row"].dataType.simpleString()
    planted = rows.where(F.size("vector") == width).mapInArrow(_plant(parts), f"rows array<{row_type}>, order binary, points binary")
    planted = stored(planted, "vector-trees")
    for _ in range(rounds):
        # as many rows as the codebooks have components, whatever the table's size
        moved = planted.mapInArrow(_sum_up(codebooks), "place long, total long, n long").groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        flat = codebooks.ravel()
        for x in moved.where("n > 0").collect():
            flat[x["place"]] = x["total"] // x["n"]
    codes = planted.mapInArrow(_encode(codebooks), f"row {row_type}, code binary, error long")
    return codes.select(F.col("row.id").alias(id_col), *[F.col(f"row.keep_{i}").alias(c) for i, c in enumerate(keep)], "code", "error"), codebooks
