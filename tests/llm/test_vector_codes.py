"""Vector codes against Lloyd's rounds over all distances."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from postflow.llm import vector_codes

VECTORS = "vec_id long, embedding array<float>, label int"


def plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int, scale: int) -> tuple[dict, np.ndarray]:
    vectors = np.floor(np.array([r[1] for r in rows], np.float64) * scale).astype(np.int64).reshape(len(rows), parts, -1)
    books = vectors[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        distances = ((vectors[:, :, None] - books[None]) ** 2).sum(axis=3)
        nearest = distances.argmin(axis=2)
        if last:
            break
        for p in range(parts):
            for k in set(nearest[:, p]):
                mine = vectors[nearest[:, p] == k, p]
                books[p, k] = mine.sum(axis=0) // len(mine)
    return {r[0]: (bytes(c.tolist()), int(e), r[2]) for r, c, e in zip(rows, nearest, distances.min(axis=2).sum(axis=1))}, books


@pytest.mark.parametrize("n, entries, steps", [(3000, 16, 0), (700, 5, 3), (9, 16, 0)])
def test_codes_equal_all_distances(spark, monkeypatch, n, entries, steps):
    monkeypatch.setattr(vector_codes, "TREE_ROWS", 500)
    random = np.random.default_rng(n)
    values = random.normal(size=(n, 16)) * 0.2 + random.normal(size=(7, 16))[random.integers(0, 7, n)]
    if steps:  # few distinct values: many equal parts, equal entries and ties
        values = np.round(values * steps) / steps
    rows = [(i, v.astype(np.float32).tolist(), i % 3 or None) for i, v in enumerate(values)]
    # made up for the test: vectors that have no code
    bad = [(-1, None, 1), (-2, [], 1), (-3, [math.nan] * 16, 1), (-4, [math.inf] * 16, 1), (-5, [None] + [0.0] * 15, 1), (-6, [1e30] * 16, 1)]
    vectors = spark.createDataFrame(rows + bad, VECTORS).withColumns({"row": F.lit(1), "code": F.lit("x"), "vector": F.lit(2)})
    codes, books = vector_codes.compress(vectors.repartition(5), keep=("label",), parts=4, entries=entries, rounds=4, scale=100)
    expected, plain_books = plain_codes(rows, 4, entries, 4, 100)
    assert {r["vec_id"]: (bytes(r["code"]), r["error"], r["label"]) for r in codes.collect()} == expected
    assert books.tolist() == plain_books.tolist()


def test_whole_nodes_are_assigned_by_their_sums():
    random = np.random.default_rng(1)
    centres = random.integers(-10_000, 10_000, (16, 8))
    parts = vector_codes.Tree(np.repeat(centres, 200, axis=0) + random.integers(-5, 5, (3200, 8)), vector_codes.LEAF)
    codes, sums, counts = vector_codes.assign(parts, centres)
    assert counts.tolist() == [200] * 16
    assert sums.tolist() == [parts.points[codes == k].sum(axis=0).tolist() for k in range(16)]


def test_repeated_ids_and_no_vectors(spark):
    rows = [(1, [0.5] * 8, None)] * 3 + [(None, [0.25] * 8, 2)]
    codes, books = vector_codes.compress(spark.createDataFrame(rows, VECTORS), keep=("label",))
    assert sorted((r["vec_id"] or 0, bytes(r["code"]), r["error"]) for r in codes.collect()) == [(0, b"\3" * 8, 0)] + [(1, b"\0" * 8, 0)] * 3
    assert books.shape == (8, 4, 1)
    none, books = vector_codes.compress(spark.createDataFrame([], VECTORS))
    assert none.count() == 0 and books.shape[1] == 0
