"""No link is missed among thousands of pairs that are only just similar enough."""

from __future__ import annotations

import numpy as np

from postflow.llm.near_duplicates import near_duplicates

PAIRS = 3000


def test_pairs_at_and_near_the_limit(spark):
    # made-up words; two texts of 94 words have 90 shingles each, and share 80 of them, exactly 80 %, with 84 equal words at the start
    random = np.random.default_rng(5)
    rows, similar = [], {}
    for pair in range(3 * PAIRS):
        same = (84, 86, 83)[pair % 3]  # 80 %, 84 % and 78 %
        words = [f"w{n}" for n in random.integers(0, 1 << 40, 104)]
        rows += [(2 * pair, " ".join(words[:94])), (2 * pair + 1, " ".join(words[:same] + words[94:] + words[same : 84]))]
        a, b = ({tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in (rows[-2][1].split(), rows[-1][1].split()))
        similar[pair] = 100 * len(a & b) >= 80 * len(a | b)
    assert sum(similar.values()) == 2 * PAIRS
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)).collect()}
    assert found == {2 * p + i: 2 * p if similar[p] else 2 * p + i for p in similar for i in (0, 1)}


def test_signatures_in_more_parts_give_the_same_groups(spark):
    # made-up words; every third text repeats the one before it but for its last word
    rows = [(n, " ".join(f"w{n - (n % 3 == 1)}x{i}" for i in range(60)) + f" end{n}") for n in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs, part_rows=4).collect()}
    assert found == {n: n - (n % 3 == 1) for n in range(90)}
