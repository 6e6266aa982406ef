"""Better spellings against a comparison of every word with every other."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from postflow.operators import spelling
from postflow.operators.index import analyze
from postflow.plans import search_jobs
from postflow.sources.tables import read_posts, read_table
from tests.conftest import tables_dir


def edits(a: str, b: str) -> int:
    """Insertions, deletions, replacements and swaps of neighbours, row by row."""
    before, last = [], list(range(len(b) + 1))
    for i, x in enumerate(a):
        row = [i + 1]
        for j, y in enumerate(b):
            row.append(min(last[j + 1] + 1, row[j] + 1, last[j] + (x != y)))
            if i and j and x == b[j - 1] and a[i - 1] == y:
                row[-1] = min(row[-1], before[j - 1] + 1)
        before, last = last, row
    return last[-1]


def best(term: str, df: dict[str, int]) -> tuple | None:
    found = [
        (n, -df[s], s)
        for s in df
        if s != term and df[s] > 10 * df.get(term, 0) and abs(len(s) - len(term)) <= 2
        and (n := edits(term, s)) <= min(2, min(len(s), len(term)) // 2)
    ]
    return (min(found)[2], min(found)[0], -min(found)[1]) if found else None


def test_made_up_words(spark):
    long = "abcdefghijklmnopqrstuvwxyz"
    df = {"ride": 50, "rides": 50, "rife": 1, "at": 90, "to": 90, "straße": 40, "𝒳𝒴𝒵a": 30, long: 12, long[2:]: 30, long[:-2] + "zy": 80, "x" * 300: 11}
    asked = ["ride", "rdie", "rife", "irdes", "ta", "a", "tt", "strase", "𝒴𝒳𝒵", "ca", "abc", "x" * 299, "x" * 297, "yz" + long[2:], long[1:] + "a", long + "12", "12" + long]
    found = spelling.better_spellings(spark.createDataFrame([(t,) for t in asked], "term string"), spark.createDataFrame(list(df.items()), "term string, df long"))
    expected = {t: b for t in asked if (b := best(t, df))}
    assert {r["term"]: tuple(r)[1:] for r in found.collect()} == expected
    assert {"rdie", "rife", "x" * 299, "12" + long} <= expected.keys() and not {"ride", "a", "x" * 297} & expected.keys()


@given(st.text("abc", max_size=9), st.text("abc", max_size=9), st.integers(0, 3))
def test_edits_up_to_a_limit(a, b, most):
    assert spelling.edits_within(a, b, most) == min(edits(a, b), most + 1)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_logged_requests(spark, scale):
    tables = tables_dir(scale)
    df = Counter(r["term"] for r in analyze(read_posts(spark, tables)).select("seq", "term").distinct().collect())
    words = analyze(read_table(spark, tables, "search_requests"), "query_text", "request_id").collect()
    known = {t: best(t, df) for t in {r["term"] for r in words}}
    expected = {(r["seq"], r["pos"], r["term"], *known[r["term"]]) for r in words if known[r["term"]]}
    found = [tuple(r) for r in search_jobs.search_request_corrections(spark, tables).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_stored_index_gives_the_same(spark, tmp_path):
    tables = tables_dir("sf0.001")
    search_jobs.write_feed_index(spark, tables, str(tmp_path / "index"))
    stored = search_jobs.search_request_corrections(spark, tables, str(tmp_path / "index"))
    assert sorted(stored.collect()) == sorted(search_jobs.search_request_corrections(spark, tables).collect())
