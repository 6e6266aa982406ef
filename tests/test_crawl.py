"""Crawl pages to posts on small made-up pages, and cursor chains against a
brute-force walk."""

from __future__ import annotations

import json

import pytest

from postflow.functions.html_items import ITEMS_AT_A_TIME, items_from_batches
from postflow.operators import crawl as cr
from postflow.plans.archive import crawl


def item(tid: str, name: str = "ann", text: str = "hi", retweets: str | None = "3", ms: str | None = "1514827805000", geo: str | None = None) -> str:
    """One made-up timeline item in the markup the search pages use."""
    parts = [f'<div class="tweet js-stream-tweet" data-tweet-id="{tid}" data-screen-name="{name}">']
    if ms is not None:
        parts.append(f'<small class="time"><span class="js-short-timestamp" data-time-ms="{ms}"></span></small>')
    parts.append(f'<p class="js-tweet-text">{text}</p>')
    parts.append('<span class="ProfileTweet-action--reply"><span class="ProfileTweet-actionCount" data-tweet-stat-count="7"></span></span>')
    if retweets is not None:
        parts.append(
            '<span class="ProfileTweet-action--retweet"><span class="ProfileTweet-actionCount" '
            f'data-tweet-stat-count="{retweets}"><span class="ProfileTweet-actionCountForAria">x</span></span></span>'
        )
    if geo is not None:
        parts.append(f'<span class="Tweet-geo" title="{geo}"></span>')
    parts.append("</div>")
    return "\n".join(parts)


def body(items: list[str], cursor: str = "c1") -> str:
    return json.dumps({"min_position": cursor, "has_more_items": True, "items_html": "\n".join(items)})


PAGE_SCHEMA = "crawl_id string, page_no int, request_cursor string, fetched_at timestamp, body string"


def test_extract_fields(spark):
    html = item(
        "101",
        text="Fast &amp; cheap <a>#<b>ride</b></a> with <a>@bob</a>\n<br>  go 😀",
        retweets="1,234",
        geo="Bandung",
    )
    pages = spark.createDataFrame([("c", 0, None, None, body([html]))], PAGE_SCHEMA)
    [r] = cr.extract_posts(cr.read_pages(pages)).collect()
    assert (r["id"], r["username"], r["retweets"], r["time_of_day"], r["geo"]) == ("101", "ann", 1234, "17:30:05", "Bandung")
    assert r["text"] == "Fast & cheap #ride with @bob go "
    assert (r["mentions"], r["hashtags"]) == ("@bob", "#ride")


def test_extract_missing_parts(spark):
    pages = spark.createDataFrame(
        [("c", 0, None, None, body([item("5", retweets=None, ms=None), item("6", retweets="1.2K", ms="bad")]))],
        PAGE_SCHEMA,
    )
    rows = sorted(cr.extract_posts(cr.read_pages(pages)).collect(), key=lambda r: r["item_no"])
    assert [(r["id"], r["retweets"], r["epoch_ms"], r["time_of_day"], r["geo"]) for r in rows] == [
        ("5", None, None, None, ""),
        ("6", None, None, None, ""),
    ]


def test_read_pages_marks_bad_bodies(spark):
    rows = [
        ("c", 0, None, None, body([item("1")])),
        ("c", 0, None, None, body([item("1")])),  # a repeated page
        ("c", 1, "c1", None, '{"min_position": "x", "items_html": "<div'),  # cut off mid-JSON
        ("c", 2, "x", None, None),
        ("c", 3, "y", None, '{"min_position": 5, "items_html": ""}'),
        ("c", 4, "z", None, "[1, 2]"),
    ]
    got = {r["page_no"]: r["good"] for r in cr.read_pages(spark.createDataFrame(rows, PAGE_SCHEMA)).collect()}
    assert got == {0: True, 1: False, 2: False, 3: False, 4: False}


@pytest.mark.parametrize("cap,expected", [(3, 3), (0, 4), (-1, 4), (None, 4)])
def test_pages_2_2_0_2(spark, cap, expected):
    sizes = [2, 2, 0, 2]
    rows = []
    n = 0
    for page_no, k in enumerate(sizes):
        items = [item(str(n + i)) for i in range(k)]
        n += k
        rows.append(("c", page_no, None if page_no == 0 else f"p{page_no - 1}", None, body(items, f"p{page_no}")))
    pages = spark.createDataFrame(rows, PAGE_SCHEMA)
    crit_rows = [] if cap is None else [("c", None, None, None, None, cap, None)]
    criteria = spark.createDataFrame(
        crit_rows, "crawl_id string, username string, since date, until date, words string, max_posts int, requested_at timestamp"
    )
    run = crawl(spark, pages, criteria)
    posts = sorted((r["post_no"], r["id"]) for r in run.posts.collect())
    assert posts == [(i + 1, str(i)) for i in range(expected)]
    counts = cr.crawl_counts(run.offsets, criteria).collect()
    if cap is not None:
        assert counts[0]["n_posts"] == expected


def test_a_page_without_a_cursor_does_not_end_its_crawl(spark):
    bare = json.dumps({"items_html": item("2")})
    rows = [("c", 0, None, None, body([item("1")])), ("c", 1, "c1", None, bare), ("c", 2, None, None, body([item("3")]))]
    criteria = spark.createDataFrame([("c", 0)], "crawl_id string, max_posts int")
    run = crawl(spark, spark.createDataFrame(rows, PAGE_SCHEMA), criteria)
    assert sorted(r["id"] for r in run.posts.collect()) == ["1", "2", "3"]


def walk(pages: dict) -> dict:
    """Brute-force chains: {(crawl, page_no): chain_no}."""
    out = {}
    by_crawl = {}
    for (c, p), (req, mp) in pages.items():
        by_crawl.setdefault(c, []).append((p, req, mp))
    for c, ps in by_crawl.items():
        starts = sorted(p for p, req, _ in ps if req is None)
        if not starts:
            continue
        cur, k, seen = starts[0], 0, set()
        while cur is not None and cur not in seen:
            seen.add(cur)
            out[(c, cur)] = k
            mp = pages[(c, cur)][1]
            nxt = sorted(p for p, req, _ in ps if mp is not None and req == mp)
            cur = nxt[0] if nxt else None
            k += 1
    return out


def test_cursor_chain_brute_force(spark):
    pages = {
        ("a", 0): (None, "m0"),
        ("a", 1): ("m0", "m1"),
        ("a", 2): ("m1", "m0"),  # points back: the chain stops at a visited page
        ("a", 3): ("zz", "m3"),
        ("b", 0): (None, None),  # unreadable start page
        ("b", 1): ("x", "y"),
        ("c", 5): ("q", "r"),  # no start page
    }
    for i in range(37):  # a long chain needs several doubling rounds
        pages[("d", i)] = (None if i == 0 else f"d{i - 1}", f"d{i}")
    rows = []
    for (c, p), (req, mp) in pages.items():
        b = None if mp is None else json.dumps({"min_position": mp, "items_html": ""})
        rows.append((c, p, req, None, b))
    got = cr.cursor_chain(cr.read_pages(spark.createDataFrame(rows, PAGE_SCHEMA))).collect()
    exp = walk(pages)
    assert {(r["crawl_id"], r["page_no"]): r["chain_no"] for r in got if r["reached"]} == exp
    assert {(r["crawl_id"], r["page_no"]) for r in got if not r["reached"]} == set(pages) - set(exp)


def test_set_aside_pages_2_2_0_2(spark):
    rows = []
    n = 0
    for page_no, k in enumerate([2, 2, 0, 2]):
        rows.append(("c", page_no, None, None, body([item(str(n + i)) for i in range(k)], f"p{page_no}")))
        n += k
    rows.append(("d", 0, None, None, None))  # an unreadable first page
    rows.append(("d", 1, "x", None, body([item("9")])))
    read = cr.read_pages(spark.createDataFrame(rows, PAGE_SCHEMA))
    counts = cr.page_post_counts(read, cr.raw_items(read))
    got = sorted(tuple(r) for r in cr.set_aside_pages(counts).collect())
    assert got == [("c", 2, "empty"), ("c", 3, "after end"), ("d", 0, "unreadable"), ("d", 1, "after end")]
    counting = {(r["crawl_id"], r["page_no"]) for r in cr.counting_pages(counts).collect()}
    assert counting == {("c", 0), ("c", 1)}


def test_set_aside_and_counting_pages_partition_the_pages(spark):
    from postflow.plans import archive
    from tests.conftest import tables_dir

    tables = tables_dir("sf0.01")
    aside = {(r["crawl_id"], r["page_no"]) for r in archive.crawl_set_aside_pages(spark, tables).collect()}
    counting = {(r["crawl_id"], r["page_no"]) for r in archive.crawl_pages_until_empty(spark, tables).collect()}
    pages = {(r["crawl_id"], r["page_no"]) for r in spark.read.parquet(f"{tables}/timeline_pages.parquet").collect()}
    assert not (aside & counting) and aside | counting == pages


def test_items_leave_a_large_batch_of_pages_in_small_ones():
    import pyarrow as pa

    pages = 300
    html = "".join(item(str(n)) for n in range(20))
    batch = pa.RecordBatch.from_pydict({"crawl_id": ["c"] * pages, "page_no": pa.array(range(pages), pa.int32()), "items_html": [html] * pages})
    sizes = [b.num_rows for b in items_from_batches(iter([batch]))]
    assert sum(sizes) == 20 * pages and max(sizes) < ITEMS_AT_A_TIME + 20


def test_workers_get_few_pages_at_a_time(spark, monkeypatch):
    import pyarrow as pa

    def sizes(batches):  # one item for each batch, with its number of pages
        for b in batches:
            yield pa.RecordBatch.from_pydict({"crawl_id": ["c"], "page_no": pa.array([b.num_rows], pa.int32()), "item_no": pa.array([0], pa.int32()), **{f: [""] for f in ("id", "username", "text", "retweets", "epoch_ms", "geo")}})

    monkeypatch.setattr(cr, "items_from_batches", sizes)
    pages = spark.range(0, 1000, 1, 1).selectExpr("'c' AS crawl_id", "int(id) AS page_no", "repeat('x', 20000) AS items_html")
    got = [r["page_no"] for r in cr.raw_items(pages).collect()]
    assert sum(got) == 1000 and max(got) * 20000 < cr.PAGE_BYTES + 100_000
