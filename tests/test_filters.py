"""Post filters on small made-up rows, and the two phrase-matching paths."""

from __future__ import annotations

import datetime as dt


from postflow.operators import filters as fl
from postflow.sources.tables import read_posts, read_table
from tests.conftest import tables_dir

UTC = dt.timezone.utc
POST = "seq long, id long, kind string, created_at timestamp, text string, screen_name string"


def made_up_posts(spark):
    rows = [
        (1, 11, "status", dt.datetime(2024, 1, 5, tzinfo=UTC), "Nice #RIDE!", "Ann"),
        (2, 12, "status", dt.datetime(2024, 1, 6, tzinfo=UTC), "the fare is cheap", " ann "),
        (3, 13, "status", dt.datetime(2024, 1, 4, 23, 59, tzinfo=UTC), "cheap food", "bob"),
        (4, 14, "status", dt.datetime(2024, 1, 5, 12, tzinfo=UTC), "rider strike", None),
        (5, 15, "status", None, "ride again", "ANN"),
    ]
    return spark.createDataFrame(rows, POST)


def phrases(spark, items):
    return spark.createDataFrame(
        [(i, p, dt.datetime(2024, 1, 1)) for i, p in items], "phrase_id int, phrase string, added_at timestamp"
    )


def test_posts_meet_phrases_in_a_join(spark):
    # made up for the test: repeated phrase ids and words, a phrase without words
    tracked = phrases(spark, [(1, "ride"), (2, "cheap fare"), (2, "ride"), (3, "the"), (4, ""), (5, "zyzzyva")])
    found = fl.with_phrase_ids(made_up_posts(spark), tracked)
    assert "Join" in found._jdf.queryExecution().analyzed().toString()
    assert {r["seq"]: r["phrase_ids"] for r in found.collect()} == {1: [1, 2], 2: [2, 3], 5: [1, 2]}


def test_tracked_phrases(spark):
    got = {r["seq"]: r["phrase_ids"] for r in fl.with_phrase_ids(made_up_posts(spark), phrases(spark, [(1, "ride"), (2, "cheap fare"), (3, "the")])).collect()}
    assert got == {1: [1], 2: [2, 3], 5: [1]}


def test_matching_posts_without_ids_are_not_sorted(spark):
    # made up for the test: a post that comes twice
    posts = made_up_posts(spark).union(made_up_posts(spark).where("seq = 5"))
    tracked = phrases(spark, [(1, "ride"), (2, "cheap fare"), (3, "the"), (4, "again"), (5, "")])
    found = fl.with_phrase_ids(posts, tracked, ids=False)
    assert found.columns == posts.columns
    assert sorted(r["seq"] for r in found.collect()) == [1, 2, 5, 5]
    plan = found.select("seq")._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_author_dates_keywords(spark):
    posts = made_up_posts(spark)
    assert {r["seq"] for r in fl.filter_author(posts, " ANN ").collect()} == {1, 5}
    assert {r["seq"] for r in fl.filter_dates(posts, "2024-01-05", "2024-01-06").collect()} == {1, 4}
    assert {r["seq"] for r in fl.filter_dates(posts, "2024-01-06", "2024-01-05").collect()} == set()
    assert {r["seq"] for r in fl.filter_keywords(posts, "CHEAP").collect()} == {2, 3}
    assert {r["seq"] for r in fl.filter_keywords(posts, "!!").collect()} == set()


def test_select_posts_matching_and_table(spark):
    posts = made_up_posts(spark)
    one = [r["seq"] for r in fl.select_posts_matching(posts, username="ann ", max_posts=2).collect()]
    assert one == [2, 1]
    criteria = spark.createDataFrame(
        [
            ("a", "ANN", None, None, None, 2, None),
            ("b", None, dt.date(2024, 1, 5), dt.date(2024, 1, 6), None, 0, None),
            ("c", None, None, None, "cheap", -1, None),
            ("d", None, None, None, "...", 0, None),
        ],
        "crawl_id string, username string, since date, until date, words string, max_posts int, requested_at timestamp",
    )
    got = sorted((r["crawl_id"], r["rank"], r["seq"]) for r in fl.select_posts(posts, criteria).collect())
    assert got == [
        ("a", 1, 2), ("a", 2, 1),
        ("b", 1, 4), ("b", 2, 1),
        ("c", 1, 2), ("c", 2, 3),
        ("d", 1, 2), ("d", 2, 4), ("d", 3, 1), ("d", 4, 3), ("d", 5, 5),
    ]
    assert fl.count_results(fl.select_posts(posts, criteria)).first()["n"] == 11


def test_requests_without_keywords_take_stretches_of_numbered_posts(spark, monkeypatch):
    # made up for the test: open and empty day ranges, a cap, posts without a time, a crawl id that comes twice
    monkeypatch.setattr(fl, "PLACES_PER_BLOCK", 2)
    day = dt.date
    rows = [
        ("since", None, day(2024, 1, 5), None, None, 0),
        ("until", None, None, day(2024, 1, 6), None, 0),
        ("capped", None, None, day(2024, 1, 6), " ", 2),
        ("author", "Ann ", None, None, None, 0),
        ("none", None, day(2024, 1, 6), day(2024, 1, 5), None, 0),
        ("all", None, None, None, None, 0),
        ("twice", "ann", None, None, None, 0),
        ("twice", "bob", None, None, None, 0),
    ]
    criteria = spark.createDataFrame(rows, "crawl_id string, username string, since date, until date, words string, max_posts int")
    found = fl.select_posts(made_up_posts(spark), criteria)
    got = {}
    for r in sorted(found.collect()):
        got.setdefault(r["crawl_id"], []).append(r["seq"])
    assert got == {
        "since": [2, 4, 1], "until": [4, 1, 3], "capped": [4, 1], "author": [2, 1, 5], "all": [2, 4, 1, 3, 5], "twice": [2, 1, 3, 5],
    }


def test_requests_without_keywords_are_not_matched_post_by_post(spark, monkeypatch):
    matched = []
    plain = fl.matching_requests
    monkeypatch.setattr(fl, "matching_requests", lambda posts, criteria, *cols: matched.extend(r["crawl_id"] for r in criteria.collect()) or plain(posts, criteria, *cols))
    rows = [("days", None, dt.date(2024, 1, 5), None, None, 0), ("word", None, None, None, "ride", 0)]
    criteria = spark.createDataFrame(rows, "crawl_id string, username string, since date, until date, words string, max_posts int")
    assert fl.select_posts(made_up_posts(spark), criteria).count() == 5
    assert matched == ["word"]


def test_reply_threads_made_up(spark):
    from postflow.operators.feed_stats import reply_threads

    # made-up reply graph: 1 <- 2 <- 3, 1 <- 4, 5 -> unknown 99, 6 <-> 7 (a cycle), 8 -> 6
    parents = [(1, None), (2, 1), (3, 2), (4, 1), (5, 99), (6, 7), (7, 6), (8, 6)]
    rows = [(i, i, "status", dt.datetime(2024, 1, 1, tzinfo=UTC), "t", "u", p) for i, p in parents]
    posts = spark.createDataFrame(rows, POST + ", in_reply_to_status_id long")
    got = sorted(tuple(r) for r in reply_threads(posts).collect())
    assert got == [(1, 2, 1), (1, 3, 2), (1, 4, 1)]


def test_reply_threads_brute_force(spark):
    from postflow.plans import feed

    tables = tables_dir("sf0.01")
    got = {tuple(r) for r in feed.reply_threads(spark, tables).collect()}
    parent = {}
    for r in sorted(feed.read_posts(spark, tables).select("seq", "id", "in_reply_to_status_id").collect()):
        parent[r["id"]] = r["in_reply_to_status_id"]
    expected = set()
    for i in parent:
        cur, depth, seen = i, 0, set()
        while parent.get(cur) is not None and parent[cur] in parent and cur not in seen:
            seen.add(cur)
            cur = parent[cur]
            depth += 1
        if depth > 0 and cur not in seen:
            expected.add((cur, i, depth))
    assert got == expected and expected


def test_single_request_path_equals_table_path(spark):
    posts = read_posts(spark, tables_dir("sf0.01"))
    criteria = read_table(spark, tables_dir("sf0.01"), "crawl_criteria")
    table = {}
    for r in fl.select_posts(posts, criteria).collect():
        table.setdefault(r["crawl_id"], []).append((r["rank"], r["seq"]))
    for c in criteria.collect():
        one = fl.select_posts_matching(posts, c["username"], c["since"], c["until"], c["words"], c["max_posts"])
        seqs = [r["seq"] for r in one.select("seq").collect()]
        assert [s for _, s in sorted(table.get(c["crawl_id"], []))] == seqs, c["crawl_id"]
