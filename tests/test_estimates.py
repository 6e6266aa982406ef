"""Sketch-based estimates against exact answers, and encoding round trips."""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from postflow.plans import archive, feed, store_jobs


def test_distinct_authors_within_bounds(spark, sf001):
    got = {r["phrase_id"]: r["n_authors"] for r in feed.approx_distinct_authors_by_phrase(spark, sf001).collect()}
    matched = feed.fl.with_phrase_ids(feed.read_posts(spark, sf001), feed.read_table(spark, sf001, "tracked_phrases"))
    exact = {
        r["phrase_id"]: r["n"]
        for r in matched.select(F.explode("phrase_ids").alias("phrase_id"), "user_id")
        .groupBy("phrase_id")
        .agg(F.count_distinct("user_id").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    for p, n in exact.items():
        assert got[p] == n if n < 100 else abs(got[p] - n) <= 0.05 * n


def test_top_hashtags_within_bounds(spark, sf001):
    exact = {r["hashtag"]: r["n_uses"] for r in feed.hashtag_counts(spark, sf001).collect()}
    got = {r["hashtag"]: r["n_uses"] for r in feed.approx_top_hashtags(spark, sf001).collect()}
    total = sum(exact.values())
    c20 = sorted(exact.values(), reverse=True)[19]
    assert len(got) == 20
    for tag, n in got.items():
        assert abs(n - exact[tag]) <= 0.001 * total
        assert exact[tag] >= c20 - 0.002 * total
    smallest = min(exact[t] for t in got)
    assert all(n <= smallest + 0.002 * total for t, n in exact.items() if t not in got)


def test_retweet_quantiles_within_rank_bounds(spark, sf001):
    latest = feed.fs.latest_per_id(feed.read_posts(spark, sf001), ["retweet_count"])
    values = sorted(r[0] for r in latest.select("retweet_count").collect())
    n = len(values)
    got = feed.retweet_count_quantiles(spark, sf001).orderBy("q").collect()
    assert [r["q"] for r in got] == [0.5, 0.9, 0.99, 0.999]
    for r in got:
        target = math.ceil(r["q"] * n)
        lo = max(1, math.floor(target - 0.001 * n))
        hi = min(n, math.ceil(target + 0.001 * n))
        assert values[lo - 1] <= r["value"] <= values[hi - 1]
    assert [r["value"] for r in got] == sorted(r["value"] for r in got)


def test_encode_status_round_trip(spark, sf001):
    enc = {r["seq"]: json.loads(r["value"]) for r in feed.encode_status_json(spark, sf001).collect()}
    for row in feed.read_posts(spark, sf001).collect():
        v = enc[row["seq"]]
        assert v["id"] == row["id"] and v["text"] == row["text"]
        created = dt.datetime.fromisoformat(v["created_at"].replace("Z", "+00:00")).replace(tzinfo=None)
        assert created == row["created_at"]


def test_archive_topic_round_trip(spark, sf001):
    posts = {(r["crawl_id"], r["post_no"]): r for r in archive.archive_pages_to_posts(spark, sf001).collect()}
    msgs = archive.archive_posts_to_topic(spark, sf001).collect()
    assert len(msgs) == len(posts)
    for m in msgs:
        p = posts[(m["crawl_id"], m["post_no"])]
        v = json.loads(m["value"])
        sent = {"id": p["id"], "user": p["username"], "waktu": p["time_of_day"], "hastag": p["hashtags"], "text": p["text"]}
        assert v == {key: x for key, x in sent.items() if x is not None}


def test_crawl_counts_match_posts(spark, sf001):
    posts = archive.archive_pages_to_posts(spark, sf001).groupBy("crawl_id").count().collect()
    per = {r["crawl_id"]: r["count"] for r in posts}
    for r in archive.crawl_result_counts(spark, sf001).collect():
        assert r["n_posts"] == per.get(r["crawl_id"], 0)


def test_decode_topic_values_brute_force(spark, sf001):
    rows = store_jobs.read_table(spark, sf001, "topic_records").collect()
    required = {"live_statuses": ("id", "text"), "archive_posts": ("id", "user", "waktu", "hastag", "text")}
    expected = {}
    for r in rows:
        key = (r["topic"], r["partition"], r["offset"])
        good, idv, text = False, None, None
        if r["value"] is not None:
            try:
                v = json.loads(bytes(r["value"]).decode("utf-8"))
            except ValueError:
                v = None
            if isinstance(v, dict) and all(v.get(f) is not None for f in required[r["topic"]]):
                i = v["id"]
                if (isinstance(i, str) and i != "") or (isinstance(i, int) and not isinstance(i, bool)):
                    good, idv, text = True, str(i), v["text"]
        expected[key] = (good, idv, text)
    got = {
        (r["topic"], r["partition"], r["offset"]): (r["good"], r["id"], r["text"])
        for r in store_jobs.decode_topic_values(spark, sf001).collect()
    }
    assert got == expected


def test_crawl_to_documents_matches_posts(spark, sf001):
    posts = archive.archive_pages_to_posts(spark, sf001).where(F.col("id") != "").collect()
    docs = {r["_id"]: r for r in archive.archive_crawl_to_documents(spark, sf001).collect()}
    assert set(docs) == {p["id"] for p in posts}
    options = {}
    for p in posts:
        options.setdefault(p["id"], set()).add((p["username"], p["hashtags"], p["time_of_day"], p["text"]))
    for i, d in docs.items():
        assert (d["username"], d["hastag"], d["waktu"], d["text"]) in options[i]


def test_topic_rejects_match_batch_decoding(spark, sf001):
    got = {(r["topic"], r["reason"]): (r["n_records"], r["n_rows"]) for r in store_jobs.topic_rejects_by_reason(spark, sf001).collect()}
    records = store_jobs.read_table(spark, sf001, "topic_records")
    bad = store_jobs.decode_topic(records).where(~F.col("good"))
    exp = {
        (r["topic"], r["reason"]): (r["n_records"], r["n_rows"])
        for r in bad.groupBy("topic", "reason")
        .agg(F.count_distinct("partition", "offset").alias("n_records"), F.count("*").alias("n_rows"))
        .collect()
    }
    assert got == exp
