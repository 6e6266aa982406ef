"""Influence and communities against a dense solution and plain loops."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from postflow.operators import feed_stats as fs
from postflow.operators import networks
from postflow.plans import feed
from postflow.sources.tables import read_posts
from tests.conftest import tables_dir

PAIRS = "author string, mentioned string, n_posts long"


def exact_influence(pairs: list[tuple[str, str, int]], share: float) -> dict[str, float]:
    names = sorted({name for a, b, _ in pairs for name in (a, b)})
    place, n = {name: i for i, name in enumerate(names)}, len(names)
    flow = np.zeros((n, n))
    for a, b, w in pairs:
        if a != b:
            flow[place[b], place[a]] += w
    total = flow.sum(axis=0)
    flow = np.where(total > 0, flow / np.where(total > 0, total, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - share * flow, np.full(n, (1 - share) / n))))


def assert_close(found, expected: dict[str, float]) -> None:
    influence = {r["name"]: r["influence"] for r in found.collect()}
    assert influence.keys() == expected.keys() and sum(influence.values()) == pytest.approx(1, abs=1e-9)
    assert all(abs(influence[name] - x) <= 1e-5 * x for name, x in expected.items())


def test_influence_of_a_small_network(spark):
    # made-up names: a mention of oneself only, two that swap, one whom everyone mentions, a chain
    pairs = [("loner", "loner", 3), ("a", "b", 1), ("b", "a", 2), ("a", "hub", 5), ("c", "d", 1), ("d", "e", 1), ("hub", "c", 1), ("hub", "hub", 9)]
    pairs += [(f"fan{i}", "hub", i + 1) for i in range(40)]
    table = spark.createDataFrame(pairs, PAIRS)
    assert_close(networks.mention_influence(table, 0.5), exact_influence(pairs, 0.5))
    assert networks.mention_influence(table.limit(0)).count() == 0


def test_influence_in_the_feed(spark):
    tables = tables_dir("sf0.001")
    pairs = [tuple(r) for r in fs.mention_pairs(read_posts(spark, tables)).collect()]
    assert_close(feed.mention_influence(spark, tables), exact_influence(pairs, 0.85))


def plain_communities(statuses: list[list[str]]) -> dict[str, tuple[str, int]]:
    together, names = Counter(), {t for tags in statuses for t in tags}
    for tags in statuses:
        together.update((a, b) for a in set(tags) for b in set(tags) if a != b)
    degree = Counter()
    for (a, _), n in together.items():
        degree[a] += n
    whole = sum(degree.values())
    links = {pair: n for pair, n in together.items() if whole * n >= 2 * degree[pair[0]] * degree[pair[1]]}
    group = {name: name for name in names}
    for _ in range(50):
        votes: dict[str, Counter] = {}
        for (a, b), n in links.items():
            votes.setdefault(a, Counter())[group[b]] += n
        for a, sums in votes.items():
            sums[group[a]] += max(n for (x, _), n in links.items() if x == a)
        now = group | {a: min(sums, key=lambda g: (-sums[g], g)) for a, sums in votes.items()}
        if now == group:
            break
        group = now
    sizes = Counter(group.values())
    return {name: (g, sizes[g]) for name, g in group.items()}


def test_planted_communities_are_found(spark):
    # made-up hashtags: two topics that share a common tag, a pair, and a tag on its own
    topics = [["#a1", "#a2", "#a3"], ["#b1", "#b2", "#b3", "#b4"]]
    statuses = [[t[i % len(t)], t[(i + 1) % len(t)], *(["#all"] if i % 3 == 0 else [])] for i in range(24) for t in topics] + [["#x", "#y"]] * 3 + [["#solo"], []]
    used = spark.createDataFrame([(s,) for s in statuses], "tags array<string>")
    names = spark.createDataFrame([(t,) for t in sorted({t for s in statuses for t in s})], "name string")
    expected = plain_communities(statuses)
    for parts in (1, 7):
        found = networks.communities(names, networks.hashtag_links(used.repartition(parts)))
        assert {r["name"]: (r["community"], r["size"]) for r in found.collect()} == expected
    assert len({expected[t][0] for t in topics[0]}) == len({expected[t][0] for t in topics[1]}) == 1 and expected["#solo"] == ("#solo", 1)


def test_communities_in_the_feed(spark):
    tables = tables_dir("sf0.001")
    texts = fs.latest_per_id(read_posts(spark, tables), ["text"]).collect()
    expected = plain_communities([list({t.lower() for t in re.findall("#[A-Za-z0-9_]+", r["text"])}) for r in texts])
    assert {r["hashtag"]: (r["community"], r["n_hashtags"]) for r in feed.hashtag_communities(spark, tables).collect()} == expected


def test_authors_who_meet_on_hashtags(spark):
    # made-up uses: exactly ten minutes apart, a microsecond more, across midnight, and one tag that everyone uses all the time
    day = dt.datetime(2024, 3, 1, 23, 55, tzinfo=dt.timezone.utc)
    ten = dt.timedelta(minutes=10)
    uses = [("a", "#x", day), ("b", "#x", day + ten), ("c", "#x", day + 2 * ten + dt.timedelta(microseconds=1)), ("a", "#y", day), ("b", "#y", day)]
    uses += [("a", "#x", day), ("d", "#z", day), ("A", "#z", day - ten), ("d", "#z", day + ten)]
    uses += [(f"u{i % 13}", "#all", day + dt.timedelta(seconds=97 * i)) for i in range(60)]
    tags = defaultdict(set)
    for (a, tag, t), (b, other, u) in combinations(uses, 2):
        if a != b and tag == other and abs(t - u) <= ten:
            tags[min(a, b), max(a, b)].add(tag)
    expected = {(*pair, len(found)) for pair, found in tags.items()}
    assert {("a", "b", 2), ("A", "d", 1)} <= expected and not any(pair == ("b", "c") for pair in tags)
    table = spark.createDataFrame(uses, "author string, hashtag string, created_at timestamp")
    for share in (1000, 2):  # whole slots, and crowded ones in parts
        found = [tuple(r) for r in networks.coordinated_authors(table, share=share).collect()]
        assert len(found) == len(expected) and set(found) == expected
    assert networks.coordinated_authors(table.limit(0)).count() == 0


def test_rounds_of_influence_send_no_names_through_the_driver(spark, monkeypatch):
    plans, keep = [], networks.checkpoint

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(df)

    monkeypatch.setattr(networks, "checkpoint", noted)
    networks.mention_influence(spark.createDataFrame([("a", "b", 2), ("b", "c", 1), ("c", "a", 1)], PAIRS)).collect()
    assert len(plans) > 2 and not any("BroadcastExchange" in p for p in plans)
