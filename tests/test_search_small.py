"""Search operators on a six-post corpus with known answers, and brute-force
checks of the positional queries on a landed sample."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from postflow.operators import search as sx
from postflow.operators.clauses import Group, Phrase, Prefix, Terms, search_clauses
from postflow.operators.index import append_index, build_index, compact_index, read_index
from postflow.sources.batches import live_batches
from postflow.plans.search_jobs import feed_index
from tests.conftest import tables_dir

CORPUS = [
    (1, "ride fare"),
    (2, "ride ride cheap fare"),
    (3, "ride to the city"),
    (4, "fare ride"),
    (5, "the and of"),
    (6, "rider strike"),
]


@pytest.fixture(scope="module")
def index(spark):
    posts = spark.createDataFrame([(s, str(s), t) for s, t in CORPUS], "seq long, id string, text string")
    return build_index(posts)


def scores(df):
    return {r["seq"]: r["score"] for r in df.collect()}


def test_stats(index):
    assert sx.corpus_stats(index) == (5.0, 2.4)


def test_term_query(index):
    got = scores(sx.search_terms(index, "ride"))
    assert got == {2: 0.333106, 1: 0.308732, 3: 0.308732, 4: 0.308732}
    assert scores(sx.search_terms(index, "cheap city")) == {3: 1.487731, 2: 1.089231}
    assert scores(sx.search_terms(index, "the")) == {}


def test_boolean(index):
    assert set(scores(sx.search_boolean(index, must="ride", must_not="fare"))) == {3}
    assert scores(sx.search_boolean(index, must_not="fare")) == {}
    both = scores(sx.search_boolean(index, must="ride", should="cheap"))
    assert set(both) == {1, 2, 3, 4}
    assert both[2] == pytest.approx(scores(sx.search_terms(index, "ride cheap"))[2], abs=1e-6)


def test_phrase(index):
    assert set(scores(sx.search_phrase(index, "ride fare"))) == {1}
    assert set(scores(sx.search_phrase(index, "ride city"))) == set()
    assert set(scores(sx.search_phrase(index, "ride in a city"))) == {3}


def test_near(index):
    assert set(scores(sx.search_near(index, "ride fare", 1))) == {1, 2}
    assert set(scores(sx.search_near(index, "ride fare", 2))) == {1, 2, 4}


def _near_frequency(words: list[str], q: list[str], slop: int) -> float:
    """The frequency of a proximity query by trying every choice of positions."""
    total = 0.0
    for x in range(len(words)):
        spreads = [
            max(p - i for i, p in enumerate(places)) - min(p - i for i, p in enumerate(places))
            for places in permutations(range(len(words)), len(q))
            if places[0] == x and [words[p] for p in places] == q
        ]
        if spreads and min(spreads) <= slop:
            total += 1 / (1 + min(spreads))
    return total


@pytest.mark.parametrize("text", ["ride fare fare", "ride ride fare", "fare cheap fare", "fare ride fare ride"])
def test_near_takes_distinct_positions(spark, text):
    corpus = ["ride fare", "ride fare fare", "fare cheap ride fare fare", "ride cheap ride fare ride", "fare cheap fare", "fare fare ride ride cheap"]
    found = build_index(spark.createDataFrame([(i, str(i), t) for i, t in enumerate(corpus)], "seq long, id string, text string"))
    stats = sx.corpus_stats(found)
    df = {t: sum(t in c.split() for c in corpus) for t in text.split()}
    weight = sum(sx.idf_value(df[t], stats[0]) for t in text.split())
    for slop in (1, 3):
        frequency = {i: _near_frequency(c.split(), text.split(), slop) for i, c in enumerate(corpus)}
        expected = {i: round(_bm(f, len(corpus[i].split()), weight, stats[1]), 6) for i, f in frequency.items() if f}
        assert scores(sx.search_near(found, text, slop)) == pytest.approx(expected, abs=2e-6)


def test_nested_clauses(index):
    ride, fare = scores(sx.search_terms(index, "ride")), scores(sx.search_terms(index, "fare"))
    phrase = scores(sx.search_phrase(index, "ride fare"))
    either = Group(should=(Phrase("ride fare", boost=2.0), Group(must=(Terms("ride"), Terms("fare")))))
    expected = {s: 2 * phrase.get(s, 0) + ride[s] + fare[s] for s in (1, 2, 4)}
    assert scores(search_clauses(index, either)) == pytest.approx(expected, abs=3e-6)
    assert set(scores(search_clauses(index, Group(must=(either,), must_not=(Prefix("CHE"),))))) == {1, 4}
    assert scores(search_clauses(index, Group(must_not=(Terms("ride"),)))) == {}
    # clauses of stop words only, and empty groups, are left out
    assert scores(search_clauses(index, Group(must=(Terms("the"), Group(), Terms("ride", boost=3.0))))) == pytest.approx({s: 3 * x for s, x in ride.items()}, abs=3e-6)
    assert scores(search_clauses(index, Terms("the"))) == {}


def test_appends_after_a_compaction_are_found(spark, tmp_path):
    path = str(tmp_path / "index")

    def posts(rows):
        return spark.createDataFrame([(s, str(s), t) for s, t in rows], "seq long, id string, text string")

    for s, t in CORPUS[:4]:
        append_index(path, posts([(s, t)]), s)
    before = scores(sx.search_terms(read_index(spark, path), "ride fare"))
    for _ in range(2):  # the second one changes nothing
        compact_index(spark, path)
        assert len(live_batches(spark, path)) == 1
        assert scores(sx.search_terms(read_index(spark, path), "ride fare")) == before
    append_index(path, posts(CORPUS[:1]), 1)  # a replay of a merged batch
    append_index(path, posts(CORPUS[4:]), 5)
    for _ in range(2):
        assert sorted(r["seq"] for r in read_index(spark, path).docs.collect()) == [1, 2, 3, 4, 5, 6]
        compact_index(spark, path)


def test_daily_batches_are_read_only_to_merge_them(spark, tmp_path, monkeypatch):
    from postflow.plans import search_jobs
    from postflow.sources.tables import STATUSES

    # made-up feed of two days: a row that comes twice, an empty text, a missing text and a notice
    feed = [(1, 1, "status", 1, "ride fare"), (2, 2, "status", 2, "cheap ride"), (2, 2, "status", 2, "cheap ride"),
            (3, 3, "status", 2, ""), (4, 4, "status", 1, None), (5, 1, "delete", 2, None)]
    rows = [{"seq": s, "id": i, "kind": k, "received_at": dt.datetime(2024, 3, day, 12), "text": t} for s, i, k, day, t in feed]
    spark.createDataFrame(rows, STATUSES).write.parquet(f"{tmp_path}/statuses.parquet")
    read, index = [], str(tmp_path / "index")
    monkeypatch.setattr(search_jobs.ix, "read_index", lambda *a: read.append(live_batches(*a)) or read_index(*a))
    found = sorted(map(tuple, search_jobs.index_compaction(spark, str(tmp_path), index).collect()))
    assert [len(batches) for batches in read] == [1]  # the merged one
    assert found == [("cheap", 2, 2, [0, 0], 2), ("fare", 1, 1, [1], 2), ("ride", 1, 1, [0], 2), ("ride", 2, 2, [1, 1], 2)]
    assert sorted(r["seq"] for r in read_index(spark, index).docs.collect()) == [1, 2, 2, 3]


def test_patterns_and_ranges(index):
    assert set(scores(sx.search_prefix(index, "RIDE"))) == {1, 2, 3, 4, 6}
    assert set(scores(sx.search_wildcard(index, "ri?e*"))) == {1, 2, 3, 4, 6}
    assert set(scores(sx.search_regex(index, "ride"))) == {1, 2, 3, 4}
    assert set(scores(sx.search_term_range(index, "cheap", "city"))) == {2, 3}
    assert set(scores(sx.search_term_range(index, "cheap", "city", False, False))) == set()
    assert set(scores(sx.search_all(index))) == {1, 2, 3, 4, 5, 6}
    with pytest.raises(ValueError):
        sx.search_wildcard(index, "*ide")


def test_fuzzy(index):
    assert set(scores(sx.search_fuzzy(index, "ried", 1))) == {1, 2, 3, 4}


def test_osa_distance():
    assert sx.osa_distance("ried", "ride") == 1
    assert sx.osa_distance("ca", "abc") == 3
    assert sx.osa_distance("", "ab") == 2


def test_boosted_clauses_add(index):
    ride, cheap = scores(sx.search_terms(index, "ride")), scores(sx.search_terms(index, "cheap"))
    twice = {s: 2 * ride[s] + cheap.get(s, 0) for s in ride}
    assert scores(sx.search_boosted(index, "ride", "cheap", 2.0)) == pytest.approx(twice, abs=3e-6)
    a = scores(sx.search_boosted(index, "ride", "cheap", 1.0))
    assert a == scores(sx.search_terms(index, "ride cheap"))


def test_top_and_many(spark, index):
    top = [tuple(r) for r in sx.search_top(index, "ride", 2).collect()]
    assert top == [(1, "2", "ride ride cheap fare", 0.333106), (2, "1", "ride fare", 0.308732)]
    reqs = spark.createDataFrame([(10, "RIDE"), (11, "the"), (12, None), (13, "cheap  #City")], "request_id long, query_text string")
    many = sorted(tuple(r) for r in sx.search_many(index, reqs, 2).collect())
    assert many == [(10, 1, 2, "2", 0.333106), (10, 2, 1, "1", 0.308732), (13, 1, 3, "3", 1.487731), (13, 2, 2, "2", 1.089231)]


def test_ids(spark, index):
    ids = spark.createDataFrame([("3",), ("9",), (None,)], "id string")
    got = sx.search_id(index, ids).collect()
    assert [(r["seq"], r["id"]) for r in got] == [(3, "3")]
    assert got[0]["score"] == round(math.log(1 + (6 - 1 + 0.5) / 1.5), 6)


def test_index_in_pieces_scores_like_at_once(spark, tmp_path):
    posts = spark.createDataFrame([(s, str(s), t) for s, t in CORPUS], "seq long, id string, text string")
    path = str(tmp_path / "idx")
    append_index(path, posts.where("seq <= 3"), 0)
    append_index(path, posts.where("seq > 3"), 1)
    append_index(path, posts.where("seq > 3"), 1)  # a replayed batch changes nothing
    pieces = read_index(spark, path)
    assert scores(sx.search_terms(pieces, "ride cheap")) == scores(sx.search_terms(build_index(posts), "ride cheap"))


# ---- brute force over a landed sample -------------------------------------


@pytest.fixture(scope="module")
def sample(spark):
    idx = feed_index(spark, tables_dir("sf0.001"))
    pos = defaultdict(lambda: defaultdict(list))
    dl = {}
    for r in idx.postings.collect():
        pos[r["seq"]][r["term"]] = list(r["positions"])
        dl[r["seq"]] = r["dl"]
    return idx, pos, dl


def _qdl(d):
    if d < 40:
        return d
    x = d - 24
    s = max(x.bit_length() - 4, 0)
    return 24 + ((x >> s) << s)


def _brute_stats(dl):
    n = len([d for d in dl.values() if d > 0])
    return n, sum(d for d in dl.values() if d > 0) / n


def _bm(f, d, idf_total, avgdl):
    return idf_total * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * _qdl(d) / avgdl))


def test_phrase_and_near_brute_force(spark, sample):
    idx, pos, dl = sample
    n, avgdl = _brute_stats(dl)
    q = sx.analyze_query(spark, "lone kagaten")
    df = Counter(t for s in pos for t in pos[s])
    idf_total = sum(math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5)) for t, _ in q)
    (t0, q0), (t1, q1) = q
    exp_phrase, exp_near = {}, {}
    for s, terms in pos.items():
        if t0 in terms and t1 in terms:
            f = sum(1 for p in terms[t0] if p + q1 - q0 in terms[t1])
            if f:
                exp_phrase[s] = round(_bm(f, dl[s], idf_total, avgdl), 6)
            g = 0.0
            for x0 in terms[t0]:
                a = x0 - q0
                d = min(abs((x1 - q1) - a) for x1 in terms[t1])
                if d <= 2:
                    g += 1 / (1 + d)
            if g:
                exp_near[s] = round(_bm(g, dl[s], idf_total, avgdl), 6)
    got_phrase = scores(sx.search_phrase(idx, "lone kagaten"))
    got_near = scores(sx.search_near(idx, "lone kagaten", 2))
    assert set(got_phrase) == set(exp_phrase)
    assert all(got_phrase[s] == pytest.approx(exp_phrase[s], abs=2e-6) for s in exp_phrase)
    assert set(got_near) == set(exp_near)
    assert all(got_near[s] == pytest.approx(exp_near[s], abs=2e-6) for s in exp_near)


def test_boolean_brute_force(spark, sample):
    idx, pos, dl = sample
    got = set(scores(sx.search_boolean(idx, must="loriem", should="dormiku", must_not="kopipagi")))
    exp = {s for s, t in pos.items() if "loriem" in t and "kopipagi" not in t}
    assert got == exp


def test_fuzzy_brute_force(spark, sample):
    idx, pos, dl = sample
    vocab = {t for s in pos for t in pos[s]}
    cands = sorted(
        ((1 - sx.osa_distance(t, "dormiku") / min(len(t), 7), t) for t in vocab if sx.osa_distance(t, "dormiku") <= 2),
        key=lambda x: (-x[0], x[1]),
    )[:50]
    kept = {t for _, t in cands}
    exp = {s for s, t in pos.items() if kept & set(t)}
    assert set(scores(sx.search_fuzzy(idx, "dormiku", 2))) == exp


def test_stored_index_answers_like_derived(spark, tmp_path):
    from postflow.plans import search_jobs

    tables = tables_dir("sf0.001")
    path = str(tmp_path / "feed-index")
    search_jobs.write_feed_index(spark, tables, path)
    for job in (search_jobs.search_terms_bm25, search_jobs.search_phrase, search_jobs.search_prefix):
        stored = sorted(map(tuple, job(spark, tables, index_path=path).collect()))
        derived = sorted(map(tuple, job(spark, tables).collect()))
        assert stored == derived, job.__name__


def test_pattern_and_range_dispatch(index):
    assert scores(sx.search_pattern(index, "rid", "prefix")) == scores(sx.search_prefix(index, "rid"))
    assert scores(sx.search_range(index, "cheap", "city")) == scores(sx.search_term_range(index, "cheap", "city"))
    assert set(scores(sx.search_range(index, "2", "4", field="id"))) == {2, 3, 4}
    assert set(scores(sx.search_range(index, "2", "4", False, field="id"))) == {3}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_pruned_requests_equal_exhaustive(spark, scale):
    tables = tables_dir(scale)
    idx = feed_index(spark, tables)
    reqs = spark.read.parquet(f"{tables}/search_requests.parquet")
    pruned = sorted(map(tuple, sx.search_many(idx, reqs, 20, prune=True).collect()))
    full = sorted(map(tuple, sx.search_many(idx, reqs, 20, prune=False).collect()))
    assert pruned == full
    few = sorted(map(tuple, sx.search_many(idx, reqs, 3, prune=True).collect()))
    assert few == sorted(map(tuple, sx.search_many(idx, reqs, 3, prune=False).collect()))


def test_requests_for_common_words_score_few_posts(spark, monkeypatch):
    monkeypatch.setattr(sx, "FIRST_SHARE", 100)
    monkeypatch.setattr(sx, "SHARE_STEP", 4)
    # made-up posts: red, blue and sky are each in every second to fourth post, among 0 to 12 other words
    text = "concat_ws(' ', if(id % 2 = 0, 'red', 'x'), if(id % 3 = 0, 'blue', 'y'), if(id % 4 = 1, 'sky sky', 'z'), repeat('w ', int(id * 7 % 13)))"
    posts = spark.range(4000).selectExpr("id AS seq", "id", f"{text} AS text")
    reqs = spark.createDataFrame([(1, "red blue"), (2, "sky blue"), (3, "red"), (4, "blue sky red red"), (5, "none")], "request_id long, query_text string")
    scored = []
    best = sx.best_scores
    monkeypatch.setattr(sx, "best_scores", lambda *a: scored.append(best(*a)) or scored[-1])
    pruned = sorted(map(tuple, sx.search_many(build_index(posts), reqs, 5).collect()))
    assert pruned == sorted(map(tuple, sx.search_many(build_index(posts), reqs, 5, prune=False).collect()))
    assert 20 <= scored[0].count() < 1000  # 8,000 posts and more hold a word of a request


def test_many_phrases_equal_single_phrase_searches(spark):
    tables = tables_dir("sf0.001")
    idx = feed_index(spark, tables)
    reqs = spark.read.parquet(f"{tables}/search_requests.parquet").orderBy("request_id").limit(40)
    rows = reqs.collect()
    many = {}
    for r in sx.search_many_phrases(idx, reqs, 5).collect():
        many.setdefault(r["request_id"], []).append((r["rank"], r["seq"], r["score"]))
    docs = {r["seq"]: r["id"] for r in idx.docs.select("seq", "id").collect()}
    for r in rows:
        if r["query_text"] is None:
            assert r["request_id"] not in many
            continue
        top = sx.top_hits(sx.search_phrase(idx, r["query_text"]), 5).collect()
        expected = [(i + 1, t["seq"], t["score"]) for i, t in enumerate(top)]
        assert sorted(many.get(r["request_id"], [])) == expected, r["query_text"]
        assert all(docs[s] is not None for _, s, _ in expected)


def test_requests_for_phrases_only_meet_posts_with_their_steps(spark):
    rows = [(1, 4, [(0, "red"), (1, "blue"), (3, "red"), (4, "sky")]), (2, 2, [(0, "blue"), (5, "red")])]
    posts = spark.createDataFrame(rows, "seq long, dl int, m array<struct<pos: int, term: string>>")
    steps = {tuple(r) for r in sx.post_steps(posts, [1, 2]).where("gap > 0").collect()}
    assert steps == {(1, 4, "red", 1, "blue", 0), (1, 4, "blue", 2, "red", 1), (1, 4, "red", 1, "sky", 3)}


def test_postings_are_shuffled_once_for_writing(spark):
    from postflow.operators import index as ix

    # made up for the test: an arrival number that comes twice
    posts = spark.createDataFrame([(2, 20, "taxi ride taxi"), (1, 10, "ride"), (2, 20, "taxi ride taxi")], "seq long, id long, text string")
    written = ix._clustered_postings_of(ix._analysed(posts))
    assert written._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    rows = [tuple(r) for r in written.collect()]
    assert rows == [("ride", 1, 1, [0], 1), ("ride", 2, 2, [1, 1], 3), ("taxi", 2, 4, [0, 0, 2, 2], 3)]
    assert sorted(rows) == sorted(tuple(r) for r in ix.index_postings(posts).collect())
