"""Search over the index tables as DataFrame jobs.

Every kind of query is a structured operator rather than a query string:
term (BM25), boolean, phrase, proximity, prefix / wildcard / regular
expression, fuzzy, term range, id range, id lookup and match-all. Matches are
``(seq, score)`` frames; ``top_hits``, ``fetch_hits`` and ``rank_hits`` turn
them into ranked hits.

Scoring is BM25 (k1 = 1.2, b = 0.75) with a document length quantised to its
four highest bits above 24 tokens, computed in double precision from stored
counts and rounded to 6 decimals before ranking. Query terms never leave the
cluster as data: only the (short) analysed query text and two corpus scalars
(N and the mean length) are read by the Spark driver to build the expressions.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.functions.text import lower_cp, positioned_terms
from postflow.operators.index import Index
from postflow.session import new_run_folder, ship_package, stored

K1 = 1.2
B = 0.75
DEFAULT_TOP = 20
FUZZY_MAX_TERMS = 50
# Stands for a position that a term doesn't have.
_NO_PLACE = 1 << 29


# ---------------------------------------------------------------- scoring --


def quantized_length(dl: Column) -> Column:
    """Document length as the norm stores it: exact below 40, else 24 plus
    (dl - 24) with all but its four highest bits cleared."""
    x = dl - F.lit(24)
    shift = F.greatest(F.length(F.bin(x)) - F.lit(4), F.lit(0))
    step = F.pow(F.lit(2), shift).cast("int")
    coarse = F.lit(24) + x - F.pmod(x, step)
    return F.when(dl < 40, dl).otherwise(coarse).cast("double")


def idf(df: Column | float, n_docs: float) -> Column:
    df = df if isinstance(df, Column) else F.lit(float(df))
    return F.log(F.lit(1.0) + (F.lit(n_docs) - df + F.lit(0.5)) / (df + F.lit(0.5)))


def idf_value(df: float, n_docs: float) -> float:
    return math.log(1.0 + (n_docs - df + 0.5) / (df + 0.5))


def length_norm(dl: Column, avgdl: float) -> Column:
    return F.lit(K1) * (F.lit(1 - B) + F.lit(B) * quantized_length(dl) / F.lit(avgdl))


def bm25(freq: Column, dl: Column, idf_col: Column, avgdl: float) -> Column:
    return idf_col * freq * F.lit(K1 + 1) / (freq + length_norm(dl, avgdl))


def corpus_stats(index: Index) -> tuple[float, float]:
    """(N, avgdl): documents with at least one term and their mean length."""
    # conditional aggregates rather than a filter: a filter on dl would be
    # pushed below the projection and analyse every text twice
    row = index.docs.agg(
        F.count_if(F.col("dl") > 0).alias("n"), F.sum(F.when(F.col("dl") > 0, F.col("dl"))).alias("total")
    ).first()
    n = float(row["n"] or 0)
    return n, (float(row["total"]) / n) if n else 0.0


def analyze_query(spark: SparkSession, text: str | None) -> list[tuple[str, int]]:
    """The query's (term, position) list, analysed exactly as documents are."""
    if text is None:
        return []
    row = spark.range(1).select(positioned_terms(F.lit(text)).alias("t")).first()
    return [(r["term"], int(r["pos"])) for r in row["t"]]


def query_terms(spark: SparkSession, text: str | None) -> list[str]:
    return [t for t, _ in analyze_query(spark, text)]


def weight_map(weights: dict[str, float]) -> Column:
    pairs = []
    for term, w in sorted(weights.items()):
        pairs += [F.lit(term), F.lit(float(w))]
    return F.create_map(*pairs)


def term_view(index: Index, terms: list[str]) -> tuple[DataFrame, tuple[float, float]]:
    """Postings of ``terms`` only, and the corpus statistics (N, avgdl).

    On a stored index the term filter is a literal IN list that reaches the
    Parquet scan. On an index derived from posts, the posts are analysed
    once: each post keeps only its query-term tokens, the posts holding any
    are written to a run folder, and N and the total length are observed
    over all posts in the same pass.
    """
    wanted = sorted(set(terms))
    if index.source is None:
        return index.postings.where(F.col("term").isin(wanted)), corpus_stats(index)
    matched, stats = _analysed(index.source, lambda t: F.filter(t, lambda x: x["term"].isin(wanted)))
    return _postings(matched.select("seq", "dl", F.inline("m"))), stats


def request_posts(index: Index, vocabulary: DataFrame) -> tuple[DataFrame, tuple[float, float]]:
    """Posts that hold terms of ``vocabulary``, a table of any length, and the corpus statistics (N, avgdl).

    A post has its quantised length ``len`` and the frequencies of those terms, ``tfs``, with the terms' ``marks``.
    The posts are stored, for the steps of a request job that read them again.
    """
    if index.source is None:
        tokens, stats = index.postings.select("seq", "dl", "term", "tf"), corpus_stats(index)
    else:
        analysed, stats = _analysed(index.source, lambda t: F.transform(t, lambda x: x["term"]))
        tokens = analysed.select("seq", "dl", F.explode("m").alias("term"), F.lit(1).alias("tf"))
    held = tokens.where(F.col("seq").isNotNull()).join(vocabulary, "term", "left_semi").repartition("seq")
    counted = held.groupBy("seq", "term").agg(F.sum("tf").cast("int").alias("tf"), F.first("dl").alias("dl"))
    posts = counted.groupBy("seq").agg(
        quantized_length(F.first("dl")).cast("int").alias("len"),
        F.map_from_entries(F.collect_list(F.struct("term", "tf"))).alias("tfs"),
    )
    return stored(posts.withColumn("marks", _marks(F.map_keys("tfs"))), "request-posts"), stats


def _analysed(source: DataFrame, tokens: Callable[[Column], Column]) -> tuple[DataFrame, tuple[float, float]]:
    """Posts with the tokens asked for (seq, dl, m), written in one pass that also observes (N, avgdl)."""
    analysed = source.select("seq", positioned_terms("text").alias("t")).select(
        "seq", F.size("t").cast("int").alias("dl"), tokens(F.col("t")).alias("m")
    )
    corpus = Observation("corpus")
    observed = analysed.observe(
        corpus,
        F.count_if(F.col("dl") > 0).alias("n"),
        F.sum(F.when(F.col("dl") > 0, F.col("dl"))).alias("total"),
    )
    out = new_run_folder(source.sparkSession, "query-terms")
    observed.where(F.size("m") > 0).write.parquet(out)
    metrics = corpus.get
    n = float(metrics["n"] or 0)
    return source.sparkSession.read.parquet(out), (n, float(metrics["total"] or 0) / n if n else 0.0)


def _postings(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("term", "seq").agg(
        F.count("*").cast("int").alias("tf"),
        F.sort_array(F.collect_list(F.col("pos").cast("int"))).alias("positions"),
        F.first("dl").alias("dl"),
    )


def term_contributions(
    index: Index, terms: list[str], stats: tuple[float, float] | None = None
) -> tuple[DataFrame, tuple[float, float]]:
    """Postings of ``terms`` with df, idf and the BM25 contribution ``w``,
    and the corpus statistics used."""
    postings, view_stats = term_view(index, terms)
    stats = stats or view_stats
    return contributions(postings, stats), stats


def contributions(postings: DataFrame, stats: tuple[float, float]) -> DataFrame:
    """BM25 contribution ``w`` of each posting (with df and idf of its term)."""
    n_docs, avgdl = stats
    dfs = postings.groupBy("term").agg(F.count("*").alias("df"))
    # one row per query term: a proven bound
    with_df = postings.join(F.broadcast(dfs), "term")
    return with_df.withColumn("idf", idf(F.col("df"), n_docs)).withColumn(
        "w", bm25(F.col("tf"), F.col("dl"), F.col("idf"), avgdl)
    )


def _round(c: Column) -> Column:
    return F.round(c, 6)


# ------------------------------------------------------------- term query --


def search_terms(index: Index, text: str, stats: tuple[float, float] | None = None) -> DataFrame:
    """Posts holding any query term, scored by summed BM25 (a repeated term counts twice)."""
    spark = index.docs.sparkSession
    terms = query_terms(spark, text)
    return search_term_list(index, terms, stats)


def search_term_list(index: Index, terms: list[str], stats: tuple[float, float] | None = None) -> DataFrame:
    if not terms:
        return _empty_matches(index)
    weights = Counter(terms)
    contrib, _ = term_contributions(index, terms, stats)
    return contrib.groupBy("seq").agg(
        _round(F.sum(F.col("w") * F.element_at(weight_map(weights), F.col("term")))).alias("score")
    )


def _empty_matches(index: Index) -> DataFrame:
    return index.docs.select("seq", F.lit(1.0).alias("score")).limit(0)


def search_boolean(
    index: Index,
    must: str | None = None,
    should: str | None = None,
    must_not: str | None = None,
    stats: tuple[float, float] | None = None,
) -> DataFrame:
    """Required, optional and excluded terms; scores of matching terms add.

    With required terms present, optional ones only add score; with none,
    at least one optional term must match. Exclusion alone matches nothing.
    """
    spark = index.docs.sparkSession
    must_t = query_terms(spark, must)
    should_t = query_terms(spark, should)
    not_t = sorted(set(query_terms(spark, must_not)))
    if not must_t and not should_t:
        return _empty_matches(index)
    weights = Counter(must_t) + Counter(should_t)
    need = sorted(set(must_t))
    postings, view_stats = term_view(index, must_t + should_t + not_t)
    scored_terms = sorted(set(must_t + should_t))
    contrib = contributions(postings.where(F.col("term").isin(scored_terms)), stats or view_stats)
    is_must = F.col("term").isin(need) if need else F.lit(False)
    grouped = contrib.groupBy("seq").agg(
        _round(F.sum(F.col("w") * F.element_at(weight_map(weights), F.col("term")))).alias("score"),
        F.count_if(is_must).alias("n_must"),
    )
    if need:
        grouped = grouped.where(F.col("n_must") == len(need))
    matches = grouped.select("seq", "score")
    if not_t:
        excluded = postings.where(F.col("term").isin(not_t)).select("seq")
        matches = matches.join(excluded, "seq", "left_anti")
    return matches


def search_boosted(
    index: Index, a: str, b: str, factor: float = 2.0, stats: tuple[float, float] | None = None
) -> DataFrame:
    """Two optional clauses, the first weighted by ``factor`` against the second."""
    spark = index.docs.sparkSession
    a_t, b_t = query_terms(spark, a), query_terms(spark, b)
    if not a_t and not b_t:
        return _empty_matches(index)
    weights: dict[str, float] = {}
    for t, c in Counter(a_t).items():
        weights[t] = weights.get(t, 0.0) + factor * c
    for t, c in Counter(b_t).items():
        weights[t] = weights.get(t, 0.0) + c
    contrib, _ = term_contributions(index, a_t + b_t, stats)
    return contrib.groupBy("seq").agg(
        _round(F.sum(F.col("w") * F.element_at(weight_map(weights), F.col("term")))).alias("score")
    )


# ---------------------------------------------------- phrase and proximity --


def _phrase_candidates(postings: DataFrame, q: list[tuple[str, int]]) -> DataFrame:
    """Posts holding every distinct query term: seq, dl, m (term -> positions)."""
    distinct = sorted({t for t, _ in q})
    return (
        postings.groupBy("seq")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("term", "positions"))).alias("m"),
            F.first("dl").alias("dl"),
            F.count("*").alias("n_terms"),
        )
        .where(F.col("n_terms") == len(distinct))
    )


def _idf_sum(postings: DataFrame, q: list[tuple[str, int]], n_docs: float) -> float:
    """Summed idf of the query terms (one small row per distinct term)."""
    terms = [t for t, _ in q]
    rows = postings.groupBy("term").agg(F.count("*").alias("df")).collect()
    dfs = {r["term"]: r["df"] for r in rows}
    return sum(idf_value(dfs.get(t, 0), n_docs) for t in terms)


def _phrase_score(freq: Column, idf_total: float, avgdl: float) -> Column:
    return bm25(freq, F.col("dl"), F.lit(idf_total), avgdl)


def phrase_scores(postings: DataFrame, q: list[tuple[str, int]], stats: tuple[float, float]) -> DataFrame:
    """(seq, score), unrounded, of posts holding the analysed phrase ``q``;
    ``postings`` are those of its terms."""
    t0, q0 = q[0]
    m = F.col("m")

    def at_all(p: Column) -> Column:
        conds = [F.array_contains(F.element_at(m, t), p + F.lit(qi - q0)) for t, qi in q[1:]]
        return reduce(lambda a, b: a & b, conds, F.lit(True))

    freq = F.size(F.filter(F.element_at(m, t0), at_all)).cast("double")
    cands = _phrase_candidates(postings, q).withColumn("f", freq).where(F.col("f") > 0)
    idf_total = _idf_sum(postings, q, stats[0])
    return cands.select("seq", _phrase_score(F.col("f"), idf_total, stats[1]).alias("score"))


def search_phrase(index: Index, text: str, stats: tuple[float, float] | None = None) -> DataFrame:
    """Posts holding the query terms at the query's relative positions.

    The phrase frequency f counts start positions p where every term t_i
    occurs at p + q_i - q_0; posts with f > 0 are scored by BM25 with the
    summed idf of the query terms.
    """
    spark = index.docs.sparkSession
    q = analyze_query(spark, text)
    if not q:
        return _empty_matches(index)
    postings, view_stats = term_view(index, [t for t, _ in q])
    return phrase_scores(postings, q, stats or view_stats).withColumn("score", _round(F.col("score")))


def search_near(
    index: Index, text: str, slop: int = 2, stats: tuple[float, float] | None = None
) -> DataFrame:
    """The query terms within ``slop`` position moves of their query layout.

    For each position x_0 of the first term, the other terms take distinct
    positions minimising the spread max(x_i - q_i) - min(x_i - q_i); each x_0
    whose smallest spread d is at most ``slop`` adds 1 / (1 + d) to the
    frequency. The minimum is found by trying each shifted position as the
    window's low end: a term's occurrences in the query, in order, then take
    the first free position at or above it.
    """
    spark = index.docs.sparkSession
    q = analyze_query(spark, text)
    if not q:
        return _empty_matches(index)
    postings, view_stats = term_view(index, [t for t, _ in q])
    stats = stats or view_stats
    t0, q0 = q[0]
    layout: dict[str, list[int]] = {}
    for t, qi in q[1:]:
        layout.setdefault(t, []).append(qi)
    m = F.col("m")

    def shifted(places: Column, qi: int) -> Column:
        return F.transform(places, lambda p: p - F.lit(qi))

    def highest(places: Column, offsets: list[int], low: Column) -> Column:
        """The largest shifted position that a term needs above ``low``."""

        def take(taken: Column, qi: Column) -> Column:
            free = F.filter(places, lambda p: (p >= low + qi) & (p > taken["last"]))
            place = F.coalesce(F.array_min(free), F.lit(_NO_PLACE))
            return F.struct(place.alias("last"), F.greatest(taken["high"], place - qi).alias("high"))

        start = F.struct(F.lit(-1).alias("last"), F.lit(-_NO_PLACE).alias("high"))
        return F.aggregate(F.array(*map(F.lit, offsets)), start, take, lambda taken: taken["high"])

    def spread_for(x0: Column) -> Column:
        a = x0 - F.lit(q0)
        free = {t: F.filter(F.element_at(m, t), lambda p: p != x0) if t == t0 else F.element_at(m, t) for t in layout}
        ends = [shifted(free[t], qi) for t, offsets in layout.items() for qi in offsets]
        lows = F.filter(F.concat(F.array(a), *ends), lambda v: (v <= a) & (v >= a - F.lit(slop)))
        return F.array_min(
            F.transform(lows, lambda low: F.greatest(a, a, *(highest(free[t], o, low) for t, o in layout.items())) - low)
        )

    freq = F.aggregate(
        F.transform(F.element_at(m, t0), spread_for),
        F.lit(0.0),
        lambda total, d: total + F.when(d <= slop, F.lit(1.0) / (F.lit(1.0) + d)).otherwise(F.lit(0.0)),
    )
    scored = _phrase_candidates(postings, q).withColumn("f", freq).where(F.col("f") > 0)
    idf_total = _idf_sum(postings, q, stats[0])
    return scored.select("seq", _round(_phrase_score(F.col("f"), idf_total, stats[1])).alias("score"))


# ------------------------------------------------- constant-score queries --


def _constant(matching_postings: DataFrame) -> DataFrame:
    return matching_postings.select("seq").distinct().withColumn("score", F.lit(1.0))


def search_prefix(index: Index, prefix: str) -> DataFrame:
    spark = index.docs.sparkSession
    p = spark.range(1).select(lower_cp(F.lit(prefix)).alias("p")).first()["p"]
    return _constant(index.postings.where(F.col("term").startswith(p)))


def wildcard_to_like(pattern: str) -> str:
    """'*' -> any run, '?' -> one code point, everything else literal."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in "%_\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def search_wildcard(index: Index, pattern: str) -> DataFrame:
    """Whole-term wildcard match; a leading wildcard is refused (it would scan every term)."""
    spark = index.docs.sparkSession
    p = spark.range(1).select(lower_cp(F.lit(pattern)).alias("p")).first()["p"]
    if not p or p[0] in "*?":
        raise ValueError("a wildcard pattern may not start with '*' or '?'")
    return _constant(index.postings.where(F.col("term").like(wildcard_to_like(p))))


def search_regex(index: Index, pattern: str) -> DataFrame:
    """Terms wholly matching a regular expression."""
    return _constant(index.postings.where(F.col("term").rlike(f"^(?:{pattern})\\z")))


def search_term_range(
    index: Index,
    lo: str | None,
    hi: str | None,
    lo_inclusive: bool = True,
    hi_inclusive: bool = True,
) -> DataFrame:
    """Terms between two bounds in code-point order; either bound may be open."""
    term = F.col("term")
    cond = F.lit(True)
    if lo is not None:
        cond = cond & ((term >= lo) if lo_inclusive else (term > lo))
    if hi is not None:
        cond = cond & ((term <= hi) if hi_inclusive else (term < hi))
    return _constant(index.postings.where(cond))


def search_pattern(index: Index, pattern: str, kind: str = "prefix") -> DataFrame:
    """Constant-score term pattern: ``kind`` is prefix, wildcard or regex."""
    if kind == "prefix":
        return search_prefix(index, pattern)
    if kind == "wildcard":
        return search_wildcard(index, pattern)
    if kind == "regex":
        return search_regex(index, pattern)
    raise ValueError(f"unknown pattern kind {kind!r}")


def search_range(
    index: Index, lo: str | None, hi: str | None, inclusive: bool = True, field: str = "value"
) -> DataFrame:
    """Constant-score range over terms (``field='value'``) or stored ids
    (``field='id'``), compared as text."""
    if field == "value":
        return search_term_range(index, lo, hi, inclusive, inclusive)
    if field == "id":
        ids = index.docs
        cond = F.lit(True)
        if lo is not None:
            cond = cond & ((F.col("id") >= lo) if inclusive else (F.col("id") > lo))
        if hi is not None:
            cond = cond & ((F.col("id") <= hi) if inclusive else (F.col("id") < hi))
        return ids.where(cond).select("seq", F.lit(1.0).alias("score"))
    raise ValueError(f"unknown field {field!r}")


def search_id_range(index: Index, lo: str, hi: str) -> DataFrame:
    """Stored ids between lo and hi (inclusive), compared as text."""
    return index.docs.where((F.col("id") >= lo) & (F.col("id") <= hi)).select(
        "seq", "id", F.lit(1.0).alias("score")
    )


def search_id(index: Index, ids: DataFrame) -> DataFrame:
    """Exact lookup of stored ids (column ``id``, text), scored by the id's idf.

    N is the number of documents and df the documents carrying the id.
    """
    docs = index.docs.select("seq", "id")
    n_docs = docs.count()
    wanted = ids.select(F.col("id").cast("string").alias("id")).where(F.col("id").isNotNull()).distinct()
    hits = docs.join(wanted, "id", "left_semi")
    dfs = hits.groupBy("id").agg(F.count("*").alias("df"))
    return hits.join(dfs, "id").select(
        "seq", "id", _round(idf(F.col("df"), float(n_docs))).alias("score")
    )


def search_all(index: Index) -> DataFrame:
    return index.docs.select("seq", F.lit(1.0).alias("score"))


# ------------------------------------------------------------------ fuzzy --


def osa_distance(a: str, b: str) -> int:
    """Optimal string alignment distance over code points (adjacent swap = 1)."""
    la, lb = len(a), len(b)
    d = [[0] * (lb + 1) for _ in range(la + 1)]
    for i in range(la + 1):
        d[i][0] = i
    for j in range(lb + 1):
        d[0][j] = j
    for i in range(1, la + 1):
        for j in range(1, lb + 1):
            cost = 0 if a[i - 1] == b[j - 1] else 1
            d[i][j] = min(d[i - 1][j] + 1, d[i][j - 1] + 1, d[i - 1][j - 1] + cost)
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i][j] = min(d[i][j], d[i - 2][j - 2] + 1)
    return d[la][lb]


def _osa_udf(query: str):
    @F.pandas_udf(T.IntegerType())
    def osa(terms: pd.Series) -> pd.Series:
        return terms.map(lambda t: osa_distance(t, query)).astype("int32")

    return osa


def fuzzy_terms(index: Index, term: str, max_edits: int = 2, max_terms: int = FUZZY_MAX_TERMS) -> DataFrame:
    """Vocabulary terms within ``max_edits`` of ``term``: term, edits, w, df.

    A native Levenshtein bound (a swap costs at most 2 there) and a length
    bound prune the vocabulary first; only survivors reach the Python
    distance function.
    """
    ship_package(index.postings.sparkSession)
    qlen = len(term)
    vocab = index.postings.groupBy("term").agg(F.count("*").alias("df"))
    near = vocab.where(
        (F.abs(F.length("term") - F.lit(qlen)) <= max_edits)
        & (F.levenshtein(F.col("term"), F.lit(term), 2 * max_edits) >= 0)
    )
    scored = near.withColumn("edits", _osa_udf(term)(F.col("term"))).where(F.col("edits") <= max_edits)
    scored = scored.withColumn(
        "w", F.lit(1.0) - F.col("edits") / F.least(F.length("term"), F.lit(qlen)).cast("double")
    )
    return scored.orderBy(F.desc("w"), F.asc("term")).limit(max_terms)


def search_fuzzy(
    index: Index, term: str, max_edits: int = 2, stats: tuple[float, float] | None = None
) -> DataFrame:
    """Posts holding terms close to ``term``; each kept term weighs its BM25
    contribution by w, all with the largest df among the kept terms."""
    spark = index.docs.sparkSession
    q = spark.range(1).select(lower_cp(F.lit(term)).alias("q")).first()["q"]
    if not q:
        return _empty_matches(index)
    # at most FUZZY_MAX_TERMS rows: a proven bound
    kept = fuzzy_terms(index, q, max_edits).select("term", "w", "df").collect()
    if not kept:
        return _empty_matches(index)
    weight = {r["term"]: float(r["w"]) for r in kept}
    df_max = max(int(r["df"]) for r in kept)
    postings, view_stats = term_view(index, sorted(weight))
    n_docs, avgdl = stats or view_stats
    w = F.element_at(weight_map(weight), F.col("term")) * bm25(
        F.col("tf"), F.col("dl"), F.lit(idf_value(df_max, n_docs)), avgdl
    )
    return postings.groupBy("seq").agg(_round(F.sum(w)).alias("score"))


# ------------------------------------------------------------- ranking --


def top_hits(matches: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """The best k matches: score descending, then the lower seq."""
    return matches.orderBy(F.desc("score"), F.asc("seq")).limit(k)


def fetch_hits(index: Index, top: DataFrame) -> DataFrame:
    """Stored id and value of each hit; ``top`` is bounded by k."""
    return index.docs.select("seq", "id", "value").join(F.broadcast(top), "seq")


def rank_hits(df: DataFrame, by: list[str] | None = None, name: str = "rank") -> DataFrame:
    w = Window.partitionBy(*(by or [])).orderBy(F.desc("score"), F.asc("seq"))
    return df.withColumn(name, F.row_number().over(w))


def search_top(index: Index, text: str, k: int = DEFAULT_TOP) -> DataFrame:
    """One request: rank, id, value, score of the k best posts."""
    top = top_hits(search_terms(index, text), k)
    return rank_hits(fetch_hits(index, top)).select("rank", "id", "value", "score")


# Safety margin of the pruning bound, above the rounding of scores to 6 places.
PRUNE_MARGIN = 1e-5

# Bounds come from a share of the posts, at least FIRST_SHARE of them; each next share is SHARE_STEP times as large.
FIRST_SHARE = 500
SHARE_STEP = 16

# Posts alike in a term's frequency and their length meet requests in parts of about this many.
POSTS_PER_PART = 2000


def _share(posts: DataFrame, one_in: int) -> DataFrame:
    """One in ``one_in`` posts, always the same ones; a larger share holds the smaller ones."""
    return posts if one_in == 1 else posts.where(F.pmod(F.xxhash64("seq"), F.lit(one_in)) == 0)


def _mark(term: Column) -> Column:
    """One of 64 bits for a term; several terms share a bit."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(term), F.lit(64)).cast("int"))


def _marks(terms: Column) -> Column:
    return F.aggregate(terms, F.lit(0).cast("long"), lambda all_, t: all_.bitwiseOR(_mark(t)))


def _entries(posts: DataFrame, *more: str) -> DataFrame:
    return posts.select("seq", "len", *more, F.explode("tfs").alias("term", "tf"))


def exhaustive_scores(posts: DataFrame, weights: DataFrame, avgdl: float) -> DataFrame:
    """(qkey, seq, score) for every post holding any term of each query."""
    part = bm25(F.col("tf"), F.col("len"), F.col("weight"), avgdl)
    return _entries(posts).join(weights, "term").groupBy("qkey", "seq").agg(_round(F.sum(part)).alias("score"))


def least_scores(scored: DataFrame, k: int) -> DataFrame:
    """(qkey, least): the k-th best score of each query that has k posts."""
    best = rank_hits(scored, ["qkey"]).where(F.col("rank") <= k)
    return best.groupBy("qkey").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") == k).drop("n")


def pruned_scores(posts: DataFrame, weights: DataFrame, kinds: DataFrame, least: DataFrame, avgdl: float) -> DataFrame:
    """(qkey, seq, score) for every post that reaches the ``least`` score of a query.

    What a term adds to a post's score depends only on its frequency there and the post's
    length. So a query first meets these ``kinds`` of posts (term, len, tf, n), not the posts. A post is found by
    the term that could add most at its length, of those it holds: its kind is left out where that
    term and the best of all weaker ones stay below ``least``. Weaker terms without which
    they would stay below it are needed: posts whose marks lack one are passed over. The
    others are scored over all the query's terms.
    """
    part = bm25(F.col("tf"), F.col("len"), F.col("weight"), avgdl)
    floor = F.coalesce(F.col("least"), F.lit(0.0)) - F.lit(PRUNE_MARGIN)
    best = weights.join(kinds.groupBy("term", "len").agg(F.max("tf").alias("tf")), "term").withColumn("best", part).drop("tf")
    weaker = Window.partitionBy("qkey", "len").orderBy("best", "term").rowsBetween(Window.unboundedPreceding, -1)
    best = best.withColumn("weaker", F.collect_list(F.struct("best", "term")).over(weaker))
    rest = F.aggregate("weaker", F.lit(0.0), lambda total, w: total + w["best"])
    reach = best.withColumn("rest", rest).join(least, "qkey", "left").where(F.col("best") + F.col("rest") >= floor)
    reach = reach.join(kinds, ["term", "len"]).where(part + F.col("rest") >= floor)
    needed = F.filter("weaker", lambda w: part + F.col("rest") - w["best"] < floor)
    queries = weights.groupBy("qkey").agg(F.collect_list(F.struct("term", "weight")).alias("terms"))
    wanted = reach.select(
        "qkey", "term", "len", "tf", floor.alias("floor"), _marks(F.transform(needed, lambda w: w["term"])).alias("needed"),
        F.ceil(F.col("n") / POSTS_PER_PART).cast("int").alias("parts"),
    )
    wanted = stored(wanted.join(queries, "qkey"), "request-kinds")

    # common kinds are dealt over several tasks
    dealt = _entries(posts, "tfs", "marks").join(wanted.select("term", "len", "tf", "parts").distinct(), ["term", "len", "tf"])
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("seq", F.lit(1)), F.col("parts")).cast("int")).drop("parts")
    dealt = dealt.withColumn("norm", length_norm(F.col("len"), avgdl))
    asked = wanted.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")

    def add(total: Column, x: Column) -> Column:
        tf = F.try_element_at("tfs", x["term"])
        return total + F.coalesce(x["weight"] * tf * F.lit(K1 + 1) / (tf + F.col("norm")), F.lit(0.0))

    score = _round(F.aggregate("terms", F.lit(0.0), add))
    found = dealt.join(asked, ["term", "len", "tf", "part"]).where(
        (F.col("marks").bitwiseAND(F.col("needed")) == F.col("needed")) & (score >= F.col("floor"))
    )
    return found.select("qkey", "seq", score.alias("score")).dropDuplicates(["qkey", "seq"])


def best_scores(posts: DataFrame, weights: DataFrame, k: int, stats: tuple[float, float]) -> DataFrame:
    """(qkey, seq, score) for every post that can be among a query's best k.

    The k-th best score within a share of the posts is a lower bound of the k-th best of
    all. It prunes the next, larger share, whose bound is closer, and at last all posts.
    Small collections are scored whole.
    """
    n_docs, avgdl = stats
    one_in = 1
    while n_docs >= one_in * SHARE_STEP * FIRST_SHARE:
        one_in *= SHARE_STEP
    scored = exhaustive_scores(_share(posts, one_in), weights, avgdl)
    if one_in > 1:
        kinds = stored(_entries(posts).groupBy("term", "len", "tf").agg(F.count("*").alias("n")), "post-kinds")
    while one_in > 1:
        least = stored(least_scores(scored, k), "least-scores")
        one_in //= SHARE_STEP
        scored = pruned_scores(_share(posts, one_in), weights, kinds, least, avgdl)
    return scored


def search_many(
    index: Index,
    requests: DataFrame,
    k: int = DEFAULT_TOP,
    text_col: str = "query_text",
    key_col: str = "request_id",
    prune: bool = True,
) -> DataFrame:
    """Answer a table of requests in one job: key, rank, seq, id, score.

    Requests with the same analysed term list share one scoring, and posts
    that cannot reach a query's top k are pruned exactly (``best_scores``).
    The per-query cut to k is a row_number filter that Spark applies per
    partition before the shuffle, so no query's matches gather in one task.

    Requests and their terms may be any number. Tables of them are stored, so
    Spark knows their size in bytes when it chooses how to join them.
    """
    req = requests.select(
        F.col(key_col).alias("_key"),
        F.transform(positioned_terms(text_col), lambda x: x["term"]).alias("terms"),
    ).where(F.size("terms") > 0)
    req = req.withColumn("qkey", F.array_join(F.array_sort("terms"), " "))
    qterms = (
        req.select("qkey", F.explode("terms").alias("term"))
        .groupBy("qkey", "term")
        .agg(F.count("*").alias("mult"))
    )
    qterms = stored(qterms, "request-terms")
    posts, stats = request_posts(index, qterms.select("term").distinct())
    dfs = _entries(posts).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.col("mult") * idf(F.col("df"), stats[0])
    weights = stored(qterms.join(dfs, "term").select("qkey", "term", weight.alias("weight")), "term-weights")
    scored = best_scores(posts, weights, k, stats) if prune else exhaustive_scores(posts, weights, stats[1])
    ranked = rank_hits(scored, ["qkey"]).where(F.col("rank") <= k)
    per_request = req.select("_key", "qkey").join(ranked, "qkey")
    # the hit side is small; a runtime bloom filter from it prunes docs before the shuffle
    return per_request.join(index.docs.select("seq", "id"), "seq").select(
        F.col("_key").alias(key_col), F.col("rank").cast("int").alias("rank"), "seq", "id", "score"
    )


def _positioned_posts(index: Index, vocabulary: DataFrame) -> tuple[DataFrame, tuple[float, float]]:
    """Posts with their terms in order (seq, dl, m), at least those of ``vocabulary``, and (N, avgdl)."""
    if index.source is not None:
        return _analysed(index.source, lambda t: t)
    tokens = index.postings.join(vocabulary, "term", "left_semi").select("seq", "dl", "term", F.explode("positions").alias("pos"))
    posts = tokens.groupBy("seq").agg(F.first("dl").alias("dl"), F.array_sort(F.collect_list(F.struct("pos", "term"))).alias("m"))
    return stored(posts, "request-posts"), corpus_stats(index)


def _step(x: Column, y: Column) -> Column:
    """From one entry of a phrase to the next, which is null where the phrase has one."""
    gap = F.coalesce(y["off"] - x["off"], F.lit(0)).cast("int")
    return F.struct(x["term"].alias("term"), gap.alias("gap"), F.coalesce(y["term"], F.lit("")).alias("next"), x["off"].cast("int").alias("at"))


def post_steps(posts: DataFrame, gaps: list[int]) -> DataFrame:
    """(seq, dl, term, gap, next, at): every term of a post alone (gap 0), and with each term that follows at one of ``gaps``."""

    def at(x: Column, i: Column) -> Column:
        def step(gap: Column, term: Column) -> Column:
            return F.struct(x["term"].alias("term"), gap.cast("int").alias("gap"), term.alias("next"), x["pos"].cast("int").alias("at"))

        alone = F.array(step(F.lit(0), F.lit("")))
        if not gaps:
            return alone
        near = F.filter(F.slice("m", i + 2, max(gaps)), lambda y: (y["pos"] - x["pos"]).isin(gaps))
        return F.concat(alone, F.transform(near, lambda y: step(y["pos"] - x["pos"], y["term"])))

    return posts.select("seq", "dl", F.inline_outer(F.flatten(F.transform("m", at))))


def search_many_phrases(
    index: Index,
    requests: DataFrame,
    k: int = DEFAULT_TOP,
    text_col: str = "query_text",
    key_col: str = "request_id",
) -> DataFrame:
    """Answer a table of phrase requests in one job: key, rank, seq, id, score.

    A phrase is a chain of steps from each of its terms to the next, with the gap
    between them; a phrase of one term is one step to nowhere. Steps are joined
    to the same steps in posts, and a phrase starts at a position where all its
    steps are found. So a request only meets posts in which two of its terms stand
    as asked, however common each of them is. Scoring and the cut to k are
    those of ``search_phrase`` and ``search_many``.
    """
    req = requests.select(F.col(key_col).alias("_key"), positioned_terms(text_col).alias("q")).where(F.size("q") > 0)
    first = F.col("q")[0]["pos"]
    layout = F.transform("q", lambda x: F.struct(x["term"].alias("term"), (x["pos"] - first).alias("off")))
    req = req.select("_key", layout.alias("layout")).withColumn("qkey", F.xxhash64(F.to_json("layout")))
    queries = stored(req.select("qkey", "layout").dropDuplicates(["qkey"]), "phrase-requests")
    entries = queries.select("qkey", F.inline("layout"))
    posts, (n_docs, avgdl) = _positioned_posts(index, entries.select("term").distinct())
    held = posts.select(F.explode_outer(F.array_distinct(F.transform("m", lambda x: x["term"]))).alias("term"))
    dfs = held.join(entries.select("term").distinct(), "term").groupBy("term").agg(F.count("*").alias("df"))
    totals = entries.join(dfs, "term", "left").groupBy("qkey").agg(
        F.sum(idf(F.coalesce(F.col("df"), F.lit(0)).cast("double"), n_docs)).alias("idf_total")
    )
    after = F.slice("layout", 2, F.greatest(F.size("layout") - 1, F.lit(1)))
    chain = F.zip_with(F.slice("layout", 1, F.greatest(F.size("layout") - 1, F.lit(1))), after, _step)
    steps = queries.join(totals, "qkey").select("qkey", "idf_total", F.size(chain).alias("n_steps"), F.inline(chain))
    steps = stored(steps.withColumnRenamed("at", "off"), "phrase-steps")
    gaps = [r["gap"] for r in steps.where("gap > 0").select("gap").distinct().collect()]  # at most a request's length
    found = steps.join(post_steps(posts, gaps), ["term", "gap", "next"])
    found = found.select("qkey", "idf_total", "n_steps", "seq", "dl", (F.col("at") - F.col("off")).alias("start"))
    starts = found.groupBy("qkey", "seq", "start").agg(
        *(F.first(c).alias(c) for c in ("idf_total", "n_steps", "dl")), F.count("*").alias("n")
    ).where(F.col("n") == F.col("n_steps"))
    scored = (
        starts.groupBy("qkey", "seq")
        .agg(F.first("idf_total").alias("idf_total"), F.first("dl").alias("dl"), F.count("*").cast("double").alias("f"))
        .select("qkey", "seq", _round(bm25(F.col("f"), F.col("dl"), F.col("idf_total"), avgdl)).alias("score"))
    )
    ranked = rank_hits(scored, ["qkey"]).where(F.col("rank") <= k)
    per_request = req.select("_key", "qkey").join(ranked, "qkey")
    return per_request.join(index.docs.select("seq", "id"), "seq").select(
        F.col("_key").alias(key_col), F.col("rank").cast("int").alias("rank"), "seq", "id", "score"
    )
