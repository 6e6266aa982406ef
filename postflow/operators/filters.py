"""Post filters: tracked phrases, author, day range, keywords, and the
combined crawl criteria.

A post's words are the lower-cased runs of letters, marks, digits and '_'
(stop words kept), so a keyword also matches its '#tag' and '@name' forms.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.text import lower_cp, trim_all, utc_day_start, words
from postflow.operators.ordering import number_rows
from postflow.session import stored

# Join key of posts without a creation time (no real post is that old).
NO_DAY = dt.date(1900, 1, 1)

# Requests for at most this many posts are cut early (Spark's own limit for ranks before a shuffle).
SMALL_CAP = 1000

# Numbered posts meet requests in blocks of this many.
PLACES_PER_BLOCK = 1 << 15


def phrase_words(phrases: DataFrame) -> DataFrame:
    """(phrase_id, words): distinct words of each phrase that has any."""
    return phrases.select(
        "phrase_id", F.array_distinct(words("phrase")).alias("words")
    ).where(F.size("words") > 0)


def phrase_matches(posts: DataFrame, phrases: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per post and phrase whose words the post all has: the post's columns, ``post_words`` and ``phrase_id``.

    Every phrase is joined on one of its words, the longest, to the posts that
    have the word; pairs stay whose other words are all present. So a post meets
    only phrases it shares a word with, and the list can be of any length. Posts may be a
    stream; each of its batches then reads the phrases anew.
    """
    anchor = F.array_max(F.transform("words", lambda w: F.struct(F.length(w).alias("n"), w.alias("w"))))["w"]
    anchored = phrase_words(phrases).select(F.col("phrase_id").cast("int").alias("phrase_id"), F.col("words").alias("phrase_words"), anchor.alias("anchor"))
    pairs = posts.select("*", F.array_distinct(words(text_col)).alias("post_words")).select("*", F.explode_outer("post_words").alias("anchor"))
    pairs = pairs.join(anchored, "anchor").where(F.size(F.array_except("phrase_words", "post_words")) == 0)
    return pairs.drop("anchor", "phrase_words")


def with_phrase_ids(posts: DataFrame, phrases: DataFrame, text_col: str = "text", ids: bool = True) -> DataFrame:
    """Stored posts matching at least one phrase, with ``phrase_ids`` (ascending).

    Without ``ids`` that column is left out. Posts are then held once each, not sorted once for each phrase.
    """
    rows = posts.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("post"), F.col(text_col).alias("_text"))
    pairs = phrase_matches(rows, phrases, "_text")
    if not ids:
        return pairs.select("row", "post").distinct().select("post.*")
    matched = pairs.groupBy("row").agg(F.first("post").alias("post"), F.array_sort(F.collect_set("phrase_id")).alias("phrase_ids"))
    return matched.select("post.*", "phrase_ids")


def normalized_name(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return lower_cp(trim_all(c))


def filter_author(posts: DataFrame, username: str) -> DataFrame:
    """Posts whose screen name equals ``username`` ignoring case and surrounding space."""
    return posts.where(lower_cp(F.col("screen_name")) == lower_cp(F.lit(username.strip())))


def _utc_midnight(day: dt.date | str) -> Column:
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def filter_dates(posts: DataFrame, since: dt.date | str | None, until: dt.date | str | None) -> DataFrame:
    """created_at in [since 00:00 UTC, until 00:00 UTC); a missing bound is no condition.

    Literal timestamp bounds reach the Parquet scan as pushed filters.
    """
    cond = F.col("created_at").isNotNull()
    if since is not None:
        cond = cond & (F.col("created_at") >= _utc_midnight(since))
    if until is not None:
        cond = cond & (F.col("created_at") < _utc_midnight(until))
    return posts.where(cond)


def keyword_list(posts: DataFrame, keywords: str | None) -> list[str]:
    if keywords is None:
        return []
    row = posts.sparkSession.range(1).select(F.array_distinct(words(F.lit(keywords))).alias("w")).first()
    return list(row["w"])


def filter_keywords(posts: DataFrame, keywords: str | None, text_col: str = "text") -> DataFrame:
    """Posts holding every word of ``keywords``; no words match nothing."""
    kw = keyword_list(posts, keywords)
    if not kw:
        return posts.limit(0)
    post_words = words(text_col)
    cond = F.forall(F.array(*[F.lit(w) for w in kw]), lambda w: F.array_contains(post_words, w))
    return posts.where(cond)


def matching_requests(posts: DataFrame, criteria: DataFrame, post_cols: list[str], request_cols: list[str]) -> DataFrame:
    """Every pair of a criteria row and a post that meets it: crawl_id, seq, id, created_at and the named columns.

    A post qualifies when every set criterion holds (author ignoring case and
    surrounding space, [since, until) in UTC days, all keywords among its words).
    Each criteria row is joined to posts on one equality key, so no join is
    a cross product: the author when set; else its longest keyword (posts
    offer each distinct word); else each UTC day of its range (open ends are
    closed at the data's first and last day). All three kinds are tagged keys
    of one join, so posts are read and analysed once. Spark chooses the join by
    the criteria's size in bytes; posts aren't shuffled where those are few.
    """
    c = criteria.select(
        "crawl_id",
        F.when(F.col("username").isNotNull(), normalized_name("username")).alias("c_author"),
        F.col("since").alias("c_since"),
        F.col("until").alias("c_until"),
        F.when(F.col("words").isNotNull(), F.array_distinct(words("words"))).alias("c_words"),
        *request_cols,
    )
    p = posts.select(
        "seq",
        "id",
        "created_at",
        normalized_name("screen_name").alias("p_author"),
        F.array_distinct(words("text")).alias("p_words"),
        # posts without a time join only criteria without day bounds
        F.coalesce(F.to_date("created_at"), F.lit(NO_DAY)).alias("p_day"),
        *post_cols,
    )
    has_words = F.col("c_words").isNotNull() & (F.size("c_words") > 0)
    # the longest keyword (then the smallest) is the join key: long words are usually rare
    longest = F.element_at(
        F.array_sort(
            "c_words",
            lambda a, b: F.when(F.length(a) > F.length(b), -1)
            .when(F.length(a) < F.length(b), 1)
            .when(a < b, -1)
            .when(a > b, 1)
            .otherwise(0),
        ),
        1,
    )
    real_day = F.when(F.col("p_day") != F.lit(NO_DAY), F.col("p_day"))
    bounds = p.agg(F.min(real_day).alias("lo"), F.max(real_day).alias("hi")).first()
    lo = bounds["lo"] or NO_DAY
    hi = bounds["hi"] or NO_DAY
    # days without posts need no keys, however far a range reaches
    start = F.greatest(F.col("c_since"), F.lit(lo))
    stop = F.least(F.date_sub(F.col("c_until"), 1), F.lit(hi))
    no_days = F.array().cast("array<date>")
    in_range = F.when(start <= stop, F.sequence(start, stop)).otherwise(no_days)
    unbounded = F.col("c_since").isNull() & F.col("c_until").isNull()
    days = F.concat(in_range, F.when(unbounded, F.array(F.lit(NO_DAY))).otherwise(no_days))
    criteria_keys = F.when(F.col("c_author").isNotNull(), F.array(F.concat(F.lit("a:"), "c_author"))).when(
        has_words, F.array(F.concat(F.lit("w:"), longest))
    ).otherwise(F.transform(days, lambda d: F.concat(F.lit("d:"), d.cast("string"))))
    keyed_criteria = c.select("*", F.explode(criteria_keys).alias("key"))
    post_keys = F.concat(
        F.array_compact(F.array(F.concat(F.lit("a:"), "p_author"))),
        F.array(F.concat(F.lit("d:"), F.col("p_day").cast("string"))),
        F.transform("p_words", lambda w: F.concat(F.lit("w:"), w)),
    )
    # explode_outer and a filter above it: a plain explode would get an
    # inferred filter that analyses every text a second time
    keyed_posts = p.select("*", F.explode_outer(post_keys).alias("key")).where(F.col("key").isNotNull())
    pairs = keyed_posts.join(keyed_criteria, "key")

    ok = (
        (F.col("c_author").isNull() | (F.col("p_author") == F.col("c_author")))
        & (F.col("c_since").isNull() | (F.col("created_at") >= utc_day_start(F.col("c_since"))))
        & (F.col("c_until").isNull() | (F.col("created_at") < utc_day_start(F.col("c_until"))))
        & (
            F.col("c_words").isNull()
            | F.forall("c_words", lambda w: F.array_contains(F.col("p_words"), w))
        )
    )
    return pairs.where(ok).select("crawl_id", "seq", "id", "created_at", *post_cols, *request_cols)


def utc_day(c: Column) -> Column:
    """Days since 1970 in UTC, whatever the session zone."""
    return F.floor(F.unix_seconds(c) / 86400)


def _select_by_place(posts: DataFrame, criteria: DataFrame) -> DataFrame:
    """Answer requests without keywords, each with a crawl id of its own.

    Such a request takes one stretch of its author's posts, or of all posts, newest
    first. So posts are numbered once in these orders, and the stretch follows from
    daily counts. No request's posts are gathered or sorted, however many it returns.
    """
    everyone = F.lit("*")
    author = F.concat(F.lit("a:"), normalized_name("username"))
    asked = criteria.where(F.col("max_posts").isNotNull()).select(
        "crawl_id", F.coalesce(author, everyone).alias("who"), F.unix_date("since").alias("since"), F.unix_date("until").alias("until"), "max_posts"
    )
    whose = F.array_compact(F.array(F.concat(F.lit("a:"), normalized_name("screen_name")), everyone))
    listed = posts.select("seq", "id", "created_at", F.explode(whose).alias("who")).join(asked.select("who").distinct(), "who", "left_semi")
    placed = number_rows(listed, ["who"], [F.desc_nulls_last("created_at"), F.desc("seq")], "rank")

    daily = listed.groupBy("who", utc_day(F.col("created_at")).alias("day")).agg(F.count("*").alias("n"))
    # posts without a time come last, and only requests without day bounds take them
    within = (F.col("since").isNull() & F.col("until").isNull()) | F.coalesce(F.col("day") >= F.col("since"), F.col("since").isNull() & F.col("day").isNotNull())
    stretches = asked.join(daily, "who").groupBy("crawl_id", "who", "max_posts").agg(
        F.coalesce(F.sum(F.when(F.col("day") >= F.col("until"), F.col("n"))), F.lit(0)).alias("newer"),
        F.coalesce(F.sum(F.when(within, F.col("n"))), F.lit(0)).alias("last"),
    )
    last = F.when(F.col("max_posts") > 0, F.least("last", F.col("newer") + F.col("max_posts"))).otherwise(F.col("last"))
    stretches = stretches.withColumn("last", last).where(F.col("last") > F.col("newer"))

    def block(place: Column) -> Column:
        return F.floor(place / PLACES_PER_BLOCK)

    blocks = F.explode(F.sequence(block(F.col("newer") + 1), block(F.col("last"))))
    pairs = placed.withColumn("block", block(F.col("rank"))).join(stretches.withColumn("block", blocks), ["who", "block"])
    found = pairs.where((F.col("rank") > F.col("newer")) & (F.col("rank") <= F.col("last")))
    return found.select("crawl_id", (F.col("rank") - F.col("newer")).cast("int").alias("rank"), "seq", "id")


def _select_by_match(posts: DataFrame, criteria: DataFrame) -> DataFrame:
    """Answer any requests by ranking every post that meets them."""
    kept = matching_requests(posts, criteria, [], ["max_posts"]).withColumnRenamed("max_posts", "c_max")
    newest = [F.desc_nulls_last("created_at"), F.desc("seq")]
    # With a literal limit on the rank, every task keeps only its first SMALL_CAP posts of a request
    # before the shuffle. Posts of larger requests are each apart, so none is cut.
    apart = F.when(F.col("c_max").between(1, SMALL_CAP), F.lit(0)).otherwise(F.col("seq"))
    place = F.row_number().over(Window.partitionBy("crawl_id", "apart").orderBy(*newest))
    early = kept.withColumn("apart", apart).withColumn("place", place).where(F.col("place") <= SMALL_CAP).drop("apart", "place")
    ranked = number_rows(early, ["crawl_id"], newest, "rank")
    return ranked.where((F.col("c_max") <= 0) | (F.col("rank") <= F.col("c_max"))).select(
        "crawl_id", F.col("rank").cast("int").alias("rank"), "seq", "id"
    )


def select_posts(posts: DataFrame, criteria: DataFrame) -> DataFrame:
    """Answer every crawl criteria row: crawl_id, rank, seq, id.

    Posts that meet the criteria are ranked newest first (then higher seq) and
    cut at ``max_posts`` when it is above zero. Rows that share a crawl id are
    answered together.
    """
    rows = F.count("*").over(Window.partitionBy("crawl_id"))
    no_words = F.coalesce(F.size(words("words")) < 1, F.lit(True)) | F.col("words").isNull()
    asked = stored(criteria.withColumn("by_place", no_words & (rows == 1)), "crawl-requests")
    by_place = _select_by_place(posts, asked.where("by_place"))
    return by_place.unionByName(_select_by_match(posts, asked.where("not by_place")))


def select_posts_matching(
    posts: DataFrame,
    username: str | None = None,
    since: dt.date | str | None = None,
    until: dt.date | str | None = None,
    keywords: str | None = None,
    max_posts: int = 0,
) -> DataFrame:
    """One crawl request: the criteria that are set, newest first, then the cap.

    Keywords with no words set no condition here. The cut is a top-k sort
    (at most ``max_posts`` rows per partition before the merge).
    """
    out = posts
    if username is not None:
        out = out.where(normalized_name("screen_name") == normalized_name(F.lit(username)))
    if since is not None or until is not None:
        out = filter_dates(out, since, until)
    if keyword_list(posts, keywords):
        out = filter_keywords(out, keywords)
    ordered = out.orderBy(F.desc_nulls_last("created_at"), F.desc("seq"))
    return ordered.limit(max_posts) if max_posts > 0 else ordered


def count_results(df: DataFrame) -> DataFrame:
    """The number of rows a (capped) result returned."""
    return df.agg(F.count("*").alias("n"))
