"""Statistics over the live feed: tags, mentions, activity, redelivery and
sketch-based estimates.

Every aggregation is a ``groupBy`` whose aggregates combine partially on the
map side (counts, min/max, max_by, sketches), so a hot author, tag or a
status delivered many times never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.text import hashtag_list, lower_cp, mention_names, positioned_terms, words
from postflow.operators.filters import phrase_matches
from postflow.session import checkpoint

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def latest_per_id(posts: DataFrame, cols: list) -> DataFrame:
    """One row per distinct status id: the delivery with the greatest seq.

    ``cols`` are column names or named expressions; derive small values
    (tags, mentions) here so that only they, not whole texts, are shuffled.
    """
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    latest = posts.groupBy("id").agg(F.max_by(F.struct("seq", *exprs), "seq").alias("r"))
    return latest.select("id", "r.*")


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """hashtag, n_posts (distinct statuses using it), n_uses (occurrences)."""
    s = latest_per_id(posts, [hashtag_list("text").alias("tags")])
    per_post = s.select(
        F.explode(F.array_distinct("tags")).alias("hashtag"), "tags"
    ).select("hashtag", F.size(F.filter("tags", lambda t: t == F.col("hashtag"))).alias("uses"))
    return per_post.groupBy("hashtag").agg(
        F.count("*").alias("n_posts"), F.sum("uses").cast("long").alias("n_uses")
    )


def mention_pairs(posts: DataFrame) -> DataFrame:
    """author, mentioned, n_posts: distinct statuses by author mentioning that name."""
    names = F.array_distinct(F.transform(mention_names("text"), lambda m: F.lower(m.substr(F.lit(2), F.length(m)))))
    s = latest_per_id(posts, [lower_cp("screen_name").alias("author"), names.alias("names")])
    pairs = s.where(F.col("author").isNotNull()).select("author", F.explode("names").alias("mentioned"))
    return pairs.groupBy("author", "mentioned").agg(F.count("*").alias("n_posts"))


def posts_per_author_day(posts: DataFrame) -> DataFrame:
    """author, UTC day, distinct statuses and deliveries."""
    p = posts.where(F.col("screen_name").isNotNull()).select(
        lower_cp("screen_name").alias("author"), F.to_date("created_at").alias("day"), "id"
    )
    return p.groupBy("author", "day").agg(
        F.count_distinct("id").alias("n_posts"), F.count("*").alias("n_deliveries")
    )


def repeated_status_ids(posts: DataFrame) -> DataFrame:
    """Ids delivered two or more times: count, first and last seq, equal texts."""
    g = posts.groupBy("id").agg(
        F.count("*").alias("n_deliveries"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        (F.min("text") == F.max("text")).alias("same_text"),
    )
    return g.where(F.col("n_deliveries") >= 2)


def approx_distinct_authors(matched: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """phrase_id, n_authors from an HLL sketch per phrase.

    The sketch keeps exact coupon lists for small counts and a 2^14-bucket
    HLL (about 0.8% standard error) beyond, in at most 16 KiB per phrase,
    and partial sketches merge on the map side.
    """
    per_phrase = matched.select(F.explode("phrase_ids").alias("phrase_id"), "user_id")
    return per_phrase.groupBy("phrase_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("n_authors")
    )


def phrase_pairs(matched: DataFrame) -> DataFrame:
    """phrase_id_a, phrase_id_b, n_statuses: distinct statuses matching both phrases.

    Pairs are taken within a post's list of matched phrases, which is as short
    as the tracked list, never across posts.
    """
    pairs = F.transform(
        "phrase_ids",
        lambda a: F.transform(
            F.filter("phrase_ids", lambda b: b > a), lambda b: F.struct(a.alias("phrase_id_a"), b.alias("phrase_id_b"))
        ),
    )
    together = matched.select("id", F.inline(F.flatten(pairs)))
    return together.groupBy("phrase_id_a", "phrase_id_b").agg(F.count_distinct("id").alias("n_statuses"))


def approx_top_hashtags(posts: DataFrame, k: int = 20, max_items_tracked: int = 100_000) -> DataFrame:
    """The k most used hashtags from a frequent-items sketch in one pass."""
    s = latest_per_id(posts, [hashtag_list("text").alias("tags")]).select(F.explode("tags").alias("tag"))
    top = s.agg(
        F.expr(f"approx_top_k(tag, {int(k)}, {int(max_items_tracked)})").alias("top")
    )
    return top.select(F.inline("top")).select(
        F.col("item").alias("hashtag"), F.col("count").cast("long").alias("n_uses")
    )


def retweet_quantiles(posts: DataFrame, quantiles=QUANTILES, accuracy: int = 100_000) -> DataFrame:
    """q, value: approximate quantiles of retweet_count over distinct statuses."""
    s = latest_per_id(posts, ["retweet_count"])
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = s.agg(F.percentile_approx("retweet_count", qs, accuracy).alias("v"))
    return est.select(
        F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("value")))
    ).select(F.col("q").cast("double"), F.col("value").cast("int"))


def hashtag_trend_by_day(posts: DataFrame) -> DataFrame:
    """hashtag, day, n_posts, change: distinct statuses using the tag per UTC
    day of creation, and the difference from the previous calendar day.

    The previous day comes from an equi-join on (hashtag, day - 1), not a
    window, so a tag used every day never sorts its whole history in one
    task.
    """
    s = latest_per_id(posts, [F.to_date("created_at").alias("day"), hashtag_list("text").alias("tags")])
    daily = (
        s.where(F.col("day").isNotNull())
        .select("day", F.explode(F.array_distinct("tags")).alias("hashtag"))
        .groupBy("hashtag", "day")
        .agg(F.count("*").alias("n_posts"))
    )
    prev = daily.select("hashtag", F.date_add("day", 1).alias("day"), F.col("n_posts").alias("n_prev"))
    return daily.join(prev, ["hashtag", "day"], "left").select(
        "hashtag", "day", "n_posts", (F.col("n_posts") - F.coalesce(F.col("n_prev"), F.lit(0))).alias("change")
    )


def reply_threads(posts: DataFrame) -> DataFrame:
    """root_id, id, depth for every reply that reaches a thread root.

    Each distinct status points to its parent when the parent is a known
    status; the root is the topmost status reached. Roots are found by
    pointer jumping: every round replaces each pointer by its target's
    pointer and adds the distances, so a thread of depth D takes about
    log2(D) rounds of joins, each checkpointed. A distance above the number
    of statuses can only come from a reply cycle: such statuses (and those
    leading into a cycle) stop moving and are left out.
    """
    latest = latest_per_id(posts, ["in_reply_to_status_id"])
    ids = latest.select(F.col("id").alias("pid"))
    known = latest.join(ids, latest["in_reply_to_status_id"] == ids["pid"], "left").select(
        "id", F.col("pid").alias("ptr")
    )
    state = checkpoint(
        known.select(
            "id",
            "ptr",
            F.when(F.col("ptr").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("dist"),
            F.lit(False).alias("cyclic"),
        )
    )
    n_statuses = state.count()
    while True:
        a, b = state.alias("a"), state.alias("b")
        jump = F.col("b.ptr").isNotNull() & ~F.col("a.cyclic")
        new_dist = F.when(jump, F.col("a.dist") + F.col("b.dist")).otherwise(F.col("a.dist"))
        cyclic = F.col("a.cyclic") | F.coalesce(F.col("b.cyclic"), F.lit(False)) | (new_dist > n_statuses)
        stepped = checkpoint(
            a.join(b, F.col("a.ptr") == F.col("b.id"), "left").select(
                F.col("a.id").alias("id"),
                F.when(jump, F.col("b.ptr")).otherwise(F.col("a.ptr")).alias("ptr"),
                new_dist.alias("dist"),
                cyclic.alias("cyclic"),
                (jump & ~cyclic).alias("moved"),
            )
        )
        state = stepped.drop("moved")
        if stepped.where("moved").limit(1).count() == 0:
            break
    settled = state.where(~F.col("cyclic"))
    roots = settled.where(F.col("ptr").isNull()).select(F.col("id").alias("root"))
    return settled.join(roots, settled["ptr"] == roots["root"]).select(
        F.col("root").alias("root_id"), "id", F.col("dist").cast("int").alias("depth")
    )


def phrase_related_terms(posts: DataFrame, phrases: DataFrame, k: int = 20) -> DataFrame:
    """phrase_id, rank, term, n_statuses, score: the ``k`` terms most typical of each phrase's statuses.

    The score is the log-likelihood ratio of the four counts of statuses that match the
    phrase or not and hold the term or not. Only terms found with a phrase are counted for it;
    the other three counts follow from totals, which are counted along with them as those of
    the empty term and of no phrase. The phrase's own words and terms that are rarer in
    its statuses than elsewhere are left out.
    """
    latest = checkpoint(latest_per_id(posts, ["text"]).select("id", "text"))
    terms = F.array_distinct(F.transform(positioned_terms("text"), lambda t: t["term"]))
    term = F.explode(F.concat(terms, F.array(F.lit("")))).alias("term")
    matches = phrase_matches(latest, phrases).select("phrase_id", "id", "text").dropDuplicates(["phrase_id", "id"])
    held = latest.select(F.lit(None).cast("int").alias("phrase_id"), term).union(matches.select("phrase_id", term))
    counts = checkpoint(held.groupBy("phrase_id", "term").agg(F.count(F.lit(1)).alias("n")))
    whole = counts.where("phrase_id is null and term = ''").first()
    n = whole["n"] if whole else 0
    own = phrases.select(F.col("phrase_id").cast("int").alias("phrase_id"), F.explode(words("phrase")).alias("term"))
    found = counts.where("phrase_id is not null and term != ''").join(own, ["phrase_id", "term"], "left_anti")
    found = found.join(counts.where("phrase_id is null").select("term", F.col("n").alias("n_term")), "term")
    found = found.join(counts.where("term = ''").select("phrase_id", F.col("n").alias("n_phrase")), "phrase_id")
    a = F.col("n")
    b, c = F.col("n_phrase") - a, F.col("n_term") - a
    d = F.lit(n) - a - b - c

    def part(count: Column, row: Column, column: Column) -> Column:
        expected = row.cast("double") * column / F.lit(n)
        return F.when(count == 0, 0.0).otherwise(count * F.ln(count / expected))

    score = 2 * (part(a, a + b, a + c) + part(b, a + b, b + d) + part(c, c + d, a + c) + part(d, c + d, b + d))
    # shares compared as decimals: products of counts outgrow 64 bits
    typical = a.cast("decimal(19,0)") * (c + d) > c.cast("decimal(19,0)") * (a + b)
    scored = found.where(typical).select("phrase_id", "term", a.alias("n_statuses"), F.round(score, 6).alias("score"))
    rank = F.row_number().over(Window.partitionBy("phrase_id").orderBy(F.desc("score"), "term"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("phrase_id", "rank", "term", "n_statuses", "score")
