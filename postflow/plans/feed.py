"""Jobs over the landed live feed: reading, filtering, derived fields and
feed statistics. Each takes the folder of landed tables and returns a
DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions import codec
from postflow.functions import text as tx
from postflow.operators import feed_stats as fs
from postflow.operators import filters as fl
from postflow.operators import networks
from postflow.plans.common import POSTS_SQL, TRIM_SCREEN_NAME, TRIM_USERNAME, phrase_text, prepare, sql_lower, sql_words, terms_sql
from postflow.session import checkpoint
from postflow.sources.tables import is_post, read_posts, read_table


def split_landed(statuses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(posts, set_aside): statuses proper, and notices or incomplete rows."""
    return statuses.where(is_post()), statuses.where(~F.coalesce(is_post(), F.lit(False)))


def landed_set_aside_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many landed rows were set aside, by kind and reason: notices, and
    statuses lacking an id or a text."""
    prepare(spark)
    _, aside = split_landed(read_table(spark, tables_dir, "statuses"))
    reason = (
        F.when(F.col("kind") != "status", F.lit("notice"))
        .when(F.col("id").isNull(), F.lit("no id"))
        .otherwise(F.lit("no text"))
    )
    return aside.groupBy("kind", reason.alias("reason")).agg(F.count("*").alias("n_rows"))


def read_landed_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    posts, _ = split_landed(read_table(spark, tables_dir, "statuses"))
    return posts.select("seq", "id", "created_at", "text", "screen_name")


def filter_by_author(spark: SparkSession, tables_dir: str, username: str = "kabar_senja") -> DataFrame:
    prepare(spark)
    return fl.filter_author(read_posts(spark, tables_dir), username).select("seq", "id")


def filter_by_dates(
    spark: SparkSession,
    tables_dir: str,
    since: dt.date | str | None = "2024-03-05",
    until: dt.date | str | None = "2024-03-12",
) -> DataFrame:
    prepare(spark)
    return fl.filter_dates(read_posts(spark, tables_dir), since, until).select("seq", "id", "created_at")


def filter_all_keywords(spark: SparkSession, tables_dir: str, keywords: str | None = None) -> DataFrame:
    prepare(spark)
    keywords = keywords if keywords is not None else phrase_text(spark, tables_dir, 10)
    return fl.filter_keywords(read_posts(spark, tables_dir), keywords).select("seq", "id")


def filter_tracked_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    phrases = read_table(spark, tables_dir, "tracked_phrases")
    return fl.with_phrase_ids(read_posts(spark, tables_dir), phrases).select("seq", "id", "phrase_ids")


def select_posts_by_criteria(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    criteria = read_table(spark, tables_dir, "crawl_criteria")
    return fl.select_posts(read_posts(spark, tables_dir), criteria)


def strip_supplementary_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_posts(spark, tables_dir).select("seq", tx.strip_supplementary("text").alias("text_bmp"))


def post_mentions_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_posts(spark, tables_dir).select(
        "seq", tx.mentions("text").alias("mentions"), tx.hashtags("text").alias("hashtags")
    )


def post_time_of_day(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    prepare(spark)
    return read_posts(spark, tables_dir).select(
        "seq", tx.timestamp_time_of_day("created_at", zone).alias("waktu")
    )


def encode_status_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    posts = read_posts(spark, tables_dir)
    return posts.select("seq", codec.encode_status(posts).alias("value"))


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return fs.hashtag_counts(read_posts(spark, tables_dir))


def mention_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return fs.mention_pairs(read_posts(spark, tables_dir))


def posts_per_author_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return fs.posts_per_author_day(read_posts(spark, tables_dir))


def repeated_status_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return fs.repeated_status_ids(read_posts(spark, tables_dir))


def hashtag_trend_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return fs.hashtag_trend_by_day(read_posts(spark, tables_dir))


def reply_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return fs.reply_threads(read_posts(spark, tables_dir))


def approx_distinct_authors_by_phrase(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    phrases = read_table(spark, tables_dir, "tracked_phrases")
    matched = fl.with_phrase_ids(read_posts(spark, tables_dir), phrases)
    return fs.approx_distinct_authors(matched)


def phrase_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many statuses match each pair of tracked phrases, to find phrases that overlap."""
    prepare(spark)
    phrases = read_table(spark, tables_dir, "tracked_phrases")
    return fs.phrase_pairs(fl.with_phrase_ids(read_posts(spark, tables_dir), phrases))


def phrase_related_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each tracked phrase the terms most typical of its statuses, as candidates for new phrases."""
    prepare(spark)
    return fs.phrase_related_terms(read_posts(spark, tables_dir), read_table(spark, tables_dir, "tracked_phrases"))


def mention_influence(spark: SparkSession, tables_dir: str, share: float = 0.85) -> DataFrame:
    """Screen names by their influence in the network of who mentions whom."""
    prepare(spark)
    return networks.mention_influence(fs.mention_pairs(read_posts(spark, tables_dir)), share)


def hashtag_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags in groups of those that are used together more often than chance has it."""
    prepare(spark)
    tags = F.array_distinct(F.transform(tx.hashtag_list("text"), F.lower))
    used = checkpoint(fs.latest_per_id(read_posts(spark, tables_dir), [tags.alias("tags")]).select("tags"))
    names = used.select(F.explode("tags").alias("name")).distinct()
    found = networks.communities(names, networks.hashtag_links(used))
    return found.select(F.col("name").alias("hashtag"), "community", F.col("size").alias("n_hashtags"))


def coordinated_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of authors by the hashtags that both post within ten minutes, as campaigns run through several accounts do."""
    prepare(spark)
    tags = F.array_distinct(F.transform(tx.hashtag_list("text"), F.lower))
    latest = fs.latest_per_id(read_posts(spark, tables_dir), [tx.lower_cp("screen_name").alias("author"), "created_at", tags.alias("tags")])
    known = latest.where("author is not null and created_at is not null")
    return networks.coordinated_authors(known.select("author", "created_at", F.explode("tags").alias("hashtag")))


def approx_top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return fs.approx_top_hashtags(read_posts(spark, tables_dir))


def retweet_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return fs.retweet_quantiles(read_posts(spark, tables_dir))


# ---- reference SQL (DuckDB, tables registered as views by name) ------------

_LATEST_SQL = (
    f"{POSTS_SQL}, latest AS (SELECT * FROM (SELECT *, row_number() OVER "
    "(PARTITION BY id ORDER BY seq DESC) AS rn FROM posts) WHERE rn = 1)"
)

READ_LANDED_STATUSES_SQL = f"WITH {POSTS_SQL} SELECT seq, id, created_at, text, screen_name FROM posts"

FILTER_BY_AUTHOR_SQL = (
    f"WITH {POSTS_SQL} SELECT seq, id FROM posts WHERE {sql_lower('screen_name')} = 'kabar_senja'"
)

FILTER_BY_DATES_SQL = (
    f"WITH {POSTS_SQL} SELECT seq, id, created_at FROM posts "
    "WHERE created_at >= TIMESTAMPTZ '2024-03-05 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-03-12 00:00:00+00'"
)

FILTER_ALL_KEYWORDS_SQL = (
    f"WITH {POSTS_SQL}, kw AS (SELECT list_distinct({sql_words('phrase')}) AS w FROM tracked_phrases "
    "WHERE phrase_id = 10) "
    f"SELECT seq, id FROM posts, kw WHERE len(kw.w) > 0 AND list_has_all({sql_words('text')}, kw.w)"
)

FILTER_TRACKED_PHRASES_SQL = (
    f"WITH {POSTS_SQL}, pw AS (SELECT phrase_id, list_distinct({sql_words('phrase')}) AS w FROM tracked_phrases), "
    f"pp AS (SELECT seq, id, {sql_words('text')} AS w FROM posts) "
    "SELECT pp.seq, pp.id, list_sort(list_distinct(list(pw.phrase_id))) AS phrase_ids FROM pp, pw "
    "WHERE len(pw.w) > 0 AND list_has_all(pp.w, pw.w) GROUP BY pp.seq, pp.id"
)

PHRASE_COOCCURRENCE_SQL = (
    f"WITH m AS ({FILTER_TRACKED_PHRASES_SQL}), one AS (SELECT seq, id, unnest(phrase_ids) AS p FROM m) "
    "SELECT a.p AS phrase_id_a, b.p AS phrase_id_b, count(DISTINCT a.id) AS n_statuses "
    "FROM one a JOIN one b ON a.seq = b.seq AND a.p < b.p GROUP BY a.p, b.p"
)

COORDINATED_AUTHORS_SQL = (
    f"WITH {_LATEST_SQL}, u AS (SELECT DISTINCT {sql_lower('screen_name')} AS author, epoch_us(created_at) AS at, "
    "lower(unnest(regexp_extract_all(text, '#[A-Za-z0-9_]+'))) AS tag FROM latest "
    "WHERE screen_name IS NOT NULL AND created_at IS NOT NULL) "
    "SELECT a.author AS author_a, b.author AS author_b, count(DISTINCT tag) AS n_hashtags FROM u a JOIN u b USING (tag) "
    "WHERE a.author < b.author AND abs(a.at - b.at) <= 600000000 GROUP BY ALL"
)

PHRASE_RELATED_TERMS_SQL = (
    f"WITH {POSTS_SQL}, latest AS (SELECT id, arg_max(text, seq) AS text FROM posts GROUP BY id), {terms_sql('latest', 'id')}, "
    "t AS (SELECT DISTINCT seq AS id, term FROM kept), "
    f"pw AS (SELECT phrase_id, list_distinct({sql_words('phrase')}) AS w FROM tracked_phrases), "
    f"m AS (SELECT DISTINCT phrase_id, id FROM latest, pw WHERE len(w) > 0 AND list_has_all({sql_words('text')}, w)), "
    "np AS (SELECT phrase_id, count(*) AS n_p FROM m GROUP BY ALL), nt AS (SELECT term, count(*) AS n_t FROM t GROUP BY ALL), "
    "pa AS (SELECT phrase_id, term, count(*) AS a FROM m JOIN t USING (id) GROUP BY ALL), "
    "x AS (SELECT phrase_id, term, a, n_p - a AS b, n_t - a AS c, n - n_p - n_t + a AS d, n FROM pa JOIN np USING (phrase_id) "
    "JOIN nt USING (term) JOIN pw USING (phrase_id), (SELECT count(*) AS n FROM latest) WHERE NOT list_contains(w, term)), "
    "s AS (SELECT phrase_id, term, a AS n_statuses, round(2 * (a * ln(a * n / ((a + b) * (a + c))) "
    "+ CASE WHEN b = 0 THEN 0 ELSE b * ln(b * n / ((a + b) * (b + d))) END "
    "+ CASE WHEN c = 0 THEN 0 ELSE c * ln(c * n / ((c + d) * (a + c))) END "
    "+ CASE WHEN d = 0 THEN 0 ELSE d * ln(d * n / ((c + d) * (b + d))) END), 6) AS score FROM x WHERE a * (c + d) > c * (a + b)), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY phrase_id ORDER BY score DESC, term) AS rank FROM s) "
    "SELECT phrase_id, CAST(rank AS INTEGER) AS rank, term, n_statuses, score FROM r WHERE rank <= 20"
)

SELECT_POSTS_BY_CRITERIA_SQL = (
    f"WITH {POSTS_SQL}, c AS (SELECT crawl_id, {sql_lower(TRIM_USERNAME)} AS author, "
    f"since, until, CASE WHEN words IS NULL THEN NULL ELSE list_distinct({sql_words('words')}) END AS w, max_posts "
    "FROM crawl_criteria), "
    f"p AS (SELECT seq, id, created_at, {sql_lower(TRIM_SCREEN_NAME)} AS author, "
    f"{sql_words('text')} AS w FROM posts), "
    "m AS (SELECT c.crawl_id, c.max_posts, p.seq, p.id, row_number() OVER (PARTITION BY c.crawl_id "
    "ORDER BY p.created_at DESC NULLS LAST, p.seq DESC) AS rank FROM c, p "
    "WHERE (c.author IS NULL OR p.author = c.author) "
    "AND (c.since IS NULL OR p.created_at >= CAST(c.since AS TIMESTAMPTZ)) "
    "AND (c.until IS NULL OR p.created_at < CAST(c.until AS TIMESTAMPTZ)) "
    "AND (c.w IS NULL OR list_has_all(p.w, c.w))) "
    "SELECT crawl_id, CAST(rank AS INTEGER) AS rank, seq, id FROM m WHERE max_posts <= 0 OR rank <= max_posts"
)

STRIP_SUPPLEMENTARY_CHARS_SQL = (
    f"WITH {POSTS_SQL} SELECT seq, regexp_replace(text, '[\\x{{10000}}-\\x{{10FFFF}}]', '', 'g') AS text_bmp FROM posts"
)

POST_MENTIONS_HASHTAGS_SQL = (
    f"WITH {POSTS_SQL} SELECT seq, array_to_string(regexp_extract_all(text, '@[A-Za-z0-9_]*'), ' ') AS mentions, "
    "array_to_string(regexp_extract_all(text, '#[A-Za-z0-9_]*'), ' ') AS hashtags FROM posts"
)

POST_TIME_OF_DAY_SQL = f"WITH {POSTS_SQL} SELECT seq, strftime(created_at, '%H:%M:%S') AS waktu FROM posts"

HASHTAG_COUNTS_SQL = (
    f"WITH {_LATEST_SQL}, tags AS (SELECT id, unnest(regexp_extract_all(text, '#[A-Za-z0-9_]+')) AS tag FROM latest) "
    "SELECT tag AS hashtag, count(DISTINCT id) AS n_posts, count(*) AS n_uses FROM tags GROUP BY tag"
)

MENTION_PAIRS_SQL = (
    f"WITH {_LATEST_SQL}, m AS (SELECT id, {sql_lower('screen_name')} AS author, "
    "lower(substr(unnest(regexp_extract_all(text, '@[A-Za-z0-9_]+')), 2)) AS mentioned FROM latest "
    "WHERE screen_name IS NOT NULL) "
    "SELECT author, mentioned, count(DISTINCT id) AS n_posts FROM m GROUP BY author, mentioned"
)

POSTS_PER_AUTHOR_DAY_SQL = (
    f"WITH {POSTS_SQL} SELECT {sql_lower('screen_name')} AS author, CAST(created_at AS DATE) AS day, "
    "count(DISTINCT id) AS n_posts, count(*) AS n_deliveries FROM posts WHERE screen_name IS NOT NULL GROUP BY 1, 2"
)

REPEATED_STATUS_IDS_SQL = (
    f"WITH {POSTS_SQL} SELECT id, count(*) AS n_deliveries, min(seq) AS first_seq, max(seq) AS last_seq, "
    "count(DISTINCT text) = 1 AS same_text FROM posts GROUP BY id HAVING count(*) >= 2"
)

LANDED_SET_ASIDE_COUNTS_SQL = (
    "SELECT kind, CASE WHEN kind <> 'status' THEN 'notice' WHEN id IS NULL THEN 'no id' ELSE 'no text' END "
    "AS reason, count(*) AS n_rows FROM statuses "
    "WHERE NOT coalesce(kind = 'status' AND id IS NOT NULL AND text IS NOT NULL, false) GROUP BY 1, 2"
)

HASHTAG_TREND_BY_DAY_SQL = (
    f"WITH {_LATEST_SQL}, tags AS (SELECT DISTINCT id, CAST(created_at AS DATE) AS day, "
    "unnest(regexp_extract_all(text, '#[A-Za-z0-9_]+')) AS tag FROM latest WHERE created_at IS NOT NULL), "
    "daily AS (SELECT tag AS hashtag, day, count(*) AS n_posts FROM tags GROUP BY 1, 2) "
    "SELECT d.hashtag, d.day, d.n_posts, d.n_posts - coalesce(p.n_posts, 0) AS change FROM daily d "
    "LEFT JOIN daily p ON p.hashtag = d.hashtag AND p.day = d.day - INTERVAL 1 DAY"
)
