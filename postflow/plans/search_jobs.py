"""Indexing and search jobs over the landed live feed.

Every job takes the folder holding the landed tables and returns a
DataFrame. The index is built from ``statuses`` posts (kind 'status' with an
id and a text); a repeated delivery is a separate document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators import index as ix
from postflow.operators import search as sx
from postflow.operators.clauses import Clause, Group, Phrase, Prefix, Terms, search_clauses
from postflow.operators.spelling import request_corrections
from postflow.plans.common import POSTS_SQL, bm25_sql, phrase_text, prepare, query_terms_sql, terms_sql
from postflow.session import new_run_folder
from postflow.sources.tables import read_posts, read_table

DAY_BLOCK_BYTES = 4 << 20


def feed_index(spark: SparkSession, tables_dir: str, index_path: str | None = None) -> ix.Index:
    """The search index of the landed feed.

    With ``index_path`` (an index written by ``index_postings``/``index_docs``
    or appended batch by batch), searches read the stored tables, where term
    filters reach the Parquet scan. Without it, the index is derived from the
    landed statuses within the same job.
    """
    if index_path:
        return ix.read_index(spark, index_path)
    return ix.build_index(read_posts(spark, tables_dir).select("seq", "id", "text"))


def write_feed_index(spark: SparkSession, tables_dir: str, index_path: str) -> ix.Index:
    """Build the feed's index once and store it (postings clustered by term,
    docs by seq) as one committed batch; searches then take ``index_path``."""
    prepare(spark)
    ix.write_index(ix.build_index(read_posts(spark, tables_dir).select("seq", "id", "text")), index_path)
    return ix.read_index(spark, index_path)


def documents_index(spark: SparkSession, tables_dir: str) -> ix.Index:
    """The shared documents corpus: doc_id is both seq and (as text) id."""
    docs = read_table(spark, tables_dir, "documents").select(
        F.col("doc_id").alias("seq"), F.col("doc_id").alias("id"), "text"
    )
    return ix.build_index(docs)


def documents_top20_search(spark: SparkSession, tables_dir: str, query: str = "thing erin") -> DataFrame:
    """The 20 best documents of the shared corpus for one query."""
    prepare(spark)
    return sx.search_top(documents_index(spark, tables_dir), query, 20)


def analyze_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return ix.analyze(read_posts(spark, tables_dir))


def index_docs(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the stored-document table sorted by seq and read it back."""
    prepare(spark)
    out = out or new_run_folder(spark, "index-docs")
    docs = ix.index_docs(read_posts(spark, tables_dir))
    ix.clustered_docs(docs).write.parquet(out)
    return spark.read.parquet(out)


def index_postings(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the postings clustered by term and read them back."""
    prepare(spark)
    out = out or new_run_folder(spark, "index-postings")
    postings = ix.index_postings(read_posts(spark, tables_dir))
    ix.clustered_postings(postings).write.parquet(out)
    return spark.read.parquet(out)


def _posts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """seq, id, text and ``day`` (UTC, received) of all posts, stored in a folder for each day.

    The feed's files may hold any mix of days. They are read once here, not once for each day.
    """
    path = new_run_folder(spark, "posts-by-day")
    posts = read_posts(spark, tables_dir).select("seq", "id", "text", F.to_date("received_at").alias("day"))
    # small row groups let many tasks share the texts of one day
    posts.write.option("parquet.block.size", DAY_BLOCK_BYTES).partitionBy("day").parquet(path)
    return spark.read.schema(posts.schema).parquet(path)


def _append_by_day(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Append the feed to the index at ``out``, each UTC received day as one batch job, in day order."""
    landed = _posts_by_day(spark, tables_dir)
    days = [r["day"] for r in landed.select("day").distinct().orderBy("day").collect()]
    for day in days:
        ix.append_index(out, landed.where(F.col("day") == F.lit(day)), day.isoformat())


def index_append_batches(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Append the feed to an empty index one UTC received day at a time.

    Each day is one batch job; the finished index is read back whole and
    equals the index built at once.
    """
    prepare(spark)
    out = out or new_run_folder(spark, "index-append")
    _append_by_day(spark, tables_dir, out)
    return ix.read_index(spark, out).postings.select("term", "seq", "tf", "positions", "dl")


def index_compaction(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Append the feed day by day, then merge the daily batches into one;
    the merged index's postings."""
    prepare(spark)
    out = out or new_run_folder(spark, "index-compaction")
    _append_by_day(spark, tables_dir, out)
    ix.compact_index(spark, out)
    return ix.read_index(spark, out).postings.select("term", "seq", "tf", "positions", "dl")


def term_document_frequency(spark: SparkSession, tables_dir: str, index_path: str | None = None) -> DataFrame:
    prepare(spark)
    return ix.term_statistics(feed_index(spark, tables_dir, index_path).postings)


def search_terms_bm25(
    spark: SparkSession,
    tables_dir: str,
    query: str | None = None,
    index_path: str | None = None,
) -> DataFrame:
    prepare(spark)
    query = query if query is not None else phrase_text(spark, tables_dir, 10)
    return sx.search_terms(feed_index(spark, tables_dir, index_path), query)


def search_top20_single(
    spark: SparkSession,
    tables_dir: str,
    query: str | None = None,
    index_path: str | None = None,
) -> DataFrame:
    prepare(spark)
    query = query if query is not None else phrase_text(spark, tables_dir, 10)
    return sx.search_top(feed_index(spark, tables_dir, index_path), query, 20)


def search_requests_top20(spark: SparkSession, tables_dir: str, index_path: str | None = None) -> DataFrame:
    prepare(spark)
    requests = read_table(spark, tables_dir, "search_requests")
    return sx.search_many(feed_index(spark, tables_dir, index_path), requests, 20)


def search_requests_phrase(spark: SparkSession, tables_dir: str, index_path: str | None = None) -> DataFrame:
    """Every logged search request answered as a phrase, in one job: its 20
    best posts by phrase score."""
    prepare(spark)
    requests = read_table(spark, tables_dir, "search_requests")
    return sx.search_many_phrases(feed_index(spark, tables_dir, index_path), requests, 20)


def search_request_corrections(spark: SparkSession, tables_dir: str, index_path: str | None = None) -> DataFrame:
    """Words of the logged search requests with the better spelling that a search box would suggest."""
    prepare(spark)
    requests = read_table(spark, tables_dir, "search_requests")
    return request_corrections(feed_index(spark, tables_dir, index_path), requests)


def search_boolean(
    spark: SparkSession,
    tables_dir: str,
    must: str | None = None,
    should: str | None = None,
    must_not: str | None = None,
    index_path: str | None = None,
) -> DataFrame:
    prepare(spark)
    must = must if must is not None else phrase_text(spark, tables_dir, 1)
    should = should if should is not None else phrase_text(spark, tables_dir, 13)
    must_not = must_not if must_not is not None else phrase_text(spark, tables_dir, 6)
    return sx.search_boolean(feed_index(spark, tables_dir, index_path), must, should, must_not)


def search_nested_boolean(
    spark: SparkSession, tables_dir: str, query: Clause | None = None, index_path: str | None = None
) -> DataFrame:
    """Posts matching a tree of clauses; by default (phrase 2, twice as
    important, or both phrases 1 and 13) and no word that begins with 'kar'."""
    prepare(spark)
    if query is None:
        one, two, thirteen = (phrase_text(spark, tables_dir, n) for n in (1, 2, 13))
        either = Group(should=(Phrase(two, boost=2.0), Group(must=(Terms(one), Terms(thirteen)))))
        query = Group(must=(either,), must_not=(Prefix("kar"),))
    return search_clauses(feed_index(spark, tables_dir, index_path), query)


def search_phrase(
    spark: SparkSession,
    tables_dir: str,
    text: str | None = None,
    index_path: str | None = None,
) -> DataFrame:
    prepare(spark)
    text = text if text is not None else phrase_text(spark, tables_dir, 2)
    return sx.search_phrase(feed_index(spark, tables_dir, index_path), text)


def search_near(
    spark: SparkSession,
    tables_dir: str,
    text: str | None = None,
    slop: int = 2,
    index_path: str | None = None,
) -> DataFrame:
    prepare(spark)
    text = text if text is not None else phrase_text(spark, tables_dir, 2)
    return sx.search_near(feed_index(spark, tables_dir, index_path), text, slop)


def search_prefix(
    spark: SparkSession,
    tables_dir: str,
    prefix: str = "kar",
    index_path: str | None = None,
) -> DataFrame:
    prepare(spark)
    return sx.search_prefix(feed_index(spark, tables_dir, index_path), prefix)


def search_wildcard(
    spark: SparkSession,
    tables_dir: str,
    pattern: str = "ka*a?",
    index_path: str | None = None,
) -> DataFrame:
    prepare(spark)
    return sx.search_wildcard(feed_index(spark, tables_dir, index_path), pattern)


def search_regex(
    spark: SparkSession,
    tables_dir: str,
    pattern: str = "ka(ra|mi)+.*",
    index_path: str | None = None,
) -> DataFrame:
    prepare(spark)
    return sx.search_regex(feed_index(spark, tables_dir, index_path), pattern)


def search_fuzzy(
    spark: SparkSession, tables_dir: str, term: str | None = None, max_edits: int = 2,
    index_path: str | None = None,
) -> DataFrame:
    prepare(spark)
    term = term if term is not None else phrase_text(spark, tables_dir, 13)
    return sx.search_fuzzy(feed_index(spark, tables_dir, index_path), term, max_edits)


def search_term_range(
    spark: SparkSession,
    tables_dir: str,
    lo: str | None = "kara",
    hi: str | None = "kari",
    lo_inclusive: bool = True,
    hi_inclusive: bool = True,
    index_path: str | None = None,
) -> DataFrame:
    prepare(spark)
    return sx.search_term_range(feed_index(spark, tables_dir, index_path), lo, hi, lo_inclusive, hi_inclusive)


def search_id_range(
    spark: SparkSession,
    tables_dir: str,
    lo: str = "1875",
    hi: str = "1877",
    index_path: str | None = None,
) -> DataFrame:
    prepare(spark)
    return sx.search_id_range(feed_index(spark, tables_dir, index_path), lo, hi)


def reply_parent_lookup(spark: SparkSession, tables_dir: str, index_path: str | None = None) -> DataFrame:
    """Stored posts that replies point to, found by exact id."""
    prepare(spark)
    posts = read_posts(spark, tables_dir)
    parents = posts.select(F.col("in_reply_to_status_id").cast("string").alias("id"))
    return sx.search_id(feed_index(spark, tables_dir, index_path), parents)


def search_all(spark: SparkSession, tables_dir: str, index_path: str | None = None) -> DataFrame:
    prepare(spark)
    return sx.search_all(feed_index(spark, tables_dir, index_path))


def search_boosted_clauses(
    spark: SparkSession, tables_dir: str, a: str | None = None, b: str | None = None, factor: float = 2.0,
    index_path: str | None = None,
) -> DataFrame:
    prepare(spark)
    a = a if a is not None else phrase_text(spark, tables_dir, 1)
    b = b if b is not None else phrase_text(spark, tables_dir, 13)
    return sx.search_boosted(feed_index(spark, tables_dir, index_path), a, b, factor)


# ---- reference SQL (DuckDB, tables registered as views by name) ------------

_FEED_TERMS_SQL = f"{POSTS_SQL}, {terms_sql()}"
_DLS_SQL = "dl_of AS (SELECT seq, count(*) AS dl FROM kept GROUP BY seq)"

ANALYZE_TEXT_SQL = f"WITH {_FEED_TERMS_SQL} SELECT seq, pos, term FROM kept"

INDEX_DOCS_SQL = (
    f"WITH {_FEED_TERMS_SQL}, {_DLS_SQL} SELECT p.seq, CAST(p.id AS VARCHAR) AS id, p.text AS value, "
    "CAST(coalesce(d.dl, 0) AS INTEGER) AS dl FROM posts p LEFT JOIN dl_of d USING (seq)"
)

INDEX_POSTINGS_SQL = (
    f"WITH {_FEED_TERMS_SQL}, {_DLS_SQL} SELECT k.term, k.seq, CAST(count(*) AS INTEGER) AS tf, "
    "list_sort(list(k.pos)) AS positions, CAST(any_value(d.dl) AS INTEGER) AS dl "
    "FROM kept k JOIN dl_of d USING (seq) GROUP BY k.term, k.seq"
)

TERM_DOCUMENT_FREQUENCY_SQL = (
    f"WITH {_FEED_TERMS_SQL} SELECT term, count(DISTINCT seq) AS df, count(*) AS cf FROM kept GROUP BY term"
)

SEARCH_TERMS_BM25_SQL = (
    f"WITH {_FEED_TERMS_SQL}, "
    f"{bm25_sql(query_terms_sql('(SELECT phrase FROM tracked_phrases WHERE phrase_id = 10)'))} "
    "SELECT seq, score FROM scored"
)

SEARCH_TOP20_SINGLE_SQL = (
    f"WITH {_FEED_TERMS_SQL}, "
    f"{bm25_sql(query_terms_sql('(SELECT phrase FROM tracked_phrases WHERE phrase_id = 10)'))}, "
    "top AS (SELECT seq, score FROM scored ORDER BY score DESC, seq ASC LIMIT 20) "
    "SELECT CAST(row_number() OVER (ORDER BY t.score DESC, t.seq ASC) AS INTEGER) AS rank, "
    "CAST(p.id AS VARCHAR) AS id, p.text AS value, t.score FROM top t JOIN posts p USING (seq)"
)

_THING_ERIN = "'thing erin'"

DOCUMENTS_TOP20_SEARCH_SQL = (
    f"WITH {terms_sql('documents', 'doc_id', 'text')}, "
    f"{bm25_sql(query_terms_sql(_THING_ERIN))}, "
    "top AS (SELECT seq, score FROM scored ORDER BY score DESC, seq ASC LIMIT 20) "
    "SELECT CAST(row_number() OVER (ORDER BY t.score DESC, t.seq ASC) AS INTEGER) AS rank, "
    "CAST(d.doc_id AS VARCHAR) AS id, d.text AS value, t.score FROM top t JOIN documents d ON d.doc_id = t.seq"
)

SEARCH_PREFIX_SQL = f"WITH {_FEED_TERMS_SQL} SELECT DISTINCT seq, 1.0 AS score FROM kept WHERE starts_with(term, 'kar')"

SEARCH_WILDCARD_SQL = f"WITH {_FEED_TERMS_SQL} SELECT DISTINCT seq, 1.0 AS score FROM kept WHERE term LIKE 'ka%a_'"

SEARCH_REGEX_SQL = (
    f"WITH {_FEED_TERMS_SQL} SELECT DISTINCT seq, 1.0 AS score FROM kept WHERE regexp_full_match(term, 'ka(ra|mi)+.*')"
)

SEARCH_TERM_RANGE_SQL = (
    f"WITH {_FEED_TERMS_SQL} SELECT DISTINCT seq, 1.0 AS score FROM kept WHERE term >= 'kara' AND term <= 'kari'"
)

SEARCH_ID_RANGE_SQL = (
    f"WITH {POSTS_SQL} SELECT seq, CAST(id AS VARCHAR) AS id, 1.0 AS score FROM posts "
    "WHERE CAST(id AS VARCHAR) >= '1875' AND CAST(id AS VARCHAR) <= '1877'"
)

SEARCH_ALL_SQL = f"WITH {POSTS_SQL} SELECT seq, 1.0 AS score FROM posts"

REPLY_PARENT_LOOKUP_SQL = (
    f"WITH {POSTS_SQL}, n AS (SELECT count(*) AS n FROM posts), "
    "wanted AS (SELECT DISTINCT CAST(in_reply_to_status_id AS VARCHAR) AS id FROM posts "
    "WHERE in_reply_to_status_id IS NOT NULL), "
    "hits AS (SELECT seq, CAST(id AS VARCHAR) AS id FROM posts WHERE CAST(id AS VARCHAR) IN (SELECT id FROM wanted)), "
    "dfs AS (SELECT id, count(*) AS df FROM hits GROUP BY id) "
    "SELECT h.seq, h.id, round(ln(1 + (n.n - dfs.df + 0.5) / (dfs.df + 0.5)), 6) AS score "
    "FROM hits h JOIN dfs USING (id) CROSS JOIN n"
)
