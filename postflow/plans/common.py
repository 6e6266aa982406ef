"""Helpers shared by the job entry points."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from postflow.sources.tables import read_table


def prepare(spark: SparkSession) -> None:
    """Jobs define days and times of day in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def phrase_text(spark: SparkSession, tables_dir: str, phrase_id: int) -> str | None:
    """A tracked phrase by id, used as a default query parameter."""
    row = (
        read_table(spark, tables_dir, "tracked_phrases")
        .where(F.col("phrase_id") == phrase_id)
        .select("phrase")
        .first()
    )
    return None if row is None else row["phrase"]


# ---- reference SQL (DuckDB) shared by the jobs' reference queries ----------

_STOP_LIST = (
    "'a','an','and','are','as','at','be','but','by','for','if','in','into','is','it','no','not','of','on',"
    "'or','such','that','the','their','then','there','these','they','this','to','was','will','with'"
)
# Search tokens without lookaround: letter runs that may continue across one
# '.', ':' or apostrophe before a letter, digit runs across one '.', ',', ';'
# or apostrophe before a digit, and '_'.
_TOKEN_SQL_RE = r"(?:\p{L}\p{M}*(?:[.:''’]\p{L}\p{M}*)*|\p{Nd}(?:[.,;''’]\p{Nd})*|_)+"
_WORD_SQL_RE = r"[\p{L}\p{M}\p{Nd}_]+"


def sql_lower(expr: str) -> str:
    return f"lower(translate({expr}, 'İΣ', 'iσ'))"


def sql_words(expr: str) -> str:
    return f"regexp_extract_all({sql_lower(expr)}, '{_WORD_SQL_RE}')"


def sql_tokens(expr: str) -> str:
    return (
        f"list_filter(regexp_extract_all({sql_lower(expr)}, '{_TOKEN_SQL_RE}'), "
        "lambda x: NOT regexp_full_match(x, '_+'))"
    )


POSTS_SQL = (
    "posts AS (SELECT * FROM statuses "
    "WHERE kind = 'status' AND id IS NOT NULL AND text IS NOT NULL)"
)


TRIM_USERNAME = r"regexp_replace(username, '^\s+|\s+$', '', 'g')"
TRIM_SCREEN_NAME = r"regexp_replace(screen_name, '^\s+|\s+$', '', 'g')"


def terms_sql(source: str = "posts", key: str = "seq", text: str = "text") -> str:
    """CTEs ``tokens``, ``numbered`` and ``kept`` (seq, pos, term) over ``source``."""
    return (
        f"tokens AS (SELECT {key} AS seq, {sql_tokens(text)} AS toks FROM {source}), "
        "numbered AS (SELECT seq, unnest(toks) AS term, unnest(generate_series(0, len(toks) - 1)) AS pos "
        "FROM tokens), "
        f"kept AS (SELECT seq, CAST(pos AS INTEGER) AS pos, term FROM numbered WHERE term NOT IN ({_STOP_LIST}))"
    )


def bm25_sql(query_terms_cte: str) -> str:
    """CTEs over ``kept`` and a CTE ``qt(term, mult)`` giving ``scored(seq, score)``."""
    qdl = (
        "CASE WHEN dl < 40 THEN dl ELSE 24 + (((dl - 24) >> (CAST(floor(log2(dl - 24)) AS INTEGER) - 3)) "
        "<< (CAST(floor(log2(dl - 24)) AS INTEGER) - 3)) END"
    )
    return (
        f"{query_terms_cte}, "
        "dls AS (SELECT seq, count(*) AS dl FROM kept GROUP BY seq), "
        "stats AS (SELECT count(*) AS n, avg(dl) AS avgdl FROM dls), "
        "post AS (SELECT term, seq, count(*) AS tf FROM kept GROUP BY term, seq), "
        "dfs AS (SELECT term, count(*) AS df FROM post GROUP BY term), "
        "scored AS (SELECT p.seq, round(sum(qt.mult * ln(1 + (stats.n - dfs.df + 0.5) / (dfs.df + 0.5)) "
        f"* p.tf * 2.2 / (p.tf + 1.2 * (0.25 + 0.75 * ({qdl}) / stats.avgdl))), 6) AS score "
        "FROM post p JOIN qt USING (term) JOIN dfs USING (term) JOIN dls USING (seq) CROSS JOIN stats "
        "GROUP BY p.seq)"
    )


def query_terms_sql(text_expr_sql: str) -> str:
    """CTE ``qt(term, mult)``: analysed terms of one query text expression (a scalar subquery)."""
    return (
        f"qraw AS (SELECT unnest({sql_tokens(text_expr_sql)}) AS term), "
        f"qt AS (SELECT term, count(*) AS mult FROM qraw WHERE term NOT IN ({_STOP_LIST}) GROUP BY term)"
    )
