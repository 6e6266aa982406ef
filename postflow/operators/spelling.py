"""Better spellings for the words of search requests, as a search box offers them.

A whole table of words is compared with the whole vocabulary by one equality join. Two
words within k edits have beginnings that become equal when up to k letters of each are
left out: where the beginnings differ, every edit costs either of them at most one letter,
and what one of them holds less of at its end, the other has had edited away. So each word
is listed under its beginning with every choice of up to k letters left out.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.operators.index import Index, analyze, document_frequency
from postflow.session import ship_package, stored

# Letters at the start of a word that letters are left out of; this bounds a word's entries to 137 for two edits.
BEGINNING = 16


def most_edits(length: Column, max_edits: int) -> Column:
    """Edits allowed for a word: at most half its letters, so that short words don't match everything."""
    return F.least(F.lit(max_edits), F.floor(length / 2).cast("int"))


def shortened(term: Column, max_edits: int) -> Column:
    """The beginning of ``term`` with every choice of up to ``most_edits`` letters left out, each once."""

    def without_one(word: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(word), F.lit(1)))
        return F.transform(places, lambda i: F.concat(word.substr(F.lit(1), i - 1), word.substr(i + 1, F.length(word))))

    start = term.substr(1, BEGINNING)
    found = F.array(start)
    for _ in range(max_edits):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, without_one))))
    return F.filter(found, lambda w: F.length(w) >= F.length(start) - most_edits(F.length(term), max_edits))


def edits_within(a: str, b: str, most: int) -> int:
    """Edits between two words as fuzzy search counts them, or ``most`` + 1 where they are more.

    Only letters at most ``most`` places apart are compared, so the time grows with the length, not its square.
    """
    far = most + 1
    if abs(len(a) - len(b)) > most:
        return far
    before, last = {}, {j: j for j in range(most + 1)}
    for i, x in enumerate(a, 1):
        row = {0: i} if i <= most else {}
        for j in range(max(1, i - most), min(len(b), i + most) + 1):
            cost = min(last.get(j, far) + 1, row.get(j - 1, far) + 1, last[j - 1] + (x != b[j - 1]))
            if i > 1 and j > 1 and x == b[j - 2] and a[i - 2] == b[j - 1]:
                cost = min(cost, before.get(j - 2, far) + 1)
            row[j] = cost
        before, last = last, row
    return min(last[len(b)], far)


def _edits(most: int):
    @F.pandas_udf(T.IntegerType())
    def edits(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([edits_within(x, y, most) for x, y in zip(a, b)], dtype="int32")

    return edits


def better_spellings(terms: DataFrame, vocabulary: DataFrame, max_edits: int = 2, times: int = 10) -> DataFrame:
    """term, suggestion, edits, n_posts: for each of the distinct ``terms`` (term) the best other word.

    ``vocabulary`` has the posts that hold each word (term, df). A suggestion is held by more than
    ``times`` as many posts as the term and lies within ``max_edits`` edits, which may be
    half the letters of the shorter word at most. The fewest edits win, then the most posts, then
    the word that is first in code-point order. Terms without a suggestion are left out.
    """
    ship_package(terms.sparkSession)
    asked = terms.join(vocabulary, "term", "left").select("term", F.coalesce("df", F.lit(0)).alias("df"))
    asked = stored(asked.select("term", "df", F.explode(shortened(F.col("term"), max_edits)).alias("start")), "asked-terms")
    offered = vocabulary.select(
        F.col("term").alias("suggestion"), F.col("df").alias("n_posts"), F.explode(shortened(F.col("term"), max_edits)).alias("start")
    )
    allowed = most_edits(F.least(F.length("term"), F.length("suggestion")), max_edits)
    # swapped letters are one edit here and two in Spark's distance, which thus can only rule pairs out
    near = (F.col("term") != F.col("suggestion")) & (F.abs(F.length("term") - F.length("suggestion")) <= max_edits)
    near &= F.levenshtein("term", "suggestion", 2 * max_edits) >= 0
    pairs = asked.join(offered, "start").where((F.col("n_posts") > times * F.col("df")) & near)
    pairs = pairs.select("term", "suggestion", "n_posts").distinct().withColumn("edits", _edits(max_edits)("term", "suggestion"))
    best = F.min_by(F.struct("suggestion", "edits", "n_posts"), F.struct("edits", -F.col("n_posts"), "suggestion"))
    return pairs.where(F.col("edits") <= allowed).groupBy("term").agg(best.alias("best")).select("term", "best.*")


def request_corrections(index: Index, requests: DataFrame, text_col: str = "query_text", key_col: str = "request_id") -> DataFrame:
    """The words of ``requests`` that have a better spelling in the index: key, pos, term, suggestion, edits, n_posts."""
    asked = stored(analyze(requests, text_col, key_col), "request-words")
    vocabulary = stored(document_frequency(index), "vocabulary")
    found = better_spellings(asked.select("term").distinct(), vocabulary)
    return asked.join(found, "term").select(F.col("seq").alias(key_col), "pos", "term", "suggestion", "edits", "n_posts")
