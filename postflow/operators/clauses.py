"""Nested boolean search: clauses of terms, phrases, prefixes and groups of
clauses, each with its own boost.

A query is a tree of the classes below. The terms of all its clauses are
looked up in one pass over the index, and each group is one union of its
clauses' matches, counted and summed by post.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators import search as sx
from postflow.operators.index import Index


@dataclass(frozen=True)
class Terms:
    """Posts holding any of the text's terms, scored by summed BM25."""

    text: str | None
    boost: float = 1.0


@dataclass(frozen=True)
class Phrase:
    """Posts holding the text's terms at their relative positions."""

    text: str | None
    boost: float = 1.0


@dataclass(frozen=True)
class Prefix:
    """Posts holding a term with this beginning, each scored 1."""

    text: str
    boost: float = 1.0


@dataclass(frozen=True)
class Group:
    """Posts matching every required clause and no excluded one and, where
    none is required, at least one optional clause. Scores add."""

    must: tuple[Clause, ...] = ()
    should: tuple[Clause, ...] = ()
    must_not: tuple[Clause, ...] = ()
    boost: float = 1.0


Clause = Terms | Phrase | Prefix | Group


def _analysed(spark: SparkSession, clause: Clause) -> dict[Clause, list[tuple[str, int]]]:
    """The terms and positions of every terms or phrase clause in the tree."""
    if isinstance(clause, Group):
        return reduce(lambda a, c: a | _analysed(spark, c), (*clause.must, *clause.should, *clause.must_not), {})
    return {} if isinstance(clause, Prefix) else {clause: sx.analyze_query(spark, clause.text)}


def search_clauses(index: Index, query: Clause) -> DataFrame:
    """(seq, score) of the posts that match ``query``.

    Clauses without terms after analysis, and groups left without clauses, are
    left out. A group that only excludes matches nothing.
    """
    terms = _analysed(index.docs.sparkSession, query)
    postings, stats = sx.term_view(index, [t for q in terms.values() for t, _ in q])

    def matches(clause: Clause) -> DataFrame | None:
        if isinstance(clause, Group):
            found = group(clause)
        elif isinstance(clause, Prefix):
            found = sx.search_prefix(index, clause.text) if clause.text else None
        elif not terms[clause]:
            found = None
        else:
            own = postings.where(F.col("term").isin(sorted({t for t, _ in terms[clause]})))
            found = sx.phrase_scores(own, terms[clause], stats) if isinstance(clause, Phrase) else term_scores(own, terms[clause])
        return None if found is None else found.select("seq", (F.col("score") * F.lit(float(clause.boost))).alias("score"))

    def term_scores(own: DataFrame, q: list[tuple[str, int]]) -> DataFrame:
        times = sx.weight_map(Counter(t for t, _ in q))
        return sx.contributions(own, stats).groupBy("seq").agg(F.sum(F.col("w") * F.element_at(times, F.col("term"))).alias("score"))

    def group(clause: Group) -> DataFrame | None:
        kinds = {"must": clause.must, "should": clause.should, "must_not": clause.must_not}
        found = [(kind, m) for kind, clauses in kinds.items() for c in clauses if (m := matches(c)) is not None]
        if not found:
            return None
        required = sum(kind == "must" for kind, _ in found)
        tagged = [m.select("seq", "score", F.lit(kind).alias("kind")) for kind, m in found]
        posts = reduce(DataFrame.unionByName, tagged).groupBy("seq").agg(
            F.sum(F.when(F.col("kind") != "must_not", F.col("score"))).alias("score"),
            *[F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds],
        )
        enough = F.col("must") == required if required else F.col("should") > 0
        return posts.where(enough & (F.col("must_not") == 0)).select("seq", "score")

    found = matches(query)
    if found is None:
        return index.docs.select("seq", F.lit(1.0).alias("score")).limit(0)
    return found.select("seq", F.round("score", 6).alias("score"))
