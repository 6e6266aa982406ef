"""Inverted index as two tables, built and appended with Spark jobs.

* ``docs``:     seq, id (decimal text), value (the text), dl (number of terms)
* ``postings``: term, seq, tf, positions (ascending), dl

Only counts are stored, never scores, so statistics over any set of appended
batches stay exact. Postings are written range-partitioned and sorted by term,
so Parquet row-group statistics let a term lookup skip most of the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.text import positioned_terms
from postflow.sources.batches import deleted_keys, live_batches, mark_deleted, read_batches, write_batch


@dataclass(frozen=True)
class Index:
    """The two index tables; ``source`` is set when they are derived on the
    fly from a posts frame (seq, id, text) rather than read from storage."""

    docs: DataFrame
    postings: DataFrame
    source: DataFrame | None = None


def analyze(df: DataFrame, text_col: str = "text", key_col: str = "seq") -> DataFrame:
    """One row per kept token: (seq, pos, term); stop words leave position gaps."""
    # inline_outer: a plain inline would get an inferred size(...) > 0 filter
    # that runs the tokenizer a second time; empty posts give one null row
    return (
        df.select(F.col(key_col).alias("seq"), F.inline_outer(positioned_terms(text_col)))
        .where(F.col("term").isNotNull())
        .select("seq", F.col("pos").cast("int").alias("pos"), "term")
    )


def _analysed(posts: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    return posts.select("seq", F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("value"), positioned_terms(text_col).alias("terms"))


def _docs_of(analysed: DataFrame) -> DataFrame:
    return analysed.select("seq", "id", "value", F.size("terms").cast("int").alias("dl"))


def _tokens_of(analysed: DataFrame) -> DataFrame:
    return analysed.select("seq", F.size("terms").cast("int").alias("dl"), F.inline_outer("terms")).where(F.col("term").isNotNull())


def _grouped(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("term", "seq").agg(
        F.count("*").cast("int").alias("tf"),
        F.sort_array(F.collect_list(F.col("pos").cast("int"))).alias("positions"),
        F.first("dl").alias("dl"),
    ).select("term", "seq", "tf", "positions", "dl")


def _postings_of(analysed: DataFrame) -> DataFrame:
    return _grouped(_tokens_of(analysed))


def index_docs(posts: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """Stored documents: one per post (a repeated id is a second document)."""
    return _docs_of(_analysed(posts, id_col, text_col))


def index_postings(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per distinct (term, seq) with tf, ascending positions and dl.

    Tokens are exploded next to their post (no shuffle), then one shuffle on
    (term, seq) groups them; the seq in the key spreads very common terms.
    """
    return _postings_of(_analysed(posts, "seq", text_col))


def build_index(posts: DataFrame, id_col: str = "id", text_col: str = "text") -> Index:
    """Lazily built index over a posts frame (seq, id, text)."""
    source = posts.select("seq", F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return Index(index_docs(posts, id_col, text_col), index_postings(posts, text_col), source)


def clustered_postings(postings: DataFrame) -> DataFrame:
    """Postings range-partitioned and sorted by (term, seq) for writing."""
    return postings.repartitionByRange("term", "seq").sortWithinPartitions("term", "seq")


def clustered_docs(docs: DataFrame) -> DataFrame:
    return docs.repartitionByRange("seq").sortWithinPartitions("seq")


DOCS = "seq long, id string, value string, dl int"
POSTINGS = "term string, seq long, tf int, positions array<int>, dl int"

HASHED_LISTS = "spark.sql.execution.useObjectHashAggregateExec"


def _write_batch(path: str, docs: DataFrame, postings: DataFrame, batch: str, replaces: list[str] | None = None) -> None:
    write_batch(path, {"postings": postings, "docs": clustered_docs(docs)}, batch, replaces)


def _clustered_postings_of(analysed: DataFrame, ranges: int | None = None) -> DataFrame:
    """As ``clustered_postings``, but tokens are put in ranges before they are grouped, so they are shuffled once."""
    by = ("term", "seq") if ranges is None else (ranges, "term", "seq")
    return _grouped(_tokens_of(analysed).repartitionByRange(*by)).sortWithinPartitions("term", "seq")


@contextmanager
def _grouping_in_order(spark: SparkSession) -> Iterator[None]:
    """Group lists by sorting alone while this lasts.

    Otherwise Spark starts with a hash table, sorts once that holds a few groups, and
    sorts the postings again to write them. In order, one sort serves both.
    """
    before = spark.conf.get(HASHED_LISTS)
    spark.conf.set(HASHED_LISTS, "false")
    try:
        yield
    finally:
        spark.conf.set(HASHED_LISTS, before)


def append_index(path: str, posts: DataFrame, batch: str | int, ranges: int | None = None) -> None:
    """Add one batch of posts to the index at ``path``; nothing is rewritten.

    A replayed batch changes nothing (see ``postflow.sources.batches``). Every
    text is analysed once, for postings and documents together. Postings are sorted in
    ``ranges`` parts, by default in as many as Spark has shuffle partitions.
    """
    analysed = _analysed(posts).persist()
    try:
        with _grouping_in_order(posts.sparkSession):
            _write_batch(path, _docs_of(analysed), _clustered_postings_of(analysed, ranges), str(batch))
    finally:
        analysed.unpersist()


def delete_documents(path: str, ids: DataFrame) -> None:
    """Take the documents with these ids (one string column) out of the index for good.

    Also documents that arrive later stay out. Readers leave out marked documents and
    their postings, so searches and their statistics are those of an index that never had
    them; the next compaction drops them from the files.
    """
    mark_deleted(ids, path)


def compact_index(spark: SparkSession, path: str) -> None:
    """Merge all committed batches of an index into one clustered batch.

    Readers see the old batches or the merged one, never both. An index of one
    batch is left as it is. Appends may go on meanwhile; run one compaction at a time.
    """
    batches = live_batches(spark, path)
    if len(batches) < 2:
        return
    index = _read_batches(spark, path, batches)
    _write_batch(path, index.docs, clustered_postings(index.postings), f"merged-{uuid.uuid4().hex}", list(batches))


def _read_batches(spark: SparkSession, path: str, batches: dict[str, str]) -> Index:
    docs = read_batches(spark, path, "docs", batches, DOCS)
    postings = read_batches(spark, path, "postings", batches, POSTINGS)
    deleted = deleted_keys(spark, path)
    if deleted is None:
        return Index(docs, postings)
    gone = docs.join(deleted, F.col("id") == F.col("key"), "left_semi").select("seq")
    return Index(docs.join(deleted, F.col("id") == F.col("key"), "left_anti"), postings.join(gone, "seq", "left_anti").select(postings.columns))


def read_index(spark: SparkSession, path: str) -> Index:
    """The committed batches of an appended index, read as one index without deleted documents."""
    return _read_batches(spark, path, live_batches(spark, path))


def write_index(index: Index, path: str) -> None:
    """Write a whole index as one committed batch."""
    source = index.source
    if source is None:
        raise ValueError("write_index needs an index derived from posts")
    append_index(path, source, 0)


def term_statistics(postings: DataFrame) -> DataFrame:
    """Per term: df (posts holding it) and cf (total occurrences)."""
    return postings.groupBy("term").agg(
        F.count("*").alias("df"), F.sum("tf").cast("long").alias("cf")
    )


def document_frequency(index: Index) -> DataFrame:
    """term, df: how many posts hold each term, counted without positions when the index is derived from posts."""
    if index.source is None:
        return index.postings.groupBy("term").agg(F.count("*").alias("df"))
    terms = F.array_distinct(F.transform(positioned_terms("text"), lambda t: t["term"]))
    held = index.source.select(F.explode_outer(terms).alias("term")).where(F.col("term").isNotNull())
    return held.groupBy("term").agg(F.count("*").alias("df"))
