"""Declared schemas of the landed tables, and readers that never infer.

Each table is one Parquet file or folder ``<tables_dir>/<name>.parquet``.
Reading with a declared schema keeps the column types stable whatever the
files hold, and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATUSES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("followers_count", T.IntegerType()),
        T.StructField("retweet_count", T.IntegerType()),
        T.StructField("favorite_count", T.IntegerType()),
        T.StructField("in_reply_to_status_id", T.LongType()),
        T.StructField("place", T.StringType()),
    ]
)

TOPIC_RECORDS = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

CRAWL_CRITERIA = T.StructType(
    [
        T.StructField("crawl_id", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("since", T.DateType()),
        T.StructField("until", T.DateType()),
        T.StructField("words", T.StringType()),
        T.StructField("max_posts", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

TIMELINE_PAGES = T.StructType(
    [
        T.StructField("crawl_id", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("request_cursor", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

STORE_CELLS = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("version_timestamp", T.TimestampType()),
        T.StructField("version_partition", T.IntegerType()),
        T.StructField("version_offset", T.LongType()),
    ]
)

EXPORTED_DOCS = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("hastag", T.StringType()),
        T.StructField("waktu", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

SEARCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("query_text", T.StringType()),
    ]
)

TRACKED_PHRASES = T.StructType(
    [
        T.StructField("phrase_id", T.IntegerType()),
        T.StructField("phrase", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "statuses": STATUSES,
    "topic_records": TOPIC_RECORDS,
    "crawl_criteria": CRAWL_CRITERIA,
    "timeline_pages": TIMELINE_PAGES,
    "store_cells": STORE_CELLS,
    "exported_docs": EXPORTED_DOCS,
    "search_requests": SEARCH_REQUESTS,
    "tracked_phrases": TRACKED_PHRASES,
    "documents": DOCUMENTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of the files of one landed table, oldest first.

    A table landed as a folder (``<name>.parquet/part-*``) is watched as that
    folder, so each newly landed file becomes part of a new micro-batch. A
    table landed as a single file is read from its parent folder with a file
    name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(tables_dir, name)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def is_post() -> Column:
    """A landed row that is a status carrying both an id and a text."""
    return (F.col("kind") == "status") & F.col("id").isNotNull() & F.col("text").isNotNull()


def posts(statuses: DataFrame) -> DataFrame:
    """Statuses proper: notices and incomplete rows are left out."""
    return statuses.where(is_post())


def read_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts(read_table(spark, tables_dir, "statuses"))


def read_statuses(spark: SparkSession, tables_dir: str, streaming: bool = False) -> DataFrame:
    """Landed statuses proper (kind 'status' with id and text), as a batch or
    a stream; notices (delete, scrub_geo, limit, stall_warning) are left out."""
    statuses = stream_table(spark, tables_dir, "statuses") if streaming else read_table(spark, tables_dir, "statuses")
    return posts(statuses)


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched timeline pages with their cursor and markup decoded (see
    ``postflow.operators.crawl.read_pages``)."""
    from postflow.operators.crawl import read_pages as decode_pages

    return decode_pages(read_table(spark, tables_dir, "timeline_pages"))
