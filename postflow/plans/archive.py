"""Archive jobs: fetched search-timeline pages to capped post lists, the
archive topic, the keyed store and the exported document collection.

Each takes the folder of landed tables and returns a DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.codec import encode_post
from postflow.operators import crawl as cr
from postflow.operators import store_ops as so
from postflow.operators.ordering import number_rows
from postflow.plans.common import prepare
from postflow.plans.store_jobs import AVAILABLE_NOW, export_store
from postflow.session import checkpoint, new_run_folder
from postflow.sources.store import read_cells, read_collection
from postflow.sources.tables import read_table
from postflow.sources.topic import header_value, next_offset, read_topic, write_topic
from postflow.streaming.store_stream import stream_to_store

ARCHIVE_TOPIC = "archive_posts"
POST_COLUMNS = [
    "crawl_id", "post_no", "id", "username", "text", "retweets", "time_of_day", "mentions", "hashtags", "geo",
]


@dataclass
class CrawlRun:
    read: DataFrame  # every distinct page, readable or not
    items: DataFrame  # posts of readable pages (materialised once)
    offsets: DataFrame  # counting pages with n_posts and posts before them
    posts: DataFrame  # capped posts with post_no


def crawl(spark: SparkSession, pages: DataFrame, criteria: DataFrame, zone: str = "UTC") -> CrawlRun:
    """Pages -> posts, stopping each crawl at its first empty or unreadable
    page and keeping the first max_posts posts in page order.

    Extracted items are checkpointed once, since page counts and the post
    list both read them.
    """
    read = cr.read_pages(pages, need_cursor=False)
    items = checkpoint(cr.extract_posts(read, zone))
    counting = cr.counting_pages(cr.page_post_counts(read, items))
    offsets = cr.page_offsets(counting)
    posts = cr.apply_cap(cr.numbered_posts(items, offsets), criteria)
    return CrawlRun(read, items, offsets, posts)


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "timeline_pages"), read_table(spark, tables_dir, "crawl_criteria")


def read_timeline_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    read = cr.read_pages(read_table(spark, tables_dir, "timeline_pages"))
    return read.select("crawl_id", "page_no", "good", "min_position", "items_html")


def extract_posts_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return cr.extract_posts(cr.read_pages(read_table(spark, tables_dir, "timeline_pages")))


def crawl_pages_until_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    read = cr.read_pages(read_table(spark, tables_dir, "timeline_pages"), need_cursor=False)
    counts = cr.page_post_counts(read, cr.raw_items(read))
    return cr.counting_pages(counts).select("crawl_id", "page_no", "n_posts")


def crawl_set_aside_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl, the fetched pages that gave no posts to the crawl and why:
    the unreadable or empty page that ended it, and pages fetched after."""
    prepare(spark)
    read = cr.read_pages(read_table(spark, tables_dir, "timeline_pages"), need_cursor=False)
    counts = cr.page_post_counts(read, cr.raw_items(read))
    return cr.set_aside_pages(counts)


def cap_crawl_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    run = crawl(spark, *_tables(spark, tables_dir))
    return run.posts.select("crawl_id", "post_no", "id")


def archive_pages_to_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    run = crawl(spark, *_tables(spark, tables_dir))
    return run.posts.select(*POST_COLUMNS)


def crawl_result_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    pages, criteria = _tables(spark, tables_dir)
    read = cr.read_pages(pages, need_cursor=False)
    counting = cr.counting_pages(cr.page_post_counts(read, cr.raw_items(read)))
    return cr.crawl_counts(counting, criteria)


def crawl_cursor_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return cr.cursor_chain(cr.read_pages(read_table(spark, tables_dir, "timeline_pages")))


def publish_posts(spark: SparkSession, posts: DataFrame, topic_path: str, kafka_servers: str | None = None) -> None:
    """Append one five-field JSON message per post to the archive topic.

    Messages are keyed by post id, carry crawl_id and post_no as headers, and
    take consecutive offsets in (crawl_id, post_no) order after the topic's
    last one (the file transport's single partition).
    """
    base = 0 if kafka_servers else next_offset(spark, ARCHIVE_TOPIC, topic_path)
    numbered = number_rows(posts, [], [F.col("crawl_id").asc(), F.col("post_no").asc()], "_n")
    records = numbered.select(
        F.col("id").alias("key"),
        encode_post().alias("value"),
        F.lit(0).alias("partition"),
        (F.col("_n") - 1 + F.lit(base)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.array(
            F.struct(F.lit("crawl_id").alias("key"), F.col("crawl_id").cast("binary").alias("value")),
            F.struct(F.lit("post_no").alias("key"), F.col("post_no").cast("string").cast("binary").alias("value")),
        ).alias("headers"),
    )
    write_topic(records, ARCHIVE_TOPIC, topic_path, kafka_servers)


def archive_posts_to_topic(spark: SparkSession, tables_dir: str, topic_path: str | None = None) -> DataFrame:
    """Publish the crawled posts and return the published messages."""
    prepare(spark)
    topic_path = topic_path or f"{new_run_folder(spark, 'archive-topic')}/topics"
    run = crawl(spark, *_tables(spark, tables_dir))
    publish_posts(spark, run.posts, topic_path)
    records = read_topic(spark, ARCHIVE_TOPIC, topic_path, headers=True)
    return records.select(
        header_value("crawl_id").alias("crawl_id"),
        header_value("post_no").cast("int").alias("post_no"),
        F.col("value").cast("string").alias("value"),
    )


def archive_crawl_to_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end: pages -> posts -> archive topic -> store -> collection.

    Unreadable pages are set aside in ``rejected_pages``; the topic is
    streamed into the store with a checkpoint (bad messages go to
    ``rejects``); the store is exported insert-only into an empty collection.
    A post whose time could not be read is published without ``waktu`` and
    still becomes a document, with a null ``waktu``.
    """
    prepare(spark)
    base = new_run_folder(spark, "archive-run")
    pages, criteria = _tables(spark, tables_dir)
    run = crawl(spark, pages, criteria)
    run.read.where(~F.col("good")).select("crawl_id", "page_no").write.parquet(
        f"{base}/rejected_pages"
    )
    publish_posts(spark, run.posts, f"{base}/topics")
    records = read_topic(spark, ARCHIVE_TOPIC, f"{base}/topics", streaming=True)
    q = stream_to_store(
        records, "crawled", f"{base}/store", f"{base}/rejects", f"{base}/checkpoints/archive", trigger=AVAILABLE_NOW
    )
    q.awaitTermination()
    export_store(spark, read_cells(spark, f"{base}/store"), f"{base}/collection")
    return read_collection(spark, f"{base}/collection").drop("run")


def store_from_cells(spark: SparkSession, store: str) -> DataFrame:
    """Wide rows of a store folder."""
    return so.store_rows(read_cells(spark, store))
