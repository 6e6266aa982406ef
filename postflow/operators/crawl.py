"""Search-crawl pages to posts: reading pages, extracting post items,
stopping at the first empty page, capping, and following cursors.

The only Python step is the HTML item reader, run with ``mapInArrow`` over
the projected (crawl_id, page_no, items_html) columns of readable pages;
everything around it is Spark expressions, aggregations and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions import text as tx
from postflow.functions.codec import parse_json_value
from postflow.functions.html_items import RAW_ITEM_SCHEMA, items_from_batches
from postflow.operators.ordering import running_sum
from postflow.session import checkpoint, ship_package

PAGE_BYTES = 4 << 20
ARROW_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_pages(pages: DataFrame, need_cursor: bool = True) -> DataFrame:
    """crawl_id, page_no, request_cursor, good, min_position, items_html.

    Repeated pages (equal crawl_id and page_no) count once. A page is good
    when its body is one JSON object with string fields min_position and
    items_html; both are null otherwise. Crawls also take the posts of a page
    that only lacks its cursor: they pass ``need_cursor=False``.
    """
    distinct = pages.dropDuplicates(["crawl_id", "page_no"])
    v = parse_json_value(F.col("body"))
    mp_type = F.schema_of_variant(F.try_variant_get(v, "$.min_position", "variant"))
    html_type = F.schema_of_variant(F.try_variant_get(v, "$.items_html", "variant"))
    good = (
        v.isNotNull()
        & F.schema_of_variant(v).startswith("OBJECT")
        & (F.coalesce(mp_type == "STRING", F.lit(False)) if need_cursor else F.lit(True))
        & F.coalesce(html_type == "STRING", F.lit(False))
    )
    return distinct.select(
        "crawl_id",
        "page_no",
        "request_cursor",
        good.alias("good"),
        F.when(good & (mp_type == "STRING"), F.try_variant_get(v, "$.min_position", "string")).alias("min_position"),
        F.when(good, F.try_variant_get(v, "$.items_html", "string")).alias("items_html"),
    )


def raw_items(read: DataFrame) -> DataFrame:
    """Raw post items of every good page (crawl_id, page_no, item_no, strings).

    Unreadable pages carry a null fragment and yield no items; no filter is
    applied first, since it would be pushed below the projection and parse
    every page body a second time. Python workers get ``PAGE_BYTES`` of markup at a
    time. The session keeps that limit, because the frame runs later.
    """
    spark = read.sparkSession
    ship_package(spark)
    spark.conf.set(ARROW_BYTES, str(PAGE_BYTES))
    src = read.select("crawl_id", "page_no", "items_html")
    return src.mapInArrow(items_from_batches, RAW_ITEM_SCHEMA)


def extract_posts(read: DataFrame, zone: str = "UTC") -> DataFrame:
    """Every post of every good page with its derived fields."""
    raw = raw_items(read)
    text = tx.strip_supplementary(tx.collapse_whitespace(F.col("text")))
    epoch = F.col("epoch_ms").try_cast("long")
    posts = raw.select(
        "crawl_id",
        "page_no",
        "item_no",
        "id",
        "username",
        text.alias("text"),
        tx.parse_count("retweets").alias("retweets"),
        epoch.alias("epoch_ms"),
        tx.geo_or_empty("geo").alias("geo"),
    )
    return posts.select(
        "crawl_id",
        "page_no",
        "item_no",
        "id",
        "username",
        "text",
        "retweets",
        "epoch_ms",
        tx.time_of_day("epoch_ms", zone).alias("time_of_day"),
        tx.mentions("text").alias("mentions"),
        tx.hashtags("text").alias("hashtags"),
        "geo",
    )


def page_post_counts(read: DataFrame, items: DataFrame) -> DataFrame:
    """One small row per page: crawl_id, page_no, good, n_posts (post items on it).

    It is checkpointed, because finding each crawl's first ending page joins
    it with an aggregate of itself; the page bodies are parsed and the items
    extracted once.
    """
    counts = items.groupBy("crawl_id", "page_no").agg(F.count("*").cast("int").alias("n_posts"))
    pages = read.select("crawl_id", "page_no", "good")
    joined = pages.join(counts, ["crawl_id", "page_no"], "left").withColumn(
        "n_posts", F.coalesce(F.col("n_posts"), F.lit(0))
    )
    return checkpoint(joined)


def counting_pages(pages_with_counts: DataFrame) -> DataFrame:
    """Pages before each crawl's first ending page (unreadable or empty).

    The per-crawl first ending page is a small aggregate joined back (Spark
    broadcasts it at runtime when it is small).
    """
    ending = (~F.col("good")) | (F.col("n_posts") == 0)
    ends = pages_with_counts.where(ending).groupBy("crawl_id").agg(F.min("page_no").alias("first_end"))
    joined = pages_with_counts.join(ends, "crawl_id", "left")
    return joined.where(F.col("first_end").isNull() | (F.col("page_no") < F.col("first_end"))).drop("first_end")


def set_aside_pages(pages_with_counts: DataFrame) -> DataFrame:
    """Pages that do not count, with the reason: the page that ended its
    crawl ('unreadable' or 'empty') and pages fetched after it ('after end')."""
    ending = (~F.col("good")) | (F.col("n_posts") == 0)
    ends = pages_with_counts.where(ending).groupBy("crawl_id").agg(F.min("page_no").alias("first_end"))
    joined = pages_with_counts.join(ends, "crawl_id")
    reason = (
        F.when(F.col("page_no") > F.col("first_end"), F.lit("after end"))
        .when(~F.col("good"), F.lit("unreadable"))
        .otherwise(F.lit("empty"))
    )
    return joined.where(F.col("page_no") >= F.col("first_end")).select("crawl_id", "page_no", reason.alias("reason"))


def page_offsets(counting: DataFrame) -> DataFrame:
    """Counting pages with ``before``: posts on the crawl's earlier counting pages."""
    total = running_sum(counting, ["crawl_id"], [F.col("page_no").asc()], F.col("n_posts").cast("long"), "_upto")
    return total.withColumn("before", F.col("_upto") - F.col("n_posts")).drop("_upto")


def numbered_posts(items: DataFrame, offsets: DataFrame) -> DataFrame:
    """Items of counting pages with post_no, their 1-based place in the crawl."""
    o = offsets.select("crawl_id", "page_no", "before")
    return items.join(o, ["crawl_id", "page_no"]).withColumn(
        "post_no", (F.col("before") + F.col("item_no") + 1).cast("int")
    ).drop("before")


def apply_cap(posts: DataFrame, criteria: DataFrame) -> DataFrame:
    """Keep post_no <= max_posts when the crawl's max_posts is above zero."""
    caps = criteria.select("crawl_id", "max_posts")
    j = posts.join(caps, "crawl_id", "left")
    return j.where(
        F.col("max_posts").isNull() | (F.col("max_posts") <= 0) | (F.col("post_no") <= F.col("max_posts"))
    ).drop("max_posts")


def crawl_counts(offsets: DataFrame, criteria: DataFrame) -> DataFrame:
    """crawl_id, n_posts after the cap, for every criteria row."""
    totals = offsets.groupBy("crawl_id").agg(F.sum("n_posts").alias("total"))
    j = criteria.select("crawl_id", "max_posts").join(totals, "crawl_id", "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("long")
    capped = F.when(F.col("max_posts") > 0, F.least(total, F.col("max_posts").cast("long"))).otherwise(total)
    return j.select("crawl_id", capped.alias("n_posts"))


def cursor_chain(read: DataFrame) -> DataFrame:
    """Each crawl's page sequence following cursors from its first page.

    The successor of a good page is the crawl's smallest page whose
    request_cursor equals its min_position. Distances from the start page
    are found by pointer doubling: round k extends every reached page by
    2^k steps and squares the jump table, so a chain of length L takes about
    log2(L) rounds of joins, each checkpointed to cut lineage. Keeping the
    smallest distance per page stops the chain at the first revisit.
    """
    pages = read.select("crawl_id", "page_no", "request_cursor", "min_position")
    src = pages.where(F.col("min_position").isNotNull()).select(
        "crawl_id", F.col("page_no").alias("src"), F.col("min_position").alias("cursor")
    )
    dst = pages.where(F.col("request_cursor").isNotNull()).groupBy(
        "crawl_id", F.col("request_cursor").alias("cursor")
    ).agg(F.min("page_no").alias("dst"))
    jump = src.join(dst, ["crawl_id", "cursor"]).select("crawl_id", "src", "dst")
    starts = pages.where(F.col("request_cursor").isNull()).groupBy("crawl_id").agg(F.min("page_no").alias("node"))
    reached = checkpoint(starts.withColumn("d", F.lit(0).cast("long")))
    jump = checkpoint(jump)
    size = reached.count()
    step = 1
    while True:
        r, j = reached.alias("r"), jump.alias("j")
        moved = r.join(j, (F.col("r.crawl_id") == F.col("j.crawl_id")) & (F.col("r.node") == F.col("j.src"))).select(
            F.col("r.crawl_id").alias("crawl_id"), F.col("j.dst").alias("node"), (F.col("r.d") + F.lit(step)).alias("d")
        )
        reached = checkpoint(
            reached.unionByName(moved).groupBy("crawl_id", "node").agg(F.min("d").alias("d"))
        )
        new_size = reached.count()
        if new_size == size:
            break
        size = new_size
        a, b = jump.alias("a"), jump.alias("b")
        jump = checkpoint(
            a.join(b, (F.col("a.crawl_id") == F.col("b.crawl_id")) & (F.col("a.dst") == F.col("b.src"))).select(
                F.col("a.crawl_id").alias("crawl_id"), F.col("a.src").alias("src"), F.col("b.dst").alias("dst")
            )
        )
        step *= 2
    on_chain = reached.select("crawl_id", F.col("node").alias("page_no"), F.col("d").cast("int").alias("chain_no"))
    return (
        read.select("crawl_id", "page_no")
        .join(on_chain, ["crawl_id", "page_no"], "left")
        .select("crawl_id", "page_no", "chain_no", F.col("chain_no").isNotNull().alias("reached"))
    )


def until_empty_page(read: DataFrame, items: DataFrame) -> DataFrame:
    """Counting pages (with n_posts): each crawl ends at its first page
    without posts or with an unreadable body."""
    return counting_pages(page_post_counts(read, items))


def cap_posts(items: DataFrame, read: DataFrame, criteria: DataFrame) -> DataFrame:
    """Posts of counting pages numbered in page order, cut at each crawl's
    max_posts (zero or less, or no criteria row, means no cap)."""
    offsets = page_offsets(until_empty_page(read, items))
    return apply_cap(numbered_posts(items, offsets), criteria)
