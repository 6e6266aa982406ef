"""Live-feed streams: tracked statuses to the live topic, to the search
index, running per-phrase counts, and a store and index without deleted
statuses; plus a console preview and a tail.

Posts meet the tracked phrases in a join, so the list can be of any length.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.functions.codec import live_message
from postflow.operators.filters import phrase_matches, with_phrase_ids
from postflow.operators.index import append_index, delete_documents
from postflow.operators.store_ops import to_feed_cells, version_columns
from postflow.sources.store import delete_rows, upsert_cells
from postflow.sources.tables import posts
from postflow.sources.topic import stream_writer

LIVE_TOPIC = "live_statuses"
#: Characters of text whose tokens one task sorts for the index; in memory these take about ten times as many bytes.
TEXT_PER_TASK = 8_000_000


def tracked(statuses: DataFrame, phrases: DataFrame) -> DataFrame:
    """A stream of the statuses proper that match a tracked phrase, each row once.

    A status comes out of the join once for each phrase it matches, always in one
    micro-batch. Copies are dropped by arrival number within a short span of
    processing time, so the state stays small and no late row is lost.
    """
    matches = phrase_matches(posts(statuses), phrases).drop("phrase_id", "post_words")
    timed = matches.withColumn("_processed_at", F.current_timestamp()).withWatermark("_processed_at", "1 minute")
    return timed.dropDuplicatesWithinWatermark(["seq"]).drop("_processed_at")


def live_records(kept: DataFrame) -> DataFrame:
    """Kept statuses as live-topic records: key = id text, value = JSON,
    offset = seq (arrival number), timestamp = arrival time."""
    return kept.select(
        F.col("id").cast("string").alias("key"),
        live_message().alias("value"),
        F.lit(0).alias("partition"),
        F.col("seq").alias("offset"),
        F.col("received_at").alias("timestamp"),
    )


def stream_to_topic(
    statuses: DataFrame,
    phrases: DataFrame,
    checkpoint: str,
    topic_path: str | None = None,
    kafka_servers: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Continuously filter, encode and publish tracked statuses."""
    kept = tracked(statuses, phrases)
    writer = stream_writer(live_records(kept), LIVE_TOPIC, checkpoint, topic_path, kafka_servers)
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).queryName("live-to-topic").start()


def stream_to_index(
    statuses: DataFrame, phrases: DataFrame, index_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Make each tracked status searchable as it arrives.

    Every micro-batch is appended to the index as batch ``<batch_id>``
    (postings, then docs, then the commit record); a replayed batch adds a
    new attempt of which readers use one, and the checkpoint resumes after
    the last committed batch.
    """


    def run(batch: DataFrame, batch_id: int) -> None:
        append_index(index_path, with_phrase_ids(batch, phrases), batch_id)

    return (
        posts(statuses).select("seq", "id", "text").writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .queryName("live-to-index")
        .start()
    )


def _term_ranges(stored: DataFrame) -> int:
    """In how many parts to sort the tokens of these posts: more for more text, so that each part fits in memory."""
    characters = stored.agg(F.sum(F.length("text"))).first()[0] or 0
    return max(int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(characters / TEXT_PER_TASK))


def stream_with_deletions(
    statuses: DataFrame, phrases: DataFrame, store: str, index_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep a store and a search index of the tracked statuses that no delete notice names.

    A notice marks its status id as deleted in both places, for good. Readers apply the
    marks to everything written before and after, so the order in which notices and
    deliveries land doesn't matter, and neither does a micro-batch that is replayed. Marks are
    written first: no reader sees a status whose notice came in the same batch.
    Compaction drops what the marks hide from the files.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        deleted = batch.where("kind = 'delete' and id is not null").select(F.col("id").cast("string"))
        delete_rows(deleted, store)
        delete_documents(index_path, deleted)
        # matching holds and shuffles whole posts, so it gets only the columns that are stored
        kept = with_phrase_ids(posts(batch).select("seq", "id", "text", "received_at"), phrases, ids=False).select(
            "seq", "id", "text", F.col("received_at").alias("timestamp"), F.lit(0).alias("partition"), F.col("seq").alias("offset")
        ).persist()
        try:
            upsert_cells(to_feed_cells(version_columns(kept.withColumn("id", F.col("id").cast("string")))), store, "feed", batch_id)
            append_index(index_path, kept, batch_id, _term_ranges(kept))
        finally:
            kept.unpersist()

    return (
        statuses.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .queryName("live-with-deletions")
        .start()
    )


def _upsert_updates(out: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        # append: a replayed batch writes the same updated counts again
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{out}/batch_id={batch_id}")

    return run


def stream_phrase_counts(
    statuses: DataFrame, phrases: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Running per-phrase counts, kept in Spark's checkpointed state store.

    Two stateful queries: rows and last arrival per phrase, and distinct ids
    per phrase (streaming deduplication of (phrase, id), then a count). Each
    micro-batch writes the updated phrases to its own folder; the newest
    update of a phrase is its current count.
    """
    kept = phrase_matches(posts(statuses).select("id", "text", "received_at"), phrases).select("phrase_id", "id", "received_at")
    trigger = trigger or {"processingTime": "1 second"}
    rows = (
        kept.groupBy("phrase_id")
        .agg(F.count("*").alias("n_rows"), F.max("received_at").alias("last_received_at"))
        .writeStream.outputMode("update")
        .foreachBatch(_upsert_updates(f"{out}/rows"))
        .option("checkpointLocation", f"{checkpoint}/rows")
        .trigger(**trigger)
        .queryName("phrase-rows")
        .start()
    )
    ids = (
        kept.dropDuplicates(["phrase_id", "id"])
        .groupBy("phrase_id")
        .agg(F.count("*").alias("n_ids"))
        .writeStream.outputMode("update")
        .foreachBatch(_upsert_updates(f"{out}/ids"))
        .option("checkpointLocation", f"{checkpoint}/ids")
        .trigger(**trigger)
        .queryName("phrase-ids")
        .start()
    )
    return [rows, ids]


def read_phrase_counts(spark, out: str) -> DataFrame:
    """Current counts: the newest update of each phrase from both queries."""
    def newest(path: str, cols: list[str]) -> DataFrame:
        df = spark.read.parquet(path)
        g = df.groupBy("phrase_id").agg(F.max_by(F.struct(*cols), "batch_id").alias("r"))
        return g.select("phrase_id", "r.*")

    rows = newest(f"{out}/rows", ["n_rows", "last_received_at"])
    ids = newest(f"{out}/ids", ["n_ids"])
    return rows.join(ids, "phrase_id").select(
        F.col("phrase_id").cast("int"), "n_rows", "n_ids", "last_received_at"
    )


def preview_stream(records: DataFrame, n: int = 1, out: str | None = None, checkpoint: str | None = None,
                   trigger: dict | None = None) -> StreamingQuery:
    """Show the first ``n`` records of each micro-batch on the console.

    With ``out``, the shown records are also kept, one folder per batch.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        first = batch.limit(n)
        first.show(n, truncate=False)
        if out:
            first.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(
                f"{out}/batch_id={batch_id}"
            )

    w = records.writeStream.foreachBatch(run).trigger(**(trigger or {"processingTime": "1 second"}))
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return w.queryName("preview").start()


def tail_values(
    records: DataFrame, out: str, checkpoint: str, after: dict[int, int] | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Deliver each new message value to the folder ``out`` as it arrives.

    ``after`` maps partition -> last offset already in the topic when the
    tail started (the file transport's "latest" position); Kafka readers use
    ``startingOffsets=latest`` instead and pass nothing. Tasks write the values
    themselves, so a busy topic never passes through the driver.
    """
    new = records
    if after:
        cond = F.lit(False)
        for partition, offset in after.items():
            cond = cond | ((F.col("partition") == partition) & (F.col("offset") > offset))
        new = records.where(cond | ~F.col("partition").isin(list(after)))
    values = new.select("partition", "offset", F.col("value").cast("string").alias("value"))
    return (
        values.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "100 milliseconds"}))
        .queryName("tail")
        .start()
    )
