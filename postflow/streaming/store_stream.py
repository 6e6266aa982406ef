"""Topic streams into the keyed store.

Each micro-batch is decoded once (persisted, since it feeds two outputs),
good messages become cells appended under the batch's folder, and bad ones
go to a reject table with a reason, one folder per attempt. Nothing is
rewritten: a batch replayed after a failure appends cells equal to those
already there (which resolve to the same values), readers of rejects keep
one attempt per batch, and the checkpoint resumes the source where the last
committed batch ended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.functions.codec import ARCHIVE_FIELDS, LIVE_FIELDS, decode_messages
from postflow.operators.store_ops import to_feed_cells, to_post_cells, to_text_cells, version_columns
from postflow.sources.store import upsert_cells

LAYOUTS = {
    # live statuses: id and a string text -> idTweet:data
    "live": (LIVE_FIELDS, ("text",), (), to_text_cells),
    # the same from this package's own feed topic, whose offsets are arrival numbers
    "feed": (LIVE_FIELDS, ("text",), (), to_feed_cells),
    # archive posts: five fields -> data:id, data:user, data:waktu, data:hastag, data:text
    "archive": (ARCHIVE_FIELDS, (), (), to_post_cells),
    # archive posts from this package's own crawl, whose time of day is left
    # out when the page had no readable time: data:waktu is then a null cell
    "crawled": (ARCHIVE_FIELDS, (), ("waktu",), to_post_cells),
}

LIVE_TRIGGER = "1 second"
ARCHIVE_TRIGGER = "10 seconds"


def upsert_batch(records: DataFrame, layout: str, store: str, rejects: str, writer: str, batch_id: int) -> None:
    """Decode one batch of topic records and write its cells and rejects."""
    fields, string_fields, optional, to_cells = LAYOUTS[layout]
    decoded = decode_messages(records, fields, string_fields, optional).persist()
    try:
        good = version_columns(decoded.where("good"))
        upsert_cells(to_cells(good), store, writer, batch_id)
        (
            decoded.where(~F.col("good"))
            .select("topic", "partition", "offset", "timestamp", F.col("value").cast("string").alias("value"), "reason")
            .write.parquet(f"{rejects.rstrip('/')}/writer={writer}/batch_id={batch_id}/attempt=a{uuid.uuid4().hex}")
        )
    finally:
        decoded.unpersist()


def stream_to_store(
    records: DataFrame,
    layout: str,
    store: str,
    rejects: str,
    checkpoint: str,
    writer: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the stream; ``trigger`` defaults to the layout's batch interval.

    A new checkpoint restarts batch numbers, so it needs a new writer name.
    """
    writer = writer or layout
    if trigger is None:
        trigger = {"processingTime": LIVE_TRIGGER if layout in ("live", "feed") else ARCHIVE_TRIGGER}

    def run(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, layout, store, rejects, writer, batch_id)

    return (
        records.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .queryName(f"{writer}-to-store")
        .start()
    )
