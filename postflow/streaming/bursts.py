"""Bursts of tracked phrases: hours in which a phrase is used far more than in the day before.

Hours are counted in event time. The watermark is the latest arrival among all rows of
the feed, notices included. A post counts in the hour it was written in if it arrived
before the hour's end plus a grace period, and the hour closes, and is reported, once the
watermark reaches that time. A post that lands in a later micro-batch than the one that
closed its hour counts nowhere; with a feed that lands in order of arrival there is none.

Each micro-batch writes what the next one needs: the posts of hours still open and
the counts of the last day. Everything older is left behind with the watermark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.operators.filters import phrase_matches
from postflow.sources.batches import live_batches, read_batches, write_batch
from postflow.sources.tables import posts

OPEN = "phrase_id int, hour_start timestamp, id long"
COUNTS = "phrase_id int, hour_start timestamp, n_statuses long"
REPORTS = f"{COUNTS}, n_before long, burst boolean"
WATERMARK = "watermark timestamp"

HOUR = dt.timedelta(hours=1)
GRACE = HOUR
DAY_HOURS = 24
LEAST = 5  # statuses in an hour that can be a burst
TIMES = 3  # and how many times the day's average they have to be


def _with_before(closed: DataFrame, recent: DataFrame) -> DataFrame:
    """Counts of closed hours with the sum over the day before; each count is handed on to the next 24 hours."""
    later = F.explode(F.sequence(F.col("hour_start") + F.lit(HOUR), F.col("hour_start") + F.lit(DAY_HOURS * HOUR), F.lit(HOUR)))
    before = recent.union(closed).select("phrase_id", later.alias("hour_start"), F.col("n_statuses").alias("n"))
    before = before.groupBy("phrase_id", "hour_start").agg(F.sum("n").alias("n_before"))
    found = closed.join(before, ["phrase_id", "hour_start"], "left").withColumn("n_before", F.coalesce("n_before", F.lit(0)).cast("long"))
    burst = (F.col("n_statuses") >= LEAST) & (F.col("n_statuses") * DAY_HOURS >= TIMES * F.col("n_before"))
    return found.select("phrase_id", "hour_start", "n_statuses", "n_before", burst.alias("burst"))


def stream_phrase_bursts(statuses: DataFrame, phrases: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Report each phrase's closed hours to ``out``, once; a replayed micro-batch starts from the same state."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = {b: a for b, a in live_batches(spark, out).items() if int(b) < batch_id} if batch_id else {}
        last = {b: earlier[b] for b in [max(earlier, key=int)]} if earlier else {}

        def state(table: str, schema: str) -> DataFrame:
            return read_batches(spark, out, table, last, schema)

        def ends(by: F.Column) -> F.Column:
            return F.col("hour_start") + F.lit(HOUR + GRACE) <= by

        seen = state("watermark", WATERMARK).agg(F.max("watermark")).first()[0]
        arrived = batch.agg(F.max("received_at")).first()[0]
        now = max((t for t in (seen, arrived) if t is not None), default=None)
        until, was = F.lit(now).cast("timestamp"), F.lit(seen).cast("timestamp")

        hour = F.date_trunc("hour", "created_at").alias("hour_start")
        counted = phrase_matches(posts(batch), phrases).where("created_at is not null").select("phrase_id", hour, "id", "received_at")
        counted = counted.where(~ends(F.col("received_at")) & ~F.coalesce(ends(was), F.lit(False))).drop("received_at")
        waiting = state("open", OPEN).union(counted).distinct().persist()
        try:
            closed = waiting.where(ends(until)).groupBy("phrase_id", "hour_start").agg(F.count(F.lit(1)).alias("n_statuses")).persist()
            recent = state("recent", COUNTS)
            needed = F.col("hour_start") + F.lit((DAY_HOURS + 1) * HOUR + GRACE) > until
            tables = {
                "reports": _with_before(closed, recent),
                "open": waiting.where(~F.coalesce(ends(until), F.lit(False))),
                "recent": recent.union(closed).where(needed),
                "watermark": spark.range(1).select(until.alias("watermark")),
            }
            write_batch(out, tables, str(batch_id))
            closed.unpersist()
        finally:
            waiting.unpersist()

    return (
        statuses.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
        .queryName("phrase-bursts")
        .start()
    )


def read_reports(spark: SparkSession, out: str) -> DataFrame:
    """Every closed hour in which a phrase was used, with the day before and whether it is a burst."""
    return read_batches(spark, out, "reports", live_batches(spark, out), REPORTS)
