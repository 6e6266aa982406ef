"""Tables that grow batch by batch and are never rewritten in place.

A batch is written to new folders ``<path>/<table>/batch=<b>/attempt=<a>``, then
made visible by one record in ``<path>/commits``. Readers use one committed
attempt of each batch, so a replayed batch changes nothing and nobody sees
half a batch. A merged batch's record names the batches it replaces: readers go
from the old ones to the merged one in a single step, and a replay of a replaced
batch stays hidden. Old files are left in place for readers that still use them.

Keys can be marked as deleted. Markers aren't part of a batch: they hold for
batches from before and after them alike, in whatever order both arrive.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "batch string, attempt string, committed_at timestamp, replaces array<string>"


def write_batch(path: str, tables: dict[str, DataFrame], batch: str, replaces: list[str] | None = None) -> None:
    """Write a batch's ``tables`` into new folders, then make them visible with one commit record."""
    attempt = f"a{uuid.uuid4().hex}"
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}/batch={batch}/attempt={attempt}")
    spark = next(iter(tables.values())).sparkSession
    record = spark.range(1).select(
        F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("committed_at"),
        (F.array(*map(F.lit, replaces)) if replaces else F.lit(None)).cast("array<string>").alias("replaces"),
    )
    record.coalesce(1).write.mode("append").parquet(f"{path}/commits")


def write_batches(path: str, table: str, df: DataFrame, batch: Column) -> None:
    """Write the rows of each value of ``batch`` as a batch of its own, all in one pass and visible at once."""
    spark = df.sparkSession
    attempt = f"a{uuid.uuid4().hex}"
    named = df.withColumns({"batch": batch, "attempt": F.lit(attempt)}).hint("rebalance", "batch")
    named.write.mode("append").partitionBy("batch", "attempt").parquet(f"{path}/{table}")
    try:
        written = spark.read.schema("batch string, attempt string").option("basePath", f"{path}/{table}").parquet(f"{path}/{table}/batch=*/attempt={attempt}")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return  # no rows, no batches
        raise
    record = written.distinct().withColumns({"committed_at": F.current_timestamp(), "replaces": F.lit(None).cast("array<string>")})
    record.coalesce(1).write.mode("append").parquet(f"{path}/commits")


def live_batches(spark: SparkSession, path: str, new: bool = False) -> dict[str, str]:
    """The newest committed attempt of every batch that no merged one replaces.

    With ``new``, a path where nothing was written yet has no batches; otherwise it is an error.
    """
    try:
        commits = spark.read.schema(COMMITS).parquet(f"{path}/commits")
    except AnalysisException as e:
        if new and e.getCondition() == "PATH_NOT_FOUND":
            return {}
        raise
    newest = commits.groupBy("batch").agg(F.max_by("attempt", "committed_at").alias("attempt"))
    kept = newest.join(commits.select(F.explode("replaces").alias("batch")), "batch", "left_anti")
    return {r["batch"]: r["attempt"] for r in kept.collect()}


def read_batches(spark: SparkSession, path: str, table: str, batches: dict[str, str], schema: str) -> DataFrame:
    """One table of these batches; only their folders are listed."""
    folders = [f"{path}/{table}/batch={b}/attempt={a}" for b, a in batches.items()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def mark_deleted(keys: DataFrame, path: str) -> None:
    """Hide the rows with these keys (one string column) from readers, for good. Repeats change nothing."""
    keys.toDF("key").where("key is not null").distinct().write.mode("append").parquet(f"{path}/deleted")


def deleted_keys(spark: SparkSession, path: str) -> DataFrame | None:
    """The marked keys (``key``), or None where nothing was ever marked."""
    try:
        return spark.read.schema("key string").parquet(f"{path}/deleted").distinct()
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
