"""Numbering rows and running totals in order, without gathering a group
into one task.

``row_number()`` over ``Window.partitionBy(g)`` sorts each whole group in
one task, which fails when one group holds a large share of the data (one
crawl, one author, or the whole table when there is no group). Here the rows
are range-partitioned on (group, order) into buckets of bounded size; each
bucket computes its running total locally, and a small table of bucket
totals gives each bucket its offset within the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.session import checkpoint


def running_sum(
    df: DataFrame,
    partition_cols: list[str],
    order: list[Column],
    value: Column,
    name: str,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows up to and including
    this one, in ``order`` within its group.

    ``order`` should be total (end with a unique column) for a stable result.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = [F.col(c) for c in partition_cols]
    # An explicit bucket count keeps the range exchange out of partition
    # coalescing. The bucketed rows are checkpointed once: both branches below
    # must see the same bucket of every row, whatever the optimizer pushes
    # into each of them.
    ranged = checkpoint(
        df.withColumn("_value", value)
        .repartitionByRange(n, *part, *order)
        .withColumn("_bucket", F.spark_partition_id())
    )
    upto = Window.partitionBy(*part, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum("_value").over(upto))
    totals = ranged.groupBy(*part, "_bucket").agg(F.sum("_value").alias("_total"))
    before = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(c).alias(f"_o_{c}") for c in partition_cols],
        F.col("_bucket").alias("_o_bucket"),
        F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_off"),
    )
    cond = [F.col("_bucket") == F.col("_o_bucket")] + [
        F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in partition_cols
    ]
    joined = local.join(offsets, cond)
    return joined.withColumn(name, F.col("_off") + F.col("_local")).drop(
        "_value", "_bucket", "_local", "_off", "_o_bucket", *[f"_o_{c}" for c in partition_cols]
    )


def number_rows(
    df: DataFrame,
    partition_cols: list[str],
    order: list[Column],
    name: str = "row_no",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based place of each row in ``order`` within its group."""
    out = running_sum(df, partition_cols, order, F.lit(1).cast("long"), name, buckets)
    return out.withColumn(name, F.col(name).cast("long"))
