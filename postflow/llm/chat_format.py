"""Chat transcripts for training, from logs that hold cumulative snapshots.

A service that logs the whole conversation after every turn leaves many
conversations that are beginnings of longer ones. Each turn gets a hash of all
turns up to it: the sum of the turns' own hashes, which contain their numbers. A
conversation whose whole hash is that of a beginning of another is dropped by
an anti-join; of equal conversations the one with the smallest id stays.

What remains is rendered with a marker for every role. Very long
conversations are rendered in parts of ``PART_TURNS`` turns, so no task ever
holds more than a part.

Turns are ordered by number, those without one last, then by role and text.
Equal rows of a conversation count once. A null role is rendered as
``unknown``, a null text as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.operators.ordering import number_rows, running_sum
from postflow.session import stored

PART_TURNS = 1000


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text) of conversations that begin no longer one."""
    turns = turns.select("conv_id", "turn", "role", "text").distinct()
    own = F.xxhash64(F.coalesce("turn", F.lit(-1)), F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0")))
    hashed = stored(turns.select("conv_id", "turn", F.xxhash64("role", "text").alias("tie"), own.cast("decimal(20,0)").alias("own")), "turn-hashes")
    whole = hashed.groupBy("conv_id").agg(F.sum("own").alias("whole"))
    so_far = running_sum(hashed, ["conv_id"], [F.col("turn").asc_nulls_last(), F.col("tie")], F.col("own"), "so_far")
    beginnings = so_far.join(whole.withColumnRenamed("conv_id", "c"), F.col("conv_id").eqNullSafe(F.col("c"))).where("so_far != whole")
    beginnings = beginnings.select(F.col("so_far").cast("decimal(38,0)").alias("whole")).distinct()
    kept = whole.withColumn("whole", F.col("whole").cast("decimal(38,0)")).join(beginnings, "whole", "left_anti")
    kept = kept.groupBy("whole").agg(F.min(F.struct("conv_id")).alias("k")).select(F.col("k.conv_id").alias("kept_id"))
    return turns.join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")), "left_semi")


def render(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """``conv_id``, ``part``, ``n_turns`` and ``text`` with a marker before and after each turn."""
    order = [F.col("turn").asc_nulls_last(), F.xxhash64("role", "text")]
    numbered = number_rows(turns, ["conv_id"], order, "place")
    piece = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("\n<|end|>\n"))
    part = F.floor((F.col("place") - 1) / part_turns).alias("part")
    pieces = F.array_sort(F.collect_list(F.struct("place", piece.alias("piece"))))
    joined = numbered.groupBy("conv_id", part).agg(F.count(F.lit(1)).alias("n_turns"), pieces.alias("pieces"))
    return joined.select("conv_id", "part", "n_turns", F.array_join("pieces.piece", "").alias("text"))
