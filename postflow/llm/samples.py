"""Labelled samples that classifiers are fitted on, and the folds that keep rows out of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 64


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def bounded_sample(labels: DataFrame, class_col: str, id_col: str, size: int) -> DataFrame:
    """``class_col`` and ``id_col`` of at most ``size`` ids of every class, chosen by a hash of the id: the same in every run.

    Every class is cut in ``BUCKETS`` parts first, so no task sorts a whole class.
    """
    ids = labels.select(class_col, id_col, F.xxhash64(id_col).alias("_hash")).distinct()
    for part in ([F.pmod("_hash", F.lit(BUCKETS))], []):
        order = Window.partitionBy(class_col, *part).orderBy("_hash", id_col)
        ids = ids.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= size).drop("_place")
    return ids.drop("_hash")


def sampled_texts(texts: DataFrame, sample: DataFrame, class_col: str, id_col: str, text_col: str) -> DataFrame:
    """``class_col`` and ``text_col`` for each sampled id: one text, the smallest, where rows repeat an id."""
    keys = [c for c in (id_col, class_col) if c in texts.columns]
    found = texts.select(*keys, text_col).join(F.broadcast(sample), keys)
    return found.groupBy(id_col, class_col).agg(F.min(text_col).alias(text_col)).select(class_col, text_col)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
