"""Stages of a corpus pipeline: ``(spark, docs, tables_dir)`` to the documents that stay.

All but the last pass on all columns of ``docs``. Rows are told apart by a number of their
own, so rows without an id, or with the same one, are judged one by one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import bpe, decontaminate, exact_dedup, near_duplicates, quality
from postflow.llm.samples import free_name
from postflow.session import stored
from postflow.sources.tables import table_path


def _numbered(docs: DataFrame, name: str) -> tuple[DataFrame, str]:
    """A copy of the documents with a number for each row, and that column's name."""
    row = free_name(docs, "_row_number")
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), name), row


def _without(docs: DataFrame, row: str, judged: DataFrame, dropped: Column, name: str) -> DataFrame:
    """The rows that aren't dropped. The few that are make the smaller table, which is the one to move."""
    gone = stored(judged.where(dropped).select(row), name)
    return docs.join(gone, row, "left_anti").drop(row)


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier, fitted on their labels, takes for good text."""
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "quality")
    labelled = quality.with_statistics(docs.select("doc_id", "text")).select("doc_id", "statistics")
    model = quality.train(labelled.join(labels, "doc_id"))
    return docs.where(quality.quality(model, quality.text_statistics("text")) >= quality.GOOD)


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text; the one with the largest id stays."""
    docs, row = _numbered(docs, "numbered-documents")
    judged = exact_dedup.exact_duplicates(docs, keep=(row,))
    return _without(docs, row, judged, ~F.col("kept"), "exact-copies")


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies; the first row stays."""
    docs, row = _numbered(docs, "numbered-documents")
    judged = near_duplicates.near_duplicates(docs, id_col=row)
    return _without(docs, row, judged, F.col("component_id") != F.col(row), "near-copies")


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    docs, row = _numbered(docs, "numbered-documents")
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    judged = decontaminate.contamination(docs, benchmark, id_col=row)
    return _without(docs, row, judged, F.col("contaminated"), "contaminated-documents")


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id`` and ``ids``: the documents as tokens of ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
    return bpe.encode(docs, bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
