"""The keyed wide store as a cell table, and the document collection.

A store is a cell table with the columns row_key, family, qualifier, value,
version_timestamp, version_partition, version_offset, written in batches (see
``postflow.sources.batches``). Reads resolve every cell to its greatest version
(timestamp, then partition, then offset), so a later write supersedes a cell and
leaves the row's other cells alone, and a replayed batch changes nothing.
``compact_store`` merges the batches of a busy stream; ``delete_rows`` hides rows
for good, whenever their cells arrive.

A collection is a folder of document files ``run=<id>``; inserting skips
documents whose ``_id`` is already there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.sources.batches import deleted_keys, live_batches, mark_deleted, read_batches, write_batch
from postflow.sources.tables import STORE_CELLS

CELL_COLUMNS = [f.name for f in STORE_CELLS.fields]
_CELLS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STORE_CELLS.fields)
DOC_COLUMNS = ["_id", "username", "hastag", "waktu", "text"]


def upsert_cells(cells: DataFrame, path: str, writer: str, batch_id: int | str) -> None:
    """Append one batch of cells. Nothing is rewritten, and a replayed batch counts once."""
    write_batch(path.rstrip("/"), {"cells": cells.select(*CELL_COLUMNS)}, f"{writer}-{batch_id}")


def delete_rows(keys: DataFrame, path: str) -> None:
    """Take the rows with these keys (one string column) out of the store, also if they are written later."""
    mark_deleted(keys, path.rstrip("/"))


def _read(spark: SparkSession, path: str, batches: dict[str, str]) -> DataFrame:
    cells = read_batches(spark, path, "cells", batches, _CELLS)
    deleted = deleted_keys(spark, path)
    return cells if deleted is None else cells.join(deleted, F.col("row_key") == F.col("key"), "left_anti")


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """Every cell version written to the store (all writers and batches), without deleted rows."""
    return _read(spark, path.rstrip("/"), live_batches(spark, path.rstrip("/")))


def compact_store(spark: SparkSession, path: str) -> None:
    """Merge all batches into one, ordered by row key, so that a scan opens few files and skips most of them.

    Every distinct cell version is kept; copies become one. A store of one batch is left
    as it is. Writes may go on meanwhile; run one compaction at a time.
    """
    path = path.rstrip("/")
    batches = live_batches(spark, path)
    if len(batches) < 2:
        return
    version = [c for c in CELL_COLUMNS if c != "value"]
    cells = _read(spark, path, batches).dropDuplicates(version).repartitionByRange("row_key", "version_timestamp").sortWithinPartitions(*version)
    write_batch(path, {"cells": cells}, f"merged-{uuid.uuid4().hex}", list(batches))


def insert_documents(docs: DataFrame, path: str, run_id: str, existing: DataFrame | None = None) -> DataFrame:
    """Insert-only export: append the documents whose ``_id`` is new.

    Returns the inserted documents (read back). One writer at a time.
    """
    spark = docs.sparkSession
    if existing is None:
        existing = read_collection(spark, path)
    new = docs.select(*DOC_COLUMNS).join(existing.select("_id"), "_id", "left_anti")
    target = f"{path.rstrip('/')}/run={run_id}"
    new.write.parquet(target)
    return spark.read.parquet(target)


def read_collection(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a collection, with the run that inserted each."""
    try:
        return spark.read.parquet(path).select(*DOC_COLUMNS, F.col("run").cast("string").alias("run"))
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            schema = "_id string, username string, hastag string, waktu string, text string, run string"
            return spark.createDataFrame([], schema)
        raise


def scan_rows(spark: SparkSession, path: str, family: str, qualifiers: list[str]) -> DataFrame:
    """Full scan of a store: one row per key from the newest version of each
    cell of ``family``, in byte order of the key."""
    from postflow.operators.store_ops import rows_from_cells

    return rows_from_cells(read_cells(spark, path), family, qualifiers).orderBy("row_key")
