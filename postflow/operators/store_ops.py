"""Keyed-store operators: cells from messages, newest cell versions, wide
rows, scan order and export documents.

Resolution is a ``groupBy`` with ``max_by`` over the version struct, which
combines partially before the shuffle, so a row key written many times (or
a hot key) never sorts all its versions in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.operators.ordering import number_rows

DATA_QUALIFIERS = ("id", "user", "waktu", "hastag", "text")


def _version() -> Column:
    return F.struct(
        F.col("version_timestamp").alias("timestamp"),
        F.col("version_partition").alias("partition"),
        F.col("version_offset").alias("offset"),
    )


def version_columns(records: DataFrame) -> DataFrame:
    """Topic records' (timestamp, partition, offset) as cell version columns."""
    return (
        records.withColumn("version_timestamp", F.col("timestamp"))
        .withColumn("version_partition", F.col("partition"))
        .withColumn("version_offset", F.col("offset"))
    )


def to_text_cells(messages: DataFrame) -> DataFrame:
    """Live messages (id, text, version) -> one idTweet:data cell per message."""
    return messages.select(
        F.col("id").alias("row_key"),
        F.lit("idTweet").alias("family"),
        F.lit("data").alias("qualifier"),
        F.col("text").alias("value"),
        "version_timestamp",
        "version_partition",
        "version_offset",
    )


def to_feed_cells(messages: DataFrame) -> DataFrame:
    """As ``to_text_cells``, for messages whose offset is the feed's arrival
    number: it alone orders the versions, since arrival times may go back."""
    return to_text_cells(messages.withColumn("version_timestamp", F.timestamp_seconds(F.lit(0))))


def to_post_cells(messages: DataFrame) -> DataFrame:
    """Archive messages -> data:* cells, one per field, under row key id.

    A missing field is stored as a null cell, so that an older post's value
    does not show through in a newer post without one.
    """
    cells = messages.select(
        F.col("id").alias("row_key"),
        "version_timestamp",
        "version_partition",
        "version_offset",
        *DATA_QUALIFIERS,
    ).unpivot(
        ["row_key", "version_timestamp", "version_partition", "version_offset"],
        list(DATA_QUALIFIERS),
        "qualifier",
        "value",
    )
    return cells.select(
        "row_key",
        F.lit("data").alias("family"),
        "qualifier",
        "value",
        "version_timestamp",
        "version_partition",
        "version_offset",
    )


def latest_cells(cells: DataFrame) -> DataFrame:
    """The newest version of every cell (per cell, not per row)."""
    g = cells.groupBy("row_key", "family", "qualifier").agg(
        F.max_by(F.struct(F.col("value"), _version().alias("v")), _version()).alias("r")
    )
    return g.select(
        "row_key",
        "family",
        "qualifier",
        F.col("r.value").alias("value"),
        F.col("r.v.timestamp").alias("timestamp"),
        F.col("r.v.partition").alias("partition"),
        F.col("r.v.offset").alias("offset"),
    )


def _newest(family: str, qualifier: str) -> Column:
    is_cell = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    return F.max_by(F.col("value"), F.when(is_cell, _version()))


def store_rows(cells: DataFrame) -> DataFrame:
    """One wide row per row key from the newest version of each cell.

    Each output column is a ``max_by`` restricted to its cell, so the
    resolution and the pivot are one aggregation with one shuffle. A missing
    cell is null; keys holding only other cells give a row of nulls.
    """
    aggs = [_newest("data", q).alias(q) for q in DATA_QUALIFIERS]
    aggs.append(_newest("idTweet", "data").alias("live_text"))
    return cells.groupBy("row_key").agg(*aggs)


def data_rows_with_version(cells: DataFrame) -> DataFrame:
    """Rows of data:* cells with the greatest version among them."""
    data = cells.where(F.col("family") == "data")
    aggs = [_newest("data", q).alias(q) for q in DATA_QUALIFIERS]
    aggs.append(F.max(_version()).alias("v"))
    g = data.groupBy("row_key").agg(*aggs)
    return g.select(
        "row_key",
        *DATA_QUALIFIERS,
        F.col("v.timestamp").alias("timestamp"),
        F.col("v.partition").alias("partition"),
        F.col("v.offset").alias("offset"),
    )


def order_by_key(rows: DataFrame) -> DataFrame:
    """Rows in the order a full scan returns them: unsigned byte order of the
    key (Spark compares strings by their UTF-8 bytes), so '10' precedes '9'."""
    return rows.orderBy("row_key")


def key_scan_order(cells: DataFrame) -> DataFrame:
    """row_key, scan_no: place of each distinct key in unsigned byte order."""
    keys = cells.select("row_key").distinct()
    return number_rows(keys, [], [F.col("row_key").asc()], "scan_no")


def to_documents(rows: DataFrame) -> DataFrame:
    """Exportable store rows as documents (_id, username, hastag, waktu, text).

    Rows without a non-empty data:id (written only by the live feed) are not
    exported; when rows share an id, the smallest row key wins.
    """
    exportable = rows.where(F.col("id").isNotNull() & (F.col("id") != ""))
    doc = F.struct(
        F.col("user").alias("username"), F.col("hastag"), F.col("waktu"), F.col("text")
    )
    g = exportable.groupBy(F.col("id").alias("_id")).agg(F.min_by(doc, F.col("row_key")).alias("d"))
    return g.select("_id", "d.username", "d.hastag", "d.waktu", "d.text")


def new_documents(docs: DataFrame, existing: DataFrame) -> DataFrame:
    """Documents whose _id is not in the collection yet."""
    return docs.join(existing.select("_id"), "_id", "left_anti")


def first_documents(cells: DataFrame, existing: DataFrame, after: dt.date | None = None) -> DataFrame:
    """Documents as an export at the end of every UTC day would have inserted them, with the day (``exported_on``).

    A document is exported on the first day at whose end a row has its id, with the row's values at that time;
    of several such rows, that with the smallest key counts. Ids in ``existing`` are left out.
    ``after`` is the last day exported there: an id can only be new in rows whose id was written later.

    Each cell is first reduced to its last value per day, so a cell that is written all the time stays small.
    """
    data = cells.where((F.col("family") == "data") & F.col("qualifier").isin(list(DATA_QUALIFIERS)))
    daily = data.groupBy("row_key", "qualifier", F.to_date("version_timestamp").alias("day")).agg(F.max_by("value", _version()).alias("value"))
    ids = daily.where((F.col("qualifier") == "id") & (F.col("value") != ""))
    if after is not None:
        ids = ids.where(F.col("day") > F.lit(after))
    first = ids.groupBy(F.col("value").alias("_id")).agg(F.min(F.struct("day", "row_key")).alias("f"))
    first = first.join(existing.select("_id"), "_id", "left_anti").select("_id", F.col("f.day").alias("exported_on"), "f.row_key")
    then = first.join(daily, "row_key").where(F.col("day") <= F.col("exported_on"))

    def value(qualifier: str) -> Column:
        return F.max_by("value", F.when(F.col("qualifier") == qualifier, F.col("day")))

    fields = {"username": "user", "hastag": "hastag", "waktu": "waktu", "text": "text"}
    return then.groupBy("_id", "exported_on").agg(*[value(q).alias(name) for name, q in fields.items()])


def export_drift(docs: DataFrame, exported: DataFrame) -> DataFrame:
    """_id, state, changed_fields: how each exported document compares with
    ``docs``, the documents that the store would give now.

    The state is 'missing', 'same' or 'changed'; values are compared exactly,
    and a null equals only a null.
    """
    fields = ["username", "hastag", "waktu", "text"]
    joined = exported.join(docs.select("_id", F.struct(*fields).alias("now")), "_id", "left")
    differs = [F.when(~F.col(f).eqNullSafe(F.col(f"now.{f}")), F.lit(f)) for f in fields]
    changed = F.when(F.col("now").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    state = F.when(F.col("now").isNull(), "missing").when(F.size("changed_fields") == 0, "same").otherwise("changed")
    return joined.withColumn("changed_fields", changed).select("_id", state.alias("state"), "changed_fields")


def rows_from_cells(cells: DataFrame, family: str, qualifiers: list[str]) -> DataFrame:
    """One row per row key with the newest value of each ``family:qualifier``
    cell as a column (null when absent); other cells are ignored."""
    aggs = [_newest(family, q).alias(q) for q in qualifiers]
    return cells.groupBy("row_key").agg(*aggs)


def cell_history(cells: DataFrame) -> DataFrame:
    """Every distinct version of every cell, numbered from 1 (oldest) in
    version order per cell, with ``newest`` marking the version a scan returns.

    Copies of a cell version count once. Versions are numbered with the
    bucketed helper, so a cell rewritten very often is not sorted in one task.
    """
    cell = ["row_key", "family", "qualifier"]
    version = ["version_timestamp", "version_partition", "version_offset"]
    distinct = cells.dropDuplicates(cell + version)
    numbered = number_rows(distinct, cell, [F.col(c).asc() for c in version], "version_no")
    last = numbered.groupBy(*cell).agg(F.max("version_no").alias("_last"))
    return numbered.join(last, cell).select(
        *cell,
        "value",
        F.col("version_timestamp").alias("timestamp"),
        F.col("version_partition").alias("partition"),
        F.col("version_offset").alias("offset"),
        "version_no",
        (F.col("version_no") == F.col("_last")).alias("newest"),
    )
