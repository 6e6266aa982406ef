"""Jobs over topic records and the keyed store: decoding, streaming ingest,
cell resolution, scans and the insert-only document export.

Streaming jobs run over the landed ``topic_records`` with an available-now
trigger (every landed file, then stop) into fresh folders below the shared
checkpoint folder, and return what they wrote, read back.
"""

from __future__ import annotations

import uuid

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.codec import ARCHIVE_FIELDS, decode_messages, decode_topic, parse_json_value
from postflow.operators import store_ops as so
from postflow.plans.common import prepare
from postflow.session import new_run_folder
from postflow.sources.batches import live_batches, read_batches, write_batches
from postflow.sources.store import compact_store, insert_documents, read_cells, read_collection, upsert_cells
from postflow.sources.tables import read_table, stream_table
from postflow.streaming.store_stream import stream_to_store

AVAILABLE_NOW = {"availableNow": True}


def distinct_records(records: DataFrame) -> DataFrame:
    """Records repeated with equal (topic, partition, offset) count once."""
    return records.dropDuplicates(["topic", "partition", "offset"])


def decode_topic_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return decode_topic(distinct_records(read_table(spark, tables_dir, "topic_records")))


def topic_partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: distinct offsets, rows, range, gaps and bad values."""
    prepare(spark)
    records = read_table(spark, tables_dir, "topic_records")
    v = parse_json_value(F.col("value").cast("string"))
    bad = F.col("value").isNull() | v.isNull() | ~F.schema_of_variant(v).startswith("OBJECT")
    g = records.groupBy("topic", "partition").agg(
        F.count_distinct("offset").alias("n_records"),
        F.count("*").alias("n_rows"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_distinct(F.when(bad, F.col("offset"))).alias("bad_values"),
    )
    return g.select(
        "topic",
        "partition",
        "n_records",
        "n_rows",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records")).alias("n_missing"),
        "bad_values",
    )


def archive_id_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How archive posts were re-sent: good messages, distinct texts, first
    and last time, and the text of the newest version, per id."""
    prepare(spark)
    records = distinct_records(read_table(spark, tables_dir, "topic_records").where(F.col("topic") == "archive_posts"))
    good = decode_messages(records, ARCHIVE_FIELDS).where("good")
    version = F.struct("timestamp", "partition", "offset")
    return good.groupBy("id").agg(
        F.count("*").alias("n_messages"),
        F.count_distinct("text").alias("n_texts"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.max_by("text", version).alias("last_text"),
    )


def run_topic_to_store(
    spark: SparkSession, tables_dir: str, layouts: tuple[str, ...], run: str | None = None
) -> str:
    """Stream the landed topic records of each layout into one new store.

    Each layout is its own stream with its own checkpoint and writer name;
    returns the run folder (``store``, ``rejects``, ``checkpoints``).
    """
    run = run or new_run_folder(spark, "topic-to-store")
    topic_of = {"live": "live_statuses", "archive": "archive_posts"}
    for layout in layouts:
        records = stream_table(spark, tables_dir, "topic_records").where(F.col("topic") == topic_of[layout])
        q = stream_to_store(
            records, layout, f"{run}/store", f"{run}/rejects", f"{run}/checkpoints/{layout}", trigger=AVAILABLE_NOW
        )
        q.awaitTermination()
    return run


REJECT_SCHEMA = (
    "topic string, partition int, offset long, timestamp timestamp, value string, reason string, "
    "writer string, batch_id string, attempt string"
)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Quarantined records, one attempt per (writer, batch): a replayed batch
    writes a second, equal attempt."""
    rejects = spark.read.schema(REJECT_SCHEMA).option("basePath", path).parquet(
        f"{path}/writer=*/batch_id=*/attempt=*"
    )
    first = rejects.groupBy("writer", "batch_id").agg(F.min("attempt").alias("attempt"))
    return rejects.join(first, ["writer", "batch_id", "attempt"], "left_semi")


def topic_rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined records of both topic streams into the store: per topic and
    reason, the distinct records and the rows set aside."""
    prepare(spark)
    run = run_topic_to_store(spark, tables_dir, ("live", "archive"))
    rejects = read_rejects(spark, f"{run}/rejects")
    return rejects.groupBy("topic", "reason").agg(
        F.count_distinct("partition", "offset").alias("n_records"), F.count("*").alias("n_rows")
    )


def live_topic_to_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    run = run_topic_to_store(spark, tables_dir, ("live",))
    cells = so.latest_cells(read_cells(spark, f"{run}/store"))
    return cells.where((F.col("family") == "idTweet") & (F.col("qualifier") == "data")).select(
        "row_key", F.col("value").alias("text"), "timestamp", "partition", "offset"
    )


def archive_topic_to_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    run = run_topic_to_store(spark, tables_dir, ("archive",))
    return so.data_rows_with_version(read_cells(spark, f"{run}/store"))


def topic_records_to_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    run = run_topic_to_store(spark, tables_dir, ("live", "archive"))
    return so.store_rows(read_cells(spark, f"{run}/store"))


def store_compaction(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Fill a store day by day, then merge its batches into one; every cell version that it holds."""
    prepare(spark)
    store = store or new_run_folder(spark, "store-compaction")
    cells = read_table(spark, tables_dir, "store_cells")
    days = [r["day"] for r in cells.select(F.to_date("version_timestamp").alias("day")).distinct().orderBy("day").collect()]
    for day in days:
        start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        written = (F.col("version_timestamp") >= F.lit(start)) & (F.col("version_timestamp") < F.lit(start + dt.timedelta(days=1)))
        upsert_cells(cells.where(written), store, "daily", day.isoformat())
    compact_store(spark, store)
    return read_cells(spark, store).select(
        *["row_key", "family", "qualifier", "value"],
        *[F.col(f"version_{c}").alias(c) for c in ("timestamp", "partition", "offset")],
    )


def latest_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return so.latest_cells(read_table(spark, tables_dir, "store_cells"))


def store_row_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every stored cell in version order, to audit overwrites."""
    prepare(spark)
    return so.cell_history(read_table(spark, tables_dir, "store_cells"))


def store_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return so.store_rows(read_table(spark, tables_dir, "store_cells"))


def store_rows_key_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return so.key_scan_order(read_table(spark, tables_dir, "store_cells"))


def export_new_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    docs = so.to_documents(so.store_rows(read_table(spark, tables_dir, "store_cells")))
    return so.new_documents(docs, read_table(spark, tables_dir, "exported_docs"))


def export_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported documents that no longer agree with the store, which later edits reach but exports don't."""
    prepare(spark)
    docs = so.to_documents(so.store_rows(read_table(spark, tables_dir, "store_cells")))
    return so.export_drift(docs, read_table(spark, tables_dir, "exported_docs"))


def export_store(spark: SparkSession, cells: DataFrame, collection: str) -> DataFrame:
    """Scan the store, insert its new archive documents into the collection,
    and return the inserted documents."""
    docs = so.to_documents(so.store_rows(cells))
    return insert_documents(docs, collection, f"r-{uuid.uuid4().hex[:12]}")


def archive_store_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collection after exporting the store into it, with ``inserted``
    marking the documents this run added."""
    prepare(spark)
    collection = f"{new_run_folder(spark, 'collection')}"
    read_table(spark, tables_dir, "exported_docs").write.parquet(f"{collection}/run=initial")
    export_store(spark, read_table(spark, tables_dir, "store_cells"), collection)
    all_docs = read_collection(spark, collection)
    return all_docs.select(
        "_id", "username", "hastag", "waktu", "text", (F.col("run") != "initial").alias("inserted")
    )


EXPORTS = "_id string, exported_on date, username string, hastag string, waktu string, text string"


def read_exports(spark: SparkSession, collection: str) -> DataFrame:
    """All documents of a collection that ``export_days`` fills, with the day whose export inserted each."""
    return read_batches(spark, collection, "documents", live_batches(spark, collection, new=True), EXPORTS)


def export_days(spark: SparkSession, cells: DataFrame, collection: str, last: dt.date) -> None:
    """Append the exports of all UTC days up to ``last`` that the collection doesn't have yet, each as a batch.

    Run nightly, this exports one day; after an outage or for a replay it catches up on any number of days in
    one pass, with the same result. Running a day again changes nothing, nor does a run that breaks off.
    """
    done = live_batches(spark, collection, new=True)
    after = dt.date.fromisoformat(max(done)) if done else None
    if after is not None and last <= after:
        return
    end = dt.datetime(last.year, last.month, last.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    existing = read_batches(spark, collection, "documents", done, EXPORTS)
    new = so.first_documents(cells.where(F.col("version_timestamp") < F.lit(end)), existing, after)
    write_batches(collection, "documents", new, F.col("exported_on").cast("string"))


def daily_export_runs(spark: SparkSession, tables_dir: str, collection: str | None = None) -> DataFrame:
    """Export the store as it was at the end of each day: documents keep what they held when they were first exported."""
    prepare(spark)
    collection = collection or new_run_folder(spark, "daily-exports")
    cells = read_table(spark, tables_dir, "store_cells")
    last = cells.agg(F.max(F.to_date("version_timestamp")).alias("day")).first()["day"]
    if last is not None:
        export_days(spark, cells, collection, last)
    return read_exports(spark, collection)


# ---- reference SQL (DuckDB, tables registered as views by name) ------------

_LATEST_CELLS_SQL = (
    "latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier "
    "ORDER BY version_timestamp DESC, version_partition DESC, version_offset DESC) AS rn FROM store_cells) "
    "WHERE rn = 1)"
)

LATEST_CELLS_SQL = (
    f"WITH {_LATEST_CELLS_SQL} SELECT row_key, family, qualifier, value, version_timestamp AS timestamp, "
    "version_partition AS partition, version_offset AS offset FROM latest"
)

_ROWS_SQL = (
    "rows AS (SELECT row_key, "
    "max(value) FILTER (WHERE family = 'data' AND qualifier = 'id') AS id, "
    "max(value) FILTER (WHERE family = 'data' AND qualifier = 'user') AS user, "
    "max(value) FILTER (WHERE family = 'data' AND qualifier = 'waktu') AS waktu, "
    "max(value) FILTER (WHERE family = 'data' AND qualifier = 'hastag') AS hastag, "
    "max(value) FILTER (WHERE family = 'data' AND qualifier = 'text') AS text, "
    "max(value) FILTER (WHERE family = 'idTweet' AND qualifier = 'data') AS live_text "
    "FROM latest GROUP BY row_key)"
)

STORE_ROWS_SQL = f"WITH {_LATEST_CELLS_SQL}, {_ROWS_SQL} SELECT * FROM rows"

STORE_ROWS_KEY_ORDER_SQL = (
    "SELECT row_key, row_number() OVER (ORDER BY CAST(row_key AS BLOB)) AS scan_no "
    "FROM (SELECT DISTINCT row_key FROM store_cells)"
)

EXPORT_NEW_DOCUMENTS_SQL = (
    f"WITH {_LATEST_CELLS_SQL}, {_ROWS_SQL}, "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY CAST(row_key AS BLOB)) AS rn FROM rows "
    "WHERE id IS NOT NULL AND id <> '') "
    "SELECT id AS _id, user AS username, hastag, waktu, text FROM ranked "
    "WHERE rn = 1 AND id NOT IN (SELECT _id FROM exported_docs)"
)

EXPORT_DRIFT_SQL = (
    f"WITH {_LATEST_CELLS_SQL}, {_ROWS_SQL}, "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY CAST(row_key AS BLOB)) AS rn FROM rows "
    "WHERE id IS NOT NULL AND id <> ''), "
    "c AS (SELECT e._id, d.id IS NULL AS missing, list_filter(["
    "CASE WHEN e.username IS DISTINCT FROM d.user THEN 'username' END, "
    "CASE WHEN e.hastag IS DISTINCT FROM d.hastag THEN 'hastag' END, "
    "CASE WHEN e.waktu IS DISTINCT FROM d.waktu THEN 'waktu' END, "
    "CASE WHEN e.text IS DISTINCT FROM d.text THEN 'text' END], lambda x: x IS NOT NULL) AS f "
    "FROM exported_docs e LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) d ON d.id = e._id) "
    "SELECT _id, CASE WHEN missing THEN 'missing' WHEN len(f) = 0 THEN 'same' ELSE 'changed' END AS state, "
    "CASE WHEN missing THEN [] ELSE f END AS changed_fields FROM c"
)

TOPIC_PARTITION_OFFSETS_SQL = (
    "WITH r AS (SELECT *, CASE WHEN value IS NULL THEN true WHEN NOT json_valid(decode(value)) THEN true "
    "ELSE json_type(decode(value)) <> 'OBJECT' END AS bad FROM topic_records) "
    'SELECT topic, "partition", count(DISTINCT "offset") AS n_records, count(*) AS n_rows, '
    'min("offset") AS min_offset, max("offset") AS max_offset, '
    'max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS n_missing, '
    'count(DISTINCT "offset") FILTER (WHERE bad) AS bad_values FROM r GROUP BY topic, "partition"'
)

STORE_ROW_HISTORY_SQL = (
    "WITH d AS (SELECT DISTINCT row_key, family, qualifier, value, version_timestamp, version_partition, "
    "version_offset FROM store_cells), n AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier "
    "ORDER BY version_timestamp, version_partition, version_offset) AS version_no, count(*) OVER "
    "(PARTITION BY row_key, family, qualifier) AS total FROM d) "
    "SELECT row_key, family, qualifier, value, version_timestamp AS timestamp, version_partition AS partition, "
    "version_offset AS offset, version_no, version_no = total AS newest FROM n"
)

STORE_COMPACTION_SQL = (
    "SELECT DISTINCT row_key, family, qualifier, value, version_timestamp AS timestamp, version_partition AS partition, "
    "version_offset AS offset FROM store_cells"
)

DAILY_EXPORT_RUNS_SQL = (
    "WITH d AS (SELECT * FROM (SELECT *, CAST(version_timestamp AS DATE) AS day, row_number() OVER (PARTITION BY row_key, qualifier, "
    "CAST(version_timestamp AS DATE) ORDER BY version_timestamp DESC, version_partition DESC, version_offset DESC) AS rn "
    "FROM store_cells WHERE family = 'data') WHERE rn = 1), "
    "ids AS (SELECT *, row_number() OVER (PARTITION BY value ORDER BY day, CAST(row_key AS BLOB)) AS n FROM d "
    "WHERE qualifier = 'id' AND value <> ''), "
    "v AS (SELECT i.value AS _id, i.day, d.qualifier, d.value, row_number() OVER (PARTITION BY i.value, d.qualifier ORDER BY d.day DESC) AS n "
    "FROM ids i JOIN d ON d.row_key = i.row_key AND d.day <= i.day WHERE i.n = 1) "
    "SELECT _id, day AS exported_on, max(value) FILTER (WHERE qualifier = 'user') AS username, "
    "max(value) FILTER (WHERE qualifier = 'hastag') AS hastag, max(value) FILTER (WHERE qualifier = 'waktu') AS waktu, "
    "max(value) FILTER (WHERE qualifier = 'text') AS text FROM v WHERE n = 1 GROUP BY _id, day"
)
