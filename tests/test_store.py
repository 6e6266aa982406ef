"""Keyed store, message decoding and the insert-only export on small made-up
messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postflow.functions.codec import ARCHIVE_FIELDS, LIVE_FIELDS, decode_messages
from postflow.operators import store_ops as so
from postflow.plans.store_jobs import export_days, export_store, read_exports
from postflow.sources.store import read_cells, read_collection
from postflow.sources.tables import STORE_CELLS
from postflow.streaming.store_stream import upsert_batch

REC = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestamp_type int"


def records(spark, topic, values, start=0):
    t0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [
        (None, None if v is None else v.encode(), topic, 0, start + i, t0 + dt.timedelta(seconds=start + i), 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, REC)


def test_decode_live(spark):
    values = [
        '{"id":950000000000000001,"text":"a","user":{"name":"x"}}',
        '{"id":"2"}',
        '{"id":"3","text":null}',
        '{"id":"","text":"a"}',
        "{oops",
        None,
    ]
    got = decode_messages(records(spark, "live_statuses", values), LIVE_FIELDS, ("text",)).orderBy("offset").collect()
    assert [r["good"] for r in got] == [True, False, False, False, False, False]
    assert got[0]["id"] == "950000000000000001"
    assert all(r["reason"] for r in got[1:])


def arch(i, t):
    return f'{{"id":"{i}","user":"u{i}","waktu":"01:02:03","hastag":"","text":"{t}"}}'


def test_write_order_and_export(spark, tmp_path):
    store = str(tmp_path / "store")
    rejects = str(tmp_path / "rejects")
    upsert_batch(records(spark, "archive_posts", [arch(9, "old"), arch(9, "new"), arch(10, "x")]), "archive", store, rejects, "archive", 0)
    upsert_batch(records(spark, "live_statuses", ['{"id":9,"text":"live"}', '{"id":"11","text":"l11"}'], 10), "live", store, rejects, "live", 0)
    # replaying a batch changes nothing
    upsert_batch(records(spark, "live_statuses", ['{"id":9,"text":"live"}', '{"id":"11","text":"l11"}'], 10), "live", store, rejects, "live", 0)
    cells = read_cells(spark, store)
    rows = {r["row_key"]: r for r in so.store_rows(cells).collect()}
    assert rows["9"]["text"] == "new" and rows["9"]["live_text"] == "live"
    assert rows["11"]["id"] is None and rows["11"]["live_text"] == "l11"
    order = [r["row_key"] for r in so.key_scan_order(cells).orderBy("scan_no").collect()]
    assert order == ["10", "11", "9"]
    assert [r["row_key"] for r in so.order_by_key(so.store_rows(cells)).collect()] == ["10", "11", "9"]
    collection = str(tmp_path / "docs")
    first = {r["_id"] for r in export_store(spark, cells, collection).collect()}
    assert first == {"9", "10"}
    again = export_store(spark, cells, collection).collect()
    assert again == []
    assert read_collection(spark, collection).count() == 2


def test_a_newer_post_without_time_hides_the_older_time(spark, tmp_path):
    store, rejects = str(tmp_path / "store"), str(tmp_path / "rejects")
    newer = '{"id":"9","user":"v","hastag":"","text":"new"}'
    upsert_batch(records(spark, "archive_posts", [arch(9, "old"), newer]), "crawled", store, rejects, "crawled", 0)
    [row] = so.store_rows(read_cells(spark, store)).collect()
    assert (row["user"], row["waktu"], row["text"]) == ("v", None, "new")


def test_the_feed_keeps_the_text_that_arrived_last_by_number(spark, tmp_path):
    store, rejects = str(tmp_path / "store"), str(tmp_path / "rejects")
    late = dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)
    first = records(spark, "live_statuses", ['{"id":9,"text":"first"}'], 0).withColumn("timestamp", F.lit(late))
    both = first.unionByName(records(spark, "live_statuses", ['{"id":9,"text":"second"}'], 1))
    upsert_batch(both, "feed", store, rejects, "feed", 0)
    assert so.latest_cells(read_cells(spark, store)).first()["value"] == "second"


def test_latest_cell_per_cell_not_per_row(spark):
    t = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [
        ("k", "data", "text", "a", t, 0, 1),
        ("k", "data", "user", "u1", t, 0, 1),
        ("k", "data", "text", "b", t, 0, 2),
        ("k", "data", "text", "b", t, 0, 2),  # a repeated cell
        ("k", "data", "text", "c", t, 1, 0),  # a higher partition wins at equal time
    ]
    cells = spark.createDataFrame(
        rows,
        "row_key string, family string, qualifier string, value string, version_timestamp timestamp, "
        "version_partition int, version_offset long",
    )
    latest = {r["qualifier"]: r["value"] for r in so.latest_cells(cells).collect()}
    assert latest == {"text": "c", "user": "u1"}


def test_archive_decode_requires_all_fields(spark):
    values = ['{"id":"1","user":"u","waktu":"w","hastag":"","text":"t"}', '{"id":"1","user":"u","waktu":"w","text":"t"}']
    got = decode_messages(records(spark, "archive_posts", values), ARCHIVE_FIELDS).orderBy("offset")
    assert [r["good"] for r in got.select("good").collect()] == [True, False]
    assert got.where(F.col("good")).first()["hastag"] == ""


def test_compaction_keeps_history_and_later_writes(spark, tmp_path):
    from postflow.sources.batches import live_batches
    from postflow.sources.store import compact_store, upsert_cells

    # made-up cells: a copy, an older version that is written last, keys that differ in case and white space
    def cells(*rows):
        made = [(k, "data", "text", v, dt.datetime(2024, 1, day), 0, n) for k, v, day, n in rows]
        return spark.createDataFrame(made, STORE_CELLS)

    store = str(tmp_path / "store")
    upsert_cells(cells(("a", "one", 1, 1), ("A", "other", 1, 1)), store, "w", 0)
    upsert_cells(cells(("a", "two", 2, 1), ("a", "one", 1, 1), ("a ", "", 1, 1)), store, "w", 1)
    upsert_cells(cells(("a", "two", 2, 1), ("a", "one", 1, 1), ("a ", "", 1, 1)), store, "w", 1)  # a replay
    before = sorted(map(str, so.store_rows(read_cells(spark, store)).collect()))
    compact_store(spark, store)
    assert len(live_batches(spark, store)) == 1 and read_cells(spark, store).count() == 4
    compact_store(spark, store)
    upsert_cells(cells(("a", "late", 1, 2)), store, "w", 2)
    assert sorted(map(str, so.store_rows(read_cells(spark, store)).collect())) == before
    upsert_cells(cells(("a", "three", 3, 1)), store, "w", 3)
    compact_store(spark, store)
    assert read_cells(spark, store).count() == 6
    assert {r["row_key"]: r["text"] for r in so.store_rows(read_cells(spark, store)).collect()} == {"a": "three", "A": "other", "a ": ""}


def test_daily_exports_keep_what_the_day_held(spark, tmp_path):
    # made-up cells: a later edit, a cell that comes late, an id that comes late, an id taken back, two rows with one id
    rows = [("1", "id", "1", 1), ("1", "text", "first", 1), ("1", "text", "edited", 2), ("1", "user", "late", 2)]
    rows += [("2", "text", "waits", 1), ("2", "id", "2", 3), ("2", "text", "grown", 3), ("5", "id", "x", 1), ("5", "id", "5", 3)]
    rows += [("8", "id", "same", 2), ("8", "text", "eight", 2), ("70", "id", "same", 2), ("70", "text", "seventy", 2), ("6", "id", "same", 5), ("9", "id", "", 2)]
    made = [(key, "data", q, v, dt.datetime(2024, 1, day, 12, n % 60), 0, n) for n, (key, q, v, day) in enumerate(rows)]
    made += [("5", "data", "id", "gone by night", dt.datetime(2024, 1, 1, 3), 0, 99), ("3", "idTweet", "data", "live", dt.datetime(2024, 1, 1), 0, 0)]
    cells = spark.createDataFrame(made * 2, STORE_CELLS)
    expected = {("1", 1, None, "first"), ("2", 3, None, "grown"), ("x", 1, None, None), ("5", 3, None, None), ("same", 2, None, "seventy")}

    def exported(path):
        return sorted((r["_id"], r["exported_on"].day, r["username"], r["text"]) for r in read_exports(spark, path).collect())

    nightly, replay = str(tmp_path / "nightly"), str(tmp_path / "replay")
    assert exported(nightly) == []
    for day in (1, 2, 2, 3, 1, 4, 5, 5):  # some days are run again
        export_days(spark, cells, nightly, dt.date(2024, 1, day))
    export_days(spark, cells, replay, dt.date(2024, 1, 5))
    assert exported(nightly) == exported(replay) == sorted(expected, key=lambda r: r[:2])
