"""Streams equal their batch results, also after a restart from the checkpoint.

The landed statuses of the smallest scale are split here into several files
so that the streams run several micro-batches, and the last file lands only
after a first run has stopped.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postflow.operators import filters as fl
from postflow.operators.index import build_index, read_index
from postflow.operators import store_ops as so
from postflow.sources.store import read_cells
from postflow.sources.tables import posts, read_table, stream_table
from postflow.sources.topic import read_topic
from postflow.streaming import live as lv
from postflow.streaming.store_stream import stream_to_store
from tests.conftest import tables_dir

NOW = {"availableNow": True}
PARTS = 4


@pytest.fixture()
def landing(spark, tmp_path):
    src = tables_dir("sf0.001")
    dst = str(tmp_path / "tables")
    statuses = read_table(spark, src, "statuses")
    for k in range(PARTS - 1):
        statuses.where(F.col("seq") % PARTS == k).coalesce(1).write.mode("append").parquet(f"{dst}/statuses.parquet")
    records = read_table(spark, src, "topic_records")
    for k in range(PARTS - 1):
        records.where(F.col("offset") % PARTS == k).coalesce(1).write.mode("append").parquet(f"{dst}/topic_records.parquet")
    read_table(spark, src, "tracked_phrases").write.parquet(f"{dst}/tracked_phrases.parquet")

    def land_last():
        statuses.where(F.col("seq") % PARTS == PARTS - 1).coalesce(1).write.mode("append").parquet(f"{dst}/statuses.parquet")
        records.where(F.col("offset") % PARTS == PARTS - 1).coalesce(1).write.mode("append").parquet(
            f"{dst}/topic_records.parquet"
        )

    return src, dst, land_last


def run_twice(start, land_last):
    start().awaitTermination()
    land_last()
    start().awaitTermination()


def test_live_topic_stream_equals_batch(spark, landing, tmp_path):
    src, dst, land_last = landing
    phrases = read_table(spark, src, "tracked_phrases")
    out, cp = str(tmp_path / "topics"), str(tmp_path / "cp")

    def start():
        return lv.stream_to_topic(stream_table(spark, dst, "statuses", 1), phrases, cp, out, trigger=NOW)

    run_twice(start, land_last)
    got = read_topic(spark, lv.LIVE_TOPIC, out).select(F.col("offset").alias("seq")).collect()
    expected = fl.with_phrase_ids(posts(read_table(spark, src, "statuses")), phrases).select("seq").collect()
    assert sorted(r[0] for r in got) == sorted(r[0] for r in expected)


def test_phrase_counts_stream_equals_batch(spark, landing, tmp_path):
    src, dst, land_last = landing
    phrases = read_table(spark, src, "tracked_phrases")
    out, cp = str(tmp_path / "counts"), str(tmp_path / "cp")

    def start():
        qs = lv.stream_phrase_counts(stream_table(spark, dst, "statuses", 1), phrases, out, cp, NOW)
        for q in qs[:-1]:
            q.awaitTermination()
        return qs[-1]

    run_twice(start, land_last)
    got = sorted(tuple(r) for r in lv.read_phrase_counts(spark, out).collect())
    matched = fl.with_phrase_ids(posts(read_table(spark, src, "statuses")), phrases)
    exact = (
        matched.select(F.explode("phrase_ids").alias("phrase_id"), "id", "received_at")
        .groupBy("phrase_id")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("id").alias("n_ids"), F.max("received_at").alias("last"))
    )
    assert got == sorted(tuple(r) for r in exact.collect())


def test_index_stream_equals_batch(spark, landing, tmp_path):
    src, dst, land_last = landing
    phrases = read_table(spark, src, "tracked_phrases")
    path, cp = str(tmp_path / "index"), str(tmp_path / "cp")

    def start():
        return lv.stream_to_index(stream_table(spark, dst, "statuses", 1), phrases, path, cp, NOW)

    run_twice(start, land_last)
    got = read_index(spark, path).postings.select("term", "seq", "tf", "positions", "dl")
    kept = fl.with_phrase_ids(posts(read_table(spark, src, "statuses")), phrases)
    exp = build_index(kept.select("seq", "id", "text")).postings
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exp.collect()))


def test_store_stream_equals_batch(spark, landing, tmp_path):
    src, dst, land_last = landing
    run = str(tmp_path / "run")

    def start():
        recs = stream_table(spark, dst, "topic_records", 1).where(F.col("topic") == "archive_posts")
        return stream_to_store(recs, "archive", f"{run}/store", f"{run}/rejects", f"{run}/cp", trigger=NOW)

    run_twice(start, land_last)
    got = so.data_rows_with_version(read_cells(spark, f"{run}/store"))
    from postflow.functions.codec import ARCHIVE_FIELDS, decode_messages

    good = decode_messages(
        read_table(spark, src, "topic_records").where(F.col("topic") == "archive_posts"), ARCHIVE_FIELDS
    ).where("good")
    version = F.struct("timestamp", "partition", "offset")
    exp = good.groupBy(F.col("id").alias("row_key")).agg(
        F.max_by(F.struct("id", "user", "waktu", "hastag", "text", "timestamp", "partition", "offset"), version).alias("r")
    ).select("row_key", "r.*")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exp.collect()))
    rejected = spark.read.parquet(f"{run}/rejects").where(F.col("reason").isNull()).count()
    assert rejected == 0


def test_tail_delivers_only_new_messages(spark, landing, tmp_path):
    from postflow.sources.topic import end_offsets

    src, dst, land_last = landing
    phrases = read_table(spark, src, "tracked_phrases")
    out, cp = str(tmp_path / "topics"), str(tmp_path / "cp")

    def publish():
        lv.stream_to_topic(stream_table(spark, dst, "statuses", 1), phrases, cp, out, trigger=NOW).awaitTermination()

    publish()
    before = {r["offset"] for r in read_topic(spark, lv.LIVE_TOPIC, out).collect()}
    start = end_offsets(spark, lv.LIVE_TOPIC, out)
    land_last()
    publish()
    records = read_topic(spark, lv.LIVE_TOPIC, out, streaming=True)
    delivered = str(tmp_path / "delivered")
    lv.tail_values(records, delivered, str(tmp_path / "cp-tail"), start, NOW).awaitTermination()
    shown = {r["offset"] for r in spark.read.parquet(delivered).collect()}
    after = {r["offset"] for r in read_topic(spark, lv.LIVE_TOPIC, out).collect()}
    assert shown and shown == {o for o in after - before if o > max(start.values())}


def test_deleted_statuses_stay_out(spark, tmp_path):
    import datetime as dt

    from postflow.operators.index import compact_index
    from postflow.operators.search import search_terms
    from postflow.sources.store import compact_store
    from postflow.sources.tables import STATUSES

    # made-up feed: the notice for 1 lands before, for 2 between and for 3 after the deliveries; 4 and 5 stay
    feed = [
        [("delete", 1, None), ("status", 2, "ride two"), ("status", 4, "ride ride four"), ("scrub_geo", 4, None), ("delete", None, None)],
        [("status", 1, "ride one"), ("delete", 2, None), ("status", 3, "ride three"), ("delete", 99, None)],
        [("status", 2, "ride two"), ("status", 5, "a ride five"), ("status", 4, "ride four again"), ("status", 6, "walk")],
        [("delete", 3, None), ("delete", 1, None), ("status", 1, "ride one")],
    ]
    names = [f.name for f in STATUSES.fields]
    tables, seq, kept = str(tmp_path / "tables"), 0, []

    def land(rows):
        nonlocal seq
        out = []
        for kind, status, text in rows:
            seq += 1
            known = {"seq": seq, "kind": kind, "id": status, "text": text, "received_at": dt.datetime(2024, 3, 1, 0, seq)}
            out.append(tuple(known.get(n) for n in names))
            if status in (4, 5) and text:
                kept.append((seq, status, text))
        spark.createDataFrame(out, STATUSES).coalesce(1).write.mode("append").parquet(f"{tables}/statuses.parquet")

    phrases = spark.createDataFrame([(1, "Ride"), (2, "ride again")], "phrase_id int, phrase string")
    store, index = str(tmp_path / "store"), str(tmp_path / "index")

    def run():
        lv.stream_with_deletions(stream_table(spark, tables, "statuses", 1), phrases, store, index, str(tmp_path / "cp"), NOW).awaitTermination()

    def check():
        never = build_index(spark.createDataFrame(kept, "seq long, id long, text string"))
        found = read_index(spark, index)
        for table in ("docs", "postings"):
            assert sorted(map(str, getattr(found, table).collect())) == sorted(map(str, getattr(never, table).collect()))
        assert sorted(map(tuple, search_terms(found, "ride again").collect())) == sorted(map(tuple, search_terms(never, "ride again").collect()))
        assert {r["row_key"]: r["value"] for r in so.latest_cells(read_cells(spark, store)).collect()} == {"4": "ride four again", "5": "a ride five"}

    land(feed[0])
    land(feed[1])
    run()
    land(feed[2])
    land(feed[3])
    run()
    check()
    compact_index(spark, index)
    compact_store(spark, store)
    check()
    land([("status", 3, "ride three")])  # delivered again after its marks were applied to the files
    run()
    check()


def test_tokens_of_more_text_are_sorted_in_more_parts(spark, tmp_path, monkeypatch):
    from postflow.operators.index import append_index

    texts = spark.createDataFrame([(i, i, f"ride {'abcdefghij'[i % 10]}{i}") for i in range(200)] + [(200, 200, "")], "seq long, id long, text string")
    default = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert lv._term_ranges(texts) == lv._term_ranges(texts.where("seq < 0")) == default
    monkeypatch.setattr(lv, "TEXT_PER_TASK", 50)
    parts, index = lv._term_ranges(texts), str(tmp_path / "index")
    assert parts > 2 * default
    append_index(index, texts, 0, parts)
    found = read_index(spark, index).postings
    assert len(found.inputFiles()) > default
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, build_index(texts).postings.collect()))


def test_preview_shows_the_first_record_of_each_batch(spark, landing, tmp_path):
    _, dst, land_last = landing
    shown = str(tmp_path / "shown")

    def start():
        records = stream_table(spark, dst, "topic_records", 1).select("topic", "partition", "offset")
        return lv.preview_stream(records, 1, shown, str(tmp_path / "cp"), NOW)

    run_twice(start, land_last)
    found = {r["batch_id"]: r["offset"] % PARTS for r in spark.read.parquet(shown).collect()}
    assert sorted(found) == list(range(PARTS)) and sorted(found.values()) == list(range(PARTS))
