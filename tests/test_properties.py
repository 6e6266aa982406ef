"""Properties: partitioning never changes a result, decoding inverts
encoding, and the text functions agree with a plain Python version.

Inputs are generated (made up for the tests), including emoji, quotes,
backslashes and line breaks.
"""

from __future__ import annotations

import json
import re
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postflow.functions import text as tx
from postflow.functions.codec import ARCHIVE_FIELDS, decode_messages, encode_post
from postflow.operators.ordering import number_rows, running_sum

SETTINGS = settings(max_examples=12, deadline=None)

rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(-50, 50), st.integers(0, 9)),
    min_size=0,
    max_size=60,
)


@SETTINGS
@given(rows, st.integers(1, 7))
def test_numbering_ignores_bucketing(spark, data, buckets):
    indexed = [(g, k, v, i) for i, (g, k, v) in enumerate(data)]
    df = spark.createDataFrame(indexed, "g string, k int, v int, i int")
    order = [F.col("k").asc(), F.col("i").asc()]
    got = {r["i"]: (r["n"], r["s"]) for r in running_sum(
        number_rows(df, ["g"], order, "n", buckets), ["g"], order, F.col("v").cast("long"), "s", buckets
    ).collect()}
    expected = {}
    for g in {r[0] for r in indexed}:
        members = sorted((r for r in indexed if r[0] == g), key=lambda r: (r[1], r[3]))
        sums = list(accumulate(r[2] for r in members))
        for n, (r, s) in enumerate(zip(members, sums), start=1):
            expected[r[3]] = (n, s)
    assert got == expected


texts = st.text(
    alphabet=st.one_of(
        st.characters(codec="utf-8", exclude_categories=("Cs",)),
        st.sampled_from(list("#@_ \t\n\"\\'😀🇮🇩é")),
    ),
    max_size=40,
)


@SETTINGS
@given(st.lists(st.tuples(texts, texts, st.one_of(st.none(), texts)), min_size=1, max_size=8))
def test_post_messages_round_trip(spark, posts):
    data = [(f"id{i}", u, w, "#t", t) for i, (u, t, w) in enumerate(posts)]
    df = spark.createDataFrame(data, "id string, username string, time_of_day string, hashtags string, text string")
    values = df.select(encode_post().alias("value")).withColumn("value", F.col("value").cast("binary"))
    decoded = decode_messages(values, ARCHIVE_FIELDS, (), ("waktu",)).collect()
    assert [(r["id"], r["user"], r["waktu"], r["hastag"], r["text"]) for r in decoded] == data
    for r in values.collect():
        parsed = json.loads(bytes(r["value"]).decode("utf-8"))
        assert set(parsed) <= {"id", "user", "waktu", "hastag", "text"}


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=10))
def test_text_functions_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = df.select(
        "i",
        tx.strip_supplementary("v").alias("s"),
        tx.mentions("v").alias("m"),
        tx.hashtags("v").alias("h"),
    ).orderBy("i").collect()
    for r, v in zip(got, values):
        assert r["s"] == "".join(c for c in v if ord(c) <= 0xFFFF)
        assert r["m"] == " ".join(re.findall(r"@[A-Za-z0-9_]*", v))
        assert r["h"] == " ".join(re.findall(r"#[A-Za-z0-9_]*", v))
