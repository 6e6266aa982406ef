"""Scalar text functions on small rows built here (including odd ones)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postflow.functions import text as tx
from postflow.operators.index import analyze
from postflow.operators.search import quantized_length


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,stripped,mentions,hashtags",
    [
        ("go 😀 now ☺", "go  now ☺", "", ""),
        ("#a #B #a", "#a #B #a", "", "#a #B #a"),
        ("# and @", "# and @", "@", "#"),
        ("x@y.com", "x@y.com", "@y", ""),
        ("#café", "#café", "", "#caf"),
        ("###", "###", "", "# # #"),
        ("#ab😀cd", "#abcd", "", "#ab"),
    ],
)
def test_strip_mentions_hashtags(spark, text, stripped, mentions, hashtags):
    assert one(spark, tx.strip_supplementary, text) == stripped
    assert one(spark, tx.mentions, text) == mentions
    assert one(spark, tx.hashtags, text) == hashtags


def test_hashtags_after_strip(spark):
    assert one(spark, lambda c: tx.hashtags(tx.strip_supplementary(c)), "#ab😀cd") == "#abcd"


@pytest.mark.parametrize("raw,expected", [("1,234", 1234), ("", None), ("1.2K", None), ("3,000,000,000", None), (None, None)])
def test_parse_count(spark, raw, expected):
    assert one(spark, tx.parse_count, raw) == expected


def test_time_of_day(spark):
    assert one(spark, tx.time_of_day, 1514827805000, "bigint") == "17:30:05"
    assert one(spark, lambda c: tx.time_of_day(c, "Asia/Jakarta"), 1514827805000, "bigint") == "00:30:05"


@pytest.mark.parametrize(
    "text,tokens",
    [
        ("The #Ride by @Bob_1", ["the", "ride", "by", "bob_1"]),
        ("don't pay 1,000.50", ["don't", "pay", "1,000.50"]),
        ("x@y.com e-mail", ["x", "y.com", "e", "mail"]),
        ("a1.b ___", ["a1", "b"]),
        ("İSTANBUL ΣΟΦΙΑΣ", ["istanbul", "σοφιασ"]),
    ],
)
def test_tokens(spark, text, tokens):
    assert one(spark, tx.tokens, text) == tokens


def test_analyze_positions_keep_gaps(spark):
    df = spark.createDataFrame([(1, "The #Ride"), (2, None), (3, "___ the a")], "seq long, text string")
    rows = sorted(tuple(r) for r in analyze(df).collect())
    assert rows == [(1, 1, "ride")]


def test_words_keep_stop_words_and_split_dots(spark):
    assert one(spark, tx.words, "The y.com #RIDE!") == ["the", "y", "com", "ride"]


def test_quantized_length(spark):
    df = spark.createDataFrame([(d,) for d in (39, 40, 41, 100, 1000)], "dl int")
    got = [r[0] for r in df.select(quantized_length(F.col("dl"))).collect()]
    assert got == [39.0, 40.0, 40.0, 96.0, 984.0]


def test_times_no_timestamp_can_hold_are_null(spark):
    times = spark.createDataFrame([(0,), (9223372036854775000,), (-9223372036854775808,), (None,), (86_399_999,)], "ms long")
    for zone, first, last in [("UTC", "00:00:00", "23:59:59"), ("Asia/Jakarta", "07:00:00", "06:59:59")]:
        assert [r[0] for r in times.select(tx.time_of_day("ms", zone)).collect()] == [first, None, None, None, last]


def test_trim_all_kinds_of_blanks(spark):
    row = spark.createDataFrame([("\u00a0\u2003 ann b\u3000\n",)], "t string").select(tx.trim_all("t")).first()
    assert row[0] == "ann b"
