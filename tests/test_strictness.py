"""Strict JSON values, exact ids and long phrase lists."""

from __future__ import annotations

from pyspark.sql import functions as F

from postflow.functions.codec import decode_messages
from postflow.operators.crawl import read_pages
from postflow.operators.filters import with_phrase_ids


def test_messages_are_one_object_with_exact_ids(spark):
    # made up for the test: trailing text, two values, a very long id
    values = ['{"id":1,"text":"a"}', '{"id":1,"text":"a"} junk', '{"id":1,"text":"a"}{"id":2,"text":"b"}', '{"id":1,"text":"a"},{"id":2}', '{"id":%s,"text":"a"}' % ("1234567" * 6), ""]
    records = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "n int, value string")
    found = {r["n"]: r["id"] for r in decode_messages(records, ("id", "text")).collect()}
    assert found == {0: "1", 1: None, 2: None, 3: None, 4: "1234567" * 6, 5: None}


def test_pages_with_trailing_text_are_unreadable(spark):
    body = '{"min_position": "x", "items_html": "<p>"}'
    pages = spark.createDataFrame([("c", 0, None, body), ("c", 1, "x", body + " more")], "crawl_id string, page_no int, request_cursor string, body string")
    assert {r["page_no"]: r["good"] for r in read_pages(pages).collect()} == {0: True, 1: False}


def test_a_thousand_phrases(spark):
    phrases = spark.createDataFrame([(i, f"Word{i} tail") for i in range(1000)], "phrase_id int, phrase string")
    posts = spark.createDataFrame([(1, "tail word7 WORD999"), (2, "word7"), (3, None)], "seq long, text string")
    found = with_phrase_ids(posts, phrases).select("seq", F.col("phrase_ids")).collect()
    assert [(r["seq"], r["phrase_ids"]) for r in found] == [(1, [7, 999])]


def test_numeric_ids_are_decimal_text(spark):
    # made up for the test: an exponent, a fraction, a long number and a value that tries to pass for two
    values = {'{"id":1e3,"text":"a"}': "1000", '{"id":12.5,"text":"a"}': "12.5", '{"id":12345678901234567890123,"text":"a"}': "12345678901234567890123", '{"id":1,"text":"a"}],[2': None}
    records = spark.createDataFrame([(v,) for v in values], "value string")
    assert {r["value"]: r["id"] for r in decode_messages(records, ("id", "text")).collect()} == values
