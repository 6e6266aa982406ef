"""Token counts against the tokenizers library."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postflow.llm import bpe, token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("at_a_time", [1 << 19, 3])
def test_counts_equal_the_library(spark, monkeypatch, at_a_time):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_counts, "WORDS_AT_A_TIME", at_a_time)
    # made up for the test: blanks, contractions, special tokens, other scripts, unknown and very long words
    texts = ["a  b", "x\n\n y \t z  ", "it's we'LL 'sabc", "a <|endoftext|>b  <|endoftext|>", "日本 🎉👩‍👧", "\x1c a\x00", "", None, " ", "qzxv" * 5000, "the " * 5000, "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"words": F.lit(1), "lists": F.lit("x")}).coalesce(2)
    found = docs.select("doc_id", token_counts.count_tokens(spark, "text", bpe.read_tokenizer(PATH)).alias("n")).collect()
    plain = Tokenizer.from_file(PATH)
    assert {r["doc_id"]: r["n"] for r in found} == {i: len(plain.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert docs.limit(0).select(token_counts.count_tokens(spark, "text", bpe.read_tokenizer(PATH))).count() == 0


def test_whole_tokens_are_single_tokens_only():
    whole = set(token_counts.whole_tokens(bpe.read_tokenizer(PATH)))
    assert {" the", "a", "\n", "<|endoftext|>"} <= whole and 40_000 < len(whole) <= 50_257
    assert not {"", "qzxv"} & whole


def test_small_batches_share_one_list_of_words():
    batches = [pa.RecordBatch.from_pydict({"id": [n, n + 1], "words": [["a", f" {n}"], ["a"]]}) for n in (0, 2, 4)]
    [(ids, lengths, words)] = bpe._blocks(iter(batches))
    assert ids.to_pylist() == [0, 1, 2, 3, 4, 5] and lengths.tolist() == [2, 1] * 3
    assert words.to_pylist() == ["a", " 0", "a", "a", " 2", "a", "a", " 4", "a"]
    assert words.dictionary.to_pylist() == ["a", " 0", " 2", " 4"]
