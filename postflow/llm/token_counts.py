"""Token counts of texts under a byte-level BPE, without encoding most words.

Most words of a text are tokens as they stand. Which vocabulary strings those
are is settled once, before any text is read: each string is encoded on its own,
and the ones that come out as a single token are the table that every task
gets. Words found in the table count as one; only the others are merged, and a
task remembers up to ``KNOWN_WORDS`` of them.

A null text counts as empty and has no tokens. Special tokens written out in a
text count as one each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from postflow.llm.bpe import load_tokenizer, pieces, words
from postflow.session import ship_package

WORDS_AT_A_TIME = 1 << 19  # bounds a task's memory, however long a text is
KNOWN_WORDS = 1 << 20


def whole_tokens(tokenizer: str) -> list[str]:
    """Vocabulary strings that are one token when they stand alone; never more than the vocabulary has."""
    strings = []
    for piece in pieces(tokenizer):
        try:
            strings.append(piece.decode())
        except UnicodeDecodeError:
            continue  # a part of a character is no word
    encoded = load_tokenizer(tokenizer).encode_batch(strings, add_special_tokens=False)
    return [s for s, e in zip(strings, encoded) if len(e.ids) == 1]


class WordCounts:
    """The number of tokens of words, by a table that starts with the whole tokens and learns merged words."""

    def __init__(self, tokenizer: str, whole: pa.Array):
        self.tokenizer, self.whole = load_tokenizer(tokenizer), whole
        self.known, self.sizes = whole, np.ones(len(whole), np.int64)

    def __call__(self, found: pa.Array) -> np.ndarray:
        at = pc.index_in(found, value_set=self.known).fill_null(-1).to_numpy()
        counts, rest = self.sizes[at], np.flatnonzero(at < 0)
        if len(rest):
            merged = found.take(pa.array(rest)).dictionary_encode()
            encoded = self.tokenizer.encode_batch(merged.dictionary.to_pylist(), add_special_tokens=False)
            sizes = np.fromiter((len(e.ids) for e in encoded), np.int64, len(encoded))
            counts[rest] = sizes[merged.indices.to_numpy()]
            if len(self.known) > KNOWN_WORDS:  # forgotten words are merged again when they come back
                self.known, self.sizes = self.whole, self.sizes[: len(self.whole)]
            self.known, self.sizes = pa.concat_arrays([self.known, merged.dictionary]), np.r_[self.sizes, sizes]
        return counts


def count_tokens(spark: SparkSession, text: Column | str, tokenizer: str) -> Column:
    """The number of tokens of a text column; ``tokenizer`` is a tokenizer file's text."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast((tokenizer, pa.array(whole_tokens(tokenizer), pa.string())))
    counters: list[WordCounts] = []  # one in each task

    def count(lists: pa.Array) -> pa.Array:
        counter = counters[0] if counters else WordCounts(*shared.value)
        counters[:] = [counter]
        ends = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
        flat, total = lists.flatten(), np.zeros(len(lists), np.int64)
        for lo in range(0, len(flat), WORDS_AT_A_TIME):
            some = counter(flat.slice(lo, WORDS_AT_A_TIME))
            so_far = np.r_[0, np.cumsum(some)]
            total += np.diff(so_far[np.clip(ends - lo, 0, len(some))])
        return pa.array(total)

    count.__annotations__ = {"lists": pa.Array, "return": pa.Array}
    return F.arrow_udf(count, "long")(words(text, tokenizer))
