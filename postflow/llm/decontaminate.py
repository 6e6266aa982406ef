"""Benchmark decontamination by winnowed fingerprints.

A document is contaminated when it repeats a run of ``WINDOW`` words of a
benchmark item. Comparing every run of every document with every item is
wasteful; winnowing picks, from each window of ``WINDOW`` words, the k-gram with
the smallest hash. Two texts that share such a window pick the same k-gram in
it, so a join on these fingerprints finds every shared run. Each fingerprint
carries the words around it, and a hit is extended over them word by word: a
run counts when it reaches the full window.

An item shorter than a window is one window as a whole, and is looked for at
its own length. Words are compared as 64-bit hashes. Null texts and texts
without words match nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.words import LETTERS_DIGITS, in_slices, window_hashes, word_hashes
from postflow.session import ship_package, stored

WINDOW = 10
GRAM = 5
REACH = WINDOW - GRAM  # words on either side of a k-gram that a window with it can hold

# A bit for each value of a fingerprint's last 24 bits, set for those of the
# benchmark: 2 MB at any size. It only saves the join rows that cannot match.
SIEVE_BITS = 24


def _fingerprints(words: np.ndarray, starts: np.ndarray, lengths: list[int], sieve: np.ndarray | None) -> dict[str, np.ndarray]:
    """Fingerprints of the texts whose words start at ``starts``: text, place, size, hash and words around.

    The winnowed k-grams have size 0; runs of each length in ``lengths``, which
    stand for whole short items, have that size and no words around them.
    """
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    parts = []
    for size in [0, *lengths]:
        n = size or WINDOW
        if len(words) < n:
            continue
        hashes = window_hashes(words, size or GRAM)
        if size:
            at = np.arange(len(hashes))
        else:
            at = _winnow_texts(hashes, text)
        hashes = hashes[at] ^ np.uint64(size)
        if size:
            whole = text[at] == text[at + size - 1]
            at, hashes = at[whole], hashes[whole]
        if sieve is not None:
            low = hashes & np.uint64((1 << SIEVE_BITS) - 1)
            hit = (sieve[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 == 1
            at, hashes = at[hit], hashes[hit]
        parts.append((at, hashes, np.full(len(at), size)))
    if not parts:
        parts = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
    at, hashes, sizes = (np.concatenate(x) for x in zip(*parts))
    # the words around each winnowed k-gram; 0 beyond the text's ends
    around = at[:, None] + np.arange(-REACH, GRAM + REACH)
    own = text[at] if len(at) else np.empty(0, np.int64)
    inside = (around >= starts[own][:, None]) & (around < starts[own + 1][:, None]) & (sizes == 0)[:, None]
    near = np.where(inside, words[np.clip(around, 0, max(len(words) - 1, 0))] | np.uint64(1), np.uint64(0)) if len(at) else np.empty((0, GRAM + 2 * REACH), np.uint64)
    return {"text": own, "place": at - starts[own] if len(at) else at, "size": sizes, "hash": hashes.view(np.int64), "around": near.view(np.int64)}


def _winnow_texts(grams: np.ndarray, text: np.ndarray) -> np.ndarray:
    """As ``winnow`` does, for many texts in a row; windows do not reach over a text's end."""
    span = WINDOW - GRAM + 1
    n = len(grams) - span + 1
    best, at = grams[:n].copy(), np.arange(n)
    for i in range(1, span):
        less = grams[i : i + n] < best
        best[less] = grams[i : i + n][less]
        at[less] = np.flatnonzero(less) + i
    whole = text[:n] == text[WINDOW - 1 : WINDOW - 1 + n]
    return np.unique(at[whole])


FINGERPRINT = "place int, size int, hash long, around array<long>"


def _fingerprint_array(found: dict[str, np.ndarray], n: int) -> pa.Array:
    """The fingerprints as one list of structs for each of ``n`` texts."""
    order = np.argsort(found["text"], kind="stable")
    wide = found["around"].shape[1]
    around = pa.ListArray.from_arrays(pa.array(np.arange(len(order) + 1) * wide, pa.int32()), pa.array(found["around"][order].ravel()))
    fields = [pa.array(found["place"][order].astype(np.int32)), pa.array(found["size"][order].astype(np.int32)), pa.array(found["hash"][order]), around]
    structs = pa.StructArray.from_arrays(fields, ["place", "size", "hash", "around"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(found["text"][order], np.arange(n + 1)), pa.int32()), structs)


def _item_fingerprints(texts: pa.Array) -> pa.Array:
    """Fingerprints of benchmark items: winnowed k-grams, or the whole of a short item."""
    words, starts = word_hashes(texts, LETTERS_DIGITS)
    count = np.diff(starts)
    found = _fingerprints(words, starts, sorted({int(n) for n in count if 0 < n < WINDOW}), None)
    fits = np.where(found["size"] == 0, count[found["text"]] >= WINDOW, count[found["text"]] == found["size"])
    return _fingerprint_array({k: v[fits] for k, v in found.items()}, len(count))


def contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row for each row of ``docs``: ``id_col``, ``n_words``, ``n_hit`` (words
    inside runs that a benchmark item holds too), ``items`` (ids of those items, as
    sorted strings; an item without an id is left out) and ``contaminated``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    read_items = F.arrow_udf(in_slices(_item_fingerprints), f"array<struct<{FINGERPRINT}>>")
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.explode(read_items(item_text)).alias("f"))
    items = stored(items.select("item", "f.*"), "item-fingerprints")
    # the sieve as 2^18 words of 64 bits and at most 9 lengths, whatever the benchmark holds
    low = F.col("hash").bitwiseAND((1 << SIEVE_BITS) - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), low.bitwiseAND(63).cast("int"))
    words = items.groupBy(F.shiftright(low, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).collect()
    bits = np.zeros(1 << (SIEVE_BITS - 6), np.int64)
    bits[[x["word"] for x in words]] = [x["bits"] for x in words]
    bits = bits.view(np.uint8)
    lengths = sorted(x["size"] for x in items.where("size > 0").select("size").distinct().collect())
    sieve = spark.sparkContext.broadcast(bits)

    def read(texts: pa.Array) -> pa.Array:
        words, starts = word_hashes(texts, LETTERS_DIGITS)
        found = _fingerprints(words, starts, lengths, sieve.value)
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(starts)), _fingerprint_array(found, len(texts))], ["n_words", "found"]
        )

    source = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    rows = source.select("_id", F.arrow_udf(in_slices(read), f"struct<n_words: long, found: array<struct<{FINGERPRINT}>>>")("_text").alias("x"))
    rows = stored(rows.select("_id", F.monotonically_increasing_id().alias("_row"), "x.*"), "document-fingerprints")

    hits = rows.select("_row", F.explode("found").alias("d")).select("_row", "d.*")
    # a passage that many items share is compared once; their ids come back afterwards
    passages = items.withColumn("passage", F.struct("hash", "size", "around"))
    theirs = passages.select("hash", "size", "around").distinct().withColumnRenamed("around", "item_around")
    passage = F.struct("hash", "size", F.col("item_around").alias("around")).alias("passage")
    runs = hits.join(theirs, ["hash", "size"]).select("_row", passage, *_extended(F.col("around"), F.col("item_around")))
    runs = runs.where(F.col("end") - F.col("start") >= F.when(F.col("size") == 0, WINDOW).otherwise(F.col("size")))
    of_row = runs.select("_row", "passage").distinct().join(passages.select("passage", "item").distinct(), "passage")
    hit_items = of_row.groupBy("_row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    hit_words = (
        runs.select("_row", "start", "end").distinct().select("_row", F.explode(F.sequence("start", F.col("end") - 1)).alias("word"))
    )
    hit_words = hit_words.distinct().groupBy("_row").agg(F.count(F.lit(1)).alias("n_hit"))
    # every run has an item row, even where the item has no id
    joined = rows.select("_id", "_row", "n_words").join(hit_items.join(hit_words, "_row"), "_row", "left")
    return joined.select(
        F.col("_id").alias(id_col),
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def _extended(ours: Column, theirs: Column) -> list[Column]:
    """Where the run around a shared fingerprint starts and ends in the document."""

    def equal_from(places: list[int]) -> Column:
        run, same = F.lit(0), F.lit(True)
        for i in places:
            same = same & (ours[i] == theirs[i]) & (ours[i] != 0)
            run = run + same.cast("int")
        return run

    before = equal_from(list(range(REACH - 1, -1, -1)))
    after = equal_from(list(range(REACH + GRAM, 2 * REACH + GRAM)))
    whole = F.col("size") > 0
    return [
        F.when(whole, F.col("place")).otherwise(F.col("place") - before).alias("start"),
        F.when(whole, F.col("place") + F.col("size")).otherwise(F.col("place") + GRAM + after).alias("end"),
        "size",
    ]
