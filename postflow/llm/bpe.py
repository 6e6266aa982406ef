"""Byte-level BPE with a table of distinct words.

The words of a text are encoded independently, and a corpus has far fewer
distinct words than words. Texts are split in Spark; every batch of texts
becomes a list of its distinct words and, for each text, their numbers. Each
distinct word goes to one task, which encodes it once, and the ids come back to
the texts by the words' numbers. Decoding joins ids with the pieces they stand
for.

Any tokenizer file with byte-level pre-tokenization, no normalizer and plain
special tokens will do. Special tokens written out in a text are encoded as
such. A null text counts as empty and gets no ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.session import ship_package, stored

_SPACE = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
WORD = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + _SPACE + r"\p{L}\p{N}]+"
    r"|[" + _SPACE + r"]+(?![^" + _SPACE + r"])|[" + _SPACE + r"]+"
)
_AT_A_TIME = 1 << 17  # ids put together at once
_BLOCK = 10_000  # texts that share a list of words
_BATCH = 1000  # texts whose words are sent to a task at once
_KNOWN = 1 << 20  # encoded words that a task remembers
_ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, if its words can be encoded one by one."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    settings = json.loads(text)
    split = settings["pre_tokenizer"] or {}
    plain = all(not (t["lstrip"] or t["rstrip"] or t["single_word"]) for t in settings["added_tokens"])
    if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True) or settings["normalizer"] or not plain:
        raise ValueError(f"{path} doesn't split texts into byte-level words")
    return text


def words(text: Column | str, tokenizer: str) -> Column:
    """The words of a text in order, blanks included: joined, they are the text."""
    special = [t["content"] for t in json.loads(tokenizer)["added_tokens"]]
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    plain = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    if not special:
        return plain
    either = "|".join(re.escape(s) for s in sorted(special, key=len, reverse=True))
    # a mark between pieces: each special token ends one piece and is one word itself
    pieces = F.split(text, f"(?<={either})|(?={either})")
    one = F.transform(pieces, lambda p: F.when(p.isin(special), F.array(p)).otherwise(F.regexp_extract_all(p, F.lit(WORD), F.lit(0))))
    return F.when(text.rlike(either), F.flatten(one)).otherwise(plain)


def _pack(values: np.ndarray) -> bytes:
    """32-bit numbers, byte planes apart, compressed."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), 3)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, pa.DictionaryArray]]:
    """Ids, numbers of words and the words of up to about ``_BLOCK`` texts. Of each batch only word numbers are kept."""
    ids, lengths, found = [], [], []

    def block() -> tuple[pa.Array, np.ndarray, pa.DictionaryArray]:
        chunks = pa.chunked_array(found).unify_dictionaries().chunks
        whole = pa.DictionaryArray.from_arrays(pa.concat_arrays([c.indices for c in chunks]), chunks[-1].dictionary)
        done = pa.concat_arrays(ids), np.concatenate(lengths), whole
        for kept in (ids, lengths, found):
            kept.clear()
        return done

    for batch in batches:
        if ids and sum(map(len, ids)) + batch.num_rows > _BLOCK:
            yield block()
        ids.append(batch["id"])
        lengths.append(np.diff(batch["words"].offsets.to_numpy()))
        found.append(batch["words"].flatten().dictionary_encode())
    if ids:
        yield block()


def _number_words(parts: int):
    """For each block of texts: one row with the texts as word numbers, and a row of distinct words for each part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for texts, lengths, encoded in _blocks(batches):
            names = encoded.dictionary
            code = encoded.indices.to_numpy()
            order = np.argsort(-np.bincount(code, minlength=len(names)), kind="stable")
            number = np.empty(len(order), np.uint32)
            number[order] = np.arange(len(order))
            ids = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts)
            docs = [pa.array([block]), pa.array([None], pa.int32()), pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary()), ids]
            yield pa.RecordBatch.from_arrays([*docs, pa.array([_pack(lengths)]), pa.array([_pack(number[code])])], ["block", "part", "words", "place", "ids", "lengths", "numbers"])
            if len(names):
                ranked = names.take(pa.array(order))
                target = pd.util.hash_array(ranked.to_numpy(zero_copy_only=False), categorize=False) % np.uint64(parts)
                by_part = np.argsort(target, kind="stable")
                ends = np.searchsorted(target[by_part], np.arange(parts + 1))
                used, n = np.flatnonzero(np.diff(ends)), len(np.unique(target))
                listed = ranked.cast(pa.binary()).take(pa.array(by_part)).to_pylist()
                # 0xFF is in no UTF-8 text; numbers rise within a part, so their steps are small
                some = [zstandard.compress(b"\xff".join(listed[ends[i] : ends[i + 1]]), 3) for i in used]
                place = [_pack(np.diff(by_part[ends[i] : ends[i + 1]], prepend=0)) for i in used]
                columns = [pa.array(np.full(n, block)), pa.array(used, pa.int32()), pa.array(some), pa.array(place), pa.nulls(n, ids.type), pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["block", "part", "words", "place", "ids", "lengths", "numbers"])
            block += 1

    return run


@cache
def load_tokenizer(text: str):
    """The tokenizer of a file's text, kept for the worker's lifetime; no truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_words(shared):
    """Ids for lists of distinct words; all lists with a word are in one task, which encodes it once.

    Past ``_KNOWN`` words the task forgets what it has encoded, so its memory stays bounded.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = load_tokenizer(shared.value), {}
        for batch in batches:
            for i in range(batch.num_rows):  # a list at a time: packed, a batch is many times smaller
                row = zstandard.decompress(batch["words"][i].as_py()).split(b"\xff")
                if len(known) > _KNOWN:
                    known.clear()
                new = [w for w in row if w not in known]
                for lo in range(0, len(new), 10_000):
                    some = new[lo : lo + 10_000]
                    known.update(zip(some, (np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch([w.decode() for w in some], add_special_tokens=False))))
                found = [known[w] for w in row]
                counts = _pack(np.fromiter(map(len, found), np.uint32, len(found)) // 4)
                ids = _pack(np.frombuffer(b"".join(found), "<u4"))
                yield pa.RecordBatch.from_arrays([batch["block"].slice(i, 1), batch["place"].slice(i, 1), pa.array([counts]), pa.array([ids])], ["word_block", "place", "counts", "word_ids"])

    return run


def spread(starts: np.ndarray, counts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``values[starts[i] : starts[i] + counts[i]]`` for every i, one after the other."""
    ends = np.cumsum(counts, dtype=np.int64)
    return values[np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]


def _assemble(finish: Callable[[pa.Array], dict[str, pa.Array]]):
    """For the texts of one block, what ``finish`` makes of their ids; a few texts at a time."""

    def run(docs: pa.Table, found: pa.Table) -> pa.Table:
        names = docs["ids"].combine_chunks().flatten()
        lengths, numbers = _unpack(docs["lengths"][0].as_py()), _unpack(docs["numbers"][0].as_py())
        place = [np.cumsum(_unpack(x), dtype=np.int64) for x in found["place"].to_pylist()]
        start, count, values = np.zeros(0, np.int64), np.zeros(0, np.int32), np.empty(0, np.int32)
        if place:
            where, listed = np.concatenate(place), np.concatenate([_unpack(x) for x in found["counts"].to_pylist()]).astype(np.int64)
            start, count = np.empty(len(where), np.int64), np.empty(len(where), np.int32)
            start[where], count[where] = np.cumsum(listed) - listed, listed
            values = np.concatenate([_unpack(x).view(np.int32) for x in found["word_ids"].to_pylist()])
        ends, parts, lo = np.cumsum(lengths, dtype=np.int64), [], 0
        while lo < len(ends) or not parts:
            first = int(ends[lo - 1]) if lo else 0
            hi = min(lo + 512, max(lo + 1, int(np.searchsorted(ends, first + _AT_A_TIME, "right"))))
            some = numbers[first : ends[hi - 1] if len(ends) else 0]
            so_far = np.r_[0, np.cumsum(count[some], dtype=np.int64)]
            ids = np.empty(so_far[-1], np.int32)
            for i in range(0, len(some), _AT_A_TIME):
                now = some[i : i + _AT_A_TIME]
                ids[so_far[i] : so_far[i + len(now)]] = spread(start[now], count[now], values)
            lists = pa.ListArray.from_arrays(pa.array(so_far[np.r_[0, ends[lo:hi] - first]], pa.int32()), pa.array(ids))
            parts.append(pa.RecordBatch.from_pydict({"id": names[lo:hi], **finish(lists)}))
            lo = hi
        # in small batches, which the JVM takes one by one
        return pa.Table.from_batches(parts)

    return run


def _as_they_are(ids: pa.Array) -> dict[str, pa.Array]:
    return {"ids": ids}


def encode(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    finish: Callable[[pa.Array], dict[str, pa.Array]] = _as_they_are,
    columns: str = "ids array<int>",
) -> DataFrame:
    """``id_col`` and ``ids`` (array of int) for each row of ``docs``; ``tokenizer`` is a tokenizer file's text.

    Where the ids themselves aren't needed, ``finish`` turns the lists of some texts
    into other ``columns`` in the task that puts them together.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[id_col].dataType.simpleString()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    split = docs.select(F.col(id_col).alias("id"), words(text_col, tokenizer).alias("words"))
    packed = f"block long, part int, words binary, place binary, ids array<{kind}>, lengths binary, numbers binary"
    usual = spark.conf.get(_ARROW_ROWS)
    spark.conf.set(_ARROW_ROWS, str(min(int(usual), _BATCH) if int(usual) > 0 else _BATCH))
    try:  # the lists of words are several times larger than the texts
        split = stored(split.mapInArrow(_number_words(parts), packed), "numbered-words")
    finally:
        spark.conf.set(_ARROW_ROWS, usual)
    lists = split.where("part is not null").select("block", "part", "words", "place").repartition(parts, "part")
    encoded = lists.mapInArrow(_encode_words(spark.sparkContext.broadcast(tokenizer)), "word_block long, place binary, counts binary, word_ids binary")
    texts = split.where("part is null").select("block", "ids", "lengths", "numbers")
    pairs = texts.groupBy("block").cogroup(encoded.groupBy("word_block"))
    return pairs.applyInArrow(_assemble(finish), f"id {kind}, {columns}").withColumnRenamed("id", id_col)


def pieces(tokenizer: str) -> list[bytes]:
    """The bytes that each id stands for."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    settings = json.loads(tokenizer)
    special = {t["id"]: t["content"].encode() for t in settings["added_tokens"]}
    table = {i: bytes(byte_of[c] for c in token) for token, i in settings["model"]["vocab"].items() if i not in special} | special
    return [table.get(i, b"") for i in range(max(table) + 1)]


def _texts_of(tokenizer: str) -> Callable[[pa.Array], Iterator[str]]:
    """A function from lists of ids to their texts."""
    table = [*pieces(tokenizer), b""]
    data, sizes = np.frombuffer(b"".join(table), np.uint8), np.array([len(p) for p in table], np.int64)
    starts = np.cumsum(sizes) - sizes

    def texts(lists: pa.Array) -> Iterator[str]:
        values, ends = lists.flatten().to_numpy(zero_copy_only=False), np.r_[0, np.cumsum(np.diff(lists.offsets.to_numpy()))]
        for lo, hi in zip(ends[:-1], ends[1:]):
            text = []
            for i in range(lo, hi, _AT_A_TIME):
                some = values[i : min(hi, i + _AT_A_TIME)]
                some = np.where((some < 0) | (some >= len(sizes)), len(sizes) - 1, some)
                text.append(spread(starts[some], sizes[some], data).tobytes())
            yield b"".join(text).decode("utf-8", "replace")

    return texts


def decode(ids: Column | str, tokenizer: str) -> Column:
    """The text of an array of ids. Bytes that aren't UTF-8 become U+FFFD; unknown ids are left out."""
    texts = _texts_of(tokenizer)

    def join(lists: pa.Array) -> pa.Array:
        return pa.array(texts(lists), pa.string())

    join.__annotations__ = {"lists": pa.Array, "return": pa.Array}
    return F.arrow_udf(join, "string")(ids)


DIGESTS = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def digests(tokenizer: str) -> Callable[[pa.Array], dict[str, pa.Array]]:
    """For ``encode``: the number of ids, and SHA-256 in hexadecimal of the ids, as
    little-endian unsigned 32-bit numbers, and of the text they decode to."""
    texts = _texts_of(tokenizer)

    def finish(lists: pa.Array) -> dict[str, pa.Array]:
        values, ends = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4"), np.r_[0, np.cumsum(np.diff(lists.offsets.to_numpy()))]
        of_ids = [hashlib.sha256(values[lo:hi]).hexdigest() for lo, hi in zip(ends[:-1], ends[1:])]
        of_texts = [hashlib.sha256(text.encode()).hexdigest() for text in texts(lists)]
        return {"n_tokens": pa.array(np.diff(ends), pa.int64()), "ids_sha256": pa.array(of_ids, pa.string()), "decoded_sha256": pa.array(of_texts, pa.string())}

    return finish
