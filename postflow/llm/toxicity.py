"""Toxicity by compression distance.

Text compresses well with a dictionary of text like it. Two zstandard
dictionaries are put together from labelled documents: one of the beginnings of
words that set toxic documents apart, one of the most usual words. A window, here one
word with the blanks around it, is compressed with both; it counts as toxic when the
toxic dictionary makes it shorter by a calibrated number of bytes. How many windows of
a document do so, and what share of them, gives its score. In effect this finds words
with selected beginnings. A beginning that few toxic documents have is never selected.

Each window follows a fixed lead-in that both dictionaries end with, so that
frame and table overheads are paid before it and a match shows in the length.

A null text, or one without words, has no toxic windows and gets the score of
such documents. Without labelled rows of both classes every score is the share
of toxic labels (0 without labels).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.samples import bounded_sample, free_name, sampled_texts
from postflow.session import ship_package, stored

SAMPLE = 3000  # labelled documents of each class that the dictionaries are trained on, at most
THRESHOLDS = (1, 2, 3, 4)  # bytes saved from which a window counts; the best on the sample is taken
LEAD = b"\x02\x03\x04\x05\x06\x07\x08\x0b\x0c\x0e\x0f\x10\x11\x12\x13\x14"
TAIL = b"\x15\x16\x17\x18\x19\x1a\x1b\x1c\x1d"  # zstandard looks for no match in the last bytes
STEMS = (5, 6, 7, 8, 10, 12)  # lengths of word beginnings in bytes, the blank before them included

_FOLD = bytes(32 if b < 48 or 58 <= b < 65 or 91 <= b < 97 or 123 <= b < 128 else b + 32 * (65 <= b < 91) for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Letters and digits between anything else of ASCII, A-Z lower-cased."""
    return (text or "").encode().translate(_FOLD).split()


def stems(text: str | None) -> set[bytes]:
    """The beginnings of a text's words, each with the blank before it, and after a whole word the one behind."""
    return {w[:n] for w in (b" " + x + b" " for x in set(words(text))) for n in STEMS if n <= len(w)}


@dataclass(frozen=True)
class Model:
    toxic: bytes
    ordinary: bytes
    threshold: int = 1
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def compressor(self, content: bytes) -> zstandard.ZstdCompressor:
        data = zstandard.ZstdCompressionDict(content + LEAD, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        settings = zstandard.ZstdCompressionParameters.from_level(
            5, source_size=64, dict_size=len(data), min_match=5, write_content_size=False, write_checksum=False, write_dict_id=False
        )
        data.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=data, compression_params=settings)


def features(toxic: np.ndarray, count: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(toxic)), np.log1p(toxic), np.log1p(1000 * toxic / np.maximum(count, 1))], axis=1)


def toxic_windows(model: Model, texts: Iterable[str | None]) -> Iterator[list[int]]:
    """For every text, how many of its windows save each number of bytes in ``THRESHOLDS``, and how many there are."""
    sides = [model.compressor(model.ordinary), model.compressor(model.toxic)]
    known: dict[bytes, int] = {}
    for text in texts:
        found = words(text)
        new = [w for w in set(found) if w not in known]
        if new:
            if len(known) > 1_000_000:
                known, new = {}, list(set(found))
            data = [LEAD + b" " + w + b" " + TAIL for w in new]
            ordinary, toxic = ([len(x) for x in side.multi_compress_to_buffer(data, threads=0)] for side in sides)
            known.update(zip(new, (a - b for a, b in zip(ordinary, toxic))))
        saved = Counter(map(known.__getitem__, found))
        yield [sum(n for k, n in saved.items() if k >= limit) for limit in THRESHOLDS] + [len(found)]


def dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """The contents of the toxic and of the ordinary dictionary, equally long.

    The toxic one holds beginnings of words that a fair number of toxic texts
    have, ten times as often as ordinary texts do: few, but three for every
    toxic text where it has them. The ordinary one holds the most usual words.
    """
    least = max(4, round(len(toxic) ** 0.5 / 2))
    rough = np.zeros(1 << 22, np.int32)  # counts by hash, to leave out the many rare stems early
    for text in toxic:
        rough[[hash(s) & 0x3FFFFF for s in stems(text)]] += 1
    support = Counter(s for text in toxic for s in stems(text) if rough[hash(s) & 0x3FFFFF] >= least)
    support = Counter({s: n for s, n in support.items() if n >= least})
    usual, elsewhere = Counter(), Counter()
    for text in ordinary:
        found = set(words(text))
        usual.update(found)
        elsewhere.update(s for s in stems(text) if s in support)
    typical = {s: n for s, n in support.items() if n / len(toxic) >= 10 * (elsewhere[s] + 1) / len(ordinary)}
    held = [{s for s in stems(text) if s in typical} for text in toxic]
    marks = [_whole(s, typical) for s in reversed(covering(held, least))]
    toxic_part = b"".join(marks)
    # the same without the words' first letters: what other words share with their middles then weighs nothing
    middles = b"".join(b"\x01\x01" + s[2:] for s in marks)
    common = b"".join(b" " + w for w, _ in reversed(usual.most_common(100)))
    # as long as each other, so that a match costs the same in both
    return b"\x01" * len(common) + toxic_part, common + middles


def train(sample: DataFrame, class_col: str = "toxic", text_col: str = "text") -> Model:
    """Fit dictionaries, threshold and weights on a bounded sample of labelled texts."""
    source = stored(sample.select(F.col(class_col).cast("int").alias("toxic"), F.col(text_col).alias("text")), "toxicity-sample")
    sizes = {x["toxic"]: x["count"] for x in source.groupBy("toxic").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return Model(b"", b"", 1, (40.0 if sizes.get(1) else -40.0, 0.0, 0.0))

    def contrast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: tuple[list, list] = ([], [])
        for batch in batches:
            for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"].to_pylist()):
                texts[toxic].append(text)
        toxic, ordinary = dictionaries(texts[1], texts[0])
        yield pa.RecordBatch.from_pydict({"toxic": [toxic], "ordinary": [ordinary]})

    # the sample is bounded, so one task can hold it
    found = source.repartition(1).mapInArrow(contrast, "toxic binary, ordinary binary").first()
    model = Model(bytes(found["toxic"]), bytes(found["ordinary"]))

    seen = _count(source, "text", model, "w").select("toxic", "w").collect()
    y = np.array([x["toxic"] for x in seen], float)
    w = np.array([x["w"] for x in seen], float)
    fits = []
    for i, limit in enumerate(THRESHOLDS):
        x = features(w[:, i], w[:, -1])
        weights = logistic(x, y)
        p = np.clip(1 / (1 + np.exp(-x @ weights)), 1e-9, 1 - 1e-9)
        fits.append((-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean(), limit, tuple(map(float, weights))))
    _, limit, weights = min(fits)
    return Model(model.toxic, model.ordinary, limit, weights)


def covering(held: list[set[bytes]], least: int, times: int = 3) -> list[bytes]:
    """Few stems such that every document holds ``times`` of them, where it can; each adds ``least`` documents."""
    all_stems = sorted(set().union(*held))
    number = {s: i for i, s in enumerate(all_stems)}
    sizes = np.array([len(s) for s in all_stems])
    doc = np.repeat(np.arange(len(held)), [len(x) for x in held])
    stem = np.array([number[s] for x in held for s in x], np.int64)
    need, chosen = np.full(len(held), times), []
    while len(stem):
        gain = np.bincount(stem, weights=need[doc] > 0, minlength=len(all_stems))
        best = int(np.lexsort((sizes, -gain))[0])
        if gain[best] < least:
            break
        chosen.append(all_stems[best])
        need[doc[stem == best]] -= 1
        apart = np.array([not (s.startswith(chosen[-1]) or chosen[-1].startswith(s)) for s in all_stems])[stem]
        doc, stem = doc[apart], stem[apart]
    return chosen


def _whole(stem: bytes, support: dict[bytes, int]) -> bytes:
    """A stem made longer as long as nine in ten of the documents with it hold the longer one."""
    longer = [s for s in support if s.startswith(stem) and support[s] >= 0.9 * support[stem]]
    return max(longer, key=len, default=stem)


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def _count(docs: DataFrame, text_col: str, model: Model, name: str) -> DataFrame:
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(toxic_windows(model, (x.as_py() for x in texts)), pa.list_(pa.int64()))

    return docs.withColumn(name, F.arrow_udf(_typed(count), "array<long>")(text_col))


def _typed(function):
    function.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return function


def toxicity(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxic_windows`` and ``toxicity``, a probability, in place of columns so named."""
    ship_package(docs.sparkSession)
    i = THRESHOLDS.index(model.threshold)
    a, b, c = map(F.lit, model.weights)
    name = free_name(docs, "_windows")
    hits, count = F.col(name)[i], F.greatest(F.col(name)[len(THRESHOLDS)], F.lit(1))
    z = a + b * F.log1p(hits) + c * F.log1p(1000 * hits / count)
    return _count(docs, text_col, model, name).withColumns({"toxic_windows": hits, "toxicity": 1 / (1 + F.exp(-z))}).drop(name)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", class_col: str = "toxic", size: int = SAMPLE) -> Model:
    """A model from at most ``size`` labelled documents of each class."""
    ship_package(docs.sparkSession)
    sample = bounded_sample(labels.select(id_col, class_col).where(f"{class_col} in (0, 1)"), class_col, id_col, size)
    return train(sampled_texts(docs.select(id_col, "text"), sample, class_col, id_col, "text"), class_col)
