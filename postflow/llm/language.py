"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed byte trigrams, weighted by damped term frequency
and inverse document frequency and scaled to length 1. Texts of one language
form more than one cluster (prose, lists, upper case, noise), so each language has
several centroids, clustered by cosine from a bounded sample of its texts. A
text gets the language of its nearest centroid; one that lies farther from it
than any sampled text of that language lay from its own is marked as rejected.

Document frequencies cover all training texts. A null text, or one without any
letter, gets ``und``, and so does every text when there is nothing to learn from.
One with letters but no trigram gets the first language by name, with similarity 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.samples import bounded_sample, free_name, sampled_texts
from postflow.llm.words import in_slices, utf8
from postflow.session import ship_package

BUCKETS = 4096  # hashed trigrams
SAMPLE = 400  # texts of each language that its centroids are clustered from, at most
CENTROIDS = 4
UNKNOWN = "und"

# digits, punctuation and white space become one kind of gap; A-Z is lower-cased
_CODES = np.array([0 if b < 65 or 91 <= b < 97 or 123 <= b < 128 else b + 32 * (65 <= b < 91) for b in range(256)], np.uint32)


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """A row for each text: how often each hashed trigram occurs in it."""
    raw, at = utf8(texts)
    codes = _CODES[raw]
    if len(codes) < 3:
        return np.zeros((len(at) - 1, BUCKETS), np.float32)
    hashed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA6B)) ^ (codes[2:] * np.uint32(0xC2B2AE35))
    bucket = ((hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    text = np.repeat(np.arange(len(at) - 1, dtype=np.int64), np.diff(at))
    whole = (text[:-2] == text[2:]) & ((codes[:-2] | codes[1:-1] | codes[2:]) != 0)
    keys = text[:-2][whole] * BUCKETS + bucket[whole]
    return np.bincount(keys, minlength=(len(at) - 1) * BUCKETS).astype(np.float32).reshape(-1, BUCKETS)


def vectors(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    x = np.sqrt(trigram_counts(texts)) * weights
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def cluster(x: np.ndarray, k: int, rounds: int = 20) -> tuple[np.ndarray, float]:
    """Spherical k-means: up to ``k`` centroids of unit vectors, and the smallest cosine of any to its own."""
    chosen = [int(np.argmax(x @ x.mean(axis=0)))]
    while len(chosen) < min(k, len(x)):  # start from texts far from each other
        chosen.append(int(np.argmin((x @ x[chosen].T).max(axis=1))))
    centroids = x[chosen]
    for _ in range(rounds):
        own = (x @ centroids.T).argmax(axis=1)
        sums = np.stack([x[own == i].sum(axis=0) if (own == i).any() else centroids[i] for i in range(len(centroids))])
        moved = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        if np.allclose(moved, centroids, atol=1e-5):
            break
        centroids = moved
    return centroids, float((x @ centroids.T).max(axis=1).min())


@dataclass(frozen=True)
class Model:
    weights: np.ndarray
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    reach: np.ndarray  # of each centroid's language: the smallest cosine a sampled text had


def fit(texts: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id", sample: int = SAMPLE) -> Model | None:
    """Learn from all rows with a language; None if there are none."""
    ship_package(texts.sparkSession)
    known = texts.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.col(id_col).alias("id")).where("lang is not null")

    def document_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(BUCKETS + 1, np.int64)

        def add(part: pa.Array) -> pa.Array:
            held[:BUCKETS] += (trigram_counts(part) > 0).sum(axis=0)
            held[BUCKETS] += len(part)
            return pa.nulls(len(part))

        for batch in batches:
            in_slices(add)(batch.column(0))
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(np.arange(BUCKETS + 1)), "n": pa.array(held)})

    counts = known.select("text").mapInArrow(document_frequency, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    held = np.zeros(BUCKETS + 1)
    for row in counts.collect():  # one row for each bucket
        held[row["bucket"]] = row["n"]
    if not held[BUCKETS]:
        return None
    weights = np.log((1 + held[BUCKETS]) / (1 + held[:BUCKETS])).astype(np.float32) + np.float32(0.1)

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        found = vectors(pa.array(group["text"], pa.string()), weights)
        found = found[found.any(axis=1)]
        if not len(found):
            return pd.DataFrame({"lang": [], "centroid": [], "reach": []})
        means, reach = cluster(found, CENTROIDS)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": [m.tolist() for m in means], "reach": reach})

    chosen = sampled_texts(known, bounded_sample(known, "lang", "id", sample), "lang", "id", "text")
    learned = chosen.groupBy("lang").applyInPandas(centroids, "lang string, centroid array<float>, reach double")
    rows = learned.orderBy("lang").collect()  # a few for each language
    if not rows:
        return None
    return Model(weights, [r["lang"] for r in rows], np.array([r["centroid"] for r in rows], np.float32), np.array([r["reach"] for r in rows]))


def identify(docs: DataFrame, model: Model | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``similarity`` (cosine to the nearest centroid) and ``rejected``, in place of columns so named."""
    ship_package(docs.sparkSession)
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "similarity": F.lit(0.0), "rejected": F.lit(True)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def nearest(texts: pa.Array) -> pa.Array:
        m = shared.value
        cosines = vectors(texts, m.weights) @ m.centroids.T
        best = cosines.argmax(axis=1)
        near = np.clip(cosines[np.arange(len(best)), best].astype(float), 0, 1)
        return pa.StructArray.from_arrays(
            [pa.array([m.languages[i] for i in best], pa.string()), pa.array(near), pa.array(near < m.reach[best])],
            ["lang", "similarity", "rejected"],
        )

    found = F.arrow_udf(in_slices(nearest), "struct<lang: string, similarity: double, rejected: boolean>")(text_col)
    letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    name = free_name(docs, "_found")
    return docs.withColumn(name, found).withColumns(
        {
            "lang_pred": F.when(letter, F.col(f"{name}.lang")).otherwise(UNKNOWN),
            "similarity": F.when(letter, F.col(f"{name}.similarity")).otherwise(0.0),
            "rejected": ~letter | F.col(f"{name}.rejected"),
        }
    ).drop(name)
