"""Quality classification by regularised quadratic discriminant analysis.

Every document is described by a few statistics of its whole text (shares of
kinds of characters, lengths, repetition), transformed so that they are
roughly normal within a class. Each class is modelled as a Gaussian with its
own covariance, shrunk towards the pooled diagonal; a document's score is the
probability of the good class given the log densities of both, whose
Mahalanobis distances use Cholesky factors computed once per model.

A null text counts as empty. Empty texts, and texts of one endless word, have
statistics like any other. With fewer than two labelled rows of a class, every
score is the share of good labels (1 without labels).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.words import SPACE_SEPARATED, in_slices, utf8, word_hashes
from postflow.session import ship_package

SHRINKAGE = 0.05  # share of the pooled diagonal in a class covariance
GOOD = 0.3  # score from which a document counts as good
FLATNESS = 0.25  # exponent on the density ratio: statistics of a text aren't independent draws

_KINDS = {
    "upper": range(65, 91),
    "digit": range(48, 58),
    "stop": b".,;:?'\"-()",
    "mark": b"!",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "space": b" \t",
    "line": b"\n",
}
STATISTICS = [*_KINDS, "length", "word_length", "distinct_words", "repeats", "near_repeats", "line_length"]


def _tables() -> np.ndarray:
    tables = np.zeros((len(_KINDS), 256), np.uint8)
    for row, kind in zip(tables, _KINDS.values()):
        row[list(kind)] = 1
    return tables


def statistics(texts: pa.Array) -> pa.Array:
    """The transformed statistics of each text, in the order of ``STATISTICS``."""
    raw, at = utf8(texts)
    size = np.diff(at)
    counts = []
    for table in _tables():
        hits = np.flatnonzero(table[raw])
        counts.append(np.diff(np.searchsorted(hits, at)))
    words, starts = word_hashes(texts, SPACE_SEPARATED)
    n = np.diff(starts)
    text = np.repeat(np.arange(len(n)), n)
    distinct = _distinct(text, words, len(n))

    def same(step: int) -> np.ndarray:
        hit = (words[step:] == words[:-step]) & (text[step:] == text[:-step]) if len(words) > step else np.empty(0, bool)
        return np.bincount(text[step:][hit], minlength=len(n)) if len(words) > step else np.zeros(len(n))

    bytes_, each = np.maximum(size, 1), np.maximum(n, 1)
    shares = [np.sqrt(c / bytes_) for c in counts]
    letters = size - counts[-2] - counts[-1]
    columns = [
        *shares,
        np.log1p(size),
        np.log1p(letters / each),
        distinct / each**0.9,
        np.sqrt(same(1) / each),
        np.sqrt((same(2) + same(3) + same(4)) / each),
        np.log1p(size / (counts[-1] + 1)),
    ]
    values = np.stack(columns, axis=1)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))


def _distinct(text: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
    """How many different words each text has."""
    keys = np.sort((text.astype(np.uint64) << np.uint64(48)) | (words >> np.uint64(16)))
    first = np.r_[True, keys[1:] != keys[:-1]] if len(keys) else np.empty(0, bool)
    return np.bincount((keys[first] >> np.uint64(48)).astype(np.int64), minlength=n)


def text_statistics(text: Column | str) -> Column:
    """``statistics`` as a column expression."""
    return F.arrow_udf(in_slices(statistics), "array<double>")(text)


@dataclass(frozen=True)
class Gaussian:
    mean: np.ndarray
    factor: np.ndarray  # inverse of the Cholesky factor of the covariance
    log_norm: float

    def log_density(self, x: np.ndarray) -> np.ndarray:
        z = (x - self.mean) @ self.factor.T
        return self.log_norm - 0.5 * (z * z).sum(axis=1)


@dataclass(frozen=True)
class Model:
    classes: tuple[Gaussian, Gaussian] | None
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good class."""
        if self.classes is None:
            return np.full(len(x), self.prior)
        bad, good = (c.log_density(x) for c in self.classes)
        odds = FLATNESS * (good - bad) + np.log(self.prior / (1 - self.prior))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def train(rows: DataFrame, class_col: str = "quality", statistics_col: str = "statistics") -> Model:
    """Fit both classes from sums over all labelled rows; nothing but the sums leaves the tasks."""
    n = len(STATISTICS)
    x = [F.col(statistics_col)[i] for i in range(n)]
    pairs = [(i, j) for i in range(n) for j in range(i + 1)]
    sums = rows.where(F.col(class_col).isin(0, 1)).groupBy(F.col(class_col).cast("int").alias("c"))
    found = {
        r["c"]: r
        for r in sums.agg(F.count(F.lit(1)).alias("n"), F.array(*map(F.sum, x)).alias("s"), F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("p")).collect()
    }
    count = {c: found[c]["n"] if c in found else 0 for c in (0, 1)}
    if min(count.values()) < 2:
        return Model(None, count[1] / sum(count.values()) if sum(count.values()) else 1.0)
    means, covariances = {}, {}
    for c, r in found.items():
        means[c] = np.array(r["s"]) / r["n"]
        products = np.zeros((n, n))
        for (i, j), value in zip(pairs, r["p"]):
            products[i, j] = products[j, i] = value / r["n"]
        covariances[c] = products - np.outer(means[c], means[c])
    pooled = sum(count[c] * np.diag(covariances[c]) for c in (0, 1)) / sum(count.values()) + 1e-6
    classes = []
    for c in (0, 1):
        share = max(SHRINKAGE, n / (n + count[c]))  # few rows say little about a covariance
        factor = np.linalg.cholesky((1 - share) * covariances[c] + share * np.diag(pooled))
        classes.append(Gaussian(means[c], np.linalg.inv(factor), -np.log(np.diag(factor)).sum()))
    return Model(tuple(classes), count[1] / sum(count.values()))


def quality(model: Model, statistics_col: Column | str) -> Column:
    """Probability that a document with these statistics is good."""
    n = len(STATISTICS)

    def score(values: pa.Array) -> pa.Array:
        return pa.array(model.score(values.flatten().to_numpy().reshape(-1, n)))

    score.__annotations__ = {"values": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "double")(statistics_col)


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``statistics``, in place of one so named."""
    ship_package(docs.sparkSession)
    return docs.withColumn("statistics", text_statistics(text_col))
