"""Exact deduplication with heavy hitters split off.

Equal texts have equal digests, so grouping by digest finds all copies. A text
copied very often would send its rows to one task. The Misra-Gries algorithm
finds such digests while the texts are read; their exact winners fit a small
table, which is broadcast, so rows of frequent texts are settled where they
are. Only the remaining digests, none of which is frequent, are shuffled.

Texts are equal when identical after lower-casing A-Z; a null text counts as
empty. Of equal texts the row with the largest id stays. Rows without an id
give way to rows with one; rows equal in text and id (repeated rows) are told
apart by their place in the input, so exactly one row of a group stays.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.session import ship_package, stored

# Frequent digests looked for: every digest with more than 1 in 4097 rows is found.
HEAVY_DIGESTS = 4096


def text_digests(texts: pa.Array) -> pa.Array:
    """SHA-256 of each text in UTF-8, A-Z lower-cased, as 32 bytes; of the empty text for a null."""
    raw = texts.cast(pa.large_binary())
    sha = hashlib.sha256
    return pa.array([sha((x.as_py() or b"").lower()).digest() for x in raw], pa.binary())


def frequent_values(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Misra-Gries: at most ``size`` values of one column, with lower bounds of their counts.

    Any value that makes up more than 1 in ``size`` + 1 of the rows is among them.
    """
    counts: Counter = Counter()
    for batch in batches:
        counts.update(batch.column(0).to_pylist())
        if len(counts) > size:
            less = sorted(counts.values(), reverse=True)[size]
            counts = Counter({k: n - less for k, n in counts.items() if n > less})
    yield pa.RecordBatch.from_pydict({"digest": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", heavy: int = HEAVY_DIGESTS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row for each row of ``docs``: ``id_col``, ``digest`` (binary), ``keep_id``,
    ``group_size`` and ``kept``, with the columns named in ``keep`` beside them.
    """
    spark = docs.sparkSession
    ship_package(spark)
    source = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.struct(F.lit(0), *keep).alias("_more"))
    digest = F.arrow_udf(text_digests, "binary")
    rows = stored(
        source.select("_id", "_more", digest("_text").alias("digest"), F.monotonically_increasing_id().alias("_row")), "text-digests"
    )

    found = rows.select("digest").mapInArrow(lambda batches: frequent_values(batches, heavy), "digest binary, n long")
    candidates = found.groupBy("digest").agg(F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "digest").limit(heavy)
    best = F.max(F.struct("_id", "_row")).alias("_best")
    size = F.count(F.lit(1)).alias("group_size")
    # at most `heavy` rows each, whatever the input
    candidates = stored(candidates.select("digest"), "frequent-digests")
    frequent = rows.join(F.broadcast(candidates), "digest", "left_semi").groupBy("digest").agg(best, size)
    frequent = stored(frequent, "frequent-winners")

    settled = rows.join(F.broadcast(frequent), "digest")
    rest = rows.join(F.broadcast(candidates), "digest", "left_anti")
    settled = settled.unionByName(rest.join(rest.groupBy("digest").agg(best, size), "digest"))
    return settled.select(
        F.col("_id").alias(id_col),
        "digest",
        F.col("_best._id").alias("keep_id"),
        "group_size",
        (F.col("_row") == F.col("_best._row")).alias("kept"),
        *[F.col(f"_more.{c}").alias(c) for c in keep],
    )
