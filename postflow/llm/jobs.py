"""The operators of this package applied to landed tables.

Every job takes ``(spark, tables_dir)`` and works on whole tables. Texts, spans
and ids stay with the operators; the jobs return one narrow row per input row,
with digests in place of long values, so that runs can be compared.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import (
    bpe,
    chat_format,
    decontaminate,
    exact_dedup,
    language,
    licenses,
    main_text,
    near_duplicates,
    quality,
    samples,
    token_counts,
    toxicity,
    vector_codes,
)
from postflow.session import ship_package, stored
from postflow.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat runs of ten words of benchmark items, with the items and the words hit."""
    found = decontaminate.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    found = exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, by a model fitted on three quarters of the labels."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = samples.fold("doc_id", 4) == 2
    model = toxicity.fit(docs, labels.where(~held_out))
    scored = toxicity.toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), "toxic_windows"
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good every document's text is, by a model fitted on four fifths of the labels."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = samples.fold("doc_id", 5) == 0
    rows = stored(quality.with_statistics(docs.select("doc_id", "text")).drop("text"), "text-statistics")
    model = quality.train(rows.where(~held_out).join(labels.select("doc_id", "quality"), "doc_id"))
    score = F.col("score")
    scored = rows.select("doc_id", held_out.alias("held_out"), quality.quality(model, "statistics").alias("score"))
    return scored.withColumn("predicted", (score >= quality.GOOD).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the tagged ones."""
    docs = _table(spark, tables_dir, "documents")
    held_out = samples.fold("doc_id", 4) == 2
    model = language.fit(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("similarity").alias("score"), "rejected")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the smallest id among those it is linked with by similar shingles."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as digests; by default with ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
    tokenizer = bpe.read_tokenizer(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return bpe.encode(_table(spark, tables_dir, "documents"), tokenizer, finish=bpe.digests(tokenizer), columns=bpe.DIGESTS)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every fetched page."""
    ship_package(spark)
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", main_text.extract("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def chat_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged conversations that begin no longer one, rendered for training."""
    return chat_format.render(chat_format.maximal_conversations(_table(spark, tables_dir, "conversations")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that carry a licence notice, with the licences."""
    return licenses.licenses(_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None, limit: int = 512) -> DataFrame:
    """How many tokens every document has, and whether they exceed a context of ``limit`` tokens."""
    tokenizer = bpe.read_tokenizer(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = _table(spark, tables_dir, "documents")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select("doc_id", n_bytes.alias("n_bytes"), token_counts.count_tokens(spark, "text", tokenizer).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as eight hexadecimal pairs, with its error and that of all embeddings with its label."""
    codes, codebooks = vector_codes.compress(_table(spark, tables_dir, "embeddings"), keep=("label",))
    codes = stored(codes, "vector-codes")
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
