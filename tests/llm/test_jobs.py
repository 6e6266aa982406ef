"""The jobs' own columns: digests, folds and limits."""

from __future__ import annotations

import hashlib
import os

import numpy as np

from postflow.llm import jobs


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_document_tokens_digest_ids_and_texts(spark, tmp_path):
    from tokenizers import Tokenizer

    # made up for the test
    texts = ["two words", "", None, "日本 🎉 a <|endoftext|> b", "same", "same", "the " * 200_000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = {}
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids
        expected[i] = (len(ids), digest(np.array(ids, "<u4").tobytes()), digest(plain.decode(ids, skip_special_tokens=False).encode()))
    assert {r[0]: tuple(r[1:]) for r in jobs.document_tokens(spark, str(tmp_path)).collect()} == expected
