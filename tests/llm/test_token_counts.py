"""Token counts against the tokenizer libraries themselves, and the cache across runs. The texts are made up for the test."""

from __future__ import annotations

import os

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.token_counts import CACHE, count_tokens, document_tokens

TEXTS = ["It's 3 o'clock,  isn't it?", "", None, "Zażółć\tgęślą\r\njaźń", "<|endoftext|> <|STARTOFTEXT|>x<|startoftext|>", "é e ́ \x1c　.", "日本 12345", "long " * 30_000, "x" * 5_000]


@pytest.fixture(scope="module")
def tokenizers_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


def _documents(spark):
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (3, "another text"), (None, TEXTS[0]), (20, TEXTS[0].replace("  ", " "))]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    return table.withColumns({c: F.lit("x") for c in ("row", "digest", "n_tokens", "tokenizer")})


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(spark, scratch_dir, tokenizers_dir, name):
    path, docs = os.path.join(tokenizers_dir, name), _documents(spark)
    if name.endswith(".model"):
        count = lambda text: len(sentencepiece.SentencePieceProcessor(model_file=path).encode(text))
    else:
        count = lambda text: len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)
    expected = sorted((str(r.doc_id), len((r.text or "").encode()), count(r.text or "")) for r in docs.collect())
    got = count_tokens(docs, path, scratch_dir)
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in got.collect()) == expected
    assert count_tokens(docs.limit(0), path, scratch_dir).collect() == []


def test_cache_gets_each_text_once_per_tokenizer(spark, scratch_dir, tokenizers_dir):
    word, byte = (os.path.join(tokenizers_dir, n) for n in ("word_bpe_49k.json", "byte_bpe_50k.json"))

    def cached():
        return sorted(r["count"] for r in spark.read.schema(CACHE).parquet(scratch_dir).groupBy("tokenizer").count().collect())

    docs = _documents(spark)
    count_tokens(docs.where("doc_id < 4"), word, scratch_dir)
    assert cached() == [4]  # null and empty text are alike
    first = count_tokens(docs, word, scratch_dir).collect()
    assert cached() == [9]
    assert sorted(map(str, count_tokens(docs, word, scratch_dir).collect())) == sorted(map(str, first)) and cached() == [9]
    count_tokens(docs, byte, scratch_dir)
    assert cached() == [9, 10]  # this tokenizer tells one space from two


def test_counts_come_from_the_cache(spark, scratch_dir, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    count_tokens(docs, path, scratch_dir)
    stored = spark.read.schema(CACHE).parquet(scratch_dir).withColumn("n_tokens", F.lit(-7).cast("long")).collect()
    spark.createDataFrame(stored, CACHE).write.mode("append").partitionBy("tokenizer").parquet(scratch_dir)
    assert count_tokens(docs, path, scratch_dir).first().n_tokens == -7


def test_long_documents_are_marked(spark, odd, tokenizers_dir):
    rows = document_tokens(spark, odd).collect()
    assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert all(r.over_limit == (r.n_tokens > 2048) for r in rows) and any(r.over_limit for r in rows)
