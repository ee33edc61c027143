"""Count the tokens of texts, with a cache of counts that every later run reads.

A text is known by a digest of its normalised content, a tokenizer by a digest of its file and library version. Both
together are looked up in the cache. Only texts that it lacks are encoded, one row for all copies, and their counts are appended.
A tokenizer that changes starts with an empty cache, and a stopped run leaves the cache as it was.

Many tokenizers drop white space and never join what it parts. For these, runs of white space count as one space,
and a task encodes each word it meets once. Any other tokenizer reads texts whole.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import lookup, read_table
from orderlens.session import new_work_dir, stored

TOKENIZER = "word_bpe_49k.json"
# Longer documents do not fit the context that they are counted for.
CONTEXT_TOKENS = 2048
CACHE = "digest binary, n_tokens long, tokenizer string"
# Words that a task remembers; it then starts anew.
REMEMBERED_WORDS = 500_000
# Rows of one number each, sent to every task at this count or below; more rows are joined by a shuffle.
BROADCAST_KEYS = 1 << 20

CountTokens = Callable[[list[str]], list[int]]


def load_tokenizer(name: str, content: bytes) -> tuple[CountTokens, bool, str]:
    """Counting function of a tokenizer file, whether it takes words apart at white space, and its library version.

    A name that ends in ``.model`` is read by sentencepiece, any other by tokenizers. Texts get no begin or end token and are not cut.
    """
    if name.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)], False, f"sentencepiece {sentencepiece.__version__}"

    # Spark runs a task per core already.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    import tokenizers

    model = tokenizers.Tokenizer.from_str(content.decode())
    model.no_truncation()
    model.no_padding()
    added = model.get_added_tokens_decoder().values()
    split = model.pre_tokenizer.pre_tokenize_str("a \t b") if model.pre_tokenizer else []
    by_word = [span for _, span in split] == [(0, 1), (4, 5)] and not any(t.single_word or len(t.content.split()) != 1 for t in added)

    def count(texts: list[str]) -> list[int]:
        return [len(e.ids) for e in model.encode_batch_fast(texts, add_special_tokens=False)]

    return count, by_word, f"tokenizers {tokenizers.__version__}"


def content_digest(text: Column, by_word: bool) -> Column:
    """128 bits that stand for all texts with the same tokens as ``text``."""
    normal = F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")) if by_word else text
    return F.substring(F.unhex(F.sha2(normal, 256)), 1, 16)


def text_counter(count: CountTokens, by_word: bool) -> Callable[[bytes], int]:
    """Counts the tokens of one UTF-8 text at a time, each of its words once if ``by_word``."""
    if not by_word:
        return lambda text: count([text.decode(errors="replace")])[0]
    known: dict[bytes, int] = {}

    def total(text: bytes) -> int:
        words = text.split()
        try:
            return sum(map(known.__getitem__, words))
        except KeyError:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            new = [w for w in set(words) if w not in known]
            known.update(zip(new, count([w.decode(errors="replace") for w in new])))
            return sum(map(known.__getitem__, words))

    return total


def count_tokens(documents: DataFrame, tokenizer: str, cache_dir: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row of ``documents``.

    ``tokenizer`` is the path of its file, ``cache_dir`` the shared folder of the cache. A null text counts as empty, with no
    bytes and no tokens. Repeated rows and rows without id each get their own result.
    """
    spark = documents.sparkSession
    with open(tokenizer, "rb") as file:
        content = file.read()
    name = os.path.basename(tokenizer)
    _, by_word, library = load_tokenizer(name, content)
    version = hashlib.sha256(content + library.encode()).hexdigest()

    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("doc_id", text.alias("text")).withColumn("digest", content_digest(F.col("text"), by_word))
    # Tells rows apart where ids repeat or are null; rows alike in id and text may share it.
    rows = rows.withColumn("row", F.xxhash64("doc_id", "text"))
    known = stored(rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest", "row"), "text-digests")

    # The first run finds no folder yet.
    spark.createDataFrame([], CACHE).write.mode("append").partitionBy("tokenizer").parquet(cache_dir)

    def cached() -> DataFrame:
        counts = spark.read.schema(CACHE).parquet(cache_dir).where(F.col("tokenizer") == version)
        # Two runs at once may both have added a text.
        return counts.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))

    missing = known.join(cached(), "digest", "left_anti").groupBy("digest").agg(F.min("row").alias("row"))
    missing = stored(missing.select("row"), "texts-to-encode")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, by_word, _ = load_tokenizer(name, content)
        total = text_counter(count, by_word)
        for batch in batches:
            counts = pa.array([total(t.as_py()) for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["digest"], counts], ["digest", "n_tokens"])

    chosen = rows.join(lookup(missing, BROADCAST_KEYS), "row", "left_semi").select("digest", F.col("text").cast("binary").alias("text"))
    encoded = chosen.mapInArrow(encode, "digest binary, n_tokens long").dropDuplicates(["digest"]).withColumn("tokenizer", F.lit(version))
    encoded.write.mode("append").partitionBy("tokenizer").parquet(cache_dir)

    counts = stored(known.select("digest").distinct().join(cached(), "digest"), "token-counts")
    return known.join(lookup(counts), "digest").select("doc_id", "n_bytes", "n_tokens")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None, cache_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than the context.

    Pass the same ``cache_dir`` again to encode only new texts; without it, the run has a cache of its own.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer, cache_dir or new_work_dir(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
