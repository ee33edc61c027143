"""Find benchmark passages in training documents with a positional inverted index.

The index holds the postings (document, position) of every benchmark word and
is stored once. Each benchmark item is cut into windows of consecutive words,
whose words are ranked by their number of postings. A posting of the rarest word
minus the word's offset in the item gives a diagonal: the position at which the
item would have to start in the document. The lists are then intersected, shifted by
their offsets: first with the next rarest word, which leaves few diagonals, then
with all other words around. Windows all of whose words stand on a diagonal are exact
occurrences; words a little beside it make near ones.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with
A-Z lower-cased. An item with fewer words than a window is one window; an item
or document without words (null, empty, punctuation) matches nothing.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import lookup, read_table
from orderlens.session import stored

WORD_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
# Postings are joined by stretches of so many positions, so that a frequent word of a long document is no large group.
STRETCH = 16


def split_words(text: Column) -> Column:
    """Words of ``text``; an empty string stands before a leading and after a trailing gap."""
    return F.split(F.coalesce(text, F.lit("")), WORD_GAP)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def count_words(parts: Column) -> Column:
    """Number of words in the result of ``split_words``."""
    edges = (F.element_at(parts, 1) == "").cast("int") + ((F.size(parts) > 1) & (F.element_at(parts, -1) == "")).cast("int")
    return (F.size(parts) - edges).cast("long")


def document_key() -> Column:
    """Tells documents apart by id and text, so that rows which share an id or have none keep their own postings."""
    return F.struct("doc_id", F.xxhash64("text").alias("text")).alias("document")


def stretch(position: Column) -> Column:
    return F.floor(position / STRETCH)


def postings(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``document``, ``position`` and ``term`` of every document word in ``vocabulary`` (``word``, ``term``)."""
    rows = documents.select(document_key(), F.posexplode(split_words(F.col("text"))).alias("position", "raw"))
    # Both ways give the same for ASCII words, but lower() is much faster.
    word = F.when(F.octet_length("raw") == F.length("raw"), F.lower("raw")).otherwise(ascii_lower(F.col("raw")))
    return rows.withColumn("word", word).join(lookup(vocabulary), "word").select("document", "position", "term")


def ranked_windows(items: DataFrame, item_terms: DataFrame, index: DataFrame, window: int) -> DataFrame:
    """One row per window of each item, but for windows with a word that no document has.

    ``start`` and ``length`` say where it lies in the item; ``rarest`` and ``second`` are the ``offset`` in the item and
    the ``term`` of its words with the fewest postings (the same word if it has only one).
    """
    counted = item_terms.join(index.groupBy("term").count(), "term", "left")
    word = F.struct("offset", F.coalesce("count", F.lit(0)).alias("count"), "term")
    lined_up = counted.groupBy("item").agg(F.array_sort(F.collect_list(word)).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    cut = lined_up.select("item", "words", F.explode(starts).alias("start"))
    by_count = F.transform(F.slice("words", F.col("start") + 1, window), lambda w: F.struct(w["count"], w["offset"], w["term"]))
    ranked = cut.select("item", "start", F.array_sort(by_count).alias("ranked")).where(F.col("ranked")[0]["count"] > 0)
    return ranked.join(items.select("item", "item_id"), "item").select(
        "item",
        "item_id",
        "start",
        F.size("ranked").alias("length"),
        F.col("ranked")[0].alias("rarest"),
        F.element_at("ranked", F.least(F.size("ranked"), F.lit(2))).alias("second"),
    )


def intersect(wanted: DataFrame, index: DataFrame, slack: int) -> DataFrame:
    """Join ``wanted`` (``document``, ``term``, ``place``) with the term's postings at most ``slack`` words from the place."""
    reach = F.sequence(stretch(F.col("place") - slack), stretch(F.col("place") + slack))
    lists = index.withColumn("stretch", stretch(F.col("position")))
    met = wanted.withColumn("stretch", F.explode(reach)).join(lists, ["document", "term", "stretch"])
    return met.where(F.abs(F.col("position") - F.col("place")) <= slack)


def find_diagonals(index: DataFrame, windows: DataFrame, slack: int) -> DataFrame:
    """Where the two rarest words of a window stand in their places: ``document``, ``item``, ``diagonal``, and the rarest word's ``offset``."""
    anchors = stored(
        windows.select("item", "rarest.offset", "rarest.term", F.struct("second.offset", "second.term").alias("second")).distinct(),
        "benchmark-anchors",
    )
    found = index.join(lookup(anchors), "term").withColumn("diagonal", F.col("position") - F.col("offset"))
    place = F.col("diagonal") + F.col("second.offset")
    wanted = found.select("document", "item", "diagonal", "offset", F.col("second.term").alias("term"), place.alias("place"))
    seconds = index.join(lookup(anchors.select("second.term").distinct()), "term", "left_semi")
    return intersect(wanted, seconds, slack).select("document", "item", "diagonal", "offset").distinct()


def find_windows(documents: DataFrame, benchmark: DataFrame, window: int, slack: int) -> DataFrame:
    """Near and exact occurrences of windows: ``document``, ``item_id``, ``position``, ``length``, ``is_exact``."""
    words = F.filter(split_words(ascii_lower(F.col("text"))), lambda w: w != "")
    items = benchmark.select("item_id", words.alias("words")).where(F.size("words") > 0)
    items = stored(items.withColumn("item", F.monotonically_increasing_id()), "benchmark-items")
    placed = items.select("item", F.posexplode("words").alias("offset", "word"))
    vocabulary = stored(
        placed.select("word").distinct().withColumn("term", F.monotonically_increasing_id()), "benchmark-vocabulary"
    )
    item_terms = stored(placed.join(vocabulary, "word").select("item", "offset", "term"), "benchmark-terms")
    index = stored(postings(documents, vocabulary), "benchmark-postings")
    windows = stored(ranked_windows(items, item_terms, index, window), "benchmark-windows")
    diagonals = stored(find_diagonals(index, windows, slack), "benchmark-diagonals")

    around = diagonals.join(lookup(item_terms.withColumnRenamed("offset", "at")), "item").where(
        F.abs(F.col("at") - F.col("offset")) < window
    )
    wanted = around.select("document", "item", "diagonal", "at", "term", (F.col("diagonal") + F.col("at")).alias("place")).distinct()
    touched = index.join(lookup(stored(diagonals.select("document").distinct(), "touched-documents")), "document", "left_semi")
    standing = intersect(wanted, touched, slack).groupBy("document", "item", "diagonal").agg(
        F.collect_set(F.when(F.col("position") == F.col("place"), F.col("at"))).alias("exact"), F.collect_set("at").alias("near")
    )

    offsets = F.sequence("start", F.col("start") + F.col("length") - 1)
    is_near = F.array_contains("exact", F.col("rarest.offset")) & (F.size(F.array_except(offsets, "near")) == 0)
    return standing.join(lookup(windows), "item").where(is_near).select(
        "document",
        "item_id",
        (F.col("diagonal") + F.col("start")).alias("position"),
        "length",
        (F.size(F.array_except(offsets, "exact")) == 0).alias("is_exact"),
    )


def find_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slack: int = 2
) -> DataFrame:
    """Exact and near occurrences of benchmark windows in every document.

    Returns one row per document row: ``doc_id``, ``n_words``, ``n_hit``
    (words inside an exact occurrence), ``items`` (sorted ids, as text, of the
    items with an exact occurrence) and ``near_items`` (number of items with a
    window whose words all stand at most ``slack`` words away from their place,
    measured from the window's rarest word; exact occurrences included). Items
    without id count as hits but are in no list.
    """
    found = stored(find_windows(documents, benchmark, window, slack), "benchmark-matches")
    covered = F.explode(F.sequence("position", F.col("position") + F.col("length") - 1))
    hits = found.where("is_exact").select("document", covered.alias("word")).distinct().groupBy("document").agg(F.count("word").alias("n_hit"))
    of_items = found.groupBy("document").agg(
        F.array_sort(F.collect_set(F.when(F.col("is_exact"), F.col("item_id").cast("string")))).alias("items"),
        F.size(F.collect_set("item_id")).cast("long").alias("near_items"),
    )
    summary = of_items.join(hits, "document", "left")
    counted = documents.select("doc_id", document_key(), count_words(split_words(F.col("text"))).alias("n_words"))
    return counted.join(summary, "document", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("near_items", F.lit(0)).alias("near_items"),
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, words inside benchmark windows, and a digest of the items found in it."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "near_items",
    )
