"""Allow or block web pages by their URL: listed rules first, then gradient-boosted trees.

A rule names a host (with all its subdomains) and the beginning of a path; the longest rule
that fits decides. URLs without a rule are judged by trees that were trained on labelled URLs (those of
``url_examples``, if the caller has none) and see lexical features only: lengths, depth, hyphens of the host, share of digits, character entropy, numbers of
parameters, and how often labelled URLs with the same host suffix were blocked.

A null URL, or one without ``://``, has an empty host and path and is judged by
the trees like any other. Without labels of both kinds, the only label seen, or else allow, is the verdict.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from orderlens.llm.storage import lookup, read_table
from orderlens.llm.url_examples import labelled_urls
from orderlens.session import stored

Rule = tuple[str, str]

#: Verdict and rule (host and beginning of the path).
RULES: Sequence[Rule] = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
# The trees are fitted on about so many labelled URLs, chosen by a hash.
TRAINING_ROWS = 50_000
TREES = 12
DEPTH = 3
# A suffix counts as if this many more URLs with the overall share of blocked ones had been seen.
PRIOR_WEIGHT = 20


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    return ascii_lower(F.regexp_extract(rest, r"^([^/?#]*)", 1)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does."""
    rule = verdict = F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        name, _, begin = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{begin}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _entropy(text: str) -> float:
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())


@F.pandas_udf(DoubleType())
def entropy(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Bits per character of each text."""
    for texts in batches:
        yield texts.map(_entropy).astype("float64")


def with_features(urls: DataFrame, suffix_rates: DataFrame, overall: float) -> DataFrame:
    """Add ``features``; ``urls`` has ``url``, ``host`` and ``path``."""
    url = F.coalesce("url", F.lit(""))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    numbers = [
        F.length(url),
        F.length("host"),
        F.length("path"),
        F.size(F.split("host", r"\.")),
        F.size(F.split("host", "-")),
        F.size(F.split("path", "/")),
        F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(F.length(url), F.lit(1)),
        F.length(F.regexp_replace(url, "[A-Za-z0-9]", "")),
        entropy(url),
        F.when(query == "", 0).otherwise(F.size(F.split(query, "&"))),
        F.coalesce("blocked_share", F.lit(overall)),
    ]
    joined = urls.withColumn("suffix", host_suffix(F.col("host"))).join(lookup(suffix_rates), "suffix", "left")
    features = array_to_vector(F.array(*[n.cast("double") for n in numbers]))
    return joined.withColumn("features", features).drop("suffix", "blocked_share")


def host_suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def judge_urls(urls: DataFrame, labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Add ``judged`` (allow or block, by the trees) to every row of ``urls``.

    Both tables have ``url``, ``host`` and ``path``; ``labelled`` also has ``verdict``.
    """
    blocked = (F.col("verdict") == "block").cast("double")
    labelled = labelled.select("url", "host", "path", blocked.alias("label"))
    by_suffix = stored(
        labelled.groupBy(host_suffix(F.col("host")).alias("suffix")).agg(F.sum("label").alias("n"), F.count("label").alias("of")),
        "url-suffixes",
    )
    totals = by_suffix.agg(F.coalesce(F.sum("n"), F.lit(0.0)), F.coalesce(F.sum("of"), F.lit(0))).first()
    n, of = totals[0], totals[1]
    if not 0 < n < of:
        return urls.withColumn("judged", F.lit("block" if n else "allow"))
    overall = n / of
    share = (F.col("n") + PRIOR_WEIGHT * overall) / (F.col("of") + PRIOR_WEIGHT)
    rates = by_suffix.select("suffix", share.alias("blocked_share"))
    luck = F.pmod(F.xxhash64("url"), F.lit(1 << 20))
    sample = labelled.where(luck < int(min(1.0, training_rows / of) * (1 << 20)))
    training = stored(with_features(sample, rates, overall).select("features", "label"), "labelled-urls")
    kinds = [r[0] for r in training.select("label").distinct().collect()]
    if len(kinds) < 2:
        return urls.withColumn("judged", F.lit("block" if 1.0 in kinds else "allow"))
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=3).fit(training)
    judged = model.transform(with_features(urls, rates, overall))
    verdict = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return judged.withColumn("judged", verdict).drop("features", "rawPrediction", "probability", "prediction")


def filter_pages(pages: DataFrame, rules: Sequence[Rule] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``labelled`` has ``url`` and ``verdict``. Without it, the made-up examples of ``url_examples`` teach the trees.
    """
    if labelled is None:
        labelled = pages.sparkSession.createDataFrame(labelled_urls(), "url string, verdict string")

    def parsed(table: DataFrame) -> DataFrame:
        host, path = url_parts(F.coalesce("url", F.lit("")))
        return table.withColumns({"host": host, "path": path})

    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = parsed(pages.select("page_id", "url")).withColumns({"rule": rule, "verdict": verdict})
    judged = judge_urls(ruled, parsed(labelled.select("url", "verdict")))
    return judged.select(
        "page_id", "url", "host", "path", "rule", F.coalesce("verdict", "judged").alias("verdict")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    return filter_pages(read_table(spark, data_dir, "pages")).drop("url")
