"""Host and path rules for URLs, backed by boosted trees on lexical features.

URLs that no rule fits are judged by gradient-boosted trees over their length,
depth, digit share, entropy, parameters and the record of their host's suffix
among labelled URLs. All of it is built-in column expressions and Spark ML.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.arrays import let

PARTS = r"://([^/?#]*)([^?#]*)"
FEATURES = [
    "n_chars", "host_chars", "depth", "host_labels", "digit_share", "hyphens", "entropy", "n_params",
    "param_chars", "suffix_blocked", "suffix_seen",
]


def host_of(url: Column) -> Column:
    """What follows the first ``://``, ASCII capitals made small; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits, else null.

    A rule ``host/path`` fits its host and all subdomains if the path starts
    with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, rule).otherwise(found)
    return found


def lexical_features(url: Column) -> dict[str, Column]:
    url = F.coalesce(url, F.lit(""))
    host, size = host_of(url), F.greatest(F.length(url), F.lit(1))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)

    def entropy(chars: Column) -> Column:
        shares = F.transform(
            F.array_distinct(chars), lambda c: 1 - F.size(F.array_remove(chars, c)) / F.size(chars)
        )
        return F.aggregate(shares, F.lit(0.0), lambda total, p: total - p * F.log2(p))

    return {
        "n_chars": F.length(url),
        "host_chars": F.length(host),
        "depth": F.regexp_count(path_of(url), F.lit("/[^/]")),
        "host_labels": F.size(F.split(host, r"\.")),
        "digit_share": F.regexp_count(url, F.lit("[0-9]")) / size,
        "hyphens": F.regexp_count(host, F.lit("-")),
        "entropy": F.coalesce(let(F.split(url, ""), entropy), F.lit(0.0)),
        "n_params": F.regexp_count(query, F.lit("[^&]+")),
        "param_chars": F.length(query),
    }


def suffix_of(url: Column) -> Column:
    """The last two labels of the host."""
    return F.substring_index(host_of(url), ".", -2)


@dataclass
class UrlClassifier:
    """Boosted trees with the suffix record that their features need."""

    suffixes: DataFrame
    model: PipelineModel

    def features(self, urls: DataFrame) -> DataFrame:
        """``urls`` (``url``, other columns kept) with the model's inputs."""
        named = reduce(lambda d, f: d.withColumn(*f), lexical_features(F.col("url")).items(), urls)
        joined = named.withColumn("suffix", suffix_of(F.col("url"))).join(self.suffixes, "suffix", "left")
        return joined.na.fill({"suffix_blocked": 0.5, "suffix_seen": 0})

    def blocks(self, urls: DataFrame) -> DataFrame:
        return self.model.transform(self.features(urls))


def train_classifier(labelled: DataFrame, most: int = 10_000, trees: int = 12, depth: int = 4) -> UrlClassifier | None:
    """Fit on at most ``most`` distinct URLs of ``labelled`` (``url``, ``blocked``).

    Which URLs are taken depends on their hash alone. The suffix record counts
    all labelled URLs. Without URLs of both kinds there is no model.
    """
    distinct = (
        labelled.where("url IS NOT NULL AND blocked IS NOT NULL")
        .groupBy("url")
        .agg(F.max(F.col("blocked").cast("double")).alias("blocked"))
    )
    sample = distinct.orderBy(F.xxhash64("url"), "url").limit(most).persist()
    kinds = sample.agg(F.min("blocked"), F.max("blocked")).first()
    if kinds[0] is None or kinds[0] == kinds[1]:
        return None
    suffixes = distinct.groupBy(suffix_of(F.col("url")).alias("suffix")).agg(
        ((F.sum("blocked") + 1) / (F.count(F.lit(1)) + 2)).alias("suffix_blocked"),
        F.log1p(F.count(F.lit(1))).alias("suffix_seen"),
    ).persist()
    shell = UrlClassifier(suffixes, PipelineModel([]))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    rows = assembler.transform(shell.features(sample)).select("features", "blocked").coalesce(1)
    boosted = GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=depth, seed=7).fit(rows)
    shell.model = PipelineModel([assembler, boosted])
    return shell


def judge_urls(pages: DataFrame, rules: dict[str, str], classifier: UrlClassifier | None, key: str = "page_id") -> DataFrame:
    """Host, path, fitting rule and verdict of every row's URL.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. URLs without a rule
    get the classifier's verdict, all of them ``allow`` if there is none. Null
    URLs have an empty host and path and are judged like others; repeated rows
    are judged one by one; other columns are not read.
    """
    urls = pages.select(F.col(key), F.col("url"))
    judged = classifier.blocks(urls) if classifier else urls.withColumn("prediction", F.lit(0.0))
    placed = judged.select(key, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "prediction")
    ruled = placed.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdict = reduce(
        lambda rest, rule: F.when(F.col("rule") == rule, rules[rule]).otherwise(rest),
        rules,
        F.when(F.col("prediction") > 0, "block").otherwise("allow"),
    )
    return ruled.select(key, "host", "path", "rule", verdict.alias("verdict"))
