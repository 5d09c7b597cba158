"""The operators applied to the tables of a corpus folder.

Each job takes the session and a folder with ``documents``, ``pages`` or
``embeddings`` as Parquet datasets, works on the whole table and returns one
compact row per document, page, piece or neighbour. Tokenizer files come from
the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import (
    articles,
    byte_pairs,
    collocations,
    credentials,
    filter_audit,
    language_model,
    licences,
    near_duplicates,
    neighbours,
    packing,
    quality,
    repeats,
    url_filter,
)

# Decisions made by hand; the classifier judges the URLs that none covers.
URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
# Host names by which the classifier learns: unwanted by words that say so
# anywhere or by shorter ones between dots and hyphens, wanted by the latter.
UNWANTED_HOSTS = (
    r"spam|pills|casino|porn|xxx|viagra|free-?money|(?:^|[.-])(?:ads?|adserver|adults?|bets?|betting|poker|sex"
    r"|track|trackers?|tracking)[0-9]*(?:[.-]|$)"
)
WANTED_HOSTS = r"(?:^|[.-])(?:blog|docs|edu|gov|journal|library|museum|news|wiki)(?:[.-]|$)"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def read_tokenizer(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, and how well its best match covers a licence."""
    found = licences.scan_licences(read_table(spark, folder, "documents"))

    def labels(*found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*[f["label"] for f in found]))), ",")

    covered = F.coalesce(F.array_max("texts.covered"), F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        labels(F.col("phrases")).alias("base_labels"),
        labels(F.col("phrases"), F.col("texts")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(covered).alias("score"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts, likelihood-ratio score and verdict of every document."""
    trusted = quality.trusted_documents(read_table(spark, folder, "labels"))
    return quality.judge_quality(read_table(spark, folder, "documents"), trusted)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, as ``kind:start:stop`` lists."""
    found = credentials.find_secrets(read_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    strong = F.filter("spans", lambda s: s["kind"] != "linked")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(strong), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def blocked_label(url: Column) -> Column:
    """Whether the classifier should learn to block ``url``; null if nothing decides.

    Words in the host decide first, then rules. A rule that blocks some paths of
    a host says nothing about the others, which the classifier will judge.
    """
    host = url_filter.host_of(url)
    rule = url_filter.fitting_rule(host, url_filter.path_of(url), URL_RULES)
    allowed = [r for r, verdict in URL_RULES.items() if verdict == "allow"]
    whole_hosts = [r for r, verdict in URL_RULES.items() if verdict == "block" and r.endswith("/") and r.count("/") == 1]
    return (
        F.when(host.rlike(UNWANTED_HOSTS), True)
        .when(rule.isin(allowed), False)
        .when(rule.isin(whole_hosts), True)
        .when(rule.isNull() & host.rlike(WANTED_HOSTS), False)
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL.

    The classifier learns from URLs that rules or words in the host decide.
    """
    pages = read_table(spark, folder, "pages")
    classifier = url_filter.train_classifier(pages.select("url", blocked_label(F.col("url")).alias("blocked")))
    return url_filter.judge_urls(pages, URL_RULES, classifier)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into training sequences of power-of-two length."""
    pieces = packing.pack(read_table(spark, folder, "documents"), read_tokenizer("word_bpe_49k.json"), end_id=2)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.col("checksum").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "bucket",
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    ranks = read_tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = byte_pairs.encode(read_table(spark, folder, "documents"), ranks, decoded=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest embeddings to every hundredth one, searched among all."""
    vectors = neighbours.usable_vectors(read_table(spark, folder, "embeddings"))
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every text; a fifth of the documents is not learnt from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return language_model.score_texts(read_table(spark, folder, "documents"), held_out)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages of 50 bytes that earlier ones hold."""
    kept = repeats.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without what surrounds it."""
    found = articles.extract_articles(read_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source, in every order they can run in."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most telling phrases of each language."""
    return collocations.collocations(read_table(spark, folder, "documents"))
