"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it left and works on all of
them; ``run`` applies the stages in order to the documents of a corpus folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import credentials, near_duplicates, packing, quality, repeats
from tickerlake.llm.jobs import read_table, read_tokenizer
from tickerlake.llm.stored import stored


def with_text(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is one, to match a new ``text``."""
    kinds = dict(docs.dtypes)
    return docs.withColumn("n_chars", F.length("text").cast(kinds["n_chars"])) if "n_chars" in kinds else docs


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the rules or the likelihood ratio reject."""
    return quality.keep_good(docs, quality.trusted_documents(read_table(spark, folder, "labels")))


def near_duplicate_join(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    links = near_duplicates.near_duplicates(docs)
    return docs.join(links.where("doc_id <> class_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that earlier documents hold; a character cut in half is replaced."""
    cut = repeats.remove_repeats(docs.select("doc_id", "text", F.struct("*").alias("document")))
    text = F.when(F.col("n_removed") > 0, F.make_valid_utf8(F.col("kept").cast("string"))).otherwise(F.col("text"))
    return with_text(cut.select(F.col("document").withField("text", text).alias("document")).select("document.*"))


def secret_scan(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets."""
    return with_text(credentials.mask_secrets(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the tokens of each document into sequences of power-of-two length."""
    return packing.pack(docs, read_tokenizer("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_join),
    ("repeated passages", repeated_passages),
    ("secret scan", secret_scan),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each written before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
