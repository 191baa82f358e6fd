"""The corpus pipeline: from raw documents to packed training sequences, each stage on what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import jaccard, packing, quality, repeats, rules
from ledgerline.llm.common import stored

#: Scores from which on the classifier keeps a document.
LEAST_SCORE = 0.3
#: Bytes from which on a repeated passage is removed; nearly all passages of over 50 words are as long.
PASSAGE_BYTES = 250


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``kept``."""
    return docs.join(kept.select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)


def classify(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the quality classifier, trained on the labels of ``docs``, takes for good."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return quality.keep_good(docs, quality.train(docs, labels), LEAST_SCORE)


def apply_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the quality rules keep."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return _only(docs, rules.judge(docs, labels).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest ``doc_id``, of each group linked by five-word shingles at similarity 0.8.

    Of rows with one ``doc_id``, which are copies of each other, one stays.
    """
    return _only(docs, jaccard.link(docs, n=5, percent=80).where("component_id = doc_id")).dropDuplicates(["doc_id"])


def drop_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents without the strings of 250 bytes that stand anywhere else too; documents with nothing left go.

    A character that a removed string cuts in two is dropped.
    """
    kept = repeats.remove_repeats(docs, PASSAGE_BYTES).select(F.col("doc_id").alias("_id"), repeats.kept_text().alias("text")).where("text <> ''")
    return docs.drop("text").join(kept, F.col("doc_id") == F.col("_id")).withColumn(
        "n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's pieces with their places in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", classify),
    ("quality rules", apply_rules),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", drop_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result to the shared folder before the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-").lower())
    return docs
