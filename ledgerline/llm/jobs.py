"""One ``(spark, tables_dir)`` entry point per corpus operator, with its standard parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import centroids, context, encoding, fingerprints, html, jaccard, licenses, packing, quality, repeats, rules, spelling, toxicity


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    done = encoding.encode(_table(spark, tables_dir, "documents"))
    return done.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 4096 tokens."""
    return packing.pack(_table(spark, tables_dir, "documents"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html.extract(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text counts and the verdict of the quality rules."""
    return rules.judge(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, beside those of the next document and of a half-replaced text.

    The edited text keeps the first half of the document and goes on with the
    beginning of the next document in descending order of ``doc_id``.
    """
    docs = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = fingerprints.with_next(docs, "doc_id", {"text": "next_text"})
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.left("text", n - half), F.left("next_text", half))
    docs = docs.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "text", "next_text")
    for text, name in (("text", "fingerprint"), ("next_text", "next_fingerprint"), ("edited", "edited_fingerprint")):
        docs = fingerprints.with_fingerprint(docs, text, name)
    return docs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       fingerprints.spelled(F.col("fingerprint")).alias("fingerprint"),
                       fingerprints.spelled(F.col("edited_fingerprint")).alias("edited_fingerprint"),
                       fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                       fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def link_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to, from 4-word shingles at similarity 0.85."""
    return jaccard.link(_table(spark, tables_dir, "documents"))


def _remainder(divisor: int):
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned from four fifths of the labels; the other fifth is held out."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    scored = quality.score(docs, quality.train(docs, labels.where(_remainder(5) != 0)))
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that stand anywhere else too."""
    done = repeats.remove_repeats(_table(spark, tables_dir, "documents"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), repeats.kept_text().alias("text"))


def score_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language-model score, learned from nine tenths of the documents."""
    return context.score(_table(spark, tables_dir, "documents"), _remainder(10) != 0)


def scan_document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in every document."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def group_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of all documents with their more common spellings; one run in 97 is misspelt on purpose."""
    return spelling.group_variants(spelling.count_words(_table(spark, tables_dir, "documents"), drop_one_in=97))


def cluster_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's cluster among 16 and its distance to the centroid, after three rounds."""
    done = centroids.cluster(_table(spark, tables_dir, "embeddings"))
    return done.withColumn("centroid_sha256", F.sha2("centroid", 256)).drop("centroid")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from three quarters of the labels; the other quarter is held out."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    scored = toxicity.score(docs, toxicity.train(docs, labels.where(_remainder(4) != 2)))
    return scored.select("doc_id", (_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
