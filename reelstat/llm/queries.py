"""The operators applied to a folder of Parquet tables (``documents``, ``labels``, ``pages``).

Every function takes ``(spark, folder)`` and returns one row per document or page (packing:
per piece; phrases: per phrase) of the whole table. The tokenizer vocabulary is ``byte_bpe_50k.json`` in the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import bpe, collocations, exact_dedup, language, outliers, packing, perplexity, simhash, token_counts, toxicity, url_filter, warc
from reelstat.sources.tables import read_table

TOXIC_FROM = 0.7
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a row is kept out of training, by the CRC-32 of its id's text."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from documents with a known one."""
    docs = read_table(spark, folder, "documents")
    unseen = held_out("doc_id", 4, 2)
    found = language.identify(docs.select("doc_id", "text"), docs.filter(~unseen), into="found")
    return found.select("doc_id", unseen.alias("held_out"), "found.lang_pred", "found.score", "found.bits_per_byte")


def toxicity_examples(documents: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    labels = read_table(spark, folder, "labels").filter(~held_out("doc_id", 3, 1))
    return toxicity.labelled_sample(documents, labels, "doc_id", "toxic")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from its labelled part."""
    docs = read_table(spark, folder, "documents")
    scored = toxicity.score_texts(docs.select("doc_id", "text"), toxicity_examples(docs, spark, folder), into="score")
    return scored.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    return exact_dedup.copy_groups(read_table(spark, folder, "documents"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), vocabulary_path())


def document_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    return bpe.encode_and_decode(read_table(spark, folder, "documents"), vocabulary_path())


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it has more than 512 tokens."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), vocabulary_path())


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of every language."""
    return collocations.mine_collocations(read_table(spark, folder, "documents")).withColumnRenamed("language", "lang")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled as good."""
    trusted = read_table(spark, folder, "labels").filter("quality = 1")
    return perplexity.judge_quality(read_table(spark, folder, "documents"), trusted)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as a WARC record, written to sharded archives and read back."""
    return warc.archive_and_read(read_table(spark, folder, "pages"))


def document_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether they are usual for its language and source."""
    return outliers.judge_texts(read_table(spark, folder, "documents"))


def page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)
