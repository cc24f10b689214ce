"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and is written as Parquet before
the next one starts, so that a stage can be run again on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import exact_dedup, language, packing, queries, simhash, toxicity
from reelstat.session import write_once
from reelstat.sources.tables import read_table

# Eight bits store any byte: a text that costs more is not written in a learned language.
MOST_BITS_PER_BYTE = 8.0


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column is called so."""
    while name.lower() in map(str.lower, docs.columns):
        name = f"_{name}"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more. Null and empty texts have a score too."""
    score = unused_name(docs, "toxicity")
    scored = toxicity.score_texts(docs, queries.toxicity_examples(docs, spark, folder), into=score)
    return scored.filter(F.col(score) < queries.TOXIC_FROM).select(docs.columns)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those that no learned language can compress.

    Without any document of a known language there is nothing to learn, and all stay.
    """
    examples = docs.filter(~queries.held_out("doc_id", 4, 2)).filter("lang is not null and text != ''")
    if examples.isEmpty():
        return docs
    name = unused_name(docs, "language")
    found = language.identify(docs, examples, into=name)
    known = (F.col(f"{name}.lang_pred") != language.UNKNOWN) & (F.col(f"{name}.bits_per_byte") <= MOST_BITS_PER_BYTE)
    return found.filter(known).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack_documents(docs, queries.vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("language identification", drop_unknown_language),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
