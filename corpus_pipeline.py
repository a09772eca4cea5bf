"""Prepare a document table for training: stages that each take the documents the last one kept.

Every stage takes (spark, docs, folder of input tables) and returns the documents that go on, with their columns;
the last returns their places in training sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_kb.llm import decontamination, language_id, line_dedup, packing, shingle_join
from capacity_kb.llm.text import stored
from capacity_kb.sources import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter, whose language can't be told; the others get the predicted language.

    Where no document is labelled, there is nothing to learn from and all stay as they are.
    """
    model = language_id.fit_languages(docs.where(~language_id.held_out()))
    if not model.languages:
        return docs
    return language_id.label_languages(docs, model)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document has."""
    return line_dedup.drop_repeated_lines(docs)


def _id() -> Column:
    """A document's id; without one, a number from its text, so that each such row is judged by itself."""
    return F.coalesce(F.col("doc_id"), F.shiftrightunsigned(F.xxhash64("text"), 1))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    dropped = dropped.select(F.col("doc_id").alias("dropped")).distinct()
    return docs.join(dropped, _id() == F.col("dropped"), "left_anti")


def one_of_each_kind(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are linked by nearly equal texts, keep the one with the smallest id.

    Rows that share an id stay or go together, and so do equal texts without one.
    """
    return _without(docs, shingle_join.linked_documents(docs.withColumn("doc_id", _id())).where("component_id != doc_id"))


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark. Rows that share an id stay or go together."""
    return _without(docs, decontamination.find_leaks(docs.withColumn("doc_id", _id()), read_table(spark, sf_dir, "benchmark")))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of equal length."""
    return packing.pack_sequences(docs)


STAGES = [
    ("language ID", known_language),
    ("line dedup", unrepeated_lines),
    ("near duplicates", one_of_each_kind),
    ("decontamination", uncontaminated),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result but the last is written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
