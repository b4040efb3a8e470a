"""From raw documents to packed training sequences.

Each stage takes the session, the documents left by the stage before and the folder of input
tables. Every result is stored as Parquet and read again, so a stage starts from finished work.
All stages but the last return documents with the columns they came with, whatever these are named,
and an empty table for an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.llm import language_id, ngram_join, packing, quality_rules, substring_dedup
from stratalake.llm.common import read_corpus, saved

USED = ("doc_id", "text", "lang", "n_chars")


def shielded(docs: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with columns that no stage uses under neutral names, so that none can clash with what
    a stage adds, and a function that selects the columns of ``docs`` again under their own names."""
    names = [c if c in USED else f"_column_{i}" for i, c in enumerate(docs.columns)]
    return docs.toDF(*names), lambda df: df.select(*(F.col(n).alias(c) for n, c in zip(names, docs.columns)))


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told: not those without a letter, nor those for which
    the network finds no language more likely than all others together."""
    docs, restored = shielded(docs)
    network = language_id.fit_languages(docs)
    if network is None:
        return restored(docs)  # nothing to learn from, so nothing to reject by
    return restored(language_id.identify(docs, network).where(
        (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("lang_score") >= 0.5)))


def well_written(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs certified on the labelled ones. Those
    without text fail."""
    docs, restored = shielded(docs)
    measured = saved(quality_rules.measured(docs), "measured-documents")
    return restored(quality_rules.judged(measured, read_corpus(spark, folder, "labels")).where("kept"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id. Documents
    without an id stay."""
    docs, restored = shielded(docs)
    links = ngram_join.link_documents(docs)
    copies = links.where("doc_id <> component_id").select(F.col("doc_id").alias("_copy")).distinct()
    return restored(docs.join(copies, F.col("doc_id") == F.col("_copy"), "left_anti"))


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones hold too; those left empty go."""
    docs, restored = shielded(docs)
    cut = substring_dedup.remove_repeats(docs).where("n_words > n_removed")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return restored(cut)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents in training sequences of 1024 tokens; a null text counts as empty."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", identified),
    ("quality rules", well_written),
    ("n-gram Jaccard join", one_of_each),
    ("substring deduplication", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``."""
    docs = read_corpus(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return docs
