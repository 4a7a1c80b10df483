"""Prepares a training corpus from ``documents``, one stored stage after the other.

Every stage takes (spark, docs, folder) and works on all documents that the stage before it
kept. ``folder`` holds the tables ``labels`` and ``benchmark``. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marklake.llm import decontamination, line_dedup, mixing, near_duplicates, quality
from marklake.sources.tables import read_table
from marklake.workspace import stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality model rejects; a third of the labels stays unseen."""
    labels = read_table(spark, folder, "labels").where(~quality.held_out("doc_id"))
    return quality.keep_good_documents(docs, labels)


def documents_without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of earlier documents; a document with nothing else goes."""
    cut = line_dedup.drop_repeated_lines(docs)
    kept = cut.where((F.col("n_lines_deleted") == 0) | (F.col("text") != ""))
    n_chars = F.when(F.col("n_lines_deleted") == 0, F.col("n_chars")).otherwise(F.length("text").cast("bigint"))
    return kept.withColumn("n_chars", n_chars).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of every group of near duplicates; rows that repeat an id are one."""
    groups = near_duplicates.near_duplicate_groups(docs)
    extra = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(stored(extra, "near-duplicates"), "doc_id", "left_anti").select(docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that repeat benchmark passages, with all rows of their id."""
    found = decontamination.find_contamination(docs, read_table(spark, folder, "benchmark"))
    bad = found.where("contaminated").select("doc_id").distinct()
    return docs.join(stored(bad, "decontamination"), "doc_id", "left_anti").select(docs.columns)


def mixed_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, better ones first, with the number of words taken of each.

    Few bad documents are left to learn from by now, so the quality model is learnt from the
    table ``documents``. Texts are scored by SQL expressions, like all else in the mix.
    """
    features = quality.add_features(read_table(spark, folder, "documents")).select("doc_id", *quality.FEATURES)
    labels = read_table(spark, folder, "labels").where(~quality.held_out("doc_id"))
    model = quality.train_quality_model(features, labels)
    scored = quality.add_features(docs).withColumn("quality_score", model.score_column())
    scored = stored(scored.select(*docs.columns, "quality_score"), "corpus-pipeline")
    return mixing.take_mix(scored, quality=F.greatest("quality_score", F.lit(0.01)))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", documents_without_repeats),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", clean_documents),
    ("mixing sources to target weights", mixed_corpus),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is stored and read again."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus-pipeline")
    return docs
