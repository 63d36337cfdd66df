"""Ready-made entry points: each applies one operator to its whole table in a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partmend.llm import (
    embedding_forest,
    license_scan,
    personal_data,
    quality,
    secret_scan,
    segmentation,
    sequence_packing,
    shingle_join,
    source_mix,
    vector_search,
)
from partmend.sources.tables import read_table


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    return quality.scored(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def source_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix with balanced sources takes from every document."""
    return source_mix.mix_report(read_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return shingle_join.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def sampled_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different SentencePiece segmentations of every document."""
    return segmentation.segmented(read_table(spark, tables_dir, "documents"), segmentation.read_vocabulary())


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, also in encoded passages."""
    return secret_scan.secret_report(read_table(spark, tables_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embedding_forest.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.document_licences(read_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return vector_search.nearest(read_table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_report(read_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's token pieces in sequences of 2048 tokens."""
    slots = sequence_packing.packed(read_table(spark, tables_dir, "documents"), sequence_packing.read_tokenizer())
    return sequence_packing.packing_report(slots)
