"""From raw documents to piece sequences for training, in five stages.

Each stage takes what its predecessor kept.  Its result is written as Parquet
and read back before the next stage starts, so a lost executor costs at most
part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partmend.llm import quality, secret_scan, segmentation, shingle_join, source_mix
from partmend.llm.tables import stored
from partmend.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return quality.good_documents(docs, model)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group."""
    return shingle_join.without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the secrets inside texts; every document stays."""
    return secret_scan.redact_secrets(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source has its share of all words."""
    return source_mix.mixed(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled piece sequences of every document."""
    return segmentation.segmented(docs, segmentation.read_vocabulary())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("source mix", balance_sources),
    ("segmentation", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return STAGES[-1][1](spark, docs, sf_dir)
