"""Prepare a corpus for training: filter, de-duplicate, decontaminate, mix and tokenize.

Each stage takes the documents that the stage before it kept and returns a
DataFrame, which is written as Parquet and read again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venue_analytics.llm.decontaminate import drop_contaminated
from venue_analytics.llm.jobs import END_ID, read, tokenizer_file
from venue_analytics.llm.mixing import draw
from venue_analytics.llm.quality_rules import keep_good
from venue_analytics.llm.simhash import keep_one_each
from venue_analytics.llm.token_files import read_token_files, write_token_files
from venue_analytics.session import new_work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one document of each near-duplicate group."""
    return keep_one_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents, some repeatedly, so that sources reach their target weights."""
    return draw(docs)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token files; one row per document with its place in them."""
    folder = new_work_dir(spark, "token-files")
    return read_token_files(write_token_files(docs, folder, tokenizer_file("byte_bpe_50k.json"), END_ID), folder)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("token_files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under ``sf_dir``."""
    folder = new_work_dir(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
