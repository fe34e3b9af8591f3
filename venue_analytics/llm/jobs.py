"""Corpus jobs: each applies one operator to the whole ``documents`` table under a data folder.

Jobs that need a tokenizer read its file from a folder, by default the one
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.llm.decontaminate import contamination
from venue_analytics.llm.licenses import license_labels
from venue_analytics.llm.mixing import mixed_sizes
from venue_analytics.llm.phrases import phrases
from venue_analytics.llm.quality_model import learn_quality, quality_score
from venue_analytics.llm.quality_rules import quality_verdicts
from venue_analytics.llm.repeats import without_repeats
from venue_analytics.llm.shards import assign_shards, text_metadata
from venue_analytics.llm.simhash import near_duplicates
from venue_analytics.llm.token_counts import token_count
from venue_analytics.llm.token_files import read_token_files, write_token_files
from venue_analytics.session import new_work_dir

SHARDS = 40
KEEP_SCORE = 0.3
MAX_TOKENS = 4096
HOLD_OUT_EVERY = 5
END_ID = 0


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a fifth of the labelled ones (by id) is held out from learning."""
    docs = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HOLD_OUT_EVERY == 0
    model = learn_quality(docs, read(spark, data_dir, "labels").where(~held_out))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in a benchmark passage, and a digest of the items they come from."""
    found = contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, posterior quality and verdict of the quality rules for every document."""
    verdicts = quality_verdicts(read(spark, data_dir, "documents"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept", "quality")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(read(spark, data_dir, "documents"))


def shard_by_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of 40 shards of near equal bytes."""
    docs = read(spark, data_dir, "documents")
    placed = assign_shards(docs, text_metadata(F.col("text"), F.col("lang"), F.col("source")), shards=SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices found in every document."""
    found = license_labels(read(spark, data_dir, "documents"))
    return found.withColumnsRenamed({"n_phrases": "n_base", "phrase_labels": "base_labels"})


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document in the 32k piece vocabulary."""
    counted = read(spark, data_dir, "documents").select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer_file("piece_bpe_32k.model")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files in the shared work folder and read them back."""
    folder = new_work_dir(spark, "token-files")
    manifest = write_token_files(read(spark, data_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"), END_ID)
    return read_token_files(manifest, folder)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all sources by weight takes of every document."""
    return mixed_sizes(read(spark, data_dir, "documents"))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most."""
    return phrases(read(spark, data_dir, "documents"))


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that start elsewhere too."""
    cut = without_repeats(read(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))
