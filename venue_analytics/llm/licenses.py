"""Find license texts in documents by diagonal voting.

Every run of two words in a document is looked up among the runs of the
license texts.  A hit at document position p and license position t lies on
the diagonal p - t: all hits of one copy share it.  Hits vote for their
diagonal, neighbouring diagonals (a copy with a word added or left out) are
merged, and a merged span counts when it holds enough of the license text,
with the words that tell the license from its relatives.
Runs are compared as words, not only as hashes, so a phrase whose runs all
vote for one diagonal stands there word for word.

Rows: NULL or empty texts have no spans; repeated rows get the same result
each; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venue_analytics.llm.words import BARE_WORD_ANY_CASE, bare_words, gram_hash

RUN_WORDS = 2
MAX_SHIFT = 2
MIN_SHARE = 0.75

# Short phrases that count wherever they stand word for word, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Opening sentences and customary notices of common licenses, with their labels.
NOTICES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd",
    "This work is licensed under the GNU General Public License": "gpl-notice",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation": "gpl-notice",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This work is licensed under a Creative Commons Attribution": "cc-notice",
    "Licensed under CC BY-NC": "cc-by-nc",
}

# Pairs of words that tell a license from its relatives (CC BY-SA, the Lesser GPL, the Eclipse Public License):
# a copy of a notice that has such a pair counts only with it.
TELLING = ("BY-NC", "GNU General", "Mozilla Public", "Creative Commons")


def license_runs(spark: SparkSession, phrases: Mapping[str, str], notices: Mapping[str, str],
                 telling: Collection[str] = TELLING) -> DataFrame:
    """Every run of two words of the given texts: run, offset, and the text's label, number of words, kind and telling offsets."""
    texts = [(text, label, kind) for kind, group in (("phrase", phrases), ("notice", notices))
             for text, label in group.items()]
    rows = F.array(*[F.struct(F.lit(t).alias("text"), F.lit(la).alias("label"), F.lit(k).alias("kind"))
                     for t, la, k in texts])
    words = (spark.range(1).select(F.posexplode(rows).alias("license", "t"))
             .select("license", "t.label", "t.kind", bare_words(F.col("t.text")).alias("license_words")))
    pairs = F.array(*[bare_words(F.lit(t)) for t in telling]) if telling else F.array().cast("array<array<string>>")
    offsets = F.sequence(F.lit(0), F.size("license_words") - RUN_WORDS)
    runs = (words.withColumn("telling", F.filter(offsets, lambda o: F.array_contains(
                pairs, F.slice("license_words", o + 1, F.lit(RUN_WORDS)))))
            .withColumn("offset", F.explode(offsets)))
    return runs.select("license", "label", "kind", F.size("license_words").alias("length"), "telling", "offset",
                       F.slice("license_words", F.col("offset") + 1, F.lit(RUN_WORDS)).alias("run"),
                       gram_hash(F.col("license_words"), F.col("offset"), RUN_WORDS).alias("run_hash"))


def license_spans(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES,
                  id_col: str = "doc_id", text_col: str = "text", telling: Collection[str] = TELLING) -> DataFrame:
    """Verified spans: doc_id, text_key, label, kind, start and end word, and share of the license text found."""
    # one row per word of the license texts above or given by the caller: always small enough to broadcast
    runs = F.broadcast(license_runs(docs.sparkSession, phrases, notices, telling))
    words = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
                        bare_words(F.col(text_col)).alias("words"))
    placed = (words.select("*", F.posexplode_outer("words").alias("position", "_word"))
              .withColumn("run_hash", gram_hash(F.col("words"), F.col("position"), RUN_WORDS)))
    hits = placed.join(runs, "run_hash").where(F.slice("words", F.col("position") + 1, F.lit(RUN_WORDS)) == F.col("run"))
    text = ["doc_id", "text_key", "license", "label", "kind", "length", "telling"]
    diagonals = (hits.groupBy(*text, (F.col("position") - F.col("offset")).alias("diagonal"))
                 .agg(F.min("position").alias("start"), (F.max("position") + RUN_WORDS).alias("end"),
                      F.collect_set("offset").alias("offsets")))
    in_order = Window.partitionBy("doc_id", "text_key", "license").orderBy("diagonal")
    # a text that stands word for word needs no neighbours, and stray repeats beside it must not stretch it; phrases must do so
    whole = F.size("offsets") == F.col("length") - RUN_WORDS + 1
    apart = ((F.col("kind") == "phrase") | whole | F.lag(whole).over(in_order)
             | (F.col("diagonal") - F.lag("diagonal").over(in_order) > MAX_SHIFT))
    merged = (diagonals.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("span", F.sum("new").over(in_order))
              .groupBy(*text, "span").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                          F.sum(F.size("offsets")).alias("votes"),
                                          F.flatten(F.collect_list("offsets")).alias("offsets")))
    share = F.least(F.col("votes") / (F.col("length") - RUN_WORDS + 1), F.lit(1.0))
    told = F.size(F.array_except("telling", "offsets")) == 0
    verified = merged.withColumn("share", share).where(told & (
        F.when(F.col("kind") == "phrase", F.col("share") == 1).otherwise(
            (F.col("share") >= MIN_SHARE) & (F.col("end") - F.col("start") <= F.col("length") + 2 * MAX_SHIFT))))
    return verified.select("doc_id", "text_key", "label", "kind", "start", "end", "share")


def license_labels(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES,
                   id_col: str = "doc_id", text_col: str = "text", telling: Collection[str] = TELLING) -> DataFrame:
    """Per document: doc_id, n_words, n_phrases with first_word and last_word, phrase_labels, labels and score.

    The score is the largest share of a license text that was found, 0 without any.
    """
    spans = license_spans(docs, phrases, notices, id_col, text_col, telling)
    phrase = F.col("kind") == "phrase"
    joined = {name: F.array_join(F.array_sort(F.collect_set(label)), ",").alias(name)
              for name, label in (("phrase_labels", F.when(phrase, F.col("label"))), ("labels", F.col("label")))}
    found = spans.groupBy("doc_id", "text_key").agg(
        F.count_if(phrase).alias("n_phrases"), F.min(F.when(phrase, F.col("start"))).alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).alias("last_word"), *joined.values(), F.max("share").alias("score")
    ).select(F.struct("*").alias("f"))
    words = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
                        F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(BARE_WORD_ANY_CASE)).cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("text_key") == F.col("f.text_key"))
    return words.join(found, same, "left").select(
        "doc_id", "n_words", F.coalesce("f.n_phrases", F.lit(0)).alias("n_phrases"),
        F.col("f.first_word").cast("long").alias("first_word"), F.col("f.last_word").cast("long").alias("last_word"),
        F.coalesce("f.phrase_labels", F.lit("")).alias("phrase_labels"),
        F.coalesce("f.labels", F.lit("")).alias("labels"), F.coalesce("f.score", F.lit(0.0)).alias("score"))
