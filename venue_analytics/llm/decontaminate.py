"""Find benchmark passages in documents by a prefix-filtered set join.

A benchmark item is cut into windows of 13 words (a shorter item is one
window).  A window occurs in a document only if all of its shingles of three
words do, so it is enough to look for one of them.  All shingles of the
benchmark are counted over the whole corpus; each window is looked up by its
rarest shingle, and a window with a shingle that never occurs is dropped.
Candidates must fit into the document at the shingle's position, and are then
compared word by word.

Rows: NULL or empty texts have no words and never match; repeated rows get the
same result each; items with a NULL id mark words but are not listed; empty
tables give no matches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.llm.spread import broadcast_blocks, kept, without_rows
from venue_analytics.llm.words import BARE_WORD_ANY_CASE, bare_words, gram_hash

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
ONE_WORD_IN = 20


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                 window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows (``window``, an array of words) with the ``items`` they come from."""
    words = items.select(F.col(id_col).alias("item_id"), bare_words(F.col(text_col)).alias("words"))
    last = F.greatest(F.size("words") - window_words, F.lit(0))
    return (words.where(F.size("words") > 0)
            .select("item_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("start"))
            .groupBy(F.slice("words", F.col("start") + 1, F.lit(window_words)).alias("window"))
            .agg(F.collect_set("item_id").alias("items")))


def _window_shingles(windows: DataFrame) -> DataFrame:
    """Every shingle of every window with its offset; a window below the shingle length is one shingle."""
    length = F.least(F.size("window"), F.lit(SHINGLE_WORDS))
    shingle = F.when(length == 1, gram_hash(F.col("window"), F.col("offset"), 1)).when(
        length == 2, gram_hash(F.col("window"), F.col("offset"), 2)).otherwise(
        gram_hash(F.col("window"), F.col("offset"), SHINGLE_WORDS))
    return (windows.withColumn("offset", F.explode(F.sequence(F.lit(0), F.size("window") - length)))
            .select("window", "items", "offset", length.alias("length"), shingle.alias("shingle")))


def _document_shingles(docs: DataFrame, id_col: str, text_col: str, lengths: list[int]) -> DataFrame:
    """Every shingle of every document; ``words`` stays at hand for comparing candidates in place."""
    placed = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
                         bare_words(F.col(text_col)).alias("words"))
    placed = placed.select("*", F.posexplode_outer("words").alias("position", "_word"))
    shingles = [gram_hash(F.col("words"), F.col("position"), n) for n in lengths]
    shingle: Column = shingles[0] if len(shingles) == 1 else F.explode(F.array(*shingles))
    return placed.select("doc_id", "text_key", "words", "position", shingle.alias("shingle"))


def window_occurrences(docs: DataFrame, windows: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All places where a window stands in a document: doc_id, text_key, first and end word, items."""
    wanted = kept(_window_shingles(windows))
    lengths = [r["length"] for r in wanted.select("length").distinct().collect()] or [SHINGLE_WORDS]  # 1, 2 and 3 at most
    shingles = _document_shingles(docs, id_col, text_col, lengths)
    found = [shingles.select("shingle").join(block, "shingle").groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
             for block in broadcast_blocks(kept(wanted.select("shingle").distinct()), "shingle")]
    counts = reduce(DataFrame.unionByName, found)
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle", "items")).alias("rarest")
    prefixes = kept(wanted.join(counts, "shingle", "left").groupBy("window").agg(rarest)
                    .where("rarest.n > 0").select("window", "rarest.*"))
    start = F.col("position") - F.col("offset")
    end = start + F.size("window")
    placed = [shingles.join(block, "shingle")
              .where((start >= 0) & (end <= F.size("words")) & (F.slice("words", start + 1, F.size("window")) == F.col("window")))
              .select("doc_id", "text_key", start.alias("start"), end.alias("end"), "items")
              for block in broadcast_blocks(prefixes, "shingle")]
    return reduce(DataFrame.unionByName, placed)


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  one_word_in: int = ONE_WORD_IN) -> DataFrame:
    """Per document: doc_id, text_key, n_words, n_hit (words inside any window), items (sorted texts) and contaminated.

    A document is contaminated when at least one word in ``one_word_in`` is hit.
    """
    hits = window_occurrences(docs, item_windows(items), id_col, text_col)
    # places of a document in order: each adds the words beyond the furthest end so far
    before = Window.partitionBy("doc_id", "text_key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("end").over(before), F.lit(0))
    per_doc = (hits.withColumn("new", F.greatest(F.col("end") - F.greatest("start", covered), F.lit(0)))
               .groupBy("doc_id", "text_key")
               .agg(F.sum("new").alias("n_hit"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
               .select(F.struct("*").alias("hit")))
    words = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
                        F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(BARE_WORD_ANY_CASE)).cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("hit.doc_id")) & (F.col("text_key") == F.col("hit.text_key"))
    n_hit = F.coalesce("hit.n_hit", F.lit(0))
    listed = F.array_sort(F.transform(F.coalesce("hit.items", F.array()), lambda i: i.cast("string")))
    return words.join(per_doc, same, "left").select(
        "doc_id", "text_key", "n_words", n_hit.alias("n_hit"), listed.alias("items"),
        ((n_hit > 0) & (n_hit * one_word_in >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the contaminated ones, with the same columns."""
    found = contamination(docs, items, id_col, text_col)
    return without_rows(docs, id_col, text_col, found.where("contaminated"))
