"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words, and every document an expected
number of copies, from none to three.  Longer documents, which show how a longer
text holds together, are expected more often than short ones of their source, as
far as the target leaves room.  A document gives the whole copies it is expected
to give.  What is left is the probability of one more, and those are drawn by
Pareto order sampling, which keeps unequal probabilities at a fixed size: each
document draws a random number, and documents are taken in ascending order of the
random odds divided by their inclusion odds, until the words still wanted are
reached.  The random numbers are hashes of the row, so reruns draw the same
documents.

Rows: a NULL text has no words; NULL is a source of its own, last in order;
repeated rows share their random number and are taken or left together; an
empty table gives an empty result.  Columns other than the named ones are
carried along by ``draw`` and ignored elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.llm.spread import broadcast_if_small, kept, with_weight_before
from venue_analytics.llm.words import WHITE_SPACE

WEIGHT_CYCLE = (1, 2, 3)
MAX_COPIES = 3
USUAL_WORDS = 500.0  # a document of so many words is halfway between the shortest and the longest
SEED = 20240101


def random_odds(id_col: str, text_col: str, seed: int) -> Column:
    """Odds of a uniform number in (0, 1) that depends on the row and the seed only."""
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(1 << 52)) + F.lit(0.5)) / float(1 << 52)
    return u / (F.lit(1.0) - u)


def word_count(text_col: str) -> Column:
    return F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(WHITE_SPACE.replace("[", "[^") + "+")).cast("long")


def document_sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """One narrow row per document: id, source, size in words and random odds, written once."""
    return kept(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                            word_count(text_col).alias("size"), random_odds(id_col, text_col, seed).alias("odds")))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHT_CYCLE, max_copies: int = MAX_COPIES) -> DataFrame:
    """Per source: rank, source_size and target words (one row per source).

    Targets share the corpus' words by weight and stop at ``max_copies`` times
    the source's size; what is cut off goes to the others by weight.  In order
    of size per weight, the sources below some point are at their stop and
    all others get the same words per weight, so sums along that order give
    the result directly.
    """
    first = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_rank", F.row_number().over(first) - 1)
               .withColumn("weight", F.get(cycle, F.pmod("source_rank", F.lit(len(weights)))))
               .withColumn("stop", F.col("source_size") * float(max_copies)))
    by_stop = Window.orderBy(F.col("stop") / F.col("weight"), "source_rank")
    before = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_stop.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = by_stop.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("stop").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    levels = sources.withColumn("level", level)
    # the first source (in that order) that stays below its stop sets the words per weight for all after it
    free = F.when(F.col("level") * F.col("weight") <= F.col("stop"), F.col("level"))
    shared = F.first(free, ignorenulls=True).over(everything)
    return levels.select("source", "source_rank", "source_size",
                         F.least("stop", F.coalesce(shared * F.col("weight"), F.col("stop"))).alias("target"))


def _lean(size: Column) -> Column:
    """From 0 for an empty to nearly 1 for a very long document."""
    return size / (size + F.lit(USUAL_WORDS))


def _exact_sum(words: Column) -> Column:
    """A sum to the thousandth that does not depend on the order of rows, so that reruns agree."""
    return F.sum(F.round(words * 1000).cast("long")) / 1000


def expected_copies(size: Column) -> Column:
    """Copies to expect of a document of ``size`` words, given its source's plan.

    Weighted by size they average to the source's share, and they stay between none and the most copies.
    """
    return F.greatest(F.col("share") + F.col("room") * (_lean(size) - F.col("mean_lean")), F.lit(0.0))


def _rank(odds: Column, expected: Column) -> Column:
    """Place in Pareto order; NULL for documents that give whole copies only."""
    part = expected - F.floor(expected)
    return odds * (F.lit(1.0) - part) / F.nullif(part, F.lit(0.0))


def sampling_plan(sizes: DataFrame, weights: tuple[int, ...] = WEIGHT_CYCLE, max_copies: int = MAX_COPIES) -> DataFrame:
    """Per source: source_size, target, what expected copies depend on, and the last rank that is still drawn."""
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    leans = (sizes.groupBy(F.col("source").alias("_source")).agg(_exact_sum(F.col("size") * _lean(F.col("size"))).alias("lean")))
    plan = kept(source_targets(sizes, weights, max_copies).join(leans, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
                .withColumn("share", share).withColumn("room", F.least("share", max_copies - F.col("share")))
                .withColumn("mean_lean", F.coalesce(F.col("lean") / F.nullif("source_size", F.lit(0)), F.lit(0.0))).drop("lean"))
    by_source = broadcast_if_small(plan.withColumnRenamed("source", "_source"))
    expected = sizes.join(by_source, F.col("source").eqNullSafe(F.col("_source"))).withColumn("expected", expected_copies(F.col("size")))
    ranked = (expected.select("source_rank", "size", _rank(F.col("odds"), F.col("expected")).alias("rank"),
                              (F.col("size") * (F.col("expected") - F.floor("expected"))).alias("words")).where("rank is not null"))
    wanted = broadcast_if_small(kept(ranked.groupBy("source_rank").agg(_exact_sum(F.col("words")).alias("words_wanted"))))
    running = with_weight_before(ranked.drop("words"), "source_rank", ["rank"], "size", "words_before").join(wanted, "source_rank")
    # a document is drawn when the larger part of it lies before the end of the words wanted
    cuts = (running.where(F.col("words_before") + F.col("size") / 2 <= F.col("words_wanted"))
            .groupBy("source_rank").agg(F.max("rank").alias("last_rank")))
    return kept(plan.join(cuts, "source_rank", "left"))


def copies_taken(size: Column, odds: Column) -> Column:
    """Copies of a document, given its size, its random odds and the columns of its source's plan."""
    expected = expected_copies(size)
    drawn = F.coalesce(_rank(odds, expected) <= F.col("last_rank"), F.lit(False))
    return (F.floor(expected) + drawn.cast("long")).cast("long")


def mixed_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = SEED) -> DataFrame:
    """What the mix takes of every document: doc_id, size, source_size, target, taken (words) and copies."""
    sizes = document_sizes(docs, id_col, text_col, source_col, seed)
    plan = broadcast_if_small(sampling_plan(sizes).withColumnRenamed("source", "_source"))
    return (sizes.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", copies_taken(F.col("size"), F.col("odds")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"))


def draw(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
         seed: int = SEED) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it, with the same columns."""
    plan = broadcast_if_small(sampling_plan(document_sizes(docs, id_col, text_col, source_col, seed)))
    row = F.struct("*").alias("row")
    read = docs.select(row, F.col(source_col).alias("_source"), word_count(text_col).alias("size"),
                       random_odds(id_col, text_col, seed).alias("odds"))
    times = copies_taken(F.col("size"), F.col("odds")).cast("int")
    return (read.join(plan, F.col("_source").eqNullSafe(F.col("source")))
            .select(F.explode(F.array_repeat("row", times)).alias("row")).select("row.*"))
