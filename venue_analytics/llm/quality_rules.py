"""Judge text quality by weak supervision instead of asking a document to pass every rule.

Each rule looks at one property of a text and votes good (1), bad (-1) or
abstains (0); properties overlap, so that most defects are seen by several rules.  How far a rule can be trusted is not set by hand: expectation
maximisation over the vote patterns of the whole corpus estimates how often
each rule is right on good and on bad documents, and how common good documents
are.  A document's verdict is its posterior probability of being good.

Votes and measures are SQL expressions on the row, so judging needs no
shuffle; learning shuffles only the counts of the distinct vote patterns.

Rows: NULL and empty texts have no words and abstain on everything but length;
repeated rows count each; an empty table leaves the starting values.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venue_analytics.llm.spread import kept, without_rows
from venue_analytics.llm.words import WHITE_SPACE, bound, split_words

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Thresholds are set so that a rule seldom calls a good document bad, while it catches only its own kind of bad ones.
START_ON_GOOD = 0.99
START_ON_BAD = 0.3
START_GOOD_SHARE = 0.9
PRIOR_VOTES = 20.0
MAX_CHANGE = 1e-3


def _repeated_words(words: Column) -> Column:
    """Words inside runs of eight that stand twice or more in the text, the first place included."""

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            bound(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), places))

    def places(ranked: Column) -> Column:  # equal runs are neighbours here
        def same(i: Column, other: Column) -> Column:
            return F.coalesce(F.get(ranked, i)["h"] == F.get(ranked, other)["h"], F.lit(False))

        starts = F.transform(ranked, lambda r, i: F.when(same(i, i - 1) | same(i, i + 1), r["i"]))
        return bound(F.sort_array(F.filter(starts, lambda s: s.isNotNull())), covered)

    def covered(starts: Column) -> Column:
        new = F.transform(starts, lambda s, i: F.least(F.coalesce(F.get(starts, i + 1) - s, F.lit(REPEAT_WINDOW)),
                                                       F.lit(REPEAT_WINDOW)))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    def doubled(codes: Column, step: int) -> Column:  # from hashes of runs of ``step`` words to runs of twice as many
        return F.transform(codes, lambda c, i: F.xxhash64(c, F.get(codes, i + step)))

    def runs(codes: Column) -> Column:
        return bound(doubled(codes, 1), lambda two: bound(doubled(two, 2), lambda four: F.slice(
            doubled(four, 4), F.lit(1), F.size(four) - REPEAT_WINDOW + 1)))

    codes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= REPEAT_WINDOW, F.lit(0)).otherwise(bound(codes, lambda c: bound(runs(c), count)))


def text_measures(text: Column) -> dict[str, Column]:
    """Counts that the rules use, as expressions of the text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WHITE_SPACE.replace("[", "[^")))
    words = split_words(text)
    counted = bound(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))
    by_line = bound(lines, lambda li: F.struct(
        F.size(li).cast("long").alias("n_lines"),
        (F.size(li) - F.size(F.array_distinct(li))).cast("long").alias("n_dup_lines")))
    marks = {"n_symbols": SYMBOLS, "n_capitals": r"[A-Z]", "n_exclamations": "!",
             "n_marks": r"[!-/:-@\[-`{-~]"}
    return {"_counted": counted, "_by_line": by_line,
            **{name: F.regexp_count(text, F.lit(p)).cast("long") for name, p in marks.items()}}


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One narrow row of measures per document."""
    return docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
                       *[c.alias(n) for n, c in text_measures(F.col(text_col)).items()]
                       ).select("doc_id", "text_key", "_counted.*", "_by_line.*", "n_symbols", "n_capitals", "n_exclamations", "n_marks")


def _vote(value: Column, good: Column, bad: Column) -> Column:
    return F.when(value.isNull(), 0).when(good, 1).when(bad, -1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """The rules: each a vote from the measures of a document."""
    words = F.nullif(F.col("n_words"), F.lit(0))
    symbols, shouts = F.col("n_symbols") / words, F.col("n_exclamations") / words
    marks = F.col("n_marks") / words
    capitals = F.col("n_capitals") / F.nullif(F.col("word_chars"), F.lit(0))
    length, repeats = F.col("word_chars") / words, F.col("n_repeat_words") / words
    same_lines = F.col("n_dup_lines") / F.nullif(F.col("n_lines"), F.lit(0))
    return {
        "long_enough": _vote(F.col("n_words"), F.col("n_words") >= 50, F.col("n_words") < MIN_WORDS),
        "few_symbols": _vote(symbols, symbols <= 0.05, symbols >= 0.2),
        "few_marks": _vote(marks, marks <= 0.3, marks >= 0.45),
        "few_exclamations": _vote(shouts, shouts <= 0.05, shouts >= 0.2),
        "few_capitals": _vote(capitals, capitals <= 0.15, capitals >= 0.4),
        "usual_words": _vote(length, length.between(3, 9), (length < 2) | (length > 15)),
        "new_lines": _vote(same_lines, same_lines <= 0.1, same_lines >= 0.4),
        "new_phrases": _vote(repeats, repeats <= 0.05, repeats >= 0.3),
    }


@dataclass(frozen=True)
class RuleAccuracies:
    """Share of good documents, and per rule how often its votes are right on good and on bad documents."""

    good_share: float
    on_good: dict[str, float]
    on_bad: dict[str, float]

    def probability(self, votes: dict[str, Column]) -> Column:
        """Posterior probability that a document with these votes is good."""
        odds = [F.when(v == 1, log(self.on_good[r] / (1 - self.on_bad[r])))
                .when(v == -1, log((1 - self.on_good[r]) / self.on_bad[r])).otherwise(0.0) for r, v in votes.items()]
        return 1 / (1 + F.exp(-reduce(Column.__add__, odds, F.lit(log(self.good_share / (1 - self.good_share))))))

    def in_order(self) -> RuleAccuracies:
        """The same fit, with the two classes exchanged if the rules are mostly wrong about them as they are named."""
        if sum(self.on_good.values()) + sum(self.on_bad.values()) >= len(self.on_good):
            return self
        return RuleAccuracies(1 - self.good_share, {r: 1 - a for r, a in self.on_bad.items()},
                              {r: 1 - a for r, a in self.on_good.items()})


def learn_accuracies(measures: DataFrame) -> RuleAccuracies:
    """Fit the accuracies to the votes of all documents; the driver sees only sums per rule."""
    rules = rule_votes()
    patterns = kept(measures.select(*[v.alias(r) for r, v in rules.items()])
                    .groupBy(*rules).agg(F.count(F.lit(1)).alias("n")))
    votes = {r: F.col(r) for r in rules}
    fitted = RuleAccuracies(START_GOOD_SHARE, dict.fromkeys(rules, START_ON_GOOD), dict.fromkeys(rules, START_ON_BAD))
    change = 1.0
    while change > MAX_CHANGE:
        good = fitted.probability(votes) * F.col("n")
        bad = F.col("n") - good
        sums = patterns.agg(
            F.sum(good).alias("good"), F.sum("n").alias("all"),
            *[F.sum(F.when(F.col(r) == v, w)).alias(f"{r}:{name}") for r in rules
              for name, w, v in (("right_good", good, 1), ("wrong_good", good, -1), ("right_bad", bad, -1), ("wrong_bad", bad, 1))]
        ).first()

        def share(right: float | None, wrong: float | None, start: float) -> float:
            right, wrong = right or 0.0, wrong or 0.0  # a few votes at the starting value keep the share off 0 and 1
            return (right + PRIOR_VOTES * start) / (right + wrong + PRIOR_VOTES)

        new = RuleAccuracies(
            share(sums["good"], (sums["all"] or 0) - (sums["good"] or 0), START_GOOD_SHARE),
            {r: share(sums[f"{r}:right_good"], sums[f"{r}:wrong_good"], START_ON_GOOD) for r in rules},
            {r: share(sums[f"{r}:right_bad"], sums[f"{r}:wrong_bad"], START_ON_BAD) for r in rules})
        change = max(abs(new.good_share - fitted.good_share),
                     *[abs(a[r] - b[r]) for a, b in ((new.on_good, fitted.on_good), (new.on_bad, fitted.on_bad)) for r in rules])
        fitted = new
    return fitted.in_order()


def base_failed() -> Column:
    """Too short, or too much of it repeated: such documents go whatever the votes say."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def judged(measures: DataFrame, accuracies: RuleAccuracies) -> DataFrame:
    """The measures with quality (posterior probability), base_failed and kept."""
    return (measures.withColumn("quality", accuracies.probability(rule_votes())).withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure every document once, learn from all of them and judge each."""
    measures = kept(measured(docs, id_col, text_col))
    return judged(measures, learn_accuracies(measures))


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with the same columns."""
    verdicts = quality_verdicts(docs, id_col, text_col)
    return without_rows(docs, id_col, text_col, verdicts.where(~F.col("kept")))
