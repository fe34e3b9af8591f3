"""Group spelling variants: words one edit apart, led to their most frequent neighbour.

Two words that differ by one inserted, deleted or replaced letter agree in their
first or in their last half.  So words are dealt out by either half, turned so
that the shared half leads, and each task compares the words of its groups.

There, words are sorted, and every word is compared with the sorted list by
dynamic programming.  Words that begin alike share the rows of the edit matrix up
to their longest common prefix, so a row is computed once for all of them.  Only
the band of three cells that one edit can reach is kept.  Once all three exceed
one edit, every word with that prefix is skipped.

Near words do not leave a task as pairs: each word returns how many there are and
the best of them.

Rows: NULL and empty texts have no words; repeated rows count each time; words of
equal count are told apart by code-point order; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venue_analytics.llm.spread import kept
from venue_analytics.llm.words import lower_ascii

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 6
MIN_COUNT = 5
TIMES_AS_FREQUENT = 5
WORDS_TOGETHER = 1 << 18
_WORDS_AT_ONCE = 1 << 14

_NEAR = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near", pa.string())])


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Lower-cased runs of letters (``word``) with their number ``n`` in all texts; rare and short ones are left out."""
    runs = F.regexp_extract_all(lower_ascii(F.col(text_col)), F.lit(LETTERS), F.lit(0))
    return (docs.select(F.explode(F.filter(runs, lambda w: F.char_length(w) >= min_letters)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


class SortedWords:
    """Words of ``length`` or one more letters in sorted order, as the nodes of their shared prefixes.

    ``letters`` holds code points, filled up with zeros to at least ``length + 2``
    columns.  The first ``shared`` letters must be equal for words to be compared.
    """

    def __init__(self, letters: np.ndarray, length: int, shared: int):
        self.letters, self.length, self.shared = letters, length, shared
        same = letters[1:] == letters[:-1]
        common = np.r_[-1, np.where(same.all(1), same.shape[1], same.argmin(1))]
        self.nodes = {d: np.flatnonzero(common < d) for d in range(shared, length + 2)}  # where a prefix of d letters begins

    def near(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions (a, b) of words one edit apart: a has ``length`` letters, b as many or one more."""
        queries = np.flatnonzero(self.letters[:, self.length] == 0)
        for first in range(0, len(queries), _WORDS_AT_ONCE):
            yield from self._scan(queries[first:first + _WORDS_AT_ONCE])

    def _scan(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        letters = self.letters
        node = np.searchsorted(self.nodes[self.shared], query, "right") - 1
        before, at, after = np.ones(len(query), "i1"), np.zeros(len(query), "i1"), np.ones(len(query), "i1")
        for depth in range(self.shared + 1, self.length + 2):
            starts, parents = self.nodes[depth], self.nodes[depth - 1]
            child = np.r_[np.searchsorted(starts, parents), len(starts)]
            n = child[node + 1] - child[node]
            up = np.repeat(np.arange(len(query)), n)
            node = np.arange(n.sum()) + np.repeat(child[node] - np.cumsum(n) + n, n)
            query, row = query[up], starts[node]
            letter = letters[row, depth - 1]
            # cells of this row for one letter less, as many, and one more of the query
            fewer = np.minimum(at[up] + 1, before[up] + (letter != letters[query, depth - 2])) if depth > 1 else at[up] + 1
            equal = np.minimum(np.minimum(after[up] + 1, at[up] + (letter != letters[query, depth - 1])), fewer + 1)
            more = np.minimum(after[up] + (letter != letters[query, depth]), equal + 1)
            open_ = (np.minimum(np.minimum(fewer, equal), more) <= 1) & (letter != 0)
            query, node, row = query[open_], node[open_], row[open_]
            before, at, after = fewer[open_], equal[open_], more[open_]
            if depth == self.length:
                found = (at == 1) & (letters[row, depth] == 0)
                yield query[found], row[found]
        found = before == 1
        yield query[found], row[found]


def _near_words(key: tuple, group: pa.Table) -> pa.Table:
    length, half = key[0].as_py(), key[1].as_py()
    width, shared = length + 2, length // 2 if half == "first" else length - length // 2
    letters = np.frombuffer("".join(group["turned"].to_pylist()).encode("utf-32-le"), "<u4").reshape(-1, width)
    order = np.lexsort(letters.T[::-1])
    letters, words = letters[order], group["word"].take(pa.array(order))
    n = group["n"].to_numpy()[order]
    best_first = np.lexsort((np.argsort(np.argsort(np.array(words.to_pylist(), "U"))), -n))
    rank = np.empty_like(best_first)
    rank[best_first] = np.arange(len(rank))
    count, best = np.zeros(len(n), "i8"), np.full(len(n), len(n))
    for a, b in SortedWords(letters, length, shared).near():
        if half == "last":  # words that agree in the first half as well are found there
            new = (letters[a, shared:length] != letters[b, shared:length]).any(1)
            a, b = a[new], b[new]
        longer = letters[b, length] != 0
        a, b = np.r_[a, b[longer]], np.r_[b, a[longer]]
        count += np.bincount(a, minlength=len(n))
        np.minimum.at(best, a, rank[b])
    found = np.flatnonzero(count)
    near = best_first[best[found]]
    return pa.Table.from_arrays([words.take(pa.array(found)), pa.array(count[found]), pa.array(n[near]), words.take(pa.array(near))],
                                schema=_NEAR)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each word with words one edit apart: their number n_near and the most frequent, near, with its near_n.

    ``vocabulary`` is a written table of distinct words and their counts n.
    """
    together = 1 + vocabulary.count() // WORDS_TOGETHER
    letters = F.char_length("word")
    dealt = vocabulary.withColumn("length", F.explode(F.array(letters, letters - 1))).where("length > 0")
    half = F.floor(F.col("length") / 2).cast("int")
    rest = F.col("length") - half
    first = F.struct(F.lit("first").alias("half"), F.left("word", half).alias("shared"), F.col("word").alias("turned"))
    last = F.struct(F.lit("last").alias("half"), F.right("word", rest).alias("shared"),
                    F.concat(F.right("word", rest), F.left("word", letters - rest)).alias("turned"))
    dealt = (dealt.select("word", "n", "length", F.explode(F.array(first, last)).alias("s")).select("word", "n", "length", "s.*")
             .withColumn("turned", F.rpad("turned", F.col("length") + 2, F.lit("\0")))
             .withColumn("part", F.pmod(F.hash("shared"), F.lit(together))))
    found = dealt.groupBy("length", "half", "part").applyInArrow(
        _near_words, "word string, n_near long, near_n long, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                     F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")) \
        .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))


def roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word; root is the last.  ``forms`` is a written table of words that have one.

    Each round doubles the steps taken, and counts grow at each step, so rounds are few.
    """
    led = forms.select("word", F.col("form").alias("root"))
    while True:
        further = kept(led.alias("a").join(led.alias("b"), F.col("a.root") == F.col("b.word"), "left")
                       .select("a.word", F.coalesce("b.root", "a.root").alias("root"), F.col("b.root").isNotNull().alias("moved")))
        if further.where("moved").isEmpty():
            return further.drop("moved")
        led = further.drop("moved")


def variant_groups(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                   times: int = TIMES_AS_FREQUENT) -> DataFrame:
    """All words with their spelling: word, form, root, n, n_near and form_n.

    ``form`` is the most frequent word one edit away, if it is at least ``times``
    as frequent; ``root`` is where forms of forms end, or the word itself.
    """
    vocabulary = kept(word_counts(docs, text_col, min_letters, min_count))
    leads = F.col("near_n") >= times * F.col("n")
    formed = kept(vocabulary.join(near_words(vocabulary), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("near")).alias("form"),
        F.when(leads, F.col("near_n")).alias("form_n")))
    return (formed.join(roots(formed.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
