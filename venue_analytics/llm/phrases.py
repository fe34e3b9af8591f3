"""Mine phrases whose words stand together more often than apart, with stripes.

A stripe belongs to a prefix and counts each word that follows it.  Tasks build
stripes of the text they read, and merging them elementwise gives, from one
structure, a phrase's extensions, its total and the count of its most frequent
extension, which decides whether a longer phrase stands for it.

A phrase of three words is at most as frequent as the two pairs in it.  So a
first pass with one-word prefixes finds the frequent pairs, and the second pass
gathers stripes of those only.  It knows them from a bitmap of fixed size: the
more pairs there are, the more needless stripes get through, but no pair that
counts is ever left out.  Stripes of very frequent words are cut into pieces by
the next word, so that no task has to hold a large one.

Words travel as 64-bit keys.  Keys are checked to be distinct, and drawn anew if
two words share one, so counts are exact.

Rows: NULL and empty texts have no words; a NULL language counts as ``und``;
repeated rows count each time; an empty table gives an empty result.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.llm.spread import broadcast_if_small, kept
from venue_analytics.llm.words import lower_ascii, split_words

MIN_COUNT = 10
TOP = 2000
SUBSUMED_PERCENT = 50
SCORE_SCALE = 1_000_000
NO_LANGUAGE = "und"

PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
_SEPARATOR = r"[.,;:!?\x09-\x0D\x20]"
_TO_TOKENS = bytes.maketrans((string.ascii_uppercase + PIECE_ENDS + "\t").encode(),
                             (string.ascii_lowercase + "\n" * len(PIECE_ENDS) + " ").encode())

NO_WORD = 0  # the key that stands for the end of a piece, and for words that cannot extend a frequent phrase
BITMAP_BITS = 27  # 16 MB, whatever the size of the corpus
LARGE_SHARE = 1000  # stripes of words above this fraction of all words are cut into pieces
WORDS_TOGETHER = 1 << 18
_WORDS_AT_ONCE = 1 << 21
_MOST_WORDS_KNOWN = 1 << 20  # three word numbers fit into one 64-bit code

_STRIPES = pa.schema([("slot", pa.int64()), ("first", pa.int64()), ("second", pa.int64()),
                      ("nexts", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])
_MERGED = "first long, second long, total long, nexts array<long>, counts array<long>"


def word_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """lang, word, n and a distinct key of every word of every language, written once."""
    words = docs.select(F.coalesce(lang_col, F.lit(NO_LANGUAGE)).alias("lang"),
                        F.explode(split_words(lower_ascii(F.col(text_col)), _SEPARATOR)).alias("word"))
    counted = kept(words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")))
    draw = 0
    while True:
        keyed = counted.withColumn("key", _key(draw, "lang", "word"))
        if keyed.groupBy("key").count().where(f"count > 1 or key = {NO_WORD}").isEmpty():
            return keyed.withColumn("draw", F.lit(draw))
        draw += 1


def _key(draw: int, lang: str, *word: str) -> Column:
    """Key of a word; that of the language alone is the seed that its words are hashed with."""
    return F.xxhash64(F.lit(str(draw)), F.coalesce(lang, F.lit(NO_LANGUAGE)), *word)


class _WordNumbers(dict):
    """Numbers words of one language in the order they come; ``keys`` is shared by all languages of a task."""

    def __init__(self, language_key: int, keys: list[int]):
        super().__init__({b"\n": 0, b"": -1})
        self._seed, self._keys = language_key & (1 << 64) - 1, keys

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self._keys)
        self._keys.append(xxhash.xxh64_intdigest(word, self._seed))
        return number


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first ^ (second << np.uint64(31) | second >> np.uint64(33))) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ mixed >> np.uint64(32)


def _stripes_of(numbers: np.ndarray, keys: np.ndarray, prefix_words: int, pieces: dict[int, int], slots: int,
                frequent: np.ndarray | None) -> pa.RecordBatch:
    """Partial stripes of a stretch of text: one row per prefix (and piece of it) with its next words and counts."""
    known = np.int64(len(keys))
    if prefix_words == 1:
        first, second, following = numbers[:-1], np.zeros(len(numbers) - 1, "i8"), numbers[1:]
        counted = first > 0
    else:
        bit = _mixed(keys[numbers[:-1]], keys[numbers[1:]]) >> np.uint64(64 - BITMAP_BITS)
        often = (numbers[:-1] > 0) & (numbers[1:] > 0) & (frequent[bit >> np.uint64(3)] >> (bit & np.uint64(7)) & 1 > 0)
        first, second = numbers[:-2], numbers[1:-1]
        following, counted = np.where(often[1:], numbers[2:], 0), often[:-1]
    codes, counts = np.unique(((first * known + second) * known + following)[counted], return_counts=True)
    prefix, following = codes // known, codes % known
    first, second = prefix // known, prefix % known
    # the pair is no more frequent than its rarer word
    parts = np.array([pieces.get(int(k), 1) for k in keys] if pieces else np.ones(len(keys)), "u8")
    parts = parts[first] if prefix_words == 1 else np.minimum(parts[first], parts[second])
    part = (keys[following] % parts).astype("i8")
    if part.any():
        order = np.lexsort((part, prefix))
        prefix, first, second, part = prefix[order], first[order], second[order], part[order]
        following, counts = following[order], counts[order]
    starts = np.flatnonzero(np.r_[True, (prefix[1:] != prefix[:-1]) | (part[1:] != part[:-1])][:len(prefix)])
    cuts = pa.array(np.r_[starts, len(prefix)], pa.int32())
    first, second = keys[first[starts]], keys[second[starts]]
    slot = (_mixed(_mixed(first, second), part[starts].astype("u8")) % np.uint64(slots)).astype("i8")
    return pa.RecordBatch.from_arrays(
        [pa.array(slot), pa.array(first.view("i8")), pa.array(second.view("i8")),
         pa.ListArray.from_arrays(cuts, pa.array(keys[following].view("i8"))),
         pa.ListArray.from_arrays(cuts, pa.array(counts))], schema=_STRIPES)


def _build(prefix_words: int, pieces: dict[int, int], slots: int,
           frequent=None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed = None if frequent is None else np.frombuffer(frequent.value, "u1")
        keys, languages, waiting, words = [NO_WORD], {}, [np.zeros(1, "i8")], 0
        for batch in batches:
            for text, language in zip(batch["text"], batch["language"].to_pylist()):
                if language not in languages:
                    languages[language] = _WordNumbers(language, keys)
                tokens = text.as_py().translate(_TO_TOKENS).replace(b"\n", b" \n ").split(b" ")
                numbers = np.fromiter(map(languages[language].__getitem__, tokens), "i8", len(tokens))
                waiting += [numbers[numbers >= 0], np.zeros(2, "i8")]
                words += len(tokens)
                if words > _WORDS_AT_ONCE:
                    yield _stripes_of(np.concatenate(waiting), np.array(keys, "u8"), prefix_words, pieces, slots, allowed)
                    waiting, words = [np.zeros(1, "i8")], 0
                    if len(keys) > _MOST_WORDS_KNOWN:
                        keys, languages = [NO_WORD], {}
        if words:
            yield _stripes_of(np.concatenate(waiting), np.array(keys, "u8"), prefix_words, pieces, slots, allowed)

    return build


def _merge(min_count: int) -> Callable[[pa.Table], pa.Table]:
    def merge(stripes: pa.Table) -> pa.Table:
        """Add up stripes of the same prefix; next words below ``min_count`` are left out but stay in the total."""
        at = pc.list_parent_indices(stripes["nexts"].combine_chunks())
        entries = pa.table({"first": stripes["first"].combine_chunks().take(at), "second": stripes["second"].combine_chunks().take(at),
                            "next": stripes["nexts"].combine_chunks().flatten(), "n": stripes["counts"].combine_chunks().flatten()})
        merged = entries.group_by(["first", "second", "next"]).aggregate([("n", "sum")]).sort_by(
            [("first", "ascending"), ("second", "ascending")])
        first, second, following, n = (merged[c].to_numpy() for c in ("first", "second", "next", "n_sum"))
        starts = np.flatnonzero(np.r_[True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])][:len(first)])
        often = (n >= min_count) & (following != NO_WORD)
        cuts = pa.array(np.r_[0, np.cumsum(often)][np.r_[starts, len(n)]], pa.int32())
        return pa.table({"first": first[starts], "second": second[starts], "total": np.add.reduceat(n, starts),
                         "nexts": pa.ListArray.from_arrays(cuts, pa.array(following[often])),
                         "counts": pa.ListArray.from_arrays(cuts, pa.array(n[often]))})

    return merge


def stripes(docs: DataFrame, words: DataFrame, prefix_words: int, min_count: int, frequent=None, text_col: str = "text",
            lang_col: str = "lang") -> DataFrame:
    """Merged stripes: first, second (0 for one-word prefixes), total, nexts and counts.  A cut stripe has several rows."""
    n_words, draw = words.agg(F.sum("n"), F.max("draw")).first()
    large = words.where(F.col("n") * LARGE_SHARE > n_words).select("key", "n").collect()  # fewer than LARGE_SHARE words
    pieces = {r["key"] & (1 << 64) - 1: 1 + r["n"] * LARGE_SHARE // n_words for r in large}
    slots = 1 + (n_words or 0) // WORDS_TOGETHER
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).cast("binary").alias("text"),
                                                           _key(draw or 0, lang_col).alias("language"))
    partial = texts.mapInArrow(_build(prefix_words, pieces, slots, frequent),
                               "slot long, first long, second long, nexts array<long>, counts array<long>")
    return partial.groupBy("slot").applyInArrow(_merge(min_count), _MERGED)


def _bitmap(pairs: DataFrame):
    """The pairs as a broadcast bitmap of 2 ** BITMAP_BITS bits."""

    @F.pandas_udf("long")
    def bit(first, second):
        import pandas as pd

        return pd.Series((_mixed(first.to_numpy("i8").view("u8"), second.to_numpy("i8").view("u8"))
                          >> np.uint64(64 - BITMAP_BITS)).astype("i8"))

    place = pairs.select((bit("first", "second") + 1).alias("place"))
    chunks = (place.groupBy(F.bitmap_bucket_number("place").alias("chunk"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())  # 4096 of 4 KB at most
    bits = bytearray(1 << BITMAP_BITS - 3)
    for r in chunks:
        start = (r["chunk"] - 1) * len(r["bits"])
        bits[start:start + len(r["bits"])] = r["bits"]
    return pairs.sparkSession.sparkContext.broadcast(bytes(bits))


def _score(a: str, left: str, right: str) -> Column:
    """The score of one cut as an exact whole number; products of counts may pass 64 bits."""
    return F.expr(f"(cast({SCORE_SCALE} as decimal(7,0)) * cast({a} as decimal(15,0)) * cast({a} as decimal(15,0)))"
                  f" div (cast({left} as decimal(15,0)) * cast({right} as decimal(15,0)))")


def phrases(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, subsumed_percent: int = SUBSUMED_PERCENT,
            text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of two and three words per language: lang, rank, phrase, a, l, r, n and score.

    ``a`` is the phrase's count, ``l`` and ``r`` are those of its parts at the
    weakest cut, ``n`` is the number of words of the language.  A pair is left out
    when a longer frequent phrase makes up at least ``subsumed_percent`` of it.
    """
    words = word_counts(docs, text_col, lang_col)
    pairs = stripes(docs, words, 1, min_count, None, text_col, lang_col).select("first", F.explode("nexts").alias("second"))
    found = kept(stripes(docs, words, 2, min_count, _bitmap(pairs), text_col, lang_col))

    known = broadcast_if_small(kept(words.where(F.col("n") >= min_count).select("lang", "word", "n", "key")))
    left, right = known.toDF("lang", "word_1", "n_1", "first"), known.drop("lang").toDF("word_2", "n_2", "second")
    pairs = kept(found.groupBy("first", "second").agg(F.sum("total").alias("a"), F.max(F.array_max("counts")).alias("extended"))
                 .where(F.col("a") >= min_count).join(left, "first").join(right, "second"))
    longer = (found.select("first", "second", F.explode(F.arrays_zip("nexts", "counts")).alias("e"))
              .select("first", "second", F.col("e.nexts").alias("third"), F.col("e.counts").alias("a")))
    head = pairs.select("first", "second", "lang", "word_1", "n_1", F.col("a").alias("head"))
    tail = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("tail"),
                        F.concat_ws(" ", "word_1", "word_2").alias("rest"), F.col("n_2").alias("n_3"))
    triples = kept(longer.join(head, ["first", "second"]).join(tail, ["second", "third"]))

    before = triples.groupBy(F.col("second").alias("first"), F.col("third").alias("second")).agg(F.max("a").alias("preceded"))
    within = F.greatest(F.coalesce("extended", F.lit(0)), F.coalesce("preceded", F.lit(0)))
    alone = (pairs.join(before, ["first", "second"], "left").where(100 * within < subsumed_percent * F.col("a"))
             .select("lang", F.concat_ws(" ", "word_1", "word_2").alias("phrase"), "a", F.col("n_1").alias("l"),
                     F.col("n_2").alias("r"), _score("a", "n_1", "n_2").alias("score")))
    cut = F.least(F.struct(_score("a", "n_1", "tail").alias("score"), F.lit(1).alias("k"), F.col("n_1").alias("l"), F.col("tail").alias("r")),
                  F.struct(_score("a", "head", "n_3").alias("score"), F.lit(2).alias("k"), F.col("head").alias("l"), F.col("n_3").alias("r")))
    scored = alone.unionByName(triples.withColumn("cut", cut).select(
        "lang", F.concat_ws(" ", "word_1", "rest").alias("phrase"), "a", "cut.l", "cut.r", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(sizes, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
