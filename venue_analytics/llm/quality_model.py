"""Quality score from a factorisation machine over hashed words and text structure.

Every distinct word of a text is a feature (hashed), and so is the range that
each structure statistic falls into.  The model adds a weight per feature and
the products of low-rank vectors for every pair of features.  The pairs need
no double loop: their sum is half of (square of the sum - sum of the squares),
so a text is scored in time linear in its words.

The model is fitted on a bounded sample of labelled documents
(``TRAINING_ROWS``) and sent to the tasks; scoring reads every text whole.

Rows: NULL and empty texts are scored by structure alone; rows without a label
are not learnt from; with no labels at all every score is 0.5; repeated rows
get the same score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venue_analytics.llm.words import bound, split_words

TRAINING_ROWS = 6_000
WORD_FEATURES = 1 << 15
RANGES = 16
FACTORS = 4
EPOCHS = 6
BATCH = 32
STEP = 0.1
RANDOM_SEED = 7


def word_features(text: Column) -> Column:
    """Hashed distinct words."""
    return bound(split_words(text), lambda words: F.array_distinct(
        F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(WORD_FEATURES)).cast("int"))))


def structure(text: Column) -> Column:
    """Statistics of the text's form, each from 0 to 1."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.char_length(text), F.lit(1))

    def share(pattern: str, scale: float) -> Column:
        return F.regexp_count(text, F.lit(pattern)) * scale / chars

    def new_lines(lines: Column) -> Column:
        return F.size(F.array_distinct(lines)) / F.size(lines)

    parts = [share(r"[#*$%&|<>]", 4), share(r"[!-/:-@\[-`{-~]", 4), share(r"[A-Z]", 1), share(r"[\x20\x09-\x0D]", 3),
             F.log1p(F.char_length(text)) / 16, bound(F.split(text, "\n"), new_lines)]
    return F.transform(F.array(*[p.cast("double") for p in parts]), lambda p: F.least(p, F.lit(1.0)))


@dataclass
class FactorisationMachine:
    """Bias, a weight per feature and a row of factors per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def untrained(cls, features: int) -> FactorisationMachine:
        random = np.random.default_rng(RANDOM_SEED)
        return cls(0.0, np.zeros(features, "f4"), random.normal(0, 0.05, (features, FACTORS)).astype("f4"))

    def raw(self, features: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each row, and the sums of its factors; rows follow each other from ``starts``."""
        scaled = self.factors[features] * values[:, None]
        sums = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat(scaled * scaled, starts)
        linear = np.add.reduceat(self.weights[features] * values, starts)
        return self.bias + linear + 0.5 * (sums * sums - squares).sum(axis=1), sums


def flat_features(words: list[np.ndarray], forms: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of rows one after the other, their values, and where each row starts."""
    per_row = len(forms[0])
    form = np.minimum((np.stack(forms) * RANGES).astype("i4"), RANGES - 1) + WORD_FEATURES + np.arange(per_row) * RANGES
    sizes = np.array([len(w) for w in words])
    starts = np.r_[0, np.cumsum(sizes + per_row)[:-1]]
    features = np.concatenate([part for pair in zip(form, words) for part in pair]).astype("i4")
    values = np.repeat((1 / np.sqrt(np.maximum(sizes, 1))).astype("f4"), sizes + per_row)
    values[(starts[:, None] + np.arange(per_row)).ravel()] = 1
    return features, values, starts


def fit(words: list[np.ndarray], forms: list[np.ndarray], labels: np.ndarray) -> FactorisationMachine:
    """Minimise log loss by stochastic steps scaled per feature (AdaGrad)."""
    model = FactorisationMachine.untrained(WORD_FEATURES + (len(forms[0]) if len(forms) else 0) * RANGES)
    seen = np.full((len(model.weights), FACTORS + 1), 1e-2, "f4")
    random = np.random.default_rng(RANDOM_SEED)
    for _ in range(EPOCHS):
        order = random.permutation(len(labels))
        for rows in np.split(order, range(BATCH, len(order), BATCH)):
            if not len(rows):
                continue
            features, values, starts = flat_features([words[r] for r in rows], [forms[r] for r in rows])
            raw, sums = model.raw(features, values, starts)
            error = (1 / (1 + np.exp(-raw)) - labels[rows]).astype("f4") / len(rows)
            row = np.repeat(np.arange(len(rows)), np.diff(np.r_[starts, len(features)]))
            slope = (error[row] * values)[:, None]
            parts = np.hstack([slope, slope * (sums[row] - model.factors[features] * values[:, None])])
            distinct, place = np.unique(features, return_inverse=True)
            gradient = np.stack([np.bincount(place, parts[:, k], len(distinct)) for k in range(FACTORS + 1)], 1)
            seen[distinct] += gradient ** 2
            step = STEP * gradient / np.sqrt(seen[distinct])
            model.weights[distinct] -= step[:, 0]
            model.factors[distinct] -= step[:, 1:]
            model.bias -= STEP * float(error.sum())
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", training_rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit on at most ``training_rows`` labelled documents, drawn by a hash of their ids."""
    drawn = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
             .select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label"))
             .orderBy(F.xxhash64("_id"), "_id", "_label").limit(training_rows))
    text = F.col(f"d.{text_col}")
    rows = (docs.alias("d").join(F.broadcast(drawn.alias("l")), F.col(f"d.{id_col}") == F.col("l._id"))  # at most training_rows rows
            .select("l._id", "l._label", word_features(text).alias("words"), structure(text).alias("form"))
            .toArrow().sort_by([("_id", "ascending"), ("_label", "ascending")]))
    words = [np.asarray(w.values, "i4") for w in rows["words"]]
    forms = [np.asarray(f.values, "f8") for f in rows["form"]]
    return fit(words, forms, rows["_label"].to_numpy())


def quality_score(text: Column, model: FactorisationMachine) -> Column:
    """Probability that the text is labelled 1."""

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for words, forms in batches:
            scores = []
            for first in range(0, len(words), 256):  # some hundred texts at a time bound the memory
                raw, _ = model.raw(*flat_features(list(words[first:first + 256]), list(forms[first:first + 256])))
                scores.append(1 / (1 + np.exp(-raw.astype("f8"))))
            yield pd.Series(np.concatenate(scores) if scores else [], dtype="float64")

    return score(word_features(text), structure(text))
