"""Phrases against a count of every run of words in plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.conftest import data_dirs
from tests.llm.plain import lower
from venue_analytics.llm import phrases
from venue_analytics.llm.jobs import read

SCHEMA = "doc_id long, text string, lang string, word string, n int, total long"
# Made-up texts: overlapping repeats, pieces of one word, other white space, ties, languages that share words.
TEXTS = [(None, "en"), ("", "en"), (" . ;", None), ("new york city " * 12, "en"), ("New York. " * 11, "en"), ("york\tcity, " * 9, "en"),
         ("a a a a " * 5, "en"), ("c d\ne f " * 10, "en"), ("g h i " * 10, "de"), ("new york " * 10, "de"), ("École école " * 10, ""),
         ("x y z " * 10 + "y z " * 9, None), ("x y z " * 10 + "y z " * 11, "fr"), ("b c " * 10, "en")]


def plain_phrases(rows, min_count, top):
    counts, out = defaultdict(Counter), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts["und" if lang is None else lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        n, found = sum(c for p, c in f.items() if len(p) == 1), []
        covered = Counter()
        for p, c in f.items():
            if len(p) == 3 and c >= min_count:
                for part in (p[:2], p[1:]):
                    covered[part] = max(covered[part], c)
        for p, a in f.items():
            if len(p) > 1 and a >= min_count and 100 * covered[p] < 50 * a:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])]
    return Counter(out)


@pytest.mark.parametrize("source", ["made_up", "empty", *data_dirs()], ids=os.path.basename)
def test_phrases(spark, source, monkeypatch):
    monkeypatch.setattr(phrases, "WORDS_TOGETHER", 1 << 12)  # many groups, also on small tables
    if source in ("made_up", "empty"):
        rows = [(i, t, lang, "x", 1, 2) for i, (t, lang) in enumerate(TEXTS)] if source == "made_up" else []
        docs = spark.createDataFrame(rows + rows[-2:], SCHEMA).repartition(3)
    else:
        docs = read(spark, source, "documents")
    rows = [(r["text"], r["lang"]) for r in docs.select("text", "lang").collect()]
    got = phrases.phrases(docs, top=300)
    assert Counter(map(tuple, got.collect())) == plain_phrases(rows, 10, 300)


def test_scores_of_large_counts_are_exact(spark):
    a, left, right = 987_654_321_012, 987_654_321_987, 999_999_999_999
    row = spark.range(1).selectExpr(f"{a} a", f"{left} l", f"{right} r").select(phrases._score("a", "l", "r")).first()
    assert row[0] == 1_000_000 * a * a // (left * right)


def test_stripes_merge_elementwise():
    numbers = np.array([0, 1, 2, 1, 2, 1, 3, 0])
    keys = np.array([0, 11, 12, 13], "u8")
    pieces = [phrases._stripes_of(numbers, keys, 1, p, 1, None) for p in ({}, {11: 5})]
    merged = phrases._merge(2)(phrases.pa.Table.from_batches(pieces)).to_pylist()
    got = {r["first"]: (r["total"], dict(zip(r["nexts"], r["counts"]))) for r in merged}
    assert got == {11: (6, {12: 4, 13: 2}), 12: (4, {11: 4}), 13: (2, {})}
