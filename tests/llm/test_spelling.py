"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from tests.conftest import data_dirs
from tests.llm.plain import lower
from venue_analytics.llm import spelling
from venue_analytics.llm.jobs import read


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1:] == b[at + 1:] if len(a) == len(b) else len(b) == len(a) + 1 and a[at:] == b[at + 1:])


def plain_groups(counts: dict[str, int], times: int = 5) -> set:
    words, near = sorted(counts), {w: [] for w in counts}
    for i, a in enumerate(words):
        for b in words[i + 1:]:
            if abs(len(a) - len(b)) < 2 and one_edit_apart(a, b):
                near[a].append(b)
                near[b].append(a)
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in words}
    form = {w: f if f is not None and counts[f] >= times * counts[w] else None for w, f in form.items()}

    def root(w):
        while form[w] is not None:
            w = form[w]
        return w

    return {(w, form[w], root(w), counts[w], len(near[w]), form[w] and counts[form[w]]) for w in words}


def counted(texts, min_letters=6, min_count=5):
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)) if len(w) >= min_letters)
    return {w: c for w, c in n.items() if c >= min_count}


# Made up: words over three letters, so that many are one edit apart, with a chain of forms and some very long ones.
def made_up():
    draw = random.Random(7)
    words = {"".join(draw.choices("abé", k=draw.randint(6, 9))) for _ in range(600)} | {"a" * 6, "a" * 7, "ab" * 400, "ab" * 400 + "b"}
    texts = [" ".join([w] * draw.choice((3, 5, 5, 6, 30, 200))) for w in words]
    return texts + [None, "", "short", "Lettre7lettre", "ÉCOLES écoles " * 5,
                    "wordone " * 5 + "wordtwo " * 3 + "wortone " * 25 + "wortonne " * 125 + "wwortonne " * 125]


@pytest.mark.parametrize("source", ["made_up", "empty", *data_dirs()[:1]], ids=os.path.basename)
def test_variant_groups(spark, source):
    if source in ("made_up", "empty"):
        rows = [(i, t, "x", 1) for i, t in enumerate(made_up())] if source == "made_up" else []
        docs = spark.createDataFrame(rows, "doc_id long, text string, word string, n int").repartition(3)
    else:
        docs = read(spark, source, "documents")
    got = spelling.variant_groups(docs).collect()
    expected = plain_groups(counted(r["text"] for r in docs.select("text").collect()))
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_words_shorter_than_usual(spark):
    words = ["a", "b", "ab", "ba", "abc", "bc", "é"]
    docs = spark.createDataFrame([(" ".join(w for i, w in enumerate(words) for _ in range(i + 1)),)], "text string")
    got = spelling.variant_groups(docs, min_letters=1, min_count=1, times=1).select("word", "n", "n_near").collect()
    assert {r["word"]: r["n_near"] for r in got} == {w: sum(one_edit_apart(w, v) for v in words) for w in words}
