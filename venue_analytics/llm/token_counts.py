"""Count tokens with a whole-token shortcut.

A piece vocabulary never crosses from a character to a following space, so a
text can be counted word by word.  Before the job starts, every vocabulary
string that stands for a whole word is encoded alone; those that come back as
one token count as one wherever they occur.  Only other words go through the
merges of the tokenizer, once per distinct word as long as the worker
remembers it.

Rows: NULL and empty texts have no tokens; repeated rows are counted each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

REMEMBERED_WORDS = 1_000_000
_SPACE = "▁"
# A new word starts at a space that follows another character; that space belongs to the word.
_WORD_START = re.compile(r"(?<=[^ ]) ")


def whole_tokens(processor: sentencepiece.SentencePieceProcessor) -> dict[str, int]:
    """Words that the vocabulary holds whole and that encode alone as that one token, each with the count 1."""
    pieces = [(processor.id_to_piece(i), i) for i in range(processor.get_piece_size())]
    if any(_SPACE in piece.lstrip(_SPACE) for piece, _ in pieces):
        raise ValueError("the vocabulary has pieces that reach over a space, so words cannot be counted alone")
    words = [(piece[1:].replace(_SPACE, " "), i) for piece, i in pieces if piece.startswith(_SPACE)]
    encoded = processor.encode([word for word, _ in words])
    return {word: 1 for (word, i), ids in zip(words, encoded) if ids == [i]} | {"": 1}


class _WordCounts(dict):
    """Token counts by word; merges a word when it is first seen."""

    def __init__(self, model: bytes, known: dict[str, int]):
        super().__init__(known)
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def __missing__(self, word: str) -> int:
        n = len(self._processor.encode(word))
        if len(self) < REMEMBERED_WORDS:
            self[word] = n
        return n

    def count(self, text: str) -> int:
        if not text:
            return 0
        if _SPACE in text:  # the vocabulary writes spaces this way, so where words end depends on what is around it
            return len(self._processor.encode(text))
        words = _WORD_START.split(text) if text[0] == " " or "  " in text else text.split(" ")
        return sum(map(self.__getitem__, words))


_counters: dict[int, _WordCounts] = {}


def token_count(text: Column, model_file: str) -> Column:
    """Number of tokens of ``text``, without begin and end tokens, for a sentencepiece model file.

    The file is read here and travels with the job, so executors need no copy of it.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    known = whole_tokens(sentencepiece.SentencePieceProcessor(model_proto=model))
    key = hash(model)

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = _counters.get(key) or _counters.setdefault(key, _WordCounts(model, known))
        for batch in texts:
            yield pd.Series([words.count(t) for t in batch], dtype="int64")

    return count(F.coalesce(text, F.lit("")))
