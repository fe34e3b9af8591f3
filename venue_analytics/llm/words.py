"""Word splitting and lower-casing as SQL expressions, and access to pieces of word arrays."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: the separators of words that keep their punctuation.
WHITE_SPACE = r"[\x20\x09-\x0D]"
# Everything in ASCII but digits and lower-case letters: the separators of bare words.
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
# The same where upper-case letters have not been lowered yet.
BARE_WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only.  ``lower`` does just that on pure ASCII text and is faster than ``translate``."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def split_words(text: Column, separator: str = WHITE_SPACE) -> Column:
    """The words between runs of ``separator``; a NULL or empty text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator + "+"), "")


def bare_words(text: Column) -> Column:
    """Lower-cased words of letters, digits and non-ASCII characters."""
    return split_words(lower_ascii(text), NOT_ALPHANUMERIC)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often (or inside a lambda) it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def gram_hash(words: Column, position: Column, length: int) -> Column:
    """Hash of the ``length`` words from ``position`` (from 0); words beyond the end are left out."""
    return F.xxhash64(*[F.get(words, position + i) for i in range(length)])
