"""Text matching and clean-up expressions.

Search rules: the column loses only U+0020 spaces, while the search term
loses all whitespace (stripped in Python, because Java's ``\\s`` misses
U+3000 and U+00A0).  ``%`` and ``_`` stay SQL wildcards, and a backslash in
the term is taken literally.  Matching ignores letter case (``ilike``); there
is no Unicode normalisation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

# Unicode-aware whitespace class for Java regexes (covers U+3000 and U+00A0).
UNICODE_SPACE = r"(?U)\s"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove U+0020 spaces only."""
    return F.replace(_as_col(c), F.lit(" "), F.lit(""))


def remove_whitespace(c: Column | str) -> Column:
    """Remove every Unicode whitespace character."""
    return F.regexp_replace(_as_col(c), UNICODE_SPACE, "")


def trim_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (``trim`` removes only U+0020)."""
    return F.regexp_replace(_as_col(c), r"(?U)^\s+|\s+$", "")


def squeeze_term(term: str) -> str:
    """Remove all whitespace from a search term (Python's notion, Unicode-wide)."""
    return "".join(term.split())


def contains_pattern(term: str) -> str:
    """``%term%`` for ``ilike`` with the term's whitespace removed and backslash literal."""
    return "%" + squeeze_term(term).replace("\\", "\\\\") + "%"


def space_insensitive_match(c: Column | str, term: str) -> Column:
    """The column, spaces removed, contains the term (wildcards kept), ignoring case."""
    return strip_spaces(c).ilike(contains_pattern(term))


def image_key(url: Column) -> Column:
    """Text after a URL's first ``.com/`` up to any next ``.com/``; NULL without one."""
    return F.get(F.split(url, r"\.com/"), 1)


def image_keys_joined(urls: Column | str) -> Column:
    """Keys of uploaded files in order, joined with commas; '' without files.

    A URL without ``.com/`` contributes an empty key.
    """
    arr = _as_col(urls)
    return F.coalesce(F.array_join(F.transform(arr, lambda u: F.coalesce(image_key(u), F.lit(""))), ","),
                      F.lit(""))


def coerce_flag(text: Column | str) -> Column:
    """Submitted flag text to boolean: JSON true, 1, 'true' or '1' (any case) are true."""
    return F.coalesce(F.lower(_as_col(text)).isin("true", "1"), F.lit(False))


def join_non_empty(left: Column, right: Column, sep: str = ",") -> Column:
    """Join two comma lists, leaving out an empty or NULL side; '' when both are empty."""
    return F.concat_ws(sep, F.nullif(left, F.lit("")), F.nullif(right, F.lit("")))


def split_trimmed(c: Column | str, sep: str = ",") -> Column:
    """Split a delimited list and trim U+0020 spaces from every part."""
    return F.transform(F.split(_as_col(c), sep), lambda x: F.trim(x))


def apply_defaults(df, empty_if_missing: tuple[str, ...] = (), null_if_empty: tuple[str, ...] = ()):
    """Per column: a missing (NULL) answer becomes '', or an empty answer becomes NULL."""
    changes = {c: F.coalesce(F.col(c), F.lit("")) for c in empty_if_missing}
    changes.update({c: F.nullif(F.col(c), F.lit("")) for c in null_if_empty})
    return df.withColumns(changes) if changes else df


_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(text: Column, schema: DataType) -> Column:
    """``text`` as ``schema`` when it is one strict JSON value of that kind, else NULL; of a repeated key the last counts.

    The value is read inside brackets, followed by a NULL.  Anything after it
    makes more elements, fewer, or none.
    """
    inside = F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), ArrayType(schema), _STRICT_JSON)
    return F.when(F.size(inside) == 2, F.get(inside, F.lit(0)))
