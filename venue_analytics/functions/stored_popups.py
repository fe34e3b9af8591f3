"""The stored copy of a venue's pop-ups: ``buildings.popups`` JSON text.

The column holds a JSON array of ``{name, date, type, keyword}`` objects.
NULL, unparseable text or a value that is not a JSON array means "no
pop-ups".  Summaries are computed with higher-order array functions on the
parsed array, so they need no shuffle at all: each building row carries its
own pop-ups.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venue_analytics.functions.periods import period_end, period_start
from venue_analytics.functions.text import parse_json

POPUP_ELEMENT = T.StructType([
    T.StructField("name", T.StringType(), True),
    T.StructField("date", T.StringType(), True),
    T.StructField("type", T.StringType(), True),
    T.StructField("keyword", T.StringType(), True),
])
POPUP_ARRAY = T.ArrayType(POPUP_ELEMENT, True)


def parse_stored_popups(text: Column | str = "popups") -> Column:
    """JSON text to ``array<struct<name,date,type,keyword>>``; NULL when none."""
    c = F.col(text) if isinstance(text, str) else text
    return parse_json(c, POPUP_ARRAY)


def earliest_start(arr: Column) -> Column:
    """Least valid start date over the array's elements, NULLs ignored."""
    return F.array_min(F.transform(arr, lambda p: period_start(p["date"])))


def latest_end(arr: Column) -> Column:
    """Greatest valid end date over the array's elements, NULLs ignored."""
    return F.array_max(F.transform(arr, lambda p: period_end(p["date"])))


def popups_count(arr: Column) -> Column:
    """Array length: 0 for an empty array, NULL when there is no array."""
    return F.array_size(arr).cast("int")


def to_stored_text(arr: Column) -> Column:
    """Array of pop-up structs back to the stored JSON text, keeping NULL members."""
    return F.when(arr.isNotNull(), F.to_json(arr, {"ignoreNullFields": "false"}))
