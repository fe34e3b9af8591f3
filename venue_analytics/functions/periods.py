"""Pop-up period text (``yy.mm.dd - yy.mm.dd``) to start and end dates.

Rules:
* start is the text before the first ``' - '``, end the text after the last
  one; without the separator both are the whole text; both are trimmed;
* a valid token is ``yy.m.d``: two-digit year, one- or two-digit month and
  day, and a real calendar day;
* years 70-99 mean 19yy and 00-69 mean 20yy;
* anything else (four-digit years, slashes, free text such as ``TBD``) is NULL.

Everything is JVM-side: a regex gate, a century prefix and ``try_to_date``,
which returns NULL for impossible days such as ``02.30``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_SEPARATOR = " - "
TOKEN_PATTERN = r"^[0-9]{2}\.[0-9]{1,2}\.[0-9]{1,2}$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_to_date(token: Column | str) -> Column:
    """Parse one trimmed ``yy.m.d`` token into a date, NULL when invalid."""
    t = F.trim(_as_col(token))
    century = F.when(F.substring(t, 1, 2) >= F.lit("70"), F.lit("19")).otherwise(F.lit("20"))
    return F.when(t.rlike(TOKEN_PATTERN), F.try_to_date(F.concat(century, t), "yyyy.M.d"))


def utc_date(moment: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(moment) / 86_400)
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))


def period_start(period: Column | str) -> Column:
    return token_to_date(F.substring_index(_as_col(period), PERIOD_SEPARATOR, 1))


def period_end(period: Column | str) -> Column:
    return token_to_date(F.substring_index(_as_col(period), PERIOD_SEPARATOR, -1))
