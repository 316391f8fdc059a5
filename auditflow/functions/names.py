"""Column expressions for the audit's name and time rules.

Names compare ignoring case and trailing spaces, but accents are significant, so
``fold`` removes trailing blanks and lower-cases. A group of names that fold alike
is shown in its smallest spelling in code-point order (``min`` over the raw
strings), which makes every report deterministic.

Times are wall-clock ``TIMESTAMP_NTZ`` values. ``hour_bucket`` and ``day_of``
rebuild the value from its fields, so no session time zone ever shifts an hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(c: Column | str) -> Column:
    """Comparison form of a name: trailing spaces removed, then lower case."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.rtrim(col))


def fold_literal(value: str | None) -> str | None:
    """Python twin of ``fold`` for literal arguments such as parameter names."""
    if value is None:
        return None
    return value.rstrip(" ").lower()


def hour_bucket(c: Column | str) -> Column:
    """Start of the hour holding ``c``; time-zone free for TIMESTAMP_NTZ."""
    col = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp_ntz(
        F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0)
    )


def day_of(c: Column | str) -> Column:
    """Calendar day of a TIMESTAMP_NTZ value, as a DATE."""
    col = F.col(c) if isinstance(c, str) else c
    return F.make_date(F.year(col), F.month(col), F.dayofmonth(col))


def hour_start_of_day(d: Column | str) -> Column:
    """Midnight of a DATE as TIMESTAMP_NTZ."""
    col = F.col(d) if isinstance(d, str) else d
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.lit(0), F.lit(0), F.lit(0))


def left(c: Column | str, n: int) -> Column:
    """First ``n`` code points; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.substring(col, 1, n)


def right(c: Column | str, n: int) -> Column:
    """Last ``n`` code points; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.right(col, F.lit(n))


def summary_login(c: Column | str = "LoginName") -> Column:
    """Login in summary key form: NULL becomes '' and only the last 40 code points stay."""
    col = F.col(c) if isinstance(c, str) else c
    return right(F.coalesce(col, F.lit("")), 40)


def summary_application(c: Column | str = "ApplicationName") -> Column:
    """Application in summary key form: NULL becomes '' and at most 100 code points stay."""
    col = F.col(c) if isinstance(c, str) else c
    return left(F.coalesce(col, F.lit("")), 100)


def ts_literal(value: dt.datetime | dt.date | str | None) -> Column:
    """A wall-clock TIMESTAMP_NTZ literal.

    A Python ``datetime`` literal would pass through the session time zone; the
    value is therefore sent as ISO text and cast, which involves no zone.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
