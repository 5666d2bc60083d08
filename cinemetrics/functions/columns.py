"""Column expressions: the like flag, genre tokens and calendar fields.

Everything here is built from ``pyspark.sql.functions`` so it stays inside
whole-stage code generation.  Time fields are computed from Unix seconds
without the session time zone: the seconds are added to a ``TIMESTAMP_NTZ``
epoch (UTC wall clock), then ``convert_timezone`` moves that wall clock into
the requested IANA zone.
"""

from __future__ import annotations

import datetime as _dt
import re
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# A rating at or above this score is a like.
DEFAULT_LIKE_THRESHOLD = 7

# Separator of the genre list.
GENRE_SEPARATOR = "|"


# Release year: four digits in the parentheses that end the title, trailing
# white space ignored, as in 'Name (1999)'.
RELEASE_YEAR_PATTERN = r"\((\d{4})\)\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def liked(rating="rating", threshold: int = DEFAULT_LIKE_THRESHOLD) -> Column:
    """1 if the rating is at least ``threshold``, 0 below, null for a null rating.

    The score range is not enforced: -1 gives 0 and 11 or 99 give 1.
    """
    return (_col(rating) >= F.lit(threshold)).cast("int")


def genre_tokens(genre="genre", separator: str = GENRE_SEPARATOR) -> Column:
    """Split a separated list at every literal separator.

    Tokens are not trimmed, case-folded or de-duplicated; '' gives one empty
    token, a trailing separator an empty last token, null gives null (no
    tokens once exploded).
    """
    return F.split(_col(genre), re.escape(separator), -1)


def utc_time(seconds="rating_timestamp") -> Column:
    """UTC wall-clock ``TIMESTAMP_NTZ`` of a Unix-seconds column."""
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", _col(seconds), epoch)


def local_time(seconds="rating_timestamp", tz: str = "UTC") -> Column:
    """Wall-clock time in ``tz`` (``TIMESTAMP_NTZ``) of a Unix-seconds column.

    Independent of ``spark.sql.session.timeZone``.
    """
    ntz = utc_time(seconds)
    if tz in ("UTC", "Etc/UTC", "Z"):
        return ntz
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), ntz)


def local_date(seconds="rating_timestamp", tz: str = "UTC") -> Column:
    return F.to_date(local_time(seconds, tz))


def local_year(seconds="rating_timestamp", tz: str = "UTC") -> Column:
    return F.year(local_time(seconds, tz)).cast("int")


def month_start(seconds="rating_timestamp", tz: str = "UTC") -> Column:
    """First day of the calendar month (a ``DATE``) in ``tz``."""
    return F.trunc(local_date(seconds, tz), "month")


def day_start(seconds="rating_timestamp") -> Column:
    """UTC day (a ``DATE``) of a Unix-seconds column."""
    return F.to_date(utc_time(seconds))


def release_year(title="title") -> Column:
    """Year in the parentheses that end a title, else null."""
    year = F.regexp_extract(_col(title), RELEASE_YEAR_PATTERN, 1)
    return F.when(year != "", year.cast("int"))


def year_bounds(year: int, tz: str = "UTC") -> tuple[int, int]:
    """Unix seconds of local midnight on 1 January of ``year`` and ``year + 1``.

    Filtering the raw seconds on this half-open range lets the predicate
    reach the Parquet scan, where a function of the column could not.
    """
    zone = ZoneInfo(tz)
    start = _dt.datetime(year, 1, 1, tzinfo=zone)
    end = _dt.datetime(year + 1, 1, 1, tzinfo=zone)
    return int(start.timestamp()), int(end.timestamp())
