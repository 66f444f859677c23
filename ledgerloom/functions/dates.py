"""Date and time column expressions.

Parsing is strict and NULL-on-failure: a value that is not exactly in the
stated form gives NULL instead of failing the job (ANSI mode stays on for
everything else).  All results are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import col_

_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_HMS = r"^\d{2}:\d{2}:\d{2}$"
_DMY2 = r"^(\d{2})/(\d{2})/(\d{2})$"


def strict_iso_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` exactly (no spaces, two-digit month and day); else NULL."""
    v = col_(c)
    return F.when(v.rlike(_ISO_DATE), F.try_to_date(v, "yyyy-MM-dd"))


def strict_time_text(c: str | Column) -> Column:
    """The value itself when it is a valid ``HH:mm:ss`` time of day, else NULL."""
    v = col_(c)
    ok = v.rlike(_HMS) & F.try_to_timestamp(F.concat(F.lit("1970-01-01 "), v), F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return F.when(ok, v)


def time_part(c: str | Column, part: str) -> Column:
    """Hour or minute of an ``H:mm:ss`` time of day; NULL when unreadable."""
    ts = F.try_to_timestamp(F.concat(F.lit("1970-01-01 "), col_(c)), F.lit("yyyy-MM-dd H:mm:ss"))
    return F.hour(ts) if part == "hour" else F.minute(ts)


def dmy2_date(c: str | Column, pivot: int = 50) -> Column:
    """``dd/MM/yy`` with two-digit years below ``pivot`` in the 2000s and the rest
    in the 1900s (the SQL Server style-5 reading).  Invalid dates give NULL."""
    v = col_(c)
    yy = F.regexp_extract(v, _DMY2, 3).cast("int")
    year = F.when(yy < pivot, yy + 2000).otherwise(yy + 1900)
    iso = F.format_string("%04d-%s-%s", year, F.regexp_extract(v, _DMY2, 2), F.regexp_extract(v, _DMY2, 1))
    return F.when(v.rlike(_DMY2), F.try_to_date(iso, "yyyy-MM-dd"))


def month_name_date(c: str | Column) -> Column:
    """English ``Month d, yyyy`` after trimming spaces; else NULL."""
    return F.try_to_date(F.trim(col_(c)), "MMMM d, yyyy")


def weekday_name(c: str | Column) -> Column:
    """Full English day name (``Saturday``); ``dayname`` would give ``Sat``."""
    return F.date_format(col_(c), "EEEE")


def epoch_to_local(epoch: str | Column, offset_seconds: str | Column) -> Column:
    """Epoch seconds plus a per-row offset, as wall-clock time without a zone."""
    epoch_start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", col_(epoch) + col_(offset_seconds), epoch_start)


def iso_to_epoch(c: str | Column) -> Column:
    """ISO-8601 instant text to fractional epoch seconds."""
    return F.unix_micros(F.try_to_timestamp(col_(c))) / F.lit(1_000_000.0)


def iso_to_timestamp(c: str | Column) -> Column:
    """ISO-8601 instant text as a timestamp; unreadable text gives NULL."""
    return F.try_to_timestamp(col_(c))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(ts)) / F.lit(86400)).cast("int"))
