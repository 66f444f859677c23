"""Text column expressions.  All are built-in Spark expressions, so they run
inside whole-stage codegen and never leave the JVM."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing whitespace in the Unicode sense (tabs and newlines too).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_(c: str | Column) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove whitespace of any kind from both ends; ``trim`` alone keeps tabs."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def lower_trim(c: str | Column) -> Column:
    """Lower-case, then strip whitespace (tabs included) from both ends."""
    return strip_space(F.lower(col_(c)))


def strip_chars(c: str | Column, chars: str) -> Column:
    """Strip any run of the characters in ``chars`` from both ends."""
    return F.btrim(col_(c), F.lit(chars))


def title_case(c: str | Column) -> Column:
    """Each run of letters starts upper-case and continues lower-case.

    ``initcap`` only splits on spaces, so ``o'neil-smith`` would stay
    ``O'neil-smith``; here the text is cut into letter and non-letter runs and
    each letter run is capitalised, giving ``O'Neil-Smith``.
    """
    runs = F.regexp_extract_all(col_(c), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
        ).otherwise(r),
    )
    return F.when(col_(c).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(fixed, ""))


def normalize_phone(c: str | Column) -> Column:
    """Keep ASCII letters and digits and format them as ``ddd-ddd-dddd``.

    Missing values -- NULL, nothing left after cleaning, or the token ``Na``
    left over from ``N/a`` -- become the empty string.  Short numbers keep what
    exists (``12345`` gives ``123-45-``); the length is not checked.
    """
    digits = F.regexp_replace(col_(c), "[^a-zA-Z0-9]", "")
    formatted = F.concat_ws(
        "-", F.substring(digits, 1, 3), F.substring(digits, 4, 3), F.substring(digits, 7, 4)
    )
    return F.when(digits.isNull() | digits.isin("", "Na"), F.lit("")).otherwise(formatted)


def normalize_flag(c: str | Column) -> Column:
    """Whole-value ``Yes`` to ``Y`` and ``No`` to ``N``; anything else unchanged."""
    v = col_(c)
    return F.when(v == "Yes", F.lit("Y")).when(v == "No", F.lit("N")).otherwise(v)


def split_part_or_null(c: str | Column, sep: str, index: int, limit: int) -> Column:
    """Part ``index`` (0-based) of at most ``limit`` parts split on a literal
    separator; NULL when there are fewer parts.  Spaces are kept."""
    return F.get(F.split(col_(c), re.escape(sep), limit), index)


def flag_is(c: str | Column, value: str) -> Column:
    """Equality that ignores case and trailing spaces (``Yes``, ``YES``, ``Yes ``)."""
    return F.lower(F.rtrim(col_(c))) == value.lower()


def parse_amount(c: str | Column, affix: str, to_type: str = "double") -> Column:
    """Remove a literal affix such as ``$`` or `` min`` and read the rest as a number."""
    return F.replace(col_(c), F.lit(affix), F.lit("")).try_cast(to_type)
