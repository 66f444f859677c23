"""Validation: gates that fail a job before it writes, and checks that return
``(check, violations, passed)`` rows.

Every check over data is one aggregate (``count_if`` per rule), so a table is
scanned once however many rules there are.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import strict_iso_date, strict_time_text

log = logging.getLogger(__name__)


class ValidationError(Exception):
    """Raised by a gate; nothing has been written when it is raised."""


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Fail, listing every missing column (names compare case-sensitively)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValidationError(f"missing required columns: {missing}")


def require_rows(df: DataFrame) -> None:
    """Fail on an empty table."""
    if df.isEmpty():
        raise ValidationError("the table is empty")


def check_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count the rows violating each rule (a rule is true on a bad row; NULL passes)."""
    agg = df.agg(*[F.count_if(F.coalesce(rule, F.lit(False))).alias(name) for name, rule in rules.items()])
    return (agg.unpivot([], list(rules), "check", "violations")
            .withColumn("violations", F.col("violations").cast("long"))
            .withColumn("passed", F.col("violations") == 0))


def gate(checks: DataFrame) -> None:
    """Raise when any check row has failed."""
    failed = checks.where(~F.col("passed")).collect()
    if failed:
        raise ValidationError("failed checks: " + ", ".join(f"{r['check']}={r['violations']}" for r in failed))


# ------------------------------------------------------------------ typed staging

# A value kind for each staged text column: how to read it and what is valid.
_INTEGER_TEXT = r"^[+-]?\d+$"


def read_text_as(value: Column, kind: str) -> Column:
    """Read trimmed text as ``kind``; a value that is not a valid literal is NULL.

    Kinds: ``long``/``int`` (digits only, so ``3.0`` and ``two`` are invalid),
    ``double``, ``date`` (``yyyy-MM-dd``), ``time`` (valid ``HH:mm:ss`` kept as
    text) and ``string``.
    """
    if kind in ("long", "int"):
        return F.when(value.rlike(_INTEGER_TEXT), value.try_cast(kind))
    if kind == "double":
        return value.try_cast("double")
    if kind == "date":
        return strict_iso_date(value)
    if kind == "time":
        return strict_time_text(value)
    return value


def blank_to_null(value: Column) -> Column:
    """Trim spaces; an empty result becomes NULL."""
    t = F.trim(value)
    return F.when(t != "", t)


def type_staged(df: DataFrame, kinds: Mapping[str, str]) -> DataFrame:
    """Type an all-text staging table column by column (see ``read_text_as``).

    Trimming is one projection and typing the next, so each trimmed value is
    computed once and referenced by name rather than repeated in every test.
    """
    trimmed = df.select(*[blank_to_null(F.col(c).cast("string")).alias(c) for c in kinds])
    return trimmed.select(*[read_text_as(F.col(c), kinds[c]).alias(c) for c in kinds])


def split_valid(df: DataFrame, kinds: Mapping[str, str], positive: Sequence[str] = (),
                keep: Sequence[str] = ()) -> DataFrame:
    """Attach ``reasons`` and ``accepted`` to each staged row.

    ``reasons`` lists, in column order, ``<col>:missing`` (NULL or empty),
    ``<col>:bad_type`` (present but unreadable as its kind) and, for columns in
    ``positive``, ``<col>:not_positive`` (a readable value <= 0).  ``keep``
    names trimmed text columns to carry along; the typed values are in
    ``typed_<col>`` columns.
    """
    parts = []
    typed_cols = []
    for c, kind in kinds.items():
        text = blank_to_null(F.col(c).cast("string"))
        typed = read_text_as(text, kind)
        typed_cols.append(typed.alias(f"typed_{c}"))
        parts.append(F.when(text.isNull(), F.lit(f"{c}:missing")))
        parts.append(F.when(text.isNotNull() & typed.isNull(), F.lit(f"{c}:bad_type")))
        if c in positive:
            parts.append(F.when(typed <= 0, F.lit(f"{c}:not_positive")))
    reasons = F.filter(F.array(*parts), lambda x: x.isNotNull())
    return df.select(
        *[blank_to_null(F.col(c).cast("string")).alias(c) for c in keep],
        *typed_cols,
        reasons.alias("reasons"),
    ).withColumn("accepted", F.size("reasons") == 0)


def check_constraints(df: DataFrame, key: str | None = None, unique: Sequence[str] = (),
                      not_null: Sequence[str] = (), max_length: Mapping[str, int] | None = None) -> DataFrame:
    """Declared key, unique, not-null and length constraints checked over a whole table.

    * ``<key>_primary_key``: rows beyond the first per key, plus NULL keys;
    * ``<col>_unique``: rows beyond the first per non-NULL value;
    * ``not_null``: rows with a NULL in any listed column;
    * ``max_length_<n>``: rows with any listed column longer than n characters.

    Duplicate counts are ``count - count_distinct`` style aggregates, so no
    per-key groups are collected anywhere.
    """
    spark = df.sparkSession
    rows: list[DataFrame] = []
    if key:
        k = df.agg((F.count(F.lit(1)) - F.count_distinct(F.col(key))).alias("v"))
        rows.append(k.select(F.lit(f"{key}_primary_key").alias("check"), F.col("v").cast("long").alias("violations")))
    for u in unique:
        d = df.agg((F.count(F.col(u)) - F.count_distinct(F.col(u))).alias("v"))
        rows.append(d.select(F.lit(f"{u}_unique").alias("check"), F.col("v").cast("long").alias("violations")))
    simple = {}
    if not_null:
        any_null = F.lit(False)
        for c in not_null:
            any_null = any_null | F.col(c).isNull()
        simple["not_null"] = any_null
    if max_length:
        by_limit: dict[int, list[str]] = {}
        for c, n in max_length.items():
            by_limit.setdefault(n, []).append(c)
        for n, cols in by_limit.items():
            too_long = F.lit(False)
            for c in cols:
                too_long = too_long | F.coalesce(F.length(F.col(c)) > n, F.lit(False))
            simple[f"max_length_{n}"] = too_long
    if simple:
        rows.append(check_rules(df, simple).select("check", "violations"))
    if not rows:
        return spark.createDataFrame([], "check string, violations bigint, passed boolean")
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn("passed", F.col("violations") == 0)


def report_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> int:
    """Log and return the number of rows with a NULL in any of ``columns``."""
    cols = list(columns or df.columns)
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    n = df.agg(F.count_if(any_null)).first()[0]
    log.info("rows with a missing value: %d", n)
    return int(n)
