"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts longer than this are left out of training samples (they are scored whole like all others).
MAX_TRAINING_CHARS = 50_000


def id_remainder(id_col: str, divisor: int) -> Column:
    """The CRC-32 of an id written as text, modulo ``divisor``; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % divisor


def drawn(df: DataFrame, id_col: str, rows: int) -> DataFrame:
    """At most ``rows`` rows in the order of a hash of their id: the same ones on every run."""
    return df.orderBy(F.xxhash64(id_col, F.lit("sample")), id_col).limit(rows)


def texts_of(df: DataFrame, chosen: DataFrame, id_col: str, text_col: str, *others: str) -> DataFrame:
    """The rows of ``chosen`` (a bounded sample) with their ``text`` and ``others``; null and very long texts are left out."""
    texts = df.select(id_col, F.col(text_col).alias("text"), *others).where(F.length("text") <= MAX_TRAINING_CHARS)
    return texts.join(F.broadcast(chosen), id_col)
