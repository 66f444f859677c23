"""A blocked Bloom filter as a small broadcast table.

Each key sets a few bits inside one 64-bit word of a block of eight.  The filter has ``BLOCKS``
blocks at most, whatever the number of keys, so its broadcast has a fixed
bound; more keys only let more rows through to the exact step that follows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tables import stored

#: 8 MB of bits in rows of 64 bytes.
BLOCKS, WORDS = 1 << 17, 8
#: Bits that a key sets in its word.
BITS = 4


def block_of(key: Column) -> Column:
    """The block that a key falls in."""
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS)).cast("int")


def word_of(key: Column) -> Column:
    """The word of its block that a key falls in, from 1."""
    return (F.shiftrightunsigned(F.xxhash64(key), 60) % WORDS + 1).cast("int")


def bits_of(key: Column) -> Column:
    """The bits that a key sets in its word."""
    spread, bits = F.xxhash64(key, F.lit("bits")), F.lit(0).cast("long")
    for i in range(BITS):
        place = F.shiftrightunsigned(spread, 6 * i).bitwiseAND(63).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def split_by_filter(df: DataFrame, column: str, keys: DataFrame, key_column: str) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose ``column`` may be among ``keys``, and rows where it certainly isn't (nulls included)."""
    key = F.col(key_column)
    marks = keys.where(key.isNotNull()).select(block_of(key).alias("block"), word_of(key).alias("word"), bits_of(key).alias("bits"))
    words = [F.coalesce(F.bit_or(F.when(F.col("word") == i + 1, F.col("bits"))), F.lit(0).cast("long")).alias(f"word{i}") for i in range(WORDS)]
    blocks = marks.groupBy("block").agg(*words)
    own = F.col("row")[column]
    rows = df.select(F.struct("*").alias("row")).join(F.broadcast(blocks), block_of(own) == F.col("block"), "left")
    there = F.element_at(F.array(*[f"word{i}" for i in range(WORDS)]), word_of(own))
    possible = own.isNotNull() & F.coalesce(there.bitwiseAND(bits_of(own)) == bits_of(own), F.lit(False))
    return rows.where(possible).select("row.*"), rows.where(~possible).select("row.*")


def meetings(rows: DataFrame, key: str, member: str) -> DataFrame:
    """The ``rows`` whose ``key`` two or more members have, with the smallest of these members as ``low``.

    Only one row per key and task shuffles to find such keys; the rows of all
    other keys are filtered out before the join.
    """
    shared = rows.groupBy(key).agg(F.min(member).alias("low"), F.max(member).alias("high")).where("low < high").drop("high")
    shared = stored(shared, "shared-keys")
    return split_by_filter(rows, key, shared, key)[0].join(shared, key)
