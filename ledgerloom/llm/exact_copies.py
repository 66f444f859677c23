"""Exact duplicates: a two-pass Bloom filter lets only possible repeats shuffle.

The first pass sets bits for the digest of every text and keeps the bits that
were set at least twice.  A text with a copy has all of its bits among those,
so the second pass sends only rows that do to the grouping step; every other
row is known to be unique and passes straight through.

The filter has about 32 bits for each row and at most ``MAX_FILTER_BITS``.
Beyond that it lets more unique rows into the exact grouping, which stays
correct at any size; what is broadcast never grows past the bound.

Two texts are copies when they are identical after lower-casing A-Z only.  A
null text counts as empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.tables import stored, unused_name
from ledgerloom.session import small_batches
from ledgerloom.sources.tables import read_table

#: 64 MB: what the filter takes at most on the driver and on each executor.
MAX_FILTER_BITS = 1 << 29
BITS_PER_ROW = 32
#: Bits that each digest sets; with 32 bits a row few unique texts share all of them.
HASHES = 3
#: Positions that a task gathers before it hands them on.
GATHERED = 1 << 20
#: The filter is merged in pieces of this many bits.
PIECE_BITS = 1 << 16


def digest(text: str | None) -> bytes:
    """SHA-256 of the text in UTF-8 with A-Z lower-cased."""
    return hashlib.sha256((text or "").encode().lower()).digest()


def _digests(column: pa.Array) -> pa.Array:
    return pa.array([digest(t) for t in column.to_pylist()], pa.binary())


def with_digest(df: DataFrame, text: str, name: str, *keep: str) -> DataFrame:
    """The columns ``keep`` and the digest of ``text`` as the binary column ``name``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], _digests(batch.column(len(keep)))], [*keep, name])

    narrow = df.select(*keep, F.col(text).alias(name))
    return small_batches(narrow).mapInArrow(run, narrow.select(*keep, F.lit(b"").alias(name)).schema)


def _positions(digests: list[bytes], bits: int) -> np.ndarray:
    """The filter positions of each digest, one row each."""
    words = np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 4)[:, :HASHES]
    return (words & np.uint64(bits - 1)).astype(np.int64)


def repeated_bits(digests: DataFrame, name: str, rows: int) -> tuple[np.ndarray, int]:
    """First pass: the filter's bits that at least two rows set, packed, and the filter's size in bits."""
    bits = min(MAX_FILTER_BITS, max(PIECE_BITS, 1 << (max(rows, 1) * BITS_PER_ROW - 1).bit_length()))

    def summed(found: list[np.ndarray]) -> pa.RecordBatch:
        at, seen = np.unique(np.concatenate(found), return_counts=True)
        piece, where = at // PIECE_BITS, (at % PIECE_BITS).astype("<u2")
        cuts = np.flatnonzero(np.diff(piece)) + 1
        once, again = np.split(where, cuts), [w[s > 1] for w, s in zip(np.split(where, cuts), np.split(seen, cuts), strict=True)]
        columns = [pa.array(piece[np.concatenate([[0], cuts])], pa.int64()), *(pa.array([w.tobytes() for w in x], pa.binary()) for x in (once, again))]
        return pa.RecordBatch.from_arrays(columns, ["piece", "seen", "again"])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = []
        for batch in batches:
            if batch.num_rows:
                found.append(_positions(batch.column(0).to_pylist(), bits).ravel())
            if sum(map(len, found)) > GATHERED:
                yield summed(found)
                found = []
        if found:
            yield summed(found)

    def merge(table: pa.Table) -> pa.Table:
        counts = np.zeros(PIECE_BITS, dtype=np.int64)
        for column in ("seen", "again"):
            for chunk in table.column(column).chunks:
                counts += np.bincount(np.frombuffer(b"".join(chunk.to_pylist()), dtype="<u2"), minlength=PIECE_BITS)
        packed = np.packbits(counts > 1, bitorder="little").tobytes()
        return pa.table({"piece": table.column("piece")[:1], "bits": pa.array([packed], pa.binary())})

    merged = (
        digests.select(name)
        .mapInArrow(pieces, "piece long, seen binary, again binary")
        .groupBy("piece")
        .applyInArrow(merge, "piece long, bits binary")
    )
    found = np.zeros(bits // 8, dtype=np.uint8)
    for row in merged.toLocalIterator():  # at most MAX_FILTER_BITS in all
        at = row["piece"] * PIECE_BITS // 8
        found[at : at + PIECE_BITS // 8] = np.frombuffer(row["bits"], dtype=np.uint8)
    return found, bits


def split_repeats(df: DataFrame, name: str, found: np.ndarray, bits: int) -> tuple[DataFrame, DataFrame]:
    """Second pass: rows whose digest (column ``name``) is certainly unique, and rows whose digest may repeat."""
    shared = df.sparkSession.sparkContext.broadcast(found)

    @F.pandas_udf("boolean")
    def may_repeat(column):
        import pandas as pd

        if not len(column):
            return pd.Series([], dtype=bool)
        at = _positions([bytes(x) for x in column], bits)
        return pd.Series(((shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(axis=1))

    flag = unused_name(df, "may_repeat")
    flagged = df.withColumn(flag, may_repeat(name))
    return flagged.where(~F.col(flag)).drop(flag), flagged.where(F.col(flag)).drop(flag)


def mark_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, the id that stays, the group's size, whether it stays, and the digest.

    Of equal texts, the row with the largest id stays; null ids come last, and
    rows that repeat the largest id all count as kept.  Columns: ``id_col``,
    ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (lower-case hex).
    An empty table gives an empty result.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    digests = stored(with_digest(rows, "text", "digest", "id"), "text-digests")
    unique, maybe = split_repeats(digests, "digest", *repeated_bits(digests, "digest", digests.count()))
    groups = maybe.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    grouped = maybe.join(groups, "digest").select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
    alone = unique.select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    return alone.unionByName(grouped).select(F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``df`` without exact copies, all columns kept: of equal texts the row with the largest id stays.

    Exactly one row of each group stays, also where ids repeat or are null.
    Only rows that may have a copy shuffle, and copies collapse before they do.
    """
    filtered = repeated_bits(with_digest(df, text_col, "digest"), "digest", df.count())
    packed = df.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    unique, maybe = split_repeats(with_digest(packed, "text", "digest", "row"), "digest", *filtered)
    best = maybe.groupBy("digest").agg(F.max_by("row", F.struct(F.col("row")[id_col])).alias("row"))
    return unique.select("row.*").unionByName(best.select("row.*"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all stored documents; see ``mark_copies``."""
    return mark_copies(read_table(spark, folder, "documents"))
