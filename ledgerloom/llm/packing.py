"""Packing documents into fixed-length training sequences, sum-of-squares online.

A document becomes its token ids and an end id.  Whole windows are cut off as
they are; what remains goes to the open window chosen by the sum-of-squares
rule: with ``N[h]`` open windows filled to level ``h``, take the level that
makes the sum of ``N[h] ** 2`` smallest afterwards.  That keeps all levels
about equally common, so a remainder of any length soon finds its complement.

Every task packs the documents of its own input split, so nothing shuffles.
Open windows are bounded: past ``MAX_OPEN``, and at the end of a split, they
are poured into each other, cutting pieces to fill gaps, so at most one
window of a split ends up padded.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.textscan import slices
from ledgerloom.llm.token_ids import cached_encoding, token_ids
from ledgerloom.session import small_batches
from ledgerloom.sources.tables import read_table

WINDOW = 1024
END_ID = 0
#: Open windows held at once; each holds at most one window of ids.
MAX_OPEN = 4096
PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
WITH_IDS = PIECE_SCHEMA + ", ids array<int>"


@dataclass
class Piece:
    """A run of a document's ids: ``start`` ids lie before it, ``total`` ids are in the document."""

    doc: int | None
    start: int
    ids: np.ndarray
    total: int

    def split(self, at: int) -> tuple[Piece, Piece]:
        return Piece(self.doc, self.start, self.ids[:at], self.total), Piece(self.doc, self.start + at, self.ids[at:], self.total)


@dataclass
class Packer:
    """Packs pieces into windows; ``done`` collects finished windows as lists of pieces."""

    window: int = WINDOW
    max_open: int = MAX_OPEN
    done: list[list[Piece]] = field(default_factory=list)

    def __post_init__(self):
        self.levels = np.zeros(self.window + 1, dtype=np.int64)  # how many open windows are filled so far
        self.open: list[list[list[Piece]]] = [[] for _ in range(self.window + 1)]
        self.count = 0

    def add(self, piece: Piece) -> None:
        """Place a document: whole windows first, the rest by the sum-of-squares rule."""
        while len(piece.ids) >= self.window:
            whole, piece = piece.split(self.window)
            self.done.append([whole])
        if len(piece.ids):
            self.place(piece)

    def place(self, piece: Piece) -> None:
        size = len(piece.ids)
        level = self.best_level(size)
        pieces = []
        if level:
            pieces = self.open[level].pop()
            self.levels[level] -= 1
            self.count -= 1
        pieces.append(piece)
        if level + size == self.window:
            self.done.append(pieces)
            return
        self.open[level + size].append(pieces)
        self.levels[level + size] += 1
        self.count += 1
        if self.count > self.max_open:
            self.pour()

    def best_level(self, size: int) -> int:
        """The fill level whose choice leaves the smallest sum of squared counts; 0 opens a window."""
        here = self.levels[: self.window - size + 1]
        growth = 2 * (self.levels[size:] - here) + 2
        growth[-1] = 1 - 2 * here[-1]  # a full window is no longer counted
        growth[0] = 2 * self.levels[size] + 1
        growth[1:][here[1:] == 0] = np.iinfo(np.int64).max
        return int(growth.argmin())

    def pour(self) -> None:
        """Close all open windows: fill the fullest from the emptiest, cutting pieces where they don't fit."""
        windows = [(level, pieces) for level in range(self.window - 1, 0, -1) for pieces in self.open[level]]
        self.levels[:] = 0
        self.open = [[] for _ in range(self.window + 1)]
        self.count = 0
        spare: list[Piece] = []
        while windows:
            level, pieces = windows.pop(0)
            while level < self.window and (spare or windows):
                if not spare:
                    spare = windows.pop()[1]
                piece = spare.pop()
                if len(piece.ids) > self.window - level:
                    piece, rest = piece.split(self.window - level)
                    spare.append(rest)
                pieces.append(piece)
                level += len(piece.ids)
            self.done.append(pieces)
            if spare and not windows:
                windows, spare = [(sum(len(p.ids) for p in spare), spare)], []


def _record_batch(windows: list[list[Piece]], first_id: int, with_ids: bool) -> pa.RecordBatch:
    rows = []
    for number, pieces in enumerate(windows, first_id):
        offset = 0
        for p in pieces:
            rows.append((p.doc, p.start, len(p.ids), zlib.crc32(p.ids.tobytes()), p.total, number, offset))
            offset += len(p.ids)
    names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
    columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
    if with_ids:
        names.append("ids")
        columns.append(pa.array([p.ids.astype(np.int32) for pieces in windows for p in pieces], pa.list_(pa.int32())))
    return pa.RecordBatch.from_arrays(columns, names)


def pack_documents(
    df: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, with_ids: bool = True
) -> DataFrame:
    """One row per piece of a document in a training sequence of at most ``window`` ids.

    ``vocabulary`` is a byte-level BPE file that every executor can open.
    Columns: ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    numbers), ``doc_tokens`` (all ids of the document with the end id),
    ``sequence_id``, ``offset`` (in the sequence), and the ``ids`` themselves
    unless ``with_ids`` is false.

    A null or empty text is a lone end id.  Repeated ids are packed like any
    other document; a null id stays null.  An empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, packer = cached_encoding(vocabulary), Packer(window)
        next_id = TaskContext.get().partitionId() << 33
        end = np.array([END_ID], dtype="<u4")
        for part in slices(batches, "text"):
            for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                ids = np.concatenate([token_ids(encoding, text), end])
                packer.add(Piece(doc, 0, ids, len(ids)))
            if packer.done:
                yield _record_batch(packer.done, next_id, with_ids)
                next_id += len(packer.done)
                packer.done = []
        packer.pour()
        if packer.done:
            yield _record_batch(packer.done, next_id, with_ids)

    narrow = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return small_batches(narrow).mapInArrow(run, WITH_IDS if with_ids else PIECE_SCHEMA)


def packed_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """All stored documents packed into sequences of 1024 ids; the ids are given by their checksum.

    ``vocabulary`` defaults to ``byte_bpe_50k.json`` in the folder named by the
    environment variable ``TOKENIZER_DIR``.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, folder, "documents"), path, with_ids=False)
