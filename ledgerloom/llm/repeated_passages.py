"""Long passages that several documents share, removed from all but the first.

Recompression gives equal passages equal names without comparing documents.
The words of a text are its first symbols; in each round, runs of a symbol or
pairs of neighbours are replaced by a new symbol named by a hash of what it
stands for.  Which pairs merge depends on the two symbols alone, so a passage
is cut the same way wherever it occurs, except near its ends.

From every stretch of a text the symbol with the smallest name is taken, with
the words that follow, as a landmark.  A shared window holds the same landmark
in both documents.  Only windows around landmarks that several texts have are
then compared exactly, by a 96-bit hash of all their words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.bloom import meetings, split_by_filter
from ledgerloom.llm.tables import stored, with_key
from ledgerloom.llm.textscan import Words, mix, scan, signed, slices, span_hashes, text_bytes, window_starts, word_hashes
from ledgerloom.session import small_batches
from ledgerloom.sources.tables import read_table

WINDOW = 50
#: Most words that a run may have to be merged, and rounds of merging pairs after it.
RUN, PAIR_ROUNDS = 2, 2
#: Words at each end of a shared passage whose symbols may differ: one symbol for each round.
EDGE = RUN + sum(RUN << i for i in range(PAIR_ROUNDS))
LONGEST = RUN << PAIR_ROUNDS
#: Words that a landmark is chosen among, and words that it is known by.
STRETCH = WINDOW - 2 * EDGE - LONGEST
KNOWN_BY = WINDOW - EDGE - STRETCH
NOTHING = hashlib.sha256(b"").hexdigest()


def merged(names: np.ndarray, starts: np.ndarray, joins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge each symbol marked in ``joins`` into the one before it; a merged symbol is named by its parts."""
    heads = np.flatnonzero(~joins)
    sizes = np.diff(np.append(heads, len(names)))
    together = np.add.reduceat(mix(names + np.arange(len(names), dtype=np.uint64) - np.repeat(heads, sizes).astype(np.uint64)), heads)
    return np.where(sizes > 1, mix(together), names[heads]), starts[heads]


def recompress(keys: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names and first words of the symbols after all rounds, for texts whose words have the hashes ``keys``."""
    names, starts = keys, np.arange(len(keys))
    begins = np.zeros(len(keys) + 1, dtype=bool)
    begins[first] = True
    same = np.concatenate([[False], names[1:] == names[:-1]]) & ~begins[:-1]
    heads = np.flatnonzero(~same)
    sizes = np.diff(np.append(heads, len(names)))
    names, starts = merged(names, starts, same & np.repeat(sizes <= RUN, sizes))
    for turn in range(1, PAIR_ROUNDS + 1):
        right = mix(names + np.uint64(turn)) >> np.uint64(63) == 1
        names, starts = merged(names, starts, np.concatenate([[False], ~right[:-1] & right[1:]]) & ~begins[starts])
    return names, starts


def landmarks(words: Words, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words of the landmarks of each text, in order, and the landmarks of each text as ranges."""
    windows, _ = window_starts(words.first, WINDOW)
    if not len(windows):
        return windows, np.zeros(len(words.first), dtype=np.int64)
    names, starts = recompress(keys, words.first)
    low = np.uint64((1 << 24) - 1)
    rank = np.full(len(keys), np.iinfo(np.uint64).max, dtype=np.uint64)
    rank[starts] = (mix(names) & ~low) | (starts.astype(np.uint64) & low)
    width = 1
    while 2 * width <= STRETCH:  # the smallest of ever wider stretches
        rank = np.append(np.minimum(rank[:-width], rank[width:]), rank[-width:])
        width *= 2
    at = windows + EDGE
    best = (np.minimum(rank[at], rank[at + STRETCH - width]) & low).astype(np.int64)
    chosen = np.unique(at + ((best - at) & int(low)))
    return chosen, np.searchsorted(chosen, words.first)


def described(df: DataFrame) -> DataFrame:
    """For each ``id``, ``text`` and ``key``: ``n_words``, the digest of its words, a 64-bit ``class`` from that, and its landmarks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for part in slices(batches, "text"):
            words = scan(part.column(1))
            keys = word_hashes(words)
            places, ranges = landmarks(words, keys)
            marks = signed(span_hashes(keys, places, places + KNOWN_BY))
            data, offsets = text_bytes(part.column(1))
            raw = data.tobytes()
            digests = [hashlib.sha256(b" ".join(raw[a:b].split())).digest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            classes = [int.from_bytes(d[:8], "little", signed=True) for d in digests]
            known, spots = [], []
            for i, c in enumerate(classes):
                own = slice(ranges[i], ranges[i + 1]) if c not in done else slice(0)
                known.append(marks[own])
                spots.append((places[own] - words.first[i]).astype(np.int32))
                done.add(c)
            if len(done) > 1 << 20:
                done.clear()
            columns = [pa.array(words.counts, pa.int64()), pa.array([d.hex() for d in digests]), pa.array(classes, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(2), *columns, pa.array(known, pa.list_(pa.int64())), pa.array(spots, pa.list_(pa.int32()))],
                ["id", "key", "n_words", "digest", "class", "marks", "places"],
            )

    return small_batches(df).mapInArrow(run, "id long, key long, n_words long, digest string, class long, marks array<long>, places array<int>")


def windows_near(texts: DataFrame) -> DataFrame:
    """Hashes of all windows that hold a shared landmark, for rows of ``class``, ``id``, ``text`` and ``places``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = scan(part.column(2))
            near = np.zeros(len(words.starts) + 1, dtype=np.int64)
            for i, places in enumerate(part.column(3).to_pylist()):
                at, last = np.array(places) + words.first[i], words.first[i + 1] - WINDOW
                np.add.at(near, np.maximum(at + KNOWN_BY - WINDOW, words.first[i]), 1)
                np.add.at(near, np.minimum(at, last) + 1, -1)
            starts = np.flatnonzero(np.cumsum(near)[:-1] > 0)
            text = words.text_of[starts]
            both = [span_hashes(word_hashes(words, seed=s), starts, starts + WINDOW, seed=s) for s in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(signed(both[0])), pa.array((both[1] >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                    part.column(0).take(pa.array(text)), part.column(1).take(pa.array(text)), pa.array((starts - words.first[text]).astype(np.int32)),
                ],
                ["hash", "more", "class", "id", "place"],
            )

    return small_batches(texts.select("class", "id", "text", "places")).mapInArrow(run, "hash long, more int, class long, id long, place int")


def without_windows(texts: DataFrame) -> DataFrame:
    """The texts of rows of ``class``, ``text`` and ``starts`` without the words in windows that start there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            removed, kept = [], []
            for text, starts in zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True):
                words = text.encode().split()
                gone = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(gone, np.array(starts), 1)
                np.add.at(gone, np.array(starts) + WINDOW, -1)
                gone = np.cumsum(gone)[:-1] > 0
                removed.append(int(gone.sum()))
                kept.append(b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g]).decode())
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["class", "n_removed", "kept_text"])

    return small_batches(texts.select("class", "text", "starts")).mapInArrow(run, "class long, n_removed long, kept_text string")


def cut_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: what is left once passages that an earlier document has are removed.

    Every word goes that lies in a window of ``WINDOW`` words whose sequence
    also starts in a document with a smaller id.  Columns: ``id_col``,
    ``n_words``, ``n_removed``, ``kept_sha256`` (of the remaining words joined by
    one space) and ``kept_text`` (these words; null where nothing was removed,
    so unchanged texts are not copied).

    Null and empty texts have no words.  A null id counts as larger than all
    others.  Rows that repeat an id keep what no smaller id has.  Ids are whole
    numbers.  An empty table gives no rows.
    """
    last = F.lit((1 << 63) - 1)
    docs = with_key(df.select(F.coalesce(F.col(id_col).cast("long"), last).alias("id"), F.col(text_col).cast("string").alias("text")))
    rows = stored(described(docs), "described")
    earliest = rows.groupBy("digest", "class").agg(F.min("id").alias("earliest"), F.min("key").alias("key"))

    marks = rows.select("class", F.explode(F.arrays_zip("marks", "places")).alias("m")).select("class", "m.marks", "m.places")
    near = meetings(marks, "marks", "class").groupBy("class").agg(F.collect_set("places").alias("places"))
    near = stored(near.join(earliest, "class").select("class", F.col("earliest").alias("id"), "key", "places"), "near-landmarks")
    texts = split_by_filter(docs.select("key", "text"), "key", near, "key")[0].join(near, "key")
    texts = stored(texts.where(F.length("text") > 0).dropDuplicates(["class"]), "landmark-texts")

    windows = stored(windows_near(texts), "windows")
    lowest = windows.groupBy("hash", "more").agg(F.min("id").alias("lowest"), F.max("id").alias("highest")).where("lowest < highest")
    late = windows.join(lowest.drop("highest"), ["hash", "more"]).where("id > lowest").groupBy("class").agg(F.collect_set("place").alias("starts"))
    cut = stored(without_windows(texts.join(late, "class")), "cut-texts")

    placed = rows.drop("key", "marks", "places").join(earliest.drop("key"), ["digest", "class"]).join(cut, "class", "left")
    copy = (F.col("id") > F.col("earliest")) & (F.col("n_words") >= WINDOW)
    return placed.select(
        F.nullif("id", last).alias(id_col), "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0).cast("long"))).alias("n_removed"),
        F.when(copy, F.lit(NOTHING)).otherwise(F.coalesce(F.sha2("kept_text", 256), "digest")).alias("kept_sha256"),
        F.when(copy, F.lit("")).otherwise(F.col("kept_text")).alias("kept_text"),
    )


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All stored documents without the passages that an earlier one has; the words left are given by their digest."""
    return cut_repeats(read_table(spark, folder, "documents")).drop("kept_text")
