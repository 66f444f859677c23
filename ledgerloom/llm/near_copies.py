"""Near duplicates: texts whose sets of word shingles have a high Jaccard similarity.

1. Every text becomes a set of shingle hashes.  Texts with the same set are one
   class and are compared once.
2. Two similar sets differ in few shingles.  The hash range is cut into more
   pieces than that, so at least one piece with shingles in it is the same in
   both.  Classes that share the content of a piece meet at the smallest class
   that has it.  Nothing can be missed, and chance meetings are rare.
3. The classes that meet in one place form a block.  Small bitmaps of the sets
   travel first and rule out most classes; of the others the whole sets follow,
   and a signature tree finds the similar pairs.  A large block is split, with its meeting class in every
   part; pairs across parts are then compared where the parts have not already
   been linked.
4. Connected components of the links are the groups.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.bloom import meetings, split_by_filter
from ledgerloom.llm.components import connected_components
from ledgerloom.llm.signature_tree import SignatureTree
from ledgerloom.llm.tables import stored, unused_name, with_key
from ledgerloom.llm.textscan import mix, scan, signed, slices, span_hashes, window_starts, word_hashes
from ledgerloom.session import small_batches
from ledgerloom.sources.tables import read_table

WORDS, PERCENT = 5, 80
#: Shingles in one block at most; a larger block is split.  32 MB of hashes.
BLOCK_SHINGLES = 1 << 22
#: Piece keys that a task gathers before it hands them on, and about as many are compared at once.
GATHERED = 1 << 20
#: Classes that a task remembers, so that copies in its split are cut into pieces once.
REMEMBERED = 1 << 20
#: Classes in one block at most whose bitmaps are compared; the sets of a larger block all travel.
BITMAPS = 1 << 12


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted shingle hashes of each text; a text with fewer words has one shingle of all of them."""
    words = scan(column)
    keys = word_hashes(words, lower=True)
    starts, ranges = window_starts(words.first, size)
    shingles = span_hashes(keys, starts, starts + size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    whole = dict(zip(short.tolist(), span_hashes(keys, words.first[short], words.first[short + 1]), strict=True))
    return [np.array([whole[i]]) if i in whole else np.unique(shingles[ranges[i] : ranges[i + 1]]) for i in range(len(words.counts))]


@lru_cache(maxsize=8)
def size_bands(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bands of set sizes: their lower bounds, how a similar pair can differ at most, and into how many pieces to cut.

    A pair belongs to the band of its smaller set.  The pieces are as few as
    leave, in nearly every set, more filled ones than the pair can differ in.
    """
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 3 // 2))
    smaller = np.array(bounds[1:]) - 1
    most = (smaller + smaller * 100 // percent) * (100 - percent) // (100 + percent)
    pieces = most + 1
    while True:
        empty = pieces * np.exp(-np.array(bounds[:-1]) / pieces)
        few = (pieces - empty - 2 * np.sqrt(empty) < most + 1) & (pieces < 2 * most)
        if not few.any():
            return np.array(bounds[:-1]), most, pieces
        pieces = pieces + few * (1 + pieces // 100)


def piece_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two similar, different sets have at least one in common.

    A set is cut for the band of its own size and, if a similar smaller set can
    be in the band before, for that one too.  When too many pieces of a set are
    empty, it is cut once more by other hash bits; of two similar sets, the one
    that needs fewer rounds is sure to share a filled piece in its last one.
    """
    bounds, differ, cut = size_bands(percent)
    size = len(shingles)
    own = int(np.searchsorted(bounds, size, side="right")) - 1
    found = []
    for band in {own, int(np.searchsorted(bounds, -(-size * percent // 100), side="right")) - 1}:
        most = int(differ[band])
        if not most:
            continue
        pieces = int(cut[band])
        for turn in range(64):
            keys = shingles if turn == 0 else np.sort(mix(shingles + np.uint64(turn)))
            piece = (keys >> np.uint64(32)) * np.uint64(pieces) >> np.uint64(32)
            cuts = np.flatnonzero(np.diff(piece)) + 1
            starts = np.concatenate([[0], cuts])
            salt = np.uint64((band << 16) + turn)
            found.append(mix(np.add.reduceat(mix(keys), starts) ^ mix(piece[starts] + (salt << np.uint64(40)))))
            if len(starts) > most:
                break
    return np.concatenate(found) if found else shingles[:0]


def bitmap(shingles: np.ndarray) -> bytes:
    """Two to four bits for each shingle of a set, at least 64; those are set that the low bits of the hashes name."""
    marks = np.zeros(1 << max(6, (2 * len(shingles)).bit_length()), dtype=bool)
    marks[shingles & np.uint64(len(marks) - 1)] = True
    return np.packbits(marks, bitorder="little").tobytes()


def maybe_similar(bitmaps: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets could be similar to another one, by their bitmaps and sizes; no similar pair is ruled out.

    Two sets share at most as many shingles as their bitmaps share bits, plus
    those that fell on one bit within a set.  The longer bitmap is folded to the
    length of the shorter one; similar sets are less than a factor of two apart.
    """
    found = np.zeros(len(bitmaps), dtype=bool)
    lengths = np.array(list(map(len, bitmaps)))
    for length in np.unique(lengths):
        near = np.flatnonzero((lengths == length) | (lengths == 2 * length))
        bits = np.stack([np.bitwise_or.reduce(np.frombuffer(bitmaps[i], np.uint64).reshape(-1, length // 8)) for i in near])
        size = sizes[near]
        doubled = size - np.bitwise_count(bits).sum(1, dtype=np.int64)
        for at in np.flatnonzero(lengths[near] == length):
            close = np.flatnonzero(100 * np.minimum(size, size[at]) >= percent * np.maximum(size, size[at]))
            overlap = np.bitwise_count(bits[close] & bits[at]).sum(1, dtype=np.int64) + np.minimum(doubled[close], doubled[at])
            close = close[(close != at) & ((100 + percent) * overlap >= percent * (size[close] + size[at]))]
            found[near[close]] = True
            found[near[at]] |= len(close) > 0
    return found


def shingled(df: DataFrame, size: int, percent: int) -> DataFrame:
    """For each row of ``id``, ``text`` and ``key``: the number of shingles, a key of the set, its piece keys and its bitmap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for part in slices(batches, "text"):
            sets = shingle_sets(part.column(1), size)
            classes = [int(signed(mix(np.add.reduce(mix(s), keepdims=True) ^ np.uint64(len(s))))[0]) if len(s) else None for s in sets]
            pieces, bitmaps = [], []
            for s, c in zip(sets, classes, strict=True):
                new = c is not None and c not in done
                pieces.append(signed(piece_keys(s, percent)) if new else [])
                bitmaps.append(bitmap(s) if new else None)
                done.add(c)
            if len(done) > REMEMBERED:
                done.clear()
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(2), pa.array([len(s) for s in sets], pa.int64()), pa.array(classes, pa.int64()), pa.array(pieces, pa.list_(pa.int64())), pa.array(bitmaps, pa.binary())],
                ["id", "key", "n_shingles", "class", "pieces", "bitmap"],
            )

    none = F.lit(None)
    schema = df.select("id", "key", F.lit(0).cast("long").alias("n_shingles"), none.cast("long").alias("class"), F.array(F.lit(0).cast("long")).alias("pieces"), none.cast("binary").alias("bitmap")).schema
    return small_batches(df).mapInArrow(run, schema)


def packed_set(shingles: np.ndarray) -> bytes:
    """A set by the top 48 bits of its hashes, as differences with like bytes together; these compress well and still tell shingles apart."""
    steps = np.diff(np.unique(shingles >> np.uint64(16)), prepend=np.uint64(0))
    return steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].T.tobytes()


def unpacked_set(packed: bytes) -> np.ndarray:
    """The sorted 48-bit hashes of a packed set."""
    steps = np.zeros((len(packed) // 6, 8), dtype=np.uint8)
    steps[:, :6] = np.frombuffer(packed, np.uint8).reshape(6, -1).T
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64)


def class_sets(df: DataFrame, size: int) -> DataFrame:
    """``class``, ``blocks`` and the ``shingles`` for rows of ``class``, ``blocks`` and ``text``; a task gives each class once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for part in slices(batches, "text"):
            new = [i for i, c in enumerate(part.column("class").to_pylist()) if c not in done and not done.add(c)]
            part = part.take(pa.array(new, pa.int64()))
            if len(done) > REMEMBERED:
                done.clear()
            sets = [packed_set(s) for s in shingle_sets(part.column("text"), size)]
            yield pa.RecordBatch.from_arrays([part.column("class"), part.column("blocks"), pa.array(sets, pa.binary())], ["class", "blocks", "shingles"])

    schema = df.select("class", "blocks", F.lit(b"").alias("shingles")).schema
    return small_batches(df.select("class", "blocks", "text")).mapInArrow(run, schema)


def sets_in_blocks(docs: DataFrame, first: DataFrame, placed: DataFrame, size: int, *block: str) -> DataFrame:
    """The classes of ``placed`` in their blocks, with their ``shingles`` from the text whose key ``first`` has.

    A text travels once to learn its blocks, and its set once to each of them.
    """
    blocks = placed.groupBy("class").agg(F.collect_set(F.struct(*block)).alias("blocks"))
    chosen = stored(first.join(blocks, "class"), "placed-texts")
    texts = split_by_filter(docs.select("key", "text"), "key", chosen, "key")[0].join(chosen, "key")
    return class_sets(texts, size).select("class", "shingles", F.explode("blocks").alias("at")).select("class", "shingles", "at.*")


def links_in_blocks(members: DataFrame, percent: int, *block: str) -> DataFrame:
    """Links (``a``, ``b``) between similar classes among the ``members`` of each block."""
    def run(table: pa.Table) -> pa.Table:
        classes, rows = np.unique(table.column("class").to_numpy(), return_index=True)
        shingles = table.column("shingles").take(pa.array(rows)).to_pylist()
        tree = SignatureTree([unpacked_set(s) for s in shingles], percent)
        pairs = np.array(tree.links, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": classes[pairs[:, 0]], "b": classes[pairs[:, 1]]})

    return members.select(*block, "class", "shingles").groupBy(*block).applyInArrow(run, "a long, b long")


def without_contained(met: DataFrame) -> DataFrame:
    """The rows of ``met`` (``block``, ``class``) without blocks whose members are all together in a smaller block."""
    top = met.groupBy("class").agg(F.min("block").alias("top"))
    tops = met.join(top, "class").groupBy("block").agg(F.min("top").alias("low"), F.max("top").alias("high"))
    return met.join(tops.where("low < high or low = block").select("block"), "block", "left_semi")


def without_unlike(met: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The rows of ``met`` (``class``, ``block``, ``n``) without classes that are similar to no other one in their block, as far as bitmaps tell."""
    def run(table: pa.Table) -> pa.Table:
        return table.select(["class", "block", "n"]).filter(pa.array(maybe_similar(table.column("bitmap").to_pylist(), table.column("n").to_numpy(), percent)))

    sizes = met.groupBy("block").agg((F.count("*") <= BITMAPS).alias("few"), (F.sum("n") <= BLOCK_SHINGLES).alias("small"))
    sized = met.join(sizes.select("block", (F.col("few") & F.col("small")).alias("compared")), "block").select("class", "block", "n", "compared")
    chosen = stored(sized.where("compared").select("class").distinct(), "compared-classes")
    bitmaps = split_by_filter(rows.where("bitmap is not null").select("class", "bitmap"), "class", chosen, "class")[0].groupBy("class").agg(F.first("bitmap").alias("bitmap"))
    compared = sized.where("compared").join(bitmaps, "class").select("class", "block", "n", "bitmap")
    return compared.groupBy("block").applyInArrow(run, "class long, block long, n long").unionByName(sized.where("not compared").drop("compared"))


def repeated_pieces(rows: DataFrame, ranges: int) -> DataFrame:
    """Short forms (``short``, see ``short_piece``) of the piece keys that several of ``rows`` have, and of very few others.

    A task hands on its keys sorted, as differences with like bytes together,
    which takes some three bytes a key once compressed.
    """
    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(batch.column(0).flatten().to_numpy().view(np.uint64))
            if sum(map(len, held)) > GATHERED:
                yield packed(np.concatenate(held))
                held = []
        if sum(map(len, held)):
            yield packed(np.concatenate(held))

    def packed(keys: np.ndarray) -> pa.RecordBatch:
        short = np.sort((keys >> np.uint64(32)) % np.uint64(ranges) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF))
        parts = np.split(short, np.flatnonzero(np.diff(short >> np.uint64(32))) + 1)
        steps = [np.diff(part & np.uint64(0xFFFFFFFF), prepend=np.uint64(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes() for part in parts]
        return pa.RecordBatch.from_arrays([pa.array([int(part[0] >> np.uint64(32)) for part in parts], pa.int64()), pa.array(steps, pa.binary())], ["range", "steps"])

    def merge(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(steps, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().cumsum(dtype=np.int64) for steps in table.column("steps").to_pylist()]
        values = np.sort(np.concatenate(parts))
        again = np.unique(values[1:][values[1:] == values[:-1]])
        return pa.table({"short": again + (table.column("range")[0].as_py() << 32)})

    return rows.select("pieces").mapInArrow(gathered, "range long, steps binary").groupBy("range").applyInArrow(merge, "short long")


def short_piece(piece: Column, ranges: int) -> Column:
    """A piece key cut to 32 bits and the number of its range."""
    return F.shiftleft(F.shiftrightunsigned(piece, 32) % ranges, 32).bitwiseOR(piece.bitwiseAND(0xFFFFFFFF))


def class_links(docs: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame | None:
    """Links between the classes of ``rows`` (from ``shingled``) that give the same components as all similar pairs."""
    ranges = (rows.agg(F.sum(F.size("pieces"))).first()[0] or 0) // GATHERED + 1
    pieces = rows.select(F.explode("pieces").alias("piece"), "class").withColumn("short", short_piece(F.col("piece"), ranges))
    repeated = stored(repeated_pieces(rows, ranges), "repeated-pieces")
    pieces = split_by_filter(pieces, "short", repeated, "short")[0].drop("short")
    met = meetings(pieces, "piece", "class").select("class", F.col("low").alias("block")).distinct()
    met = without_contained(stored(met, "all-meetings"))
    met = met.join(rows.groupBy("class").agg(F.first("n_shingles").alias("n")), "class")
    met = stored(without_unlike(stored(met, "meetings"), rows, percent), "possible-links")
    chosen = met.select("class").distinct()
    first = split_by_filter(rows.select("key", "class"), "class", chosen, "class")[0].join(chosen, "class").groupBy("class").agg(F.min("key").alias("key"))
    first = stored(first, "class-texts")

    parts = met.groupBy("block").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("parts"))
    everywhere = F.when(F.col("class") == F.col("block"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    placed = met.join(parts, "block").select("block", "class", "n", "parts", F.explode(F.coalesce(everywhere, F.array(F.pmod(F.xxhash64("class"), "parts")))).alias("part"))
    links = stored(links_in_blocks(sets_in_blocks(docs, first, placed, size, "block", "part"), percent, "block", "part"), "links")

    split = placed.where("parts > 1")
    if split.isEmpty():
        return links
    groups = connected_components(links)
    split = split.join(groups, F.col("class") == F.col("vertex"), "left").withColumn("component", F.coalesce("component", "class"))
    main = split.groupBy("block", "component").count().groupBy("block").agg(F.max_by("component", "count").alias("main"))
    apart = split.join(main, "block").where("component <> main").select("block", "class", "n").distinct()
    sizes = apart.groupBy("block").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("others"))
    apart = apart.join(sizes, "block").withColumn("other", F.pmod(F.xxhash64("class", F.lit(1)), "others"))
    every = split.join(sizes, "block").select("block", "class", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("others") - 1)).alias("other"))
    again = apart.join(parts, "block").select("block", "class", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "other")
    both = sets_in_blocks(docs, first, every.unionByName(again), size, "block", "part", "other")
    across = links_in_blocks(both, percent, "block", "part", "other")
    return links.union(stored(across, "links"))


def near_groups(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``id``, ``key``, ``n_shingles`` and ``component`` (null without shingles) for each row of ``docs`` (``id``, ``text``, ``key``)."""
    rows = stored(shingled(docs, words, percent), "shingled")
    groups = connected_components(class_links(docs, rows, words, percent))
    known, single = split_by_filter(rows.drop("pieces", "bitmap"), "class", groups, "vertex")
    joined = known.join(groups, F.col("class") == F.col("vertex"), "left").select(*single.columns, F.coalesce("component", "class").alias("component"))
    return stored(single.withColumn("component", F.col("class")).unionByName(joined).drop("class"), "placed")


def group_near_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles`` and ``component_id``, the smallest id of its group.

    Documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent``; a group is what links connect.
    Null and empty texts have no shingles and are alone in their group, also
    when there are several.  A null id is never the smallest of a group with
    other ids.  Repeated rows are in one group; an empty table gives no rows.
    """
    placed = near_groups(with_key(df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))), words, percent)
    least = placed.where("component is not null").groupBy(F.col("component").alias("of")).agg(F.min("id").alias("least"))
    return placed.join(least, F.col("component") == F.col("of"), "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("least", "id").alias("component_id")
    )


def drop_near_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``df`` without near duplicates, all columns kept: of each group the document with the smallest id stays.

    A document is known by its id and text together, so null and repeated ids
    do no harm; a null id is larger than all others.  Rows that repeat both the id and
    the text of the document that stays are that document and stay too.  Only
    rows that may have to go take part in the last join.
    """
    key = F.xxhash64(F.col(id_col), F.col(text_col).cast("string"))
    placed = near_groups(df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), key.alias("key")), words, percent)
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key"))["key"]
    stays = placed.where("component is not null").groupBy(F.col("component").alias("of")).agg(first.alias("first"), F.count("*").alias("n")).where("n > 1")
    gone = stored(placed.join(stays, F.col("component") == F.col("of")).where("key <> first").select(F.col("key").alias("gone")).distinct(), "near-copies")
    mark = unused_name(df, "key")
    possible, clear = split_by_filter(df.withColumn(mark, key), mark, gone, "gone")
    packed = possible.select(F.struct("*").alias("row"))
    return clear.unionByName(packed.join(gone, F.col("row")[mark] == F.col("gone"), "left_anti").select("row.*")).drop(mark)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all stored documents, by four-word shingles and a similarity of 85 percent."""
    return group_near_copies(read_table(spark, folder, "documents"), words=4, percent=85)
