"""Groups of embeddings that point in nearly the same direction, found exactly with cover trees.

1. Equal vectors of one label are a class, which is compared once.
2. A few centres from a bounded sample are the top of the tree.  The classes are
   range-sorted by label, nearest centre and distance from it and cut into leaves
   of bounded size, so a common label spreads over many tasks.
3. Pairs of leaves that their centres and reaches can't rule out meet in a task,
   which walks through the cover trees of both.  It returns how many vectors each
   one is linked with, and a forest of the links instead of all pairs.
4. Connected components of the forests are the groups.

Vectors that are far from all others can't be ruled out by any bound in many
dimensions; for them the work is that of comparing all leaves of a label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.cover_tree import SLACK, Meeting, distances
from ledgerloom.llm.tables import stored
from ledgerloom.sources.tables import read_table

COSINE = 0.98
#: Centres at the top of the tree, chosen far from each other among so many vectors.
CENTRES, SAMPLE = 64, 2048
#: Bytes of vectors in a leaf.
LEAF_BYTES = 1 << 20
LEAF = "label string, size int, centre array<double>, reach double, class binary, weight binary, vectors binary"


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, infinite or undefined component, and one that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def units(vectors: np.ndarray) -> np.ndarray:
    """The rows of a matrix with length 1, in double precision; very long and very short ones don't overflow."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def centres(classes: DataFrame) -> dict[int, np.ndarray]:
    """For each vector size in a bounded sample: vectors that are far from each other."""
    rows = classes.select("size", "vector").orderBy(F.xxhash64("mark1"), "class").limit(SAMPLE).collect()
    top = {}
    for size in {r.size for r in rows}:
        points = units(np.array([r.vector for r in rows if r.size == size]))
        chosen, far = [0], distances(points[:1], points)[0]
        while len(chosen) < CENTRES and far.max() > SLACK:
            chosen.append(int(far.argmax()))
            far = np.minimum(far, distances(points[chosen[-1:]], points)[0])
        top[size] = points[chosen]
    return top


def flat_vectors(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def near_centres(classes: DataFrame, top: dict[int, np.ndarray]) -> DataFrame:
    """``classes`` with their nearest centre and the distance from it."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                cell, far = np.zeros(part.num_rows, dtype=np.int32), np.zeros(part.num_rows)
                if size in top:
                    apart = distances(units(flat_vectors(part.column("vector"), size)), top[size])
                    cell, far = apart.argmin(axis=1).astype(np.int32), apart.min(axis=1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cell), pa.array(far)], [*part.schema.names, "cell", "far"])

    kept = classes.select("class", "label", "size", "weight", "vector")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(placed, f"{fields}, cell int, far double")


def leaves_of(placed: DataFrame) -> DataFrame:
    """Leaves of at most ``LEAF_BYTES`` of vectors, each with one label and one size."""
    order = ["label", "size", "cell", "far", "class"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, held, room = None, [], 0
        for batch in batches:
            labels, sizes = batch.column("label").to_pylist(), batch.column("size").to_pylist()
            at = 0
            while at < batch.num_rows:
                if (labels[at], sizes[at]) != kind or not room:
                    yield from leaf(kind, held)
                    kind, held = (labels[at], sizes[at]), []
                    room = max(1, LEAF_BYTES // (8 * sizes[at]))
                end = at + 1
                while end < batch.num_rows and end - at < room and (labels[end], sizes[end]) == kind:
                    end += 1
                held.append(batch.slice(at, end - at))
                room -= end - at
                at = end
        yield from leaf(kind, held)

    def leaf(kind: tuple[str, int] | None, held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not held:
            return
        rows = pa.Table.from_batches(held).combine_chunks()
        points = units(np.concatenate([flat_vectors(part, kind[1]) for part in rows.column("vector").chunks]))
        middle = points.mean(axis=0)
        centre = points[int((points @ middle).argmax())]
        numbers = [rows.column(name).to_numpy().tobytes() for name in ("class", "weight")]
        values = [*kind, centre, float(distances(centre[None], points).max()), *numbers, points.tobytes()]
        types = [pa.string(), pa.int32(), pa.list_(pa.float64()), pa.float64(), pa.binary(), pa.binary(), pa.binary()]
        names = ["label", "size", "centre", "reach", "class", "weight", "vectors"]
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names)

    leaves = placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(cut, LEAF)
    return stored(leaves.withColumn("leaf", F.monotonically_increasing_id()), "vector-leaves")


def near_leaves(leaves: DataFrame, cosine: float) -> DataFrame:
    """Each pair of leaves that may hold linked vectors once, as ``leaf`` and ``other``; a leaf may also meet itself.

    A hash says which leaf of a pair comes first, so that every leaf of a label is the
    ``other`` one about equally often; tasks get their pairs by it.
    """
    head = leaves.select("leaf", "label", "size", "centre", "reach")
    other = head.toDF("other", "label", "size", "centre2", "reach2")
    shared = F.aggregate(F.zip_with("centre", "centre2", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    apart = F.sqrt(F.greatest(2 - 2 * shared, F.lit(0.0)))
    within = float(np.sqrt(2 - 2 * cosine)) + SLACK
    in_order = F.xxhash64(F.least("leaf", "other"), F.greatest("leaf", "other")) % 2 == 0
    once = (F.col("leaf") == F.col("other")) | ((F.col("leaf") < F.col("other")) == in_order)
    return head.join(other, ["label", "size"]).where(once & (apart <= F.col("reach") + F.col("reach2") + within)).select("leaf", "other")


def links_between(leaves: DataFrame, cosine: float) -> DataFrame:
    """``class``, ``low`` (a class that it is linked with through links of this task) and ``n`` (vectors linked directly)."""
    left = leaves.select("leaf", "size", "class", "weight", "vectors")
    right = leaves.select(F.col("leaf").alias("other"), F.col("class").alias("class2"), F.col("weight").alias("weight2"), F.col("vectors").alias("vectors2"))
    met = near_leaves(leaves, cosine).join(left, "leaf").join(right, "other")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                names, weights = np.frombuffer(row["class"], np.int64), np.frombuffer(row["weight"], np.int64)
                points = np.frombuffer(row["vectors"]).reshape(-1, row["size"])
                if row["leaf"] == row["other"]:
                    found = Meeting(points, None, weights, None, cosine)
                else:
                    others = np.frombuffer(row["vectors2"]).reshape(-1, row["size"])
                    found = Meeting(points, others, weights, np.frombuffer(row["weight2"], np.int64), cosine)
                    names = np.concatenate([names, np.frombuffer(row["class2"], np.int64)])
                vertex, low = found.forest()
                yield pa.RecordBatch.from_arrays([pa.array(names[vertex]), pa.array(names[low]), pa.array(found.counts[vertex])], ["class", "low", "n"])

    return stored(met.mapInArrow(meet, "class long, low long, n long"), "vector-links")


def near_vectors(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = COSINE
) -> DataFrame:
    """One row per row of ``df``: its id, ``n_links`` and ``component_id``.

    Two vectors are linked when they have the same label and size and a cosine
    of at least ``cosine``; ``n_links`` counts the others linked directly and
    ``component_id`` is the smallest id that links lead to.  Rows without a
    label, and vectors without a direction (null, empty, zero, or with a null,
    infinite or undefined component), are linked with nothing.  Equal vectors
    are linked.  A null id is passed on and is never a ``component_id``
    unless all ids of its group are null; rows that share an id are compared
    like any others.  An empty table gives no rows.
    """
    vector = F.col(vector_col)
    rows = df.select(F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("label"), vector.alias("vector"), usable(vector).alias("usable"))
    marks = [F.when(F.col("usable"), mark).alias(f"mark{i + 1}") for i, mark in enumerate((F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")))]
    rows = rows.withColumn("label", F.when(F.col("usable"), F.col("label"))).select("*", *marks)
    same = ["label", "mark1", "mark2"]
    grouped = rows.where("usable AND label IS NOT NULL").groupBy(*same).agg(
        F.min("id").alias("first_id"), F.count("*").alias("weight"), F.any_value("vector").alias("vector"))
    classes = stored(grouped.withColumn("size", F.size("vector")).withColumn("class", F.monotonically_increasing_id()), "vector-classes")

    links = links_between(leaves_of(near_centres(classes, centres(classes))), cosine)
    counts = links.groupBy("class").agg(F.sum("n").alias("n"))
    groups = connected_components(links.select(F.col("class").alias("a"), F.col("low").alias("b")))
    named = classes.select(F.col("class").alias("vertex"), "first_id").join(groups, "vertex")
    lowest = named.groupBy("component").agg(F.min("first_id").alias("lowest"))
    found = (
        classes.select(*same, "class", "weight", "first_id").join(counts, "class", "left")
        .join(groups, F.col("class") == F.col("vertex"), "left").join(lowest, "component", "left")
        .select(*[F.col(c).alias(f"_{c}") for c in same], (F.col("weight") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                F.coalesce("lowest", "first_id").alias("component_id"))
    )
    matched = rows.select("id", *same).join(found, [F.col(c) == F.col(f"_{c}") for c in same], "left")
    return matched.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among the stored embeddings of each label, and the one of each group to keep."""
    found = near_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
