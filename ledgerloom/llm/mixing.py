"""Mixing sources to target weights with a curriculum that changes over training.

Every source has a weight that moves in a straight line from ``early`` to
``late`` while training goes from 0 to 1.  The integral of that schedule is
the source's share of all words; inverting it turns the words a source has
given so far into the moment of training at which its next document is due.
Sorting by that moment yields the mixed order.

A source gives its documents in a fixed random order, and at most
``MAX_PASSES`` times; what it can't give is shared out among the others by
weight.  Running totals are kept per small hash bucket of a source, so a
source that holds most rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.bloom import split_by_filter
from ledgerloom.llm.tables import stored
from ledgerloom.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Words of the mix as a share of all words, and how often a document is used at most.
MIX_SHARE, MAX_PASSES = 1.5, 2
#: Weights by turns over the sources in name order, and how each changes: late over early weight.
WEIGHTS, LATE_OVER_EARLY = (3.0, 1.0, 2.0), (0.5, 3.0, 1.0)
#: Rows that a running total covers in one task, about.
BUCKET_ROWS = 50_000


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_recipe(sources: DataFrame) -> DataFrame:
    """Weights for each row of ``sources`` (column ``source``), by turns in code-point order, a null source last."""
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(WEIGHTS)

    def by_turn(values: tuple[float, ...]) -> Column:
        return F.element_at(F.array(*[F.lit(v) for v in values]), (turn + 1).cast("int"))

    return sources.select("source", by_turn(WEIGHTS).alias("weight"), by_turn(LATE_OVER_EARLY).alias("tilt"))


def source_targets(sizes: DataFrame, recipe: DataFrame, share: float = MIX_SHARE, passes: int = MAX_PASSES) -> DataFrame:
    """The words each source gives: by weight, but at most ``passes`` times its size, the excess reshared.

    ``sizes`` and ``recipe`` have one row per source.  In order of
    size over weight, sources are capped for as long as the fair price (words
    left per weight left) is above their own; the highest price is the final one.
    """
    limits = sizes.alias("s").join(recipe.alias("r"), F.col("s.source").eqNullSafe(F.col("r.source"))).select(
        "s.source", "source_size", "weight", "tilt", (F.col("source_size") * float(passes)).alias("most")
    )
    before = Window.orderBy(F.col("most") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing).partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    priced = limits.withColumn("price", left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return priced.withColumn("target", F.least(F.max("price").over(everything) * F.col("weight"), "most")).drop("price", "most", "weight")


def moment(given: Column, target: Column, tilt: Column) -> Column:
    """When a source has given ``given`` of its ``target`` words, from 0 to 1.

    With weights from 1 - s to 1 + s the share given at moment u is
    ``u * (1 - s) + s * u ** 2``; this is its inverse.
    """
    s = (tilt - 1) / (tilt + 1)
    y = F.least(given / target, F.lit(1.0))
    return 2 * y / ((1 - s) + F.sqrt((1 - s) * (1 - s) + 4 * s * y))


def mix_plan(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", recipe=source_recipe, key: str | None = None) -> DataFrame:
    """One row per document, in the order of training: how much of it the mix takes and when.

    Columns: ``id_col``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (words of its source in the mix), ``taken`` (words of this
    document in the mix, repeats counted), ``first_at`` and ``second_at``
    (moments from 0 to 1; null when not taken).  The document at which a source
    reaches its target is taken in part.  Null texts have size 0 and are taken
    with no words; null sources are a source of their own.  Rows that repeat an
    id are each a document.  An empty table gives an empty result.  ``key``
    may name a column to add: a hash of id and text.
    """
    keys = {key: F.xxhash64(id_col, text_col)} if key else {}
    rows = df.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), *[k.alias(n) for n, k in keys.items()])
    order = F.xxhash64("id", "size")
    rows = stored(rows.withColumn("turn", order), "mix-sizes")
    buckets = max(1, rows.count() // BUCKET_ROWS)
    # the top bits of the hash, so buckets are ranges of the source's order
    rows = rows.withColumn("bucket", F.floor((F.shiftrightunsigned("turn", 32) * F.lit(buckets)) / F.lit(2.0**32)))
    parts = rows.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    sizes = parts.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, recipe(sizes.select("source")))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    known = parts.alias("p").join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source"))).select(
        F.col("p.source").alias("of"), F.col("bucket").alias("part"), "base", "source_size", "target", "tilt"
    )
    within = Window.partitionBy("source", "bucket").orderBy(F.shiftrightunsigned("turn", 32), "turn", "id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        rows.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(known, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("part")))
        .withColumn("start", F.col("base") + F.col("within"))
    )
    due = F.round("target").cast("long")

    def take(start: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.col("size"), due - start))

    def at(start: Column, taken: Column) -> Column:
        return F.when((taken > 0) | ((F.col("size") == 0) & (start < due)), moment(start, F.col("target"), F.col("tilt")))

    first, again = F.col("start"), F.col("start") + F.col("source_size")
    return placed.select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target", (take(first) + take(again)).alias("taken"),
        at(first, take(first)).alias("first_at"), F.when(take(again) > 0, at(again, take(again))).alias("second_at"), *keys,
    ).orderBy("first_at", id_col)


def mixed(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of ``df`` in the order of training, as often as the mix takes them, all columns kept.

    A document that the mix takes in part is given whole.  A document is found
    again by its id and text; of rows that share both, each gets one of their
    places in the plan.  Only such rows are numbered; all others shuffle once.
    """
    plan = stored(mix_plan(df, id_col, text_col, source_col, key="key"), "mix-plan")
    nth = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    due = plan.select("key", nth.alias("nth"), F.array_compact(F.array("first_at", "second_at")).alias("times"))
    repeated = plan.groupBy("key").count().where("count > 1").select("key")
    maybe, single = split_by_filter(df.select(F.struct("*").alias("row"), F.xxhash64(id_col, text_col).alias("key")), "key", repeated, "key")
    packed = single.withColumn("nth", F.lit(1)).unionByName(maybe.withColumn("nth", nth))
    return packed.join(due, ["key", "nth"]).select("row", "key", F.explode("times").alias("at")).orderBy("at", "key").select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of all stored documents; see ``mix_plan``."""
    return mix_plan(read_table(spark, folder, "documents"))
