"""Chat training texts from dialogues with several parties, one per point of view.

For every participant of a dialogue the whole dialogue is rendered with that
speaker as the assistant and everybody else as a named user.  Only what the
assistant says is trained on, so each rendering carries the spans of text to
learn.  System turns are shown to everyone and belong to no participant.

Long dialogues are rendered in parts of ``PART_TURNS`` turn numbers each, and a
part with more turns than that in pieces, so no task ever holds a dialogue whole;
joined in order, the parts and their pieces give it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.sources.tables import read_table

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: Turns with numbers in the same range of this length are rendered together, about this many at a time.
PART_TURNS = 256
#: The name of a speaker that is not given.
UNNAMED = "unknown"
SYSTEM = "system"


def plain(text: Column) -> Column:
    """The text with ``<|`` broken up, so that a turn can't forge the marks between turns; null becomes empty."""
    return F.replace(F.coalesce(text.cast("string"), F.lit("")), F.lit("<|"), F.lit("< |"))


def header(speaker: Column, viewpoint: Column) -> Column:
    """What stands before a turn, seen from ``viewpoint``."""
    name = F.regexp_replace(plain(speaker), r"\s+", "_")
    role = F.when(speaker == viewpoint, "assistant").when(speaker == SYSTEM, SYSTEM).otherwise(F.concat(F.lit("user name="), name))
    return F.concat(F.lit(OPEN), role, F.lit("\n"))


def in_pieces(turns: DataFrame) -> DataFrame:
    """``turns`` with the ``piece`` of its part that each turn falls in, from 0; a piece has about ``PART_TURNS`` turns, twice that at most.

    The turns before a number in its part tell its piece.  Only a number that
    more than ``PART_TURNS`` turns have is itself cut, by a hash of the turns.
    """
    part = Window.partitionBy("id", "part")
    earlier = part.orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    numbers = turns.groupBy("id", "part", "turn").agg(F.count("*").alias("n"))
    numbers = numbers.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).withColumn("all", F.sum("n").over(part))
    crowded = numbers.where(F.col("all") > PART_TURNS).select(F.col("id").alias("of"), F.col("turn").alias("number"), "n", "before")
    spread = F.when(F.col("n") > PART_TURNS, F.pmod(F.xxhash64("speaker", "said"), F.col("n"))).otherwise(0)
    piece = F.coalesce(F.floor((F.col("before") + spread) / PART_TURNS), F.lit(0))
    found = turns.join(crowded, F.col("id").eqNullSafe(F.col("of")) & F.col("turn").eqNullSafe(F.col("number")), "left")
    return found.select(*turns.columns, piece.alias("piece"))


def rotate_viewpoints(
    df: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per dialogue, participant, part and piece: the rendered text and the spans to learn.

    Columns: ``id_col``, ``speaker``, ``part`` (from 0), ``piece`` (of the part,
    from 0; most parts have one), ``turns``, ``text``, ``learn`` (array of ``start`` and ``end``, in characters of ``text``; the
    mark that ends a turn is learned too) and ``learn_chars``.

    Repeated rows count once.  Turns with the same number are ordered by
    speaker and text, within each piece if they fill several; turns without a
    number come in a last part of their own, which is numbered -1.
    A null speaker is the participant ``unknown``; a null text is an empty
    turn; a null dialogue id is a dialogue like any other.  A participant gets
    a row for every piece, also where they say nothing.  Dialogues with system
    turns only, and empty tables, give no rows.
    """
    turns = df.select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(speaker_col).cast("string"), F.lit(UNNAMED)).alias("speaker"), plain(F.col(text_col)).alias("said"),
    ).distinct()
    turns = in_pieces(turns.withColumn("part", F.floor(F.col("turn") / PART_TURNS)))
    parts = turns.groupBy("id", "part", "piece").agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "said"))).alias("turns"))
    people = turns.where(F.col("speaker") != SYSTEM).select(F.col("id").alias("of"), F.col("speaker").alias("viewpoint")).distinct()
    seen = parts.join(people, F.col("id").eqNullSafe(F.col("of")))

    viewpoint = F.col("viewpoint")
    rendered = F.transform("turns", lambda t: F.struct(
        header(t["speaker"], viewpoint).alias("head"), F.concat(t["said"], F.lit(CLOSE)).alias("body"), (t["speaker"] == viewpoint).alias("own")
    ))
    nowhere = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("learn"))

    def advance(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["own"], F.concat(state["learn"], span)).otherwise(state["learn"]).alias("learn"))

    return (
        seen.withColumn("shown", rendered)
        .withColumn("learn", F.aggregate("shown", nowhere, advance, lambda state: state["learn"]))
        .select(
            F.col("id").alias(id_col), F.col("viewpoint").alias("speaker"),
            F.coalesce(F.col("part"), F.lit(-1)).cast("long").alias("part"), "piece", F.size("turns").alias("turns"),
            F.array_join(F.transform("shown", lambda t: F.concat(t["head"], t["body"])), "").alias("text"), "learn",
            F.aggregate("learn", F.lit(0), lambda total, span: total + span["end"] - span["start"]).alias("learn_chars"),
        )
    )


def conversation_viewpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored conversation from the point of view of each participant; see ``rotate_viewpoints``."""
    return rotate_viewpoints(read_table(spark, folder, "conversations"))
