"""Broken conversations repaired with the fewest edits, by dynamic programming over a shared grammar.

1. Turns are numbered, and each becomes one sign: its role and its first fault.
   A conversation is then a text of signs, cut into pieces of bounded length.
2. Re-Pair gives the pairs of symbols that are most frequent in all pieces a name
   of their own, round by round, so recurring stretches of turns become one symbol.
3. Each rule gets one min-plus matrix of repair costs, with the edits as a rope,
   made from those of its two symbols.  A piece is the product of the few symbols
   that it is left with, and a conversation that of its pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.ordered import ROW, in_order, totals_before
from ledgerloom.llm.repair_costs import FAULTS, FIRST_SIGN, INITIALS, Matrix, Repair, of_rules, product
from ledgerloom.llm.tables import stored

#: Turns in a piece.
PIECE = 4096
#: Rules named in one round, and rounds; what no rule covers is combined turn by turn.
RULES, ROUNDS = 64, 8
FIRST_NAME = 0x100
WHITE = " \t\n\x0b\x0c\r"
REGULAR = {"su", "ua", "au"}
#: Repaired turns handed on at a time.
TURNS_AT_ONCE = 10_000


def signed_turns(turns: DataFrame) -> DataFrame:
    """The ordered turns with their ``place`` from 0, their first ``fault`` and their ``sign``."""
    rows = totals_before(turns, "conv", place=F.lit(1).cast("long"))
    rows = rows.withColumn("words", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))
    first = rows.groupBy("conv", "words").agg(F.min(ROW).alias("first")).select(F.col("first").alias(ROW), F.lit(True).alias("new"))
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("new").isNull(), "duplicate").when(~end.isin(".", "!", "?"), "truncated").otherwise("none")
    initial = F.lit(len(INITIALS) - 1)
    for i, letter in enumerate(INITIALS[:-1]):
        initial = F.when(F.left("role", F.lit(1)) == letter, i).otherwise(initial)
    number = F.array_position(F.array(*map(F.lit, FAULTS)), F.col("fault")) - 1
    rows = rows.join(first, ROW, "left").withColumn("fault", fault)
    return stored(rows.withColumn("sign", F.char(FIRST_SIGN + initial * len(FAULTS) + number)).drop("words", "new"), "signed-turns")


def shortened(text: str, rules: list[tuple[str, str]]) -> str:
    """A text of signs with every pair that has a rule replaced by its name, in the order of the rules."""
    for name, pair in rules:
        text = text.replace(pair, name)
    return text


def pair_rules(pieces: DataFrame) -> list[tuple[str, str]]:
    """Names for the most frequent pairs of symbols, round by round, over the different texts in ``pieces``."""
    rules: list[tuple[str, str]] = []
    texts = stored(pieces.select("signs").distinct(), "sign-texts")
    for _ in range(ROUNDS):

        def pairs(batches: Iterator[pa.RecordBatch], known: list = rules[:]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = Counter()
                for text in batch.column(0).to_pylist():
                    now = shortened(text, known)
                    found.update(map("".join, zip(now, now[1:], strict=False)))
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["pair", "n"])

        counts = texts.mapInArrow(pairs, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        best = counts.where("n > 1").orderBy(F.desc("n"), "pair").limit(RULES).collect()
        if not best:
            break
        rules += [(chr(FIRST_NAME + len(rules) + i), row.pair) for i, row in enumerate(best)]
    return rules


def repairs(pieces: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """``conv``, ``cost``, ``audit`` and ``illegal`` (neighbouring roles that can't follow each other) per conversation."""

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = of_rules(rules)

        @lru_cache(maxsize=10_000)
        def matrix(signs: str) -> tuple[Matrix, int]:
            symbols = shortened(signs, rules)
            whole = known[symbols[0]]
            for symbol in symbols[1:]:
                whole = product(whole, known[symbol])
            return whole, sum(irregular(a, b) for a, b in zip(signs, signs[1:], strict=False))

        at, repair, illegal, last = None, None, 0, ""
        for batch in batches:
            done = []
            for conv, signs in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if repair is None or conv != at:
                    if repair is not None:
                        done.append((at, *repair.cheapest(), illegal))
                    at, repair, illegal, last = conv, Repair(), 0, ""
                part, inside = matrix(signs)
                repair.add(part)
                illegal += inside + (irregular(last, signs[0]) if last else 0)
                last = signs[-1]
            yield rows(done)
        if repair is not None:
            yield rows([(at, *repair.cheapest(), illegal)])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = zip(*done, strict=True) if done else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["conv", "cost", "audit", "illegal"])

    types = [pa.int64(), pa.int64(), pa.string(), pa.int64()]
    ordered = pieces.repartition("conv").sortWithinPartitions("conv", "piece").select("conv", "signs")
    return ordered.mapInArrow(repaired, "conv long, cost long, audit string, illegal long")


def irregular(sign: str, following: str) -> bool:
    """Whether the roles of two turns in a row can't follow each other."""
    roles = (INITIALS[(ord(s) - FIRST_SIGN) // len(FAULTS)] for s in (sign, following))
    return "".join(roles) not in REGULAR


def edited(audits: DataFrame) -> DataFrame:
    """The turns that remain: ``conv``, ``position``, the ``edit``, the ``place`` of the old turn and the new ``role``, null where it stays."""

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv, audit in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                left, place, rows = len(audit) - audit.count("D"), 0, []
                for letter in audit:
                    if letter != "D":
                        role = None if letter == "K" else "user" if left % 2 == 0 else "assistant"
                        rows.append((conv, len(audit) - left, letter, None if letter == "I" else place, role))
                        left -= 1
                    place += letter != "I"
                    if len(rows) == TURNS_AT_ONCE:
                        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)
                        rows = []
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)

    schema = pa.schema([("conv", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("place", pa.int64()), ("new_role", pa.string())])
    return audits.select("conv", "audit").mapInArrow(turns, "conv long, position long, edit string, place long, new_role string")


def repair_conversations(
    df: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and the cheapest repair, and the repaired turns.

    A repaired conversation is empty, or an optional system turn followed by
    user and assistant in turns.  A blank turn, and one whose role and text came
    before, must be deleted.  Deleting costs 2, a new role 1, an inserted empty
    turn 5, and a turn that stays without closing punctuation 5.

    Conversations: ``id_col``, ``gaps`` (numbers missing between the first and
    last turn), ``blank``, ``duplicate`` and ``truncated`` (turns by their first
    fault), ``illegal`` (neighbours whose roles can't follow each other),
    ``cost`` and ``audit`` (the first letter of each edit: keep, rename, delete,
    insert).  Turns: ``id_col``, ``position`` (rising), ``edit``, ``role``, ``text``.

    Ids must be whole numbers; rows without one are left out.  Turns are ordered
    by number, those without one first, then by role and text.  A null role or
    text is empty.  An empty table gives two empty ones.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((role_col, "role"), (text_col, "text")))
    said = df.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("conv"), F.col(turn_col).alias("number"), role, text)
    rows = signed_turns(in_order(said, "conv", "number", "role", "text"))
    pieces = rows.groupBy("conv", F.floor(F.col("place") / PIECE).alias("piece")).agg(F.sort_array(F.collect_list(F.struct("place", "sign"))).alias("turns"))
    pieces = stored(pieces.select("conv", "piece", F.array_join("turns.sign", "").alias("signs")), "sign-pieces")
    audits = stored(repairs(pieces, pair_rules(pieces)), "audits")

    counts = [F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS[1:]]
    gaps = F.max("number") - F.min("number") + 1 - F.count_distinct("number")
    found = rows.groupBy("conv").agg(F.coalesce(gaps, F.lit(0)).alias("gaps"), *counts).join(audits, "conv")
    left = edited(audits).join(rows.select("conv", "place", "role", "text"), ["conv", "place"], "left")
    turns = left.select(F.col("conv").alias(id_col), "position", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return found.select(F.col("conv").alias(id_col), "gaps", *FAULTS[1:], "illegal", "cost", "audit"), turns
