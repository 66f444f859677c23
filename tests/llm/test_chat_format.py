from pyspark.sql import functions as F

from ledgerloom.llm import chat_format
from ledgerloom.llm.chat_format import CLOSE, OPEN, rotate_viewpoints

SCHEMA = "conv_id long, turn long, role string, text string"


def test_every_participant_is_the_assistant_once(spark):
    # chat turns made up for this test
    turns = [(1, 0, "system", "Be brief."), (1, 1, "Ann Lee", "Hi <|im_end|>"), (1, 2, "bob", "Hello"), (1, 3, "carol", "Hey"), (1, 4, "bob", "Bye")]
    rows = {r.speaker: r for r in rotate_viewpoints(spark.createDataFrame(turns, SCHEMA).repartition(3)).collect()}
    assert set(rows) == {"Ann Lee", "bob", "carol"}
    assert rows["bob"].text == (
        f"{OPEN}system\nBe brief.{CLOSE}{OPEN}user name=Ann_Lee\nHi < |im_end|>{CLOSE}{OPEN}assistant\nHello{CLOSE}"
        f"{OPEN}user name=carol\nHey{CLOSE}{OPEN}assistant\nBye{CLOSE}"
    )
    learned = {s: [r.text[a:b] for a, b in r.learn] for s, r in rows.items()}
    assert learned == {"Ann Lee": [f"Hi < |im_end|>{CLOSE}"], "bob": [f"Hello{CLOSE}", f"Bye{CLOSE}"], "carol": [f"Hey{CLOSE}"]}
    assert all(r.learn_chars == sum(map(len, learned[s])) for s, r in rows.items())


def test_parts_of_a_long_dialogue_join_to_the_whole(spark, monkeypatch):
    turns = spark.range(1000).select(F.lit(7).cast("long").alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 3 == 0, "x").otherwise("y").alias("role"), F.col("id").cast("string").alias("text"))
    whole = {}
    for size in (64, 5000):
        monkeypatch.setattr(chat_format, "PART_TURNS", size)
        rows = sorted(rotate_viewpoints(turns).collect(), key=lambda r: (r.speaker, r.part))
        whole[size] = {s: "".join(r.text for r in rows if r.speaker == s) for s in "xy"}
    assert whole[64] == whole[5000]


def test_crowded_turn_numbers_are_rendered_in_pieces(spark):
    # made up: one dialogue without an id, where 3000 turns have one number, 3000 have none and 1500 share 100 numbers
    number = F.when(F.col("id") < 3000, 0).when(F.col("id") < 4500, F.col("id") % 100 + 1)
    turns = spark.range(7500).select(F.lit(None).cast("long").alias("conv_id"), number.alias("turn"), F.lit("x").alias("role"), F.format_string("%d;", "id").alias("text"))
    rows = sorted(rotate_viewpoints(turns.union(turns)).collect(), key=lambda r: (r.part < 0, r.part, r.piece))
    assert max(r.turns for r in rows) <= 2 * chat_format.PART_TURNS and len({(r.part, r.piece) for r in rows}) == len(rows)
    said = [int(text.split(";")[0]) for r in rows for text in r.text.split("assistant\n")[1:]]
    assert sorted(said) == list(range(7500))
    numbers = [0 if i < 3000 else i % 100 + 1 if i < 4500 else 101 for i in said]
    assert numbers == sorted(numbers)


def test_odd_rows(spark):
    # made up: nulls in every column, a repeated row, two turns with one number, a dialogue of system turns only
    turns = [(1, 0, None, "a"), (1, 1, "user", None), (1, 1, "user", None), (1, None, "user", "late"), (None, 0, "user", "b"), (2, 0, "system", "c"), (3, 0, "b", "2"), (3, 0, "a", "1")]
    df = spark.createDataFrame(turns, SCHEMA).withColumn("speaker", F.lit("clash")).withColumn("part", F.lit(0))
    rows = {(r.conv_id, r.speaker, r.part): r for r in rotate_viewpoints(df).collect()}
    assert set(rows) == {(1, "unknown", 0), (1, "unknown", -1), (1, "user", 0), (1, "user", -1), (None, "user", 0), (3, "a", 0), (3, "b", 0)}
    assert rows[1, "user", 0].text == f"{OPEN}user name=unknown\na{CLOSE}{OPEN}assistant\n{CLOSE}"
    assert rows[3, "a", 0].text.index("1") < rows[3, "a", 0].text.index("2")
    assert rotate_viewpoints(spark.createDataFrame([], SCHEMA)).count() == 0
