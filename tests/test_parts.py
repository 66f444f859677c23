"""Tables that change by whole parts."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerloom.operators.parts import NO_PART, backfill, current, merge_latest, read_parts, replace_parts, withdraw


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_merge_rewrites_only_parts_with_keys_of_the_batch(spark, scratch):
    first = spark.range(500).select("id", F.lit(1).alias("at"), F.lit("old").alias("what"))
    merge_latest(first, scratch, ["id"], "at", buckets=16)
    before = current(spark, scratch)
    merge_latest(spark.createDataFrame([(7, 2, None), (8, 0, "late"), (900, 1, "new")], "id long, at int, what string"), scratch, ["id"], "at", buckets=3)
    after = current(spark, scratch)
    assert len(before.folders) == 16 and 1 <= sum(before.folders[p] != after.folders[p] for p in before.folders) <= 3
    expected = {i: (i, 1, "old") for i in range(500)} | {7: (7, 2, None), 900: (900, 1, "new")}
    assert rows(read_parts(spark, scratch)) == sorted(expected.values(), key=str)


def test_a_change_that_fails_midway_changes_nothing(spark, scratch):
    merge_latest(spark.range(50).withColumn("at", F.lit(1)), scratch, ["id"], "at")
    before = current(spark, scratch)
    failing = spark.range(100).withColumn("at", F.when(F.col("id") == 77, F.raise_error(F.lit("broken row")).cast("int")).otherwise(2))
    with pytest.raises(PySparkException):
        replace_parts(failing, scratch, F.col("id") % 5)
    assert current(spark, scratch) == before and read_parts(spark, scratch).where("at = 1").count() == 50


def test_backfill_takes_out_days_that_the_source_lost(spark, scratch):
    # made up: a day that goes, one that changes, and rows without a day
    table = spark.createDataFrame([(1, "2024-01-01"), (2, "2024-01-02"), (3, "2024-01-03"), (4, None)], "id int, day string").withColumn("day", F.col("day").cast("date"))
    version = replace_parts(table, scratch, F.col("day"))
    assert set(version.folders) == {"2024-01-01", "2024-01-02", "2024-01-03", NO_PART}
    source = spark.createDataFrame([(5, "2024-01-02"), (6, "2024-01-03")], "id int, day string").withColumn("day", F.col("day").cast("date"))
    assert [r[0] for r in rows(backfill(source, scratch, "day", "2024-01-01", "2024-01-03"))] == [3, 4, 5]
    assert [r[0] for r in rows(backfill(source.limit(0), scratch, "day", "2024-01-01", "2024-01-03"))] == [3, 4]


def test_withdrawal_restores_what_faulty_rows_had_overwritten(spark, scratch):
    # made up: a key that a faulty row changed, one that only faulty rows have, one changed back since, and no key
    delivered = spark.createDataFrame(
        [(1, 1, "a", None), (1, 2, None, "bad"), (2, 1, "b", "bad"), (3, 1, "c", "bad"), (3, 2, "d", "good"), (None, 1, None, None), (None, 2, "e", "bad")],
        "id long, at int, what string, source string",
    )
    merge_latest(delivered, scratch, ["id"], "at", buckets=8)
    sound = sorted([(1, 1, "a", None), (3, 2, "d", "good"), (None, 1, None, None)], key=str)
    after = withdraw(delivered, F.col("source") == "bad", scratch, ["id"], "at")
    assert rows(read_parts(spark, scratch)) == sound
    assert withdraw(delivered, F.col("source") == "bad", scratch, ["id"], "at") == after
    assert withdraw(delivered, F.col("source") == "unknown", scratch, ["id"], "at") == after
    merge_latest(spark.createDataFrame([(2, 3, "f", None)], delivered.schema), scratch, ["id"], "at")
    assert (2, 3, "f", None) in rows(read_parts(spark, scratch))


def test_odd_tables(spark, scratch):
    assert current(spark, scratch) is None and read_parts(spark, scratch) is None
    empty = spark.createDataFrame([], "id long, at int")
    assert withdraw(empty, F.lit(True), scratch, ["id"], "at") is None
    assert merge_latest(empty, scratch, ["id"], "at") is None
    replace_parts(empty, scratch, F.col("id"))
    assert read_parts(spark, scratch).count() == 0
