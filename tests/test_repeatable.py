"""Loads that are run again, exact means, and texts that survive a CSV file."""

import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from ledgerloom.operators import clean, relational
from ledgerloom.plans import members
from ledgerloom.sources import files
from ledgerloom.streaming import ingest


def test_a_second_history_run_changes_nothing(spark, scratch):
    rows = [(datetime(2024, 1, 1), 1, "a"), (datetime(2024, 1, 1), 2, "b"), (datetime(2024, 2, 1), 1, "x"), (datetime(2024, 3, 1), 1, "a"), (datetime(2024, 3, 1), 3, "c")]
    snaps = spark.createDataFrame(rows, "snapshot_at timestamp, id long, name string")

    def run(until):
        return sorted(map(str, members.merge_snapshots(snaps.where(F.col("snapshot_at") < until), scratch + "/history").collect()))

    run("2024-02-15")  # the first two loads; the next run goes on from there
    first = run("2025-01-01")
    assert run("2025-01-01") == first
    assert first == sorted(map(str, members.merge_snapshots(snaps, scratch + "/fresh").collect()))


def test_a_new_checkpoint_keeps_an_existing_merged_table(spark, scratch):
    def merge(ids, checkpoint):
        landing = f"{scratch}/{checkpoint}-in"
        spark.createDataFrame([(i, checkpoint) for i in ids], "id long, at string").write.parquet(landing)
        ingest.stream_merge(spark.readStream.schema("id long, at string").parquet(landing), scratch + "/merged", ["id"], "at", f"{scratch}/{checkpoint}")
        return {r.id: r["at"] for r in ingest.current_state(spark, scratch + "/merged").collect()}

    merge(range(5), "a")
    assert merge([4, 7], "b") == {0: "a", 1: "a", 2: "a", 3: "a", 4: "b", 7: "b"}


def test_means_never_round_up(spark):
    df = spark.range(10_000_000).select(F.when(F.col("id") == 0, 2).otherwise(3).alias("x"))
    assert df.agg(clean.int_mean("x")).first()[0] == 2
    assert df.where("x > 5").agg(clean.int_mean("x")).first()[0] is None


def test_equal_means_tie_in_any_order(spark):
    values = [0.1, 0.2, 0.3, 7.7, 1e-3] * 40
    df = spark.createDataFrame([(g, v) for g, vs in (("a", values), ("b", values[::-1]), ("c", sorted(values))) for v in vs], "g string, v double")
    means = df.repartition(7).groupBy("g").agg(relational.exact_mean("v").alias("m")).withColumn("all", F.lit(1))
    assert relational.top_per_group_with_ties(means, ["all"], "m").count() == 3


def test_texts_survive_a_csv_file(spark, scratch):
    texts = [" Oslo ", "", None, 'a "quoted" name', "two\nlines", "back\\slash", "comma, too", '"', "\ttab"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, name string")
    files.write_csv(df, scratch + "/names")
    assert [r.name for r in files.read_csv(spark, scratch + "/names", df.schema).orderBy("id").collect()] == texts
