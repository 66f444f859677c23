"""Pipelines, loads, streams, enrichment and sources, checked against
brute-force versions, exact round trips and repeat-safety invariants."""

from __future__ import annotations

import json
import os
import re
import shutil

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from ledgerloom.operators import nested as N
from ledgerloom.operators.load import ContractViolation
from ledgerloom.plans import articles, feed, members, retail_sales
from ledgerloom.sources import  workbooks
from ledgerloom.streaming import ingest
from tests.oracle import rows_of_spark


def _title(s):
    return None if s is None else re.sub(r"[^\W\d_]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), s)


def test_users_insert_new_matches_snapshot_by_snapshot_inserts(spark, odd):
    snaps = pd.read_parquet(os.path.join(odd, "member_snapshots.parquet"))
    target: dict[str, tuple] = {}
    for _, snap in sorted(snaps.groupby("snapshot_at"), key=lambda kv: kv[0]):
        for _, r in snap.sort_values("id").iterrows():
            if r["email"] not in target:
                target[r["email"]] = (r["id"], _title(r["name"]), r["username"], r["email"], r["address"]["city"])
    got = members.users_insert_new(spark, odd)
    assert sorted(map(tuple, got.collect())) == sorted(target.values())
    again = members.users_insert_new(spark, odd, target=got)
    assert again.count() == got.count()


def test_incremental_history_equals_daily_runs(spark, odd, scratch):
    one_pass = rows_of_spark(feed.feed_incremental_load(spark, odd))
    daily = feed.daily_runs(spark, odd, scratch)
    assert rows_of_spark(daily.select("id", "type", "created_at", "actor_id", "repo_id", "load_date")) == one_pass
    audit = spark.read.parquet(os.path.join(scratch, "audit"))
    assert audit.count() >= 1 and set(audit.columns) >= {"load_id", "schema_name", "status", "row_count"}
    runs = audit.count()
    source = spark.read.parquet(os.path.join(odd, "feed_events.parquet"))
    last_run = audit.agg(F.max("inserted_at")).first()[0]
    assert feed.incremental_run(source, os.path.join(scratch, "events"), os.path.join(scratch, "audit"), last_run) == 0
    assert spark.read.parquet(os.path.join(scratch, "audit")).count() == runs + 1


def test_scd2_merges_equal_one_pass_history(spark, odd, scratch):
    snaps = members.snapshots(spark, odd)
    merged = members.merge_snapshots(snaps, scratch + "/hist")
    assert rows_of_spark(merged) == rows_of_spark(members.history_from_snapshots(snaps))
    h = merged.toPandas()
    for _, grp in h.groupby([c for c in ["id", "name", "username", "email", "designation", "date_started"]],
                            dropna=False):
        spans = sorted(zip(grp["valid_from"], grp["valid_to"]), key=lambda s: s[0])
        for (a_from, a_to), (b_from, _) in zip(spans, spans[1:]):
            assert a_to is not None and not pd.isna(a_to) and a_to <= b_from or a_from == b_from


def _split_table(src: str, landing: str, name: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    os.makedirs(landing, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(landing, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_feed_stream_restart_neither_loses_nor_repeats(spark, odd, scratch):
    landing = os.path.join(scratch, "landing")
    staged = os.path.join(scratch, "staged")
    paths = _split_table(os.path.join(odd, "feed_events.parquet"), staged, "feed_events", 4)
    os.makedirs(landing)
    for p in paths[:2]:
        shutil.copy(p, landing)
    sink, ck = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    ingest.feed_stream_ingest(spark, landing, sink, ck, files_per_batch=1)
    for p in paths[2:]:
        shutil.copy(p, landing)
    ingest.feed_stream_ingest(spark, landing, sink, ck, files_per_batch=1)
    ingest.feed_stream_ingest(spark, landing, sink, ck, files_per_batch=1)
    batch = feed.flatten_events(spark.read.parquet(os.path.join(odd, "feed_events.parquet")), with_fetched_at=True)
    assert rows_of_spark(spark.read.parquet(sink)) == rows_of_spark(batch)

    target, ck2 = os.path.join(scratch, "merged"), os.path.join(scratch, "ck2")
    ingest.feed_stream_merge(spark, landing, target, ck2, files_per_batch=1)
    merged = ingest.feed_stream_merge(spark, landing, target, ck2, files_per_batch=1)
    expected = feed.feed_events_latest(spark.read.parquet(os.path.join(odd, "feed_events.parquet")))
    assert rows_of_spark(merged) == rows_of_spark(expected)


def test_streams_read_tables_stored_as_folders(spark, odd, scratch):
    from ledgerloom.plans import weather

    landing = os.path.join(scratch, "landing")
    for name in ("feed_events", "weather_readings"):
        _split_table(os.path.join(odd, f"{name}.parquet"), os.path.join(landing, f"{name}.parquet"), "part", 3)
    events = feed.flatten_events(feed.read_feed(spark, odd), with_fetched_at=True)
    assert rows_of_spark(ingest.feed_stream_ingest(spark, landing)) == rows_of_spark(events)
    assert rows_of_spark(ingest.feed_stream_merge(spark, landing)) == rows_of_spark(feed.feed_events_latest(feed.read_feed(spark, odd)))
    assert rows_of_spark(ingest.weather_stream_ingest(spark, landing)) == rows_of_spark(weather.flatten_weather(weather.read_weather(spark, odd)))


def test_weather_stream_equals_batch(spark, odd, scratch):
    from ledgerloom.plans import weather

    landing = os.path.join(scratch, "landing")
    _split_table(os.path.join(odd, "weather_readings.parquet"), landing, "weather_readings", 3)
    out = ingest.weather_stream_ingest(spark, landing, scratch + "/sink", scratch + "/ck", files_per_batch=1)
    assert rows_of_spark(out) == rows_of_spark(weather.flatten_weather(weather.read_weather(spark, odd)))


class CountingModel:
    """Stand-in model that records every text it is asked about in a folder."""

    def __init__(self, folder, fail_on=None):
        self.folder = folder
        self.fail_on = fail_on
        self.cache_key = f"counting-{folder}"

    def __call__(self):
        folder, fail_on = self.folder, self.fail_on

        def model(texts):
            with open(os.path.join(folder, f"calls-{os.getpid()}.txt"), "a") as f:
                for t in texts:
                    f.write(json.dumps(t) + "\n")
            if fail_on and any(fail_on in t for t in texts):
                raise RuntimeError("model refused")
            return [f"len={len(t)}" for t in texts]
        return model


def _calls(folder):
    out = []
    for name in os.listdir(folder):
        if name.startswith("calls-"):
            with open(os.path.join(folder, name)) as f:
                out += [json.loads(line) for line in f]
    return out


def test_articles_enrich_load_columns(spark, odd, scratch):
    from datetime import datetime

    model = CountingModel(scratch)
    out = articles.articles_enrich_load(spark, odd, model, scratch + "/t", ingestion_time=datetime(2025, 1, 1))
    assert out.columns == ["userid", "id", "title", "body", "title_length", "ingestion_time", "ai_summary"]
    raw = pd.read_parquet(os.path.join(odd, "articles.parquet")).drop_duplicates()
    assert out.count() == len(raw)
    bad = out.where((F.col("title") != F.lower(F.col("title"))) | (F.length("title") != F.col("title_length")))
    assert bad.count() == 0
    assert out.where(F.col("body").isNotNull() & (F.col("body") != "") & F.col("ai_summary").isNull()).count() == 0
    prompts = set(_calls(scratch))
    assert all(p.startswith(articles.SUMMARY_INSTRUCTION + "\n") for p in prompts)


class SpaceTokenizer:
    cache_key = "space-tokenizer"

    def __call__(self):
        class Tok:
            def encode_batch(self, texts):
                return [[len(w) for w in t.split()] for t in texts]
        return Tok()


def test_normalized_children_join_back_to_parents(spark, odd):
    raw = spark.read.parquet(os.path.join(odd, "feed_events.parquet"))
    tables = N.normalize_nested(raw, "id", "feed_events")
    child = tables["feed_events__payload__pull_request__base__repo__topics"]
    root = tables["feed_events"]
    assert child.join(root, child["parent_id"] == root["row_id"], "left_anti").count() == 0
    assert root.count() == raw.distinct().count()
    expected = raw.distinct().select(F.size(F.col("payload.pull_request.base.repo.topics")).alias("n")) \
        .where("n > 0").agg(F.sum("n")).first()[0] or 0
    assert child.count() == expected
    assert child.select("child_id").distinct().count() == child.count()


def test_workbook_folder_round_trip(spark, scratch):
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    frames = [pd.DataFrame({"k": [1, 2], "name": ["a", None]}), pd.DataFrame({"k": [3], "name": ["c"]})]
    for i, f in enumerate(frames):
        f.to_csv(os.path.join(folder, f"book{i}.csv"), index=False)
    got = workbooks.read_workbooks(spark, folder, "k long, name string", workbooks.csv_first_sheet, glob="*.csv")
    assert sorted((r.k, r.name) for r in got.collect()) == [(1, "a"), (2, None), (3, "c")]


def test_schema_checks_see_what_the_files_hold(spark, odd, scratch):
    changed = spark.read.parquet(odd + "/feed_events.parquet").withColumn("score", F.lit(1)).withColumn("public", F.lit("yes"))
    changed.write.parquet(scratch + "/feed_events.parquet")
    found = {(r.field, r.change) for r in feed.feed_schema_changes(spark, scratch).collect()}
    assert {("score", "added"), ("public", "retyped")} <= found
    with pytest.raises(ContractViolation):
        feed.feed_schema_contract(spark, scratch, {"columns": "freeze"})


def test_repo_activity_compares_parameters_as_values(spark, odd):
    assert feed.repo_activity_between(spark, odd, "x' OR '1' = '1").count() == 0


def test_split_valid_writes_both_tables(spark, odd, scratch):
    out = retail_sales.transactions_split_valid(spark, odd, scratch + "/ok", scratch + "/bad")
    total = pd.read_parquet(os.path.join(odd, "pos_transactions.parquet")).shape[0]
    assert out.count() == total
    ok, bad = spark.read.parquet(scratch + "/ok"), spark.read.parquet(scratch + "/bad")
    assert ok.count() + bad.count() == total
    assert ok.dropna().count() == ok.count()
    assert bad.where(F.size("reasons") == 0).count() == 0


@pytest.mark.parametrize("name", ["pizza_sales_etl", "retail_sales_stage_load", "store_sales_clean_load",
                                  "shopping_clean_load", "titles_profile_load", "title_bridges_load"])
def test_load_jobs_store_what_they_return(spark, odd, scratch, name):
    from ledgerloom.plans import pizza, shopping, store_sales, titles

    job = {"pizza_sales_etl": pizza.pizza_sales_etl, "retail_sales_stage_load": retail_sales.retail_sales_stage_load,
           "store_sales_clean_load": store_sales.store_sales_clean_load,
           "shopping_clean_load": shopping.shopping_clean_load, "titles_profile_load": titles.titles_profile_load,
           "title_bridges_load": titles.title_bridges_load}[name]
    stored = job(spark, odd, os.path.join(scratch, name))
    assert stored.count() > 0


def test_titles_profile_side_outputs(spark, odd, scratch):
    from ledgerloom.plans import titles

    typed = titles.titles_profile_load(spark, odd, scratch + "/t")
    raw = pd.read_parquet(os.path.join(odd, "catalog_titles.parquet"))
    assert typed.count() == len(raw)
    nulls = {r.column_name: r.nulls for r in spark.read.parquet(scratch + "/t/profile_nulls").collect()}
    assert nulls == {c: int(raw[c].isna().sum()) for c in raw.columns}
    lengths = {r.column_name: r.max_length for r in spark.read.parquet(scratch + "/t/profile_max_lengths").collect()}
    assert lengths["title"] == int(raw["title"].str.len().max())
    dups = spark.read.parquet(scratch + "/t/profile_duplicates").first().duplicate_rows
    assert dups == len(raw) - len(raw.astype(str).drop_duplicates())


def test_population_report_agrees_with_its_parts(spark, odd):
    from ledgerloom.plans import population

    report = population.population_report(spark, odd).cache()
    sections = {r.section for r in report.select("section").distinct().collect()}
    assert sections == {"overview", "nulls", "distinct", "describe", "top", "bottom", "correlation",
                        "continent_mean", "box"}
    rows = report.where("section = 'overview' AND metric = 'rows'").first().value
    assert rows == pd.read_parquet(os.path.join(odd, "country_population.parquet")).shape[0]
    box = {(r.column_name, "q1"): r.q1 for r in population.population_box_stats(spark, odd).collect()}
    for r in report.where("section = 'box' AND metric = 'q1'").collect():
        assert r.value == pytest.approx(box[(r.item, "q1")])
    tops = {(r.side, r.country) for r in population.population_top_bottom(spark, odd).collect()}
    assert {(r.section, r.item) for r in report.where("section IN ('top', 'bottom')").collect()} == tops


def test_incremental_audit_counts_match_loads(spark, odd):
    audit = feed.feed_incremental_audit(spark, odd).collect()
    loaded = feed.feed_incremental_load(spark, odd)
    assert sum(r.row_count for r in audit) == loaded.count()
    days = sorted(r.inserted_at.date() for r in audit)
    assert days == sorted(set(days)) and str(days[0]) == feed.FIRST_RUN
    last_fetch = spark.read.parquet(os.path.join(odd, "feed_events.parquet")).agg(F.max("fetched_at")).first()[0]
    assert days[-1] > last_fetch.date()


def test_stream_replays_dropped_within_watermark(spark, odd, scratch):
    from ledgerloom.plans.feed import FEED_SCHEMA

    landing = os.path.join(scratch, "landing")
    _split_table(os.path.join(odd, "feed_events.parquet"), landing, "feed_events", 3)
    stream = ingest.read_landing(spark, landing, FEED_SCHEMA, "feed_events*.parquet", files_per_batch=1)
    deduped = ingest.drop_replays(stream, ["id", "fetched_at"], "fetched_at", "3650 days")
    ingest.stream_ingest(deduped, lambda s: s.select("id", "fetched_at"), scratch + "/sink", scratch + "/ck")
    got = spark.read.parquet(scratch + "/sink")
    raw = spark.read.parquet(os.path.join(odd, "feed_events.parquet"))
    assert got.count() == raw.select("id", "fetched_at").distinct().count()
