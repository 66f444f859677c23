"""Activity feed: flatten raw feed events, load them incrementally by a
``created_at`` cursor, normalize nested records into parent and child tables,
and check batches against a known schema.

Raw feed pages overlap, so events repeat (exact copies, or fetched again
later with a changed ``extra_data``) and some arrive days late.
"""

from __future__ import annotations

import logging
import os
import uuid
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.dates import iso_to_epoch, iso_to_timestamp, utc_date
from ledgerloom.operators import load as L
from ledgerloom.operators import nested as N
from ledgerloom.operators import profile as P
from ledgerloom.operators.evolve import replace_by_records
from ledgerloom.session import path_exists, run_folder
from ledgerloom.sources.catalog import run_sql
from ledgerloom.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

# Separator between a parent and a child field name in flattened columns.
FLAT_SEP = "____"

INITIAL_CURSOR = "2025-03-01T00:00:00Z"
FIRST_RUN = "2025-03-02"


# The declared schema of a raw feed record.
FEED_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("public", T.BooleanType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("actor", T.StructType([T.StructField("id", T.LongType()), T.StructField("login", T.StringType())])),
    T.StructField("repo", T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])),
    T.StructField("payload", T.StructType([
        T.StructField("action", T.StringType()),
        T.StructField("pull_request", T.StructType([
            T.StructField("number", T.LongType()),
            T.StructField("title", T.StringType()),
            T.StructField("base", T.StructType([
                T.StructField("ref", T.StringType()),
                T.StructField("repo", T.StructType([
                    T.StructField("id", T.LongType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("topics", T.ArrayType(T.StringType())),
                ])),
            ])),
        ])),
    ])),
    T.StructField("extra_data", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])


def feed_schema(spark: SparkSession | None = None, folder: str | None = None) -> T.StructType:
    """The declared feed schema (the same for every folder)."""
    return FEED_SCHEMA


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed records read with the declared schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(folder, "feed_events"))


def flatten_events(raw: DataFrame, with_fetched_at: bool = False) -> DataFrame:
    """The flat event row: actor fields as ``actor____id`` / ``actor____login``,
    ``created_at`` as fractional epoch seconds, ``repo_id`` lifted out."""
    cols = [
        F.col("id"), F.col("type"), F.col("public"),
        iso_to_epoch("created_at").alias("created_at"),
        F.col("actor.id").alias(f"actor{FLAT_SEP}id"),
        F.col("actor.login").alias(f"actor{FLAT_SEP}login"),
        F.col("repo.id").alias("repo_id"),
        F.col("extra_data"),
    ]
    if with_fetched_at:
        cols.append(F.col("fetched_at"))
    return raw.select(*cols)


def feed_events_latest(raw: DataFrame) -> DataFrame:
    """One flat row per event id: the most recently fetched version wins."""
    flat = flatten_events(raw, with_fetched_at=True)
    return L.latest_per_key(flat, ["id"], "fetched_at").drop("fetched_at")


def feed_events_load(spark: SparkSession, folder: str) -> DataFrame:
    """The flat, upserted feed table: one row per event id, latest fetch wins."""
    return feed_events_latest(read_feed(spark, folder))


def feed_events_pipeline(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The event table built the way the feed is loaded in steps.

    1. flatten the actor and convert ``created_at`` to epoch seconds;
    2. split the pull-request topics into a child table (``event_id, topic``);
    3. insert events not yet in the table (first fetch per id);
    4. evolve the table with the columns that arrived later (``repo_id``,
       ``extra_data``; old rows read NULL there);
    5. upsert every event with its most recently fetched version.

    The result equals ``feed_events_load``.  Each stage is written to its
    own folder under ``target`` and read back.
    """
    raw = read_feed(spark, folder)
    target = target or run_folder(spark, "feed_events")
    flat = flatten_events(raw, with_fetched_at=True)
    topics = N.explode_child(raw.select("id", "payload"), "id", ["payload", "pull_request", "base", "repo", "topics"],
                             "topic")
    L.load_replace(topics.select(F.col("parent_id").alias("event_id"), "position", "topic").distinct(),
                   target + "/event_topics")
    first_cols = ["id", "type", "public", "created_at", f"actor{FLAT_SEP}id", f"actor{FLAT_SEP}login", "fetched_at"]
    empty = spark.createDataFrame([], flat.select(*first_cols).schema)
    inserted = L.load_replace(L.insert_if_absent(empty, flat.select(*first_cols), ["id"], "fetched_at"),
                              target + "/events_v1")
    evolved = L.evolve_schema(inserted, flat.limit(0))
    upserted = L.upsert(evolved, flat, ["id"], "fetched_at").select(*flat.columns)
    return L.load_replace(upserted, target + "/events_v2").drop("fetched_at")


REPO_ACTIVITY_QUERY = """
SELECT repo_id, count(*) AS events, count(DISTINCT actor____id) AS actors
FROM loaded_feed_events
WHERE type = :event_type AND created_at >= unix_date(:first_day) * 86400D
  AND created_at < (unix_date(:last_day) + 1) * 86400D
GROUP BY repo_id
"""


def repo_activity_between(spark: SparkSession, folder: str, event_type: str = "PullRequestEvent",
                          first_day: date = date(2025, 4, 1), last_day: date = date(2025, 4, 30)) -> DataFrame:
    """Events and distinct actors per repository for one event type between two UTC days, both included.

    The parameters are bound to the statement as values, never written into its text.
    """
    return run_sql(spark, REPO_ACTIVITY_QUERY, {"loaded_feed_events": feed_events_load(spark, folder)},
                   {"event_type": event_type, "first_day": first_day, "last_day": last_day})


# ---------------------------------------------------------------- incremental load


def _loaded_shape(df: DataFrame) -> DataFrame:
    return df.select("id", "type", iso_to_timestamp("created_at").alias("created_at"),
                     F.col("actor.id").alias("actor_id"), F.col("repo.id").alias("repo_id"), "fetched_at")


def run_date_of(fetched_at: Column, first_run: str = FIRST_RUN) -> Column:
    """The first daily run (midnight UTC) that sees a row: the midnight after it was fetched."""
    next_midnight = F.date_add(utc_date(fetched_at), 1)
    return F.greatest(next_midnight, F.lit(first_run).cast("date"))


def feed_incremental_load(spark: SparkSession, folder: str, initial_cursor: str = INITIAL_CURSOR,
                          first_run: str = FIRST_RUN) -> DataFrame:
    """Every event the daily cursor load ends up loading, with its load date.

    The daily job (``incremental_run``) keeps the cursor at the largest
    ``created_at`` loaded so far.  Because every row a run sees either loads
    or is older than the cursor, the cursor before a run is simply the
    largest ``created_at`` among rows fetched before the previous run (or the
    initial value).  That gives the whole load history in one pass: a row
    loads at the first run after it was fetched if its ``created_at`` is not
    below that run's cursor, and per id the first such row (by fetched_at)
    wins.  Late rows behind the cursor are skipped, as the daily job skips
    them.  The per-day cursor table has one row per run day.
    """
    rows = _loaded_shape(read_feed(spark, folder)).withColumn(
        "load_date", run_date_of(F.col("fetched_at"), first_run))
    daily = rows.groupBy("load_date").agg(F.max("created_at").alias("_day_max"))
    start = F.lit(initial_cursor).cast("timestamp")
    w = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    cursors = daily.select("load_date", F.greatest(start, F.coalesce(F.max("_day_max").over(w), start)).alias("_cursor"))
    # One cursor row per run day: bounded by the length of the span, not by the rows.
    eligible = rows.join(F.broadcast(cursors), "load_date").where(F.col("created_at") >= F.col("_cursor"))
    first = L.latest_per_key(eligible.drop("_cursor"), ["id"], F.struct("fetched_at", "load_date"), latest=False)
    return first.select("id", "type", "created_at", "actor_id", "repo_id", "load_date")


def feed_incremental_audit(spark: SparkSession, folder: str, initial_cursor: str = INITIAL_CURSOR,
                           first_run: str = FIRST_RUN, schema_name: str = "feed_events") -> DataFrame:
    """One load record per daily run of the cursor load, in one pass.

    Runs are every midnight from the first run to the first midnight after the
    last fetch (a date sequence, one row per day); each gets the number of rows
    it loaded (0 when none), a load id derived from its date, status 0, its
    run time and the hash of the loaded table's schema.
    """
    loaded = feed_incremental_load(spark, folder, initial_cursor, first_run)
    per_day = loaded.groupBy("load_date").agg(F.count(F.lit(1)).alias("row_count"))
    last = read_feed(spark, folder).agg(F.max(utc_date("fetched_at"))).scalar()
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first_run).cast("date"),
                                                      F.greatest(F.date_add(last, 1),
                                                                 F.lit(first_run).cast("date")))).alias("load_date"))
    schema_hash = L.schema_hash(loaded.schema)
    return (days.join(F.broadcast(per_day), "load_date", "left")
            .select(F.sha2(F.concat(F.lit(schema_name + ":"), F.col("load_date").cast("string")), 256)
                    .substr(1, 16).alias("load_id"),
                    F.lit(schema_name).alias("schema_name"), F.lit(0).alias("status"),
                    F.timestamp_seconds(F.unix_date("load_date").cast("long") * 86400).alias("inserted_at"),
                    F.lit(schema_hash).alias("schema_version_hash"),
                    F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count")))


def incremental_run(source: DataFrame, target_path: str, audit_path: str, run_time: datetime,
                    initial_cursor: str = INITIAL_CURSOR, schema_name: str = "feed_events") -> int:
    """One daily run of the cursor load; returns the number of rows appended.

    Rows fetched before ``run_time`` with ``created_at`` at or after the
    cursor and an id not yet loaded are appended (the first fetch per id);
    the cursor is the largest ``created_at`` in the target.  One audit row is
    appended per run.  Rerunning the same run appends nothing.
    """
    spark = source.sparkSession
    run_utc = run_time if run_time.tzinfo else run_time.replace(tzinfo=timezone.utc)
    shaped = _loaded_shape(source).where(F.col("fetched_at") < F.lit(run_utc))
    start = F.lit(initial_cursor).cast("timestamp")
    if path_exists(spark, target_path):
        target = spark.read.parquet(target_path)
        cursor = target.agg(F.greatest(start, F.coalesce(F.max("created_at"), start))).scalar()
        fresh = shaped.join(target.select("id"), "id", "left_anti")
    else:
        cursor = start
        fresh = shaped
    fresh = fresh.where(F.col("created_at") >= cursor)
    first = L.latest_per_key(fresh, ["id"], "fetched_at", latest=False)
    batch = first.select("id", "type", "created_at", "actor_id", "repo_id", F.lit(run_time.date()).alias("load_date"))
    staged = os.path.join(os.path.dirname(target_path.rstrip("/")), f"_staged_{uuid.uuid4().hex[:8]}")
    batch.write.parquet(staged)
    batch = spark.read.parquet(staged)
    n = batch.count()
    batch.write.mode("append").parquet(target_path)
    L.audit_row(spark, uuid.uuid4().hex, schema_name, 0, batch.schema, n, run_utc).write.mode("append").parquet(
        audit_path)
    return n


def daily_runs(spark: SparkSession, folder: str, target_root: str | None = None,
               first_run: str = FIRST_RUN) -> DataFrame:
    """Run the daily cursor load for every midnight from the first run until
    after the last fetch; returns the loaded table."""
    target_root = target_root or run_folder(spark, "feed_daily")
    source = read_feed(spark, folder)
    last = source.agg(F.max(F.unix_seconds("fetched_at"))).first()[0]
    day = date.fromisoformat(first_run)
    target, audit = os.path.join(target_root, "events"), os.path.join(target_root, "audit")
    while True:
        run_time = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
        incremental_run(source, target, audit, run_time)
        if last is None or run_time.timestamp() > last:
            break
        day += timedelta(days=1)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- nested normalization


def feed_normalize_nested(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Normalize feed records into a root table and one child table per list.

    Every table is written under ``target``; the result is a long listing of
    the child rows: ``(table, parent_id, child_id, position, value)``.
    """
    raw = read_feed(spark, folder)
    tables = N.normalize_nested(raw, "id", "feed_events")
    target = target or run_folder(spark, "feed_normalized")
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(target, name))
    children = [spark.read.parquet(os.path.join(target, n)).select(
        F.lit(n).alias("table"), "parent_id", "child_id", "position",
        F.to_json(F.struct(*[c for c in tables[n].columns if c not in ("parent_id", "child_id", "position")]))
        .alias("value")) for n in tables if n != "feed_events"]
    out = children[0]
    for c in children[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------- schema contracts


def known_feed_schema(spark: SparkSession, folder: str, created_at_type: T.DataType | None = None) -> T.StructType:
    """The feed's schema before ``extra_data`` appeared (optionally with a typed created_at)."""
    fields = [f for f in feed_schema(spark, folder).fields if f.name != "extra_data"]
    if created_at_type is not None:
        fields = [T.StructField(f.name, created_at_type, f.nullable) if f.name == "created_at" else f for f in fields]
    return T.StructType(fields)


def feed_schema_contract(spark: SparkSession, folder: str, settings: dict[str, str] | None = None) -> DataFrame:
    """Check the whole feed against the known schema before a load.

    With any setting ``freeze`` whose check fails, ``ContractViolation`` is
    raised; otherwise the checks are returned.
    """
    settings = settings or {"tables": "evolve", "columns": "evolve", "data_type": "evolve"}
    batch = read_table(spark, folder, "feed_events")  # with the schema that the files have
    _, checks = L.enforce_contract(known_feed_schema(spark, folder), batch, settings)
    return checks


def feed_schema_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Fields added, missing or retyped in the feed against the known schema."""
    known = known_feed_schema(spark, folder, T.TimestampType())
    return L.schema_changes(known, read_table(spark, folder, "feed_events"))


def profile_feed_loads(rows: DataFrame, profiles: str) -> DataFrame:
    """Profile the loads (days of fetching) in ``rows`` that have no profile yet, and store the profiles with the others in ``profiles``.

    ``rows`` are flat events with the time of their fetch; earlier loads needn't be among them.
    """
    spark = rows.sparkSession
    stored = spark.read.parquet(profiles) if path_exists(spark, profiles) else None
    L.load_append(P.profile_loads(rows.withColumn("_day", utc_date("fetched_at")), "_day", stored), profiles)
    return spark.read.parquet(profiles).withColumnRenamed("load_id", "load_day").drop("sketch")


def feed_profile_by_load(spark: SparkSession, folder: str, profiles: str | None = None) -> DataFrame:
    """The profile of the appended event table after each daily load."""
    return profile_feed_loads(flatten_events(read_feed(spark, folder), with_fetched_at=True), profiles or run_folder(spark, "feed_profiles"))


def feed_evolving_load(spark: SparkSession, folder: str, target: str | None = None, frozen: tuple[str, ...] = ()) -> DataFrame:
    """Load later feed records, whose shape changed, into the event table and describe its columns.

    The evolved table is written to ``target``.  One row per column: its name and
    type, whether the records ``added`` it, and its ``filled`` and
    ``distinct_values``.  With ``columns`` or ``data_type`` frozen, records that
    need such a change are refused before anything is written.
    """
    events = feed_events_load(spark, folder)
    evolved = replace_by_records(events, read_table(spark, folder, "feed_later_records"), "id", "record", frozen)
    table = L.load_replace(evolved, target or run_folder(spark, "feed_evolved"))
    columns = P.profile_overview(table).join(P.distinct_counts(table), "column_name")
    return columns.select("column_name", F.col("data_type").alias("column_type"), (~F.col("column_name").isin(events.columns)).alias("added"),
                          F.col("non_null").alias("filled"), "distinct_values")


# ---------------------------------------------------------------- expected results, as DuckDB SQL

FEED_SCHEMA_CHANGES_SQL = """
SELECT 'extra_data' AS field, 'added' AS change, count(extra_data) AS rows FROM feed_events
UNION ALL SELECT 'created_at', 'retyped', count(created_at) FROM feed_events
"""

FEED_SCHEMA_CONTRACT_SQL = """
SELECT 'tables' AS "check", CAST(0 AS BIGINT) AS violations, true AS passed
UNION ALL SELECT 'columns', count(extra_data), count(extra_data) = 0 FROM feed_events
UNION ALL SELECT 'data_type', CAST(0 AS BIGINT), true
"""

FEED_EVENTS_LATEST_SQL = """
WITH flat AS (
  SELECT id, type, public, epoch_us(CAST(created_at AS TIMESTAMPTZ)) / 1e6 AS created_at,
         actor.id AS actor____id, actor.login AS actor____login, repo.id AS repo_id, extra_data, fetched_at
  FROM feed_events
)
SELECT id, type, public, created_at, actor____id, actor____login, repo_id, extra_data
FROM (SELECT *, row_number() OVER (
        PARTITION BY id ORDER BY fetched_at DESC, type DESC NULLS LAST, public DESC NULLS LAST,
        created_at DESC NULLS LAST, actor____id DESC NULLS LAST, actor____login DESC NULLS LAST,
        repo_id DESC NULLS LAST, extra_data DESC NULLS LAST) AS rn
      FROM flat)
WHERE rn = 1
"""

# The same rows with the time of the fetch that each comes from.
FEED_EVENTS_FETCHED_SQL = FEED_EVENTS_LATEST_SQL.replace("repo_id, extra_data\nFROM (SELECT *", "repo_id, extra_data, fetched_at\nFROM (SELECT *")

# The latest version of each event among rows that the source "api" did not deliver.
FEED_SOURCE_WITHDRAWAL_SQL = FEED_EVENTS_LATEST_SQL.replace(
    "  FROM feed_events\n", "  FROM feed_events WHERE json_extract_string(extra_data, '$.source') IS DISTINCT FROM 'api'\n")

FEED_STREAM_INGEST_SQL = """
SELECT id, type, public, epoch_us(CAST(created_at AS TIMESTAMPTZ)) / 1e6 AS created_at,
       actor.id AS actor____id, actor.login AS actor____login, repo.id AS repo_id, extra_data, fetched_at
FROM feed_events
"""

REPO_ACTIVITY_BETWEEN_SQL = f"""
SELECT repo_id, count(*) AS events, count(DISTINCT actor____id) AS actors FROM ({FEED_EVENTS_LATEST_SQL})
WHERE type = 'PullRequestEvent' AND created_at >= epoch(DATE '2025-04-01') AND created_at < epoch(DATE '2025-05-01')
GROUP BY repo_id
"""
