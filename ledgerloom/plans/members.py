"""Member directory: keep a versioned history from full monthly snapshots,
insert new users by e-mail, and check, look up, patch and delete members of
the current directory.

The "current directory" is the latest snapshot (largest ``snapshot_at``), one
row per id.  History versions are identified by a hash of the whole row, since
the directory declares no key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import title_case
from ledgerloom.operators import load as L
from ledgerloom.operators import validate as V
from ledgerloom.session import path_exists, run_folder
from ledgerloom.sources.tables import read_table

MEMBER_COLUMNS = ["id", "name", "username", "email", "designation", "date_started", "address"]
DIRECTORY_COLUMNS = ["id", "name", "username", "email", "designation"]


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """All directory snapshots."""
    return read_table(spark, folder, "member_snapshots")


def current_directory(spark: SparkSession, folder: str) -> DataFrame:
    """The latest snapshot, one row per id (a member repeated within a snapshot
    is an identical row, so ``distinct`` keeps it once).

    The latest snapshot time is a scalar subquery; the filter on it prunes
    every older snapshot before the dedupe.
    """
    s = snapshots(spark, folder)
    latest = s.agg(F.max("snapshot_at")).scalar()
    return s.where(F.col("snapshot_at") == latest).drop("snapshot_at").distinct()


# ---------------------------------------------------------------- history


def history_from_snapshots(snaps: DataFrame, time_col: str = "snapshot_at") -> DataFrame:
    """The whole SCD2 history of a series of full snapshots, in one pass.

    Each snapshot gets its sequence number among the distinct snapshot times
    (a small table: one row per load).  For every version (row hash) the
    snapshots holding it form runs of consecutive numbers; each run is one
    version interval, opened at its first snapshot and closed at the snapshot
    after its last (open when that is past the latest snapshot).  The window
    is partitioned by hash, so its groups hold at most one row per snapshot.
    This equals merging the snapshots one by one with ``scd2_merge``.
    """
    data_cols = [c for c in snaps.columns if c != time_col]
    times = snaps.select(time_col).distinct()
    seq = times.withColumn("_seq", F.row_number().over(Window.orderBy(time_col)))
    nxt = seq.select(F.col("_seq").alias("_nseq"), F.col(time_col).alias("_next_time"))
    # One row per snapshot load: bounded by the number of loads, not by the rows.
    present = (snaps.withColumn("row_hash", L.row_hash(data_cols))
               .join(F.broadcast(seq), time_col)
               .dropDuplicates(["row_hash", "_seq"]))
    w = Window.partitionBy("row_hash").orderBy("_seq")
    runs = present.withColumn("_run", F.col("_seq") - F.row_number().over(w))
    agg = runs.groupBy("row_hash", "_run").agg(
        F.min_by(F.struct(*[F.col(c) for c in data_cols]), F.col("_seq")).alias("_row"),
        F.min(time_col).alias("valid_from"), F.max("_seq").alias("_last"))
    closed = agg.join(F.broadcast(nxt), F.col("_nseq") == F.col("_last") + 1, "left")
    return closed.select(*[F.col(f"_row.{c}").alias(c) for c in data_cols],
                         F.col("valid_from").cast("timestamp").alias("valid_from"),
                         F.col("_next_time").cast("timestamp").alias("valid_to"))


def merge_snapshots(snaps: DataFrame, history_root: str, time_col: str = "snapshot_at") -> DataFrame:
    """Merge each snapshot, in time order, into a stored history table.

    Each load writes one folder (``load=<microseconds>``) with the versions
    that it closed and those then open.  It reads only the open versions of
    the load before it, so its work follows the size of the directory, not of
    the whole history.  A load whose folder is complete is skipped and one that
    broke off is written again, so a repeated run changes nothing.  Returns the
    closed versions of all loads plus the open ones of the last.
    """
    spark = snaps.sparkSession
    data_cols = [c for c in snaps.columns if c != time_col]
    load_times = [r[0] for r in snaps.select(time_col).distinct().orderBy(time_col).collect()]
    open_state, paths = None, []
    for ts in load_times:
        paths.append(os.path.join(history_root, f"load={int(ts.timestamp() * 1_000_000)}"))
        if path_exists(spark, os.path.join(paths[-1], "_SUCCESS")):
            open_state = spark.read.parquet(paths[-1]).where(F.col("valid_to").isNull())
            continue
        snap = snaps.where(F.col(time_col) == F.lit(ts)).select(*data_cols)
        merged = L.write_table(L.scd2_merge(open_state, snap, F.lit(ts).cast("timestamp")),
                               paths[-1])
        open_state = merged.where(F.col("valid_to").isNull())
    if open_state is None:
        return spark.createDataFrame([], snaps.drop(time_col).schema).withColumn(
            "valid_from", F.lit(None).cast("timestamp")).withColumn("valid_to", F.lit(None).cast("timestamp"))
    closed = spark.read.schema(open_state.schema).parquet(*paths).where(F.col("valid_to").isNotNull())
    return closed.unionByName(open_state).drop("row_hash")


def members_history_rebuild(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The whole member history rebuilt from all snapshots in one pass; it replaces what the table held."""
    return L.load_replace(history_from_snapshots(snapshots(spark, folder)), target or run_folder(spark, "members_history"))


def member_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many members who joined at one snapshot are in the directory at each snapshot from then on.

    Each member is reduced to the set of snapshots that hold them, so nothing
    larger than one value per snapshot is kept for a member.
    """
    snaps = snapshots(spark, folder)
    times = snaps.agg(F.array_sort(F.collect_set("snapshot_at"))).scalar()
    seen = snaps.groupBy("id").agg(F.min("snapshot_at").alias("joined_at"), F.collect_set("snapshot_at").alias("_seen"))
    cohorts = seen.groupBy("joined_at").agg(F.count(F.lit(1)).alias("members")).withColumn("_times", times)
    grid = cohorts.select("joined_at", "members", F.explode("_times").alias("snapshot_at")).where("snapshot_at >= joined_at")
    held = seen.select("joined_at", F.explode("_seen").alias("snapshot_at")).groupBy("joined_at", "snapshot_at").agg(
        F.count(F.lit(1)).alias("present"))
    present = F.coalesce(F.col("present"), F.lit(0))
    return grid.join(held, ["joined_at", "snapshot_at"], "left").select(
        "joined_at", "snapshot_at", "members", present.alias("present"), (present / F.col("members")).alias("share"))


def members_scd2_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Versioned member history built by merging every snapshot into the history table."""
    target = target or run_folder(spark, "members_history")
    return merge_snapshots(snapshots(spark, folder), target)


# ---------------------------------------------------------------- users by e-mail


def users_from_snapshots(snaps: DataFrame) -> DataFrame:
    """Directory records as user rows: the city lifted out and five columns kept."""
    return snaps.select("snapshot_at", "id", title_case("name").alias("name"), "username", "email",
                        F.col("address.city").alias("city"))


def users_insert_new(spark: SparkSession, folder: str, target: DataFrame | None = None) -> DataFrame:
    """Insert, per e-mail not yet loaded, the row from its earliest snapshot (lowest id).

    Applying the snapshots one after another to an insert-if-absent target
    keeps, for each e-mail, its first row in (snapshot_at, id) order; that is
    one ``min_by`` aggregate keyed by e-mail, so the insert is a single pass.
    Rerunning with the result as the target adds nothing.
    """
    users = users_from_snapshots(snapshots(spark, folder))
    if target is None:
        target = spark.createDataFrame([], "id bigint, name string, username string, email string, city string")
    order = F.struct(F.col("snapshot_at"), F.col("id"))
    return L.insert_if_absent(target, users.withColumn("_order", order).drop("snapshot_at"), ["email"],
                              "_order").select("id", "name", "username", "email", "city")


# ---------------------------------------------------------------- checks and keyed changes


def members_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Key, unique, not-null and length checks over the latest snapshot (every row)."""
    s = snapshots(spark, folder)
    latest = s.agg(F.max("snapshot_at")).scalar()
    current = s.where(F.col("snapshot_at") == latest)
    checks = V.check_constraints(current, key="id", unique=["email"], not_null=["name", "email", "designation"],
                                 max_length={"name": 100, "email": 100, "designation": 100})
    return checks


def members_lookup(directory: DataFrame, requests: DataFrame) -> DataFrame:
    """Look requested ids up in the directory: found flag plus name, e-mail and designation."""
    return L.lookup(directory, requests, ["id"], ["name", "email", "designation"])


def members_patch(directory: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply partial updates (NULL fields skipped); returns (directory, unknown change ids)."""
    state, unknown = L.patch(directory.select(*DIRECTORY_COLUMNS), changes, ["id"], skip_nulls=True)
    return state, unknown


def members_delete_keys(directory: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete ids from the directory; returns (directory, ids that matched no row)."""
    return L.delete_keys(directory.select(*DIRECTORY_COLUMNS), keys, ["id"])


# ---------------------------------------------------------------- expected results, as DuckDB SQL

MEMBERS_SCD2_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT * FROM member_snapshots),
seq AS (SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS n FROM (SELECT DISTINCT snapshot_at FROM s)),
p AS (
  SELECT s.id, s.name, s.username, s.email, s.designation, s.date_started, s.address, seq.n, s.snapshot_at
  FROM s JOIN seq USING (snapshot_at)
),
r AS (
  SELECT *, n - row_number() OVER (PARTITION BY id, name, username, email, designation, date_started, address
                                   ORDER BY n) AS run
  FROM p
),
v AS (
  SELECT id, name, username, email, designation, date_started, address, run,
         min(snapshot_at) AS valid_from, max(n) AS last_n
  FROM r GROUP BY id, name, username, email, designation, date_started, address, run
)
SELECT v.id, v.name, v.username, v.email, v.designation, v.date_started, v.address,
       v.valid_from, seq.snapshot_at AS valid_to
FROM v LEFT JOIN seq ON seq.n = v.last_n + 1
"""

USERS_INSERT_NEW_SQL = """
SELECT id, name, username, email, city FROM (
  SELECT id, name, username, email, address.city AS city,
         row_number() OVER (PARTITION BY email ORDER BY snapshot_at, id) AS rn
  FROM member_snapshots
) WHERE rn = 1
"""

MEMBERS_CONSTRAINT_CHECK_SQL = """
WITH cur AS (SELECT * FROM member_snapshots WHERE snapshot_at = (SELECT max(snapshot_at) FROM member_snapshots)),
c AS (
  SELECT 'id_primary_key' AS "check", count(*) - count(DISTINCT id) AS violations FROM cur
  UNION ALL SELECT 'email_unique', count(email) - count(DISTINCT email) FROM cur
  UNION ALL SELECT 'not_null', count(*) FILTER (WHERE name IS NULL OR email IS NULL OR designation IS NULL) FROM cur
  UNION ALL SELECT 'max_length_100', count(*) FILTER (WHERE length(name) > 100 OR length(email) > 100
                                                       OR length(designation) > 100) FROM cur
)
SELECT "check", CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM c
"""

MEMBER_COHORT_RETENTION_SQL = """
WITH seen AS (SELECT DISTINCT id, snapshot_at FROM member_snapshots),
joined AS (SELECT id, min(snapshot_at) AS joined_at FROM seen GROUP BY id),
cohorts AS (SELECT joined_at, count(*) AS members FROM joined GROUP BY 1),
held AS (SELECT joined_at, snapshot_at, count(*) AS present FROM seen JOIN joined USING (id) GROUP BY 1, 2)
SELECT c.joined_at, t.snapshot_at, members, coalesce(present, 0) AS present, coalesce(present, 0) / members AS share
FROM cohorts c JOIN (SELECT DISTINCT snapshot_at FROM seen) t ON t.snapshot_at >= c.joined_at
LEFT JOIN held h ON h.joined_at = c.joined_at AND h.snapshot_at = t.snapshot_at
"""
