"""Loading and change handling.

Parquet tables cannot be updated in place, so every operator here takes the
current state and a batch as DataFrames and returns the next state; the caller
(or ``write_table``) stores it.  The next state is always written to a new
location and never over a path that the plan is still reading.

Keyed operators are joins and anti-joins on the key, so they shuffle only on
the key and stay distributed however large the target grows.  "Latest row per
key" uses ``max_by`` over a struct, which Spark aggregates partially on the map
side; a hot key therefore never lands whole in one task.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# ---------------------------------------------------------------- writing


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` and return the stored table read back lazily."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).load(path)


def load_replace(batch: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """The table at ``path`` becomes the batch."""
    return write_table(batch, path, "overwrite", partition_by)


def load_append(batch: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Add the batch's rows (by column name) to the table at ``path``."""
    return write_table(batch, path, "append", partition_by)


# ---------------------------------------------------------------- keyed changes


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str | Column, latest: bool = True) -> DataFrame:
    """One row per key: the row with the largest (or smallest) ``order_by``;
    among rows tied on it, the largest (smallest) row by its other columns.

    Implemented as ``max_by``/``min_by`` of the whole row, a partial aggregate,
    so a key holding a third of the rows is combined map-side before the shuffle.
    """
    order = F.col(order_by) if isinstance(order_by, str) else order_by
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    # Ties on order_by are broken by the rest of the row, so the pick is deterministic.
    rank = F.struct(order.alias("_o"), row.alias("_r"))
    pick = F.max_by(row, rank) if latest else F.min_by(row, rank)
    return df.groupBy(*keys).agg(pick.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: str | Column) -> DataFrame:
    """Add batch rows whose key is not in the target; the existing row wins.

    Within the batch the first row per key by ``order_by`` is taken.
    """
    fresh = latest_per_key(batch, keys, order_by, latest=False)
    new_rows = fresh.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new_rows.select(*target.columns))


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: str | Column) -> DataFrame:
    """The last batch row per key replaces the whole target row (omitted columns become NULL)."""
    last = latest_per_key(batch, keys, order_by, latest=True)
    kept = target.join(last.select(*keys), list(keys), "left_anti")
    return kept.unionByName(last, allowMissingColumns=True).select(*target.columns)


def patch(target: DataFrame, changes: DataFrame, keys: Sequence[str], skip_nulls: bool = True,
          set_fields: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Partial update of ``target`` by ``changes``.

    With ``skip_nulls`` a NULL field in a change is not applied (``coalesce``).
    With ``set_fields`` (the name of an array column in ``changes`` listing
    the fields each change sent), exactly the sent fields are written, NULL
    included.  Otherwise every change column is written.  Returns
    ``(next_state, unknown_keys)``; unknown keys are change keys that match no
    target row.  A key must occur at most once in ``changes``.
    """
    change_cols = [c for c in changes.columns if c not in keys and c in target.columns]
    extra = [F.col(set_fields).alias("_sent")] if set_fields else []
    renamed = changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in change_cols], *extra,
                             F.lit(True).alias("_matched"))
    joined = target.join(renamed, list(keys), "left")
    out = []
    for c in target.columns:
        if c in change_cols:
            new = F.col(f"_new_{c}")
            if set_fields:
                sent = F.coalesce(F.array_contains(F.col("_sent"), F.lit(c)), F.lit(False))
                out.append(F.when(sent, new).otherwise(F.col(c)).alias(c))
            elif skip_nulls:
                out.append(F.coalesce(new, F.col(c)).alias(c))
            else:
                out.append(F.when(F.col("_matched"), new).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    unknown = changes.select(*keys).join(target.select(*keys), list(keys), "left_anti")
    return joined.select(*out), unknown


def delete_keys(target: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Remove rows whose key is in ``keys_df``.  Returns ``(next_state, unmatched_keys)``."""
    remaining = target.join(keys_df.select(*keys), list(keys), "left_anti")
    unmatched = keys_df.select(*keys).distinct().join(target.select(*keys), list(keys), "left_anti")
    return remaining, unmatched


def lookup(state: DataFrame, requests: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Look up each requested key: a ``found`` flag plus the named state columns.

    The state must hold one row per key (dedupe it first); requests keep their
    own multiplicity.
    """
    side = state.select(*keys, *columns).withColumn("_found", F.lit(True))
    joined = requests.select(*keys).join(side, list(keys), "left")
    return joined.select(*keys, F.coalesce(F.col("_found"), F.lit(False)).alias("found"), *columns)


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on rows where ``predicate`` is true; NULL predicates change nothing."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
                       for c in df.columns])


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


# ---------------------------------------------------------------- history (SCD2)


def row_hash(cols: Sequence[str]) -> Column:
    """A version id for a row: SHA-256 of its values as JSON with the fields in
    sorted order.  NULL fields are left out of the JSON while blank text is
    written, so NULL and blank differ, and adding a column that is NULL
    everywhere does not change any existing version's id."""
    ordered = sorted(cols)
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in ordered])), 256)


HISTORY_COLUMNS = ("valid_from", "valid_to", "row_hash")


def scd2_merge(history: DataFrame | None, snapshot: DataFrame, load_ts: Column | datetime) -> DataFrame:
    """Merge one full snapshot into a versioned history with no declared key.

    A version is the whole row (its hash).  Hashes new to the open set open at
    ``load_ts``; open hashes missing from the snapshot close at ``load_ts``;
    everything else is unchanged.  Loading the same snapshot again is a no-op.
    The open set is joined to the snapshot on the hash (a full outer join),
    so the merge is one shuffle on the hash whatever the table size.
    """
    ts = load_ts if isinstance(load_ts, Column) else F.lit(load_ts).cast("timestamp")
    data_cols = list(snapshot.columns)
    snap = snapshot.withColumn("row_hash", row_hash(data_cols)).dropDuplicates(["row_hash"])
    if history is None:
        return snap.select(*data_cols, ts.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"), "row_hash")
    closed = history.where(F.col("valid_to").isNotNull())
    open_rows = history.where(F.col("valid_to").isNull())
    o = open_rows.alias("o")
    s = snap.select("row_hash", *[F.col(c).alias(f"_s_{c}") for c in data_cols]).alias("s")
    joined = o.join(s, F.col("o.row_hash") == F.col("s.row_hash"), "full_outer")
    in_open = F.col("o.row_hash").isNotNull()
    in_snap = F.col("s.row_hash").isNotNull()
    merged = joined.select(
        *[F.when(in_open, F.col(f"o.{c}")).otherwise(F.col(f"_s_{c}")).alias(c) for c in data_cols],
        F.when(in_open, F.col("o.valid_from")).otherwise(ts).alias("valid_from"),
        F.when(in_open & ~in_snap, ts).otherwise(F.lit(None).cast("timestamp")).alias("valid_to"),
        F.coalesce(F.col("o.row_hash"), F.col("s.row_hash")).alias("row_hash"),
    )
    return closed.select(*data_cols, *HISTORY_COLUMNS).unionByName(merged)


# ---------------------------------------------------------------- schema evolution and contracts


def evolve_schema(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Union a batch into a target, adding new columns; old rows get NULL there."""
    return target.unionByName(batch, allowMissingColumns=True)


def schema_changes(known: T.StructType, batch: DataFrame) -> DataFrame:
    """One row per top-level field that differs between a known schema and a batch.

    ``change`` is ``added`` (batch only), ``missing`` (known only) or
    ``retyped``; ``rows`` counts batch rows where the field is non-NULL (0 for
    a missing field).  All counts come from a single aggregate over the batch.
    """
    spark = batch.sparkSession
    known_types = {f.name: f.dataType for f in known.fields}
    batch_types = {f.name: f.dataType for f in batch.schema.fields}
    changes = []
    for name, dt in batch_types.items():
        if name not in known_types:
            changes.append((name, "added"))
        elif known_types[name] != dt:
            changes.append((name, "retyped"))
    for name in known_types:
        if name not in batch_types:
            changes.append((name, "missing"))
    schema = "field string, change string, rows bigint"
    if not changes:
        return spark.createDataFrame([], schema)
    counted = [n for n, c in changes if c != "missing"]
    if counted:
        counts = batch.agg(*[F.count(F.col(f"`{n}`")).alias(n) for n in counted])
        long_form = counts.unpivot([], counted, "field", "rows")
    else:
        long_form = spark.createDataFrame([], "field string, rows bigint")
    change_df = spark.createDataFrame(changes, "field string, change string")
    return (change_df.join(F.broadcast(long_form), "field", "left")
            .select("field", "change", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))


def contract_checks(known: T.StructType, batch: DataFrame, table_exists: bool = True) -> DataFrame:
    """Check a batch against a known schema: tables, columns and data types.

    * ``tables``: 0 when the target table exists, else the batch row count;
    * ``columns``: batch rows with a non-NULL value in a column the known
      schema lacks;
    * ``data_type``: non-NULL values of known columns whose stored type differs
      and that do not read as the known type.

    Returns ``(check, violations, passed)``; every count is one aggregate.
    """
    known_types = {f.name: f.dataType for f in known.fields}
    extra = [f.name for f in batch.schema.fields if f.name not in known_types]
    retyped = [f for f in batch.schema.fields if f.name in known_types and known_types[f.name] != f.dataType]
    new_col_hit = F.lit(False)
    for n in extra:
        new_col_hit = new_col_hit | F.col(f"`{n}`").isNotNull()
    bad_type = F.lit(0)
    for f in retyped:
        c = F.col(f"`{f.name}`")
        fits = c.cast("string").try_cast(known_types[f.name])
        bad_type = bad_type + F.when(c.isNotNull() & fits.isNull(), 1).otherwise(0)
    agg = batch.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(new_col_hit).alias("columns"),
        F.sum(bad_type).alias("data_type"),
    )
    tables = F.lit(0) if table_exists else F.col("n")
    rows = agg.select(
        F.stack(F.lit(3),
                F.lit("tables"), tables.cast("long"),
                F.lit("columns"), F.col("columns").cast("long"),
                F.lit("data_type"), F.coalesce(F.col("data_type"), F.lit(0)).cast("long")).alias("check", "violations"))
    return rows.withColumn("passed", F.col("violations") == 0)


class ContractViolation(Exception):
    """Raised before a write when a frozen contract check fails."""


def enforce_contract(known: T.StructType, batch: DataFrame, settings: dict[str, str],
                     table_exists: bool = True) -> tuple[DataFrame, DataFrame]:
    """Apply freeze / evolve settings for ``tables``, ``columns`` and ``data_type``.

    Returns ``(batch_to_write, checks)``.  Under ``freeze`` a failing check
    raises :class:`ContractViolation` before anything is written.  Under
    ``evolve`` new columns are kept (added to the table), columns stored with
    another type are read as the known type, and values that do not fit it
    move to a ``<col>__v_<type>`` side column.
    """
    checks = contract_checks(known, batch, table_exists)
    failed = {r["check"] for r in checks.where(~F.col("passed")).select("check").collect()}
    frozen = {k for k, v in settings.items() if v == "freeze"}
    hit = failed & frozen
    if hit:
        raise ContractViolation(f"frozen contract failed: {sorted(hit)}")
    out = batch
    known_types = {f.name: f.dataType for f in known.fields}
    if settings.get("columns", "evolve") != "evolve":
        out = out.select(*[c for c in out.columns if c in known_types])
    for f in batch.schema.fields:
        if f.name in known_types and known_types[f.name] != f.dataType:
            c = F.col(f"`{f.name}`")
            typed = c.cast("string").try_cast(known_types[f.name])
            if "data_type" in failed:
                side = f"{f.name}__v_{f.dataType.simpleString()}"
                out = out.withColumn(side, F.when(typed.isNull() & c.isNotNull(), c))
            out = out.withColumn(f.name, typed)
    return out, checks


# ---------------------------------------------------------------- incremental loads and audit


def schema_hash(schema: T.StructType) -> str:
    """A short stable hash of a schema, recorded with each load."""
    return hashlib.sha256(json.dumps(schema.jsonValue(), sort_keys=True).encode()).hexdigest()[:16]


def audit_row(spark: SparkSession, load_id: str, schema_name: str, status: int, schema: T.StructType,
              row_count: int, at: datetime | None = None) -> DataFrame:
    """One load record: load id, schema name, status, time, schema hash and row count."""
    at = at or datetime.now(timezone.utc)
    return spark.createDataFrame(
        [(load_id, schema_name, status, at, schema_hash(schema), int(row_count))],
        "load_id string, schema_name string, status int, inserted_at timestamp, schema_version_hash string, row_count long",
    )
