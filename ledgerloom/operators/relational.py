"""Ranking, top-k and reshaping operators.

Per-group rankings use a window partitioned by the group, which Spark plans
with ``WindowGroupLimit`` for ``row_number() <= n`` / ``rank() = 1``.  A global
ranking (no partition) would put every row into one task, so ``global_rank``
ranks distinct values across range partitions instead and adds per-partition
offsets -- the work and memory per task stay bounded however large the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import ensure_checkpoint_dir


def top_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rn") -> DataFrame:
    """At most ``n`` rows per group by a total order (``row_number() <= n``).

    ``order`` must break ties (end it with a key) or the choice among equals
    is arbitrary.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def exact_mean(column: str) -> Column:
    """Mean in decimals: equal for equal values in any order of summing, so means can be compared for ties."""
    return F.avg(F.col(column).cast("decimal(20,6)"))


def top_per_group_with_ties(df: DataFrame, by: Sequence[str], metric: str, highest: bool = True) -> DataFrame:
    """Every row whose ``metric`` equals its group's best (``rank() = 1``); ties stay."""
    order = F.desc(metric) if highest else F.asc(metric)
    w = Window.partitionBy(*by).orderBy(order)
    return df.withColumn("_rk", F.rank().over(w)).where(F.col("_rk") == 1).drop("_rk")


def global_rank(df: DataFrame, order: Sequence[str], descending: bool = True, out: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """``RANK()`` over the whole table without a single-task window.

    rank = 1 + number of rows that sort strictly before the row.  Steps:
    count rows per distinct ordering value (a partial aggregate), range
    partition those counts in sort order, number them inside each partition,
    then add the total of all earlier partitions (one small row per partition,
    broadcast).  The partitioned counts are checkpointed so both passes see the
    same partition boundaries even when a task is re-run.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    key = F.struct(*[F.col(c) for c in order]).alias("_key")
    key_order = F.desc("_key") if descending else F.asc("_key")
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (counts.repartitionByRange(parts, key_order)
              .withColumn("_pid", F.spark_partition_id()))
    w = Window.partitionBy("_pid").orderBy(key_order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0))).checkpoint()
    totals = local.groupBy("_pid").agg(F.sum("_n").alias("_tot"))
    offsets = totals.select(
        "_pid",
        F.coalesce(F.sum("_tot").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    ranks = (local.join(F.broadcast(offsets), "_pid")
             .select("_key", (F.lit(1) + F.col("_off") + F.col("_before")).cast("long").alias(out)))
    keyed = df.withColumn("_key", F.struct(*[F.col(c) for c in order]))
    return keyed.join(ranks, "_key").drop("_key")


def reindex(df: DataFrame, order: Sequence[str], out: str = "row_index") -> DataFrame:
    """Dense 0-based row numbers in ``order`` (which must be unique per row)."""
    return global_rank(df, order, descending=False, out=out).withColumn(out, F.col(out) - 1)


def compare_periods(df: DataFrame, by: Sequence[str], period: Column, value: Column, a, b,
                    fill_zero: bool = True, dtype: str | None = None) -> DataFrame:
    """One column per period (``value_<a>``, ``value_<b>``) in one pass.

    With ``fill_zero`` a period with no rows counts as 0; otherwise it is NULL.
    """
    def total(p):
        s = F.sum(F.when(period == p, value))
        if dtype:
            s = s.cast(dtype)
        return F.coalesce(s, F.lit(0).cast(dtype or "double")) if fill_zero else s

    return df.groupBy(*by).agg(total(a).alias(f"value_{a}"), total(b).alias(f"value_{b}"))


def group_transform(df: DataFrame, by: Sequence[str], aggs: dict[str, Column]) -> DataFrame:
    """Attach group statistics to every row.

    The statistics are one aggregate joined back on the group key rather than
    a window over each group, so a group holding a third of the rows is
    still aggregated in parallel (partial aggregation) before the join.
    """
    stats = df.groupBy(*by).agg(*[expr.alias(name) for name, expr in aggs.items()])
    return df.join(stats, list(by), "left")


def transpose_summary(df: DataFrame, index: str, name_col: str = "column") -> DataFrame:
    """Turn a small summary (one row per ``index`` value, one column per
    measure) into one row per measure and one column per ``index`` value."""
    measures = [c for c in df.columns if c != index]
    long_form = df.unpivot([index], measures, name_col, "value")
    return long_form.groupBy(name_col).pivot(index).agg(F.first("value"))


def groups_with_all(df: DataFrame, by: Sequence[str], col: str, values: Sequence) -> DataFrame:
    """Groups whose ``col`` takes every listed value (relational division)."""
    hits = df.where(F.col(col).isin(*values)).groupBy(*by).agg(F.count_distinct(col).alias("_k"))
    return hits.where(F.col("_k") == len(set(values))).drop("_k")
