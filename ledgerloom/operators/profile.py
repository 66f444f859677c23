"""Profiling: long-format summaries of a whole table in as few jobs as possible.

Every summary covers all columns in one aggregate (never one job per column)
and returns one row per column.  Exact quantiles are computed without holding
a column's values in one task: values are counted, the counts are range
partitioned in sort order, and each value's rank interval comes from
per-partition offsets (see ``exact_quantiles``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.session import ensure_checkpoint_dir


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def text_columns(df: DataFrame) -> list[str]:
    """Names of the text columns."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _q(name: str) -> str:
    return f"`{name}`"


def profile_overview(df: DataFrame) -> DataFrame:
    """Per column: type, non-NULL count and the table's row count, in one aggregate."""
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(_q(c))).alias(c) for c in df.columns])
    long_form = counts.unpivot(["__rows"], [_q(c) for c in df.columns], "column_name", "non_null")
    types = df.sparkSession.createDataFrame([(f.name, f.dataType.simpleString()) for f in df.schema.fields],
                                            "column_name string, data_type string")
    return types.join(long_form, "column_name").select(
        "column_name", "data_type", F.col("non_null").cast("long").alias("non_null"),
        F.col("__rows").cast("long").alias("rows"))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column; NaN counts as missing in floating columns."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(_q(f.name))
        miss = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(c)
        exprs.append(F.count_if(miss).alias(f.name))
    return df.agg(*exprs).unpivot([], [_q(c) for c in df.columns], "column_name", "nulls") \
        .withColumn("nulls", F.col("nulls").cast("long"))


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct non-NULL values per column.

    One ``count(DISTINCT c)`` aggregate per column, unioned: each branch
    scans only its own column (Parquet is columnar, so the whole table is
    still read about once) and shuffles that column's distinct values in
    their native type, with map-side de-duplication.
    """
    parts = [df.agg(F.count_distinct(F.col(_q(c))).alias("distinct_values"))
             .select(F.lit(c).alias("column_name"), F.col("distinct_values").cast("long").alias("distinct_values"))
             for c in df.columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-NULL values per column (HyperLogLog++).

    Every value is reduced to a 64-bit hash and the table is unpivoted to
    ``(column_name, hash)``, so one fixed-size sketch per column is updated
    in a single hash aggregate, merged across partitions.  The relative
    standard error is ``rsd``.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.when(F.col(_q(c)).isNotNull(), F.xxhash64(F.col(_q(c)))).alias("h"))
        for c in df.columns
    ])).alias("p")).select("p.*")
    counted = pairs.groupBy("column_name").agg(F.approx_count_distinct("h", rsd).alias("approx_distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(counted, "column_name", "left").select(
        "column_name", F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("long").alias("approx_distinct"))


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """One row: rows beyond the first of each identical set (NULL equals NULL)."""
    per = df.groupBy(*[F.col(_q(c)) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return per.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))


def duplicate_keys(df: DataFrame, keys: Sequence[str], out: str = "occurrences") -> DataFrame:
    """Keys seen more than once, with their counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out)).where(F.col(out) > 1)


def max_text_lengths(df: DataFrame) -> DataFrame:
    """Longest value (in characters) per text column."""
    cols = text_columns(df)
    return (df.agg(*[F.max(F.length(F.col(_q(c)))).alias(c) for c in cols])
            .unpivot([], [_q(c) for c in cols], "column_name", "max_length"))


def varchar_types(lengths: Mapping[str, int | None], minimum: int = 1) -> str:
    """``createTableColumnTypes`` text sizing each text column to its longest value."""
    return ", ".join(f"`{c}` VARCHAR({max(int(n or 0), minimum)})" for c, n in lengths.items())


def exact_quantiles(long_df: DataFrame, probs: Sequence[float], group: str = "column_name",
                    value: str = "value") -> DataFrame:
    """Exact linear-interpolated quantiles of ``value`` within each ``group``.

    For n values sorted v[0..n-1], quantile p is v[lo] + (h - lo) * (v[hi] - v[lo])
    with h = (n - 1) * p, lo = floor(h), hi = ceil(h) -- the definition used by
    pandas, DuckDB ``quantile_cont`` and Spark ``percentile``.

    Values are counted per (group, value) -- a partial aggregate -- and the
    counts are range partitioned in (group, value) order.  Each partition gets
    running counts, the partition totals (one small row per partition and
    group) give offsets, and so every distinct value knows its rank interval.
    Only the values at the wanted ranks are kept.  No task holds more than one
    range partition of distinct values.  Returns ``(group, p, quantile)``.
    """
    spark = long_df.sparkSession
    ensure_checkpoint_dir(spark)
    data = long_df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double")))
    counts = data.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(parts, group, value).withColumn("_pid", F.spark_partition_id())
    w = Window.partitionBy("_pid", group).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0))).checkpoint()
    totals = local.groupBy("_pid", group).agg(F.sum("_n").alias("_tot"))
    offsets = totals.select(
        "_pid", group,
        F.coalesce(F.sum("_tot").over(Window.partitionBy(group).orderBy("_pid")
                                      .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_tot").over(Window.partitionBy(group)).alias("_count"))
    ranked = (local.join(offsets, ["_pid", group])
              .select(group, F.col(value).cast("double").alias("_v"), "_count",
                      (F.col("_off") + F.col("_before")).alias("_start"),
                      (F.col("_off") + F.col("_before") + F.col("_n")).alias("_end")))
    wanted = []
    for p in probs:
        h = (F.col("_count") - 1) * F.lit(float(p))
        wanted.append(F.struct(F.lit(float(p)).alias("p"), h.alias("h"),
                               F.floor(h).alias("lo"), F.ceil(h).alias("hi")))
    hits = ranked.select("*", F.explode(F.array(*wanted)).alias("_w")).select(
        group, "_v", "_start", "_end", "_w.*")
    lo_hit = (F.col("lo") >= F.col("_start")) & (F.col("lo") < F.col("_end"))
    hi_hit = (F.col("hi") >= F.col("_start")) & (F.col("hi") < F.col("_end"))
    picked = hits.where(lo_hit | hi_hit).groupBy(group, "p").agg(
        F.max(F.when(lo_hit, F.col("_v"))).alias("_vlo"),
        F.max(F.when(hi_hit, F.col("_v"))).alias("_vhi"),
        F.first("h").alias("h"), F.first("lo").alias("lo"))
    return picked.select(group, "p", (F.col("_vlo") + (F.col("h") - F.col("lo")) * (F.col("_vhi") - F.col("_vlo")))
                         .alias("quantile"))


def to_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` rows for the listed numeric columns, as doubles."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(_q(c)).cast("double").alias("value")) for c in columns
    ])).alias("x")).select("x.*")


def approx_quantiles(long_df: DataFrame, probs: Sequence[float], group: str = "column_name",
                     value: str = "value", accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group (``percentile_approx``): a bounded sketch per
    group and partition, with rank error at most n / accuracy; no interpolation."""
    data = long_df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double")))
    qs = data.groupBy(group).agg(F.percentile_approx(F.col(value).cast("double"), list(probs), accuracy).alias("_q"))
    return qs.select(group, F.inline(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
                                                  F.col("_q").alias("quantile"))))


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None, exact: bool = True) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each numeric column.

    Quartiles are exact and interpolated by default; ``exact=False`` uses
    sketches instead, for very large profiling runs.
    """
    cols = list(columns or numeric_columns(df))
    long_form = to_long(df, cols)
    moments = long_form.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    qs = (exact_quantiles if exact else approx_quantiles)(long_form, [0.25, 0.5, 0.75])
    wide = qs.groupBy("column_name").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("quantile"))).alias("p25"),
        F.max(F.when(F.col("p") == 0.5, F.col("quantile"))).alias("p50"),
        F.max(F.when(F.col("p") == 0.75, F.col("quantile"))).alias("p75"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(moments, "column_name", "left").join(wide, "column_name", "left")
            .select("column_name", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"), "mean",
                    F.when(F.col("count") > 1, F.col("std")).alias("std"), "min", "p25", "p50", "p75", "max"))


def describe_categorical(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, distinct count, most frequent value (ties to the smallest) and its count."""
    cols = list(columns or text_columns(df))
    long_form = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(_q(c)).alias("value")) for c in cols
    ])).alias("x")).select("x.*").where(F.col("value").isNotNull())
    per_value = long_form.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    best = per_value.groupBy("column_name").agg(
        F.sum("_n").alias("count"), F.count(F.lit(1)).alias("distinct"),
        F.min_by(F.struct(F.col("_n"), F.col("value")),
                 F.struct((-F.col("_n")).alias("neg"), F.col("value").alias("v"))).alias("_top"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(best, "column_name", "left").select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.coalesce(F.col("distinct"), F.lit(0)).cast("long").alias("distinct"),
        F.col("_top.value").alias("top"), F.col("_top._n").cast("long").alias("freq"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of each ordered pair over rows where both are present.

    All pairs are computed in one aggregate with ``regr_sxy`` / ``regr_sxx`` /
    ``regr_syy`` (which skip rows where either side is NULL); a constant column
    or fewer than two rows gives NULL.
    """
    cols = list(columns)
    exprs = []
    pairs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            ca, cb = F.col(_q(a)).cast("double"), F.col(_q(b)).cast("double")
            key = f"{a}__{b}"
            exprs += [F.regr_sxy(cb, ca).alias(f"{key}__sxy"), F.regr_sxx(cb, ca).alias(f"{key}__sxx"),
                      F.regr_syy(cb, ca).alias(f"{key}__syy"), F.regr_count(cb, ca).alias(f"{key}__n")]
            pairs.append((a, b, key))
    agg = df.agg(*exprs)
    rows = []
    for a, b, key in pairs:
        sxx, syy, sxy, n = (F.col(f"{key}__{s}") for s in ("sxx", "syy", "sxy", "n"))
        corr = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
        rows.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), corr.alias("corr")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("column_a"), F.lit(a).alias("column_b"), corr.alias("corr")))
    return agg.select(F.inline(F.array(*rows)))


def box_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Quartiles, IQR and whiskers (the last values within 1.5 IQR of the box)."""
    long_form = to_long(df, columns)
    fences = _fences(long_form)
    whiskers = (long_form.join(fences.select("column_name", "lo_fence", "hi_fence"), "column_name")
                .groupBy("column_name").agg(
                    F.min(F.when(F.col("value") >= F.col("lo_fence"), F.col("value"))).alias("lower_whisker"),
                    F.max(F.when(F.col("value") <= F.col("hi_fence"), F.col("value"))).alias("upper_whisker")))
    return fences.join(whiskers, "column_name", "left").select(
        "column_name", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker")


def _fences(long_form: DataFrame) -> DataFrame:
    qs = exact_quantiles(long_form, [0.25, 0.5, 0.75])
    wide = qs.groupBy("column_name").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("quantile"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("quantile"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("quantile"))).alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return wide.select("column_name", "q1", "median", "q3", iqr.alias("iqr"),
                       (F.col("q1") - 1.5 * iqr).alias("lo_fence"), (F.col("q3") + 1.5 * iqr).alias("hi_fence"))


def iqr_outliers(df: DataFrame, columns: Sequence[str], id_cols: Sequence[str]) -> DataFrame:
    """One row per (row, column) whose value lies strictly outside the box-plot fences.

    The fences are one small row per column; they are joined to the
    unpivoted rows on the column name, which AQE turns into a broadcast.
    """
    long_form = df.select(*id_cols, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(_q(c)).cast("double").alias("value")) for c in columns
    ])).alias("x")).select(*id_cols, "x.*")
    fences = _fences(long_form.select("column_name", "value"))
    return (long_form.join(fences.select("column_name", "lo_fence", "hi_fence"), "column_name")
            .where((F.col("value") < F.col("lo_fence")) | (F.col("value") > F.col("hi_fence")))
            .select(*id_cols, "column_name", "value"))


def summarize_groups(df: DataFrame, group: str, order: str, samples: int = 5) -> DataFrame:
    """Per column statistics and sample values of the whole table and of each group, in one pass.

    One row per summary and column: ``summary_of`` (a value of ``group``, or
    NULL for the whole table), ``column_name``, ``filled`` and
    ``distinct_values`` (of those that aren't NULL), ``minimum``, ``maximum``
    and ``mean`` of numbers, and ``samples``: the column's values, as text, in
    the summary's first rows by ``order`` (unique).

    Only the different values of each column are shuffled; the other figures are
    added up where the rows are.  Rows whose group is NULL count for the whole
    table only.  Whole rows are sorted only once all but the first of each group
    are gone.  ``df`` is read several times, so it had better be a stored table.
    """
    numbers = set(numeric_columns(df))
    texts = F.array(*[F.col(_q(c)).cast("string") for c in df.columns])
    cells = F.array(*[F.struct(F.col(_q(c)).cast("string").alias("text"), (F.col(_q(c)) if c in numbers else F.lit(None)).cast("double").alias("number"))
                      for c in df.columns])
    # NULL has a name of its own, so rows without a group find no samples as a group
    name = F.coalesce(F.concat(F.lit("="), F.col(_q(group))), F.lit("")).alias("name")

    sums = df.select(name, F.posexplode(cells).alias("column", "cell")).groupBy("name", "column").agg(
        F.count("cell.text").alias("filled"), F.min("cell.number").alias("minimum"), F.max("cell.number").alias("maximum"),
        F.sum("cell.number").alias("total"), F.count("cell.number").alias("numbers"))
    of_table = sums.groupBy("column").agg(*[how(c).alias(c) for c, how in (
        ("filled", F.sum), ("minimum", F.min), ("maximum", F.max), ("total", F.sum), ("numbers", F.sum))])
    different = df.select(name, F.posexplode(texts).alias("column", "text")).distinct()
    of_groups = different.groupBy("name", "column").agg(F.count("text").alias("distinct_values"))
    in_table = different.select("column", "text").distinct().groupBy("column").agg(F.count("text").alias("distinct_values"))

    def with_table(groups: DataFrame, table: DataFrame) -> DataFrame:
        return groups.withColumn("whole", F.lit(0)).unionByName(table.withColumns({"name": F.lit(""), "whole": F.lit(1)}))

    by_order = Window.partitionBy("summary_of").orderBy("at")
    place = F.row_number().over(by_order)
    keys = df.select(F.col(_q(group)).alias("summary_of"), F.col(order).alias("at")).where("summary_of IS NOT NULL")
    last = keys.withColumn("place", place).where(F.col("place") <= samples).groupBy("summary_of").agg(F.max("at").alias("last"))
    rows = df.select(F.col(_q(group)).alias("summary_of"), name, F.col(order).alias("at"), texts.alias("texts"))
    first = rows.join(F.broadcast(last), "summary_of").where("at IS NULL OR at <= last").drop("last")  # one row per group
    first = first.withColumn("place", place).where(F.col("place") <= samples).drop("place")
    first = with_table(first, rows.orderBy("at").limit(samples).withColumn("summary_of", F.lit(None).cast("string")))
    sampled = first.select("whole", "name", "summary_of", "at", F.posexplode("texts").alias("column", "text")).groupBy("whole", "name", "summary_of", "column").agg(
        F.sort_array(F.collect_list(F.struct("at", "text"))).getField("text").alias("samples"))
    found = with_table(sums, of_table).join(with_table(of_groups, in_table), ["whole", "name", "column"]).join(sampled, ["whole", "name", "column"])
    column_name = F.array(*[F.lit(c) for c in df.columns])[F.col("column")]
    return found.select("summary_of", column_name.alias("column_name"), "filled", "distinct_values", "minimum", "maximum",
                        F.try_divide("total", "numbers").alias("mean"), "samples")


#: Size of a sketch of distinct values as a power of 2; its estimates are off by 0.4 % (one standard error).
SKETCH_SIZE = 16


def profile_loads(rows: DataFrame, load: str, stored: DataFrame | None) -> DataFrame:
    """Profiles of the table after each load in ``rows``, from these rows and the ``stored`` profiles of earlier loads.

    One row per load and column: ``load_id`` (the value of ``load``, which orders
    the loads), ``column_name``, ``column_type``, ``rows``, ``filled`` and
    ``distinct_values`` of this load and all before it, and the ``sketch`` that
    later profiles build on.  ``stored`` has the same columns; loads that it
    holds are not profiled again.
    """
    if stored is not None:
        done = stored.select(F.col("load_id").alias(load)).distinct()  # one row per load
        rows = rows.join(F.broadcast(done), load, "left_anti")
    columns = [c for c in rows.columns if c != load]
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.xxhash64(F.col(_q(c))).alias("value"), F.col(_q(c)).isNotNull().alias("there")) for c in columns])
    own = rows.select(F.col(load).alias("load_id"), F.explode(cells).alias("cell")).groupBy("load_id", "cell.column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("cell.there").alias("filled"),
        F.hll_sketch_agg(F.when(F.col("cell.there"), F.col("cell.value")), SKETCH_SIZE).alias("sketch"))
    if stored is not None:  # the newest profile stands for all loads before it
        newest = stored.groupBy("column_name").agg(F.max_by(F.struct("load_id", "rows", "filled", "sketch"), "load_id").alias("p"))
        own = own.withColumn("new", F.lit(True)).unionByName(newest.select("column_name", "p.*").withColumn("new", F.lit(False)))
    else:
        own = own.withColumn("new", F.lit(True))
    so_far = Window.partitionBy("column_name").orderBy("load_id")  # one row per load
    types = rows.sparkSession.createDataFrame([(c, rows.schema[c].dataType.simpleString()) for c in columns], "column_name string, column_type string")
    totals = own.select("load_id", "column_name", "new", *[F.sum(c).over(so_far).alias(c) for c in ("rows", "filled")],
                        F.hll_union_agg("sketch").over(so_far).alias("sketch"))
    return totals.where("new").join(F.broadcast(types), "column_name").select(
        "load_id", "column_name", "column_type", "rows", "filled", F.hll_sketch_estimate("sketch").alias("distinct_values"), "sketch")
