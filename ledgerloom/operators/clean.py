"""Cleaning and feature derivation.

Statistics that fill or bin values (medians, quantile edges) are computed as
aggregates and attached either as a scalar subquery (one value for the whole
table) or by joining a per-group aggregate back on the group key.  Neither
collects anything to the driver, and neither uses a window over a whole group,
so a group holding a third of the rows is still spread over many tasks.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def normalize_name(name: str) -> str:
    """Lower-case and strip a column name; inner spaces become ``_``."""
    return re.sub(r"\s+", "_", name.strip().lower())


def normalize_names(df: DataFrame, overrides: Mapping[str, str] | None = None) -> DataFrame:
    """Normalize every column name; fail if two names collide."""
    overrides = overrides or {}
    names = [overrides.get(c, normalize_name(c)) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalizing: {names}")
    return df.toDF(*names)


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove columns; unlike ``drop``, a name that is not there is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop missing columns: {missing}")
    return df.drop(*columns)


def replace_values(df: DataFrame, mapping: Mapping[str, str], columns: Sequence[str] | None = None) -> DataFrame:
    """Whole-cell replacement of text values (``N/a`` to blank, say) in the listed or all text columns."""
    from pyspark.sql import types as T

    cols = set(columns or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)])
    out = []
    for c in df.columns:
        if c not in cols:
            out.append(F.col(c))
            continue
        e = F.col(c)
        for old, new in mapping.items():
            e = F.when(F.col(c) == old, F.lit(new)).otherwise(e)
        out.append(e.alias(c))
    return df.select(*out)


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Remove rows with a NULL in any (listed) column."""
    return df.dropna(how="any", subset=list(columns) if columns else None)


def duplicate_row_count(df: DataFrame) -> int:
    """Rows beyond the first of each identical set (NULL equals NULL)."""
    total, distinct = df.agg(F.count(F.lit(1))).first()[0], df.distinct().count()
    return int(total - distinct)


def int_quotient(total: Column, count: Column) -> Column:
    """``total / count`` truncated toward zero by integer division; NULL for a zero count."""
    return F.call_function("div", total.cast("decimal(38,0)"), F.nullif(count, F.lit(0)).cast("decimal(38,0)"))


def int_mean(c: Column | str) -> Column:
    """Mean of an integral column truncated toward zero, computed exactly."""
    col = F.col(c) if isinstance(c, str) else c
    return int_quotient(F.sum(col), F.count(col))


def map_values(c: Column | str, mapping: Mapping[str, object], value_type: str) -> Column:
    """Look ``c`` up in a literal map; values not in it give NULL."""
    col = F.col(c) if isinstance(c, str) else c
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v).cast(value_type)]
    return F.try_element_at(F.create_map(*pairs), col)


def impute_median(df: DataFrame, column: str, over: DataFrame | None = None) -> DataFrame:
    """Fill NULLs with the exact (interpolated) median of the column.

    ``over`` is the table the median is taken from (default ``df``).  The
    median is a scalar subquery, so the plan stays lazy.
    """
    source = over if over is not None else df
    med = source.agg(F.median(column)).scalar()
    return df.withColumn(column, F.coalesce(F.col(column), med))


def impute_group_median(df: DataFrame, column: str, by: str) -> DataFrame:
    """Fill NULLs with the exact median of non-NULL values in the same non-NULL group.

    Rows whose group key is NULL keep their value.  The per-group medians are
    one aggregate joined back on the key.
    """
    medians = (df.where(F.col(by).isNotNull() & F.col(column).isNotNull())
               .groupBy(by).agg(F.median(column).alias("_median")))
    joined = df.join(medians, on=by, how="left")
    return joined.withColumn(column, F.coalesce(F.col(column), F.col("_median"))).drop("_median").select(*df.columns)


def quantile_bins(df: DataFrame, column: str, labels: Sequence[str], out: str) -> DataFrame:
    """Label ``column`` by equal-frequency bins with interpolated edges.

    Edges are the exact linear-interpolated quantiles 0, 1/k, ..., 1 of the
    column over all rows; bins are right-closed and the minimum falls in the
    first bin (the behaviour of pandas ``qcut``).  Values outside every bin
    (NULL) get NULL.
    """
    k = len(labels)
    probs = [i / k for i in range(k + 1)]
    edges = df.agg(F.percentile(F.col(column), F.array(*[F.lit(p) for p in probs]))).scalar()
    v = F.col(column)
    expr = None
    for i, label in enumerate(labels):
        cond = v <= edges[i + 1]
        if i == 0:
            cond = cond & (v >= edges[0])
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    # Equal edges would make an empty bin; like pandas, refuse rather than guess.
    repeated = F.lit(False)
    for i in range(k):
        repeated = repeated | (edges[i] >= edges[i + 1])
    checked = F.when(repeated, F.raise_error(F.lit(f"quantile bin edges of {column} are not unique"))).otherwise(expr)
    return df.withColumn(out, checked)


def columns_equal(df: DataFrame, a: str, b: str) -> tuple[bool, int]:
    """Whether two columns agree on every row (a NULL counts as a mismatch),
    and the number of mismatching rows."""
    mismatches = df.agg(F.count_if(~F.coalesce(F.col(a) == F.col(b), F.lit(False)))).first()[0]
    return mismatches == 0, int(mismatches)


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the first by ``order_by`` (a partial ``min_by`` aggregate)."""
    others = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) for c in order_by])
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in others]), order).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others]).select(*df.columns)
