"""Row order and running totals within groups of any size.

The rows are range-sorted by group and order, so a large group spreads over many
tasks.  Totals run within a task's share of a group; what the earlier shares hold
is added from a table with one row per group and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tables import stored

ROW = "row"


def in_order(df: DataFrame, group: str, *order: str | Column) -> DataFrame:
    """``df`` stored in the given order within each group, with a ``row`` number that rises in that order (with gaps)."""
    keys = [F.col(group), *order]
    rows = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return stored(rows.withColumn(ROW, F.monotonically_increasing_id()), "ordered")


def totals_before(rows: DataFrame, group: str, **values: Column) -> DataFrame:
    """``rows`` (from ``in_order``) with the sum of each value over the earlier rows of the group; 0 for the first row."""
    share = F.shiftright(F.col(ROW), 33)  # rows that one task wrote have these bits in common
    rows = rows.withColumn("_share", share).withColumns({f"_{name}": value for name, value in values.items()})
    sums = rows.groupBy(F.col(group).alias("_group"), F.col("_share").alias("_of")).agg(*[F.sum(f"_{n}").alias(f"_all_{n}") for n in values])
    earlier = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_group", "_of", *[F.coalesce(F.sum(f"_all_{n}").over(earlier), F.lit(0)).alias(f"_to_{n}") for n in values])
    within = Window.partitionBy(group, "_share").orderBy(ROW).rowsBetween(Window.unboundedPreceding, -1)
    found = rows.join(sums, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_share") == F.col("_of")))
    totals = {n: F.coalesce(F.sum(f"_{n}").over(within), F.lit(0)) + F.col(f"_to_{n}") for n in values}
    return found.withColumns(totals).drop("_group", "_share", "_of", *[f"_{n}" for n in values], *[f"_to_{n}" for n in values])
