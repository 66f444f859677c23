"""Connected components of a large graph by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tables import stored


def both_ends(df: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """A row ``a``, ``b`` for each of the named pairs of columns in each row, in one pass."""
    return df.select(F.inline(F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs])))


def connected_components(links: DataFrame) -> DataFrame:
    """``vertex`` and ``component`` (its smallest vertex) for every end of a link in columns ``a`` and ``b``.

    In each step every vertex points its larger, then its smaller neighbours to
    the smallest one it knows; the number of steps grows with the logarithm of
    the longest chain.  Each step is written to the shared folder.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()) != before:
        before = now
        lowest = both_ends(links, ("a", "b"), ("b", "a")).groupBy(F.col("a").alias("at")).agg(F.min(F.least("a", "b")).alias("low"))
        larger = links.join(lowest, F.col("b") == F.col("at")).select("a", F.col("low").alias("b")).distinct()
        lowest = larger.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, F.col("a") == F.col("at"))
        links = stored(both_ends(smaller, ("b", "low"), ("a", "low")).where("a <> b").distinct(), "links")
    return links.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
