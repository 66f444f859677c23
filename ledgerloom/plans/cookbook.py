"""SQL cookbook patterns as DataFrame queries over the customer, orders, nation
and part tables: filters (comparison, IN / NOT IN, BETWEEN, CASE), grouping
with HAVING, a chained CTE, top-k, and set-wise updates and deletes.

Each is a plain DataFrame plan.  ``NOT IN`` keeps SQL's NULL semantics (a
NULL in the list excludes every row), which ``left_anti`` alone would not; it
is written as an anti-join on the non-NULL values plus two ``EXISTS`` checks,
because Spark's own NULL-aware anti-join must broadcast the subquery side or
else falls back to a nested-loop join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import load as L
from ledgerloom.sources.tables import read_table


def customers_in_segments(spark: SparkSession, folder: str,
                          segments: tuple[str, ...] = ("BUILDING", "MACHINERY")) -> DataFrame:
    """Customers of some market segments with a positive balance (IN, AND)."""
    c = read_table(spark, folder, "customer")
    return (c.where(F.col("c_mktsegment").isin(*segments) & (F.col("c_acctbal") > 0))
            .select("c_custkey", "c_name", "c_mktsegment", "c_acctbal"))


def orders_outside_priorities(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose priority is not among the priorities of orders above 400,000
    (``NOT IN`` over a subquery, NULL-aware)."""
    o = read_table(spark, folder, "orders")
    big = o.where(F.col("o_totalprice") > 400000).select(F.col("o_orderpriority").alias("p"))
    has_null = big.where(F.col("p").isNull()).exists()
    kept = o.join(big.where(F.col("p").isNotNull()).distinct(), o["o_orderpriority"] == F.col("p"), "left_anti")
    # x NOT IN (list): false for every x when the list holds a NULL; unknown for
    # a NULL x unless the list is empty.
    any_big = big.exists()
    keep = ~has_null & (F.col("o_orderpriority").isNotNull() | ~any_big)
    return kept.where(keep).select("o_orderkey", "o_orderpriority")


def orders_in_period(spark: SparkSession, folder: str, start: str = "1996-01-01", end: str = "1996-03-31") -> DataFrame:
    """Orders dated within an inclusive range (BETWEEN)."""
    o = read_table(spark, folder, "orders")
    d = F.to_date("o_orderdate")
    return o.where(d.between(F.lit(start).cast("date"), F.lit(end).cast("date"))).select(
        "o_orderkey", d.alias("order_date"), "o_totalprice")


def customer_balance_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per balance band (CASE WHEN, first match wins, NULL to the default)."""
    c = read_table(spark, folder, "customer")
    band = (F.when(F.col("c_acctbal") < 0, F.lit("negative"))
            .when(F.col("c_acctbal") < 1000, F.lit("low"))
            .when(F.col("c_acctbal") < 5000, F.lit("medium"))
            .otherwise(F.lit("high")))
    return c.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("customers"))


def nations_with_many_customers(spark: SparkSession, folder: str, more_than: int = 50) -> DataFrame:
    """Customer count, mean and extreme balances per nation, for nations above a count (HAVING)."""
    c = read_table(spark, folder, "customer")
    n = read_table(spark, folder, "nation")
    per = (c.join(n, c["c_nationkey"] == n["n_nationkey"]).groupBy("n_name")
           .agg(F.count(F.lit(1)).alias("customers"), F.avg("c_acctbal").alias("avg_balance"),
                F.min("c_acctbal").alias("min_balance"), F.max("c_acctbal").alias("max_balance")))
    return per.where(F.col("customers") > more_than)


def top_spenders_above_average(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Chained CTE: revenue per customer, then customers above the mean revenue, top k."""
    o = read_table(spark, folder, "orders")
    revenue = o.groupBy("o_custkey").agg(F.sum("o_totalprice").alias("revenue"))
    mean_rev = revenue.agg(F.avg("revenue")).scalar()
    above = revenue.where(F.col("revenue") > mean_rev)
    return above.orderBy(F.desc("revenue"), F.asc("o_custkey")).limit(k)


def parts_repriced(spark: SparkSession, folder: str, brand: str = "Brand#13", factor: float = 1.1) -> DataFrame:
    """UPDATE as a projection: one brand's retail price raised by a factor."""
    p = read_table(spark, folder, "part")
    return L.update_where(p, F.col("p_brand") == brand,
                          {"p_retailprice": F.round(F.col("p_retailprice") * factor, 2)})


def orders_without_cancelled(spark: SparkSession, folder: str, status: str = "F") -> DataFrame:
    """DELETE as a filter: orders of one status removed; NULL statuses stay."""
    o = read_table(spark, folder, "orders")
    return L.delete_where(o, F.col("o_orderstatus") == status).select("o_orderkey", "o_orderstatus")


# ---------------------------------------------------------------- expected results, as DuckDB SQL

CUSTOMERS_IN_SEGMENTS_SQL = """
SELECT c_custkey, c_name, c_mktsegment, c_acctbal FROM customer
WHERE c_mktsegment IN ('BUILDING', 'MACHINERY') AND c_acctbal > 0
"""

ORDERS_OUTSIDE_PRIORITIES_SQL = """
SELECT o_orderkey, o_orderpriority FROM orders
WHERE o_orderpriority NOT IN (SELECT o_orderpriority FROM orders WHERE o_totalprice > 400000)
"""

ORDERS_IN_PERIOD_SQL = """
SELECT o_orderkey, CAST(o_orderdate AS DATE) AS order_date, o_totalprice FROM orders
WHERE CAST(o_orderdate AS DATE) BETWEEN DATE '1996-01-01' AND DATE '1996-03-31'
"""

CUSTOMER_BALANCE_BANDS_SQL = """
SELECT CASE WHEN c_acctbal < 0 THEN 'negative' WHEN c_acctbal < 1000 THEN 'low'
            WHEN c_acctbal < 5000 THEN 'medium' ELSE 'high' END AS band, count(*) AS customers
FROM customer GROUP BY 1
"""

NATIONS_WITH_MANY_CUSTOMERS_SQL = """
SELECT n_name, count(*) AS customers, avg(c_acctbal) AS avg_balance, min(c_acctbal) AS min_balance,
       max(c_acctbal) AS max_balance
FROM customer JOIN nation ON c_nationkey = n_nationkey GROUP BY n_name HAVING count(*) > 50
"""

TOP_SPENDERS_ABOVE_AVERAGE_SQL = """
WITH revenue AS (SELECT o_custkey, sum(o_totalprice) AS revenue FROM orders GROUP BY o_custkey),
above AS (SELECT * FROM revenue WHERE revenue > (SELECT avg(revenue) FROM revenue))
SELECT * FROM above ORDER BY revenue DESC, o_custkey LIMIT 10
"""

PARTS_REPRICED_SQL = """
SELECT p_partkey, p_name, p_brand, p_type, p_size,
       CASE WHEN p_brand = 'Brand#13' THEN round(p_retailprice * 1.1, 2) ELSE p_retailprice END AS p_retailprice
FROM part
"""

ORDERS_WITHOUT_CANCELLED_SQL = """
SELECT o_orderkey, o_orderstatus FROM orders WHERE o_orderstatus <> 'F' OR o_orderstatus IS NULL
"""
