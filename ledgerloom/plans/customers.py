"""Customer and order questions from the SQL cookbook: joins, semi and anti
joins, set union, grouping with a threshold, global ranking and period totals
over the ``customer``, ``orders``, ``nation`` and ``supplier`` tables.

Joins are plain equi-joins; Spark (with AQE) picks broadcast or sort-merge
from the runtime sizes, so nothing is broadcast on a guess.  The global rank
does not use an unpartitioned window (see ``operators.relational.global_rank``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.relational import global_rank
from ledgerloom.sources.tables import read_table


def customers_without_urgent_orders(spark: SparkSession, folder: str, priority: str = "1-URGENT") -> DataFrame:
    """Customers with no order of the given priority (customers with no orders at all included)."""
    c = read_table(spark, folder, "customer").select("c_custkey", "c_name")
    urgent = read_table(spark, folder, "orders").where(F.col("o_orderpriority") == priority)
    return c.join(urgent, c["c_custkey"] == urgent["o_custkey"], "left_anti")


def customers_with_large_order(spark: SparkSession, folder: str, threshold: float = 300000) -> DataFrame:
    """Customers having at least one order priced above ``threshold`` (a semi join)."""
    c = read_table(spark, folder, "customer").select("c_custkey", "c_name")
    big = read_table(spark, folder, "orders").where(F.col("o_totalprice") > threshold)
    return c.join(big, c["c_custkey"] == big["o_custkey"], "left_semi")


def revenue_by_nation_having(spark: SparkSession, folder: str, share: float = 0.04) -> DataFrame:
    """Order revenue per customer nation, keeping nations with at least ``share`` of all revenue.

    The grand total is a scalar subquery over the per-nation sums.
    """
    o = read_table(spark, folder, "orders").select("o_custkey", "o_totalprice")
    c = read_table(spark, folder, "customer").select("c_custkey", "c_nationkey")
    n = read_table(spark, folder, "nation").select("n_nationkey", "n_name")
    per = (o.join(c, o["o_custkey"] == c["c_custkey"]).join(n, F.col("c_nationkey") == F.col("n_nationkey"))
           .groupBy("n_name").agg(F.sum("o_totalprice").alias("revenue")))
    total = per.agg(F.sum("revenue")).scalar()
    return per.where(F.col("revenue") >= total * F.lit(share))


def customer_balance_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's rank by account balance; ties share a rank and leave gaps.

    A rank is one more than the number of customers with more, so a customer
    without a balance has rank 1: nobody is known to have more.
    """
    c = read_table(spark, folder, "customer").select("c_custkey", "c_acctbal")
    rank = F.when(F.col("c_acctbal").isNull(), F.lit(1).cast("long")).otherwise(F.col("balance_rank")).alias("balance_rank")
    return global_rank(c, ["c_acctbal"], descending=True, out="balance_rank").select("c_custkey", "c_acctbal", rank)


def customer_name_like(spark: SparkSession, folder: str, pattern: str = "customer#%7") -> DataFrame:
    """Customers whose name matches a SQL wildcard pattern, ignoring case."""
    c = read_table(spark, folder, "customer")
    return c.where(F.col("c_name").ilike(pattern)).select("c_custkey", "c_name")


def nations_of_customers_or_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct nation keys of customers united with those of suppliers (UNION)."""
    c = read_table(spark, folder, "customer").select(F.col("c_nationkey").alias("nationkey"))
    s = read_table(spark, folder, "supplier").select(F.col("s_nationkey").alias("nationkey"))
    return c.union(s).distinct()


def monthly_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Order totals and counts per day and per month, in one scan.

    Each order is expanded to its day and its month period (two rows), then
    one aggregate computes both grains.
    """
    o = read_table(spark, folder, "orders").select("o_orderdate", "o_totalprice")
    periods = F.array(
        F.struct(F.lit("day").alias("grain"), F.date_format("o_orderdate", "yyyy-MM-dd").alias("period")),
        F.struct(F.lit("month").alias("grain"), F.date_format("o_orderdate", "yyyy-MM").alias("period")))
    expanded = o.select(F.explode(periods).alias("g"), "o_totalprice").select("g.*", "o_totalprice")
    return expanded.groupBy("grain", "period").agg(F.sum("o_totalprice").alias("total"),
                                                   F.count(F.lit(1)).alias("orders"))


def orders_above_average(spark: SparkSession, folder: str) -> DataFrame:
    """Orders priced above the mean price of all orders (a scalar subquery)."""
    o = read_table(spark, folder, "orders").select("o_orderkey", "o_totalprice")
    mean = o.agg(F.avg("o_totalprice")).scalar()
    return o.where(F.col("o_totalprice") > mean)


# ---------------------------------------------------------------- expected results, as DuckDB SQL

CUSTOMERS_WITHOUT_URGENT_ORDERS_SQL = """
SELECT c.c_custkey, c.c_name FROM customer c
LEFT JOIN (SELECT * FROM orders WHERE o_orderpriority = '1-URGENT') o ON c.c_custkey = o.o_custkey
WHERE o.o_orderkey IS NULL
"""

CUSTOMERS_WITH_LARGE_ORDER_SQL = """
SELECT c_custkey, c_name FROM customer c
WHERE EXISTS (SELECT 1 FROM orders o WHERE o.o_custkey = c.c_custkey AND o.o_totalprice > 300000)
"""

REVENUE_BY_NATION_HAVING_SQL = """
WITH per AS (
  SELECT n.n_name, sum(o.o_totalprice) AS revenue
  FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey
  GROUP BY n.n_name
)
SELECT n_name, revenue FROM per WHERE revenue >= 0.04 * (SELECT sum(revenue) FROM per)
"""

CUSTOMER_BALANCE_RANK_SQL = """
SELECT c_custkey, c_acctbal, CASE WHEN c_acctbal IS NULL THEN 1 ELSE rank() OVER (ORDER BY c_acctbal DESC NULLS LAST) END AS balance_rank
FROM customer
"""

CUSTOMER_NAME_LIKE_SQL = "SELECT c_custkey, c_name FROM customer WHERE c_name ILIKE 'customer#%7'"

NATIONS_OF_CUSTOMERS_OR_SUPPLIERS_SQL = """
SELECT c_nationkey AS nationkey FROM customer UNION SELECT s_nationkey FROM supplier
"""

MONTHLY_ORDER_TOTALS_SQL = """
SELECT 'day' AS grain, strftime(o_orderdate, '%Y-%m-%d') AS period, sum(o_totalprice) AS total, count(*) AS orders
FROM orders GROUP BY 2
UNION ALL
SELECT 'month', strftime(o_orderdate, '%Y-%m'), sum(o_totalprice), count(*) FROM orders GROUP BY 2
"""

ORDERS_ABOVE_AVERAGE_SQL = """
SELECT o_orderkey, o_totalprice FROM orders WHERE o_totalprice > (SELECT avg(o_totalprice) FROM orders)
"""
