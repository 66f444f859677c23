"""Store branches: clean the store receipts and answer per-branch questions.

Cleaning keeps each exact repeated receipt once, removes incomplete rows,
reads the ``$`` unit price as a number, adds the line total and lower-cases
column names.  Dates stay text (``dd/MM/yy``); queries that need a date read
it with two-digit years 00-49 as 20yy and 50-99 as 19yy.

The per-branch "best" questions keep ties: they aggregate first (partial
aggregation absorbs a hot branch) and rank the small aggregate per branch.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import dmy2_date, time_part, weekday_name
from ledgerloom.functions.text import parse_amount
from ledgerloom.operators import clean as C
from ledgerloom.operators import load as L
from ledgerloom.operators.relational import exact_mean, top_per_group_with_ties
from ledgerloom.plans.retail_sales import shift_of_hour
from ledgerloom.session import run_folder
from ledgerloom.sources.tables import read_table

log = logging.getLogger(__name__)

STORE_COLUMNS = ["invoice_id", "branch", "city", "category", "unit_price", "quantity", "date", "time",
                 "payment_method", "rating", "profit_margin", "total"]


def clean_receipts(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop incomplete rows, parse the price, add the total, lower-case names and keep repeated receipts once.

    Rows that share an invoice id are exact copies, so the id and the wanted
    ``columns`` (all by default) are enough to find them, and only these are shuffled.
    """
    cleaned = (raw.transform(C.drop_incomplete)
               .withColumn("unit_price", parse_amount("unit_price", "$", "double"))
               .withColumn("total", F.col("unit_price") * F.col("quantity"))
               .transform(C.normalize_names))
    return cleaned.select(*(["invoice_id", *columns] if columns else STORE_COLUMNS)).distinct()


def store_sales(spark: SparkSession, folder: str, raw_filter=None, columns: list[str] | None = None) -> DataFrame:
    """The cleaned store sales table as a lazy plan.

    ``raw_filter`` is an optional condition on the raw columns that every
    wanted row satisfies; it reaches the Parquet scan, so other rows are
    dropped before the dedupe shuffle.
    """
    raw = read_table(spark, folder, "store_receipts")
    if raw_filter is not None:
        raw = raw.where(raw_filter)
    return clean_receipts(raw, columns)


def store_sales_clean_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Report duplicate and NULL counts, clean the receipts and replace the store sales table."""
    raw = read_table(spark, folder, "store_receipts")
    any_null = F.lit(False)
    for c in raw.columns:
        any_null = any_null | F.col(c).isNull()
    stats = raw.agg(F.count(F.lit(1)).alias("rows"), F.count_if(any_null).alias("incomplete")).first()
    log.info("store receipts: %d rows, %d duplicate rows, %d rows with a NULL",
             stats["rows"], C.duplicate_row_count(raw), stats["incomplete"])
    target = target or run_folder(spark, "store_sales")
    return L.load_replace(clean_receipts(raw), target)


# ---------------------------------------------------------------- queries


def payment_method_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Payments and units sold per payment method."""
    return (store_sales(spark, folder, columns=["payment_method", "quantity"]).groupBy("payment_method")
            .agg(F.count(F.lit(1)).alias("no_payments"), F.sum("quantity").alias("no_qty_sold")))


def best_category_per_branch(spark: SparkSession, folder: str) -> DataFrame:
    """The category (or tied categories) with the highest mean rating in each branch."""
    s = store_sales(spark, folder, columns=["branch", "category", "rating"])
    per = s.groupBy("branch", "category").agg(exact_mean("rating").alias("avg_rating"))
    return top_per_group_with_ties(per, ["branch"], "avg_rating").withColumn("avg_rating", F.col("avg_rating").cast("double"))


def busiest_day_per_branch(spark: SparkSession, folder: str) -> DataFrame:
    """The weekday (or tied weekdays) with the most transactions in each branch.

    An invalid date gives a NULL day, which forms its own group.
    """
    s = store_sales(spark, folder, columns=["branch", "date"]).withColumn("day_name", weekday_name(dmy2_date("date")))
    per = s.groupBy("branch", "day_name").agg(F.count(F.lit(1)).alias("no_transactions"))
    return top_per_group_with_ties(per, ["branch"], "no_transactions")


def quantity_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Count of non-NULL quantities per payment method (a count, not a sum)."""
    s = store_sales(spark, folder, columns=["payment_method", "quantity"])
    return s.groupBy("payment_method").agg(F.count("quantity").alias("no_qty_sold"))


def rating_by_city_category(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum, maximum and mean rating per city and category."""
    return (store_sales(spark, folder, columns=["city", "category", "rating"]).groupBy("city", "category")
            .agg(F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"),
                 F.avg("rating").alias("avg_rating")))


def profit_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and profit (total times margin) per category."""
    return (store_sales(spark, folder, columns=["category", "total", "profit_margin"]).groupBy("category")
            .agg(F.sum("total").alias("total_revenue"),
                 F.sum(F.col("total") * F.col("profit_margin")).alias("profit")))


def preferred_payment_per_branch(spark: SparkSession, folder: str) -> DataFrame:
    """The most common payment method(s) in each branch; ties kept."""
    s = store_sales(spark, folder, columns=["branch", "payment_method"])
    per = s.groupBy("branch", "payment_method").agg(F.count(F.lit(1)).alias("total_trans"))
    return top_per_group_with_ties(per, ["branch"], "total_trans")


def invoices_by_branch_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices per branch and shift, hour 12 counting as afternoon."""
    s = store_sales(spark, folder, columns=["branch", "time"])
    shift = shift_of_hour(time_part("time", "hour"), noon_is_morning=False)
    return s.groupBy("branch", shift.alias("shift")).agg(F.count(F.lit(1)).alias("num_invoices"))


def largest_revenue_declines(spark: SparkSession, folder: str, y0: int = 2022, y1: int = 2023,
                             k: int = 5) -> DataFrame:
    """The k branches whose revenue fell most from y0 to y1, in percent.

    One conditional aggregate gives both years per branch (no self-join);
    branches need revenue in both years and a fall.
    """
    # A dd/MM/yy date of year y0 or y1 ends with its two-digit year: a pushable text test.
    in_years = F.col("date").endswith(f"/{y0 % 100:02d}") | F.col("date").endswith(f"/{y1 % 100:02d}")
    s = store_sales(spark, folder, in_years, ["branch", "date", "total"]).withColumn("year", F.year(dmy2_date("date")))
    per = (s.where(F.col("year").isin(y0, y1)).groupBy("branch")
           .agg(F.sum(F.when(F.col("year") == y0, F.col("total"))).alias("last_year_revenue"),
                F.sum(F.when(F.col("year") == y1, F.col("total"))).alias("current_year_revenue")))
    fell = per.where(F.col("last_year_revenue").isNotNull() & F.col("current_year_revenue").isNotNull()
                     & (F.col("current_year_revenue") < F.col("last_year_revenue")))
    ratio = F.round((F.col("last_year_revenue") - F.col("current_year_revenue")) / F.col("last_year_revenue") * 100, 2)
    return (fell.withColumn("revenue_decrease_ratio", ratio)
            .orderBy(F.desc("revenue_decrease_ratio"), F.asc("branch")).limit(k))


def branch_revenue_anomalies(spark: SparkSession, folder: str, deviations: float = 3.0) -> DataFrame:
    """Days on which a branch sold more than ``deviations`` standard deviations above or below its daily mean.

    Sums are taken in decimals, so a branch with the same revenue every day has
    a deviation of exactly zero and no row.  The window holds one row per day.
    """
    s = store_sales(spark, folder, columns=["branch", "date", "total"]).withColumn("day", dmy2_date("date"))
    revenue = F.sum(F.col("total").cast("decimal(20,6)")).cast("double")
    daily = s.where(F.col("day").isNotNull()).groupBy("branch", "day").agg(revenue.alias("revenue"))
    all_days = Window.partitionBy("branch")
    compared = daily.withColumns({"usual_revenue": F.avg("revenue").over(all_days), "_s": F.stddev_samp("revenue").over(all_days)})
    return (compared.where(F.col("_s") > 0)
            .withColumn("deviations", (F.col("revenue") - F.col("usual_revenue")) / F.col("_s")).drop("_s")
            .where(F.abs("deviations") > deviations))


# ---------------------------------------------------------------- expected results, as DuckDB SQL

# The cleaned store sales table over store_receipts.
STORE_SALES_SQL = """
WITH d AS (SELECT DISTINCT * FROM store_receipts),
c AS (
  SELECT invoice_id, Branch AS branch, City AS city, category,
         TRY_CAST(replace(unit_price, '$', '') AS DOUBLE) AS unit_price, quantity, date, time,
         payment_method, rating, profit_margin
  FROM d
  WHERE invoice_id IS NOT NULL AND Branch IS NOT NULL AND City IS NOT NULL AND category IS NOT NULL
    AND unit_price IS NOT NULL AND quantity IS NOT NULL AND date IS NOT NULL AND time IS NOT NULL
    AND payment_method IS NOT NULL AND rating IS NOT NULL AND profit_margin IS NOT NULL
),
store AS (SELECT *, unit_price * quantity AS total FROM c),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{2}')
                 THEN CAST(try_strptime(
                        printf('%04d-%s-%s',
                               CASE WHEN CAST(substr(date, 7, 2) AS INTEGER) < 50 THEN 2000 ELSE 1900 END
                                 + CAST(substr(date, 7, 2) AS INTEGER),
                               substr(date, 4, 2), substr(date, 1, 2)), '%Y-%m-%d') AS DATE) END AS d
  FROM store
)
"""

STORE_SALES_CLEAN_LOAD_SQL = STORE_SALES_SQL + "SELECT * FROM store"

PAYMENT_METHOD_SUMMARY_SQL = STORE_SALES_SQL + """
SELECT payment_method, count(*) AS no_payments, sum(quantity) AS no_qty_sold FROM store GROUP BY 1
"""

BEST_CATEGORY_PER_BRANCH_SQL = STORE_SALES_SQL + """
SELECT branch, category, avg_rating FROM (
  SELECT branch, category, avg_rating, rank() OVER (PARTITION BY branch ORDER BY avg_rating DESC) AS rk
  FROM (SELECT branch, category, avg(rating::DECIMAL(20, 6)) AS avg_rating FROM store GROUP BY 1, 2)
) WHERE rk = 1
"""

BUSIEST_DAY_PER_BRANCH_SQL = STORE_SALES_SQL + """
SELECT branch, day_name, no_transactions FROM (
  SELECT branch, day_name, no_transactions,
         rank() OVER (PARTITION BY branch ORDER BY no_transactions DESC) AS rk
  FROM (SELECT branch, dayname(d) AS day_name, count(*) AS no_transactions FROM dated GROUP BY 1, 2)
) WHERE rk = 1
"""

QUANTITY_BY_PAYMENT_SQL = STORE_SALES_SQL + """
SELECT payment_method, count(quantity) AS no_qty_sold FROM store GROUP BY 1
"""

RATING_BY_CITY_CATEGORY_SQL = STORE_SALES_SQL + """
SELECT city, category, min(rating) AS min_rating, max(rating) AS max_rating, avg(rating) AS avg_rating
FROM store GROUP BY 1, 2
"""

PROFIT_BY_CATEGORY_SQL = STORE_SALES_SQL + """
SELECT category, sum(total) AS total_revenue, sum(total * profit_margin) AS profit FROM store GROUP BY 1
"""

PREFERRED_PAYMENT_PER_BRANCH_SQL = STORE_SALES_SQL + """
SELECT branch, payment_method, total_trans FROM (
  SELECT branch, payment_method, total_trans,
         rank() OVER (PARTITION BY branch ORDER BY total_trans DESC) AS rk
  FROM (SELECT branch, payment_method, count(*) AS total_trans FROM store GROUP BY 1, 2)
) WHERE rk = 1
"""

INVOICES_BY_BRANCH_SHIFT_SQL = STORE_SALES_SQL + """
SELECT branch,
       CASE WHEN hour(TRY_CAST(time AS TIME)) < 12 THEN 'Morning'
            WHEN hour(TRY_CAST(time AS TIME)) <= 17 THEN 'Afternoon' ELSE 'Evening' END AS shift,
       count(*) AS num_invoices
FROM store GROUP BY 1, 2
"""

LARGEST_REVENUE_DECLINES_SQL = STORE_SALES_SQL + """
SELECT branch, last_year_revenue, current_year_revenue,
       round((last_year_revenue - current_year_revenue) / last_year_revenue * 100, 2) AS revenue_decrease_ratio
FROM (SELECT branch,
             sum(CASE WHEN year(d) = 2022 THEN total END) AS last_year_revenue,
             sum(CASE WHEN year(d) = 2023 THEN total END) AS current_year_revenue
      FROM dated GROUP BY branch)
WHERE last_year_revenue IS NOT NULL AND current_year_revenue IS NOT NULL
  AND current_year_revenue < last_year_revenue
ORDER BY revenue_decrease_ratio DESC, branch LIMIT 5
"""

BRANCH_REVENUE_ANOMALIES_SQL = STORE_SALES_SQL + """
SELECT branch, day, revenue, usual_revenue, (revenue - usual_revenue) / s AS deviations
FROM (SELECT *, avg(revenue) OVER (PARTITION BY branch) AS usual_revenue,
             stddev_samp(revenue) OVER (PARTITION BY branch) AS s
      FROM (SELECT branch, d AS day, CAST(sum(CAST(total AS DECIMAL(20, 6))) AS DOUBLE) AS revenue
            FROM dated WHERE d IS NOT NULL GROUP BY 1, 2))
WHERE s > 0 AND abs(revenue - usual_revenue) / s > 3
"""
