"""Retail sales: type the all-text till transactions and answer the sales
questions over the typed table.

``pos_transactions`` is a staging table where every column is text.  Staging
trims each value, turns empty text into NULL and reads each column as its
type; a value that is not a valid literal (``3.0`` or ``two`` for an integer)
becomes NULL.  Incomplete rows are then deleted and repeated transactions kept
once.  The queries are lazy plans over that typed table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import time_part
from ledgerloom.operators import load as L
from ledgerloom.operators.clean import int_mean
from ledgerloom.operators import validate as V
from ledgerloom.operators.relational import exact_mean, top_per_group_with_ties
from ledgerloom.session import run_folder
from ledgerloom.sources.tables import read_table

log = logging.getLogger(__name__)

# The type of each till-transaction column, in table order.
SALES_KINDS = {
    "transactions_id": "long",
    "sale_date": "date",
    "sale_time": "time",
    "customer_id": "long",
    "gender": "string",
    "age": "int",
    "category": "string",
    "quantity": "int",
    "price_per_unit": "double",
    "cogs": "double",
    "total_sale": "double",
}


def stage_as_text(raw: DataFrame) -> DataFrame:
    """Every column as text, as a staging table holds it."""
    return raw.select(*[F.col(c).cast("string").alias(c) for c in raw.columns])


def type_transactions(staged: DataFrame) -> DataFrame:
    """Typed till transactions; unreadable values are NULL, nothing is dropped yet."""
    return V.type_staged(staged, SALES_KINDS)


def complete_transactions(typed: DataFrame) -> DataFrame:
    """Rows with no NULL."""
    return typed.dropna(how="any")


def staged_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The staging table as text, one row per transaction id (rows that share an id are exact copies)."""
    return stage_as_text(read_table(spark, folder, "pos_transactions")).distinct()


def retail_sales(spark: SparkSession, folder: str, raw_filter=None, columns: list[str] | None = None) -> DataFrame:
    """The typed retail sales table as a lazy plan over the staging table.

    Incomplete rows go first.  Rows that share a transaction id are exact
    copies, so the id and the wanted ``columns`` (all by default) are enough to
    keep one of each, and only these are shuffled.

    ``raw_filter`` is an optional condition on the raw text columns that every
    wanted row satisfies (such as "contains the category name"); it reaches
    the Parquet scan as a pushed filter, so rows are dropped before they are
    shuffled and parsed.  The exact condition is applied after typing.
    """
    raw = read_table(spark, folder, "pos_transactions")
    if raw_filter is not None:
        raw = raw.where(raw_filter)
    complete = complete_transactions(type_transactions(stage_as_text(raw)))
    return (complete.select("transactions_id", *columns) if columns else complete).distinct()


def retail_sales_stage_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stage as text, type, report and delete incomplete rows, and write the typed table."""
    typed = type_transactions(staged_transactions(spark, folder))
    V.report_incomplete(typed)
    target = target or run_folder(spark, "retail_sales")
    # Each file sorted by sale date (no shuffle) so date filters on the stored table skip row groups.
    return L.load_replace(complete_transactions(typed).sortWithinPartitions("sale_date"), target)


def transactions_split_valid(spark: SparkSession, folder: str, accepted_path: str | None = None,
                             rejected_path: str | None = None) -> DataFrame:
    """Split staged transactions into accepted (typed) and rejected rows with reasons.

    Writes the accepted rows to one table and the rejected ones to another (in
    a new folder unless paths are given), and returns one row per input row:
    ``transactions_id`` (trimmed text), ``accepted`` and ``reasons``.
    """
    accepted_path = accepted_path or run_folder(spark, "transactions_accepted")
    rejected_path = rejected_path or run_folder(spark, "transactions_rejected")
    staged = stage_as_text(read_table(spark, folder, "pos_transactions"))
    checked = V.split_valid(staged, SALES_KINDS, positive=["transactions_id"], keep=["transactions_id"])
    L.load_replace(checked.where("accepted").select(*[F.col(f"typed_{c}").alias(c) for c in SALES_KINDS]), accepted_path)
    L.load_replace(checked.where(~F.col("accepted")).select("transactions_id", "reasons"), rejected_path)
    return checked.select("transactions_id", "accepted", "reasons")


# ---------------------------------------------------------------- questions, answered from any typed sales table


def overview_of(sales: DataFrame) -> DataFrame:
    """Row count, distinct customers and distinct categories."""
    return sales.agg(F.count(F.lit(1)).alias("total_sales"),
                     F.count_distinct("customer_id").alias("total_customers"),
                     F.count_distinct("category").alias("total_categories"))


def totals_by_category(sales: DataFrame) -> DataFrame:
    """Net sales and order count per category."""
    return sales.groupBy("category").agg(F.sum("total_sale").alias("net_sale"), F.count(F.lit(1)).alias("total_orders"))


def mean_age_of(sales: DataFrame) -> DataFrame:
    """Mean buyer age, truncated like an integer average."""
    return sales.agg(int_mean("age").alias("avg_age"))


def count_by_category_gender(sales: DataFrame) -> DataFrame:
    """Transaction count per category and gender."""
    return sales.groupBy("category", "gender").agg(F.count(F.lit(1)).alias("total_trans"))


def best_months_of(sales: DataFrame) -> DataFrame:
    """The month(s) with the highest mean sale in each year; ties all kept."""
    monthly = (sales.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
               .agg(exact_mean("total_sale").alias("avg_sale")))
    return top_per_group_with_ties(monthly, ["year"], "avg_sale").withColumn("avg_sale", F.col("avg_sale").cast("double"))


def top_customers_of(sales: DataFrame, k: int = 5) -> DataFrame:
    """The k customers with the highest total sales; ties by customer id."""
    per = sales.groupBy("customer_id").agg(F.sum("total_sale").alias("total_sales"))
    return per.orderBy(F.desc("total_sales"), F.asc("customer_id")).limit(k)


def customers_by_category(sales: DataFrame) -> DataFrame:
    """Distinct customers per category."""
    return sales.groupBy("category").agg(F.count_distinct("customer_id").alias("cnt_unique_cs"))


def shift_of_hour(hour, noon_is_morning: bool):
    """Morning / Afternoon (through hour 17) / Evening; hour 12 is a parameter."""
    morning = hour <= 12 if noon_is_morning else hour < 12
    return (F.when(morning, F.lit("Morning"))
            .when(hour <= 17, F.lit("Afternoon"))
            .otherwise(F.lit("Evening")))


def count_by_shift(sales: DataFrame) -> DataFrame:
    """Orders per shift of the day, hour 12 counting as morning."""
    return (sales.groupBy(shift_of_hour(time_part("sale_time", "hour"), noon_is_morning=True).alias("shift"))
            .agg(F.count(F.lit(1)).alias("total_orders")))


# ---------------------------------------------------------------- the same questions over the raw transactions


def retail_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, distinct customers and distinct categories."""
    return overview_of(retail_sales(spark, folder, columns=["customer_id", "category"]))


def sales_on_date(spark: SparkSession, folder: str, day: str = "2022-11-05") -> DataFrame:
    """Every sale on one day."""
    s = retail_sales(spark, folder, F.col("sale_date").contains(day))
    return s.where(F.col("sale_date") == F.lit(day).cast("date"))


def bulk_sales_in_month(spark: SparkSession, folder: str, category: str = "Clothing", month: str = "2022-11",
                        quantity: int = 4) -> DataFrame:
    """Sales of one category in one month with at least ``quantity`` units.

    The month is a half-open date range rather than a formatted string, so
    the comparison stays a plain range predicate.
    """
    start = F.lit(f"{month}-01").cast("date")
    end = F.add_months(start, 1)
    s = retail_sales(spark, folder, F.col("category").contains(category) & F.col("sale_date").contains(month))
    return s.where((F.col("category") == category) & (F.col("sale_date") >= start) & (F.col("sale_date") < end)
                   & (F.col("quantity") >= quantity))


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales and order count per category."""
    return totals_by_category(retail_sales(spark, folder, columns=["category", "total_sale"]))


def mean_age_for_category(spark: SparkSession, folder: str, category: str = "Beauty") -> DataFrame:
    """Mean age over one category's transactions, truncated like an integer average."""
    return mean_age_of(retail_sales(spark, folder, F.col("category").contains(category), ["category", "age"]).where(F.col("category") == category))


def high_value_sales(spark: SparkSession, folder: str, threshold: float = 1000) -> DataFrame:
    """Transactions whose total sale exceeds ``threshold``."""
    return retail_sales(spark, folder).where(F.col("total_sale") > threshold)


def transactions_by_category_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction count per category and gender."""
    return count_by_category_gender(retail_sales(spark, folder, columns=["category", "gender"]))


def best_month_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """The month(s) with the highest mean sale in each year; ties all kept."""
    return best_months_of(retail_sales(spark, folder, columns=["sale_date", "total_sale"]))


def top_customers(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k customers with the highest total sales; ties by customer id."""
    return top_customers_of(retail_sales(spark, folder, columns=["customer_id", "total_sale"]), k)


def unique_customers_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers per category."""
    return customers_by_category(retail_sales(spark, folder, columns=["category", "customer_id"]))


def orders_by_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per shift of the day, hour 12 counting as morning."""
    return count_by_shift(retail_sales(spark, folder, columns=["sale_time"]))


# ---------------------------------------------------------------- expected results, as DuckDB SQL

# The typed retail sales table over pos_transactions.
TYPED_SALES_SQL = """
WITH t AS (
  SELECT nullif(trim(transactions_id), '') AS transactions_id, nullif(trim(sale_date), '') AS sale_date,
         nullif(trim(sale_time), '') AS sale_time, nullif(trim(customer_id), '') AS customer_id,
         nullif(trim(gender), '') AS gender, nullif(trim(age), '') AS age, nullif(trim(category), '') AS category,
         nullif(trim(quantity), '') AS quantity, nullif(trim(price_per_unit), '') AS price_per_unit,
         nullif(trim(cogs), '') AS cogs, nullif(trim(total_sale), '') AS total_sale
  FROM pos_transactions
),
typed AS (
  SELECT CASE WHEN regexp_full_match(transactions_id, '[+-]?[0-9]+') THEN TRY_CAST(transactions_id AS BIGINT) END AS transactions_id,
         CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS sale_date,
         CASE WHEN regexp_full_match(sale_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(sale_time, '%H:%M:%S') IS NOT NULL THEN sale_time END AS sale_time,
         CASE WHEN regexp_full_match(customer_id, '[+-]?[0-9]+') THEN TRY_CAST(customer_id AS BIGINT) END AS customer_id,
         gender,
         CASE WHEN regexp_full_match(age, '[+-]?[0-9]+') THEN TRY_CAST(age AS INTEGER) END AS age,
         category,
         CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS quantity,
         TRY_CAST(price_per_unit AS DOUBLE) AS price_per_unit, TRY_CAST(cogs AS DOUBLE) AS cogs,
         TRY_CAST(total_sale AS DOUBLE) AS total_sale
  FROM t
),
sales AS (
  SELECT DISTINCT * FROM typed
  WHERE transactions_id IS NOT NULL AND sale_date IS NOT NULL AND sale_time IS NOT NULL AND customer_id IS NOT NULL
    AND gender IS NOT NULL AND age IS NOT NULL AND category IS NOT NULL AND quantity IS NOT NULL
    AND price_per_unit IS NOT NULL AND cogs IS NOT NULL AND total_sale IS NOT NULL
)
"""

RETAIL_SALES_STAGE_LOAD_SQL = TYPED_SALES_SQL + "SELECT * FROM sales"

RETAIL_OVERVIEW_SQL = TYPED_SALES_SQL + """
SELECT count(*) AS total_sales, count(DISTINCT customer_id) AS total_customers,
       count(DISTINCT category) AS total_categories FROM sales
"""

SALES_ON_DATE_SQL = TYPED_SALES_SQL + "SELECT * FROM sales WHERE sale_date = DATE '2022-11-05'"

BULK_SALES_IN_MONTH_SQL = TYPED_SALES_SQL + """
SELECT * FROM sales WHERE category = 'Clothing' AND strftime(sale_date, '%Y-%m') = '2022-11' AND quantity >= 4
"""

SALES_BY_CATEGORY_SQL = TYPED_SALES_SQL + """
SELECT category, sum(total_sale) AS net_sale, count(*) AS total_orders FROM sales GROUP BY category
"""

MEAN_AGE_FOR_CATEGORY_SQL = TYPED_SALES_SQL + """
SELECT CAST(sum(age) // count(age) AS BIGINT) AS avg_age FROM sales WHERE category = 'Beauty'
"""

HIGH_VALUE_SALES_SQL = TYPED_SALES_SQL + "SELECT * FROM sales WHERE total_sale > 1000"

TRANSACTIONS_BY_CATEGORY_GENDER_SQL = TYPED_SALES_SQL + """
SELECT category, gender, count(*) AS total_trans FROM sales GROUP BY category, gender
"""

BEST_MONTH_PER_YEAR_SQL = TYPED_SALES_SQL + """
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, avg_sale FROM (
  SELECT year, month, avg_sale, rank() OVER (PARTITION BY year ORDER BY avg_sale DESC) AS rk
  FROM (SELECT year(sale_date) AS year, month(sale_date) AS month, avg(total_sale) AS avg_sale
        FROM sales GROUP BY 1, 2)
) WHERE rk = 1
"""

TOP_CUSTOMERS_SQL = TYPED_SALES_SQL + """
SELECT customer_id, sum(total_sale) AS total_sales FROM sales GROUP BY customer_id
ORDER BY total_sales DESC, customer_id LIMIT 5
"""

UNIQUE_CUSTOMERS_BY_CATEGORY_SQL = TYPED_SALES_SQL + """
SELECT category, count(DISTINCT customer_id) AS cnt_unique_cs FROM sales GROUP BY category
"""

ORDERS_BY_SHIFT_SQL = TYPED_SALES_SQL + """
SELECT CASE WHEN hour(CAST(sale_time AS TIME)) <= 12 THEN 'Morning'
            WHEN hour(CAST(sale_time AS TIME)) <= 17 THEN 'Afternoon' ELSE 'Evening' END AS shift,
       count(*) AS total_orders
FROM sales GROUP BY 1
"""


def _valid_sql(col: str, kind: str) -> str:
    """DuckDB test that a trimmed, non-empty text value reads as ``kind``."""
    if kind in ("long", "int"):
        typ = "BIGINT" if kind == "long" else "INTEGER"
        return f"regexp_full_match({col}, '[+-]?[0-9]+') AND TRY_CAST({col} AS {typ}) IS NOT NULL"
    if kind == "double":
        return f"TRY_CAST({col} AS DOUBLE) IS NOT NULL"
    if kind == "date":
        return f"regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({col}, '%Y-%m-%d') IS NOT NULL"
    if kind == "time":
        return f"regexp_full_match({col}, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') AND try_strptime({col}, '%H:%M:%S') IS NOT NULL"
    return "true"


def _reasons_sql() -> str:
    parts = []
    for c, kind in SALES_KINDS.items():
        parts.append(f"CASE WHEN {c} IS NULL THEN '{c}:missing' END")
        parts.append(f"CASE WHEN {c} IS NOT NULL AND NOT ({_valid_sql(c, kind)}) THEN '{c}:bad_type' END")
        if c == "transactions_id":
            parts.append(f"CASE WHEN {_valid_sql(c, kind)} AND TRY_CAST({c} AS BIGINT) <= 0 "
                         f"THEN '{c}:not_positive' END")
    return "list_filter([" + ",\n    ".join(parts) + "], lambda x: x IS NOT NULL)"


TRANSACTIONS_SPLIT_VALID_SQL = (
    "WITH t AS (SELECT " + ", ".join(f"nullif(trim({c}), '') AS {c}" for c in SALES_KINDS)
    + " FROM pos_transactions),\n"
    + "r AS (SELECT transactions_id, " + _reasons_sql() + " AS reasons FROM t)\n"
    + "SELECT transactions_id, len(reasons) = 0 AS accepted, reasons FROM r"
)
