"""Profiling reports over the raw tables: missing values, descriptive
statistics, duplicates, correlations and box-plot outliers.

Each report is one long-format DataFrame with a row per column (or per pair
of columns), computed for all columns together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import profile as P
from ledgerloom.sources.tables import read_table

# Numeric columns of the raw store receipts used for correlations.
RECEIPT_NUMERIC = ["invoice_id", "quantity", "rating", "profit_margin"]


def receipts_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the raw store receipts (NaN counts for floats)."""
    return P.null_counts(read_table(spark, folder, "store_receipts"))


def shopper_describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of every numeric shopper column."""
    return P.describe_numeric(read_table(spark, folder, "shopper_purchases"))


def shopper_describe_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """Count, distinct count, top value and its frequency of every text shopper column."""
    return P.describe_categorical(read_table(spark, folder, "shopper_purchases"))


def pizza_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows beyond the first of each identical set in the pizza lines."""
    return P.duplicate_row_count(read_table(spark, folder, "pizza_order_lines"))


def receipts_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of each ordered pair of numeric receipt columns."""
    return P.correlation_matrix(read_table(spark, folder, "store_receipts"), RECEIPT_NUMERIC)


def pizza_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Pizza lines whose quantity or unit price lies beyond the box-plot whiskers."""
    raw = read_table(spark, folder, "pizza_order_lines")
    return P.iqr_outliers(raw, ["quantity", "unit_price"], ["order_details_id"])


# ---------------------------------------------------------------- expected results, as DuckDB SQL

RECEIPTS_NULL_COUNTS_SQL = """
SELECT 'invoice_id' AS column_name, count(*) FILTER (WHERE invoice_id IS NULL) AS nulls FROM store_receipts
UNION ALL SELECT 'Branch', count(*) FILTER (WHERE Branch IS NULL) FROM store_receipts
UNION ALL SELECT 'City', count(*) FILTER (WHERE City IS NULL) FROM store_receipts
UNION ALL SELECT 'category', count(*) FILTER (WHERE category IS NULL) FROM store_receipts
UNION ALL SELECT 'unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM store_receipts
UNION ALL SELECT 'quantity', count(*) FILTER (WHERE quantity IS NULL OR isnan(quantity)) FROM store_receipts
UNION ALL SELECT 'date', count(*) FILTER (WHERE date IS NULL) FROM store_receipts
UNION ALL SELECT 'time', count(*) FILTER (WHERE time IS NULL) FROM store_receipts
UNION ALL SELECT 'payment_method', count(*) FILTER (WHERE payment_method IS NULL) FROM store_receipts
UNION ALL SELECT 'rating', count(*) FILTER (WHERE rating IS NULL OR isnan(rating)) FROM store_receipts
UNION ALL SELECT 'profit_margin', count(*) FILTER (WHERE profit_margin IS NULL OR isnan(profit_margin)) FROM store_receipts
"""

SHOPPER_DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
       quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM shopper_purchases"""
    for c in ["customer_id", "age", "purchase_amount_usd", "review_rating", "previous_purchases"]
)

SHOPPER_DESCRIBE_CATEGORICAL_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (SELECT '{c}' AS column_name,
       (SELECT count({c}) FROM shopper_purchases) AS count,
       (SELECT count(DISTINCT {c}) FROM shopper_purchases) AS "distinct",
       {c} AS top, count(*) AS freq
       FROM shopper_purchases WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY freq DESC, {c} LIMIT 1)"""
    for c in ["gender", "item_purchased", "category", "location", "size", "color", "season",
              "subscription_status", "shipping_type", "discount_applied", "promo_code_used", "payment_method",
              "frequency_of_purchases"]
)

PIZZA_DUPLICATE_ROWS_SQL = """
SELECT (SELECT count(*) FROM pizza_order_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pizza_order_lines))
       AS duplicate_rows
"""

RECEIPTS_CORRELATION_MATRIX_SQL = """
WITH cols AS (SELECT * FROM (VALUES ('invoice_id'), ('quantity'), ('rating'), ('profit_margin')) t(c)),
long AS (
  SELECT row_number() OVER () AS rid, CAST(invoice_id AS DOUBLE) AS invoice_id, quantity, rating, profit_margin
  FROM store_receipts
),
pairs AS (
  SELECT a.c AS column_a, b.c AS column_b FROM cols a, cols b
),
vals AS (
  SELECT p.column_a, p.column_b,
         CASE p.column_a WHEN 'invoice_id' THEN invoice_id WHEN 'quantity' THEN quantity
                         WHEN 'rating' THEN rating ELSE profit_margin END AS x,
         CASE p.column_b WHEN 'invoice_id' THEN invoice_id WHEN 'quantity' THEN quantity
                         WHEN 'rating' THEN rating ELSE profit_margin END AS y
  FROM pairs p, long
)
SELECT column_a, column_b,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
            THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS corr
FROM vals GROUP BY column_a, column_b
"""

PIZZA_PRICE_OUTLIERS_SQL = """
WITH long AS (
  SELECT order_details_id, 'quantity' AS column_name, CAST(quantity AS DOUBLE) AS value FROM pizza_order_lines
  UNION ALL
  SELECT order_details_id, 'unit_price', unit_price FROM pizza_order_lines
),
f AS (
  SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM long WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY column_name
)
SELECT l.order_details_id, l.column_name, l.value FROM long l JOIN f USING (column_name)
WHERE l.value < f.q1 - 1.5 * (f.q3 - f.q1) OR l.value > f.q3 + 1.5 * (f.q3 - f.q1)
"""
