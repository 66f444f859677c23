"""Customer shopping: clean the shopper survey and answer spending questions.

Cleaning fills a missing review rating with the exact median rating of the
shopper's category, renames the amount, bins ages into quartile groups with
interpolated edges, maps the purchase frequency to days and drops the promo
flag (after checking it agrees with the discount flag).  Repeated rows are
kept, as the survey export holds them.

Integer means are truncated toward zero, as the source SQL does with integer
columns; ``int_mean`` computes them exactly in decimals.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import flag_is
from ledgerloom.operators import clean as C
from ledgerloom.operators import load as L
from ledgerloom.operators.relational import top_n_per_group
from ledgerloom.session import run_folder
from ledgerloom.sources.tables import read_table

log = logging.getLogger(__name__)

# Age quartile group labels, youngest first.
AGE_GROUPS = ["Young Adult", "Adult", "Middle-aged", "Senior"]

# Days between purchases for each purchase-frequency answer (exact case).
FREQUENCY_DAYS = {
    "Weekly": 7,
    "Fortnightly": 14,
    "Bi-Weekly": 14,
    "Monthly": 30,
    "Quarterly": 90,
    "Every 3 Months": 90,
    "Annually": 365,
}

SHOPPING_COLUMNS = ["customer_id", "age", "gender", "item_purchased", "category", "purchase_amount", "location",
                    "size", "color", "season", "review_rating", "subscription_status", "shipping_type",
                    "discount_applied", "previous_purchases", "payment_method", "frequency_of_purchases",
                    "age_group", "purchase_frequency_days"]


def clean_shopping(raw: DataFrame) -> DataFrame:
    """The shopping table: imputed ratings, renamed amount, age groups, frequency days."""
    return (raw.transform(lambda d: C.impute_group_median(d, "review_rating", "category"))
            .transform(C.normalize_names)
            .withColumnRenamed("purchase_amount_usd", "purchase_amount")
            .transform(lambda d: C.quantile_bins(d, "age", AGE_GROUPS, "age_group"))
            .withColumn("purchase_frequency_days",
                        C.map_values("frequency_of_purchases", FREQUENCY_DAYS, "int"))
            .drop("promo_code_used")
            .select(*SHOPPING_COLUMNS))


def shopping(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned shopping table as a lazy plan."""
    return clean_shopping(read_table(spark, folder, "shopper_purchases"))


def shopping_clean_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Check the two flags agree, clean the survey and replace the shopping table."""
    raw = read_table(spark, folder, "shopper_purchases")
    same, mismatches = C.columns_equal(raw, "discount_applied", "promo_code_used")
    log.info("discount_applied and promo_code_used agree: %s (%d rows differ)", same, mismatches)
    target = target or run_folder(spark, "shopping")
    return L.load_replace(clean_shopping(raw), target)


# ---------------------------------------------------------------- queries


def revenue_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Total purchase amount per gender."""
    return shopping(spark, folder).groupBy("gender").agg(F.sum("purchase_amount").alias("revenue"))


def discounted_high_spenders(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a discount whose amount is at least the (truncated) mean of all rows."""
    s = shopping(spark, folder)
    threshold = s.agg(C.int_mean("purchase_amount")).scalar()
    return (s.where(flag_is("discount_applied", "Yes") & (F.col("purchase_amount") >= threshold))
            .select("customer_id", "purchase_amount"))


def top_rated_items(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Mean rating per item to 2 places, taking the k items last in name order."""
    per = (shopping(spark, folder).groupBy("item_purchased")
           .agg(F.round(F.avg("review_rating"), 2).alias("average_product_rating")))
    return per.orderBy(F.desc("item_purchased")).limit(k)


def spend_by_shipping(spark: SparkSession, folder: str, types: tuple[str, ...] = ("Standard", "Express")) -> DataFrame:
    """Truncated mean purchase amount for each listed shipping type."""
    return (shopping(spark, folder).where(F.col("shipping_type").isin(*types)).groupBy("shipping_type")
            .agg(C.int_mean("purchase_amount").alias("avg_purchase_amount")))


def subscriber_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Count, truncated mean and total spend per subscription status."""
    return (shopping(spark, folder).groupBy("subscription_status")
            .agg(F.count(F.lit(1)).alias("total_customers"), C.int_mean("purchase_amount").alias("avg_spend"),
                 F.sum("purchase_amount").alias("total_revenue"))
            .orderBy(F.asc("avg_spend"), F.desc("total_revenue")))


def top_discount_rate(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k items with the highest share (integer percent) of discounted purchases."""
    per = (shopping(spark, folder).groupBy("item_purchased")
           .agg((F.count_if(flag_is("discount_applied", "Yes")) * 100).alias("_disc"), F.count(F.lit(1)).alias("_n")))
    rate = C.int_quotient(F.col("_disc"), F.col("_n"))
    return (per.select("item_purchased", rate.alias("discount_rate"))
            .orderBy(F.desc("discount_rate"), F.asc("item_purchased")).limit(k))


def loyalty_segment(previous):
    """1 is NEW, 2 to 10 Returning, anything else (0, above 10, NULL) Loyal."""
    return (F.when(previous == 1, F.lit("NEW"))
            .when(previous.between(2, 10), F.lit("Returning"))
            .otherwise(F.lit("Loyal")))


def loyalty_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per loyalty segment."""
    s = shopping(spark, folder)
    return (s.groupBy(loyalty_segment(F.col("previous_purchases")).alias("customer_segment"))
            .agg(F.count(F.lit(1)).alias("number_of_customers")))


def top_items_per_category(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The n most ordered items in each category (NULL is one category)."""
    per = shopping(spark, folder).groupBy("category", "item_purchased").agg(F.count(F.lit(1)).alias("total_orders"))
    ranked = top_n_per_group(per, ["category"], [F.desc("total_orders"), F.asc("item_purchased")], n, "item_rank")
    return ranked.select("item_rank", "category", "item_purchased", "total_orders")


def repeat_buyer_subscriptions(spark: SparkSession, folder: str, more_than: int = 5) -> DataFrame:
    """Rows with more than ``more_than`` previous purchases, per subscription status."""
    return (shopping(spark, folder).where(F.col("previous_purchases") > more_than)
            .groupBy("subscription_status").agg(F.count(F.lit(1)).alias("repeat_buyers")))


def revenue_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    """Total purchase amount per age group, largest first."""
    return (shopping(spark, folder).groupBy("age_group").agg(F.sum("purchase_amount").alias("total_revenue"))
            .orderBy(F.desc("total_revenue")))


# ---------------------------------------------------------------- expected results, as DuckDB SQL

# The cleaned shopping table over shopper_purchases.
SHOPPING_SQL = """
WITH med AS (
  SELECT category, median(review_rating) AS m FROM shopper_purchases
  WHERE category IS NOT NULL AND review_rating IS NOT NULL GROUP BY category
),
edges AS (
  SELECT quantile_cont(age, [0.0, 0.25, 0.5, 0.75, 1.0]) AS e FROM shopper_purchases
),
shopping AS (
  SELECT s.customer_id, s.age, s.gender, s.item_purchased, s.category, s.purchase_amount_usd AS purchase_amount,
         s.location, s.size, s.color, s.season, coalesce(s.review_rating, med.m) AS review_rating,
         s.subscription_status, s.shipping_type, s.discount_applied, s.previous_purchases, s.payment_method,
         s.frequency_of_purchases,
         CASE WHEN s.age >= e[1] AND s.age <= e[2] THEN 'Young Adult'
              WHEN s.age <= e[3] THEN 'Adult'
              WHEN s.age <= e[4] THEN 'Middle-aged'
              WHEN s.age <= e[5] THEN 'Senior' END AS age_group,
         CAST(CASE s.frequency_of_purchases WHEN 'Weekly' THEN 7 WHEN 'Fortnightly' THEN 14
              WHEN 'Bi-Weekly' THEN 14 WHEN 'Monthly' THEN 30 WHEN 'Quarterly' THEN 90
              WHEN 'Every 3 Months' THEN 90 WHEN 'Annually' THEN 365 END AS INTEGER) AS purchase_frequency_days
  FROM shopper_purchases s LEFT JOIN med ON s.category = med.category, edges
)
"""

SHOPPING_CLEAN_LOAD_SQL = SHOPPING_SQL + "SELECT * FROM shopping"

REVENUE_BY_GENDER_SQL = SHOPPING_SQL + """
SELECT gender, CAST(sum(purchase_amount) AS BIGINT) AS revenue FROM shopping GROUP BY gender
"""

DISCOUNTED_HIGH_SPENDERS_SQL = SHOPPING_SQL + """
SELECT customer_id, purchase_amount FROM shopping
WHERE lower(rtrim(discount_applied)) = 'yes'
  AND purchase_amount >= (SELECT sum(purchase_amount) // count(purchase_amount) FROM shopping)
"""

TOP_RATED_ITEMS_SQL = SHOPPING_SQL + """
SELECT item_purchased, round(avg(review_rating), 2) AS average_product_rating
FROM shopping GROUP BY item_purchased ORDER BY item_purchased DESC LIMIT 5
"""

SPEND_BY_SHIPPING_SQL = SHOPPING_SQL + """
SELECT shipping_type, CAST(sum(purchase_amount) // count(purchase_amount) AS BIGINT) AS avg_purchase_amount
FROM shopping WHERE shipping_type IN ('Standard', 'Express') GROUP BY shipping_type
"""

SUBSCRIBER_SPEND_SQL = SHOPPING_SQL + """
SELECT subscription_status, count(*) AS total_customers,
       CAST(sum(purchase_amount) // count(purchase_amount) AS BIGINT) AS avg_spend,
       CAST(sum(purchase_amount) AS BIGINT) AS total_revenue
FROM shopping GROUP BY subscription_status
"""

TOP_DISCOUNT_RATE_SQL = SHOPPING_SQL + """
SELECT item_purchased,
       CAST(100 * count(*) FILTER (WHERE lower(rtrim(discount_applied)) = 'yes') // count(*) AS BIGINT) AS discount_rate
FROM shopping GROUP BY item_purchased ORDER BY discount_rate DESC, item_purchased LIMIT 5
"""

LOYALTY_SEGMENTS_SQL = SHOPPING_SQL + """
SELECT CASE WHEN previous_purchases = 1 THEN 'NEW' WHEN previous_purchases BETWEEN 2 AND 10 THEN 'Returning'
            ELSE 'Loyal' END AS customer_segment, count(*) AS number_of_customers
FROM shopping GROUP BY 1
"""

TOP_ITEMS_PER_CATEGORY_SQL = SHOPPING_SQL + """
SELECT CAST(item_rank AS INTEGER) AS item_rank, category, item_purchased, total_orders FROM (
  SELECT category, item_purchased, total_orders,
         row_number() OVER (PARTITION BY category ORDER BY total_orders DESC, item_purchased) AS item_rank
  FROM (SELECT category, item_purchased, count(*) AS total_orders FROM shopping GROUP BY 1, 2)
) WHERE item_rank <= 3
"""

REPEAT_BUYER_SUBSCRIPTIONS_SQL = SHOPPING_SQL + """
SELECT subscription_status, count(*) AS repeat_buyers FROM shopping WHERE previous_purchases > 5 GROUP BY 1
"""

REVENUE_BY_AGE_GROUP_SQL = SHOPPING_SQL + """
SELECT age_group, CAST(sum(purchase_amount) AS BIGINT) AS total_revenue FROM shopping GROUP BY 1
"""
