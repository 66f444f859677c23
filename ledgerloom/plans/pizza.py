"""Pizza sales ETL: validate, dedupe and impute order lines, derive revenue and
time parts, summarize the table with a caller model, and load it.

Order of steps matters and is kept: the gates run before anything is written,
the median price is taken *after* deduplication, and missing quantities
become 0 before revenue is derived.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import strict_iso_date, strict_time_text, time_part, weekday_name
from ledgerloom.operators import load as L
from ledgerloom.operators import profile as P
from ledgerloom.operators import validate as V
from ledgerloom.operators.enrich import enrich_text
from ledgerloom.session import run_folder
from ledgerloom.sources.tables import read_table

log = logging.getLogger(__name__)

REQUIRED = ["order_id", "quantity", "unit_price"]

PIZZA_COLUMNS = ["order_details_id", "order_id", "pizza_id", "pizza_name", "pizza_size", "pizza_category",
                 "quantity", "unit_price", "order_date", "order_time", "revenue", "hour", "minute", "day_name"]


def validate_lines(raw: DataFrame) -> None:
    """Required columns (case-sensitive) and no negative quantity; NULL passes."""
    V.require_columns(raw, REQUIRED)
    V.gate(V.check_rules(raw, {"negative_quantity": F.col("quantity") < 0}))


def clean_lines(raw: DataFrame) -> DataFrame:
    """Dedupe, fill quantity with 0 and price with the median, parse and derive."""
    deduped = raw.dropDuplicates()
    median_price = deduped.agg(F.median("unit_price")).scalar()
    filled = deduped.withColumns({
        "quantity": F.coalesce(F.col("quantity"), F.lit(0)),
        "unit_price": F.coalesce(F.col("unit_price"), median_price),
    })
    return filled.withColumns({
        "order_date": strict_iso_date("order_date"),
        "order_time": strict_time_text("order_time"),
        "revenue": F.col("quantity") * F.col("unit_price"),
        "hour": time_part("order_time", "hour"),
        "minute": time_part("order_time", "minute"),
    }).withColumn("day_name", weekday_name("order_date")).select(*PIZZA_COLUMNS)


def pizza_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned pizza lines as a lazy plan (gates not run)."""
    return clean_lines(read_table(spark, folder, "pizza_order_lines"))


def pizzas_ordered_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of pizzas that orders hold together, with how much more often than chance (``lift``).

    An order is reduced to its set of pizzas and equal sets are counted once,
    so pairs are made per distinct set, never per row.
    """
    lines = read_table(spark, folder, "pizza_order_lines").select("order_id", "pizza_name")
    orders = lines.groupBy("order_id").agg(F.array_sort(F.collect_set("pizza_name")).alias("pizzas"))
    sets = orders.groupBy("pizzas").agg(F.count(F.lit(1)).alias("n"))
    held = sets.select("n", F.explode("pizzas").alias("pizza")).groupBy("pizza").agg(F.sum("n").alias("held"))
    first = sets.select("n", "pizzas", F.posexplode("pizzas").alias("at", "pizza_a"))
    pairs = first.select("n", "pizza_a", F.explode(F.slice("pizzas", F.col("at") + 2, F.size("pizzas"))).alias("pizza_b"))
    together = pairs.groupBy("pizza_a", "pizza_b").agg(F.sum("n").alias("orders"))
    both = (together.join(held.toDF("pizza_a", "held_a"), "pizza_a").join(held.toDF("pizza_b", "held_b"), "pizza_b"))
    chance = F.col("held_a").cast("double") * F.col("held_b")
    return both.select("pizza_a", "pizza_b", "orders", (F.col("orders") * sets.agg(F.sum("n")).scalar() / chance).alias("lift"))


SUMMARY_PROMPT = (
    "Below are the count, mean, spread and quartiles of quantity, unit price and revenue in a table of pizza order lines, "
    "and its first lines. Missing quantities and prices were filled in before these figures were taken. "
    "In a short paragraph for the shop's manager, say how much a typical line brings in, how far prices and quantities "
    "vary, and which of these figures the filled-in values could have moved."
)


def table_summary_prompt(cleaned: DataFrame, sample_order: str = "order_details_id", sample_rows: int = 5) -> str:
    """Prompt text from whole-table statistics and a fixed sample of rows.

    The statistics are one aggregate per summary; only their small result
    and five rows reach the driver.
    """
    stats = P.describe_numeric(cleaned, ["quantity", "unit_price", "revenue"]).collect()
    sample = cleaned.orderBy(sample_order).limit(sample_rows).toJSON().collect()
    lines = [SUMMARY_PROMPT, "Column statistics:"]
    lines += [json.dumps(r.asDict(), default=str) for r in stats]
    lines.append("Sample rows:")
    lines += sample
    return "\n".join(lines)


GROUP_PROMPT = (
    "Below are figures about pizza order lines, one JSON object per column: how many values it has and how many different "
    "ones, the smallest, largest and mean of its numbers, and its values in the first lines of the table. Tell the shop's "
    "manager in a short paragraph what sells here and at what prices."
)


def pizza_table_summary(spark: SparkSession, folder: str, summarizer: Callable[[], Any], target: str | None = None) -> DataFrame:
    """Statistics and sample rows of the cleaned lines, for the whole table and each category, with a model's summary of each.

    Returns the statistics.  ``<target>/summaries`` holds what the model said:
    ``summary_of``, the ``prompt`` made from these figures, ``summary`` and ``error``.
    The cleaned lines are stored first, in ``<target>/lines``: cleaning shuffles whole
    rows, and the figures need several passes over some of their columns.
    """
    target = target or run_folder(spark, "pizza_summary")
    lines = L.load_replace(pizza_sales(spark, folder), target + "/lines")
    figures = L.load_replace(P.summarize_groups(lines, "pizza_category", "order_details_id"), target + "/figures")
    column = F.to_json(F.struct(*[c for c in figures.columns if c != "summary_of"]), {"ignoreNullFields": "false"})
    told = figures.groupBy("summary_of").agg(F.array_join(F.sort_array(F.collect_list(column)), "\n").alias("lines"))  # a line per column
    about = F.coalesce(F.concat(F.lit("Category: "), "summary_of"), F.lit("All categories"))
    prompts = told.select("summary_of", F.concat_ws("\n", F.lit(GROUP_PROMPT), about, "lines").alias("prompt"))
    L.load_replace(enrich_text(prompts, F.col("prompt"), summarizer, "summary string", target + "/answers"), target + "/summaries")
    return figures


def pizza_sales_etl(spark: SparkSession, folder: str, target: str | None = None,
                    summarizer: Callable[[], Any] | None = None) -> DataFrame:
    """Gate, clean, summarize (when a model factory is given), replace and append to history."""
    raw = read_table(spark, folder, "pizza_order_lines")
    validate_lines(raw)
    cleaned = clean_lines(raw)
    target = target or run_folder(spark, "pizza_sales")
    stored = L.load_replace(cleaned.sortWithinPartitions("order_date"), target + "/pizza_sales")
    if summarizer is not None:
        prompt = table_summary_prompt(stored)
        answer = spark.createDataFrame([(prompt, str(summarizer()([prompt])[0]))], "prompt string, summary string")
        L.load_replace(answer, target + "/pizza_sales_summary")
    L.load_append(stored, target + "/pizza_sales_history")
    return stored


# ---------------------------------------------------------------- expected results, as DuckDB SQL

PIZZA_SALES_ETL_SQL = """
WITH d AS (SELECT DISTINCT * FROM pizza_order_lines),
m AS (SELECT median(unit_price) AS med FROM d),
f AS (
  SELECT order_details_id, order_id, pizza_id, pizza_name, pizza_size, pizza_category,
         coalesce(quantity, 0) AS quantity, coalesce(unit_price, m.med) AS unit_price,
         CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_date,
         CASE WHEN regexp_full_match(order_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
              AND try_strptime(order_time, '%H:%M:%S') IS NOT NULL THEN order_time END AS order_time
  FROM d, m
)
SELECT *, quantity * unit_price AS revenue,
       CAST(hour(CAST(order_time AS TIME)) AS INTEGER) AS hour,
       CAST(minute(CAST(order_time AS TIME)) AS INTEGER) AS minute,
       dayname(order_date) AS day_name
FROM f
"""

PIZZAS_ORDERED_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, pizza_name FROM pizza_order_lines),
h AS (SELECT pizza_name, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.pizza_name AS pizza_a, y.pizza_name AS pizza_b, count(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.pizza_name < y.pizza_name GROUP BY 1, 2)
SELECT pizza_a, pizza_b, orders, orders * (SELECT count(DISTINCT order_id) FROM b) / (ha.n * hb.n) AS lift
FROM p JOIN h ha ON ha.pizza_name = pizza_a JOIN h hb ON hb.pizza_name = pizza_b
"""
