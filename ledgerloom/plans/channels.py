"""Sales over all channels: one monthly revenue table from the order export,
store receipts, till transactions and pizza lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import dmy2_date
from ledgerloom.operators import load as L
from ledgerloom.plans import pizza, retail_orders, retail_sales, store_sales
from ledgerloom.session import run_folder


def sales_by_channel_month(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Sales and revenue per channel and calendar month; rows without a valid date have a NULL month.

    Every channel is cleaned by its own job and summed before the union, so
    only monthly sums are combined.  The stored table is replaced.
    """
    stores = store_sales.store_sales(spark, folder, columns=["date", "total"])
    channels = {
        "orders": retail_orders.orders(spark, folder, ["order_date", "sale_price"]).select("order_date", "sale_price"),
        "stores": stores.select(dmy2_date("date"), "total"),
        "till": retail_sales.retail_sales(spark, folder, columns=["sale_date", "total_sale"]).select("sale_date", "total_sale"),
        "pizza": pizza.pizza_sales(spark, folder).select("order_date", "revenue"),
    }
    monthly = [
        sold.toDF("day", "amount").groupBy(F.lit(name).alias("channel"), F.trunc("day", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("sales"), F.sum(F.col("amount").cast("double")).alias("revenue"))
        for name, sold in channels.items()
    ]
    return L.load_replace(reduce(DataFrame.unionByName, monthly), target or run_folder(spark, "sales_by_channel_month"))


# ---------------------------------------------------------------- expected results, as DuckDB SQL

SALES_BY_CHANNEL_MONTH_SQL = f"""
SELECT channel, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS sales, sum(amount) AS revenue
FROM (
  SELECT 'orders' AS channel, order_date AS day, CAST(sale_price AS DOUBLE) AS amount
  FROM ({retail_orders.RETAIL_ORDERS_PREPARE_LOAD_SQL})
  UNION ALL SELECT 'stores', d, total FROM ({store_sales.STORE_SALES_SQL} SELECT d, total FROM dated)
  UNION ALL SELECT 'till', sale_date, total_sale FROM ({retail_sales.RETAIL_SALES_STAGE_LOAD_SQL})
  UNION ALL SELECT 'pizza', order_date, revenue FROM ({pizza.PIZZA_SALES_ETL_SQL})
) GROUP BY 1, 2
"""
