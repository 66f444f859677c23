"""The retail sales questions, answered from a stored table that is laid out for them.

The typed table is written once, in a folder per category and month of sale, each
file sorted by date.  ``StoredSales.between`` turns a question's category and days
into conditions on these folders, so only data that can hold the answer is read.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators import load as L
from ledgerloom.plans import retail_sales as R
from ledgerloom.session import run_folder

MONTH = "sale_month"


@dataclass(frozen=True)
class StoredSales:
    """A typed sales table in a folder per category and month."""

    table: DataFrame

    @classmethod
    def write(cls, sales: DataFrame, path: str) -> StoredSales:
        """Store ``sales`` and read it back."""
        laid_out = sales.withColumn(MONTH, F.date_format("sale_date", "yyyy-MM")).hint("rebalance", "category", MONTH)
        L.load_replace(laid_out.sortWithinPartitions("category", MONTH, "sale_date"), path, ["category", MONTH])
        return cls(sales.sparkSession.read.schema(laid_out.schema).parquet(path))

    def all(self) -> DataFrame:
        """Every sale."""
        return self.table.select(*R.SALES_KINDS)

    def between(self, first: date | None = None, last: date | None = None, category: str | None = None) -> DataFrame:
        """The sales from ``first`` to ``last``, both included, and of one category."""
        found = self.table if category is None else self.table.where(F.col("category") == category)
        if first is not None:
            found = found.where((F.col(MONTH) >= first.strftime("%Y-%m")) & (F.col("sale_date") >= F.lit(first)))
        if last is not None:
            found = found.where((F.col(MONTH) <= last.strftime("%Y-%m")) & (F.col("sale_date") <= F.lit(last)))
        return found.select(*R.SALES_KINDS)


def answers(sales: StoredSales, day: date = date(2022, 11, 5), bulk_category: str = "Clothing", month: tuple[date, date] = (date(2022, 11, 1), date(2022, 11, 30)),
            bulk_quantity: int = 4, age_category: str = "Beauty", high_value: float = 1000) -> dict[str, tuple[DataFrame, list[str]]]:
    """The answer to each question, and its key columns."""
    every, sale = sales.all(), ["transactions_id"]
    return {
        "retail_overview": (R.overview_of(every), []),
        "sales_on_date": (sales.between(day, day), sale),
        "bulk_sales_in_month": (sales.between(*month, bulk_category).where(F.col("quantity") >= bulk_quantity), sale),
        "sales_by_category": (R.totals_by_category(every), ["category"]),
        "mean_age_for_category": (R.mean_age_of(sales.between(category=age_category)), []),
        "high_value_sales": (every.where(F.col("total_sale") > high_value), sale),
        "transactions_by_category_gender": (R.count_by_category_gender(every), ["category", "gender"]),
        "best_month_per_year": (R.best_months_of(every), ["year", "month"]),
        "top_customers": (R.top_customers_of(every), ["customer_id"]),
        "unique_customers_by_category": (R.customers_by_category(every), ["category"]),
        "orders_by_shift": (R.count_by_shift(every), ["shift"]),
    }


def measures(question: str, answer: DataFrame, key: list[str]) -> DataFrame:
    """An answer as one row per row and number: ``question``, ``item`` (the key values, joined by ``/``), ``measure``, ``value``."""
    numbers = [f.name for f in answer.schema if isinstance(f.dataType, T.NumericType) and f.name not in key]
    item = F.concat_ws("/", *[F.col(c).cast("string") for c in key]) if key else F.lit("")
    long = answer.select(item.alias("item"), *[F.col(n).cast("double").alias(n) for n in numbers]).unpivot(["item"], numbers, "measure", "value")
    return long.select(F.lit(question).alias("question"), "item", "measure", "value")


def stored_retail_sales_queries(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the typed retail sales once and answer all questions from the stored table, as one list of figures."""
    sales = StoredSales.write(R.retail_sales(spark, folder), target or run_folder(spark, "retail_sales_by_month"))
    return reduce(DataFrame.unionAll, [measures(name, *answer) for name, answer in answers(sales).items()])
