"""SQL over named tables and catalog housekeeping: run parameterized Spark SQL,
create, alter and drop typed tables, and describe what a database holds.

Catalog tables are Parquet tables; a table is never rewritten in place while
it is read (write the next state elsewhere, then repoint).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_sql(spark: SparkSession, text: str, tables: Mapping[str, DataFrame] | None = None,
            args: Mapping[str, object] | None = None) -> DataFrame:
    """Run Spark SQL over DataFrames registered under names, with bound parameters (``:name``)."""
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=dict(args) if args else None)


def create_table(spark: SparkSession, name: str, schema_ddl: str, location: str | None = None,
                 replace: bool = False) -> None:
    """Create a typed Parquet table if it does not exist (or drop and recreate it)."""
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet{where}")


def add_columns(spark: SparkSession, name: str, columns_ddl: str) -> None:
    """Add nullable columns to a table; old rows read them as NULL."""
    spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({columns_ddl})")


def retype(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Change column types; values that do not fit become NULL unless ``strict``."""
    return df.select(*[(F.col(c).cast(types[c]) if strict else F.col(c).try_cast(types[c])).alias(c)
                       if c in types else F.col(c) for c in df.columns])


def describe_catalog(spark: SparkSession, database: str | None = None) -> DataFrame:
    """One row per (table, column) of a database: type and nullability."""
    db = database or spark.catalog.currentDatabase()
    rows = []
    for t in spark.catalog.listTables(db):
        if t.isTemporary:
            continue
        for c in spark.catalog.listColumns(f"{db}.{t.name}"):
            rows.append((t.name, c.name, c.dataType, c.nullable))
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, nullable boolean")


def from_records(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Literal rows as a table."""
    return spark.createDataFrame(rows, schema)
