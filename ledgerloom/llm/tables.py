"""Intermediate tables and column names shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import run_folder


def stored(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, and the
    optimizer knows the table's true size.
    """
    path = run_folder(df.sparkSession, name)
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_written_order(df: DataFrame) -> DataFrame:
    """The rows of ``df``, read from Parquet files that Spark wrote, sorted as they were written.

    Spark reads large files first and small ones together, whatever their names.
    """
    file = F.col("_metadata.file_name")
    return df.orderBy(F.regexp_extract(file, r"^part-(\d+)", 1).try_cast("long"), file, F.col("_metadata.row_index"))


def with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``key`` of its ``id`` and ``text``, by which a text is found again also where ids are null or repeated."""
    return docs.withColumn("key", F.xxhash64("id", "text"))


def unused_name(df: DataFrame, base: str) -> str:
    """A column name that no column of ``df`` has, whatever its letter case."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name = f"_{name}"
    return name
