"""File sources and sinks: CSV (with extra null tokens), JSON records, and
CSV snapshots written once per run.

Pipelines pass explicit schemas; ``inferSchema`` is only for exploration,
because it costs an extra pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: CSV options under which every text comes back as it was: spaces, quotes, line breaks and empty texts.
EXACT_WRITE = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "emptyValue": '""'}
#: The same for reading; only an unquoted empty field is NULL.
EXACT_READ = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
              "multiLine": True, "nullValue": "\u0000", "emptyValue": ""}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Header CSV with quoted fields, which may hold line breaks; CR, LF and CRLF line ends all work."""
    reader = spark.read.options(**EXACT_READ)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def null_tokens(df: DataFrame, tokens: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Whole text values equal to any token become NULL (``nullValue`` takes one token only)."""
    cols = set(columns or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)])
    return df.select(*[F.when(~F.col(c).isin(*tokens), F.col(c)).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def read_csv_lenient(spark: SparkSession, path: str, encoding: str, schema=None) -> DataFrame:
    """CSV in a given encoding with undecodable bytes dropped (they arrive as U+FFFD)."""
    df = spark.read.option("header", True).option("encoding", encoding)
    df = (df.schema(schema) if schema is not None else df.option("inferSchema", True)).csv(path)
    return df.select(*[F.translate(F.col(f.name), "�", "").alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields])


def read_json_records(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """A JSON file holding one object or an array of objects, one row per object."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Header CSV, no index column."""
    df.write.mode(mode).options(**EXACT_WRITE).csv(path)


def write_snapshot(df: DataFrame, prefix: str, run_ts: datetime) -> str:
    """One CSV folder per run under ``prefix``, named ``ddMMyyyyHHmmss``; returns its path."""
    path = f"{prefix.rstrip('/')}/{run_ts.strftime('%d%m%Y%H%M%S')}"
    write_csv(df, path)
    return path


def write_lake(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "append") -> DataFrame:
    """Append files of one format to a dataset folder and read the folder back; texts stay as they are in all formats."""
    exact = fmt == "csv"
    df.write.mode(mode).format(fmt).options(**EXACT_WRITE if exact else {}).save(path)
    return df.sparkSession.read.format(fmt).schema(df.schema).options(**EXACT_READ if exact else {}).load(path)


def import_deliveries(spark: SparkSession, deliveries: dict[str, str], schema: T.StructType | str) -> DataFrame:
    """One table from deliveries of several formats (``csv`` or ``json`` to a path), with the format in ``delivery``.

    Exact repeated rows of a delivery are kept once.  No text changes, and NULL
    stays apart from empty text: in CSV only an unquoted empty field is NULL, in
    JSON a null or missing value.
    """
    read = {"csv": lambda path: read_csv(spark, path, schema), "json": lambda path: spark.read.schema(schema).json(path)}
    parts = [read[kind](path).distinct().withColumn("delivery", F.lit(kind)) for kind, path in deliveries.items()]
    return reduce(DataFrame.unionByName, parts)
