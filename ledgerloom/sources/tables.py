"""Reading the raw tables of a data folder.

Every raw table is one Parquet dataset named ``<folder>/<name>.parquet``.  The
reader hands back a lazy DataFrame; Catalyst prunes its columns and pushes its
filters into the Parquet scan, so callers never pre-select columns by hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Where the raw table ``name`` is stored in ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The raw table ``name`` stored in ``folder``."""
    return spark.read.parquet(table_path(folder, name))
