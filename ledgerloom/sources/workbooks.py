"""A folder of spreadsheet workbooks scanned as one table.

Each workbook is read whole as bytes (``binaryFile``), then a caller-supplied
decoder turns its first sheet into a pandas frame inside ``mapInPandas`` --
one task per group of files, nothing through the driver.  The decoder is
chosen by the caller for the format at hand (an ``.xlsx`` reader, or CSV).
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession


def csv_first_sheet(content: bytes) -> pd.DataFrame:
    """Decoder for CSV "workbooks": the single sheet, every value as text."""
    return pd.read_csv(io.BytesIO(content), dtype=str, keep_default_na=False, na_values=[""])


def read_workbooks(spark: SparkSession, folder: str, schema: str, decode: Callable[[bytes], pd.DataFrame],
                   glob: str = "*", with_source: bool = True) -> DataFrame:
    """All workbooks in ``folder`` (matching ``glob``) as rows of ``schema``.

    Columns of the decoded sheet are matched to the schema by name; missing
    ones are NULL.  With ``with_source`` a ``source_file`` column is added.
    """
    pairs = [p.strip().split()[:2] for p in schema.split(",")]
    fields = [n for n, _ in pairs]
    kinds = dict(pairs)
    out_schema = schema + (", source_file string" if with_source else "")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                sheet = decode(bytes(content))
                frame = pd.DataFrame({c: _typed(sheet[c], kinds[c]) if c in sheet.columns else None for c in fields},
                                     index=sheet.index)
                if with_source:
                    frame["source_file"] = path
                yield frame

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    return files.select("path", "content").mapInPandas(run, out_schema)


def _typed(values: pd.Series, kind: str) -> pd.Series:
    kind = kind.lower()
    if kind in ("long", "bigint", "int", "integer"):
        return pd.to_numeric(values, errors="coerce").astype("Int64")
    if kind in ("double", "float"):
        return pd.to_numeric(values, errors="coerce").astype("float64")
    return values.astype("string").where(values.notna(), None)
