"""Stored tables that change by whole parts, all at once or not at all.

A part is a folder of Parquet files: the rows of one day, or those whose keys
hash to one number.  A change writes new folders for the parts it touches and
then one small version file that names the folder of every part.  Readers follow
the newest version file, so they see a change whole, and a job that fails before
writing it has changed nothing.  Parts that a change doesn't touch keep their
folder.  Folders of older versions stay, for readers that are still at work.

One job at a time may change a table; of two that try, the later one fails.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators import load as L

#: The column that splits a batch into parts; only folder names hold it.
PART = "_part"
#: The part of rows whose part value is NULL.
NO_PART = "__HIVE_DEFAULT_PARTITION__"
#: Parts of a table split by key hash.
BUCKETS = 64


@dataclass(frozen=True)
class Version:
    """One state of a table: its schema, the folder of each part, and notes of the job that keeps it."""

    number: int
    schema: T.StructType
    folders: dict[str, str]
    notes: dict[str, Any]


def _files(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """The file system of a path, and the path as Hadoop writes it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def _version_path(root: str, number: int) -> str:
    return os.path.join(root, "versions", f"{number:09d}.json")


def current(spark: SparkSession, root: str) -> Version | None:
    """The newest version of the table at ``root``, or None before the first."""
    files, folder = _files(spark, os.path.join(root, "versions"))
    if not files.exists(folder):
        return None
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    numbers = [int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit()]
    if not numbers:
        return None
    stream = files.open(_files(spark, _version_path(root, max(numbers)))[1])
    try:
        told = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    return Version(max(numbers), T.StructType.fromJson(told["schema"]), told["folders"], told["notes"])


def _publish(spark: SparkSession, root: str, version: Version) -> None:
    """Make ``version`` the newest one: write its file under another name, then rename it, which fails if there is one."""
    told = {"schema": version.schema.jsonValue(), "folders": version.folders, "notes": version.notes}
    files, draft = _files(spark, os.path.join(root, "versions", f"_{uuid.uuid4().hex}"))
    stream = files.create(draft, False)
    try:
        stream.write(json.dumps(told).encode())
    finally:
        stream.close()
    context, final = spark.sparkContext, _files(spark, _version_path(root, version.number))[1]
    kinds = context._gateway.new_array(context._jvm.org.apache.hadoop.fs.Options.Rename, 0)
    context._jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), context._jsc.hadoopConfiguration()).rename(draft, final, kinds)


def read_parts(spark: SparkSession, root: str, parts: Collection[str] | None = None, version: Version | None = None) -> DataFrame | None:
    """The rows of a table, or of some of its parts only; None before the first version."""
    version = version or current(spark, root)
    if version is None:
        return None
    folders = [os.path.join(root, folder) for part, folder in sorted(version.folders.items()) if parts is None or part in parts]
    return spark.read.schema(version.schema).parquet(*folders) if folders else spark.createDataFrame([], version.schema)


def replace_parts(df: DataFrame, root: str, part: Column, replaced: Collection[str] = (), notes: dict[str, Any] | None = None) -> Version:
    """Make the parts that ``df`` has rows for hold just these rows, and take out those in ``replaced`` that it has none for.

    ``df`` may read the table itself.  ``notes`` replace those of the version before.
    """
    spark = df.sparkSession
    before = current(spark, root)
    written = os.path.join("data", uuid.uuid4().hex)
    spread = df.withColumn(PART, part.cast("string"))
    spread.hint("rebalance", PART).write.partitionBy(PART).parquet(os.path.join(root, written))
    files, folder = _files(spark, os.path.join(root, written))
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    new = {unquote(name.split("=", 1)[1]): os.path.join(written, name) for name in names if name.startswith(f"{PART}=")}
    kept = {name: old for name, old in (before.folders if before else {}).items() if name not in replaced}
    version = Version(before.number + 1 if before else 0, df.schema, kept | new, notes if notes is not None else before.notes if before else {})
    _publish(spark, root, version)
    return version


def merge_latest(batch: DataFrame, root: str, keys: Sequence[str], order_col: str, buckets: int = BUCKETS) -> Version | None:
    """Upsert a batch into a table split by key hash; only parts with keys of the batch are read and written.

    Per key the row with the largest ``order_col`` stays, whole, whichever batch
    brings it; ties go to the larger row by its other columns.  So a batch that
    comes again changes no row.  The number of parts is fixed by the first batch.
    """
    spark = batch.sparkSession
    before = current(spark, root)
    buckets = before.notes["buckets"] if before else buckets
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets))
    touched = {str(row[0]) for row in batch.select(bucket).distinct().collect()}
    if not touched:
        return before
    held = read_parts(spark, root, touched, before)
    rows = batch if held is None else held.unionByName(batch)
    return replace_parts(L.latest_per_key(rows, keys, order_col).select(*batch.columns), root, bucket, touched, {"buckets": buckets})


def withdraw(delivered: DataFrame, faulty: Column, root: str, keys: Sequence[str], order_col: str) -> Version | None:
    """Take ``faulty`` rows back out of a table that ``merge_latest`` keeps, and restore what they had overwritten.

    ``delivered`` holds all rows that ever came in.  A key whose current row is
    faulty gets the one it would have without such rows, or goes if it has no other.
    Only parts with such keys are written, all at once; doing it again changes nothing.
    A condition that is NULL for a row doesn't hold for it.
    """
    spark = delivered.sparkSession
    before = current(spark, root)
    if before is None:
        return None
    bucket = F.pmod(F.xxhash64(*keys), F.lit(before.notes["buckets"]))
    sound = ~F.coalesce(faulty, F.lit(False))
    touched = {str(row[0]) for row in read_parts(spark, root, version=before).where(~sound).select(bucket).distinct().collect()}
    if not touched:
        return before
    held = read_parts(spark, root, touched, before)
    again = delivered.where(bucket.cast("string").isin(*touched)).select(*held.columns)
    rows = held.unionByName(again).where(sound)
    return replace_parts(L.latest_per_key(rows, keys, order_col).select(*held.columns), root, bucket, touched)


def backfill(source: DataFrame, root: str, date_col: str, start: str, end: str) -> DataFrame:
    """Reload the days in ``[start, end)`` of a table with one part per day, and return the whole table.

    Days in the range that the source no longer has leave the table; the others
    keep their files.  The range reaches the source's scan as a filter.
    """
    spark = source.sparkSession
    before = current(spark, root)
    stale = [day for day in (before.folders if before else {}) if day != NO_PART and start <= day < end]
    day = F.col(date_col)
    rows = source.where((day >= F.lit(start).cast("date")) & (day < F.lit(end).cast("date")))
    return read_parts(spark, root, version=replace_parts(rows, root, day, stale))
