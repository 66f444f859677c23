"""Structured Streaming forms of the feed and weather loads.

The source is a folder of Parquet files (a landing folder); each query reads
it with an explicit schema, processes what is available and stops
(``trigger(availableNow=True)``), and records its progress in a checkpoint
folder.  Starting the query again with the same checkpoint resumes after the
files already processed, so a stop and restart neither loses nor repeats
rows.

* ``stream_ingest`` appends transformed rows to a file sink -- the sink's
  own commit log makes the append exactly-once.
* ``stream_merge`` applies each micro-batch to a keyed table with
  ``foreachBatch``.  Every batch writes the next table state to a folder
  named by its batch id, built from the state before it, so replaying a
  batch rewrites the same folder with the same content.
* ``stream_merge_parts`` does the same for tables too large to rewrite: only
  the stored parts that hold keys of the batch are written anew.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators import load as L
from ledgerloom.operators import parts
from ledgerloom.session import is_file, path_exists, run_folder
from ledgerloom.sources.tables import table_path


def read_landing(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files of ``folder`` (optionally only names matching ``glob``)."""
    reader = spark.readStream.schema(schema).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)


def read_table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream over the files of the raw table ``name``, whether it is one file or a folder that more arrive in."""
    path = table_path(folder, name)
    if is_file(spark, path):
        return read_landing(spark, folder, schema, os.path.basename(path), files_per_batch)
    return read_landing(spark, path, schema, None, files_per_batch)


def read_deliveries(spark: SparkSession, folder: str, name: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream over everything in ``folder`` whose name begins with ``name``: Parquet files, and folders of them."""
    return read_landing(spark, os.path.join(folder, f"{name}*.parquet"), schema, None, files_per_batch)


def drop_replays(stream: DataFrame, keys: Sequence[str], event_time: str, delay: str) -> DataFrame:
    """Drop rows whose keys were already seen within ``delay`` of event time.

    Uses a watermark, so the state kept for de-duplication is bounded by the
    delay rather than growing with the whole stream.
    """
    return stream.withWatermark(event_time, delay).dropDuplicatesWithinWatermark(list(keys))


def stream_ingest(stream: DataFrame, transform: Callable[[DataFrame], DataFrame], sink: str,
                  checkpoint: str, fmt: str = "parquet") -> None:
    """Transform a stream and append it to a file sink; run what is available, then stop."""
    query = (transform(stream).writeStream.format(fmt).outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink))
    query.awaitTermination()


def _states(spark: SparkSession, root: str) -> list[str]:
    """Folders of the committed states of a merged table, oldest first."""
    if not path_exists(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [st.getPath().getName() for st in fs.listStatus(hpath)]
    return sorted(n for n in names if n.startswith("state=") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{n}/_SUCCESS")))


def current_state(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest committed state of a table merged by ``stream_merge`` (None before the first batch)."""
    states = _states(spark, root)
    return spark.read.parquet(os.path.join(root, states[-1])) if states else None


def stream_merge(stream: DataFrame, target_root: str, keys: Sequence[str], order_col: str, checkpoint: str) -> None:
    """Upsert each micro-batch into a keyed table: per key the row with the
    largest ``order_col`` wins (over the batch and the current state) and
    replaces the whole row.

    States are numbered on their own and named after the query and batch that
    made them.  A replayed batch finds its state and does nothing; a query with
    a new checkpoint goes on from the table as it is.
    """
    spark = stream.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        states = _states(spark, target_root)
        query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        maker = f"{query_id}-{batch_id}"
        if any(s.endswith(maker) for s in states):
            return
        incoming = L.latest_per_key(batch, list(keys), order_col)
        if states:
            state = spark.read.parquet(os.path.join(target_root, states[-1]))
            incoming = L.latest_per_key(state.unionByName(incoming), list(keys), order_col)
        number = int(states[-1].split("=")[1].split("-")[0]) + 1 if states else 0
        incoming.write.mode("overwrite").parquet(os.path.join(target_root, f"state={number:09d}-{maker}"))

    query = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_merge_parts(stream: DataFrame, root: str, keys: Sequence[str], order_col: str, checkpoint: str, buckets: int = parts.BUCKETS) -> None:
    """Upsert a stream into a table split by key hash; a batch rewrites only the parts that hold its keys.

    Per key the row with the largest ``order_col`` stays, so a batch that is
    replayed, or read again with a new checkpoint, changes nothing.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        parts.merge_latest(batch, root, keys, order_col, buckets)

    stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


# ---------------------------------------------------------------- the feed and weather streams


def _run_paths(spark: SparkSession, name: str, sink: str | None, checkpoint: str | None) -> tuple[str, str]:
    root = run_folder(spark, name)
    return sink or os.path.join(root, "sink"), checkpoint or os.path.join(root, "checkpoint")


def feed_stream_ingest(spark: SparkSession, folder: str, sink: str | None = None, checkpoint: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Stream the feed files into an appended flat table; returns the sink's content."""
    from ledgerloom.plans.feed import feed_schema, flatten_events

    sink, checkpoint = _run_paths(spark, "feed_stream", sink, checkpoint)
    stream = read_deliveries(spark, folder, "feed_events", feed_schema(spark, folder), files_per_batch)
    stream_ingest(stream, lambda s: flatten_events(s, with_fetched_at=True), sink, checkpoint)
    return spark.read.parquet(sink)


def weather_stream_ingest(spark: SparkSession, folder: str, sink: str | None = None,
                          checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream the weather readings through the flattening into the snapshot sink."""
    from ledgerloom.plans.weather import FLAT_SCHEMA, WEATHER_SCHEMA, flatten_weather

    sink, checkpoint = _run_paths(spark, "weather_stream", sink, checkpoint)
    stream = read_deliveries(spark, folder, "weather_readings", WEATHER_SCHEMA, files_per_batch)
    stream_ingest(stream, flatten_weather, sink, checkpoint)
    return spark.read.schema(FLAT_SCHEMA).parquet(sink)


def feed_stream_merge(spark: SparkSession, folder: str, target_root: str | None = None,
                      checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Upsert the feed stream into a table keyed by event id (latest fetch wins)."""
    from ledgerloom.plans.feed import feed_schema, flatten_events

    target_root, checkpoint = _run_paths(spark, "feed_merge", target_root, checkpoint)
    stream = read_deliveries(spark, folder, "feed_events", feed_schema(spark, folder), files_per_batch)
    flat = flatten_events(stream, with_fetched_at=True)
    stream_merge(flat, target_root, ["id"], "fetched_at", checkpoint)
    state = current_state(spark, target_root)
    if state is None:
        return spark.createDataFrame([], flat.schema).drop("fetched_at")
    return state.drop("fetched_at")


def feed_stream_merge_parts(spark: SparkSession, folder: str, target_root: str | None = None,
                            checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Upsert the feed stream into a large table keyed by event id, part by part (latest fetch wins)."""
    from ledgerloom.plans.feed import feed_schema, flatten_events

    target_root, checkpoint = _run_paths(spark, "feed_parts", target_root, checkpoint)
    stream = read_table_stream(spark, folder, "feed_events", feed_schema(spark, folder), files_per_batch)
    flat = flatten_events(stream, with_fetched_at=True)
    stream_merge_parts(flat, target_root, ["id"], "fetched_at", checkpoint)
    state = parts.read_parts(spark, target_root)
    return spark.createDataFrame([], flat.schema) if state is None else state


def feed_source_withdrawal(spark: SparkSession, folder: str, source: str = "api", target_root: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Bring the event table up to date, then take out everything that ``source`` delivered.

    An event that the source had changed gets back its latest version from the others.  Rows name
    their source in the JSON text of ``extra_data``; rows that name none stay.
    """
    from ledgerloom.plans.feed import flatten_events, read_feed

    target_root, checkpoint = _run_paths(spark, "feed_withdrawal", target_root, checkpoint)
    events = feed_stream_merge_parts(spark, folder, target_root, checkpoint)
    delivered = flatten_events(read_feed(spark, folder), with_fetched_at=True)
    parts.withdraw(delivered, F.get_json_object("extra_data", "$.source") == source, target_root, ["id"], "fetched_at")
    left = parts.read_parts(spark, target_root)
    return (events if left is None else left).drop("fetched_at")


def city_weather_daily(spark: SparkSession, folder: str, target_root: str | None = None,
                       checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Keep each city's daily temperatures current while readings arrive, in any order and some more than once.

    The different readings are stored by local day.  A batch adds its own to the
    days it touches, and only the figures of these days are worked out again.
    Should a run end between the two, the next one takes up the same batch.
    """
    from ledgerloom.plans.weather import WEATHER_SCHEMA, daily_temperatures, local_day

    target_root, checkpoint = _run_paths(spark, "weather_daily", target_root, checkpoint)
    readings, daily = os.path.join(target_root, "readings"), os.path.join(target_root, "daily")

    def add(batch: DataFrame, batch_id: int) -> None:
        days = {str(row[0]) for row in batch.select(local_day()).distinct().collect()}  # one per day of the calendar
        held = parts.read_parts(spark, readings, days)
        parts.replace_parts((batch if held is None else held.unionByName(batch)).distinct(), readings, local_day(), days)
        parts.replace_parts(daily_temperatures(parts.read_parts(spark, readings, days)), daily, F.col("day"), days)

    stream = read_table_stream(spark, folder, "weather_readings", WEATHER_SCHEMA, files_per_batch)
    stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    known = parts.read_parts(spark, daily)
    return daily_temperatures(spark.createDataFrame([], WEATHER_SCHEMA)) if known is None else known
