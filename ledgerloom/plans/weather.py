"""Weather snapshots: flatten raw current-weather records into twelve columns
in Fahrenheit and local wall-clock time, and write one CSV snapshot per run.

The transformation is row-by-row and stateless, so the same function runs in
a batch job (``weather_snapshot_load``) and in a stream
(``streaming.ingest.weather_stream_ingest``).
"""

from __future__ import annotations

from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.dates import epoch_to_local
from ledgerloom.operators.enrich import apply_in_order
from ledgerloom.session import run_folder
from ledgerloom.sources.files import EXACT_READ, EXACT_WRITE
from ledgerloom.sources.tables import table_path

# The nested schema of a raw weather record.
WEATHER_SCHEMA = T.StructType([
    T.StructField("coord", T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])),
    T.StructField("weather", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()), T.StructField("main", T.StringType()),
        T.StructField("description", T.StringType()), T.StructField("icon", T.StringType())]))),
    T.StructField("base", T.StringType()),
    T.StructField("main", T.StructType([
        T.StructField("temp", T.DoubleType()), T.StructField("feels_like", T.DoubleType()),
        T.StructField("temp_min", T.DoubleType()), T.StructField("temp_max", T.DoubleType()),
        T.StructField("pressure", T.LongType()), T.StructField("humidity", T.LongType())])),
    T.StructField("visibility", T.LongType()),
    T.StructField("wind", T.StructType([T.StructField("speed", T.DoubleType()), T.StructField("deg", T.LongType())])),
    T.StructField("clouds", T.StructType([T.StructField("all", T.LongType())])),
    T.StructField("dt", T.LongType()),
    T.StructField("sys", T.StructType([
        T.StructField("country", T.StringType()), T.StructField("sunrise", T.LongType()),
        T.StructField("sunset", T.LongType())])),
    T.StructField("timezone", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("cod", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

FLAT_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()), T.StructField("description", T.StringType()),
    T.StructField("temperature_f", T.DoubleType()), T.StructField("feels_like_f", T.DoubleType()),
    T.StructField("min_temp_f", T.DoubleType()), T.StructField("max_temp_f", T.DoubleType()),
    T.StructField("pressure", T.LongType()), T.StructField("humidity", T.LongType()),
    T.StructField("wind_speed", T.DoubleType()), T.StructField("time_of_record", T.TimestampNTZType()),
    T.StructField("sunrise_local", T.TimestampNTZType()), T.StructField("sunset_local", T.TimestampNTZType()),
])


def kelvin_to_fahrenheit(k: Column) -> Column:
    """(K - 273.15) * (9/5) + 32, in that order and unrounded."""
    return (k - F.lit(273.15)) * (F.lit(9.0) / F.lit(5.0)) + F.lit(32.0)


def flatten_weather(raw: DataFrame) -> DataFrame:
    """The twelve flat columns of a weather record."""
    return raw.select(
        F.col("name").alias("city"),
        F.get(F.col("weather"), 0).getField("description").alias("description"),
        kelvin_to_fahrenheit(F.col("main.temp")).alias("temperature_f"),
        kelvin_to_fahrenheit(F.col("main.feels_like")).alias("feels_like_f"),
        kelvin_to_fahrenheit(F.col("main.temp_min")).alias("min_temp_f"),
        kelvin_to_fahrenheit(F.col("main.temp_max")).alias("max_temp_f"),
        F.col("main.pressure").alias("pressure"),
        F.col("main.humidity").alias("humidity"),
        F.col("wind.speed").alias("wind_speed"),
        epoch_to_local(F.col("dt"), F.col("timezone")).alias("time_of_record"),
        epoch_to_local(F.col("sys.sunrise"), F.col("timezone")).alias("sunrise_local"),
        epoch_to_local(F.col("sys.sunset"), F.col("timezone")).alias("sunset_local"),
    )


def local_day() -> Column:
    """The calendar day of a reading where it was taken."""
    return epoch_to_local(F.col("dt"), F.col("timezone")).cast("date")


def daily_temperatures(readings: DataFrame) -> DataFrame:
    """Readings and temperatures of each city and local day; readings without a temperature only count.

    The mean is taken in decimals, so it is the same in whatever order readings are added up.
    """
    temperature = kelvin_to_fahrenheit(F.col("main.temp"))
    return readings.groupBy(F.col("id").alias("city_id"), F.col("name").alias("city"), local_day().alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.min(temperature).alias("min_temperature_f"), F.max(temperature).alias("max_temperature_f"),
        F.avg(temperature.try_cast("decimal(28,18)")).cast("double").alias("mean_temperature_f"))


#: Hours after which a reading counts half in a trend.
HALF_LIFE = 24.0


def smoothed(last: tuple[float, float] | None, rows: pd.DataFrame) -> tuple[tuple[float, float] | None, pd.DataFrame]:
    """The next readings of a city with their trend, and the time and trend of the last one."""
    at, trend, trends = *(last or (None, None)), []
    for now, value in zip(rows["dt"], rows["temperature_f"], strict=True):
        weight = 0.0 if at is None else 2 ** (-(now - at) / 3600 / HALF_LIFE)
        trend = value if at is None else weight * trend + (1 - weight) * value
        at = now
        trends.append(trend)
    return (at, trend), rows.assign(trend_f=trends)


def city_temperature_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's temperatures with a trend in which a reading counts half as much after every 24 hours.

    One row per city and time of reading; different temperatures at one time
    are averaged, and readings without one are left out.  A city's readings are
    followed in order, a batch at a time, however many there are.
    """
    kelvin = F.col("main.temp")
    readings = read_weather(spark, folder).where(kelvin.isNotNull() & ~F.isnan(kelvin)).select(F.col("id").alias("city_id"), "dt", kelvin.alias("k")).distinct()
    mean = F.avg(kelvin_to_fahrenheit(F.col("k")).cast("decimal(28,18)")).cast("double")
    at_time = readings.groupBy("city_id", "dt").agg(mean.alias("temperature_f"))
    found = apply_in_order(at_time, "city_id", ["dt"], tuple, smoothed, "city_id long, dt long, temperature_f double, trend_f double")
    return found.select("city_id", F.timestamp_seconds("dt").alias("read_at"), "temperature_f", "trend_f")


def read_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Raw weather records read with their explicit nested schema."""
    return spark.read.schema(WEATHER_SCHEMA).parquet(table_path(folder, "weather_readings"))


def run_label(run_ts: datetime) -> str:
    """The snapshot folder name of a run: ``ddMMyyyyHHmmss``."""
    return run_ts.strftime("%d%m%Y%H%M%S")


def weather_snapshot_load(spark: SparkSession, folder: str, target: str | None = None,
                          run_ts: datetime | None = None) -> DataFrame:
    """Flatten the readings and write a header CSV under ``<target>/<ddMMyyyyHHmmss>``.

    Returns the snapshot read back with the flat schema.
    """
    run_ts = run_ts or datetime.now(timezone.utc)
    target = target or run_folder(spark, "weather")
    path = f"{target}/{run_label(run_ts)}"
    flatten_weather(read_weather(spark, folder)).write.mode("overwrite").options(**EXACT_WRITE).csv(path)
    return spark.read.schema(FLAT_SCHEMA).options(**EXACT_READ).csv(path)


# ---------------------------------------------------------------- expected results, as DuckDB SQL

WEATHER_SNAPSHOT_LOAD_SQL = """
SELECT name AS city, weather[1].description AS description,
       (main.temp - 273.15) * (9.0 / 5.0) + 32 AS temperature_f,
       (main.feels_like - 273.15) * (9.0 / 5.0) + 32 AS feels_like_f,
       (main.temp_min - 273.15) * (9.0 / 5.0) + 32 AS min_temp_f,
       (main.temp_max - 273.15) * (9.0 / 5.0) + 32 AS max_temp_f,
       main.pressure AS pressure, main.humidity AS humidity, wind.speed AS wind_speed,
       TIMESTAMP '1970-01-01' + to_seconds(dt + timezone) AS time_of_record,
       TIMESTAMP '1970-01-01' + to_seconds(sys.sunrise + timezone) AS sunrise_local,
       TIMESTAMP '1970-01-01' + to_seconds(sys.sunset + timezone) AS sunset_local
FROM weather_readings
"""

CITY_WEATHER_DAILY_SQL = """
SELECT id AS city_id, name AS city, CAST(TIMESTAMP '1970-01-01' + to_seconds(dt + timezone) AS DATE) AS day, count(*) AS readings,
       min((main.temp - 273.15) * (9.0 / 5.0) + 32) AS min_temperature_f, max((main.temp - 273.15) * (9.0 / 5.0) + 32) AS max_temperature_f,
       avg((main.temp - 273.15) * (9.0 / 5.0) + 32) AS mean_temperature_f
FROM (SELECT DISTINCT * FROM weather_readings) GROUP BY 1, 2, 3
"""
