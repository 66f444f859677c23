"""Records whose shape changed, and tables kept current by streams."""

import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.evolve import common_type, replace_by_records
from ledgerloom.operators.load import ContractViolation
from ledgerloom.operators.parts import current
from ledgerloom.plans import feed, weather
from ledgerloom.streaming import ingest
from tests.oracle import assert_matches_sql


def test_common_type():
    assert common_type(["bigint", "double"]) == "double" and common_type(["int"]) == "bigint"
    assert common_type(["boolean", "string"]) == common_type(["boolean", "bigint"]) == common_type([]) == "string"


def test_records_widen_columns_and_add_new_ones(spark):
    table = spark.createDataFrame([(1, True, 5, 1.5, "a"), (2, False, 6, None, "b")], "id long, flag boolean, n int, x double, gone string")
    # made up: every kind of JSON value, a number too long for bigint and text that looks like a number
    records = [(2, '{"flag": "no", "n": 7, "x": 3, "mix": true, "big": 12345678901234567890, "none": null, "Né w": 4}'),
               (3, '{"flag": true, "n": 2.50, "mix": 12, "big": 1, "list": [1, {"a": 2.0}], "Né w": 1e2, "code": "007"}'), (4, "{}"), (5, '{"mix": 1.50, "list": "say: \\"3, 4\\", 5"}')]
    found = replace_by_records(table, spark.createDataFrame(records, "id long, record string"), "id", "record")
    assert {f.name: f.dataType.simpleString() for f in found.schema} == {
        "id": "bigint", "flag": "string", "n": "double", "x": "double", "gone": "string", "Né w": "double", "big": "string", "code": "string",
        "list": "string", "mix": "string", "none": "string"}
    rows = {r.id: r.asDict() for r in found.collect()}
    blank = dict.fromkeys(found.columns)
    assert rows[1] == blank | {"id": 1, "flag": "true", "n": 5.0, "x": 1.5, "gone": "a"}
    assert rows[2] == blank | {"id": 2, "flag": "no", "n": 7.0, "x": 3.0, "mix": "true", "big": "12345678901234567890", "Né w": 4.0}
    assert rows[3] == blank | {"id": 3, "flag": "true", "n": 2.5, "mix": "12", "big": "1", "list": '[1,{"a":2.0}]', "Né w": 100.0, "code": "007"}
    assert rows[5] == blank | {"id": 5, "mix": "1.50", "list": 'say: "3, 4", 5'}
    assert rows[4] == blank | {"id": 4} and len(rows) == 5


@pytest.mark.parametrize("frozen", ["columns", "data_type"])
def test_frozen_schema_refuses_records_before_any_write(spark, odd, scratch, frozen):
    with pytest.raises(ContractViolation):
        feed.feed_evolving_load(spark, odd, scratch + "/events", (frozen,))
    assert not os.path.exists(scratch + "/events")


def test_texts_that_are_no_objects_are_refused(spark):
    table = spark.createDataFrame([(1, "a")], "id long, x string")
    for bad in ("[1]", "{broken", None):
        with pytest.raises(Exception, match="not_a_json_object"):
            replace_by_records(table, spark.createDataFrame([(1, bad)], "id long, record string"), "id", "record")


def test_evolved_event_table(spark, sf001):
    later = {r.id: json.loads(r.record) for r in spark.read.parquet(f"{sf001}/feed_later_records.parquet").collect()}
    rows = {r.id: r.asDict() for r in feed.feed_events_load(spark, sf001).collect()}
    known = set(next(iter(rows.values())))
    rows |= {i: {"id": i} | r for i, r in later.items()}
    found = {r.column_name: r for r in feed.feed_evolving_load(spark, sf001).collect()}
    for name, column in found.items():
        values = [r[name] for r in rows.values() if r.get(name) is not None]
        text = {json.dumps(v) if isinstance(v, (bool, int)) else v for v in values} if column.column_type == "string" else set(values)
        assert (column.added, column.filled, column.distinct_values) == (name not in known, len(values), len(text)), name
    assert {n: found[n].column_type for n in ("public", "created_at", "sponsored", "comments", "score", "label")} == {
        "public": "string", "created_at": "double", "sponsored": "boolean", "comments": "bigint", "score": "double", "label": "string"}


def landed(spark, folder, name, scratch, files=5):
    """The rows of a table in several files, one more than there are rows repeated across them."""
    table = spark.read.parquet(f"{folder}/{name}.parquet")
    table.union(table.limit(200)).repartition(files, F.rand(3)).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_event_table_by_parts_whatever_the_batches(spark, odd, scratch):
    source, root = landed(spark, odd, "feed_events", scratch + "/in"), scratch + "/table"
    for run in ("first", "first", "again"):  # a restart, and a new checkpoint on the same table
        found = ingest.feed_stream_merge_parts(spark, source, root, f"{scratch}/{run}", files_per_batch=2)
        assert_matches_sql(found, odd, feed.FEED_EVENTS_FETCHED_SQL)


def test_daily_weather_whatever_the_batches(spark, odd, scratch):
    source = landed(spark, odd, "weather_readings", scratch + "/in")
    for run in ("first", "first", "again"):
        found = ingest.city_weather_daily(spark, source, scratch + "/table", f"{scratch}/{run}", files_per_batch=2)
        assert_matches_sql(found, odd, weather.CITY_WEATHER_DAILY_SQL)


def test_a_late_reading_changes_its_own_day_only(spark, odd, scratch):
    readings = weather.read_weather(spark, odd)
    day = readings.select(weather.local_day()).first()[0]
    for step, rows in enumerate([readings, readings.where(weather.local_day() == day).limit(1).withColumn("visibility", F.lit(-5).cast("long"))]):
        rows.coalesce(1).write.parquet(f"{scratch}/in{step}/weather_readings.parquet")
        found = ingest.city_weather_daily(spark, f"{scratch}/in{step}", scratch + "/table", f"{scratch}/c{step}")
        folders = current(spark, scratch + "/table/daily").folders
        before, count = (folders, found.agg(F.sum("readings")).first()[0]) if not step else (before, count)
    assert [d for d in folders if folders[d] != before[d]] == [str(day)]
    assert found.agg(F.sum("readings")).first()[0] == count + 1
