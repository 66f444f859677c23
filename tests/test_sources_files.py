"""File readers and writers on small files written by the test."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from ledgerloom.sources import catalog, files


def test_csv_with_cr_line_ends_quotes_and_null_tokens(spark, scratch):
    path = os.path.join(scratch, "calls.csv")
    # Made-up call list with bare CR line ends, a quoted comma and two null tokens.
    with open(path, "w", newline="") as f:
        f.write('id,name,city\r1,"Smith, Ann",Not Available\r2,Bob,unknown\r3,Cy,Leeds\r')
    df = files.read_csv(spark, path, "id long, name string, city string")
    assert [tuple(r) for r in df.orderBy("id").collect()] == [
        (1, "Smith, Ann", "Not Available"), (2, "Bob", "unknown"), (3, "Cy", "Leeds")]
    cleaned = files.null_tokens(df, ["Not Available", "unknown"])
    assert [r.city for r in cleaned.orderBy("id").collect()] == [None, None, "Leeds"]


def test_lenient_csv_drops_bad_bytes(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    # Deliberately corrupted bytes, made up for the test.
    with open(path, "wb") as f:
        f.write(b"a,b\nok,x\xffy\n")
    df = files.read_csv_lenient(spark, path, "UTF-8", "a string, b string")
    assert df.first().b == "xy"


def test_json_records_object_or_array(spark, scratch):
    one, many = os.path.join(scratch, "one.json"), os.path.join(scratch, "many.json")
    with open(one, "w") as f:
        json.dump({"id": 1, "tags": ["a"]}, f)
    with open(many, "w") as f:
        json.dump([{"id": 2, "tags": []}, {"id": 3, "tags": None}], f)
    schema = "id long, tags array<string>"
    assert files.read_json_records(spark, one, schema).first().id == 1
    assert sorted(r.id for r in files.read_json_records(spark, many, schema).collect()) == [2, 3]


def test_snapshot_and_lake_round_trips(spark, scratch):
    df = spark.createDataFrame([(1, "a", None), (2, None, 2.5)], "k long, s string, v double")
    path = files.write_snapshot(df, os.path.join(scratch, "snap"), dt.datetime(2025, 3, 4, 5, 6, 7))
    assert path.endswith("/04032025050607")
    back = files.read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    for fmt in ("parquet", "json", "csv"):
        lake = os.path.join(scratch, f"lake_{fmt}")
        files.write_lake(df, lake, fmt)
        again = files.write_lake(df, lake, fmt)
        assert again.count() == 4
        assert again.where(F.col("k") == 2).select("v").distinct().first().v == 2.5


def test_catalog_tables(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS ll_test")
    name = "ll_test.people"
    catalog.create_table(spark, name, "id BIGINT, name STRING", location=os.path.join(scratch, "people"),
                         replace=True)
    spark.createDataFrame([(1, "a")], "id long, name string").write.insertInto(name)
    catalog.add_columns(spark, name, "email STRING")
    described = {(r.table_name, r.column_name) for r in catalog.describe_catalog(spark, "ll_test").collect()}
    assert ("people", "email") in described
    assert spark.table(name).first().email is None
    retyped = catalog.retype(spark.table(name), {"name": "int"})
    assert retyped.first().name is None
