"""Groups of any size treated in order, summaries by a model, and files that keep every character."""

import os
import subprocess
import sys
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from ledgerloom.operators.profile import summarize_groups
from ledgerloom.plans import articles, pizza, weather
from ledgerloom.sources import files


class Named:
    """A model that answers with its name and the length of the text."""

    def __init__(self, name):
        self.cache_key = name

    def __call__(self):
        return lambda texts: [f"{self.cache_key} {len(t)}" for t in texts]


def test_trend_equals_a_plain_loop(spark, odd):
    temperatures = defaultdict(lambda: defaultdict(set))
    for r in weather.read_weather(spark, odd).select("id", "dt", "main.temp").collect():
        if r.temp is not None:
            temperatures[r.id][r.dt].add((r.temp - 273.15) * (9 / 5) + 32)
    expected = {}
    for city, times in temperatures.items():
        last = None
        for at in sorted(times):
            value = sum(times[at]) / len(times[at])
            weight = 0 if last is None else 2 ** (-((at - last) / 3600) / 24)
            trend = value if last is None else weight * trend + (1 - weight) * value
            last, expected[city, at] = at, (value, trend)
    found = weather.city_temperature_trend(spark, odd).select("city_id", F.unix_seconds("read_at"), "temperature_f", "trend_f").collect()
    assert len(found) == len(expected) and all((r[2], r[3]) == pytest.approx(expected[r[0], r[1]]) for r in found)


def test_each_summary_is_asked_for_once_and_stored_with_its_figures(spark, odd, scratch):
    figures = pizza.pizza_table_summary(spark, odd, Named("first"), scratch)
    told = {r.summary_of: r for r in spark.read.parquet(scratch + "/summaries").collect()}
    assert told.keys() == {r[0] for r in figures.select("summary_of").distinct().collect()} and None in told
    assert all(r.summary == f"first {len(r.prompt)}" and r.error is None for r in told.values())
    assert spark.read.parquet(scratch + "/answers").count() == len(told)
    whole = {r.column_name: r for r in figures.where("summary_of IS NULL").collect()}
    cleaned = pizza.pizza_sales(spark, odd)
    assert spark.read.parquet(scratch + "/lines").count() == cleaned.count()  # cleaned once for all figures
    lines = cleaned.orderBy("order_details_id").limit(5).collect()
    assert all(whole[c].samples == [None if r[c] is None else str(r[c]) for r in lines] for c in ("order_id", "pizza_name", "order_date", "revenue"))
    assert whole["revenue"].mean == pytest.approx(cleaned.agg(F.avg("revenue")).first()[0])


def test_summaries_of_odd_values(spark):
    # made up: undefined and infinite numbers, a negative zero, a repeated row, a column without values, and no rows at all
    rows = [(1, "a", 0.0, None), (2, "a", -0.0, None), (2, "a", -0.0, None), (3, "b", float("nan"), None), (4, "b", float("inf"), None), (5, None, 7.0, None)]
    df = spark.createDataFrame(rows, "id long, kind string, x double, gone int")
    found = {(r.summary_of, r.column_name): r for r in summarize_groups(df, "kind", "id", 3).collect()}
    assert len(found) == 3 * 4 and {k[0] for k in found} == {None, "a", "b"}
    assert [tuple(found[k, "x"])[2:4] for k in (None, "a", "b")] == [(6, 5), (3, 2), (2, 2)]
    assert tuple(found[None, "gone"])[2:] == (0, 0, None, None, None, [None] * 3)
    assert str(found["b", "x"].mean) == str(found["b", "x"].maximum) == "nan" and found["b", "x"].minimum == float("inf")
    assert summarize_groups(df.limit(0), "kind", "id").count() == 0


def test_summaries_sort_keys_and_not_whole_rows(spark, capsys):
    # made up: an empty group beside rows without one
    rows = [(i, ["a", "", None][i % 3], None if i % 4 else i / 2) for i in range(60)]
    found = summarize_groups(spark.createDataFrame(rows, "id long, g string, x double"), "g", "id", 2)
    found.explain()
    plan = capsys.readouterr().out
    assert "Expand" not in plan and "BroadcastHashJoin [summary_of" in plan
    shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "text#" in line]
    assert shuffled and not any("number" in line for line in shuffled)  # different values only, without figures
    expected = {}
    for name in (None, "a", ""):
        own = [r for r in rows if name is None or r[1] == name]
        for at, column in enumerate(("id", "g", "x")):
            there = [r[at] for r in own if r[at] is not None]
            numbers = (min(there), max(there), pytest.approx(sum(there) / len(there))) if column != "g" else (None,) * 3
            expected[name, column] = (len(there), len(set(there)), *numbers, [None if r[at] is None else str(r[at]) for r in own[:2]])
    assert {(r[0], r[1]): tuple(r[2:]) for r in found.collect()} == expected


# texts made up for the test: white space, quotes, line ends, marks of both formats, NULL beside empty
TEXTS = [None, "", " ", ' "a", b\n', "\ttab\r\nline\rend ", "\\", '\\"', '""', "null", "é👍 x", "\\N", "a,b;c", '"', " ", "#x", "{}"]


def test_imported_texts_are_the_same_in_both_formats(spark, scratch):
    rows = [(i, i, a, b) for i, (a, b) in enumerate((a, b) for a in TEXTS for b in TEXTS)]
    df = spark.createDataFrame(rows + rows[:5], articles.ARTICLE_SCHEMA)
    files.write_csv(df, scratch + "/csv")
    df.write.json(scratch + "/json")
    found = articles.article_files_import(spark, {"csv": scratch + "/csv", "json": scratch + "/json"}, scratch + "/table").collect()
    for kind in ("csv", "json"):
        assert sorted((tuple(r)[:4] for r in found if r.delivery == kind), key=lambda r: r[1]) == rows
    assert sorted(map(tuple, files.write_lake(df, scratch + "/lake", "csv").distinct().collect()), key=lambda r: r[1]) == rows
