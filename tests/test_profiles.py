"""Summaries per group and profiles that grow with each load."""

from collections import defaultdict

import pytest

from ledgerloom.functions.dates import utc_date
from ledgerloom.operators.profile import profile_loads, summarize_groups
from ledgerloom.plans import feed


def test_summaries_of_the_whole_table_and_of_groups(spark):
    # made up: a missing number, a missing text and a row without a group
    rows = [(1, "a", 2.0, "x"), (2, "a", None, "x"), (3, "b", 5.0, None), (4, None, 1.0, "z"), (5, "b", 5.0, "x ")]
    found = {(r.summary_of, r.column_name): tuple(r)[2:] for r in summarize_groups(spark.createDataFrame(rows, "id int, kind string, v double, t string"), "kind", "id", 2).collect()}
    assert found[None, "v"] == (4, 3, 1.0, 5.0, 3.25, ["2.0", None]) and found["b", "v"] == (2, 1, 5.0, 5.0, 5.0, ["5.0", "5.0"])
    assert found[None, "t"] == (4, 3, None, None, None, ["x", "x"]) and found["b", "t"] == (1, 1, None, None, None, [None, "x "])
    assert found["a", "id"] == (2, 2, 1.0, 2.0, 1.5, ["1", "2"]) and len(found) == 12


def test_profiles_equal_exact_counts_of_all_loads_so_far(spark, sf001, scratch):
    found = feed.feed_profile_by_load(spark, sf001, scratch + "/profiles").collect()
    rows = feed.flatten_events(feed.read_feed(spark, sf001), with_fetched_at=True).withColumn("day", utc_date("fetched_at")).collect()
    by_day = defaultdict(list)
    for row in rows:
        by_day[row.day].append(row.asDict())
    expected, seen, count, filled = {}, defaultdict(set), 0, defaultdict(int)
    for day in sorted(by_day):
        count += len(by_day[day])
        for row in by_day[day]:
            for name, value in row.items():
                if name != "day" and value is not None:
                    seen[name].add(value)
                    filled[name] += 1
        expected |= {(day, name): (count, filled[name], len(seen[name])) for name in by_day[day][0] if name != "day"}
    assert {(r.load_day, r.column_name): (r.rows, r.filled) for r in found} == {k: v[:2] for k, v in expected.items()}
    assert all(r.distinct_values == pytest.approx(expected[r.load_day, r.column_name][2], rel=0.05) for r in found)


def test_later_loads_need_only_their_own_rows_and_old_profiles(spark, odd, scratch):
    rows = feed.flatten_events(feed.read_feed(spark, odd), with_fetched_at=True)
    at_once = sorted(map(tuple, feed.profile_feed_loads(rows, scratch + "/once").collect()))
    early = utc_date("fetched_at") < "2025-03-20"
    for part in (early, ~early, ~early):  # the last one comes again
        in_steps = feed.profile_feed_loads(rows.where(part), scratch + "/steps")
    assert sorted(map(tuple, in_steps.collect())) == at_once
    assert profile_loads(rows.limit(0).withColumn("day", utc_date("fetched_at")), "day", None).count() == 0
