"""Results must not depend on how the work is partitioned."""

from __future__ import annotations

import pytest

from ledgerloom.plans import call_list, customers, profiling, shopping
from tests.oracle import rows_of_spark

QUERIES = [customers.customer_balance_rank,
           profiling.shopper_describe_numeric, call_list.call_list_cleanup, shopping.top_items_per_category]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_result_for_any_partition_count(spark, odd, query):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(rows_of_spark(query(spark, odd)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_daily_load_dates_do_not_depend_on_session_time_zone(spark, odd):
    from ledgerloom.plans import feed

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for tz in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append(rows_of_spark(feed.feed_incremental_load(spark, odd)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]
