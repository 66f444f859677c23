"""The sales questions, answered from the stored table."""

import re
from datetime import date
from pathlib import Path

import pytest

from ledgerloom.plans import retail_sales as R
from ledgerloom.plans import stored_sales as S


def test_answers_equal_those_from_the_raw_transactions(spark, odd, scratch):
    found = {(r.question, r.item, r.measure): r.value for r in S.stored_retail_sales_queries(spark, odd, scratch + "/sales").collect()}
    expected = {}
    for name, (_, key) in S.answers(S.StoredSales(spark.read.parquet(scratch + "/sales"))).items():
        for row in getattr(R, name)(spark, odd).collect():
            item = "/".join(str(row[c]) for c in key)
            expected |= {(name, item, c): float(v) for c, v in row.asDict().items() if c not in key and isinstance(v, (int, float))}
    assert found.keys() == expected.keys()
    assert {k: v for k, v in found.items() if v != pytest.approx(expected[k])} == {}


def test_questions_read_only_folders_that_can_hold_the_answer(spark, odd, scratch):
    sales = S.StoredSales.write(R.retail_sales(spark, odd), scratch + "/sales")
    plan = sales.between(date(2022, 11, 5), date(2022, 11, 5), "Beauty")._jdf.queryExecution().executedPlan().toString()
    filters = re.search(r"PartitionFilters: (.*?), PushedFilters: (.*?), ReadSchema", plan)
    assert "category" in filters[1] and "sale_date" in filters[2]
    # nothing else is opened: files of all other folders are made unreadable
    for path in Path(scratch, "sales").glob("category=*/sale_month=*/part-*"):
        if not path.match("category=Beauty/sale_month=2022-11/*"):
            path.write_bytes(b"not a table")
    assert sales.between(date(2022, 11, 5), date(2022, 11, 5), "Beauty").count() == R.retail_sales(spark, odd).where("category = 'Beauty' AND sale_date = '2022-11-05'").count()
