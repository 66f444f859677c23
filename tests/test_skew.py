"""Operators on invented data where one key holds a third of all rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import load as L
from ledgerloom.operators import profile as P
from ledgerloom.operators import relational as R


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(7)
    n = 30_000
    keys = np.where(np.arange(n) % 3 == 0, "hot", np.char.add("k", (rng.integers(0, 500, n)).astype(str)))
    pdf = pd.DataFrame({"key": keys, "seq": np.arange(n), "v": rng.integers(0, 1000, n).astype(float)})
    return pdf, spark.createDataFrame(pdf).repartition(12)


def test_latest_per_key_with_a_hot_key(skewed):
    pdf, df = skewed
    got = {r.key: r.seq for r in L.latest_per_key(df, ["key"], "seq").collect()}
    assert got == pdf.groupby("key")["seq"].max().to_dict()


def test_group_quantiles_with_a_hot_key(skewed):
    pdf, df = skewed
    got = {(r.key, r.p): r.quantile for r in P.exact_quantiles(df.select("key", "v"), [0.5, 0.9], "key", "v").collect()}
    for key, grp in pdf.groupby("key"):
        assert got[(key, 0.5)] == pytest.approx(grp["v"].quantile(0.5))
        assert got[(key, 0.9)] == pytest.approx(grp["v"].quantile(0.9))


def test_rank_and_top_n_with_a_hot_value(skewed):
    pdf, df = skewed
    hot_v = df.withColumn("v", F.when(F.col("key") == "hot", F.lit(500.0)).otherwise(F.col("v")))
    values = np.where(pdf["key"] == "hot", 500.0, pdf["v"])
    ranks = {r.seq: r.rk for r in R.global_rank(hot_v, ["v"], True, "rk").collect()}
    order = np.sort(values)[::-1]
    for seq in range(0, len(values), 997):
        assert ranks[seq] == 1 + int(np.searchsorted(-order, -values[seq], side="left"))
    top = R.top_n_per_group(hot_v, ["key"], [F.desc("v"), F.asc("seq")], 2, "rn").where("key = 'hot'")
    assert [r.seq for r in top.orderBy("rn").collect()] == [0, 3]


def test_group_transform_with_a_hot_key(skewed):
    pdf, df = skewed
    got = R.group_transform(df, ["key"], {"n": F.count(F.lit(1))}).where("key = 'hot'").select("n").distinct()
    assert [r.n for r in got.collect()] == [int((pdf["key"] == "hot").sum())]
