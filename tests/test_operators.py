"""Column functions and operators on small invented rows, against plain-Python
or pandas versions of the same rule."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.functions import dates as D
from ledgerloom.functions import text as X
from ledgerloom.operators import clean as C
from ledgerloom.operators import load as L
from ledgerloom.operators import profile as P
from ledgerloom.operators import relational as R
from ledgerloom.operators import validate as V


def py_title(s: str) -> str:
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), s)


def test_title_case_examples(spark):
    rows = [("o'neil-smith",), ("ANNA maria",), ("",), (None,), ("jean-luc  picard",), ("élodie",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(X.title_case("s")).collect()]
    assert got == ["O'Neil-Smith", "Anna Maria", "", None, "Jean-Luc  Picard", "Élodie"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZ' -1é", max_size=12), min_size=1, max_size=8))
def test_title_case_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(X.title_case("s")).collect()]
    assert got == [py_title(v) for v in values]


def test_phone_and_flag_rules(spark):
    rows = [("123-456-7890",), ("123/456/7890",), ("(123) 456-7890",), ("1234567890",), ("12345",),
            ("N/a",), (None,), ("",), ("123|456|7890",)]
    got = [r[0] for r in spark.createDataFrame(rows, "p string").select(X.normalize_phone("p")).collect()]
    assert got == ["123-456-7890"] * 4 + ["123-45-", "", "", "", "123-456-7890"]
    flags = spark.createDataFrame([("Yes",), ("No",), ("Y",), ("",), (None,), ("yes",)], "f string")
    assert [r[0] for r in flags.select(X.normalize_flag("f")).collect()] == ["Y", "N", "Y", "", None, "yes"]


def test_strip_chars_and_lower_trim(spark):
    df = spark.createDataFrame([("_Smith/",), ("..Doe123",), ("O'Brien",), (None,)], "s string")
    assert [r[0] for r in df.select(X.strip_chars("s", "123._/")).collect()] == ["Smith", "Doe", "O'Brien", None]
    df2 = spark.createDataFrame([("\t Hello World \n",), (" A\tB ",)], "s string")
    assert [r[0] for r in df2.select(X.lower_trim("s")).collect()] == ["hello world", "a\tb"]


def test_dates(spark):
    df = spark.createDataFrame([("05/01/23",), ("31/02/23",), ("2023-01-05",), ("",), (None,), ("01/01/75",)], "d string")
    got = [r[0] for r in df.select(D.dmy2_date("d")).collect()]
    assert got == [dt.date(2023, 1, 5), None, None, None, None, dt.date(1975, 1, 1)]
    iso = spark.createDataFrame([("2023-02-30",), (" 2023-01-01",), ("2023-1-5",), ("2023-01-05",)], "d string")
    assert [r[0] for r in iso.select(D.strict_iso_date("d")).collect()] == [None, None, None, dt.date(2023, 1, 5)]
    ep = spark.createDataFrame([(0, 3600), (1735689600, -18000)], "e long, o long")
    got = [r[0] for r in ep.select(D.epoch_to_local("e", "o")).collect()]
    assert got == [dt.datetime(1970, 1, 1, 1, 0), dt.datetime(2024, 12, 31, 19, 0)]


def test_group_median_keeps_null_key_values(spark):
    # Made-up survey rows: a NULL category keeps its own rating.
    rows = [("a", 1.0), ("a", 3.0), ("a", None), ("a", 10.0), ("b", None), (None, 2.0), (None, None), ("c", 4.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = sorted(C.impute_group_median(df, "v", "k").collect(), key=lambda r: (str(r.k), str(r.v)))
    assert [(r.k, r.v) for r in got] == sorted(
        [("a", 1.0), ("a", 3.0), ("a", 3.0), ("a", 10.0), ("b", None), (None, 2.0), (None, None), ("c", 4.0)],
        key=lambda t: (str(t[0]), str(t[1])))


def test_quantile_bins_match_pandas_qcut(spark):
    ages = [18, 22, 25, 25, 30, 41, 41, 52, 60, 70, 18, 33]
    df = spark.createDataFrame([(a,) for a in ages], "age long")
    labels = ["Young Adult", "Adult", "Middle-aged", "Senior"]
    got = [r.g for r in C.quantile_bins(df, "age", labels, "g").collect()]
    expected = list(pd.qcut(pd.Series(ages), 4, labels=labels).astype(str))
    assert got == expected


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=1, max_size=40))
def test_exact_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([("x", None if v is None else float(v)) for v in values],
                               "column_name string, value double")
    got = {r.p: r.quantile for r in P.exact_quantiles(df, [0.0, 0.25, 0.5, 0.9, 1.0]).collect()}
    present = [v for v in values if v is not None]
    if not present:
        assert got == {}
        return
    for p, q in got.items():
        assert q == pytest.approx(float(np.percentile(present, p * 100)))


def test_describe_numeric_edge_cases(spark):
    # Invented table: a constant column, a column with one value, an all-NULL column, NaN.
    rows = [(1, 5.0, None, 1.0), (2, 5.0, None, float("nan")), (3, 5.0, 7.0, None), (4, 5.0, None, 3.0)]
    df = spark.createDataFrame(rows, "a long, b double, c double, d double")
    got = {r.column_name: r for r in P.describe_numeric(df).collect()}
    assert got["a"]["count"] == 4 and got["a"]["p50"] == 2.5 and got["a"]["std"] == pytest.approx(1.2909944)
    assert got["b"]["std"] == 0.0
    assert got["c"]["count"] == 1 and got["c"]["std"] is None and got["c"]["p25"] == 7.0
    nulls = {r.column_name: r.nulls for r in P.null_counts(df).collect()}
    assert nulls == {"a": 0, "b": 0, "c": 3, "d": 2}


def test_describe_categorical_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), ("c",)], "s string")
    r = P.describe_categorical(df).collect()[0]
    assert (r["count"], r["distinct"], r["top"], r["freq"]) == (5, 3, "a", 2)


def test_correlation_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 4.0, 3.0), (3.0, 7.0, 3.0), (None, 1.0, 3.0)], "x double, y double, z double")
    got = {(r.column_a, r.column_b): r.corr for r in P.correlation_matrix(df, ["x", "y", "z"]).collect()}
    assert got[("x", "x")] == pytest.approx(1.0)
    assert got[("x", "y")] == pytest.approx(got[("y", "x")])
    assert got[("x", "z")] is None and got[("z", "z")] is None
    pdf = pd.DataFrame({"x": [1.0, 2.0, 3.0], "y": [2.0, 4.0, 7.0]})
    assert got[("x", "y")] == pytest.approx(pdf["x"].corr(pdf["y"]))


def test_global_rank_matches_sql_rank(spark):
    values = [5.0, 3.0, 5.0, 1.0, 9.0, 3.0, 3.0, 7.0] * 5
    df = spark.createDataFrame(list(enumerate(values)), "k long, v double")
    got = {r.k: r.rk for r in R.global_rank(df, ["v"], True, "rk", partitions=3).collect()}
    for k, v in enumerate(values):
        assert got[k] == 1 + sum(1 for x in values if x > v)
    idx = {r.k: r.i for r in R.reindex(df, ["k"], "i").collect()}
    assert idx == {k: k for k in range(len(values))}


def test_gates(spark):
    df = spark.createDataFrame([(1, -1), (2, None), (3, 4)], "order_id long, quantity long")
    with pytest.raises(V.ValidationError):
        V.require_columns(df, ["order_id", "Quantity"])
    with pytest.raises(V.ValidationError):
        V.gate(V.check_rules(df, {"negative": F.col("quantity") < 0}))
    V.gate(V.check_rules(df.where("quantity >= 0 OR quantity IS NULL"), {"negative": F.col("quantity") < 0}))
    with pytest.raises(V.ValidationError):
        V.require_rows(df.limit(0))


def test_split_valid_reasons(spark):
    # Made-up staging rows with missing, unreadable and non-positive values.
    rows = [(" 7", "2022-01-01", "3"), ("0", "bad", " "), (None, "2022-02-30", "3.0"), ("x1", None, "two")]
    df = spark.createDataFrame(rows, "tid string, d string, q string")
    got = V.split_valid(df, {"tid": "long", "d": "date", "q": "int"}, positive=["tid"], keep=["tid"]).collect()
    assert [r.reasons for r in got] == [
        [],
        ["tid:not_positive", "d:bad_type", "q:missing"],
        ["tid:missing", "d:bad_type", "q:bad_type"],
        ["tid:bad_type", "d:missing", "q:bad_type"],
    ]
    assert [r.accepted for r in got] == [True, False, False, False]


def test_keyed_changes(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "id long, name string, role string")
    batch = spark.createDataFrame([(2, "B", None, 1), (2, "BB", "z", 2), (3, "c", "w", 1), (3, "c0", "w0", 0)],
                                  "id long, name string, role string, seq long")
    ins = {r.id: r.name for r in L.insert_if_absent(target, batch.drop("seq").withColumn("seq", F.lit(0)), ["id"],
                                                    "seq").collect()}
    assert ins[2] == "b" and 3 in ins
    up = {r.id: (r.name, r.role) for r in L.upsert(target, batch, ["id"], "seq").collect()}
    assert up == {1: ("a", "x"), 2: ("BB", "z"), 3: ("c", "w")}
    changes = spark.createDataFrame([(1, None, "admin"), (9, "n", None)], "id long, name string, role string")
    state, unknown = L.patch(target, changes, ["id"])
    assert {r.id: (r.name, r.role) for r in state.collect()} == {1: ("a", "admin"), 2: ("b", "y")}
    assert [r.id for r in unknown.collect()] == [9]
    remaining, unmatched = L.delete_keys(target, spark.createDataFrame([(1,), (5,)], "id long"), ["id"])
    assert [r.id for r in remaining.collect()] == [2] and [r.id for r in unmatched.collect()] == [5]
    found = {r.id: r.found for r in L.lookup(target, spark.createDataFrame([(2,), (7,)], "id long"), ["id"],
                                             ["name"]).collect()}
    assert found == {2: True, 7: False}


def test_scd2_merge_scenario(spark):
    # Made-up directory: one of three rows changes between loads.
    s1 = spark.createDataFrame([("ann", "dev"), ("bob", "ops"), ("cy", "qa")], "name string, role string")
    s2 = spark.createDataFrame([("ann", "dev"), ("bob", "lead"), ("cy", "qa")], "name string, role string")
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    h1 = L.scd2_merge(None, s1, t1)
    h2 = L.scd2_merge(h1, s2, t2).cache()
    assert h2.count() == 4 and h2.where("valid_to IS NULL").count() == 3
    h3 = L.scd2_merge(h2, s2, t2)
    assert sorted(map(tuple, h3.collect())) == sorted(map(tuple, h2.collect()))
    blank = spark.createDataFrame([("ann", "")], "name string, role string")
    nul = spark.createDataFrame([("ann", None)], "name string, role string")
    assert blank.select(L.row_hash(["name", "role"])).first()[0] != nul.select(L.row_hash(["name", "role"])).first()[0]
    widened = s1.withColumn("email", F.lit(None).cast("string"))
    before = sorted(r[0] for r in s1.select(L.row_hash(["name", "role"])).collect())
    after = sorted(r[0] for r in widened.select(L.row_hash(["name", "role", "email"])).collect())
    assert before == after


def test_contract_freeze_and_evolve(spark):
    from pyspark.sql import types as T

    known = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])
    batch = spark.createDataFrame([(1, "a", "new"), (2, "b", None)], "id long, v string, extra string")
    with pytest.raises(L.ContractViolation):
        L.enforce_contract(known, batch, {"columns": "freeze"})
    out, checks = L.enforce_contract(known, batch, {"columns": "evolve"})
    assert "extra" in out.columns
    assert {r.check: r.violations for r in checks.collect()} == {"tables": 0, "columns": 1, "data_type": 0}
    typed = spark.createDataFrame([(1, 5), (2, 6)], "id string, v long")
    _, checks2 = L.enforce_contract(known, typed, {"data_type": "evolve"})
    assert {r.check: r.violations for r in checks2.collect()}["data_type"] == 0
    bad = spark.createDataFrame([("x", "a"), ("7", "b")], "id string, v string")
    out3, checks3 = L.enforce_contract(known, bad, {"data_type": "evolve"})
    assert {r.check: r.violations for r in checks3.collect()}["data_type"] == 1
    assert dict(out3.dtypes)["id"] == "bigint"
    assert {(r.id, r["id__v_string"]) for r in out3.collect()} == {(7, None), (None, "x")}


def test_approx_describe_is_close(spark):
    rows = [(float(i % 97), float(i)) for i in range(2000)]
    df = spark.createDataFrame(rows, "a double, b double")
    exact = {r.column_name: r for r in P.describe_numeric(df).collect()}
    approx = {r.column_name: r for r in P.describe_numeric(df, exact=False).collect()}
    for c in ("a", "b"):
        for q in ("p25", "p50", "p75"):
            assert abs(exact[c][q] - approx[c][q]) <= (exact[c]["max"] - exact[c]["min"]) * 0.01 + 1


def test_bins_refuse_repeated_edges_and_small_cleaners(spark):
    from pyspark.errors import PySparkException

    from ledgerloom.operators import nested as N

    flat = spark.createDataFrame([(1,), (1,), (1,), (2,)], "age long")
    with pytest.raises(PySparkException):
        C.quantile_bins(flat, "age", ["a", "b", "c", "d"], "g").collect()
    df = spark.createDataFrame([("N/a", "x"), ("ok", "N/a")], "a string, b string")
    assert [tuple(r) for r in C.replace_values(df, {"N/a": ""}).collect()] == [("", "x"), ("ok", "")]
    with pytest.raises(ValueError):
        C.drop_columns(df, ["a", "zzz"])
    nested = spark.createDataFrame([({"t": 1.0}, [{"d": "x"}]), ({"t": None}, [])],
                                   "main struct<t:double>, w array<struct<d:string>>")
    got = nested.select(N.nested_field("main.t", 0.0).alias("t"), N.nested_field("w.0.d").alias("d")).collect()
    assert [tuple(r) for r in got] == [(1.0, "x"), (0.0, None)]


def test_patch_writes_exactly_the_sent_fields(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "id long, name string, role string")
    changes = spark.createDataFrame([(1, None, "admin", ["name", "role"]), (2, None, None, ["role"])],
                                    "id long, name string, role string, sent array<string>")
    state, _ = L.patch(target, changes, ["id"], set_fields="sent")
    assert {r.id: (r.name, r.role) for r in state.collect()} == {1: (None, "admin"), 2: ("b", None)}
