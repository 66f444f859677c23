import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import mixing
from tests.llm.rows import SCHEMA, documents, odd_documents


def fair_targets(sizes: dict, weights: dict, share=1.5, passes=2) -> dict:
    """Reshares what lies above a source's limit, round by round."""
    total, capped = share * sum(sizes.values()), {}
    while True:
        free = {s: w for s, w in weights.items() if s not in capped}
        left = total - sum(capped.values())
        want = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = {s: passes * sizes[s] for s, t in want.items() if t > passes * sizes[s]}
        if not over:
            return capped | want
        capped |= over


def test_targets_and_taken_words(spark):
    frames = [documents(spark, [f"w {i} " * (1 + i % 7) for i in range(n)], 1000 * k, source) for k, (source, n) in enumerate([("b", 30), ("a", 400), ("Z", 50), (None, 20)])]
    df = frames[0].union(frames[1]).union(frames[2]).union(frames[3])
    got = mixing.mix_plan(df).collect()
    words = {r.doc_id: len(re.findall(mixing.WORD, r.text)) for r in df.collect()}
    assert {r.doc_id: r["size"] for r in got} == words
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r["size"]
    targets = fair_targets(sizes, {"Z": 3, "a": 1, "b": 2, None: 3})
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 1
    assert got == mixing.mix_plan(df.repartition(7)).collect()


def test_order_follows_the_schedule(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 100)
    df = documents(spark, ["ten words " * 5] * 3000, 0, "a").union(documents(spark, ["ten words " * 5] * 3000, 5000, "b"))
    got = [r for r in mixing.mix_plan(df).collect() if r.first_at is not None]
    assert [r.first_at for r in got] == sorted(r.first_at for r in got)
    early = [r.source for r in got if r.first_at < 0.2]
    late = [r.source for r in got if r.first_at > 0.4]
    assert early.count("a") / len(early) > late.count("a") / len(late) + 0.05  # "a" fades, "b" grows


def test_moment_inverts_the_schedule(spark):
    rows = spark.range(1, 100).select(F.lit(3.0).alias("tilt"), (F.col("id") / 100).alias("u"))
    share = F.expr("u * (1 - (tilt - 1) / (tilt + 1)) + (tilt - 1) / (tilt + 1) * u * u")
    off = rows.select(F.max(F.abs(mixing.moment(share * 50, F.lit(50.0), F.col("tilt")) - F.col("u")))).first()[0]
    assert off < 1e-9


def test_odd_rows(spark):
    got = mixing.mix_plan(odd_documents(spark).withColumn("size", F.lit("x")).withColumn("bucket", F.lit(1)))
    assert got.count() == 10
    assert {r["size"] for r in got.where("doc_id in (1, 2, 3)").collect()} == {0}
    assert mixing.mix_plan(spark.createDataFrame([], SCHEMA)).count() == 0
    assert {r.taken for r in mixing.mix_plan(documents(spark, [None, "", " "])).collect()} == {0}


def test_rows_with_null_or_repeated_ids_are_taken_as_planned(spark):
    # made up: 200 documents without an id, 200 that share ids two by two, some of them equal in id and text
    rows = [(None, f"text {i}", "a") for i in range(200)] + [(i // 2, f"word {i // 4} " * (1 + i % 3 // 2), "b") for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mix_plan(df).selectExpr("doc_id", "int(first_at is not null) + int(second_at is not null) AS n").collect()
    found = mixing.mixed(df).collect()
    assert len(found) == sum(r.n for r in plan) and {tuple(r) for r in found} <= set(rows)
    assert sum(r.doc_id is None for r in found) == sum(r.n for r in plan if r.doc_id is None)
