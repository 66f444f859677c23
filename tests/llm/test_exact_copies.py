import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerloom.llm import exact_copies
from tests.llm.rows import SCHEMA, documents, odd_documents


def expected(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[hashlib.sha256((r.text or "").encode().lower()).hexdigest()].append(r.doc_id)
    return sorted((i, max(ids), len(ids), i == max(ids), d) for d, ids in groups.items() for i in ids)


def test_marks_match_grouping_by_text(spark):
    texts = ["Same Text", "same text", "sAME tEXT", "Éa", "éa", None, "", *[f"text {i % 90}" for i in range(200)]]
    df = documents(spark, texts).repartition(5)
    got = exact_copies.mark_copies(df).collect()
    assert sorted(tuple(r) for r in got) == expected(df.collect())


def test_a_tiny_filter_only_sends_more_rows_to_the_grouping(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "MAX_FILTER_BITS", exact_copies.PIECE_BITS)
    df = documents(spark, [f"text {i % 3000}" for i in range(40_00)])
    assert sorted(tuple(r) for r in exact_copies.mark_copies(df).collect()) == expected(df.collect())


def test_unique_texts_pass_without_grouping(spark):
    digests = exact_copies.with_digest(documents(spark, [f"text {i}" for i in range(500)] + ["text 7"]), "text", "digest", "doc_id")
    unique, maybe = exact_copies.split_repeats(digests, "digest", *exact_copies.repeated_bits(digests, "digest", 501))
    assert {r.doc_id for r in maybe.collect()} >= {7, 500}
    assert unique.count() > 480


def test_one_row_of_each_group_stays_with_all_columns(spark):
    df = odd_documents(spark).withColumn("digest", F.lit(1)).withColumn("KEPT", F.lit("x")).withColumn("row", F.lit(2))
    got = exact_copies.drop_copies(df)
    assert got.columns == df.columns
    kept = sorted((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in got.collect())
    assert [k[1] for k in kept] == [0, 2, 3, 4, 5, 5, 6, 7]  # ids 1 and 2 are both empty; the repeated row stays once


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_copies.mark_copies(empty).count() == 0
    assert exact_copies.drop_copies(empty).count() == 0
