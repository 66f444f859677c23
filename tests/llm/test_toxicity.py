import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import toxicity
from tests.llm.rows import SCHEMA, documents, odd_documents


@pytest.fixture(scope="module")
def labelled():
    """Made-up texts of common words; the marked ones hold one of three made-up insults, one of them of two words."""
    draw, texts, labels = random.Random(1), [], []
    for _ in range(1500):
        words = [f"word{int(draw.random() ** 2 * 300)}" for _ in range(draw.randint(5, 80))]
        label = int(draw.random() < 0.3)
        if label:
            words.insert(draw.randint(0, len(words)), draw.choice(["Grubling!", "snozzer,", "mud brain"]))
        texts.append(" ".join(words))
        labels.append(label)
    return texts, labels


def test_held_out_accuracy(labelled):
    texts, labels = labelled
    model = toxicity.fit(texts[:1200], labels[:1200], ["xx"] * 1200)
    scores = model.scores(pa.array(texts[1200:]))
    assert ((scores >= 0.5) == np.array(labels[1200:])).mean() > 0.95


def test_few_labels_are_learned_too(labelled):
    texts, labels = labelled
    model = toxicity.fit(texts[:300], labels[:300], ["xx"] * 300)
    toxic = np.array(labels[300:]) == 1
    found = model.scores(pa.array(texts[300:])) >= 0.5
    assert found[toxic].mean() > 0.9 and found[~toxic].mean() < 0.05


def test_windows_stay_inside_their_text(labelled):
    texts, labels = labelled
    model = toxicity.fit(texts[:300], labels[:300], ["xx"] * 300)
    together = model.scores(pa.array(texts[:50]))
    alone = np.concatenate([model.scores(pa.array([t])) for t in texts[:50]])
    assert np.allclose(together, alone)


def test_threshold_has_the_fewest_errors():
    draw = np.random.default_rng(1)
    logits, labels = draw.normal(size=200), draw.integers(0, 2, 200)
    errors = [((logits > t) != labels).sum() for t in [*logits, logits.min() - 1]]
    assert ((logits > toxicity.best_threshold(logits, labels, 0.0)) != labels).sum() == min(errors)


def test_odd_rows(spark, labelled):
    model = toxicity.fit(*[part[:300] for part in labelled], ["xx", None, "yy"] * 100)
    df = odd_documents(spark)
    rows = toxicity.score_toxicity(df, model).collect()
    assert len(rows) == 10 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    kept = toxicity.drop_toxic(df.withColumnRenamed("n_chars", "score"), model)
    assert kept.columns == ["doc_id", "text", "lang", "source", "score"] and kept.where("coalesce(text, '') = ''").count() == 2
    assert toxicity.score_toxicity(spark.createDataFrame([], SCHEMA), model).count() == 0
    no_labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in toxicity.score_toxicity(df, toxicity.train_on(df, no_labels)).collect()} == {0.0}


def test_training_takes_the_labelled_rows(spark, labelled):
    df = documents(spark, labelled[0][:400])
    labels = spark.createDataFrame(list(enumerate(labelled[1][:400])) + [(None, 1), (3000, None)], "doc_id long, toxic int")
    assert toxicity.train_on(df, labels) is not None


def test_training_on_long_texts_takes_little_memory(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "EPOCHS", 1)
    monkeypatch.setattr(toxicity, "LEAST_UPDATES", 1)
    words = F.transform(F.sequence(F.lit(1), F.lit(1000)), lambda i: F.concat(F.lit("word"), F.abs(F.hash("id", i)) % 300))
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.array_join(words, " ").alias("text"), F.lit("xx").alias("lang"))
    labels = spark.range(2000).select(F.col("id").alias("doc_id"), (F.col("id") % 3 == 0).cast("int").alias("toxic"))
    tracemalloc.start()
    try:
        assert toxicity.train_on(docs, labels) is not None
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 6 * 2000 * 1000 * 4  # six times the words as 4-byte numbers
