import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import crf, language_id
from tests.llm.rows import SCHEMA, odd_documents

SOUNDS = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ver"], "cc": ["ção", "lhe", "nha"]}  # made-up languages


def speech(draw, lang, n):
    return " ".join("".join(draw.choice(SOUNDS[lang]) for _ in range(draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def model():
    draw = random.Random(1)
    langs = [draw.choice("abc") * 2 for _ in range(300)]
    return language_id.fit([speech(draw, x, draw.randint(3, 60)) for x in langs], langs)


def test_words_of_mixed_texts(model):
    draw = random.Random(2)
    pieces = [(x, speech(draw, x, 12)) for x in ["aa", "cc", "bb", "aa"] * 10]
    _, shares = model.word_shares(pa.array([". ".join(t for _, t in pieces)]))
    truth = [x for x, t in pieces for _ in t.split()]
    assert np.mean([model.names[k] == x for k, x in zip(shares.argmax(1), truth, strict=True)]) > 0.97
    assert np.allclose(shares.sum(1), 1, atol=1e-4)


def test_odd_rows(spark, model):
    rows = {r.doc_id: r for r in language_id.predict_language(odd_documents(spark), model).collect()}
    assert {rows[i].lang_pred for i in (1, 2, 3)} == {"und"} and rows[1].score == 0
    assert rows[4].lang_pred in model.names and 0 < rows[4].score <= 1
    assert language_id.predict_language(spark.createDataFrame([], SCHEMA), model).count() == 0
    unknown = odd_documents(spark).where("lang is null")
    assert {r.lang_pred for r in language_id.predict_language(unknown, language_id.train_on(unknown)).collect()} == {"und"}


def test_chain_matches_trying_all_paths():
    draw = np.random.default_rng(3)
    scores, follows = draw.normal(size=(4, 2, 3)), draw.normal(size=(3, 3))
    _, real = crf.layout(np.array([4, 2]))
    found, _ = crf.marginals(scores, real, follows)
    best = crf.best_path(scores, real, follows)
    for s, length in enumerate([4, 2]):
        paths = np.array(np.meshgrid(*[range(3)] * length)).reshape(length, -1).T
        weight = np.array([sum(scores[t, s, k] for t, k in enumerate(p)) + sum(follows[a, b] for a, b in zip(p[:-1], p[1:], strict=True)) for p in paths])
        assert best[:length, s].tolist() == paths[weight.argmax()].tolist()
        share = np.exp(weight) / np.exp(weight).sum()
        for t in range(length):
            assert np.allclose(found[t, s], [share[paths[:, t] == k].sum() for k in range(3)])
