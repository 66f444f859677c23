import hashlib
import random
import re

import pytest

from ledgerloom.llm import repeated_passages
from tests.llm.rows import SCHEMA, documents, odd_documents


def expected(rows):
    seen, result = {}, []
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    for i, words in split:
        for at in range(len(words) - 49):
            key = tuple(words[at : at + 50])
            seen[key] = min(seen.get(key, i), i)
    for i, words in split:
        gone = set()
        for at in range(len(words) - 49):
            if seen[tuple(words[at : at + 50])] < i:
                gone.update(range(at, at + 50))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        result.append((i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(result)


@pytest.mark.parametrize("vocabulary", [2, 5, 3000])
def test_matches_comparing_all_windows(spark, vocabulary):
    """Passages of 45 to 120 words, texts of one repeated word, copies, and small vocabularies with many runs."""
    draw = random.Random(vocabulary)

    def words(n):
        return [f"w{int(draw.random() ** 2 * vocabulary)}" for _ in range(n)]

    passages = [words(draw.randint(45, 120)) for _ in range(25)]
    texts = []
    for _ in range(250):
        text = words(draw.randint(0, 150))
        for _ in range(draw.randint(0, 2)):
            at = draw.randint(0, len(text))
            text[at:at] = draw.choice(passages)[draw.randint(0, 5) :]
        texts.append(draw.choice([" ", "\n"]).join(text))
    texts += [texts[3], texts[40], texts[40].replace("\n", " "), " ".join(["same"] * 60), " ".join(["same"] * 75 + ["end"]), " ".join(["same"] * 49)]
    got = repeated_passages.cut_repeats(documents(spark, texts).repartition(5)).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in got) == expected(list(enumerate(texts)))


def test_null_and_repeated_ids_keep_their_own_texts(spark):
    """Two texts without an id and two with one id, each with a passage of an earlier text at another place."""
    first = [[f"p{k}-{i}" for i in range(80)] for k in range(4)]
    later = [[*(f"own{k}-{i}" for i in range(70 * k)), *passage] for k, passage in enumerate(first)]
    rows = [(k, " ".join(words)) for k, words in enumerate(first)] + [(i, " ".join(words)) for i, words in zip([None, None, 9, 9], later, strict=True)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages.cut_repeats(df).where("doc_id is null or doc_id = 9").collect())
    assert got == [(80 + 70 * k, 80, hashlib.sha256(" ".join(words[:-80]).encode()).hexdigest()) for k, words in enumerate(later)]


def test_odd_rows(spark):
    df = odd_documents(spark)
    copy = documents(spark, [df.where("doc_id = 4").first().text], first_id=50)
    got = {(r.doc_id, r.n_words): r.n_removed for r in repeated_passages.cut_repeats(df.union(copy)).collect()}
    assert got[50, 60_000] == 60_000 and got[1, 0] == got[2, 0] == got[3, 0] == 0
    assert (None, 3) in got
    assert repeated_passages.cut_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
